"""Versioned tables on shared storage, written with plain Spark writers.

Parquet (or CSV) folders cannot be overwritten while they are read, and a
half-written overwrite is visible to readers.  A `TableStore` therefore never
rewrites a table in place: every write goes to a fresh version folder, and a
one-row commit record appended to the table's `_commits` log makes it current.
Readers use the latest committed version, so a refresh becomes visible all at
once, a failed job leaves the previous version in force, and a rerun simply
commits a new version.  Nothing is ever deleted.  One writer per table is
assumed; old versions can be expired by an operator's own retention policy.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("source", T.StringType(), True),
])

WAREHOUSE_CONF = "dealscope.warehouse"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored results.

    `dealscope.warehouse` when the session sets it, else the session's
    `spark.sql.warehouse.dir`, which a cluster points at shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`; when unset, a folder under the storage root
    (which then also becomes the context's checkpoint directory where one is exposed)."""
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    existing = sc.getCheckpointDir() if sc is not None else None
    if existing:
        return existing.rstrip("/")
    ckpt = f"{storage_root(spark)}/_checkpoints"
    if sc is not None:
        sc.setCheckpointDir(ckpt)
    return ckpt


def namespace_for(data_dir: str) -> str:
    """A stable folder name for results derived from one input data folder."""
    base = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{base}-{digest}"


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._heads: dict[str, dict] = {}

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str, area: str = "dealscope") -> "TableStore":
        return cls(spark, f"{storage_root(spark)}/{area}/{namespace_for(data_dir)}")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT).parquet(f"{self._table_dir(name)}/_commits")
        except AnalysisException:
            return None

    def _head(self, name: str):
        if name in self._heads:
            return self._heads[name]
        log = self._log(name)
        if log is None:
            return None
        row = (log.orderBy(F.col("seq").desc(), F.col("committed_at").desc(), F.col("version").desc())
               .select("seq", "version", "batch_id").first())
        return None if row is None else row.asDict()

    def current_path(self, name: str) -> str | None:
        head = self._head(name)
        return None if head is None else f"{self._table_dir(name)}/{head['version']}"

    def has_batch(self, name: str, batch_id: int, source: str) -> bool:
        """True when this batch of the stream that `source` names was already committed.

        Batch numbers start again with each checkpoint, so the checkpoint tells streams apart.
        """
        log = self._log(name)
        return bool(log is not None and not log.where(
            (F.col("batch_id") == batch_id) & (F.col("source") == source)).isEmpty())

    def _commit(self, name: str, version: str, batch_id: int | None, source: str | None = None) -> None:
        head = self._head(name)
        seq = 0 if head is None else head["seq"] + 1
        row = [(seq, version, batch_id, dt.datetime.now(dt.timezone.utc), source)]
        (self.spark.createDataFrame(row, _COMMIT).coalesce(1).write.mode("append")
         .parquet(f"{self._table_dir(name)}/_commits"))
        self._heads[name] = {"seq": seq, "version": version, "batch_id": batch_id}

    def _new_version(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, fmt: str = "parquet",
              options: dict | None = None, batch_id: int | None = None, source: str | None = None) -> str:
        """Write `df` as a new version of `name` and make it current; returns its folder."""
        version = self._new_version()
        path = f"{self._table_dir(name)}/{version}"
        df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
        self._commit(name, version, batch_id, source)
        return path

    def write_set(self, name: str, frames: dict[str, DataFrame], parallel: int = 4,
                  fmt: str = "parquet", options: dict | None = None) -> str:
        """Write several tables as one version of `name`, committed together.

        The tables are independent Spark jobs, so up to `parallel` of them are
        submitted at once; the commit happens only after all have been written.
        """
        version = self._new_version()
        base = f"{self._table_dir(name)}/{version}"

        def save(item):
            part, df = item
            df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(f"{base}/{part}")

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
            list(pool.map(save, frames.items()))
        self._commit(name, version, None)
        return base

    def append(self, df: DataFrame, name: str) -> str:
        """Add `df`'s rows to the append-only table `name` (new files; nothing rewritten).

        For tables whose readers are insensitive to repeated rows, such as a log
        of edits reduced with `max`, so a replayed append is harmless.
        """
        path = f"{self._table_dir(name)}/rows"
        df.write.mode("append").parquet(path)
        return path

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self._table_dir(name)}/rows")
        except AnalysisException:
            return None

    def read(self, name: str, schema: T.StructType | None = None, part: str | None = None,
             fmt: str = "parquet", options: dict | None = None) -> DataFrame | None:
        """The current version of `name` (or one table of a set), or None if never written."""
        path = self.current_path(name)
        if path is None:
            return None
        if part is not None:
            path = f"{path}/{part}"
        reader = self.spark.read.format(fmt).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
