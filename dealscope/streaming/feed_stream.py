"""Structured Streaming jobs over the deal change feed.

The feed arrives as Parquet files in a folder.  Each job reads it with
`readStream` (declared schema, `maxFilesPerTrigger` per micro-batch), keeps
its running state in Spark's state store under a checkpoint folder, and
upserts every micro-batch into a `TableStore` table with `foreachBatch`.
Each commit records the batch's number and its checkpoint (or, for the deal
upsert, batches only append edits reduced by `max`), so a batch replayed after a
failure is not applied twice; restarting with the same checkpoint resumes with
the first unprocessed file.  With a new checkpoint the feed is read from its
start, and every total it reaches replaces the stored one.

Late rows are never dropped (no watermark): the upsert keeps the latest edit
per deal whatever the arrival order, and daily or hourly totals are keyed by
the time the edit happened.  De-duplication by update_id therefore keeps one
state entry per update id; with a known bound on redelivery delay,
`dropDuplicatesWithinWatermark` would bound that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions.measures import SUM_MONEY, canonical_stage, is_won
from dealscope.model import DEAL_UPDATES
from dealscope.operators.feed import DEAL_COLUMNS, EDIT_COLUMNS, apply_edits, utc_day
from dealscope.sources.store import TableStore

WON_BY_DAY = "stream_won_revenue_by_day"
STAGE_COUNTS = "stream_stage_change_counts"

def read_feed(spark: SparkSession, feed_dir: str, max_files: int = 1) -> DataFrame:
    """The change feed folder as a stream, oldest files first."""
    return (spark.readStream.schema(DEAL_UPDATES).option("maxFilesPerTrigger", max_files)
            .parquet(feed_dir))


def _run(df: DataFrame, fn, checkpoint: str, mode: str = "update", available_now: bool = True):
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _edit_struct(schema_source: DataFrame) -> T.StructType:
    return schema_source.schema["e"].dataType


def stream_deal_updates(spark: SparkSession, feed_dir: str, base_deals: DataFrame, store: TableStore,
                        checkpoint: str, max_files: int = 1, available_now: bool = True,
                        batches_per_version: int = 50) -> DataFrame:
    """Keep the deals table current from the feed; returns the current table.

    The streaming aggregation keeps, per deal, the latest edit seen so far
    (state grows with the number of deals, not with the feed).  Each
    micro-batch appends only the deals whose latest edit may have changed to an
    edit log, so a batch costs what it carries, not the size of the table.
    The current table is the snapshot with, per deal, the latest logged edit
    applied; since that is a `max`, a batch replayed after a failure (appended
    twice) changes nothing.  Every `batches_per_version` batches, and when a run
    ends with the files at hand, that table is stored as a new version of
    `stream_deals`, so readers don't merge again and a run without end keeps
    it current too.
    """
    src = read_feed(spark, feed_dir, max_files)
    latest = src.groupBy("deal_id").agg(
        F.max(F.struct("changed_at", "update_id", "op", *EDIT_COLUMNS)).alias("e"))
    log_schema = T.StructType([T.StructField("deal_id", T.LongType()),
                               T.StructField("e", _edit_struct(latest))])

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.select("deal_id", "e"), EDIT_LOG)
        if (batch_id + 1) % batches_per_version == 0:
            store.write(current_stream_deals(store, base_deals, log_schema), STREAM_DEALS)

    _run(latest, log_batch, checkpoint, "update", available_now)
    current = current_stream_deals(store, base_deals, log_schema)
    if not available_now:
        return current
    store.write(current, STREAM_DEALS)
    return store.read(STREAM_DEALS, current.schema)


EDIT_LOG = "stream_deal_edits"
STREAM_DEALS = "stream_deals"


def current_stream_deals(store: TableStore, base_deals: DataFrame, log_schema: T.StructType) -> DataFrame:
    """The snapshot with, per deal, the latest logged edit applied.

    The snapshot stays the base (it holds the notes that upserts keep, also
    for deals deleted and later re-inserted); the log reduces to one edit per
    deal with map-side combine, so reads cost the table plus the distinct
    edited deals.
    """
    log = store.read_appended(EDIT_LOG, log_schema)
    base = base_deals.select(*DEAL_COLUMNS)
    if log is None:
        return base
    return apply_edits(base, log.groupBy("deal_id").agg(F.max("e").alias("e")))


def _upsert_keyed(store: TableStore, name: str, keys: list[str], checkpoint: str):
    """Replace the stored rows whose keys a batch has; null keys equal each other."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(name, batch_id, checkpoint):
            return
        batch = batch.persist()  # read twice below; its stateful work must run once
        try:
            current = store.read(name)
            if current is None:
                merged = batch
            else:
                new = batch.select(*(F.col(k).alias(f"_{k}") for k in keys))
                same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
                merged = current.join(new, same, "left_anti").unionByName(batch)
            store.write(merged, name, batch_id=batch_id, source=checkpoint)
        finally:
            batch.unpersist()
    return upsert


def stream_won_revenue_by_day(spark: SparkSession, feed_dir: str, store: TableStore, checkpoint: str,
                              max_files: int = 1, available_now: bool = True) -> DataFrame | None:
    """Daily totals of won edits by the UTC day they happened; stored totals updated per batch."""
    src = read_feed(spark, feed_dir, max_files).dropDuplicates(["update_id"])
    won = src.where((F.lower(F.trim("op")) == "upsert") & is_won())
    daily = won.groupBy(utc_day("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("won_edits"),
        F.sum("deal_value").cast(SUM_MONEY).alias("won_value"))
    _run(daily, _upsert_keyed(store, WON_BY_DAY, ["day"], checkpoint), checkpoint, "update", available_now)
    return store.read(WON_BY_DAY)


def stream_stage_change_counts(spark: SparkSession, feed_dir: str, store: TableStore, checkpoint: str,
                               max_files: int = 1, available_now: bool = True) -> DataFrame | None:
    """Hourly counts of edits per operation and resulting stage, by the hour they happened."""
    src = read_feed(spark, feed_dir, max_files).dropDuplicates(["update_id"])
    counts = src.groupBy(F.window("changed_at", "1 hour").start.alias("window_start"),
                         F.col("op"), canonical_stage().alias("stage")).agg(
        F.count(F.lit(1)).alias("edits"))
    upsert = _upsert_keyed(store, STAGE_COUNTS, ["window_start", "op", "stage"], checkpoint)
    _run(counts, upsert, checkpoint, "update", available_now)
    return store.read(STAGE_COUNTS)
