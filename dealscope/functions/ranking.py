"""Global ranks without a single-task window.

`Window.orderBy(...)` with no partition moves every row into one task.  The
helpers here rank the distinct keys instead: the keys are range-partitioned
into ordered buckets, each bucket is ranked on its own, and per-bucket offsets
(one row per bucket) turn local ranks into global ones.  Equal keys always land
in the same bucket, so ties are exact, and a hot key is collapsed to one row
before any sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.joins import skew_join
from dealscope.sources.store import checkpoint_root


def _buckets(df: DataFrame, buckets: int | None) -> int:
    """Bucket count: as given, else the session's shuffle parallelism."""
    if buckets:
        return buckets
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(value)) if str(value).isdigit() else 200


def _bucketed(ranged: DataFrame) -> DataFrame:
    """Tag range-partitioned rows with their bucket and materialize them once.

    Range bounds come from sampling the input, which is only repeatable when
    the input's row order is; the bucket sizes and the numbering must see the
    same assignment, so the tagged rows are reliably checkpointed (to the
    session's checkpoint folder) and both read that copy.
    """
    checkpoint_root(ranged.sparkSession)
    return ranged.withColumn("_b", F.spark_partition_id()).checkpoint()


def in_buckets(df: DataFrame, order: list[Column], buckets: int | None = None) -> DataFrame:
    """The rows in ordered ranges, numbered by column `_b`; a key with very many rows spans several."""
    return _bucketed(df.repartitionByRange(_buckets(df, buckets), *order))


def rank_keys(df: DataFrame, key: str, descending: bool = False, out: str = "rank",
              buckets: int | None = None) -> DataFrame:
    """Attach `rank()` semantics to every row: 1 + rows whose key sorts strictly first.

    Null keys sort last in both directions.
    """
    order: Column = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_last()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranged = _bucketed(counts.repartitionByRange(_buckets(df, buckets), order))
    per_bucket = ranged.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = per_bucket.withColumn(
        "_off",
        F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    local = Window.partitionBy("_b").orderBy(order)
    ranked = (ranged.join(F.broadcast(offsets.select("_b", "_off")), "_b")
              .withColumn(out, (F.lit(1) + F.col("_off") + F.coalesce(
                  F.sum("_n").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).cast("long"))
              .select(key, out))
    # Back to the rows: non-null keys by a join that splits a hot (much repeated) key,
    # the null key (at most one ranked row) by a broadcast.
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    valued = skew_join(df.where(F.col(key).isNotNull()), ranked.where(F.col(key).isNotNull()), key,
                       salt_by=row_hash)
    nulls = df.where(F.col(key).isNull()).crossJoin(
        F.broadcast(ranked.where(F.col(key).isNull()).select(out)))
    return valued.unionByName(nulls.select(*valued.columns))


def dense_index(df: DataFrame, key: str, out: str = "idx", buckets: int | None = None) -> DataFrame:
    """0-based consecutive position of each row by a unique, non-null key (ascending)."""
    return rank_keys(df, key, descending=False, out=out, buckets=buckets).withColumn(
        out, F.col(out) - 1)


def row_positions(df: DataFrame, order: list[Column], out: str = "pos", buckets: int | None = None) -> DataFrame:
    """1-based position of every row in the total order `order` (which must be unique per row).

    Rows are range-partitioned on `order` into ordered buckets, each bucket is
    numbered locally and per-bucket offsets (one row per bucket) make the
    numbers global.  A key with very many rows spans several buckets, so no
    task holds more than its bucket's share.
    """
    ranged = in_buckets(df, order, buckets)
    sizes = ranged.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    local = Window.partitionBy("_b").orderBy(*order)
    return (ranged.join(F.broadcast(offsets.select("_b", "_off")), "_b")
            .withColumn(out, (F.col("_off") + F.row_number().over(local)).cast("long"))
            .drop("_b", "_off"))


def with_predecessor(df: DataFrame, key: str, order: list[str], cols: list[str], prefix: str = "prev_",
                     buckets: int | None = None) -> DataFrame:
    """Each row with the given columns of the previous row of the same key (null on a key's first row).

    Equivalent to `lag(...).over(Window.partitionBy(key).orderBy(*order))`, but
    taken inside ordered buckets, so a key holding a large share of the rows is
    spread over many tasks.  A bucket's first row gets the last row of the bucket
    before it.  `order` must make rows of a key unique.
    """
    sort = [F.col(key), *map(F.col, order)]
    ranged = in_buckets(df, sort, buckets)
    row = F.struct(F.col(key).alias("_key"), *map(F.col, cols))
    last = ranged.groupBy("_b").agg(F.max_by(row, F.struct(*sort)).alias("_last"))  # one row per bucket
    carried = last.select("_b", F.lag("_last").over(Window.orderBy("_b")).alias("_carried"))
    before = F.lag(row).over(Window.partitionBy("_b").orderBy(*sort))
    j = ranged.join(F.broadcast(carried), "_b").withColumn("_before", F.coalesce(before, "_carried"))
    same = F.col("_before._key").eqNullSafe(F.col(key))
    return j.select(*df.columns, *[F.when(same, F.col(f"_before.{c}")).alias(prefix + c) for c in cols])


def last_before(df: DataFrame, key: str, order: list[str], value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Each row with the latest non-null `value` among the earlier rows of its key (null if there is none).

    An as-of join once both sides are united: rows with a value are what the others look up.  Rows are dealt
    into ordered buckets, and what a key has in earlier buckets is carried on, so a key holding a large share of the
    rows is spread over many tasks.  `order` must make rows of a key unique.
    """
    ranged = in_buckets(df, [F.col(key), *map(F.col, order)], buckets)
    # Only the first and the last key of a bucket can go on in another one.
    ends = ranged.groupBy("_b").agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    last = F.max_by(F.when(F.col(value).isNotNull(), F.struct(value)), F.when(F.col(value).isNotNull(), F.struct(*order)))
    along = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.join(F.broadcast(ends), "_b").where((F.col(key) == F.col("_low")) | (F.col(key) == F.col("_high")))
               .groupBy("_b", key).agg(last.alias("_last"))
               .select("_b", key, F.last("_last", ignorenulls=True).over(along).alias("_carried")))
    inside = Window.partitionBy("_b", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_own", F.last(value, ignorenulls=True).over(inside))
            .join(F.broadcast(carried), ["_b", key], "left")
            .select(*df.columns, F.coalesce("_own", f"_carried.{value}").alias(out)))
