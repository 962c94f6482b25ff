"""Bursts of activity in the deal change feed: edits of one deal that come close together.

An edit that arrives too long after it was made belongs to no burst and goes to a table of its own.  So once the
feed has come far enough, a burst can't grow any more; its edits are forgotten and only the burst is kept.  Should
files come out of order all the same, readers join bursts that turn out to be close together.

Each micro-batch adds its edits to those of the bursts that are still open.  Finished bursts and late edits are
appended to tables whose readers ignore repeated rows, and the open bursts are stored with the number of the
batch, so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.sources.store import TableStore
from dealscope.streaming.feed_stream import _run, read_feed

OPEN, FINISHED, LATE = "open_edit_bursts", "edit_bursts", "late_edits"
_BURST = "deal_id long, burst_start timestamp, burst_end timestamp, edits long, first_update long"
_OPEN = f"{_BURST}, members array<struct<changed_at:timestamp,update_id:long>>, arrived timestamp"


def joined(parts: DataFrame, gap: dt.timedelta, *more: Column) -> DataFrame:
    """The longest runs of each deal's edits or bursts in which each starts at most `gap` after the end of those before."""
    along = Window.partitionBy("deal_id").orderBy("burst_start", "first_update")
    before = F.max("burst_end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("burst_start") - before > F.lit(gap), F.lit(True))
    return parts.withColumn("starts", starts.cast("int")).withColumn("nth", F.sum("starts").over(along)).groupBy("deal_id", "nth").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("edits").alias("edits"),
        F.min("first_update").alias("first_update"), *more).drop("nth")


def stream_edit_bursts(spark: SparkSession, feed_dir: str, store: TableStore, checkpoint: str, max_files: int = 1,
                       gap: dt.timedelta = dt.timedelta(hours=24), late_after: dt.timedelta = dt.timedelta(days=3),
                       available_now: bool = True) -> DataFrame:
    """All bursts so far, finished or not: deal_id, burst_start, burst_end, edits.  `late_edits` gives the rest.

    Rows with the same update_id count once, and deletes count as edits.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(OPEN, batch_id, checkpoint):
            return
        late = F.col("ingested_at") - F.col("changed_at") > F.lit(late_after)
        store.append(batch.where(late).distinct(), LATE)
        before = store.read(OPEN) if store.current_path(OPEN) else spark.createDataFrame([], _OPEN)
        arrived = before.agg(F.max("arrived").alias("t")).union(batch.agg(F.max("ingested_at"))).agg(F.max("t").alias("arrived"))
        edits = before.select("deal_id", F.inline("members")).union(batch.where(~late).select("deal_id", "changed_at", "update_id"))
        single = edits.distinct().select("*", F.col("changed_at").alias("burst_start"), F.col("changed_at").alias("burst_end"),
                                         F.lit(1).alias("edits"), F.col("update_id").alias("first_update"))
        members = F.collect_list(F.struct("changed_at", "update_id")).alias("members")  # of a few days
        found = joined(single, gap, members).crossJoin(F.broadcast(arrived)).persist()  # `arrived` is one row
        try:
            can_grow = F.col("burst_end") + F.lit(gap + late_after) >= F.col("arrived")
            store.append(found.where(~can_grow).drop("members", "arrived"), FINISHED)
            store.write(found.where(can_grow), OPEN, batch_id=batch_id, source=checkpoint)
        finally:
            found.unpersist()

    _run(read_feed(spark, feed_dir, max_files), add, checkpoint, "append", available_now)
    return current_bursts(spark, store, gap)


def current_bursts(spark: SparkSession, store: TableStore, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Finished bursts and those that may still grow."""
    none = spark.createDataFrame([], _BURST)
    finished, still_open = store.read_appended(FINISHED, none.schema), store.read(OPEN)
    every = (finished or none).distinct().union((still_open or none).select(*none.columns))
    return joined(every, gap).drop("first_update")


def late_edits(store: TableStore, like: DataFrame) -> DataFrame:
    """Edits that arrived too late for any burst, each once; `like` has the feed's columns."""
    return (store.read_appended(LATE, like.schema) or like.limit(0)).distinct()
