"""The deal change feed: de-duplication, merging into the deals table, time
travel, arrival monitoring and stage-transition (Markov chain) analysis.

Every feed row is the full image of a deal after an edit.  Copies of a row
share its update_id and are identical, so "the last edit per deal" is a plain
`max` over (changed_at, update_id, ...) structs: it is map-side combinable,
unaffected by copies and by arrival order, and a hot deal never needs its
edits gathered in one place.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions.measures import LOST, WON, canonical_stage
from dealscope.functions.ranking import in_buckets, with_predecessor
from dealscope.model import DEALS

EDIT_COLUMNS = ("client_id", "program_id", "rep_id", "deal_value", "stage", "close_date", "created_at")
DEAL_COLUMNS = tuple(f.name for f in DEALS.fields)


def dedupe_deal_updates(feed: DataFrame) -> DataFrame:
    """The feed with each update_id once.

    Rows sharing an update_id are identical copies, so `distinct` (a hash
    aggregation over all columns, combined map-side) keeps exactly one of each.
    """
    return feed.distinct()


def is_delete(c="op"):
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c)) == "delete"


def latest_edits(feed: DataFrame) -> DataFrame:
    """Per deal_id, its last edit by changed_at then update_id: columns deal_id, e (struct)."""
    return feed.groupBy("deal_id").agg(
        F.max(F.struct("changed_at", "update_id", "op", *EDIT_COLUMNS)).alias("e"))


def apply_edits(deals: DataFrame, latest: DataFrame) -> DataFrame:
    """Deals after their latest edits: deletes remove, upserts replace all but notes.

    Deals absent from the feed pass unchanged; upserts of absent deals insert
    them with null notes.
    """
    j = deals.join(latest, "deal_id", "full_outer")
    edited = F.col("e").isNotNull()
    keep = ~edited | ~is_delete(F.col("e.op"))
    cols = [F.col("deal_id")]
    for c in DEAL_COLUMNS[1:]:
        if c in EDIT_COLUMNS:
            cols.append(F.when(edited, F.col(f"e.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.where(keep).select(*cols)


def merge_deal_updates(deals: DataFrame, feed: DataFrame) -> DataFrame:
    """The deals table after the whole change feed (latest edit per deal wins)."""
    return apply_edits(deals, latest_edits(feed))


def utc_timestamp(t: dt.datetime) -> "F.Column":
    """A timestamp literal for an instant, independent of the session time zone."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))


DEFAULT_AS_OF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def deal_state_as_of(deals: DataFrame, feed: DataFrame, t: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every deal as it stood at instant t: the snapshot plus edits changed at or before t."""
    return merge_deal_updates(deals, feed.where(F.col("changed_at") <= utc_timestamp(t)))


def deal_history(deals: DataFrame, feed: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every state of every deal with the time it held: the snapshot row, then each upsert.

    `valid_from` is null for the snapshot row and `valid_to` for the current state; a delete ends a state
    and adds none.  States are numbered inside ordered buckets, and what a deal has in earlier and later
    buckets is added, so a deal with very many edits is spread over many tasks.
    """
    edits = dedupe_deal_updates(feed).select("deal_id", "changed_at", "update_id", (~is_delete()).alias("kept"), *EDIT_COLUMNS)
    first = deals.select("deal_id", F.lit(None).cast("timestamp").alias("changed_at"),
                         F.lit(None).cast("long").alias("update_id"), F.lit(True).alias("kept"), *EDIT_COLUMNS)
    order = ["changed_at", "update_id"]  # nulls, and so the snapshot, come first
    states = in_buckets(first.unionByName(edits), [F.col("deal_id"), *map(F.col, order)], buckets)

    # Only the first and the last deal of a bucket can go on in another one.
    ends = states.groupBy("_b").agg(F.min("deal_id").alias("low"), F.max("deal_id").alias("high"))
    along = Window.partitionBy("deal_id").orderBy("_b")
    parts = (states.join(F.broadcast(ends), "_b").where("deal_id = low or deal_id = high")
             .groupBy("deal_id", "_b").agg(F.count_if("kept").alias("n"), F.min(F.struct(*order)).alias("start"))
             .select("deal_id", "_b", F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                     F.lead("start.changed_at").over(along).alias("after")))
    inside = Window.partitionBy("_b", "deal_id").orderBy(*order)
    nth = F.count_if("kept").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (states.join(F.broadcast(parts), ["deal_id", "_b"], "left")
            .withColumn("version", F.coalesce("before", F.lit(0)) + nth)
            .withColumn("valid_to", F.coalesce(F.lead("changed_at").over(inside), "after"))
            .where("kept").select("deal_id", "version", *EDIT_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to"))


def utc_day(c) -> "F.Column":
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def feed_lateness_by_day(feed: DataFrame) -> DataFrame:
    """Per UTC arrival day: edits, late edits (over an hour), worst delay, redelivered ids."""
    per_id = feed.groupBy("update_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("ingested_at", "changed_at")).alias("r"))
    delay = F.floor((F.unix_micros("r.ingested_at") - F.unix_micros("r.changed_at"))
                    / F.lit(1_000_000)).cast("long")
    rows = per_id.select(utc_day("r.ingested_at").alias("day"), delay.alias("delay"), "copies")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("delay") > 3600).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("copies") > 1).alias("redelivered"))


def transition_stage(c="stage"):
    """Stage spelling used in transition analysis: standard names, trimmed others, 'Unknown' for null."""
    return F.coalesce(canonical_stage(c), F.lit("Unknown"))


def _stage_sequences(deals: DataFrame, feed: DataFrame) -> DataFrame:
    """Entries (deal_id, s, src, changed_at, update_id): the snapshot stage (src 0), then upserts."""
    edits = (dedupe_deal_updates(feed).where(~is_delete())
             .select("deal_id", transition_stage().alias("s"), F.lit(1).alias("src"),
                     "changed_at", "update_id"))
    snap = deals.select("deal_id", transition_stage().alias("s"), F.lit(0).alias("src"),
                        F.lit(None).cast("timestamp").alias("changed_at"),
                        F.lit(None).cast("long").alias("update_id"))
    return snap.unionByName(edits)


def stage_transition_counts(deals: DataFrame, feed: DataFrame) -> DataFrame:
    """Counts of consecutive stage pairs over each deal's snapshot stage and ordered upserts.

    The predecessor of each entry comes from global positions (see
    `with_predecessor`), so a deal with a huge number of edits is not held
    by one task.
    """
    seq = with_predecessor(_stage_sequences(deals, feed), "deal_id", ["src", "changed_at", "update_id"], ["s"])
    return (seq.where(F.col("prev_s").isNotNull())
            .groupBy(F.col("prev_s").alias("from_stage"), F.col("s").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("deal_id").alias("deals")))


_ABSORB_SCHEMA = T.StructType([T.StructField("stage", T.StringType()),
                               T.StructField("p_won", T.DoubleType())])


def stage_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Probability that a deal at each stage is eventually won, as an absorbing Markov chain.

    The input is the aggregated transition table, whose size is bounded by the
    stage vocabulary, so the small linear system is solved in one task.
    """
    moves = transitions.where(F.col("from_stage") != F.col("to_stage")).select(
        "from_stage", "to_stage", "transitions")
    won, lost = WON, LOST

    def absorb(pdf: pd.DataFrame) -> pd.DataFrame:
        """Minimal non-negative solution of p(s) = sum_t P(s, t) p(t), p(Won) = 1, p(Lost) = 0.

        Defined inside the operator so that it is shipped to the Python
        workers by value (numpy and pandas only).
        """
        stages = sorted(set(pdf["from_stage"]) | set(pdf["to_stage"]))
        leaving = pdf[~pdf["from_stage"].isin([won, lost])]
        out = {s: 0.0 for s in stages}
        if won in out:
            out[won] = 1.0
        totals = leaving.groupby("from_stage")["transitions"].sum()
        # States that can reach Closed Won along observed moves; the rest keep 0.
        reach = {won}
        changed = True
        while changed:
            changed = False
            for s, t in zip(leaving["from_stage"], leaving["to_stage"]):
                if t in reach and s not in reach:
                    reach.add(s)
                    changed = True
        live = [s for s in stages if s in totals.index and s in reach]
        if live:
            pos = {s: i for i, s in enumerate(live)}
            a = np.eye(len(live))
            b = np.zeros(len(live))
            for s, t, n in zip(leaving["from_stage"], leaving["to_stage"], leaving["transitions"]):
                if s not in pos:
                    continue
                p = float(n) / float(totals[s])
                if t == won:
                    b[pos[s]] += p
                elif t in pos:
                    a[pos[s], pos[t]] -= p
            for s, v in zip(live, np.linalg.solve(a, b)):
                out[s] = float(min(1.0, max(0.0, v)))
        return pd.DataFrame({"stage": list(out), "p_won": list(out.values())})

    return moves.groupBy(F.lit(0).alias("_g")).applyInPandas(absorb, _ABSORB_SCHEMA)


def stage_velocity(deals: DataFrame, feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long deals stay in each stage, from the ordered change feed.

    A deal's sequence is as in `stage_transition_counts` (snapshot stage, then
    upserts by changed_at and update_id).  A move is an entry whose stage
    differs from the previous entry's; it starts a stay in the new stage that
    ends at the deal's next move.  Per stage: completed_stays, avg_days (mean
    length in days), median_days (approximate, from a bounded-memory sketch,
    so a stage holding most stays never sorts them in one task) and
    open_stays (stays with no later move yet).  Predecessors come from global
    positions, so no deal's entries are gathered in one task.
    """
    seq = with_predecessor(_stage_sequences(deals, feed), "deal_id", ["src", "changed_at", "update_id"], ["s"])
    moves = seq.where(F.col("prev_s").isNotNull() & (F.col("prev_s") != F.col("s"))).select(
        "deal_id", "s", "changed_at", "update_id")
    steps = with_predecessor(moves, "deal_id", ["changed_at", "update_id"], ["s", "changed_at"], prefix="before_")
    completed = steps.where(F.col("before_s").isNotNull()).select(
        F.col("before_s").alias("stage"),
        ((F.unix_micros("changed_at") - F.unix_micros("before_changed_at"))
         / F.lit(86_400_000_000.0)).alias("days"))
    done = completed.groupBy("stage").agg(
        F.count(F.lit(1)).alias("completed_stays"), F.avg("days").alias("avg_days"),
        F.percentile_approx("days", 0.5, accuracy).alias("median_days"))
    started = moves.groupBy(F.col("s").alias("stage")).agg(F.count(F.lit(1)).alias("_moves"))
    j = started.join(done, "stage", "left")
    return j.select("stage", F.coalesce("completed_stays", F.lit(0)).cast("long").alias("completed_stays"),
                    "avg_days", "median_days",
                    (F.col("_moves") - F.coalesce("completed_stays", F.lit(0))).cast("long").alias("open_stays"))
