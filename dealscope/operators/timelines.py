"""What deals and clients went through over time: the funnel from real histories, repeat business and workload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.measures import is_lost, is_won, pct, stage_key
from dealscope.functions.ranking import last_before, with_predecessor
from dealscope.operators.dashboard import FUNNEL
from dealscope.operators.feed import dedupe_deal_updates, is_delete, utc_day

SNAPSHOT_DAY = dt.date(2025, 10, 31)


def funnel_from_history(deals: DataFrame, feed: DataFrame, first: dt.date = dt.date(2025, 9, 1),
                        last: dt.date = dt.date(2025, 9, 30), days: int = 90,
                        snapshot_day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """How many deals created from `first` to `last` reached each stage within `days`, and where the others were lost.

    A deal's states are its row in `deals`, entered on `snapshot_day`, and its upserts; a deal deleted later counts
    too.  Its creation date is that of its first state.  It reached the highest stage of its states
    in time, so a skipped stage is reached and falling back loses nothing; without such a state it
    is a Lead.  `lost` counts the deals that got no further than the stage and ended as Closed Lost.

    Edits are first reduced to one row per deal and day, so a deal with very many edits has few rows.
    """
    edits = dedupe_deal_updates(feed).where(~is_delete()).select(
        "deal_id", utc_day("changed_at").alias("entered"), F.struct(F.lit(1).alias("src"), "changed_at", "update_id").alias("at"),
        "stage", "created_at")
    start = deals.select("deal_id", F.lit(snapshot_day).alias("entered"), F.struct(
        F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("update_id")).alias("at"),
        "stage", "created_at")
    level = F.coalesce(F.array_position(F.array(*(F.lit(s.lower()) for s in FUNNEL)), stage_key()).cast("int"), F.lit(0))
    daily = start.union(edits).groupBy("deal_id", "entered").agg(
        F.max(level).alias("level"), F.min(F.struct("at", "created_at")).alias("earliest"),
        F.max(F.struct("at", is_lost().alias("lost"))).alias("latest"))
    created = F.min("earliest").over(Window.partitionBy("deal_id"))["created_at"]  # at most one row per day
    in_time = F.date_diff("entered", "created") <= days
    reached = (daily.withColumn("created", created).where(F.col("created").between(first, last)).groupBy("deal_id")
               .agg(F.greatest(F.max(F.when(in_time, F.col("level"))), F.lit(1)).alias("level"),
                    F.coalesce(F.max(F.when(in_time, F.col("latest")))["lost"], F.lit(False)).alias("lost")))
    steps = range(1, len(FUNNEL) + 1)
    counts = reached.agg(*(F.count_if(F.col("level") >= n).alias(f"r{n}") for n in steps),
                         *(F.count_if((F.col("level") == n) & F.col("lost")).alias(f"l{n}") for n in steps))
    rows = F.array(*(F.struct(F.lit(n).alias("position"), F.lit(s).alias("stage"), F.col(f"r{n}").alias("reached"),
                              pct(F.col(f"r{n}"), F.col("r1")).alias("pct_of_leads"), F.col(f"l{n}").alias("lost"))
                     for n, s in zip(steps, FUNNEL)))
    return counts.select(F.inline(rows)).orderBy("position")


def repeat_business(deals: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every deal with the client's latest win before the deal was created, if there is one.

    A win is a Closed Won deal with a close date; of wins on one day the greatest deal_id counts as the
    latest.  A deal is never its own predecessor, even where its close date lies before its creation, so each win
    brings along the win before it.  Deals and wins are put in order together and looked up in ranges,
    so a client with a large share of all deals is spread over many tasks.
    """
    known = deals.where(F.col("client_id").isNotNull())
    wins = known.where(is_won() & F.col("close_date").isNotNull()).select("client_id", F.col("close_date").alias("day"), "deal_id")
    wins = with_predecessor(wins, "client_id", ["day", "deal_id"], ["day", "deal_id"], buckets=buckets)
    # On the same day deals come first: a win on the day of creation doesn't count.
    asked = known.where("created_at is not null").select(
        "client_id", F.col("created_at").alias("day"), F.lit(0).alias("is_win"), "deal_id", F.lit(None).alias("win"))
    events = asked.unionByName(wins.select("client_id", "day", F.lit(1).alias("is_win"), "deal_id",
                                           F.struct("day", "deal_id", "prev_day", "prev_deal_id").alias("win")))
    found = last_before(events, "client_id", ["day", "is_win", "deal_id"], "win", "found", buckets).where("is_win = 0")
    own = F.col("found.deal_id") == F.col("deal_id")
    pick = lambda name: F.when(own, F.col(f"found.prev_{name}")).otherwise(F.col(f"found.{name}"))
    with_win = found.select("deal_id", "client_id", F.col("day").alias("created_at"),
                            pick("deal_id").alias("last_win_id"), pick("day").alias("last_win_date"))
    without = deals.where("client_id is null or created_at is null").select(
        "deal_id", "client_id", "created_at", F.lit(None).cast("long"), F.lit(None).cast("date"))
    return with_win.union(without).withColumn("days_since_win", F.date_diff("created_at", "last_win_date"))


def peak_open_deals_by_rep(deals: DataFrame, as_of: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """The most deals that each rep had open on one day, when that was, for how long, and how many are open on `as_of`.

    A won or lost deal was open from its creation through the day before it closed; any other is open from
    its creation on.  Closed deals without a close date and deals without a creation date are left out.

    Starts and ends are first added up per rep and day, so the running sums have one row per day at most.
    """
    closed = is_won() | is_lost()
    starts = deals.where(F.col("rep_id").isNotNull() & (F.col("created_at") <= F.lit(as_of))
                         & (~closed | (F.col("close_date") > F.col("created_at"))))
    ends = F.when(closed & (F.col("close_date") <= F.lit(as_of)), F.struct(F.col("close_date").alias("day"), F.lit(-1).alias("n")))
    changes = starts.select("rep_id", F.inline(F.array_compact(F.array(
        F.struct(F.col("created_at").alias("day"), F.lit(1).alias("n")), ends))))
    daily = changes.groupBy("rep_id", "day").agg(F.sum("n").alias("n"))
    along = Window.partitionBy("rep_id").orderBy("day")
    spans = daily.select(
        "rep_id", "day", F.sum("n").over(along).alias("open"),
        F.date_diff(F.coalesce(F.lead("day").over(along), F.date_add(F.lit(as_of), 1)), "day").alias("days"))
    by_number = spans.groupBy("rep_id", "open").agg(F.min("day").alias("first"), F.sum("days").alias("days"), F.max("day").alias("last"))
    peak = F.max(F.struct("open", "first", "days"))
    return by_number.groupBy("rep_id").agg(peak.alias("peak"), F.max_by("open", "last").alias("open_now")).select(
        "rep_id", F.col("peak.open").alias("peak_open"), F.col("peak.first").alias("first_peak_day"),
        F.col("peak.days").alias("peak_days"), "open_now")
