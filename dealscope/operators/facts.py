"""Pre-aggregated deal facts shared by the KPI, dashboard and snapshot operators.

Deals are reduced to one row per close day (or month) before anything else
touches them; the period logic then works on a few thousand rows whose count
grows with the calendar, not with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.measures import SUM_MONEY, is_lost, is_won, ratio_double, win_rate
from dealscope.functions.periods import in_range, month_start, ranges_frame


def daily_deal_facts(deals: DataFrame, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Per non-null close_date: won revenue (nulls ignored), won, valued won and lost counts."""
    d = deals.where(F.col("close_date").isNotNull())
    if start is not None and end is not None:
        d = d.where(in_range("close_date", start, end))
    won = is_won()
    return d.groupBy("close_date").agg(
        F.sum(F.when(won, F.col("deal_value"))).alias("won_sum"),
        F.count_if(won).alias("won"),
        F.count_if(won & F.col("deal_value").isNotNull()).alias("valued"),
        F.count_if(is_lost()).alias("lost"),
    )


def monthly_deal_facts(deals: DataFrame) -> DataFrame:
    """Per close month (first day): the same measures as `daily_deal_facts`."""
    won = is_won()
    return (deals.where(F.col("close_date").isNotNull())
            .groupBy(month_start("close_date").alias("month"))
            .agg(F.sum(F.when(won, F.col("deal_value"))).alias("won_sum"),
                 F.count_if(won).alias("won"),
                 F.count_if(won & F.col("deal_value").isNotNull()).alias("valued"),
                 F.count_if(is_lost()).alias("lost")))


def daily_new_accounts(accounts: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Accounts per non-null created_at day."""
    a = accounts.where(F.col("created_at").isNotNull())
    if end is not None:
        a = a.where(F.col("created_at") <= F.lit(end))
    return a.groupBy("created_at").agg(F.count(F.lit(1)).alias("n"))


def range_cards(deals: DataFrame, accounts: DataFrame,
                rows: list[tuple[str, dt.date, dt.date, int]]) -> DataFrame:
    """Card measures for each labelled date range `(label, start, end, ord)`.

    The ranges are parameters (one row per requested period), so their frame
    has a known, small size and is broadcast; the daily facts it is joined to
    have one row per day.  Output: label, ord, start, end, won_sum, won,
    valued, lost, clients, and the card values revenue, avg_deal and win_rate.
    """
    lo = min(r[1] for r in rows)
    hi = max(r[2] for r in rows)
    ranges = ranges_frame(deals.sparkSession, rows)
    facts = daily_deal_facts(deals, lo, hi)
    r = F.broadcast(ranges)
    in_r = (facts["close_date"] >= r["start"]) & (facts["close_date"] <= r["end"])
    sums = (facts.join(r, in_r, "inner").groupBy("label")
            .agg(F.sum("won_sum").cast(SUM_MONEY).alias("won_sum"),
                 F.sum("won").alias("won"), F.sum("valued").alias("valued"),
                 F.sum("lost").alias("lost")))
    acc = daily_new_accounts(accounts, hi)
    clients = (acc.join(r, acc["created_at"] <= r["end"], "inner").groupBy("label")
               .agg(F.sum("n").alias("clients")))
    out = (ranges.join(sums, "label", "left").join(clients, "label", "left")
           .select("label", "ord", "start", "end",
                   F.col("won_sum"),
                   F.coalesce("won", F.lit(0)).cast("long").alias("won"),
                   F.coalesce("valued", F.lit(0)).cast("long").alias("valued"),
                   F.coalesce("lost", F.lit(0)).cast("long").alias("lost"),
                   F.coalesce("clients", F.lit(0)).cast("long").alias("clients")))
    return out.select(
        "*",
        F.coalesce(F.col("won_sum"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        ratio_double(F.col("won_sum"), F.col("valued")).alias("avg_deal"),
        win_rate(F.col("won"), F.col("lost")).alias("win_rate"),
    )
