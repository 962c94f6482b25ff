"""What moved the figures between two dates: the value of open deals, and revenue by program, region, industry and rep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.measures import SUM_MONEY, cents, is_lost, is_won, round_div
from dealscope.functions.periods import Period, in_period, prior_period
from dealscope.model import SalesModel
from dealscope.operators.feed import deal_state_as_of

MOVEMENTS = ("open at start", "added", "reopened", "revalued", "won", "lost", "removed", "open at end")


def open_deals_bridge(deals: DataFrame, feed: DataFrame, t1: dt.datetime = dt.datetime(2025, 11, 1),
                      t2: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """How the value of open deals at t1 became that at t2 (UTC): position, movement, deals, amount.

    Every stage but Closed Won and Closed Lost is open, a null one too.  Won, lost and removed deals count
    with minus their value at t1, and a null value counts as 0, so the first seven amounts add up to the eighth.
    """
    def at(t: dt.datetime, name: str) -> DataFrame:
        value = F.coalesce("deal_value", F.lit(0))
        return deal_state_as_of(deals, feed, t).select("deal_id", F.struct(
            (~is_won() & ~is_lost()).alias("open"), is_won().alias("won"), value.alias("value")).alias(name))

    pairs = at(t1, "a").join(at(t2, "b"), "deal_id", "full_outer")
    was, is_open = (F.coalesce(F.col(f"{x}.open"), F.lit(False)) for x in "ab")
    before, after = F.col("a.value"), F.col("b.value")
    rows = {"open at start": (was, before), "added": (is_open & F.col("a").isNull(), after),
            "reopened": (is_open & ~was & F.col("a").isNotNull(), after), "revalued": (was & is_open & (before != after), after - before),
            "won": (was & F.col("b.won"), -before), "lost": (was & ~is_open & ~F.col("b.won"), -before),
            "removed": (was & F.col("b").isNull(), -before), "open at end": (is_open, after)}
    sums = pairs.agg(*(F.struct(F.count_if(when).alias("deals"), F.coalesce(F.sum(F.when(when, amount)), F.lit(0)).cast(SUM_MONEY).alias("amount"))
                       .alias(f"m{n}") for n, (when, amount) in enumerate(rows.values(), 1)))
    return sums.select(F.inline(F.array(*(F.struct(F.lit(n).alias("position"), F.lit(name).alias("movement"), f"m{n}.deals", f"m{n}.amount")
                                          for n, name in enumerate(MOVEMENTS, 1))))).orderBy("position")


def revenue_change_drivers(m: SalesModel, period: Period = (2025, "Q3")) -> DataFrame:
    """Why won revenue moved against the preceding period, by program, region, industry and rep.

    `from_count` is what the change in the number of deals would have made at the earlier mean value, to the
    cent; `from_size` is the rest.  Without earlier deals all of the change comes from their number.  Deals whose
    program or account is unknown have a row of their own with a null value, so each dimension adds up to the same.

    Deals are combined per client, program and rep before they meet accounts and programs.
    """
    now, before = in_period("close_date", period), in_period("close_date", prior_period(period))
    count = lambda when: F.count_if(when)
    revenue = lambda when: F.coalesce(F.sum(F.when(when, F.col("deal_value"))), F.lit(0)).cast(SUM_MONEY)
    won = m.deals.where(is_won() & (now | before)).groupBy("client_id", "program_id", "rep_id").agg(
        count(before).alias("deals_before"), count(now).alias("deals_after"),
        revenue(before).alias("revenue_before"), revenue(now).alias("revenue_after"))
    known = (won.join(m.programs.select("program_id", "program_name"), "program_id", "left")
             .join(m.accounts.select("client_id", "region", "industry"), "client_id", "left"))
    values = {"program": "program_name", "region": "region", "industry": "industry", "rep": "rep_id"}
    split = F.inline(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("value")) for name, c in values.items())))
    numbers = ["deals_before", "deals_after", "revenue_before", "revenue_after"]
    sums = known.select(split, *numbers).groupBy("dimension", "value").agg(
        *(F.sum(c).cast(SUM_MONEY if "revenue" in c else "long").alias(c) for c in numbers))
    change = F.col("revenue_after") - F.col("revenue_before")
    more = (F.col("deals_after") - F.col("deals_before")).cast("decimal(18,0)")
    by_count = F.when(F.col("deals_before") == 0, change).otherwise(
        round_div(more * cents("revenue_before"), F.col("deals_before") * F.lit(100), 2))
    return (sums.withColumn("change", change.cast(SUM_MONEY)).withColumn("from_count", by_count.cast(SUM_MONEY))
            .withColumn("from_size", (F.col("change") - F.col("from_count")).cast(SUM_MONEY)))
