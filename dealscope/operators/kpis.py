"""Core sales KPIs: revenue by month, program and region, the stage pipeline,
rep win rates, month-over-month growth, the quarterly summary, account
acquisition, rep ranking, cohorts and the revenue drill-down.

"Won" means the stage, trimmed and compared ignoring case, is Closed Won; an
inner join to a dimension drops deals whose key is null or has no row there.
Deals are aggregated per dimension key before they are joined, so only one row
per key crosses the join and a hot key is combined map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.measures import (
    SUM_MONEY, canonical_stage, is_lost, is_won, money_pct, pct, pipeline_position, ratio_double,
    win_rate,
)
from dealscope.functions.periods import in_range, month_start, year_bounds
from dealscope.functions.ranking import rank_keys
from dealscope.model import SalesModel


def won_deals(deals: DataFrame) -> DataFrame:
    return deals.where(is_won())


def revenue_by_month(m: SalesModel, as_of: dt.date) -> DataFrame:
    """Won revenue and deal count per close month ('yyyy-MM') of as_of's calendar year.

    The whole year counts, so wins dated after as_of are included.
    """
    start, end = year_bounds(as_of)
    won = m.deals.where(in_range("close_date", start, end) & is_won())
    return (won.groupBy(F.date_format("close_date", "yyyy-MM").alias("month"))
            .agg(F.sum("deal_value").cast(SUM_MONEY).alias("total_revenue"),
                 F.count(F.lit(1)).alias("deals_closed"))
            .orderBy("month"))


def won_by_program_name(deals: DataFrame, programs: DataFrame) -> DataFrame:
    """Won deals per program name: revenue (nulls ignored), deal count, valued count."""
    per_id = (won_deals(deals).where(F.col("program_id").isNotNull())
              .groupBy("program_id")
              .agg(F.sum("deal_value").alias("revenue"), F.count(F.lit(1)).alias("deals"),
                   F.count("deal_value").alias("valued")))
    return (per_id.join(programs.select("program_id", "program_name"), "program_id")
            .groupBy("program_name")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.sum("deals").alias("deals"), F.sum("valued").alias("valued")))


def revenue_by_program(m: SalesModel) -> DataFrame:
    """All-time won revenue, deal count and percent share per program name.

    Program ids sharing a name merge.  The share is of the total over all
    joined programs, to one decimal; revenue descending, then name.
    """
    g = won_by_program_name(m.deals, m.programs)
    total = F.sum("revenue").over(Window.partitionBy())
    return (g.select("program_name", "revenue", F.col("deals").alias("deal_count"),
                     money_pct(F.col("revenue"), total, 1).alias("pct_share"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("program_name").asc_nulls_first()))


def won_by_client(deals: DataFrame, value_null_as_zero: bool = False) -> DataFrame:
    """Per non-null client_id: won revenue, won deals and valued won deals."""
    value = F.coalesce(F.col("deal_value"), F.lit(0)) if value_null_as_zero else F.col("deal_value")
    return (won_deals(deals).where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.sum(value).alias("revenue"), F.count(F.lit(1)).alias("deals"),
                 F.count("deal_value").alias("valued")))


def won_by_region_state(m: SalesModel) -> DataFrame:
    per_client = won_by_client(m.deals)
    return (per_client.join(m.accounts.select("client_id", "region", "state"), "client_id")
            .groupBy("region", "state")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.sum("deals").alias("deals"), F.sum("valued").alias("valued")))


def region_order():
    """Revenue descending (nulls last), then region and state ascending (nulls first)."""
    return (F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first(),
            F.col("state").asc_nulls_first())


def revenue_by_region(m: SalesModel, n: int = 10) -> DataFrame:
    """Top n account (region, state) pairs by all-time won revenue, with deals and mean deal."""
    g = won_by_region_state(m)
    return (g.select("region", "state", "revenue", "deals",
                     ratio_double(F.col("revenue"), F.col("valued")).alias("avg_deal"))
            .orderBy(*region_order()).limit(n))


def deals_by_stage(m: SalesModel, as_of: dt.date) -> DataFrame:
    """Deals created in as_of's year per current stage, in pipeline order.

    Known stages take their standard spelling.  Stages outside the six
    pipeline stages (In Progress, other spellings, null) come first.
    """
    start, end = year_bounds(as_of)
    d = m.deals.where(in_range("created_at", start, end)).withColumn("stage", canonical_stage())
    g = d.groupBy("stage").agg(F.count(F.lit(1)).alias("deal_count"),
                               F.sum("deal_value").cast(SUM_MONEY).alias("pipeline_value"),
                               F.avg("deal_value").cast("double").alias("avg_deal"))
    return g.orderBy(pipeline_position("stage"), F.col("stage").asc_nulls_first())


def rep_measures(deals: DataFrame) -> DataFrame:
    """Per non-null rep_id: won, lost, total deals and won revenue (null values as 0)."""
    won = is_won()
    return (deals.where(F.col("rep_id").isNotNull()).groupBy("rep_id")
            .agg(F.count_if(won).alias("won"), F.count_if(is_lost()).alias("lost"),
                 F.count(F.lit(1)).alias("total"),
                 F.sum(F.when(won, F.coalesce(F.col("deal_value"), F.lit(0))).otherwise(F.lit(0)))
                 .cast(SUM_MONEY).alias("revenue")))


def win_rate_by_rep(m: SalesModel) -> DataFrame:
    """Won, lost and total deals, win rate and won revenue per rep id."""
    g = rep_measures(m.deals).join(
        m.reps.select("rep_id", F.col("full_name").alias("rep")), "rep_id")
    return (g.select("rep_id", "rep", "won", "lost", "total",
                     win_rate(F.col("won"), F.col("lost")).alias("win_rate_pct"),
                     F.col("revenue").alias("total_revenue"))
            .orderBy(F.col("win_rate_pct").desc_nulls_last(), F.col("rep_id").asc()))


def mom_growth(m: SalesModel) -> DataFrame:
    """Monthly won revenue against the previous listed month, with percent growth.

    Months without wins are not filled, so growth compares with the previous
    row.  Deals without a close date form the null month, which sorts first.
    """
    monthly = (won_deals(m.deals)
               .groupBy(F.date_format("close_date", "yyyy-MM").alias("month"))
               .agg(F.sum("deal_value").cast(SUM_MONEY).alias("revenue")))
    w = Window.orderBy(F.col("month").asc_nulls_first())
    prev = monthly.withColumn("prev_month_rev", F.lag("revenue").over(w))
    return (prev.select("month", "revenue", "prev_month_rev",
                        money_pct(F.col("revenue") - F.col("prev_month_rev"),
                                  F.col("prev_month_rev"), 1).alias("mom_growth_pct"))
            .orderBy(F.col("month").asc_nulls_first()))


def quarterly_summary(deals: DataFrame) -> DataFrame:
    """Won deals, revenue, mean deal and exact distinct clients per close quarter."""
    return (won_deals(deals)
            .groupBy(F.year("close_date").alias("yr"), F.quarter("close_date").alias("qtr"))
            .agg(F.count(F.lit(1)).alias("deals_won"),
                 F.sum("deal_value").cast(SUM_MONEY).alias("total_revenue"),
                 F.avg("deal_value").cast("double").alias("avg_deal_size"),
                 F.count_distinct("client_id").alias("unique_clients")))


def new_clients_by_month(accounts: DataFrame) -> DataFrame:
    """Accounts per creation month ('yyyy-MM'); null dates form the first row."""
    return (accounts.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_clients"))
            .orderBy(F.col("month").asc_nulls_first()))


def rank_reps(m: SalesModel) -> DataFrame:
    """Reps ranked by all-time won revenue; equal revenue shares a rank."""
    g = rep_measures(m.deals).join(
        m.reps.select("rep_id", F.col("full_name").alias("rep")), "rep_id")
    ranked = rank_keys(g.select("rep_id", "rep", "revenue"), "revenue", descending=True,
                       out="revenue_rank")
    return ranked.select("rep_id", "rep", "revenue", F.col("revenue_rank").cast("int"))


def cohort_trends(m: SalesModel) -> DataFrame:
    """Won revenue and active clients by account creation-month cohort and months elapsed.

    Wins are first reduced to one row per (client, close month), so each such
    row is one distinct active client of its cohort cell.
    """
    per = (won_deals(m.deals)
           .where(F.col("close_date").isNotNull() & F.col("client_id").isNotNull())
           .groupBy("client_id", month_start("close_date").alias("close_month"))
           .agg(F.sum("deal_value").alias("revenue")))
    acc = (m.accounts.where(F.col("created_at").isNotNull())
           .select("client_id", month_start("created_at").alias("cohort_month")))
    j = per.join(acc, "client_id")
    months = ((F.year("close_month") - F.year("cohort_month")) * 12
              + F.month("close_month") - F.month("cohort_month")).cast("int")
    return (j.groupBy("cohort_month", months.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_clients"),
                 F.sum("revenue").cast(SUM_MONEY).alias("revenue")))


def revenue_drilldown(m: SalesModel) -> DataFrame:
    """Won revenue and deals at total, region and region-state level (a rollup)."""
    per_client = won_by_client(m.deals)
    j = per_client.join(m.accounts.select("client_id", "region", "state"), "client_id")
    g = j.rollup("region", "state").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.sum("deals").cast("long").alias("deals"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "region")
             .otherwise("state"))
    return g.select(level.alias("level"), "region", "state", "revenue", "deals")


def client_revenue_summary(deals: DataFrame) -> DataFrame:
    """Per client id in deals: won, lost and open deals, won revenue, first and last win."""
    won, lost = is_won(), is_lost()
    won_close = F.when(won, F.col("close_date"))
    return (deals.where(F.col("client_id").isNotNull()).groupBy("client_id")
            .agg(F.count_if(won).alias("won_deals"), F.count_if(lost).alias("lost_deals"),
                 F.count_if(~won & ~lost).alias("open_deals"),
                 F.coalesce(F.sum(F.when(won, F.col("deal_value"))), F.lit(0))
                 .cast(SUM_MONEY).alias("won_revenue"),
                 F.min(won_close).alias("first_won_date"),
                 F.max(won_close).alias("last_won_date")))


def approx_top_clients_by_revenue(deals: DataFrame, k: int = 20) -> DataFrame:
    """The k clients with the most won revenue.

    Revenue is aggregated exactly per client (a distributed, spillable hash
    aggregation with map-side combine), then the top k are taken with a
    bounded per-partition heap (TakeOrderedAndProject); the estimate is exact.
    """
    per = (won_deals(deals).where(F.col("client_id").isNotNull() & F.col("deal_value").isNotNull())
           .groupBy("client_id").agg(F.sum("deal_value").cast(SUM_MONEY).alias("est_revenue")))
    return per.orderBy(F.col("est_revenue").desc(), F.col("client_id").asc()).limit(k)


def approx_unique_clients_by_quarter(deals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Won deals and a HyperLogLog++ estimate of distinct clients per close quarter."""
    return (won_deals(deals).where(F.col("close_date").isNotNull())
            .groupBy(F.year("close_date").alias("yr"), F.quarter("close_date").alias("qtr"))
            .agg(F.count(F.lit(1)).alias("deals_won"),
                 F.approx_count_distinct("client_id", rsd).alias("approx_clients")))


def deal_value_quantiles_by_program(deals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of won deal values per program id."""
    q = F.percentile_approx("deal_value", [0.5, 0.9, 0.99], accuracy)
    return (won_deals(deals)
            .where(F.col("program_id").isNotNull() & F.col("deal_value").isNotNull())
            .groupBy("program_id")
            .agg(F.count(F.lit(1)).alias("won_deals"), q.alias("_q"))
            .select("program_id", "won_deals",
                    *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def sales_cycle_by_program(deals: DataFrame) -> DataFrame:
    """Days from creation to close of won deals per program: count, mean, lower median.

    Cycles are first counted per (program, cycle length); the median is read
    off the cumulative histogram, so no program's deals are ever sorted as a
    whole.  Negative cycles are counted apart and left out of the statistics.
    """
    d = (won_deals(deals)
         .where(F.col("program_id").isNotNull() & F.col("created_at").isNotNull()
                & F.col("close_date").isNotNull())
         .select("program_id", F.datediff("close_date", "created_at").alias("cycle")))
    hist = d.groupBy("program_id", "cycle").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("program_id").orderBy("cycle")
    pos = hist.where(F.col("cycle") >= 0)
    pos = pos.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
             .withColumn("total", F.sum("n").over(Window.partitionBy("program_id")))
    stats = pos.groupBy("program_id").agg(
        F.sum("n").alias("won_deals"),
        (F.sum(F.col("cycle") * F.col("n")).cast("double") / F.sum("n")).alias("avg_days"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("cycle"))).cast("int").alias("median_days"))
    neg = (hist.groupBy("program_id")
           .agg(F.sum(F.when(F.col("cycle") < 0, F.col("n")).otherwise(0)).alias("negative_cycles")))
    return (neg.join(stats, "program_id", "left")
            .select("program_id", F.coalesce("won_deals", F.lit(0)).cast("long").alias("won_deals"),
                    "avg_days", "median_days", F.col("negative_cycles").cast("long")))


# Age bands of open deals, in days since creation: (label, lowest age, highest age or None).
AGE_BANDS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91-180", 91, 180), ("181+", 181, None))


def deal_aging(deals: DataFrame, as_of: dt.date = dt.date(2025, 10, 31)) -> DataFrame:
    """Open deals by stage and age band (days from creation to as_of).

    Open means the stage is neither Closed Won nor Closed Lost (null
    included); deals created after as_of or without a creation date are left
    out.  Per (stage, band): deals, open value (nulls ignored, 0 when none) and
    mean age in days.
    """
    age = F.datediff(F.lit(as_of), F.col("created_at"))
    band = None
    order = None
    for i, (label, lo, hi) in enumerate(AGE_BANDS, start=1):
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    d = deals.where(~is_won() & ~is_lost() & F.col("created_at").isNotNull()
                    & (F.col("created_at") <= F.lit(as_of)))
    return (d.groupBy(canonical_stage().alias("stage"), band.alias("age_band"), order.alias("band_order"))
            .agg(F.count(F.lit(1)).alias("deals"),
                 F.coalesce(F.sum("deal_value"), F.lit(0)).cast(SUM_MONEY).alias("open_value"),
                 F.avg(age).cast("double").alias("avg_age_days"))
            .select("stage", "age_band", F.col("band_order").cast("int"), "deals", "open_value",
                    "avg_age_days"))


def win_rate_by_program(m: SalesModel) -> DataFrame:
    """Won, lost and total deals, win rate and won revenue per program name.

    Deals are counted per program_id (map-side combined), joined to programs,
    and ids sharing a name merge.  Win rate is 100 x won / (won + lost) to one
    decimal, exact; revenue counts null values as 0.  Highest win rate first,
    then name.
    """
    won = is_won()
    per_id = (m.deals.where(F.col("program_id").isNotNull()).groupBy("program_id")
              .agg(F.count_if(won).alias("won"), F.count_if(is_lost()).alias("lost"),
                   F.count(F.lit(1)).alias("total"),
                   F.sum(F.when(won, F.coalesce(F.col("deal_value"), F.lit(0))).otherwise(F.lit(0)))
                   .alias("revenue")))
    g = (per_id.join(m.programs.select("program_id", "program_name"), "program_id")
         .groupBy("program_name")
         .agg(F.sum("won").cast("long").alias("won"), F.sum("lost").cast("long").alias("lost"),
              F.sum("total").cast("long").alias("total"),
              F.sum("revenue").cast(SUM_MONEY).alias("won_revenue")))
    return (g.select("program_name", "won", "lost", "total",
                     win_rate(F.col("won"), F.col("lost")).alias("win_rate_pct"), "won_revenue")
            .orderBy(F.col("win_rate_pct").desc_nulls_last(), F.col("program_name").asc_nulls_first()))


def rep_quota_attainment(deals: DataFrame, reps: DataFrame, quotas: DataFrame) -> DataFrame:
    """Won revenue per rep and calendar quarter against the sum of the rep's monthly quotas.

    One row per rep and quarter with at least one quota row; quotas of people who are no reps are left out.
    A month counts once, null quotas are ignored, and attainment is null without a quota above or below 0.
    """
    quarter = [F.year("month").alias("yr"), F.quarter("month").alias("qtr")]
    monthly = quotas.where("month is not null").groupBy("rep_id", "month").agg(F.max("quota").alias("quota"))
    due = monthly.groupBy("rep_id", *quarter).agg(F.sum("quota").cast(SUM_MONEY).alias("quota"),
                                                  F.count("quota").alias("quota_months"))
    won = (won_deals(deals).where("close_date is not null")
           .groupBy("rep_id", F.year("close_date").alias("yr"), F.quarter("close_date").alias("qtr"))
           .agg(F.sum("deal_value").alias("won")))
    revenue = F.coalesce("won", F.lit(0)).cast(SUM_MONEY)
    return (due.join(won, ["rep_id", "yr", "qtr"], "left")
            .join(reps.select("rep_id", F.col("full_name").alias("rep")), "rep_id")
            .select("rep_id", "rep", "yr", "qtr", "quota", "quota_months", revenue.alias("revenue"),
                    money_pct(revenue, F.col("quota")).alias("attainment_pct")))


def program_cross_sell(m: SalesModel) -> DataFrame:
    """For every two program names, how many clients have won deals of both.

    `share_pct` is the share of the first program's clients who hold the other too; `lift` compares the
    clients of both with what chance would give.  A client is reduced to its set of names before pairs
    are made, so pairs are bounded by the number of programs, not of deals.
    """
    names = m.programs.select("program_id", F.col("program_name").alias("name"))
    held = (won_deals(m.deals).where("client_id is not null").select("client_id", "program_id").distinct()
            .join(names, "program_id").groupBy("client_id").agg(F.collect_set("name").alias("names")))
    pairs = (held.select("names", F.explode("names").alias("program_name"))
             .select("program_name", F.explode("names").alias("other_program"))
             .groupBy("program_name", "other_program").agg(F.count("*").alias("both_clients")))
    single = pairs.where("program_name = other_program")  # one row per program name
    return (pairs.where("program_name != other_program")
            .join(single.select("program_name", F.col("both_clients").alias("clients")), "program_name")
            .join(single.select("other_program", F.col("both_clients").alias("_others")), "other_program")
            .crossJoin(F.broadcast(held.agg(F.count("*").alias("_all"))))
            .select("program_name", "other_program", "clients", "both_clients",
                    pct(F.col("both_clients"), F.col("clients")).alias("share_pct"),
                    (F.col("both_clients").cast("double") * F.col("_all") / (F.col("clients").cast("double") * F.col("_others")))
                    .alias("lift")))
