"""Datasets behind the sales dashboard: period and segment filters, KPI cards
with deltas, trends and year-over-year, revenue against target, top regions,
program mix, the cumulative funnel, acquisition and churn, the recent-deals
feed and the stored monthly KPI snapshot.

Periods are `(year, key)` pairs (see `dealscope.functions.periods`).  A deal
falls in a period by its close date unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.measures import (
    SUM_MONEY, cents, is_lost, is_won, money_mean, money_pct, pct, ratio_double, round_div,
    stage_key, win_rate,
)
from dealscope.functions.periods import (
    Period, in_period, month_spine, month_start, period_bounds, period_label, prior_period,
    spine_between,
)
from dealscope.model import SalesModel
from dealscope.operators.facts import monthly_deal_facts, range_cards
from dealscope.operators.kpis import won_by_program_name
from dealscope.operators.report import joined_recent, recent_order

DEFAULT_CARD_PERIODS: tuple[Period, ...] = ((2025, "Q1"), (2025, "Q2"), (2025, "Q3"), (2025, "H1"))


def deals_in_period(deals: DataFrame, period: Period) -> DataFrame:
    """Deals whose close date lies in the period (both ends included)."""
    return deals.where(in_period("close_date", period))


def segment_deals(m: SalesModel, program: str | None = None, industry: str | None = None) -> DataFrame:
    """Deals of one program name (every id carrying it) and/or one client industry.

    Both are exact matches; an omitted filter sets no condition.  Semi joins
    keep each deal once.
    """
    d = m.deals
    if program is not None:
        ids = m.programs.where(F.col("program_name") == F.lit(program)).select("program_id").distinct()
        d = d.join(ids, "program_id", "left_semi")
    if industry is not None:
        ids = m.accounts.where(F.col("industry") == F.lit(industry)).select("client_id").distinct()
        d = d.join(ids, "client_id", "left_semi")
    return d.select(*m.deals.columns)


def filter_segment(m: SalesModel, program: str | None = None, industry: str | None = None) -> SalesModel:
    """The model restricted to a segment's deals; dimensions stay whole."""
    return m.with_deals(segment_deals(m, program, industry))


def _period_rows(periods) -> list[tuple[str, dt.date, dt.date, int]]:
    return [(period_label(p), *period_bounds(p), i) for i, p in enumerate(periods)]


def kpi_cards(m: SalesModel, periods=DEFAULT_CARD_PERIODS) -> DataFrame:
    """Won revenue, client count, mean won deal and win rate per period (periods may overlap)."""
    c = range_cards(m.deals, m.accounts, _period_rows(periods))
    return c.orderBy("ord").select(F.col("label").alias("period"), "revenue", "clients",
                                   "avg_deal", "win_rate")


def _direction(delta):
    return F.when(delta > 0, "up").when(delta < 0, "down").otherwise("flat")


def _change_pct(cur, pri):
    """Exact percent change of two whole-number (or cents) quantities to one decimal."""
    return F.when(pri != 0, round_div((cur - pri).cast("decimal(28,0)") * 100, pri, 1))


def _mean_change_pct(s1, v1, s0, v0):
    """Percent change of the mean s1/v1 against s0/v0 (sums in cents), rounded once from exact numbers."""
    whole = lambda x: x.cast("decimal(38,0)")
    change, base = whole(s1 * v0) - whole(s0 * v1), whole(s0 * v1)
    # Tenths of a percent, half away from zero: (2000 * |change| + |base|) / (2 * |base|) without its remainder.
    top, bottom = whole(F.abs(change) * 2000) + F.abs(base), whole(F.abs(base) * 2)
    tenths = (whole(top - top % bottom) / bottom).cast("decimal(28,0)") * F.signum(change).cast("int") * F.signum(base).cast("int")
    return F.when((v1 > 0) & (v0 > 0) & (s0 != 0), (tenths / 10).cast("decimal(28,1)"))


def _compare(cards: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """One row per metric comparing label 'cur' against label 'pri' of a range_cards frame."""
    def pick(label, c):
        return F.max(F.when(F.col("label") == label, F.col(c)))

    wide = cards.agg(*[pick(lbl, c).alias(f"{lbl}_{c}")
                       for lbl in ("cur", "pri")
                       for c in ("revenue", "won_sum", "won", "valued", "lost", "clients",
                                 "avg_deal", "win_rate")])
    rows = []
    for i, metric in enumerate(metrics):
        if metric == "revenue":
            cur, pri = F.col("cur_revenue"), F.col("pri_revenue")
            delta = _change_pct(cents(cur), cents(pri))
        elif metric == "clients":
            cur, pri = F.col("cur_clients"), F.col("pri_clients")
            delta = _change_pct(cur, pri)
        elif metric == "deals_won":
            cur, pri = F.col("cur_won"), F.col("pri_won")
            delta = _change_pct(cur, pri)
        elif metric == "avg_deal":
            cur, pri = F.col("cur_avg_deal"), F.col("pri_avg_deal")
            delta = _mean_change_pct(cents(F.coalesce(F.col("cur_won_sum"), F.lit(0))), F.col("cur_valued"),
                                     cents(F.coalesce(F.col("pri_won_sum"), F.lit(0))), F.col("pri_valued"))
        elif metric == "win_rate":
            cur, pri = F.col("cur_win_rate"), F.col("pri_win_rate")
            delta = cur - pri
        else:
            raise ValueError(metric)
        rows.append(F.struct(F.lit(i).alias("ord"), F.lit(metric).alias("metric"),
                             cur.cast("double").alias("current_value"),
                             pri.cast("double").alias("prior_value"),
                             delta.cast("double").alias("delta")))
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.orderBy("ord").select("metric", "current_value", "prior_value", "delta",
                                     _direction(F.col("delta")).alias("direction"))


def kpi_deltas(m: SalesModel, period: Period = (2025, "Q3")) -> DataFrame:
    """Each card against the preceding period of the same kind (quarter, half, year).

    Win rate changes in points, the others in percent, both to one decimal.
    """
    prior = prior_period(period)
    rows = [("cur", *period_bounds(period), 0), ("pri", *period_bounds(prior), 1)]
    return _compare(range_cards(m.deals, m.accounts, rows),
                    ("revenue", "clients", "avg_deal", "win_rate"))


def _year_earlier(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:  # 29 February
        return d.replace(year=d.year - 1, day=28)


def kpi_yoy(m: SalesModel, as_of: dt.date = dt.date(2025, 10, 31)) -> DataFrame:
    """Year-to-date revenue, won deals, mean deal and win rate against the same span a year earlier."""
    cur = (dt.date(as_of.year, 1, 1), as_of)
    pri = (dt.date(as_of.year - 1, 1, 1), _year_earlier(as_of))
    rows = [("cur", *cur, 0), ("pri", *pri, 1)]
    return _compare(range_cards(m.deals, m.accounts, rows),
                    ("revenue", "deals_won", "avg_deal", "win_rate"))


def _month_rows(first: dt.date, months: int) -> list[tuple[str, dt.date, dt.date, int]]:
    rows = []
    for i in range(months):
        idx = first.year * 12 + first.month - 1 + i
        start = dt.date(idx // 12, idx % 12 + 1, 1)
        nxt = dt.date((idx + 1) // 12, (idx + 1) % 12 + 1, 1)
        rows.append((start.isoformat(), start, nxt - dt.timedelta(days=1), i))
    return rows


def kpi_trends(m: SalesModel, as_of: dt.date = dt.date(2025, 10, 31), n: int = 13) -> DataFrame:
    """The four card metrics for each of the n months ending with as_of's month, empty months included.

    `clients` is the running total of accounts created up to each month's end.
    """
    idx = as_of.year * 12 + as_of.month - 1 - (n - 1)
    first = dt.date(idx // 12, idx % 12 + 1, 1)
    c = range_cards(m.deals, m.accounts, _month_rows(first, n))
    return c.orderBy("ord").select(F.col("start").alias("month"), "revenue", "clients",
                                   "avg_deal", "win_rate")


def revenue_vs_target(m: SalesModel, targets: DataFrame, period: Period = (2025, "FY")) -> DataFrame:
    """Won revenue beside the monthly target for each month of the period, with attainment percent."""
    start, end = period_bounds(period)
    months = (end.year * 12 + end.month) - (start.year * 12 + start.month) + 1
    c = range_cards(m.deals, m.accounts, _month_rows(start, months))
    t = targets.where((F.col("month") >= F.lit(start)) & (F.col("month") <= F.lit(end)))
    j = c.join(t, c["start"] == t["month"], "left")
    return j.orderBy("ord").select(
        c["start"].alias("month"), "revenue", "target",
        F.when(F.col("target") != 0, money_pct(F.col("revenue"), F.col("target"), 1))
        .alias("attainment_pct"))


def top_regions_with_others(m: SalesModel, period: Period = (2025, "FY"), n: int = 5) -> DataFrame:
    """Top n account regions by won revenue in the period, then one 'Others' row.

    Others gathers the remaining regions and the null region and appears only
    when it holds a joined deal.  pct_of_max is relative to the largest output
    row, as a whole percent.
    """
    won = m.deals.where(in_period("close_date", period) & is_won() & F.col("client_id").isNotNull())
    per_client = won.groupBy("client_id").agg(
        F.sum(F.coalesce(F.col("deal_value"), F.lit(0))).alias("revenue"),
        F.count(F.lit(1)).alias("deals"))
    by_region = (per_client.join(m.accounts.select("client_id", "region"), "client_id")
                 .groupBy("region")
                 .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.sum("deals").alias("deals")))
    order = (F.col("revenue").desc(), F.col("region"))
    best = by_region.where(F.col("region").isNotNull()).orderBy(*order).limit(n)
    top = best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "region", "revenue")  # n rows
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("revenue", "deals")]
    rest = by_region.agg(*sums).alias("every").crossJoin(F.broadcast(best.agg(*sums).alias("best")))  # one row each
    others = rest.where("every.deals > best.deals").select(
        F.lit(n + 1).alias("position"), F.lit("Others").alias("region"),
        (F.col("every.revenue") - F.col("best.revenue")).cast(SUM_MONEY).alias("revenue"))
    out = top.unionByName(others)
    biggest = F.max("revenue").over(Window.partitionBy())
    return (out.select("position", "region", "revenue",
                       F.when(biggest != 0, money_pct(F.col("revenue"), biggest, 0)).alias("pct_of_max"))
            .orderBy("position"))


FUNNEL = ("Lead", "Qualified", "Proposal", "Negotiation", "Closed Won")


def funnel_conversion(m: SalesModel, period: Period = (2025, "FY")) -> DataFrame:
    """Deals created in the period that reached at least each stage, Lead to Closed Won.

    A deal's level is its current stage's place in FUNNEL; every other stage
    (lost, unknown, null) counts as Lead only.  One pass of conditional counts.
    """
    d = m.deals.where(in_period("created_at", period))
    key = stage_key()
    level = F.coalesce(
        F.array_position(F.array(*[F.lit(s.lower()) for s in FUNNEL]), key).cast("int"), F.lit(0))
    level = F.greatest(level, F.lit(1))
    counts = d.agg(*[F.count_if(level >= i).alias(f"r{i}") for i in range(1, 6)])
    rows = [F.struct(F.lit(i).alias("position"), F.lit(s).alias("stage"),
                     F.col(f"r{i}").alias("reached")) for i, s in enumerate(FUNNEL, start=1)]
    out = counts.select(F.col("r1").alias("_leads"), F.explode(F.array(*rows)).alias("r"))
    return out.select(F.col("r.position").cast("int").alias("position"), "r.stage",
                      F.col("r.reached").cast("long").alias("reached"),
                      pct(F.col("r.reached"), F.col("_leads"), 1).alias("pct_of_leads")) \
        .orderBy("position")


def churn_dates(m: SalesModel) -> DataFrame:
    """Inactive accounts dated by their latest deal close date, else their creation date.

    Accounts with neither date are left out; a null is_active is not churn.
    """
    last_close = (m.deals.where(F.col("client_id").isNotNull() & F.col("close_date").isNotNull())
                  .groupBy("client_id").agg(F.max("close_date").alias("last_close")))
    inactive = m.accounts.where(F.col("is_active") == F.lit(False)).select("client_id", "created_at")
    return (inactive.join(last_close, "client_id", "left")
            .select("client_id", F.coalesce("last_close", "created_at").alias("churn_date"))
            .where(F.col("churn_date").isNotNull()))


def client_acquisition(m: SalesModel, period: Period | None = None) -> DataFrame:
    """New and churned accounts per month ('yyyy-MM'), optionally inside one period."""
    new = m.accounts.where(F.col("created_at").isNotNull()).select(
        F.col("created_at").alias("d"), F.lit(1).alias("new"), F.lit(0).alias("churn"))
    churn = churn_dates(m).select(F.col("churn_date").alias("d"), F.lit(0).alias("new"),
                                  F.lit(1).alias("churn"))
    events = new.unionByName(churn)
    if period is not None:
        events = events.where(in_period("d", period))
    return (events.groupBy(F.date_format("d", "yyyy-MM").alias("month"))
            .agg(F.sum("new").cast("long").alias("new_clients"),
                 F.sum("churn").cast("long").alias("churned"))
            .orderBy("month"))


def recent_deals_feed(m: SalesModel, n: int = 10) -> DataFrame:
    """The n latest deals with client, program, region, rep and a Won/Lost/In Progress status.

    The rep is a left join applied after the top n is chosen, because it can
    neither drop nor repeat a deal.
    """
    top = joined_recent(m, n)
    status = F.when(is_won(), "Won").when(is_lost(), "Lost").otherwise("In Progress")
    j = top.join(m.reps.select("rep_id", F.col("full_name").alias("rep")), "rep_id", "left")
    return j.select("deal_id", F.col("client_name").alias("client"), "program", "region",
                    "deal_value", "close_date", status.alias("status"), "rep").orderBy(*recent_order())


def monthly_kpi_snapshot(m: SalesModel) -> DataFrame:
    """The monthly_kpis table: one row per month from the first to the last dated activity.

    Months come from deal close dates and account creation dates; empty months
    are present with zero counts.  kpi_id is yyyyMM.
    """
    facts = monthly_deal_facts(m.deals)
    new = (m.accounts.where(F.col("created_at").isNotNull())
           .groupBy(month_start("created_at").alias("month")).agg(F.count(F.lit(1)).alias("new_clients")))
    churn = (churn_dates(m).groupBy(month_start("churn_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("churned")))
    return kpi_rows(facts.join(new, "month", "full_outer").join(churn, "month", "full_outer"))


def kpi_rows(months: DataFrame) -> DataFrame:
    """The monthly_kpis rows from the figures of each month, empty months between the first and the last included.

    Figures: won_sum, valued (won deals with a value), won, lost, new_clients and churned; null counts as 0.
    """
    span = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.where(F.col("lo").isNotNull()).select(
        F.explode(spine_between(F.col("lo"), F.col("hi"))).alias("month"))
    j = spine.join(months, "month", "left")
    return j.select(
        (F.year("month") * 100 + F.month("month")).cast("long").alias("kpi_id"),
        F.col("month").alias("month_year"),
        F.coalesce(F.col("won_sum"), F.lit(0)).cast(SUM_MONEY).alias("total_revenue"),
        F.coalesce("new_clients", F.lit(0)).cast("long").alias("new_clients"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        F.coalesce("won", F.lit(0)).cast("long").alias("deals_won"),
        F.coalesce("lost", F.lit(0)).cast("long").alias("deals_lost"),
        money_mean(F.col("won_sum"), F.col("valued"), 2).cast("decimal(16,2)").alias("avg_deal_size"),
    )


def program_mix(m: SalesModel, period: Period = (2025, "FY")) -> DataFrame:
    """Share of won revenue per program name within the period, as whole percents."""
    g = won_by_program_name(deals_in_period(m.deals, period), m.programs)
    total = F.sum("revenue").over(Window.partitionBy())
    return g.select("program_name", "revenue", money_pct(F.col("revenue"), total, 0).alias("pct_share"))


def segment_kpi_cards(m: SalesModel, period: Period = (2025, "Q3")) -> DataFrame:
    """Card metrics for one period computed separately for every program name."""
    won, lost = is_won(), is_lost()
    per_id = (deals_in_period(m.deals, period).where(F.col("program_id").isNotNull())
              .groupBy("program_id")
              .agg(F.sum(F.when(won, F.col("deal_value"))).alias("won_sum"),
                   F.count_if(won).alias("won"),
                   F.count_if(won & F.col("deal_value").isNotNull()).alias("valued"),
                   F.count_if(lost).alias("lost")))
    g = (m.programs.select("program_id", "program_name").join(per_id, "program_id", "left")
         .groupBy("program_name")
         .agg(F.sum("won_sum").alias("won_sum"),
              F.coalesce(F.sum("won"), F.lit(0)).cast("long").alias("deals_won"),
              F.coalesce(F.sum("valued"), F.lit(0)).alias("valued"),
              F.coalesce(F.sum("lost"), F.lit(0)).alias("lost")))
    return g.select("program_name",
                    F.coalesce(F.col("won_sum"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
                    "deals_won",
                    ratio_double(F.col("won_sum"), F.col("valued")).alias("avg_deal"),
                    win_rate(F.col("deals_won"), F.col("lost")).alias("win_rate"))


def quarterly_target_attainment(m: SalesModel, targets: DataFrame) -> DataFrame:
    """Won revenue against the summed monthly targets of each quarter that has a target."""
    t = (targets.groupBy(F.year("month").alias("yr"), F.quarter("month").alias("qtr"))
         .agg(F.sum("target").cast("decimal(24,2)").alias("target"),
              F.count(F.lit(1)).alias("target_months")))
    facts = monthly_deal_facts(m.deals)
    rev = (facts.groupBy(F.year("month").alias("yr"), F.quarter("month").alias("qtr"))
           .agg(F.sum("won_sum").alias("won_sum")))
    j = t.join(rev, ["yr", "qtr"], "left")
    revenue = F.coalesce(F.col("won_sum"), F.lit(0)).cast(SUM_MONEY)
    return j.select("yr", "qtr", "target", "target_months", revenue.alias("revenue"),
                    F.when(F.col("target") != 0, money_pct(revenue, F.col("target"), 1))
                    .alias("attainment_pct"))


def rolling_12m_revenue(deals: DataFrame) -> DataFrame:
    """Monthly won revenue with the trailing twelve-month total and year-over-year change.

    Months run from the first to the last won close month with gaps filled;
    the window runs over that month spine, which grows with the calendar span.
    """
    facts = (deals.where(is_won() & F.col("close_date").isNotNull())
             .groupBy(month_start("close_date").alias("month"))
             .agg(F.sum("deal_value").alias("won_sum")))
    spine = (facts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(spine_between(F.col("lo"), F.col("hi"))).alias("month")))
    j = spine.join(facts, "month", "left").select(
        "month", F.coalesce("won_sum", F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    w = Window.orderBy("month")
    j = j.select("month", "revenue",
                 F.sum("revenue").over(w.rowsBetween(-11, 0)).cast("decimal(24,2)").alias("trailing_12m"),
                 F.lag("revenue", 12).over(w).alias("_prev"))
    return j.select("month", "revenue", "trailing_12m",
                    F.when(F.col("_prev") != 0,
                           money_pct(F.col("revenue") - F.col("_prev"), F.col("_prev"), 1))
                    .alias("yoy_pct")).orderBy("month")


def smoothed_revenue_forecast(deals: DataFrame, as_of: dt.date = dt.date(2025, 10, 31),
                              alpha: float = 0.3, horizon: int = 3) -> DataFrame:
    """Exponentially smoothed monthly won revenue through as_of, then a flat forecast.

    The month series (bounded by the calendar span) is folded in order with a
    higher-order `aggregate`, which evaluates the recurrence
    level = alpha * revenue + (1 - alpha) * previous level inside the JVM.
    """
    last = dt.date(as_of.year, as_of.month, 1)
    facts = (deals.where(is_won() & F.col("close_date").isNotNull()
                         & (F.col("close_date") < F.add_months(F.lit(last), 1)))
             .groupBy(month_start("close_date").alias("month"))
             .agg(F.sum("deal_value").alias("won_sum")))
    spine = (facts.agg(F.min("month").alias("lo"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(spine_between(F.col("lo"), F.lit(last))).alias("month")))
    series = spine.join(facts, "month", "left").select(
        "month", F.coalesce("won_sum", F.lit(0)).cast(SUM_MONEY).alias("revenue"))
    a = F.lit(float(alpha))
    folded = series.agg(F.array_sort(F.collect_list(F.struct("month", "revenue"))).alias("s")).select(
        F.aggregate(
            "s", F.array().cast("array<struct<month:date,revenue:decimal(22,2),level:double>>"),
            lambda acc, x: F.concat(acc, F.array(F.struct(
                x["month"].alias("month"), x["revenue"].alias("revenue"),
                F.when(F.size(acc) == 0, x["revenue"].cast("double"))
                .otherwise(a * x["revenue"].cast("double")
                           + (F.lit(1.0) - a) * F.element_at(acc, -1)["level"]).alias("level"))))
        ).alias("levels"))
    hist = folded.select(F.explode("levels").alias("r")).select(
        "r.month", "r.revenue", "r.level", F.lit(False).alias("is_forecast"))
    if horizon <= 0:
        return hist.orderBy("month")
    final = folded.where(F.size("levels") > 0).select(
        F.element_at("levels", -1)["month"].alias("m0"), F.element_at("levels", -1)["level"].alias("lv"))
    fc = final.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"), "m0", "lv").select(
        F.add_months("m0", F.col("k")).alias("month"), F.lit(None).cast(SUM_MONEY).alias("revenue"),
        F.col("lv").alias("level"), F.lit(True).alias("is_forecast"))
    return hist.unionByName(fc).orderBy("month")


def pipeline_coverage(m: SalesModel, targets: DataFrame, as_of: dt.date = dt.date(2025, 10, 31),
                      months: int = 3) -> DataFrame:
    """Open pipeline against the target still to win, for as_of's month and the next ones.

    For each of `months` calendar months starting with as_of's month: open
    deals (stage neither Closed Won nor Closed Lost, null included) expected to
    close in the month; won revenue of the month closed on or before as_of;
    the month's target and the part of it not yet won; and coverage, 100 x
    open value / remaining target to one decimal (null unless something
    remains to win).
    """
    first = dt.date(as_of.year, as_of.month, 1)
    rows = _month_rows(first, months)
    start, end = rows[0][1], rows[-1][2]
    won, lost = is_won(), is_lost()
    d = m.deals.where((F.col("close_date") >= F.lit(start)) & (F.col("close_date") <= F.lit(end)))
    is_open = ~won & ~lost
    facts = d.groupBy(month_start("close_date").alias("month")).agg(
        F.count_if(is_open).alias("open_deals"),
        F.sum(F.when(is_open, F.col("deal_value"))).alias("open_value"),
        F.sum(F.when(won & (F.col("close_date") <= F.lit(as_of)), F.col("deal_value"))).alias("won_sum"))
    spine = month_spine(m.deals.sparkSession, first, months)
    t = targets.where((F.col("month") >= F.lit(start)) & (F.col("month") <= F.lit(end)))
    j = spine.join(facts, "month", "left").join(t, "month", "left")
    won_to_date = F.coalesce(F.col("won_sum"), F.lit(0)).cast(SUM_MONEY)
    open_value = F.coalesce(F.col("open_value"), F.lit(0)).cast(SUM_MONEY)
    remaining = (F.col("target") - won_to_date).cast("decimal(24,2)")
    return j.select("month", "target", won_to_date.alias("won_to_date"),
                    F.coalesce("open_deals", F.lit(0)).cast("long").alias("open_deals"),
                    open_value.alias("open_value"), remaining.alias("remaining_target"),
                    F.when(remaining > 0, money_pct(open_value, remaining, 1)).alias("coverage_pct")) \
        .orderBy("month")


def industry_kpi_cards(m: SalesModel, period: Period = (2025, "Q3")) -> DataFrame:
    """Card metrics for one period computed separately for every client industry.

    One row per industry value of accounts exactly as stored (null is a value
    of its own); its deals are those of its accounts closing in the period.
    Deals are reduced per client before the join to accounts, so a client with
    a large share of the deals is combined map-side.
    """
    won, lost = is_won(), is_lost()
    per_client = (deals_in_period(m.deals, period).where(F.col("client_id").isNotNull())
                  .groupBy("client_id")
                  .agg(F.sum(F.when(won, F.col("deal_value"))).alias("won_sum"),
                       F.count_if(won).alias("won"),
                       F.count_if(won & F.col("deal_value").isNotNull()).alias("valued"),
                       F.count_if(lost).alias("lost")))
    g = (m.accounts.select("client_id", "industry").join(per_client, "client_id", "left")
         .groupBy("industry")
         .agg(F.sum("won_sum").alias("won_sum"),
              F.coalesce(F.sum("won"), F.lit(0)).cast("long").alias("deals_won"),
              F.coalesce(F.sum("valued"), F.lit(0)).alias("valued"),
              F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"),
              F.count(F.lit(1)).alias("accounts")))
    return g.select("industry", "accounts",
                    F.coalesce(F.col("won_sum"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
                    "deals_won",
                    ratio_double(F.col("won_sum"), F.col("valued")).alias("avg_deal"),
                    win_rate(F.col("deals_won"), F.col("lost")).alias("win_rate"))
