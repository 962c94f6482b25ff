"""The weekly sales report's result sheets and headline figures.

Each sheet is a lazy DataFrame; `dealscope.plans.weekly_report` stores the six
of them as one dated set of tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.measures import SUM_MONEY, is_won, money_mean, win_rate
from dealscope.functions.periods import in_range, month_start, year_bounds
from dealscope.functions.ranking import row_positions
from dealscope.model import SalesModel
from dealscope.operators.kpis import (
    region_order, rep_measures, won_by_program_name, won_by_region_state,
)


def report_monthly_revenue(m: SalesModel, as_of: dt.date) -> DataFrame:
    """Won revenue and deals per close month of as_of's year, labelled 'Jan 2025', in date order."""
    start, end = year_bounds(as_of)
    g = (m.deals.where(in_range("close_date", start, end) & is_won())
         .groupBy(month_start("close_date").alias("_month"))
         .agg(F.sum("deal_value").cast(SUM_MONEY).alias("revenue"),
              F.count(F.lit(1)).alias("deals")))
    return g.orderBy("_month").select(F.date_format("_month", "MMM yyyy").alias("month"),
                                      "revenue", "deals")


def report_by_program(m: SalesModel) -> DataFrame:
    """All-time won revenue, deals and the whole-number mean deal per program name."""
    g = won_by_program_name(m.deals, m.programs)
    return (g.select("program_name", "revenue", "deals",
                     money_mean(F.col("revenue"), F.col("valued"), 0).alias("avg_deal"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("program_name").asc_nulls_first()))


def report_by_region(m: SalesModel, n: int = 8) -> DataFrame:
    """The n account (region, state) pairs with the most all-time won revenue."""
    return won_by_region_state(m).select("region", "state", "revenue", "deals") \
        .orderBy(*region_order()).limit(n)


def report_rep_performance(m: SalesModel) -> DataFrame:
    """Won deals, won revenue and win rate per rep id, highest revenue first."""
    g = rep_measures(m.deals).join(
        m.reps.select("rep_id", F.col("full_name").alias("rep")), "rep_id")
    return (g.select("rep_id", "rep", "won", "revenue",
                     win_rate(F.col("won"), F.col("lost")).alias("win_rate"))
            .orderBy(F.col("revenue").desc(), F.col("rep_id").asc()))


def recent_order():
    """Close date descending with nulls last, then deal id descending."""
    return (F.col("close_date").desc_nulls_last(), F.col("deal_id").desc())


def joined_recent(m: SalesModel, n: int) -> DataFrame:
    """The n latest deals (close date descending, nulls last, deal id descending)
    that have a matching account and program.

    No client can have more than n deals in the answer, so only its n latest are
    joined with the accounts.  Spark applies that limit before the shuffle too,
    which keeps very large clients from filling a task.
    """
    d = (m.deals.where(F.col("client_id").isNotNull() & F.col("program_id").isNotNull())
         .select("deal_id", "client_id", "program_id", "rep_id", "deal_value", "close_date", "stage"))
    d = d.join(m.programs.select("program_id", F.col("program_name").alias("program")), "program_id")
    latest = Window.partitionBy("client_id").orderBy(*recent_order())
    d = d.withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") <= n).drop("_nth")
    return (d.join(m.accounts.select("client_id", "client_name", "region"), "client_id")
            .orderBy(*recent_order()).limit(n))


def recent_deals(m: SalesModel, n: int = 20) -> DataFrame:
    """The n deals with the latest close dates, any stage, with client, program and region."""
    return joined_recent(m, n).select("deal_id", "client_name", "program", "region",
                                       "deal_value", "close_date", "stage").orderBy(*recent_order())


def executive_kpis(m: SalesModel, as_of: dt.date) -> DataFrame:
    """Won revenue, won deals and revenue per won deal for as_of's calendar year; one row.

    Null values count as 0 in revenue but still count as deals, and every
    figure is 0 when there are no wins.
    """
    start, end = year_bounds(as_of)
    won = m.deals.where(in_range("close_date", start, end) & is_won())
    g = won.agg(F.coalesce(F.sum(F.coalesce(F.col("deal_value"), F.lit(0))), F.lit(0))
                .cast(SUM_MONEY).alias("total_rev"),
                F.count(F.lit(1)).alias("total_deals"))
    return g.select("total_rev", "total_deals",
                    F.when(F.col("total_deals") > 0,
                           F.col("total_rev").cast("double") / F.col("total_deals"))
                    .otherwise(F.lit(0.0)).alias("avg_deal"))


def format_report(df: DataFrame, money_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Presentation copy of a result: money as '$1,234' and headers in title case.

    `avg_deal` becomes 'Avg Deal'.  Rounding of money follows `format_number`
    (half to even), as spreadsheet formatting does.
    """
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in money_cols:
            c = F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, 0)))
        cols.append(c.alias(name.replace("_", " ").title()))
    return df.select(*cols)


def sheet_lines(sheet: str, table: DataFrame, order: list, above: int = 0) -> DataFrame:
    """A result as lines of text (sheet, line, cells): its headings, then its rows in `order`.

    The first line is number `above` + 1.  Keys that only tell rows apart are left out.
    """
    shown = [c for c in table.columns if c not in ("rep_id", "deal_id")]
    headings = table.sparkSession.range(1).select(
        F.lit(above + 1).cast("long").alias("line"), F.array(*(F.lit(c.replace("_", " ").title()) for c in shown)).alias("cells"))
    rows = row_positions(table, order, "_nth").select(
        (F.col("_nth") + above + 1).alias("line"),
        F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in shown)).alias("cells"))
    return headings.union(rows).select(F.lit(sheet).alias("sheet"), "line", "cells")


def headline_lines(sheet: str, kpis: DataFrame, win_rate_pct: DataFrame) -> DataFrame:
    """Two lines: the names of the headline figures, and their values as readers see them."""
    values = format_report(kpis, ["total_rev", "avg_deal"]).crossJoin(win_rate_pct).select(
        "Total Rev", F.col("Total Deals").cast("string"), "Avg Deal",
        F.concat(F.col("win_rate").cast("decimal(20,1)").cast("string"), F.lit("%")))
    lines = F.array(F.array(*map(F.lit, ("Total Revenue (YTD)", "Deals Closed", "Avg Deal Size", "Win Rate"))),
                    F.array(*(F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in values.columns)))
    return values.select(F.posexplode(lines).alias("line", "cells")).select(
        F.lit(sheet).alias("sheet"), (F.col("line") + 1).cast("long").alias("line"), "cells")
