"""How many different clients won deals reach: a cube with exact counts, and small monthly summaries to combine."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.measures import SUM_MONEY, is_won
from dealscope.functions.periods import month_start
from dealscope.model import SalesModel

Span = tuple[dt.date, dt.date]
SPANS: tuple[Span, ...] = ((dt.date(2025, 1, 1), dt.date(2025, 3, 1)), (dt.date(2024, 11, 1), dt.date(2025, 2, 1)),
                           (dt.date(2021, 1, 1), dt.date(2025, 10, 1)))


def client_reach_cube(m: SalesModel) -> DataFrame:
    """Won deals, revenue and exact distinct clients by program, region and quarter, with all subtotals.

    `level` names the columns that a row is split by; the others are null.  A null region or quarter is a
    value of its own.  Deals without a program or account are left out.

    Each client is first reduced to one row per combination of program and quarter and per subtotal of these,
    which number at most a few hundred.  Clients are then counted as rows, so no set of clients is ever held
    together, and deals are combined per client before they are shuffled.
    """
    quarter = F.when(F.col("close_date").isNotNull(), F.concat_ws("-Q", F.year("close_date"), F.quarter("close_date")))
    won = (m.deals.where(is_won() & F.col("client_id").isNotNull()).groupBy("client_id", "program_id", quarter.alias("quarter"))
           .agg(F.count("*").alias("deals"), F.sum("deal_value").alias("revenue"))
           .join(m.programs.select("program_id", "program_name"), "program_id")
           .join(m.accounts.select("client_id", "region"), "client_id"))
    totals = [F.sum("deals").alias("deals"), F.sum("revenue").cast(SUM_MONEY).alias("revenue")]
    names = ("program_name", "region", "quarter")
    subsets = [["client_id", *some] for n in range(4) for some in combinations(names, n)]
    per_client = won.groupingSets(subsets, "client_id", *names).agg(
        *totals, *((F.grouping(name) == 0).alias(f"by_{name}") for name in names))
    by = [F.when(F.col(f"by_{name}"), F.lit(name.removesuffix("_name"))) for name in names]
    level = F.coalesce(F.nullif(F.concat_ws("+", *by), F.lit("")), F.lit("total"))
    return per_client.groupBy(level.alias("level"), *names).agg(*totals, F.count("*").alias("clients")).select(
        "level", *names, "deals", "revenue", "clients")


def monthly_clients(deals: DataFrame, precision: int = 14) -> DataFrame:
    """One summary per close month: won deals, and a sketch of their clients that can be united with others.

    A sketch takes up 2 to the power of `precision` bytes at most (16 KB), however many clients it covers.
    """
    won = deals.where(is_won() & F.col("close_date").isNotNull())
    return won.groupBy(month_start("close_date").alias("month")).agg(
        F.count("*").alias("deals_won"), F.hll_sketch_agg("client_id", precision).alias("clients"))


def clients_in_spans(summaries: DataFrame, spans: tuple[Span, ...] = SPANS) -> DataFrame:
    """Won deals and the estimated number of their clients for each span of months, from `monthly_clients` alone.

    Both months of a span are included, and spans may overlap.  The estimate is within about 2 %, and
    exact for small numbers.
    """
    asked = summaries.sparkSession.createDataFrame(
        [(a.replace(day=1), b.replace(day=1)) for a, b in spans], "first_month date, last_month date").distinct()
    inside = F.col("month").between(F.col("first_month"), F.col("last_month"))
    return (asked.join(summaries, inside, "left").groupBy("first_month", "last_month").agg(
        F.coalesce(F.sum("deals_won"), F.lit(0)).alias("deals_won"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients")), F.lit(0)).alias("approx_clients")))
