"""Calendar periods (quarters, halves, years) and month spines.

A period is `(year, key)` with key Q1..Q4, H1, H2 or FY.  Bounds are Python
dates so that filters become literals Catalyst can push into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Period key -> (first month, number of months).
PERIOD_MONTHS = {
    "Q1": (1, 3), "Q2": (4, 3), "Q3": (7, 3), "Q4": (10, 3),
    "H1": (1, 6), "H2": (7, 6), "FY": (1, 12),
}

Period = tuple[int, str]


def _add_months(d: dt.date, months: int) -> dt.date:
    idx = d.year * 12 + (d.month - 1) + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def period_bounds(period: Period) -> tuple[dt.date, dt.date]:
    """First and last day (both inclusive) of a period."""
    year, key = int(period[0]), str(period[1]).upper()
    if key not in PERIOD_MONTHS:
        raise ValueError(f"unknown period key {key!r}; expected one of {sorted(PERIOD_MONTHS)}")
    first_month, n = PERIOD_MONTHS[key]
    start = dt.date(year, first_month, 1)
    end = _add_months(start, n) - dt.timedelta(days=1)
    return start, end


def period_label(period: Period) -> str:
    return f"{int(period[0])}-{str(period[1]).upper()}"


def prior_period(period: Period) -> Period:
    """The preceding period of the same kind: previous quarter, half or year."""
    year, key = int(period[0]), str(period[1]).upper()
    if key == "FY":
        return year - 1, "FY"
    kind, idx = key[0], int(key[1])
    last = 4 if kind == "Q" else 2
    return (year - 1, f"{kind}{last}") if idx == 1 else (year, f"{kind}{idx - 1}")


def in_range(c: Column | str, start: dt.date, end: dt.date) -> Column:
    """`start <= c <= end` with literal bounds (pushed down to Parquet)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(start)) & (c <= F.lit(end))


def in_period(c: Column | str, period: Period) -> Column:
    return in_range(c, *period_bounds(period))


def year_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def month_spine(spark: SparkSession, first: dt.date, months: int) -> DataFrame:
    """`months` consecutive first-of-month dates from `first`'s month."""
    first = dt.date(first.year, first.month, 1)
    return spark.range(months).select(
        F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))


def spine_between(lo: Column, hi: Column) -> Column:
    """Array of first-of-month dates from month `lo` to month `hi` inclusive."""
    return F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month"))


def ranges_frame(spark: SparkSession, rows: list[tuple[str, dt.date, dt.date, int]]) -> DataFrame:
    """A small frame of labelled date ranges (label, start, end, ord)."""
    schema = T.StructType([
        T.StructField("label", T.StringType(), False),
        T.StructField("start", T.DateType(), False),
        T.StructField("end", T.DateType(), False),
        T.StructField("ord", T.IntegerType(), False),
    ])
    return spark.createDataFrame(rows, schema)
