"""Declared schemas of the sales tables and the `SalesModel` bundle.

Every table is read with the schema declared here and never inferred, so a
renamed or retyped column fails the job instead of silently changing results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

ACCOUNTS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

PROGRAMS = T.StructType([
    T.StructField("program_id", T.LongType()),
    T.StructField("program_name", T.StringType()),
    T.StructField("base_price", T.DecimalType(10, 2)),
    T.StructField("category", T.StringType()),
])

SALES_REPS = T.StructType([
    T.StructField("rep_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("hire_date", T.DateType()),
])

DEALS = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("program_id", T.LongType()),
    T.StructField("rep_id", T.LongType()),
    T.StructField("deal_value", MONEY),
    T.StructField("stage", T.StringType()),
    T.StructField("close_date", T.DateType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("notes", T.StringType()),
])

DEAL_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("deal_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("program_id", T.LongType()),
    T.StructField("rep_id", T.LongType()),
    T.StructField("deal_value", MONEY),
    T.StructField("stage", T.StringType()),
    T.StructField("close_date", T.DateType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Raw weekly export rows: every exported field is text; the file name and line
# number identify the row.
FLAT_DEALS = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("deal_value", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("close_date", T.StringType()),
    T.StructField("rep", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

TARGETS = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("target", T.DecimalType(14, 2)),
])

REP_QUOTAS = T.StructType([
    T.StructField("rep_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("quota", T.DecimalType(12, 2)),
])

ACCOUNT_REVIEWS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("reviewed_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

MONTHLY_KPIS = T.StructType([
    T.StructField("kpi_id", T.LongType()),
    T.StructField("month_year", T.DateType()),
    T.StructField("total_revenue", T.DecimalType(22, 2)),
    T.StructField("new_clients", T.LongType()),
    T.StructField("churned", T.LongType()),
    T.StructField("deals_won", T.LongType()),
    T.StructField("deals_lost", T.LongType()),
    T.StructField("avg_deal_size", T.DecimalType(16, 2)),
])

# The flat CSV layout written by exports and synthetic generation.
FLAT_EXPORT = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("deal_value", MONEY),
    T.StructField("stage", T.StringType()),
    T.StructField("close_date", T.DateType()),
    T.StructField("rep", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "programs": PROGRAMS,
    "sales_reps": SALES_REPS,
    "deals": DEALS,
    "deal_updates": DEAL_UPDATES,
    "flat_deals": FLAT_DEALS,
    "targets": TARGETS,
    "rep_quotas": REP_QUOTAS,
    "account_reviews": ACCOUNT_REVIEWS,
}

BASE_TABLES = ("accounts", "programs", "sales_reps", "deals")


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under a data folder of `<name>.parquet` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class SalesModel:
    """The four base tables of the star schema, plus optional monthly targets."""

    deals: DataFrame
    accounts: DataFrame
    programs: DataFrame
    reps: DataFrame
    targets: DataFrame | None = None

    def with_deals(self, deals: DataFrame) -> "SalesModel":
        return replace(self, deals=deals)


def load_model(spark: SparkSession, data_dir: str, with_targets: bool = True) -> SalesModel:
    """Lazily scan the base tables (and targets) of `data_dir` with declared types."""
    return SalesModel(
        deals=read_table(spark, data_dir, "deals"),
        accounts=read_table(spark, data_dir, "accounts"),
        programs=read_table(spark, data_dir, "programs"),
        reps=read_table(spark, data_dir, "sales_reps"),
        targets=read_table(spark, data_dir, "targets") if with_targets else None,
    )
