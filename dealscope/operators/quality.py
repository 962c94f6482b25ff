"""Data-quality jobs: schema-rule audit, duplicate accounts, and validation of raw
flat export rows.

The schema's keys, NOT NULL columns, foreign keys and VARCHAR lengths are not
enforced by Parquet or Spark, so they are checked here as counts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions.joins import skew_join
from dealscope.functions.measures import trim_ws
from dealscope.model import SalesModel

# Maximum lengths (in characters) of the schema's text columns.
MAX_LENGTHS = {
    "accounts": {"client_name": 150, "industry": 80, "region": 50, "state": 50, "country": 50},
    "programs": {"program_name": 100, "category": 50},
    "sales_reps": {"full_name": 100, "email": 150, "region": 50},
    "deals": {"stage": 30},
}
PRIMARY_KEYS = {"accounts": "client_id", "programs": "program_id", "sales_reps": "rep_id",
                "deals": "deal_id"}
NOT_NULL = {"accounts": ["client_name"], "programs": ["program_name"]}
FOREIGN_KEYS = (("client_id", "accounts"), ("program_id", "programs"), ("rep_id", "sales_reps"))


def _table_checks(df: DataFrame, table: str) -> DataFrame:
    """One pass over a table: key, not-null and length rule counts as rows."""
    pk = PRIMARY_KEYS[table]
    aggs: list[tuple[str, str, Column]] = [
        ("pk_null", pk, F.count_if(F.col(pk).isNull())),
        ("pk_duplicate", pk, F.count(pk) - F.count_distinct(pk)),
    ]
    for c in NOT_NULL.get(table, []):
        aggs.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, limit in MAX_LENGTHS[table].items():
        aggs.append(("max_length", c, F.count_if(F.char_length(c) > limit)))
    wide = df.agg(*[a.alias(f"c{i}") for i, (_, _, a) in enumerate(aggs)])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("violations"))
            for i, (rule, c, _) in enumerate(aggs)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _orphans(deals: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """Deal rows whose non-null `key` has no dimension row (deals pre-counted per key)."""
    per_key = deals.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(dim.select(key).distinct(), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("deals").alias("table_name"), F.lit("fk_orphan").alias("rule"),
        F.lit(key).alias("column_name"), "violations")


def audit_constraints(m: SalesModel) -> DataFrame:
    """Violation counts of every key, not-null, reference and length rule; zeros included."""
    tables = {"accounts": m.accounts, "programs": m.programs, "sales_reps": m.reps, "deals": m.deals}
    out = None
    for name, df in tables.items():
        part = _table_checks(df, name)
        out = part if out is None else out.unionByName(part)
    for key, dim in FOREIGN_KEYS:
        out = out.unionByName(_orphans(m.deals, key, tables[dim]))
    return out


def name_key_udf():
    """Company-name key as a pandas UDF: Unicode NFC, trimmed, inner white space
    collapsed, case-folded; accents are kept.  Vectorised per Arrow batch.

    The function is built here, not at module level, so it is shipped to the
    Python workers by value and needs only the standard library there.
    """
    def keys(names: pd.Series) -> pd.Series:
        def one(s):
            if s is None:
                return None
            return " ".join(unicodedata.normalize("NFC", s).split()).casefold()
        return names.map(one)

    return F.pandas_udf(keys, T.StringType())


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts that share a normalized name with another account.

    Groups are counted with an aggregation (map-side combined), then joined
    back, so a large group is never held by one task.
    """
    keyed = accounts.select("client_id", name_key_udf()(F.col("client_name")).alias("name_key"))
    groups = (keyed.groupBy("name_key")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("client_id").alias("keeper_id"))
              .where(F.col("group_size") >= 2))
    return skew_join(keyed, groups, "name_key", salt_by="client_id").select(
        "client_id", "name_key", "group_size", "keeper_id")


def consolidate_accounts(accounts: DataFrame, deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One account per normalized company name, and the deals moved to it.

    The smallest id stays.  Each other column takes the first non-null value in order of the ids.  The
    accounts also tell how many were merged and how many deals they hold.
    """
    key = F.coalesce(name_key_udf()(F.col("client_name")), F.concat(F.lit("\0"), F.col("client_id")))
    keyed = accounts.withColumn("name_key", key)
    values = [c for c in accounts.columns if c != "client_id"]
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("client_id", F.col(c).alias("v")))).alias(c) for c in values]
    merged = keyed.groupBy("name_key").agg(F.min("client_id").alias("company_id"), F.count("*").alias("merged_accounts"), *first)
    moved = (skew_join(keyed.select("client_id", "name_key"), merged.where("merged_accounts > 1"), "name_key", salt_by="client_id")
             .where("client_id != company_id").select("client_id", "company_id"))

    per_client = deals.where("client_id is not null").groupBy("client_id").agg(F.count("*").alias("n"))
    held = (per_client.join(moved, "client_id", "left").groupBy(F.coalesce("company_id", "client_id").alias("company_id"))
            .agg(F.sum("n").alias("deals")))
    companies = merged.join(held, "company_id", "left").select(
        F.col("company_id").alias("client_id"), *(F.col(f"{c}.v").alias(c) for c in values), "merged_accounts",
        F.coalesce("deals", F.lit(0)).cast("long").alias("deals"))
    new_id = F.coalesce("company_id", "client_id").alias("client_id")
    return companies, skew_join(deals, moved, "client_id", "left").select(
        *(new_id if c == "client_id" else c for c in deals.columns))


# --- flat export validation -------------------------------------------------

_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def clean_amount(c: Column | str) -> Column:
    """Raw amount text without '$', thousands commas and surrounding white space."""
    c = F.col(c) if isinstance(c, str) else c
    return trim_ws(F.regexp_replace(c, r"[$,]", ""))


def amount_is_valid(c: Column | str) -> Column:
    cleaned = clean_amount(c)
    return F.coalesce(cleaned.rlike(_AMOUNT), F.lit(False))


def _calendar_date(y: Column, mth: Column, d: Column) -> Column:
    """The date y-m-d when it exists in the calendar, else null (never raises)."""
    safe_m = F.least(F.greatest(mth, F.lit(1)), F.lit(12))
    last = F.dayofmonth(F.last_day(F.make_date(y, safe_m, F.lit(1))))
    ok = (mth >= 1) & (mth <= 12) & (d >= 1) & (d <= last)
    return F.when(ok, F.make_date(y, safe_m, F.least(F.greatest(d, F.lit(1)), last)))


def parse_flex_date(c: Column | str) -> Column:
    """A trimmed 'yyyy-MM-dd' or 'MM/dd/yyyy' text as a date; null when empty or invalid.

    Parsing is by pattern and calendar check, independent of session parser settings.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = trim_ws(c)

    def part(rx, i):
        return F.regexp_extract(t, rx, i).cast("int")

    iso = F.when(t.rlike(_ISO), _calendar_date(part(_ISO, 1), part(_ISO, 2), part(_ISO, 3)))
    us = F.when(t.rlike(_US), _calendar_date(part(_US, 3), part(_US, 1), part(_US, 2)))
    return F.coalesce(iso, us)


def date_is_invalid(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    t = trim_ws(c)
    return F.coalesce((t != "") & parse_flex_date(c).isNull(), F.lit(False))


def program_key(c: Column | str) -> Column:
    return F.lower(trim_ws(c))


def flag_flat_rows(flat: DataFrame, programs: DataFrame) -> DataFrame:
    """Every distinct (source_file, line_no) with its first failing check, or null reason.

    Rows sharing (source_file, line_no) are copies of one export line, so a
    plain `distinct` (a hash aggregation on all columns) removes the repeats.
    """
    rows = flat.distinct()
    known = programs.select(program_key("program_name").alias("_pkey")).distinct().withColumn(
        "_known", F.lit(True))
    j = rows.join(known, program_key(rows["program"]) == known["_pkey"], "left")
    reason = (F.when(~amount_is_valid("deal_value"), "bad_value")
              .when(date_is_invalid("close_date"), "bad_date")
              .when(F.col("_known").isNull(), "unknown_program"))
    return j.select(*rows.columns, reason.alias("reason"))


def quarantine_flat_deals(flat: DataFrame, programs: DataFrame) -> DataFrame:
    """Raw export rows that cannot be imported, with the first failed check as reason."""
    flagged = flag_flat_rows(flat, programs)
    return flagged.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "deal_id", "reason", "deal_value", "close_date", "program")
