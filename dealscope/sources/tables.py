"""Reading the base tables with declared schemas, and the catalog DDL.

`spark.read.schema(...)` trusts the declared schema: a column missing from the
files silently reads as null.  `check_columns` compares the declaration with
the files' own schema (footer metadata only) first, so a missing or retyped
column fails the job before any data is processed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.model import BASE_TABLES, MONTHLY_KPIS, SCHEMAS, read_table


class SchemaMismatch(ValueError):
    """A table's files lack a declared column or store it with another type."""


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return False
    return False


def check_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise SchemaMismatch unless every file of the table has each declared column with a readable type.

    Only the files' footers are read, several at a time.
    """
    def problems(file: str) -> list[str]:
        stored = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        return [f"{name}.{f.name} is missing in {file}" if f.name not in stored else
                f"{name}.{f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()} in {file}"
                for f in SCHEMAS[name].fields if f.name not in stored or not _compatible(f.dataType, stored[f.name])]

    with ThreadPoolExecutor(8) as pool:
        found = [p for own in pool.map(problems, read_table(spark, data_dir, name).inputFiles()) for p in own]
    if found:
        raise SchemaMismatch("; ".join(found[:20]))


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    check_columns(spark, data_dir, name)
    return read_table(spark, data_dir, name)


def load_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four base tables, each read with its declared schema.

    Fails (returns nothing) when a declared column is missing or mistyped.
    """
    parts = [read_checked(spark, data_dir, name).select(F.lit(name).alias("table_name"))
             for name in BASE_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, location: str | None = None,
                  folders: dict[str, str] | None = None) -> list[str]:
    """Create the database (if absent) and the five model tables as Parquet catalog tables.

    Existing tables are kept.  With `folders`, each table then holds the rows in its folder; those it
    held before stay where they are.  Returns the qualified table names.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    names = []
    for name, schema in [(n, SCHEMAS[n]) for n in BASE_TABLES] + [("monthly_kpis", MONTHLY_KPIS)]:
        table, at = f"`{database}`.`{name}`", ""
        if folders:
            at = " LOCATION '" + folders[name].replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{at}")
        if folders:
            spark.sql(f"ALTER TABLE {table} SET{at}")
            spark.catalog.refreshTable(table)
        names.append(f"{database}.{name}")
    return names


# Column defaults of the schema: accounts are in the USA and active unless stated.
DEFAULTS = {"accounts": {"country": "USA", "is_active": True}}


def append_rows(existing: DataFrame, new: DataFrame, key: str, order_by: list[str],
                defaults: dict | None = None) -> DataFrame:
    """Insert rows with serial keys and column defaults, as an auto-increment table would.

    New keys continue after the largest existing key, consecutively in
    `order_by` order; rows that tie get different keys.  Columns that `new` does not have take their default
    (or null); a column `new` does have keeps its values, nulls included.
    """
    from dealscope.functions.ranking import row_positions

    defaults = defaults or {}
    ranked = row_positions(new.withColumn("_tie", F.monotonically_increasing_id()),
                           [*map(F.col, order_by), F.col("_tie")], "_pos")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_max"))
    cols = []
    for f in existing.schema.fields:
        if f.name == key:
            cols.append((F.col("_max") + F.col("_pos")).cast(f.dataType).alias(key))
        elif f.name in new.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    added = ranked.crossJoin(F.broadcast(top)).select(*cols)
    return existing.unionByName(added)
