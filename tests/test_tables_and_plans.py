"""Catalog tables, serial-key inserts, report formatting and physical-plan properties."""

import tempfile
from decimal import Decimal

from dealscope.model import ACCOUNTS, PROGRAMS, load_model
from dealscope.operators import kpis, report
from dealscope.sources.tables import DEFAULTS, append_rows, create_tables


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_append_rows_assigns_serial_keys_and_defaults(spark):
    existing = spark.createDataFrame([(7, "Old", Decimal("1.00"), "X")], PROGRAMS)
    # Made-up programs to insert; the second has an explicit null price.
    new = spark.createDataFrame([("Zeta", Decimal("5.00")), ("Beta", None)], "program_name string, base_price decimal(10,2)")
    got = sorted(tuple(r) for r in append_rows(existing, new, "program_id", ["program_name"]).collect())
    assert got == [(7, "Old", Decimal("1.00"), "X"), (8, "Beta", None, None), (9, "Zeta", Decimal("5.00"), None)]
    accounts = spark.createDataFrame([], ACCOUNTS)
    rows = append_rows(accounts, spark.createDataFrame([("A Co",)], "client_name string"), "client_id",
                       ["client_name"], DEFAULTS["accounts"]).collect()
    assert rows[0].client_id == 1 and rows[0].country == "USA" and rows[0].is_active is True


def test_create_tables_makes_the_five_model_tables(spark):
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = create_tables(spark, "sales_catalog_test", f"{loc}/db")
    assert len(names) == 5
    assert spark.table("sales_catalog_test.deals").columns[0] == "deal_id"
    assert create_tables(spark, "sales_catalog_test", f"{loc}/db") == names


def test_format_report_money_and_headers(spark):
    df = spark.createDataFrame([("Alpha", Decimal("1234.50"), Decimal("-2.5"))], "program_name string, revenue decimal(22,2), avg_deal decimal(10,1)")
    got = report.format_report(df, ["revenue", "avg_deal"])
    assert got.columns == ["Program Name", "Revenue", "Avg Deal"]
    assert tuple(got.first()) == ("Alpha", "$1,234", "$-2")


def test_year_filter_reaches_the_parquet_scan(spark, sf001):
    p = plan(kpis.revenue_by_month(load_model(spark, sf001), __import__("datetime").date(2025, 10, 31)))
    assert "GreaterThanOrEqual(close_date,2025-01-01)" in p and "LessThanOrEqual(close_date,2025-12-31)" in p


def test_top_k_avoids_a_full_sort_and_no_python_udf_in_kpis(spark, sf001):
    m = load_model(spark, sf001)
    assert "TakeOrderedAndProject" in plan(report.recent_deals(m, 20))
    for df in (kpis.revenue_by_program(m), kpis.win_rate_by_rep(m), kpis.quarterly_summary(m.deals)):
        p = plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_deals_are_aggregated_before_the_account_join(spark, sf001):
    p = plan(kpis.revenue_by_region(load_model(spark, sf001)))
    join_at = p.find("Join")
    assert join_at > 0 and "HashAggregate" in p[join_at:]


def test_skew_join_equals_plain_join_and_spreads_hot_keys(spark):
    from pyspark.sql import functions as F

    from dealscope.functions.joins import hot_keys, skew_join
    # Key 1 holds a third of the rows; key null never matches.
    fact = spark.range(3000).select(
        F.col("id").alias("deal_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.col("id") % 97).alias("k"))
    dim = spark.range(60).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    assert [r.k for r in hot_keys(fact, "k", max_hot=4).collect()] == [1]
    for how in ("inner", "left", "left_semi", "left_anti"):
        a = skew_join(fact, dim, "k", how, max_hot=4, salts=8)
        b = fact.join(dim, "k", how).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, how
