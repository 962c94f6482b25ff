"""Ties, schema drift, restarts, large sums and skewed keys, on rows made up for these tests."""

import datetime as dt
import math
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.functions.joins import skew_join
from dealscope.model import DEALS, FLAT_DEALS, load_model, read_table
from dealscope.operators import learn
from dealscope.operators.dashboard import _mean_change_pct
from dealscope.plans import stored
from dealscope.sources.store import TableStore
from dealscope.sources.tables import SchemaMismatch, append_rows, check_columns
from tests.fixtures import edge_model


def test_tied_rows_get_different_keys(spark):
    old = spark.createDataFrame([(7, "Alpha")], "program_id long, program_name string")
    got = append_rows(old, spark.createDataFrame([("Zeta",), ("Zeta",), ("Beta",)], "program_name string"),
                      "program_id", ["program_name"])
    assert sorted(map(tuple, got.collect())) == [(7, "Alpha"), (8, "Beta"), (9, "Zeta"), (10, "Zeta")]


def test_one_file_without_a_column_fails_the_table(spark, sf0001, tmp_path):
    deals = read_table(spark, sf0001, "deals").limit(5)
    path = str(tmp_path / "deals.parquet")
    deals.write.parquet(path)
    check_columns(spark, str(tmp_path), "deals")
    deals.drop("deal_value").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="deal_value is missing"):
        check_columns(spark, str(tmp_path), "deals")


def test_mean_change_of_very_many_deals(spark):
    row = spark.range(1).select(*(F.lit(Decimal(x)).cast("decimal(28,0)").alias(n) for n, x in
                                  (("s1", 3 * 10**17), ("v1", 10**12), ("s0", 2 * 10**17), ("v0", 10**12))))
    assert row.select(_mean_change_pct(*map(F.col, ("s1", "v1", "s0", "v0")))).first()[0] == Decimal("50.0")


def test_left_join_spreads_null_keys(spark):
    fact = spark.range(8000).select(F.col("id").alias("deal_id"), F.when(F.col("id") % 2 == 0, F.col("id") % 50).alias("k"))
    got = skew_join(fact, spark.range(50).select(F.col("id").alias("k"), F.lit(1).alias("v")), "k", "left")
    assert got.count() == 8000 and got.where("v is null").count() == 4000


def _line(deal, value, line, program="Alpha", file="2025-01.csv"):
    return (deal, "A Co", "Tech", "Texas", "TX", program, value, "Closed Won", "2025-01-02", None, file, line)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_import_restarts_after_any_write(spark, sf0001, tmp_path, writes):
    program = read_table(spark, sf0001, "programs").first().program_name
    lines = spark.createDataFrame([_line(1, "100", 1, program), _line(2, "$12,345,678,901.00", 2, program),
                                   _line(3, "x1", 3, "no such program")], FLAT_DEALS)
    clean = TableStore(spark, str(tmp_path / "clean"))
    want = stored.import_flat_exports(spark, lines, sf0001, clean)
    assert {r.deal_id: r.deal_value for r in want.collect()} == {1: Decimal("100.00"), 2: None}

    store = TableStore(spark, str(tmp_path / "store"))
    write, done = store.write, []

    def stopping(*args, **kwargs):
        if len(done) == writes:
            raise Stopped
        done.append(1)
        return write(*args, **kwargs)

    store.write = stopping
    with pytest.raises(Stopped):
        stored.import_flat_exports(spark, lines, sf0001, store)
    store.write = write
    again = stored.import_flat_exports(spark, lines, sf0001, store)
    assert sorted(map(str, again.collect())) == sorted(map(str, want.collect()))
    assert store.read("import_quarantine").count() == clean.read("import_quarantine").count() == 1


def test_forecast_covers_segments_whose_last_win_is_old(spark, sf0001):
    m = load_model(spark, sf0001)
    program = m.programs.orderBy("program_id").first()
    old = spark.createDataFrame([(1, None, program.program_id, None, Decimal(500), "Closed Won", dt.date(2021, 3, 1), None, None)], DEALS)
    got = learn.monthly_revenue_forecast(m.with_deals(old)).collect()
    assert [(r.segment_type, r.segment, r.fitted_months) for r in got] == [("program", program.program_name, 56)] * 3


def test_churn_risk_with_more_credits_than_sales(spark):
    m = edge_model(spark)
    credit = spark.createDataFrame([(20, 3, 1, 1, Decimal("-5000.00"), "Closed Won", dt.date(2024, 5, 1), dt.date(2024, 4, 1), None)], DEALS)
    m = replace(m, deals=m.deals.union(credit))
    logs = {r.client_id: r.log_revenue for r in learn.account_activity(m).collect()}
    assert logs[3] == pytest.approx(-math.log1p(5000)) and logs[1] == pytest.approx(math.log1p(2122.5))
    assert {r.client_id for r in learn.account_churn_risk(m).where("churn_risk between 0 and 1").collect()} == {1, 3}
