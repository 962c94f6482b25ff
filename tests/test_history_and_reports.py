"""Deal history, merged accounts, the readable report and the catalog database, on rows made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from dealscope.model import ACCOUNTS, DEAL_UPDATES, DEALS, read_table
from dealscope.operators import feed, quality, report
from dealscope.plans import stored
from tests.fixtures import AS_OF, edge_model


def _at(day):
    return dt.datetime(2025, 11, day, tzinfo=dt.timezone.utc)


def test_history_of_a_deal_that_spans_many_buckets(spark):
    deals = spark.createDataFrame([(n, None, None, None, None, "Lead", None, None, None) for n in (1, 2, 3)], DEALS)
    edit = lambda number, deal, day, op="upsert": (number, deal, None, None, None, None, f"s{number}", None, None, op, _at(day), _at(day))
    edits = [edit(n, 2, n) for n in range(1, 20)] + [edit(20, 2, 20, "delete"), edit(21, 2, 21), edit(22, 9, 5)]
    got = feed.deal_history(deals, spark.createDataFrame(edits + edits[:3], DEAL_UPDATES), buckets=7)
    rows = sorted(map(tuple, got.select("deal_id", "version", "stage", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")).collect()))
    assert rows == [(1, 1, "Lead", None, None), (2, 1, "Lead", None, 1), *((2, n + 1, f"s{n}", n, n + 1) for n in range(1, 20)),
                    (2, 21, "s21", 21, None), (3, 1, "Lead", None, None), (9, 1, "s22", 5, None)]


def test_merged_accounts_take_the_first_known_values(spark):
    accounts = spark.createDataFrame([(5, "ACME  co", "Tech", "West", None, None, None, None), (3, " Acme Co", None, "East", None, "USA", None, True),
                                      (4, "Birch", None, None, None, None, None, None)], ACCOUNTS)
    deals = spark.createDataFrame([(n, c, None, None, None, None, None, None, None) for n, c in enumerate((5, 3, 5, None, 99))], DEALS)
    companies, moved = quality.consolidate_accounts(accounts, deals)
    assert sorted(map(tuple, companies.collect())) == [
        (3, " Acme Co", "Tech", "East", None, "USA", None, True, 2, 3), (4, "Birch", None, None, None, None, None, None, 1, 0)]
    assert sorted((r.deal_id, r.client_id) for r in moved.collect()) == [(0, 3), (1, 3), (2, 3), (3, None), (4, 99)]
    again, _ = quality.consolidate_accounts(companies.select(*accounts.columns), moved)
    assert again.where("merged_accounts > 1").isEmpty()


def test_report_sheets_are_text(spark):
    m = edge_model(spark)
    # 3622.50 from five wins, 724.50 each: halves go to the even number.
    rate = spark.range(1).select(F.lit(68.4).alias("win_rate"))
    lines = report.headline_lines("Top", report.executive_kpis(m, AS_OF), rate).orderBy("line").collect()
    assert [tuple(x) for x in lines] == [("Top", 1, ["Total Revenue (YTD)", "Deals Closed", "Avg Deal Size", "Win Rate"]),
                                         ("Top", 2, ["$3,622", "5", "$724", "68.4%"])]
    table = spark.createDataFrame([(7, "a", None), (8, None, 2)], "deal_id int, client_name string, won int")
    got = report.sheet_lines("S", table, [F.col("deal_id").desc()], above=2).orderBy("line").collect()
    assert [tuple(x) for x in got] == [("S", 3, ["Client Name", "Won"]), ("S", 4, ["", "2"]), ("S", 5, ["a", ""])]


def test_report_has_five_sheets_without_gaps(spark, sf0001):
    got = stored.formatted_sales_report(spark, sf0001).groupBy("sheet").agg(F.count("*"), F.max("line"), F.count_distinct("line")).collect()
    assert len(got) == 5 and all(n == high == distinct for _, n, high, distinct in got)


def test_database_can_be_filled_again_and_queried_by_another_session(spark, sf0001):
    want = sorted(map(tuple, stored.create_sales_database(spark, sf0001, "sales_test").collect()))
    assert sorted(map(tuple, stored.create_sales_database(spark, sf0001, "sales_test").collect())) == want
    other = spark.newSession()
    assert other.table("sales_test.deals").count() == read_table(spark, sf0001, "deals").count()
    assert other.table("sales_test.vw_kpi_summary").count() == dict((x[0], x[2]) for x in want)["vw_kpi_summary"]
