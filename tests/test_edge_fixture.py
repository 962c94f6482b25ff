"""Operators on the hand-built edge model, with expected rows worked out by hand."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from dealscope.operators import dashboard, kpis, report, synthetic
from tests.fixtures import AS_OF, edge_model

M = Decimal


@pytest.fixture(scope="module")
def m(spark):
    return edge_model(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_by_month_counts_padded_and_cased_wins(m):
    assert rows(kpis.revenue_by_month(m, AS_OF)) == [
        ("2024-01", M("1122.50"), 1), ("2024-02", M("0.00"), 1), ("2024-04", M("2000.00"), 2),
        ("2024-11", M("500.00"), 1)]


def test_revenue_by_program_merges_shared_names(m):
    assert rows(kpis.revenue_by_program(m)) == [
        ("Alpha", M("2423.00"), 3, M("54.8")), ("Beta", M("2000.00"), 3, M("45.2"))]


def test_win_rate_by_rep_keeps_reps_sharing_a_name_apart(m):
    assert rows(kpis.win_rate_by_rep(m)) == [
        (1, "Kim", 3, 0, 4, M("100.0"), M("2122.50")),
        (2, "Kim", 3, 1, 4, M("75.0"), M("2300.50")),
        (3, "Lee", 0, 0, 3, None, M("0.00")),
        (4, "Noor", 0, 0, 1, None, M("0.00"))]


def test_mom_growth_skips_empty_months_and_null_month_sorts_first(m):
    assert rows(kpis.mom_growth(m)) == [
        (None, M("300.50"), None, None),
        ("2023-12", M("1000.00"), M("300.50"), M("232.8")),
        ("2024-01", M("1122.50"), M("1000.00"), M("12.3")),
        ("2024-02", M("0.00"), M("1122.50"), M("-100.0")),
        ("2024-04", M("2000.00"), M("0.00"), None),
        ("2024-11", M("500.00"), M("2000.00"), M("-75.0"))]


def test_deals_by_stage_order_puts_unlisted_stages_first(m):
    assert rows(kpis.deals_by_stage(m, AS_OF)) == [
        (None, 1, M("50.00"), 50.0), ("Closed-Won", 1, M("800.00"), 800.0),
        ("In Progress", 1, M("600.00"), 600.0), ("Lead", 1, M("400.00"), 400.0),
        ("Proposal", 1, M("900.00"), 900.0), ("Closed Won", 5, M("2800.50"), 700.125),
        ("Closed Lost", 1, M("700.00"), 700.0)]


def test_executive_kpis_counts_null_values_as_deals(m):
    assert rows(report.executive_kpis(m, AS_OF)) == [(M("3622.50"), 5, 724.5)]
    assert rows(report.executive_kpis(m, dt.date(2030, 1, 1))) == [(M("0.00"), 0, 0.0)]


def test_funnel_is_cumulative_and_never_rises(m):
    got = rows(dashboard.funnel_conversion(m, (2024, "FY")))
    assert got == [(1, "Lead", 11, M("100.0")), (2, "Qualified", 6, M("54.5")),
                   (3, "Proposal", 6, M("54.5")), (4, "Negotiation", 5, M("45.5")),
                   (5, "Closed Won", 5, M("45.5"))]


def test_funnel_of_empty_period_has_five_rows_and_null_shares(m):
    got = rows(dashboard.funnel_conversion(m, (2030, "Q1")))
    assert [r[2] for r in got] == [0, 0, 0, 0, 0] and all(r[3] is None for r in got)


def test_client_acquisition_dates_churn_by_last_close(m):
    assert rows(dashboard.client_acquisition(m)) == [
        ("2023-11", 1, 0), ("2024-01", 2, 0), ("2024-07", 0, 1)]


def test_top_regions_with_others(m):
    assert rows(dashboard.top_regions_with_others(m, (2024, "FY"), 1)) == [
        (1, "West", M("2000.00"), M("100")), (2, "Others", M("1122.50"), M("56"))]


def test_recent_deals_order_and_tie_break(m):
    assert [r[0] for r in report.recent_deals(m, 20).collect()] == [11, 10, 13, 5, 4, 8, 3, 2, 1, 12, 9, 7]


def test_recent_deals_feed_status_and_optional_rep(m):
    got = rows(dashboard.recent_deals_feed(m, 3))
    assert [(r[0], r[6], r[7]) for r in got] == [(11, "In Progress", "Lee"), (10, "In Progress", "Lee"),
                                                 (13, "In Progress", "Noor")]


def test_revenue_vs_target_fills_months_and_guards_zero_target(m):
    got = rows(dashboard.revenue_vs_target(m, m.targets, (2024, "H1")))
    assert got[0][1:] == (M("1122.50"), M("1000.00"), M("112.3"))
    assert got[1][1:] == (M("0.00"), M("0.00"), None)
    assert got[2][1:] == (M("0.00"), None, None)
    assert got[3][1:] == (M("2000.00"), M("1500.00"), M("133.3"))
    assert len(got) == 6


def test_report_by_program_whole_number_mean(m):
    assert rows(report.report_by_program(m)) == [
        ("Alpha", M("2423.00"), 3, M("808")), ("Beta", M("2000.00"), 3, M("1000"))]


def test_rank_reps_shares_ranks_on_ties(m):
    got = sorted(rows(kpis.rank_reps(m)))
    assert got == [(1, "Kim", M("2122.50"), 2), (2, "Kim", M("2300.50"), 1),
                   (3, "Lee", M("0.00"), 3), (4, "Noor", M("0.00"), 3)]


def test_revenue_drilldown_levels_add_up(m):
    got = rows(kpis.revenue_drilldown(m))
    total = [r for r in got if r[0] == "total"][0]
    for level in ("region", "state"):
        assert sum(r[4] for r in got if r[0] == level) == total[4]


def test_recent_deals_skip_orphans_among_the_latest(m):
    from pyspark.sql import functions as F

    from dealscope.operators.report import joined_recent
    full = [11, 10, 13, 5, 4, 8, 3, 2, 1, 12, 9, 7]
    late = m.deals.where("deal_id = 11").withColumn("close_date", F.lit("2030-01-01").cast("date"))
    orphans = late.withColumn("client_id", F.lit(-1).cast("long")).withColumn(
        "deal_id", F.explode(F.sequence(F.lit(1000).cast("long"), F.lit(1200).cast("long"))))
    with_orphans = m.with_deals(m.deals.unionByName(orphans))
    for n in (3, 5, 20):
        assert [r.deal_id for r in joined_recent(with_orphans, n).collect()] == full[:n]


def test_cards_of_overlapping_and_empty_periods(m):
    assert rows(dashboard.kpi_cards(m, [(2023, "FY"), (2024, "Q1"), (2024, "H1"), (2030, "Q1")])) == [
        ("2023-FY", M("1000.00"), 1, 1000.0, M("100.0")), ("2024-Q1", M("1122.50"), 3, 561.25, M("66.7")),
        ("2024-H1", M("3122.50"), 3, 3122.5 / 3, M("80.0")), ("2030-Q1", M("0.00"), 3, None, None)]


def test_mean_deal_changes_are_rounded_once(spark, m):
    deal = lambda value, day: (1, 1, 1, 1, M(value), "Closed Won", day, day, None)
    data = [deal("10000000.00", dt.date(2024, 1, 5)), deal("11224999.97", dt.date(2024, 4, 5))]  # 12.2499997 %
    deltas = dashboard.kpi_deltas(m.with_deals(spark.createDataFrame(data, m.deals.schema)), (2024, "Q2"))
    assert {r.metric: r.delta for r in deltas.collect()}["avg_deal"] == 12.2


def test_generated_deals_have_a_named_rep(spark, m):
    nameless = spark.createDataFrame([(n, None, None, None, None) for n in range(10, 60)], m.reps.schema)
    deals = synthetic.generate_sample_deals(spark, replace(m, reps=m.reps.union(nameless)), 200)
    assert deals.count() == 200 and deals.where("rep is null").count() == 0
