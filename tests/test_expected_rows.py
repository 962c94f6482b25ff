"""More operators on the hand-built edge model, with expected rows worked out by hand."""

from decimal import Decimal

import pytest

from dealscope.operators import dashboard, kpis, quality, report
from tests.fixtures import AS_OF, D, edge_model

M = Decimal


@pytest.fixture(scope="module")
def m(spark):
    return edge_model(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_regions_rank_by_revenue_and_keep_wins_without_a_value(m):
    want = [("East", "NY", M("2122.50"), 2, 1061.25), ("West", "CA", M("2000.00"), 2, 1000.0),
            (None, None, M("300.50"), 1, 300.5), ("East", "NJ", None, 1, None)]
    assert rows(kpis.revenue_by_region(m)) == want
    assert rows(report.report_by_region(m)) == [r[:4] for r in want]
    assert rows(report.report_by_region(m, 1)) == [want[0][:4]]


def test_quarters_count_clients_once_and_average_known_values(m):
    assert set(rows(kpis.quarterly_summary(m.deals))) == {
        (None, None, 1, M("300.50"), 300.5, 1), (2023, 4, 1, M("1000.00"), 1000.0, 1),
        (2024, 1, 2, M("1122.50"), 561.25, 2), (2024, 2, 2, M("2000.00"), 2000.0, 2), (2024, 4, 1, M("500.00"), 500.0, 1)}


def test_new_clients_by_month(m):
    assert rows(kpis.new_clients_by_month(m.accounts)) == [(None, 1), ("2023-11", 1), ("2024-01", 2)]


def test_monthly_sheet_is_in_calendar_order(m):
    assert rows(report.report_monthly_revenue(m, AS_OF)) == [
        ("Jan 2024", M("1122.50"), 1), ("Feb 2024", M("0.00"), 1), ("Apr 2024", M("2000.00"), 2), ("Nov 2024", M("500.00"), 1)]


def test_rep_sheet_puts_the_highest_revenue_first(m):
    assert rows(report.report_rep_performance(m)) == [
        (2, "Kim", 3, M("2300.50"), M("75.0")), (1, "Kim", 3, M("2122.50"), M("100.0")),
        (3, "Lee", 0, M("0.00"), None), (4, "Noor", 0, M("0.00"), None)]


def test_period_and_segment_filters(m):
    ids = lambda df: sorted(r.deal_id for r in df.collect())
    assert ids(dashboard.deals_in_period(m.deals, (2024, "Q1"))) == [2, 3, 8]
    assert ids(dashboard.segment_deals(m, "Alpha", "Tech")) == [1, 2, 13]
    assert ids(dashboard.segment_deals(m, "Alpha")) == [1, 2, 7, 12, 13]


def test_trends_hold_months_without_deals(m):
    assert rows(dashboard.kpi_trends(m, AS_OF, 4)) == [
        (D(2024, 3, 1), M("0.00"), 3, None, M("0.0")), (D(2024, 4, 1), M("2000.00"), 3, 2000.0, M("100.0")),
        (D(2024, 5, 1), M("0.00"), 3, None, None), (D(2024, 6, 1), M("0.00"), 3, None, None)]


def test_monthly_snapshot_from_first_to_last_activity(m):
    got = {r[0]: r[2:] for r in rows(dashboard.monthly_kpi_snapshot(m))}
    quiet = (M("0.00"), 0, 0, 0, 0, None)
    busy = {202311: (M("0.00"), 1, 0, 0, 0, None), 202312: (M("1000.00"), 0, 0, 1, 0, M("1000.00")),
            202401: (M("1122.50"), 2, 0, 1, 0, M("1122.50")), 202402: (M("0.00"), 0, 0, 1, 0, M("0.00")),
            202403: (M("0.00"), 0, 0, 0, 1, None), 202404: (M("2000.00"), 0, 0, 2, 0, M("2000.00")),
            202407: (M("0.00"), 0, 1, 0, 0, None), 202411: (M("500.00"), 0, 0, 1, 0, M("500.00"))}
    assert got == {n: quiet for n in (202405, 202406, 202408, 202409, 202410)} | busy


def test_program_mix_and_win_rates_merge_shared_names(m):
    assert set(rows(dashboard.program_mix(m, (2024, "FY")))) == {("Alpha", M("1122.50"), M("36")), ("Beta", M("2000.00"), M("64"))}
    assert set(rows(kpis.win_rate_by_program(m))) == {
        ("Alpha", 3, 0, 5, M("100.0"), M("2423.00")), ("Beta", 3, 0, 4, M("100.0"), M("2000.00")),
        ("Gamma", 0, 1, 3, M("0.0"), M("0.00"))}


def test_cohorts_follow_the_month_an_account_was_created(m):
    assert set(rows(kpis.cohort_trends(m))) == {
        (D(2023, 11, 1), 1, 1, M("1000.00")), (D(2023, 11, 1), 2, 1, M("1122.50")),
        (D(2024, 1, 1), 1, 1, M("0.00")), (D(2024, 1, 1), 3, 2, M("2000.00"))}


def test_cards_per_industry(m):
    assert set(rows(dashboard.industry_kpi_cards(m, (2024, "H1")))) == {
        ("Retail", 1, M("2000.00"), 2, 1000.0, M("100.0")), ("Tech", 2, M("1122.50"), 2, 1122.5, M("66.7")),
        (None, 1, M("0.00"), 0, None, None)}


def test_audit_finds_the_orphan_and_the_repeated_key(m):
    broken = lambda model: {r[:3]: r[3] for r in rows(quality.audit_constraints(model)) if r[3]}
    orphan = {("deals", "fk_orphan", "client_id"): 1}
    assert broken(m) == orphan
    repeated = m.with_deals(m.deals.unionByName(m.deals.where("deal_id = 1")))
    found = broken(repeated)
    assert len(found) == 2 and found.items() >= orphan.items()
