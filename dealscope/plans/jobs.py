"""One job per query: `job(spark, data_dir) -> DataFrame`.

Each reads the tables of `data_dir` (`<name>.parquet` each) with declared
schemas and runs its operator with the default parameters a scheduled run
uses.  Jobs that store results write them under the session's shared storage
root (see `dealscope.sources.store`), in a folder named after `data_dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dealscope.model import load_model, read_table
from dealscope.operators import dashboard, feed, kpis, learn, movements, quality, report, synthetic, timelines
from dealscope.sources import tables

AS_OF = dt.date(2025, 10, 31)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue and deal count per close month of the reporting year (2025)."""
    return kpis.revenue_by_month(load_model(spark, data_dir), AS_OF)


def revenue_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time won revenue, deal count and share per program name."""
    return kpis.revenue_by_program(load_model(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten account (region, state) pairs with the most won revenue, with mean deal."""
    return kpis.revenue_by_region(load_model(spark, data_dir), 10)


def deals_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals created in the reporting year per current stage, in pipeline order."""
    return kpis.deals_by_stage(load_model(spark, data_dir), AS_OF)


def win_rate_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won, lost and total deals, win rate and won revenue per sales rep."""
    return kpis.win_rate_by_rep(load_model(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly won revenue against the previous listed month, with percent growth."""
    return kpis.mom_growth(load_model(spark, data_dir))


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won deals, revenue, mean deal and distinct clients per close quarter."""
    return kpis.quarterly_summary(read_table(spark, data_dir, "deals"))


def new_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts created per month."""
    return kpis.new_clients_by_month(read_table(spark, data_dir, "accounts"))


def rank_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales reps ranked by all-time won revenue, ties sharing a rank."""
    return kpis.rank_reps(load_model(spark, data_dir))


def cohort_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue and active clients by creation-month cohort and months elapsed."""
    return kpis.cohort_trends(load_model(spark, data_dir))


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue and deals at total, region and region-state level."""
    return kpis.revenue_drilldown(load_model(spark, data_dir))


def client_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: won, lost and open deals, won revenue, first and last win."""
    return kpis.client_revenue_summary(read_table(spark, data_dir, "deals"))


def approx_top_clients_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty clients with the most won revenue."""
    return kpis.approx_top_clients_by_revenue(read_table(spark, data_dir, "deals"), 20)


def approx_unique_clients_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won deals and an approximate distinct-client count per quarter."""
    return kpis.approx_unique_clients_by_quarter(read_table(spark, data_dir, "deals"))


def deal_value_quantiles_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of won deal values per program."""
    return kpis.deal_value_quantiles_by_program(read_table(spark, data_dir, "deals"))


def sales_cycle_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to close of won deals per program: count, mean, median."""
    return kpis.sales_cycle_by_program(read_table(spark, data_dir, "deals"))


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet: won revenue and deals per month of the reporting year, labelled 'Jan 2025'."""
    return report.report_monthly_revenue(load_model(spark, data_dir), AS_OF)


def report_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet: won revenue, deals and whole-number mean deal per program name."""
    return report.report_by_program(load_model(spark, data_dir))


def report_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet: the eight (region, state) pairs with the most won revenue."""
    return report.report_by_region(load_model(spark, data_dir), 8)


def report_rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet: won deals, won revenue and win rate per rep, by revenue."""
    return report.report_rep_performance(load_model(spark, data_dir))


def recent_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheet: the twenty deals with the latest close dates, any stage."""
    return report.recent_deals(load_model(spark, data_dir), 20)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headline: won revenue, won deals and revenue per won deal this year."""
    return report.executive_kpis(load_model(spark, data_dir), AS_OF)


def deals_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals closing in 2025 Q3."""
    return dashboard.deals_in_period(read_table(spark, data_dir, "deals"), (2025, "Q3"))


def segment_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals of every program id named 'Scale Sprint'."""
    return dashboard.segment_deals(load_model(spark, data_dir), program="Scale Sprint")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards for 2025 Q1, Q2, Q3 and H1."""
    return dashboard.kpi_cards(load_model(spark, data_dir))


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards of 2025 Q3 against 2025 Q2, with direction."""
    return dashboard.kpi_deltas(load_model(spark, data_dir), (2025, "Q3"))


def kpi_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date cards against the same span a year earlier."""
    return dashboard.kpi_yoy(load_model(spark, data_dir), AS_OF)


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four card metrics for the thirteen months ending with the reporting month."""
    return dashboard.kpi_trends(load_model(spark, data_dir), AS_OF, 13)


def revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly won revenue beside the monthly target for 2025, with attainment."""
    m = load_model(spark, data_dir)
    return dashboard.revenue_vs_target(m, m.targets, (2025, "FY"))


def top_regions_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five regions by 2025 won revenue plus an Others row."""
    return dashboard.top_regions_with_others(load_model(spark, data_dir), (2025, "FY"), 5)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative funnel of deals created in 2025."""
    return dashboard.funnel_conversion(load_model(spark, data_dir), (2025, "FY"))


def client_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and churned accounts per month."""
    return dashboard.client_acquisition(load_model(spark, data_dir))


def recent_deals_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: the ten latest deals with status and rep."""
    return dashboard.recent_deals_feed(load_model(spark, data_dir), 10)


def program_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent share of 2025 won revenue per program name."""
    return dashboard.program_mix(load_model(spark, data_dir), (2025, "FY"))


def segment_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards for 2025 Q3 computed per program name."""
    return dashboard.segment_kpi_cards(load_model(spark, data_dir), (2025, "Q3"))


def quarterly_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue against summed monthly targets per quarter."""
    m = load_model(spark, data_dir)
    return dashboard.quarterly_target_attainment(m, m.targets)


def rolling_12m_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly won revenue with trailing twelve-month total and year-over-year change."""
    return dashboard.rolling_12m_revenue(read_table(spark, data_dir, "deals"))


def smoothed_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed monthly won revenue with a three-month flat forecast."""
    return dashboard.smoothed_revenue_forecast(read_table(spark, data_dir, "deals"), AS_OF, 0.3, 3)


# --- feed, quality, generation and learned scores ---------------------------

def dedupe_deal_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with redelivered copies removed."""
    return feed.dedupe_deal_updates(read_table(spark, data_dir, "deal_updates"))


def deal_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal as it stood at 2025-12-01 00:00 UTC."""
    return feed.deal_state_as_of(read_table(spark, data_dir, "deals"),
                                 read_table(spark, data_dir, "deal_updates"))


def feed_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed arrivals per day: rows, late rows, worst delay, redeliveries."""
    return feed.feed_lateness_by_day(read_table(spark, data_dir, "deal_updates"))


def stage_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive stage pairs over the snapshot and the ordered feed."""
    return feed.stage_transition_counts(read_table(spark, data_dir, "deals"),
                                        read_table(spark, data_dir, "deal_updates"))


def stage_absorption_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a deal at each stage is eventually won."""
    return feed.stage_absorption_probabilities(stage_transition_counts(spark, data_dir))


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share a normalized company name."""
    return quality.duplicate_accounts(read_table(spark, data_dir, "accounts"))


def generate_sample_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """300 reproducible synthetic flat deals (seed 42, calendar 2024)."""
    return synthetic.generate_sample_deals(spark, load_model(spark, data_dir), 300, 42)


def account_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of active accounts, learned from the latest account reviews."""
    return learn.account_churn_risk(load_model(spark, data_dir), read_table(spark, data_dir, "account_reviews"))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month linear-trend revenue forecast per program name and region."""
    return learn.monthly_revenue_forecast(load_model(spark, data_dir), AS_OF)


def load_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four base tables, read with their declared schemas."""
    return tables.load_sales_model(spark, data_dir)


def pipeline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pipeline against the target still to win, for the next three months."""
    m = load_model(spark, data_dir)
    return dashboard.pipeline_coverage(m, m.targets, AS_OF, 3)


def deal_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open deals by stage and age band on the reporting date."""
    return kpis.deal_aging(read_table(spark, data_dir, "deals"), AS_OF)


def stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed and open stays per stage, with mean and median days."""
    return feed.stage_velocity(read_table(spark, data_dir, "deals"), read_table(spark, data_dir, "deal_updates"))


def industry_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards for 2025 Q3 computed per client industry."""
    return dashboard.industry_kpi_cards(load_model(spark, data_dir), (2025, "Q3"))


def win_rate_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won, lost and total deals, win rate and won revenue per program name."""
    return kpis.win_rate_by_program(load_model(spark, data_dir))


def rep_quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won revenue per rep and quarter against the rep's quota."""
    return kpis.rep_quota_attainment(*(read_table(spark, data_dir, t) for t in ("deals", "sales_reps", "rep_quotas")))


def program_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which programs clients hold together."""
    return kpis.program_cross_sell(load_model(spark, data_dir))


def funnel_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages that the deals created in September 2025 reached within 90 days, and where others were lost."""
    return timelines.funnel_from_history(*(read_table(spark, data_dir, t) for t in ("deals", "deal_updates")))


def repeat_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal with the client's latest win before it."""
    return timelines.repeat_business(read_table(spark, data_dir, "deals"))


def peak_open_deals_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most deals each rep had open at once, and how many are open on the reporting date."""
    return timelines.peak_open_deals_by_rep(read_table(spark, data_dir, "deals"), AS_OF)


def open_deals_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed the value of open deals during November 2025."""
    return movements.open_deals_bridge(*(read_table(spark, data_dir, t) for t in ("deals", "deal_updates")))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why revenue moved from 2025 Q2 to Q3."""
    return movements.revenue_change_drivers(load_model(spark, data_dir), (2025, "Q3"))
