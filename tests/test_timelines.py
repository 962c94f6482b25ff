"""Histories, the latest win before a deal, workload and client reach, with expected rows worked out by hand.

All deals and edits are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.functions.ranking import last_before
from dealscope.model import DEAL_UPDATES, DEALS, read_table
from dealscope.operators import reach, timelines
from tests.fixtures import edge_model

D = dt.date


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel_follows_each_deals_states(spark):
    deal = lambda n, stage, day=10: {"deal_id": n, "stage": stage, "created_at": D(2025, 9, day)}
    edit = lambda n, at, stage, op="upsert", made=D(2025, 9, 10): {
        "update_id": 100 * n + at.day, "deal_id": n, "stage": stage, "op": op, "changed_at": at, "created_at": made}
    at = lambda month, day: dt.datetime(2025, month, day, 12)
    deals = [deal(1, "Proposal"), deal(2, "Negotiation"), deal(3, "Lead"), deal(4, "closed won "), deal(5, "Lead"), deal(6, None),
             {"deal_id": 7, "stage": "Closed Won", "created_at": D(2025, 8, 31)}]
    feed = [edit(1, at(11, 3), "Qualified"), edit(1, at(11, 9), "Closed Lost"),  # falls back and is lost: Proposal
            edit(2, at(12, 20), "Closed Won"),  # too late: stays Negotiation
            edit(3, at(11, 5), "Closed Won"), edit(3, at(11, 6), "Lead"),  # skips stages
            edit(5, at(11, 4), "Closed Lost"), edit(5, at(11, 5), None, "delete"),  # lost as a Lead, then deleted
            edit(8, at(11, 2), "Qualified"), edit(8, at(11, 2), "Qualified"),  # new in the feed, delivered twice
            edit(9, at(12, 30), "Proposal")]  # its only state is too late: a Lead
    got = rows(timelines.funnel_from_history(table(spark, DEALS, deals), table(spark, DEAL_UPDATES, feed)))
    M = Decimal
    assert got == [(1, "Lead", 8, M("100.0"), 1), (2, "Qualified", 5, M("62.5"), 0), (3, "Proposal", 4, M("50.0"), 1),
                   (4, "Negotiation", 3, M("37.5"), 0), (5, "Closed Won", 2, M("25.0"), 0)]
    none = rows(timelines.funnel_from_history(table(spark, DEALS, []), table(spark, DEAL_UPDATES, [])))
    assert [r[2:] for r in none] == [(0, None, 0)] * 5


@pytest.mark.parametrize("buckets", [1, 4])
def test_latest_win_before_each_deal(spark, buckets):
    deal = lambda n, client, made, closed=None, stage="Lead": {
        "deal_id": n, "client_id": client, "created_at": made, "close_date": closed, "stage": stage}
    won = "Closed Won"
    deals = [deal(1, 1, D(2024, 1, 1), D(2024, 2, 1), won), deal(2, 1, D(2024, 1, 5), D(2024, 2, 1), won),
             deal(3, 1, D(2024, 2, 1)),  # a win on the same day doesn't count
             deal(4, 1, D(2024, 2, 2)),  # of two wins on one day, the greater id
             deal(5, 1, D(2024, 5, 1), D(2024, 3, 1), won),  # closed before it was created: not its own predecessor
             deal(6, 2, D(2024, 5, 1)), deal(7, None, D(2024, 5, 1)), deal(8, 1, None), deal(9, 1, D(2024, 6, 1))]
    got = {r.deal_id: (r.last_win_id, r.last_win_date, r.days_since_win)
           for r in timelines.repeat_business(table(spark, DEALS, deals), buckets).collect()}
    none = (None, None, None)
    assert got == {1: none, 2: none, 3: none, 4: (2, D(2024, 2, 1), 1), 5: (2, D(2024, 2, 1), 90), 6: none, 7: none, 8: none,
                   9: (5, D(2024, 3, 1), 92)}


def test_lookup_goes_on_over_many_ranges_of_one_key(spark):
    # One key holds most rows, with a value every 50 rows, so it fills several ranges.
    df = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(2).alias("k"), F.col("id").alias("n"),
                                  F.when(F.col("id") % 50 == 7, F.col("id")).alias("v"))
    got = {r.n: r.found for r in last_before(df, "k", ["n"], "v", "found", buckets=8).collect()}
    earlier = lambda n, start: next((m for m in range(n - 1, start - 1, -1) if m % 50 == 7), None)
    assert got == {n: earlier(n, 0 if n < 900 else 900) for n in range(1000)}


def test_peak_of_open_deals(spark):
    deal = lambda rep, made, stage="Lead", closed=None: {"rep_id": rep, "created_at": made, "stage": stage, "close_date": closed}
    deals = [deal(1, D(2025, 1, 1), "Closed Won", D(2025, 1, 11)), deal(1, D(2025, 1, 5), "Closed Lost", D(2025, 1, 8)),
             deal(1, D(2025, 1, 9), "Closed Lost", D(2025, 1, 10)), deal(1, D(2025, 1, 9), " closed won", D(2025, 1, 9)),  # never open
             deal(2, D(2025, 10, 30), None), deal(2, D(2025, 10, 31), "Lead", D(2025, 1, 1)), deal(2, D(2025, 11, 1)),
             deal(3, D(2025, 1, 1), "Closed Won"), deal(4, None), deal(None, D(2025, 1, 1))]
    got = sorted(rows(timelines.peak_open_deals_by_rep(table(spark, DEALS, deals))))
    assert got == [(1, 2, D(2025, 1, 5), 4, 0), (2, 2, D(2025, 10, 31), 1, 2)]


def test_cube_of_won_deals(spark):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reach.client_reach_cube(edge_model(spark)).collect()}
    M = Decimal
    assert got["total", None, None, None] == (6, M("4423.00"), 4)
    assert got["program", "Alpha", None, None] == (3, M("2423.00"), 2)
    assert got["region", None, None, None] == (1, M("300.50"), 1)  # the account without a region
    assert got["region+quarter", None, None, None] == (1, M("300.50"), 1)  # and its deal without a close date
    assert got["program+quarter", "Beta", None, "2024-Q2"] == (2, M("2000.00"), 2)
    for level in {k[0] for k in got}:
        assert sum(v[0] for k, v in got.items() if k[0] == level) == 6


def test_clients_of_spans_are_estimated_from_summaries(spark, sf001):
    deals = read_table(spark, sf001, "deals")
    summaries = reach.monthly_clients(deals)
    assert summaries.agg(F.max(F.octet_length("clients"))).first()[0] <= 64 * 1024
    spans = (*reach.SPANS, (D(2025, 3, 1), D(2025, 3, 31)), (D(1990, 1, 1), D(1990, 2, 1)))
    for r in reach.clients_in_spans(summaries, spans).collect():
        won = deals.where((F.lower(F.trim("stage")) == "closed won") & (F.col("close_date") >= r.first_month)
                          & (F.col("close_date") < F.add_months(F.lit(r.last_month), 1)))
        number, clients = won.agg(F.count("*"), F.count_distinct("client_id")).first()
        assert r.deals_won == number
        assert abs(r.approx_clients - clients) <= (2 if clients < 40 else 0.05 * clients)
