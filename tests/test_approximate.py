"""Approximate and learned queries checked against brute force on the tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealscope.model import load_model, read_table
from dealscope.operators import feed, kpis, learn

WON = "closed won"


def won_pdf(spark, data_dir):
    d = read_table(spark, data_dir, "deals").toPandas()
    key = d["stage"].str.strip().str.lower()
    return d[key == WON]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_unique_clients_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.yr, r.qtr): (r.deals_won, r.approx_clients) for r in
           kpis.approx_unique_clients_by_quarter(read_table(spark, data_dir, "deals")).collect()}
    w = won_pdf(spark, data_dir).dropna(subset=["close_date"])
    dates = pd.to_datetime(w["close_date"])
    g = w.assign(yr=dates.dt.year, qtr=dates.dt.quarter).groupby(["yr", "qtr"])
    want = {k: (len(v), v["client_id"].dropna().nunique()) for k, v in g}
    assert set(got) == set(want)
    for k, (n, exact) in want.items():
        assert got[k][0] == n
        err = abs(got[k][1] - exact)
        assert err <= (2 if exact < 40 else 0.05 * exact), (k, got[k], exact)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_are_group_values_of_allowed_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = kpis.deal_value_quantiles_by_program(read_table(spark, data_dir, "deals")).collect()
    w = won_pdf(spark, data_dir).dropna(subset=["program_id", "deal_value"])
    groups = {k: sorted(v["deal_value"]) for k, v in w.groupby("program_id")}
    assert {r.program_id for r in got} == set(groups)
    for r in got:
        vals = groups[r.program_id]
        n = len(vals)
        assert r.won_deals == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.program_id, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_top_clients_meets_error_bound(spark, sf001):
    got = kpis.approx_top_clients_by_revenue(read_table(spark, sf001, "deals"), 20).collect()
    w = won_pdf(spark, sf001).dropna(subset=["client_id", "deal_value"])
    exact = w.groupby("client_id")["deal_value"].sum()
    total = float(exact.sum())
    kth = float(exact.sort_values(ascending=False).iloc[19])
    listed = {r.client_id: float(r.est_revenue) for r in got}
    assert len(got) == 20
    for c, v in exact.items():
        if float(v) > kth + 0.001 * total:
            assert c in listed
    for c, est in listed.items():
        assert abs(est - float(exact[c])) <= 0.001 * total
    ordered = [(-float(r.est_revenue), r.client_id) for r in got]
    assert ordered == sorted(ordered)


def test_win_propensity_auc_on_held_out_deals(spark, sf001):
    m = load_model(spark, sf001)
    scores, _ = learn.win_propensity(m)
    s = scores.toPandas()
    assert s["win_probability"].between(0, 1).all()
    deals = read_table(spark, sf001, "deals").toPandas()
    key = deals["stage"].str.strip().str.lower()
    label = pd.Series(pd.NA, index=deals.index, dtype="Float64")
    label[key == "closed won"] = 1.0
    label[key == "closed lost"] = 0.0
    deals["label"] = label
    held = deals[deals["label"].notna() & (deals["deal_id"] % 5 == 0)]
    opened = deals[deals["label"].isna()]
    assert set(s["deal_id"]) == set(held["deal_id"]) | set(opened["deal_id"])
    assert set(s.loc[s["held_out"], "deal_id"]) == set(held["deal_id"])
    j = held.merge(s, on="deal_id")
    assert len(j) >= 1000
    ranks = j["win_probability"].rank()
    pos = j["label"] == 1.0
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    auc = (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc >= 0.62, auc
    spark_auc = learn.roc_auc(scores.where("held_out"), spark.createDataFrame(
        held[["deal_id", "label"]].astype({"label": float}))).first()["auc"]
    assert abs(spark_auc - auc) < 1e-9
    again = learn.win_propensity(m)[0].toPandas().sort_values("deal_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(s.sort_values("deal_id").reset_index(drop=True), again)


def test_churn_risk_scores_active_accounts_only(spark, sf001):
    got = learn.account_churn_risk(load_model(spark, sf001)).toPandas()
    acc = read_table(spark, sf001, "accounts").toPandas()
    active = set(acc.loc[acc["is_active"].fillna(False).astype(bool), "client_id"])
    assert set(got["client_id"]) == active
    assert got["churn_risk"].between(0, 1).all()
    top = got.sort_values("churn_risk", ascending=False)
    assert top["risk_rank"].iloc[0] == 1


def _absorb_by_iteration(rows):
    moves = {}
    for f, t, n in rows:
        if f != t:
            moves.setdefault(f, {}).setdefault(t, 0)
            moves[f][t] += n
    stages = {f for f, t, _ in rows if f != t} | {t for f, t, _ in rows if f != t}
    p = {s: (1.0 if s == "Closed Won" else 0.0) for s in stages}
    for _ in range(20000):
        nxt = {}
        for s in stages:
            if s in ("Closed Won", "Closed Lost") or s not in moves:
                nxt[s] = p[s]
            else:
                tot = sum(moves[s].values())
                nxt[s] = sum(n / tot * p[t] for t, n in moves[s].items())
        p = nxt
    return p


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_absorption_matches_value_iteration(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = feed.stage_transition_counts(read_table(spark, data_dir, "deals"),
                                     read_table(spark, data_dir, "deal_updates"))
    rows = [(r.from_stage, r.to_stage, r.transitions) for r in t.collect()]
    got = {r.stage: r.p_won for r in feed.stage_absorption_probabilities(t).collect()}
    want = _absorb_by_iteration(rows)
    assert set(got) == set(want)
    for s in want:
        assert abs(got[s] - want[s]) < 1e-6, s


def test_transition_counts_reconcile_with_sequences(spark, sf001):
    t = feed.stage_transition_counts(read_table(spark, sf001, "deals"),
                                     read_table(spark, sf001, "deal_updates"))
    feed_rows = feed.dedupe_deal_updates(read_table(spark, sf001, "deal_updates")).where(
        F.lower(F.trim("op")) != "delete")
    in_deals = feed_rows.join(read_table(spark, sf001, "deals").select("deal_id"), "deal_id", "left_semi")
    ids = feed_rows.select("deal_id").distinct()
    only_feed = ids.join(read_table(spark, sf001, "deals").select("deal_id"), "deal_id", "left_anti").count()
    expected_steps = feed_rows.count() - only_feed
    assert t.agg(F.sum("transitions")).first()[0] == expected_steps
    assert in_deals.count() <= feed_rows.count()


STAGE_NAMES = {"lead": "Lead", "qualified": "Qualified", "proposal": "Proposal", "negotiation": "Negotiation",
               "closed won": "Closed Won", "closed lost": "Closed Lost", "in progress": "In Progress"}


def _norm_stage(s):
    if s is None:
        return "Unknown"
    t = s.strip()
    return STAGE_NAMES.get(t.lower(), t)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_velocity_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    deals = read_table(spark, data_dir, "deals").select("deal_id", "stage").toPandas()
    upd = read_table(spark, data_dir, "deal_updates").toPandas().drop_duplicates()
    upd = upd[upd["op"].str.strip().str.lower() != "delete"]
    seqs = {}
    for r in deals.itertuples():
        seqs.setdefault(r.deal_id, []).append((0, None, None, _norm_stage(r.stage)))
    for r in upd.itertuples():
        seqs.setdefault(r.deal_id, []).append((1, r.changed_at, r.update_id, _norm_stage(r.stage)))
    stays = {}
    for entries in seqs.values():
        entries.sort(key=lambda e: (e[0], e[1] if e[1] is not None else pd.Timestamp.min.tz_localize("UTC"), e[2] or 0))
        moves = [(e[1], e[3]) for prev, e in zip(entries, entries[1:]) if prev[3] != e[3]]
        for (t, s), nxt in zip(moves, moves[1:] + [None]):
            stays.setdefault(s, []).append(None if nxt is None else (nxt[0] - t).total_seconds() / 86400)
    got = {r.stage: r for r in feed.stage_velocity(read_table(spark, data_dir, "deals"),
                                                    read_table(spark, data_dir, "deal_updates")).collect()}
    assert set(got) == set(stays)
    for s, vals in stays.items():
        done = sorted(v for v in vals if v is not None)
        r = got[s]
        assert r.completed_stays == len(done) and r.open_stays == len(vals) - len(done)
        if done:
            assert r.avg_days == pytest.approx(sum(done) / len(done), rel=1e-9)
            ranks = [i + 1 for i, v in enumerate(done) if abs(v - r.median_days) < 1e-9]
            assert ranks and min(abs(k - 0.5 * len(done)) for k in ranks) <= 0.01 * len(done) + 1
        else:
            assert r.avg_days is None and r.median_days is None


def test_churn_model_ranks_inactive_accounts_higher(spark, sf001):
    """Learned from the reviews, the model ranks inactive accounts clearly above active ones."""
    from pyspark.ml.functions import vector_to_array

    model, data = learn.churn_model(load_model(spark, sf001), read_table(spark, sf001, "account_reviews"))
    scored = model.transform(data.where("label is not null")).select(
        "client_id", "label", vector_to_array("probability")[1].alias("p")).toPandas()
    ranks = scored["p"].rank()
    pos = scored["label"] == 1.0
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    auc = (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc > 0.7, auc
    assert scored["p"].between(0, 1).all()


def test_segment_forecast_matches_least_squares(spark, sf001):
    import datetime as dt

    import numpy as np
    m = load_model(spark, sf001)
    got = learn.monthly_revenue_forecast(m, dt.date(2025, 10, 31), 24, 3).toPandas()
    deals = m.deals.toPandas()
    progs = m.programs.toPandas()[["program_id", "program_name"]]
    key = deals["stage"].str.strip().str.lower()
    won = deals[(key == "closed won") & deals["close_date"].notna() & deals["program_id"].notna()]
    won = won[(won["close_date"] >= dt.date(2023, 11, 1)) & (won["close_date"] <= dt.date(2025, 10, 31))]
    won = won.merge(progs, on="program_id")
    won["t"] = [(d.year - 2023) * 12 + d.month - 11 for d in won["close_date"]]
    for name, g in won.groupby("program_name"):
        y = np.zeros(24)
        for t, v in zip(g["t"], g["deal_value"]):
            if v is not None and not pd.isna(v):
                y[t] += float(v)
        slope, intercept = np.polyfit(np.arange(24), y, 1)
        want = [max(intercept + slope * (23 + k), 0.0) for k in (1, 2, 3)]
        rows = got[(got["segment_type"] == "program") & (got["segment"] == name)].sort_values("month")
        assert [float(v) for v in rows["forecast_revenue"]] == pytest.approx(want, abs=0.01), name
