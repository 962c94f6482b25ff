"""Generation, period comparisons, forecasts, sources and sinks, and restarts."""

import datetime as dt
import tempfile
import unicodedata
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealscope.model import DEALS, FLAT_EXPORT, load_model, read_table
from dealscope.operators import dashboard, quality, synthetic
from dealscope.plans import stored
from dealscope.sources.csv import read_csv, write_options
from dealscope.sources.store import TableStore
from dealscope.sources.tables import SchemaMismatch, load_sales_model


def fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_generated_deals_follow_the_rules_and_ignore_partitioning(spark, sf0001):
    m = load_model(spark, sf0001)
    a = synthetic.generate_sample_deals(spark, m, 400, 7).toPandas().sort_values("deal_id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        m2 = m.with_deals(m.deals).__class__(
            deals=m.deals, accounts=m.accounts.repartition(5), programs=m.programs.repartition(3),
            reps=m.reps.repartition(2))
        b = synthetic.generate_sample_deals(spark, m2, 400, 7).toPandas().sort_values("deal_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True))
    assert list(a["deal_id"]) == list(range(1, 401))
    progs = m.programs.where("base_price is not null").toPandas()
    price = {}
    for r in progs.itertuples():
        price.setdefault(r.program_name, set()).add(r.base_price)
    for r in a.itertuples():
        assert r.stage in ("Closed Won", "Closed Lost", "In Progress")
        assert dt.date(2024, 1, 1) <= r.close_date <= dt.date(2024, 12, 31)
        assert r.deal_value >= 2000
        assert any(max(p - 2000, Decimal(2000)) <= r.deal_value <= p + 8000 for p in price[r.program])
    c = synthetic.generate_sample_deals(spark, m, 400, 8).toPandas()
    assert not c.sort_values("deal_id").reset_index(drop=True).equals(a.reset_index(drop=True))


def test_generated_stage_shares_at_volume(spark, sf0001):
    m = load_model(spark, sf0001)
    shares = (synthetic.generate_sample_deals(spark, m, 100_000, 42).groupBy("stage").count().toPandas()
              .set_index("stage")["count"] / 100_000)
    for stage, w in synthetic.STAGE_WEIGHTS:
        assert abs(shares[stage] - w) <= 0.01


def _cards_by_hand(deals, accounts, start, end):
    d = deals[(deals["close_date"] >= start) & (deals["close_date"] <= end)]
    key = d["stage"].str.strip().str.lower()
    won = d[key == "closed won"]
    rev = sum((v for v in won["deal_value"] if v is not None and not pd.isna(v)), Decimal(0))
    valued = won["deal_value"].notna().sum()
    w, lost = len(won), int((key == "closed lost").sum())
    clients = int((accounts["created_at"].notna() & (accounts["created_at"] <= end)).sum())
    return rev, clients, (rev / valued if valued else None), w, lost


def _pct_change(cur, pri):
    if cur is None or pri is None or pri == 0:
        return None
    return float(((Decimal(cur) - Decimal(pri)) * 100 / Decimal(pri)).quantize(Decimal("0.1"), "ROUND_HALF_UP"))


def test_kpi_yoy_matches_hand_computation(spark, sf001):
    m = load_model(spark, sf001)
    deals, accounts = m.deals.toPandas(), m.accounts.toPandas()
    as_of = dt.date(2025, 10, 31)
    cur = _cards_by_hand(deals, accounts, dt.date(2025, 1, 1), as_of)
    pri = _cards_by_hand(deals, accounts, dt.date(2024, 1, 1), dt.date(2024, 10, 31))
    got = {r.metric: r for r in dashboard.kpi_yoy(m, as_of).collect()}
    assert list(got) == ["revenue", "deals_won", "avg_deal", "win_rate"]
    assert got["revenue"].current_value == pytest.approx(float(cur[0]))
    assert got["revenue"].delta == _pct_change(cur[0], pri[0])
    assert got["deals_won"].delta == _pct_change(cur[3], pri[3])
    assert got["avg_deal"].delta == _pct_change(cur[2], pri[2])
    wr = [float((Decimal(x[3]) * 100 / (x[3] + x[4])).quantize(Decimal("0.1"), "ROUND_HALF_UP"))
          for x in (cur, pri)]
    assert got["win_rate"].current_value == wr[0]
    assert got["win_rate"].delta == pytest.approx(wr[0] - wr[1])
    for r in got.values():
        assert r.direction == ("up" if (r.delta or 0) > 0 else "down" if (r.delta or 0) < 0 else "flat")


def test_kpi_deltas_compare_with_previous_quarter(spark, sf001):
    m = load_model(spark, sf001)
    deals, accounts = m.deals.toPandas(), m.accounts.toPandas()
    cur = _cards_by_hand(deals, accounts, dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    pri = _cards_by_hand(deals, accounts, dt.date(2024, 10, 1), dt.date(2024, 12, 31))
    got = {r.metric: r for r in dashboard.kpi_deltas(m, (2025, "Q1")).collect()}
    assert got["clients"].current_value == cur[1] and got["clients"].prior_value == pri[1]
    assert got["clients"].delta == _pct_change(cur[1], pri[1])
    assert got["revenue"].delta == _pct_change(cur[0], pri[0])


def test_smoothed_forecast_follows_the_recurrence(spark, sf001):
    deals = read_table(spark, sf001, "deals")
    got = dashboard.smoothed_revenue_forecast(deals, dt.date(2025, 10, 31), 0.3, 3).toPandas()
    hist, fc = got[~got["is_forecast"]], got[got["is_forecast"]]
    level = None
    for r in hist.itertuples():
        level = float(r.revenue) if level is None else 0.3 * float(r.revenue) + 0.7 * level
        assert r.level == pytest.approx(level, rel=1e-12)
    assert len(fc) == 3 and fc["revenue"].isna().all()
    assert all(v == pytest.approx(level) for v in fc["level"])
    assert hist["month"].iloc[-1] == dt.date(2025, 10, 1)


def test_csv_export_round_trips_awkward_text(spark):
    # Made-up rows with commas, quotes, line breaks, non-ASCII text, empty text and nulls.
    rows = [(1, 'Acme, "Quoted" Inc', "Tech", "East", "NY", "Alpha\nBeta", Decimal("12.50"), "Closed Won",
             dt.date(2024, 2, 29), "Zoë Ñandú 名前"),
            (2, "", None, "", None, "x", None, None, None, ""),
            (3, "back\\slash", "tab\there", " padded ", "NY", "😀", Decimal("-3.00"), "Lead",
             dt.date(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, FLAT_EXPORT)
    store = fresh_store(spark)
    path = store.write(df, "flat", fmt="csv", options=write_options())
    back = read_csv(spark, path, FLAT_EXPORT)
    assert sorted(back.collect()) == sorted(df.collect())
    header = spark.read.text(path).first()[0]
    assert header == ",".join(f.name for f in FLAT_EXPORT.fields)


def test_export_job_replaces_earlier_output(spark, sf0001):
    store = fresh_store(spark)
    a = stored.export_flat_deals(spark, sf0001, store).count()
    b = stored.export_flat_deals(spark, sf0001, store).count()
    assert a == b > 0
    assert store.read("flat_deals_csv", fmt="csv", options={"header": "true", "multiLine": "true",
                                                             "escape": '"'}).count() == a


def test_load_sales_model_fails_on_missing_or_mistyped_columns(spark, sf0001):
    got = {r.table_name: r.row_count for r in load_sales_model(spark, sf0001).collect()}
    assert got == {t: read_table(spark, sf0001, t).count() for t in got} and len(got) == 4
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("accounts", "programs", "sales_reps"):
        read_table(spark, sf0001, t).write.parquet(f"{bad}/{t}.parquet")
    read_table(spark, sf0001, "deals").drop("notes").write.parquet(f"{bad}/deals.parquet")
    with pytest.raises(SchemaMismatch, match="notes is missing"):
        load_sales_model(spark, bad)
    bad2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("accounts", "programs", "sales_reps"):
        read_table(spark, sf0001, t).write.parquet(f"{bad2}/{t}.parquet")
    read_table(spark, sf0001, "deals").withColumn("deal_value", F.col("deal_value").cast("string")) \
        .write.parquet(f"{bad2}/deals.parquet")
    with pytest.raises(SchemaMismatch, match="deal_value"):
        load_sales_model(spark, bad2)


def test_store_versions_replace_as_a_whole(spark):
    store = fresh_store(spark)
    assert store.read("t") is None
    first = store.write(spark.range(3), "t")
    second = store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert spark.read.parquet(first).count() == 3 and first != second
    again = TableStore(spark, store.root)
    assert again.read("t").count() == 5


def test_weekly_report_rerun_replaces_only_its_date(spark, sf0001):
    store = fresh_store(spark)
    a = stored.weekly_sales_report(spark, sf0001, dt.date(2025, 10, 31), store).collect()
    stored.weekly_sales_report(spark, sf0001, dt.date(2024, 6, 30), store)
    b = stored.weekly_sales_report(spark, sf0001, dt.date(2025, 10, 31), store).collect()
    assert sorted(a) == sorted(b)
    assert {r.result_name for r in a} == set(stored.REPORT_RESULTS)
    m = load_model(spark, sf0001)
    expect = {k: v.count() for k, v in stored.report_results(m, dt.date(2025, 10, 31)).items()}
    assert {r.result_name: r.row_count for r in a} == expect
    assert store.read("weekly_report/2024-06-30", part="executive_kpis").count() == 1


def test_dashboard_refresh_stores_nine_datasets(spark, sf0001):
    store = fresh_store(spark)
    got = {r.dataset: r.row_count for r in stored.dashboard_refresh(spark, sf0001, (2025, "Q3"),
                                                                   "Scale Sprint", store).collect()}
    assert set(got) == set(stored.DASHBOARD_DATASETS)
    assert got["kpi_cards"] == 1 and got["kpi_deltas"] == 4 and got["kpi_trends"] == 13
    assert got["funnel_conversion"] == 5 and got["revenue_vs_target"] == 3


def test_incremental_kpis_equal_snapshot_of_merged_deals_and_rerun_is_stable(spark, sf001):
    from dealscope.operators import feed
    store = fresh_store(spark)
    a = stored.incremental_monthly_kpis(spark, sf001, store)
    m = load_model(spark, sf001)
    merged = feed.merge_deal_updates(m.deals, read_table(spark, sf001, "deal_updates"))
    want = dashboard.monthly_kpi_snapshot(m.with_deals(merged))
    assert a.exceptAll(want).count() == 0 and want.exceptAll(a).count() == 0
    b = stored.incremental_monthly_kpis(spark, sf001, store)
    assert b.exceptAll(a).count() == 0 and a.count() == b.count()


def test_merge_rerun_changes_nothing(spark, sf001):
    store = fresh_store(spark)
    a = stored.merge_deal_updates(spark, sf001, store).collect()
    b = stored.merge_deal_updates(spark, sf001, store).collect()
    assert sorted(a) == sorted(b)


def test_import_resumes_by_file_and_rerun_is_stable(spark, sf001):
    flat = read_table(spark, sf001, "flat_deals")
    files = sorted(r[0] for r in flat.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    store = fresh_store(spark)
    stored.import_flat_exports(spark, flat.where(F.col("source_file").isin(half)), sf001, store)
    resumed = stored.import_flat_exports(spark, flat, sf001, store)
    one_shot = stored.import_flat_exports(spark, flat, sf001, fresh_store(spark))
    assert resumed.exceptAll(one_shot).count() == 0 and one_shot.exceptAll(resumed).count() == 0
    again = stored.import_flat_exports(spark, flat, sf001, store)
    assert again.exceptAll(resumed).count() == 0
    ids = one_shot.groupBy("deal_id").count().where("count > 1").count()
    assert ids == 0
    assert one_shot.schema == DEALS


def test_duplicate_accounts_by_brute_force(spark, odd):
    acc = read_table(spark, odd, "accounts").toPandas()
    key = acc["client_name"].map(lambda s: " ".join(unicodedata.normalize("NFC", s).split()).casefold())
    groups = acc.assign(k=key).groupby("k")["client_id"].agg(["count", "min"])
    want = {(r.client_id, k) for r, k in zip(acc.itertuples(), key) if groups.loc[k, "count"] >= 2}
    got = quality.duplicate_accounts(read_table(spark, odd, "accounts")).collect()
    assert {(r.client_id, r.name_key) for r in got} == want
    for r in got:
        assert r.group_size == groups.loc[r.name_key, "count"] and r.keeper_id == groups.loc[r.name_key, "min"]


def test_published_view_reads_data_added_later(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("accounts", "programs", "sales_reps"):
        read_table(spark, sf0001, t).write.parquet(f"{folder}/{t}.parquet")
    deals = read_table(spark, sf0001, "deals")
    deals.write.parquet(f"{folder}/deals.parquet")
    stored.publish_tables(spark, folder)
    before = spark.newSession().sql("SELECT sum(deals_won) FROM vw_kpi_summary").first()[0]
    extra = deals.where("lower(trim(stage)) = 'closed won'").limit(5).withColumn("deal_id", F.col("deal_id") + 10**12)
    extra.write.mode("append").parquet(f"{folder}/deals.parquet")
    after = spark.sql("SELECT sum(deals_won) FROM vw_kpi_summary").first()[0]
    assert after == before + 5
    assert spark.table("deals").schema == DEALS


def test_weekly_report_as_csv(spark, sf0001):
    store = fresh_store(spark)
    got = {r.result_name: r.row_count for r in
           stored.weekly_sales_report(spark, sf0001, dt.date(2025, 10, 31), store, fmt="csv").collect()}
    m = load_model(spark, sf0001)
    assert got == {k: v.count() for k, v in stored.report_results(m, dt.date(2025, 10, 31)).items()}
    path = store.current_path("weekly_report/2025-10-31")
    header = spark.read.text(f"{path}/report_by_program").first()[0]
    assert header == "program_name,revenue,deals,avg_deal"
