"""Replayed batches and new checkpoints on a store that already has totals, on edits made up for these tests."""

import datetime as dt
from decimal import Decimal

from dealscope.model import DEAL_UPDATES, DEALS
from dealscope.sources.store import TableStore
from dealscope.streaming import feed_stream


def _edits(spark, *rows):
    """Edits as (update id, deal, value, day of November)."""
    full = []
    for update, deal, value, day in rows:
        own = {"update_id": update, "deal_id": deal, "deal_value": Decimal(value), "stage": "Closed Won", "op": "upsert",
               "changed_at": dt.datetime(2025, 11, day, 12), "ingested_at": dt.datetime(2025, 11, day, 13)}
        full.append(tuple(own.get(f.name) for f in DEAL_UPDATES.fields))
    return spark.createDataFrame(full, DEAL_UPDATES).coalesce(1)


def _totals(df):
    return {r.day.day: (r.won_edits, int(r.won_value)) for r in df.collect()}


def test_a_new_checkpoint_on_the_same_store_gives_right_totals(spark, tmp_path):
    feed, store = str(tmp_path / "feed"), TableStore(spark, str(tmp_path / "store"))
    _edits(spark, (1, 1, 10, 2), (2, 2, 20, 3)).write.parquet(feed)
    run = lambda checkpoint: _totals(feed_stream.stream_won_revenue_by_day(spark, feed, store, str(tmp_path / checkpoint)))
    assert run("first") == {2: (1, 10), 3: (1, 20)}
    _edits(spark, (2, 2, 20, 3), (3, 3, 5, 3)).write.mode("append").parquet(feed)  # one edit comes twice
    assert run("second") == {2: (1, 10), 3: (2, 25)}
    assert run("first") == {2: (1, 10), 3: (2, 25)}


def test_a_batch_that_is_stored_but_not_noted_is_applied_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    upsert = feed_stream._upsert_keyed(store, "totals", ["k"], "checkpoint")
    table = lambda *rows: spark.createDataFrame(rows, "k string, n int")
    upsert(table(("a", 1), (None, 2)), 0)
    upsert(table((None, 3), ("b", 4)), 1)
    upsert(table((None, 3), ("b", 4)), 1)
    assert {r.k: r.n for r in store.read("totals").collect()} == {"a": 1, None: 3, "b": 4}
    assert store.read("totals").count() == 3
    assert store.has_batch("totals", 1, "checkpoint") and not store.has_batch("totals", 1, "other")


def test_the_streamed_deals_are_a_stored_table(spark, tmp_path):
    feed, store = str(tmp_path / "feed"), TableStore(spark, str(tmp_path / "store"))
    deal = lambda n: tuple({"deal_id": n, "deal_value": Decimal(1), "stage": "Lead"}.get(f.name) for f in DEALS.fields)
    deals = spark.createDataFrame([deal(1), deal(9)], DEALS)
    _edits(spark, (1, 1, 10, 2), (2, 2, 20, 3)).write.parquet(feed)
    got = feed_stream.stream_deal_updates(spark, feed, deals, store, str(tmp_path / "checkpoint"))
    assert {r.deal_id: int(r.deal_value) for r in got.collect()} == {1: 10, 2: 20, 9: 1}
    assert store.read(feed_stream.STREAM_DEALS).count() == 3


def test_a_run_without_end_keeps_the_stored_deals_current(spark, tmp_path):
    feed, store = str(tmp_path / "feed"), TableStore(spark, str(tmp_path / "store"))
    _edits(spark, (1, 1, 10, 2)).write.parquet(feed)
    feed_stream.stream_deal_updates(spark, feed, spark.createDataFrame([], DEALS), store, str(tmp_path / "checkpoint"),
                                    available_now=False, batches_per_version=1)
    [query] = spark.streams.active
    try:
        for edit in ((2, 2, 20, 3), (3, 1, 30, 4)):
            _edits(spark, edit).write.mode("append").parquet(feed)
            query.processAllAvailable()
        assert {r.deal_id: int(r.deal_value) for r in store.read(feed_stream.STREAM_DEALS).collect()} == {1: 30, 2: 20}
    finally:
        query.stop()
