"""Bursts of edits over restarts and repeated batches, against the SQL statement, and on edits made up for this test."""

import datetime as dt

from dealscope.model import DEAL_UPDATES, read_table
from dealscope.query_sql import query_sql
from dealscope.sources.store import TableStore
from dealscope.streaming import edit_bursts
from tests.compare import assert_same, duck, duck_rows, spark_rows


def test_bursts_of_the_whole_feed_over_a_restart(spark, tmp_path, sf001):
    feed, store = read_table(spark, sf001, "deal_updates"), TableStore(spark, f"{tmp_path}/store")
    cuts = [dt.datetime(2000, 1, 1), dt.datetime(2025, 11, 15), dt.datetime(2025, 12, 5), dt.datetime(2030, 1, 1)]
    for first, last in zip(cuts, cuts[1:]):  # each run starts again where the one before stopped
        part = feed.where((feed["ingested_at"] >= first) & (feed["ingested_at"] < last))
        part.repartitionByRange(2, "ingested_at").write.mode("append").parquet(f"{tmp_path}/feed")
        got = edit_bursts.stream_edit_bursts(spark, f"{tmp_path}/feed", store, f"{tmp_path}/checkpoint")
    assert_same(spark_rows(got), duck_rows(duck(sf001), query_sql()["stream_edit_bursts"]), False)
    late = edit_bursts.late_edits(store, feed).count()
    assert late > 0 and got.agg({"edits": "sum"}).first()[0] + late == feed.select("update_id").distinct().count()
    assert store.read(edit_bursts.OPEN).count() < got.count() / 2  # bursts that can't grow were forgotten


def test_limits_and_a_repeated_batch(spark, tmp_path):
    def edit(number, deal, changed, arrived):
        own = {"update_id": number, "deal_id": deal, "changed_at": changed, "ingested_at": arrived, "op": "upsert"}
        return tuple(own.get(f.name) for f in DEAL_UPDATES.fields)

    at = lambda day, hour=0, second=0: dt.datetime(2025, 11, day, hour, 0, second)
    rows = [edit(1, 1, at(1), at(1)), edit(2, 1, at(2), at(2)), edit(2, 1, at(2), at(2)),  # just in time, and delivered twice
            edit(3, 1, at(3, 0, 1), at(3, 1)),  # a second too late for the burst
            edit(4, 2, at(1), at(4)), edit(5, 2, at(1), at(4, 0, 1))]  # the last one arrives too late
    spark.createDataFrame(rows, DEAL_UPDATES).coalesce(1).write.parquet(f"{tmp_path}/feed")
    store = TableStore(spark, f"{tmp_path}/store")
    want = [(1, at(1), at(2), 2), (1, at(3, 0, 1), at(3, 0, 1), 1), (2, at(1), at(1), 1)]
    for checkpoint in ("one", "two"):  # a new checkpoint reads the feed again
        got = edit_bursts.stream_edit_bursts(spark, f"{tmp_path}/feed", store, f"{tmp_path}/{checkpoint}")
        assert sorted(map(tuple, got.collect())) == want
    assert [r.update_id for r in edit_bursts.late_edits(store, spark.createDataFrame(rows, DEAL_UPDATES)).collect()] == [5]
