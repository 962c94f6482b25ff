"""Monthly figures kept by differences equal a full snapshot, on deals and edits made up for this test."""

import datetime as dt
import random
from decimal import Decimal

from dealscope.model import ACCOUNTS, DEAL_UPDATES, DEALS, SalesModel
from dealscope.operators import dashboard, kpi_changes
from dealscope.operators.feed import merge_deal_updates
from dealscope.plans.stored import incremental_monthly_kpis
from dealscope.sources.store import TableStore

STAGES = ("Closed Won", " closed won", "Closed Lost", "Lead", None)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_differences_equal_a_full_snapshot(spark, tmp_path):
    draw = random.Random(8)
    day = lambda first, last: dt.date(first, 1, 1) + dt.timedelta(days=draw.randint(0, 364 * (last - first + 1)))
    image = lambda: {"client_id": draw.choice([1, 1, 2, 3, 4, 5, 99, None]), "deal_value": draw.choice([None, Decimal("10.50"), Decimal("-3.25")]),
                     "stage": draw.choice(STAGES), "close_date": draw.choice([None, day(2024, 2024), day(2025, 2025)]), "created_at": day(2023, 2023)}
    table = lambda schema, data: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema)
    accounts = table(ACCOUNTS, [{"client_id": n, "is_active": n in (3, 6) if n != 7 else None, "created_at": None if n == 5 else dt.date(2024, n, 1)}
                                for n in range(1, 8)])
    # The only deal of 2030 moves away, so the last months leave the table.
    deals = table(DEALS, [{"deal_id": n, **image()} for n in range(60)] + [{"deal_id": 60, **image(), "close_date": dt.date(2030, 1, 1)}])
    edits = [{"update_id": n, "deal_id": draw.randint(0, 80), **image(), "op": draw.choice(["upsert", "upsert", "delete"]),
              "changed_at": dt.datetime(2025, 11, 1 + n // 10, n % 10)} for n in range(200)]
    edits += [{"update_id": 200, "deal_id": 60, **image(), "op": "upsert", "changed_at": dt.datetime(2025, 12, 1)}]
    draw.shuffle(edits)  # late edits come in a later part

    deals.write.parquet(f"{tmp_path}/data/deals.parquet")
    accounts.write.parquet(f"{tmp_path}/data/accounts.parquet")
    store, feed = TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/data/deal_updates.parquet"
    for upto, new in ((80, edits[:80]), (80, []), (201, edits[80:] + edits[:5])):
        table(DEAL_UPDATES, new).write.mode("append").parquet(feed)
        merged = merge_deal_updates(deals, table(DEAL_UPDATES, edits[:upto]))
        want = rows(dashboard.monthly_kpi_snapshot(SalesModel(merged, accounts, None, None)))
        assert rows(incremental_monthly_kpis(spark, f"{tmp_path}/data", store)) == want
    assert max(r[0] for r in want) < 203001


def test_only_clients_with_edits_are_looked_at(spark):
    table = lambda schema, *data: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema)
    accounts = table(ACCOUNTS, *({"client_id": n, "is_active": False} for n in (1, 2)))
    deals = table(DEALS, *({"deal_id": n, "client_id": n, "close_date": dt.date(2025, n, 1)} for n in (1, 2)))
    state = kpi_changes.initial_state(deals, accounts)
    state["closes"] = state["closes"].where("client_id = 1")  # nothing is known of the client without edits
    edit = {"update_id": 1, "deal_id": 1, "client_id": 1, "close_date": dt.date(2025, 5, 1), "op": "upsert", "changed_at": dt.datetime(2025, 11, 1)}
    newer = kpi_changes.newer_edits(table(DEAL_UPDATES, edit), state)
    months = kpi_changes.changed_state(state, newer, deals, accounts)["months"]
    assert {r.month.month: r.churned for r in months.collect()} == {1: 0, 2: 1, 5: 1}
