"""Every query with a SQL statement of its result returns the same rows as that SQL on DuckDB.

Run on a regular scale and on the small tables with nulls, repeated rows and
repeated keys; queries whose SQL ends in ORDER BY must also match in order.
"""

import pytest

from dealscope.plans import jobs, stored
from dealscope.query_sql import query_sql
from tests.compare import assert_same, duck, duck_rows, is_ordered, spark_rows

STREAMED = {"stream_deal_updates", "stream_won_revenue_by_day", "stream_stage_change_counts", "stream_edit_bursts"}
NAMES = [n for n in query_sql() if n not in STREAMED]


def job(name):
    return getattr(jobs, name, None) or getattr(stored, name)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    sql = query_sql()[name]
    got = spark_rows(job(name)(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert_same(got, want, is_ordered(sql), f"{name}@{which}")
