"""Exact rounding, stage normalization and the distributed rank against brute force."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealscope.functions.measures import canonical_stage, is_won, round_div
from dealscope.functions.ranking import rank_keys


def exact(num: int, den: int, digits: int):
    if den == 0:
        return None
    q = Fraction(num, den)
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 10 ** digits
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return Decimal(sign * whole).scaleb(-digits).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**17, 10**17), st.integers(-10**15, 10**15)), min_size=1,
                max_size=40), st.sampled_from([0, 1, 2]))
def test_round_div_is_exact(spark, pairs, digits):
    # Values include near-half cases: add (2k+1) * den / 2 patterns.
    pairs = pairs + [(2 * d + 1, 2 * d) for _, d in pairs if d] + [(5, 10), (-5, 10), (15, -10)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_div(F.col("n"), F.col("d"), digits)).collect()]
    want = [exact(n, d, digits) for n, d in pairs]
    assert got == want


def test_round_div_null_inputs(spark):
    df = spark.createDataFrame([(None, 3), (3, None), (3, 0)], "n long, d long")
    assert [r[0] for r in df.select(round_div(F.col("n"), F.col("d"), 1)).collect()] == [None, None, None]


def test_stage_normalization(spark):
    raw = ["Closed Won", " closed won\t", "CLOSED WON", "Closed-Won", None, "in progress ", "", "Closed  Won"]
    df = spark.createDataFrame([(s,) for s in raw], "stage string")
    got = df.select(canonical_stage().alias("c"), is_won().alias("w")).collect()
    assert [r.c for r in got] == ["Closed Won", "Closed Won", "Closed Won", "Closed-Won", None,
                                  "In Progress", "", "Closed  Won"]
    assert [r.w for r in got] == [True, True, True, False, False, False, False, False]


@pytest.mark.parametrize("descending", [True, False])
def test_rank_keys_matches_brute_force(spark, descending):
    values = [5, 3, 3, 9, None, 0, 0, 0, 7, 3, 12, 12, None] + list(range(40))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.rank for r in rank_keys(df, "v", descending=descending, buckets=4).collect()}
    for i, v in enumerate(values):
        if v is None:
            before = sum(1 for w in values if w is not None)
        elif descending:
            before = sum(1 for w in values if w is not None and w > v)
        else:
            before = sum(1 for w in values if w is not None and w < v)
        assert got[i] == 1 + before, (i, v)


def test_with_predecessor_equals_lag_when_one_key_spans_buckets(spark):
    from pyspark.sql import Window

    from dealscope.functions.ranking import row_positions, with_predecessor
    # Key 7 holds a third of the rows, so its sequence crosses bucket boundaries.
    df = spark.range(900).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 40).alias("k"),
        F.col("id").alias("t"), (F.col("id") * 13 % 101).alias("v"))
    got = with_predecessor(df, "k", ["t"], ["v"], buckets=6)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    pos = [r.pos for r in row_positions(df, [F.col("k"), F.col("t")], buckets=6).collect()]
    assert sorted(pos) == list(range(1, 901))
