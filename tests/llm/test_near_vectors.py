"""Groups of near-duplicate vectors against brute force, on made-up vectors."""

import math
import random

import pytest

from dealscope.llm.near_vectors import near_vectors


def made_up_vectors():
    draw = random.Random(6)
    unit = lambda v: [x / math.sqrt(sum(y * y for y in v)) for x in v]
    noise = lambda: [draw.gauss(0, 1) for _ in range(16)]
    base = [unit(noise()) for _ in range(150)]
    vectors = list(base)
    for _ in range(250):  # near copies, some just inside the limit and some outside
        v, far = draw.choice(base[:40]), draw.uniform(0.02, 0.14)
        vectors.append([a + far * b for a, b in zip(v, noise())])
    vectors += [base[7]] * 30 + [[3 * x for x in base[8]]] + [[1e30 * x for x in base[9]], [1e-30 * x for x in base[9]]]
    odd = [None, [0.0] * 16, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return [(5 * n + 1, v) for n, v in enumerate(vectors + odd)]


def groups(vectors, threshold):
    """vec_id -> (n_links, component_id, kept)."""
    good = {i: v for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    scale = {i: max(map(abs, v)) for i, v in good.items()}
    unit = {i: [x / scale[i] for x in v] for i, v in good.items()}
    unit = {i: [x / math.sqrt(sum(y * y for y in v)) for x in v] for i, v in unit.items()}
    near = {i: [j for j in unit if i != j and i in unit and sum(a * b for a, b in zip(unit[i], unit[j])) >= threshold] for i, _ in vectors}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen), i == min(seen))
    return out


@pytest.fixture(scope="module")
def vectors():
    return made_up_vectors()


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*v, 0) for v in vectors], "vec_id long, embedding array<double>, node int").repartition(5)


def rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("parts", [{}, {"cell_vectors": 20}, {"cell_vectors": 60, "block_vectors": 25}])
def test_every_pair_is_found_without_a_limit_on_the_border(table, vectors, parts):
    assert rows(near_vectors(table, 0.9, reach=math.inf, **parts)) == groups(vectors, 0.9)


def test_nearly_every_pair_is_found_at_the_usual_reach(table, vectors):
    found, all_links = rows(near_vectors(table, 0.9, cell_vectors=20)), groups(vectors, 0.9)
    assert all(found[i][0] <= all_links[i][0] for i in found)
    assert sum(x[0] for x in found.values()) >= 0.98 * sum(x[0] for x in all_links.values())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    data = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0]), (None, [1.0, 0.0]), (None, None), (3, [0.0, 1.0])]
    table = spark.createDataFrame(data, "vec_id int, embedding array<float>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect())
    assert got == [(0, 0, None, True), (0, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert near_vectors(table.limit(0)).count() == near_vectors(table.where("embedding is null")).count() - 1 == 0
