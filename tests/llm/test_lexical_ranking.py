"""Ranked documents against scores worked out one by one, on made-up texts."""

import math
import random
import re

import pytest

from dealscope.llm.lexical_ranking import ranked_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    own = [(d, terms(t)) for d, t in docs]
    number, total = sum(1 for _, t in own if t), sum(len(t) for _, t in own)
    out = {}
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in o for _, o in own) + 1))) for t in terms(text)}
        scores = []
        for d, o in own:
            m = 100 - 25 + (25 * len(o) * number) // total
            score = sum(weight[t] * ((1_000_000_000 * o.count(t)) // (1000 * o.count(t) + 12 * m)) for t in terms(text))
            if score > 0 and d is not None:
                scores.append((-score, d))
        out[item] = [(n, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return {i: r for i, r in out.items() if r}


@pytest.mark.parametrize("block_bytes", [1, 40, 1_000_000])
def test_ranking_matches_brute_force(spark, block_bytes):
    draw = random.Random(4)
    word = lambda: draw.choice(["a", "ab", "b", "Ab", "é", "É", "zeta", "x1", "日本", "a\x00b", "a-b", "_"])
    docs = [(n, " ".join(word() for _ in range(draw.randint(1, 40)))) for n in range(120)]
    docs += [(200 + n, docs[3][1]) for n in range(9)] + [(300, None), (301, ""), (302, " . "), (None, "zeta zeta"), (303, "zeta " * 50_000)]
    items = [(1, "A ab ab, zeta"), (2, "É"), (3, None), (4, "..."), (5, "missing"), (6, "日本 a x1 b"), (7, "zeta")]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item int").repartition(4)
    found = {}
    for r in sorted(ranked_documents(table, spark.createDataFrame(items, "item_id int, text string"), 7, block_bytes).collect()):
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert found == ranked(docs, items, 7)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, "three"), (3, "four")], "doc_id int, text string")
    items = spark.createDataFrame([("i", "two"), ("i", "two")], "item_id string, text string")
    got = sorted((r.item_id, r["rank"], r.doc_id) for r in ranked_documents(docs, items).collect())
    assert got == [("i", 1, 1), ("i", 1, 1), ("i", 2, 1), ("i", 2, 1)]
    assert ranked_documents(docs.limit(0), items).count() == ranked_documents(docs, items.limit(0)).count() == 0
