"""The manifest against a plain version that builds every tree in memory, on made-up rows."""

import hashlib
import random
import zlib

import pytest

from dealscope.llm.hash_trees import hash_trees, root_from
from dealscope.llm.queries import document_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(leaves):
    """The root, and for each leaf its siblings as (before, after) from the bottom up."""
    level, paths, owner = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(owner):
            run = at - at % 16
            paths[leaf].append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        level = [sha("".join(level[n:n + 16])) for n in range(0, len(level), 16)]
        owner = [at // 16 for at in owner]
    return level[0], paths


def manifest(docs):
    """doc_id -> the row that the registered query returns."""
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d: sha("".join(map(part, d)))
    groups = {}
    for d in sorted(docs):
        groups.setdefault(d[1], []).append(d)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(d) for d in groups[s]]) for s in names}
    root, tops = climb([trees[s][0] for s in names])
    out = {}
    for top, source in zip(tops, names):
        for d, path in zip(groups[source], trees[source][1]):
            text, lower = d[4], lambda t: t and "".join(c.lower() if c.isascii() else c for c in t)
            own = leaf((*d[:4], lower(text))) if zlib.crc32(str(d[0]).encode()) % 5 == 0 else leaf(d)
            for before, after in path + top:
                own = sha(before + own + after)
            out[d[0]] = (leaf(d), trees[source][0], root, sha("".join(b + a for b, a in path + top)), own, own == root)
    return out


def rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 1, "": 2}, {"big": 5000, "é": 256, "z": 257, "B": 1, None: 33}])
def test_manifest_matches_plain_trees(spark, tmp_path, sizes):
    draw, docs = random.Random(2), []
    for source, n in sizes.items():
        for _ in range(n):
            text = draw.choice([None, "", "Some TEXT", "only lower", "ÉÀ mixed Case", "x:1-"]) if draw.random() < 0.9 else "A" * 5000
            docs.append((7 * len(docs) + 3, source, draw.choice([None, "en"]), draw.choice([None, 5]), text))
    draw.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(document_manifest(spark, str(tmp_path))) == manifest(docs)


def test_repeated_rows_and_odd_columns(spark):
    # Column names that the trees use themselves; two rows are equal, one has no place.
    data = [(1, "s", sha("a"), 0), (1, "s", sha("a"), 0), (None, "s", sha("b"), 1), (2, None, sha("c"), 2)]
    table = spark.createDataFrame(data, "position long, tree string, digest string, size int")
    got = hash_trees(table, "tree", "position", "digest")
    found = got.select("row.*", "subroot", "root", root_from(got["row.digest"], got["path"]).alias("again")).collect()
    assert len(found) == 4 and all(r.again == r.root for r in found)
    assert {r.subroot for r in found if r.tree == "s"} == {sha(sha("b") + sha("a") * 2)}
    assert {r.root for r in found} == {sha(sha("c") + sha(sha("b") + sha("a") * 2))}
    assert hash_trees(table.limit(0), "tree", "position", "digest").count() == 0
