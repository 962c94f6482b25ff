"""Documents linked by the similarity of their word shingles, with filters in several token orders.

If two sets are similar enough, then under any order of all tokens their first few tokens have one in
common.  Rare tokens first makes few documents meet; other orders keep pairs apart that met by
chance.  Only pairs that meet under every order are compared.

1. Five eighths of all shingles, chosen by hash, are counted in the whole corpus (`corpus_counts`).  They
   come first in every order and fill nearly all prefixes.  Each document leaves out of its prefix what
   no other document has, and most have nothing left.
2. Documents with equal sets become one.
3. Documents that meet under the first order, directly or by way of others, form a neighbourhood.
   Neighbourhoods are cut into blocks, and each pair of blocks is compared in a task of its own, which
   returns a spanning forest of its links, never all pairs.
4. Connected components over those forests are the classes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.joins import skew_join
from dealscope.llm.components import connected_components
from dealscope.llm.corpus_counts import ask, classes, dealt, in_order
from dealscope.llm.shared import WordHashes, partitions, rolling, stored, then_free

#: Odd factors that shuffle hashes: with a token's frequency class, each gives one order of all tokens.
_ORDERS = tuple(np.uint64(x) for x in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
_COLUMNS = 4096
#: Frequency class of shingles that weren't counted; they come last in every order.
_UNKNOWN = 255


def _shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of a shorter text, one for its whole sequence."""
    words = text.lower().split()
    return np.unique(rolling(hashes.of(words), min(width, len(words)) or 1))


def _counted(shingles: np.ndarray) -> np.ndarray:
    return shingles % np.uint64(8) < 5


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, block_documents: int = 1_000) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_links.

    Two documents are linked when their shared shingles are at least `percent` of all their shingles.
    Shingles are `width` consecutive words, lower-cased in A-Z and split at ASCII white space; a shorter
    text is one shingle.  `component_id` is the smallest doc_id that links lead to, and `n_links` counts
    the rows linked with this one, copies included.  Null and empty texts have no shingles and no links.
    Rows with the same doc_id count as one node; rows without an id are linked with nothing.
    """
    parts = partitions(docs)
    documents = dealt(docs)

    def sets(texts: list[bytes]) -> list[np.ndarray]:
        hashes = WordHashes()
        return [_shingles(x, width, hashes) for x in texts]

    def profile(table: pa.Table, told: pa.Table) -> pa.Table:
        table, texts = in_order(table)
        own = sets(texts)
        together = np.concatenate([np.empty(0, np.uint64), *own])
        counted = _counted(together)
        frequency = np.full(len(together), _UNKNOWN, np.uint8)
        frequency[counted] = classes(told, together[counted], parts)
        frequency = np.split(frequency, np.cumsum([len(x) for x in own])[:-1])
        first = [prefixes(x[f > 0], f[f > 0], len(x), percent)[0] for x, f in zip(own, frequency)]
        if_met = lambda values, kind: pa.array([x if len(p) else None for x, p in zip(values, first)], kind)
        return pa.table({
            "doc_id": table["doc_id"], "n_shingles": pa.array([len(x) for x in own], pa.int64()),
            "content": if_met((hashlib.blake2b(x, digest_size=16).hexdigest() for x in own), pa.string()),
            "first": if_met((x.view(np.int64) for x in first), pa.list_(pa.int64())),
            "shared": if_met((x[f > 0].tobytes() for x, f in zip(own, frequency)), pa.binary()),
            "frequency": if_met((f[f > 0].tobytes() for f in frequency), pa.binary())})

    def asked(texts: list[bytes]) -> tuple[np.ndarray, None]:
        together = np.concatenate([np.empty(0, np.uint64), *sets(texts)])
        return together[_counted(together)], None

    told = ask(documents, asked)
    kind = dict(docs.dtypes)["doc_id"]
    profiles = stored(documents.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(
        lambda table, told: then_free(profile, table, told), f"doc_id {kind}, n_shingles long, content string, first array<long>, shared binary, frequency binary"))

    met = profiles.where("content is not null and doc_id is not null")
    held = ["n_shingles", "first", "shared", "frequency"]
    kinds = stored(met.groupBy("content").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in held)))
    meetings = kinds.select("node", F.explode("first").alias("token"))
    hubs = meetings.groupBy("token").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    near = connected_components(meetings.join(hubs, "token").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    links = stored(_compared(kinds.drop("first"), near, kind, percent, block_documents))

    joined = connected_components(links.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    found = (kinds.select("content", "node", (F.col("copies") - 1).alias("others"))
             .join(links.groupBy("content").agg(F.sum("links").alias("links")), "content", "left")
             .join(joined, "node", "left")
             .select("content", F.coalesce("component", "node").alias("component_id"),
                     (F.col("others") + F.coalesce("links", F.lit(0))).cast("long").alias("n_links")))
    alone = profiles.where("content is null or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    # At most 1024 sets belong to a thousandth of the rows each; their copies are spread over several tasks.
    rows = kinds.agg(F.sum("copies").alias("rows"))
    hot = kinds.crossJoin(F.broadcast(rows)).where("1024 * copies >= rows").select("content", F.lit(True).alias("_hot"))
    ids = met.select("doc_id", "n_shingles", "content")
    return skew_join(ids, found, "content", salt_by="doc_id", hot=hot).select(*alone.columns).union(alone)


def prefixes(shared: np.ndarray, frequency: np.ndarray, size: int, percent: int) -> list[np.ndarray]:
    """What is left of a set's prefix under each order.

    `shared` are its shingles without those that are known to be in no other set; these come first in
    every order.  A partner has at least `percent` of the `size` shingles, so it can't miss one more
    than the rest, and that many form the prefix.
    """
    length = size - -(-percent * size // 100) + 1 - (size - len(shared))
    if not size or length <= 0:
        return [shared[:0]] * len(_ORDERS)
    return [shared[np.lexsort((shared * factor, frequency))[:length]] for factor in _ORDERS]


def _compared(kinds: DataFrame, near: DataFrame, kind: str, percent: int, block_documents: int) -> DataFrame:
    """Links of each neighbourhood as a forest: content, node, parent, links (rows linked, copies included)."""
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / block_documents).cast("int").alias("blocks"))
    dealt = kinds.join(near.join(sizes, "component"), "node").withColumn(
        "block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))  # each block meets all blocks, its own too
    dealt = dealt.withColumn("other", other).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("blocks", "other")

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("content")
        cross = table["low"][0] != table["high"][0]
        side = np.array(table["block"]) == table["low"][0].as_py()
        shared = [np.frombuffer(x, np.uint64) for x in table["shared"].to_pylist()]
        sizes = np.array(table["n_shingles"]).astype(np.int64)
        first = [prefixes(x, np.frombuffer(f, np.uint8), n, percent)
                 for x, f, n in zip(shared, table["frequency"].to_pylist(), sizes.tolist())]
        pairs = np.outer(side, ~side) if cross else np.ones((len(side), len(side)), bool)
        pairs |= pairs.T
        np.fill_diagonal(pairs, False)
        for n in range(len(_ORDERS)):  # they must meet under every order
            pairs &= shared_tokens([x[n] for x in first]) > 0
        left = np.flatnonzero(pairs.any(axis=1))
        common = shared_tokens([shared[n] for n in left])
        size = sizes[left]
        linked = pairs[np.ix_(left, left)] & (100 * common >= percent * (size[:, None] + size - common))
        parent = _parents(linked)
        copies = np.array(table["copies"])[left]
        kept = linked.any(axis=1)
        node = table["node"].take(pa.array(left))
        return pa.table({"content": table["content"].take(pa.array(left[kept])), "node": node.filter(pa.array(kept)),
                         "parent": node.take(pa.array(parent[kept])),
                         "links": pa.array((linked @ copies)[kept].astype(np.int64))})

    return dealt.groupBy("component", "low", "high").applyInArrow(
        lambda table: then_free(links, table), f"content string, node {kind}, parent {kind}, links long")


def shared_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens every two sets have in common, by products of 0-1 matrices."""
    common = np.zeros((len(sets), len(sets)), np.int64)
    if not sets:
        return common
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = count > 1
    column = (np.cumsum(kept) - 1)[column][kept[column]], owner[kept[column]]
    order = np.argsort(column[0], kind="stable")
    column, owner = column[0][order], column[1][order]
    for begin in range(0, int(kept.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [begin, begin + _COLUMNS])
        matrix = np.zeros((len(sets), min(_COLUMNS, int(kept.sum()) - begin)), np.float32)
        matrix[owner[low:high], column[low:high] - begin] = 1
        common += (matrix @ matrix.T).astype(np.int64)
    return common


def _parents(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row that it is connected with."""
    label = np.arange(len(linked))
    while len(label):
        least = np.where(linked, label, len(label)).min(axis=1)
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label
