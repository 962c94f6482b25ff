"""Training sequences filled with lexically similar documents.

Documents are packed in shards of bounded size.  A shard holds an inverted index of its documents'
tokens with BM25 weights.  A seed document opens a sequence; the index returns its unused neighbours,
best first, and they fill the sequence greedily.  The document that reaches the end of the window is
cut there, and its rest opens the next sequence.  What is left when a shard has no more documents is
cut at powers of two, which need no padding.

Shards are made by content, not by where documents were stored, so neighbours are found in the whole
corpus.  Each document's BM25 weights are projected onto a few dimensions and assigned to one of the centroids of a
spherical k-means; within a cell, documents stand in the order of one of their rarest shared tokens, which
brings copies together.  Shards are runs of that order.  How rare a token is, and how long a document usually is, is
counted over all documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.near_vectors import centroids
from dealscope.llm.shared import free, partitions, written

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_ID = np.dtype("<u4")
#: Dimensions in which documents are compared to make shards, and how many of a document's rarest tokens choose its key there.
_DIMENSIONS, _RARE, _LAST = 64, 16, np.uint64(2 ** 63 - 1)
#: Tokens that the vocabulary reserves; a text that spells one gets its id.
RESERVED = {"<|endoftext|>": 50256}


@cache
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=RESERVED)


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents: each token's weight by rarity, and the mean length."""

    idf: np.ndarray
    mean_size: float
    shared: np.ndarray
    documents: int

    def weight(self, tokens: np.ndarray, count: np.ndarray, size: np.ndarray | int, k1: float = 1.2, b: float = 0.75) -> np.ndarray:
        """BM25 weight of tokens that occur `count` times in documents of these sizes."""
        return self.idf[tokens] * count * (k1 + 1) / (count + k1 * (1 - b + b * size / self.mean_size))


def corpus_of(encoded: DataFrame, kind: np.dtype) -> Corpus:
    """Counts over all documents' `ids`; one row per token of the vocabulary goes to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, size, df = 0, 0, np.zeros(0, np.int64)
        for batch in batches:
            for ids in (np.frombuffer(x, kind) for x in batch.column(0).to_pylist()):
                documents, size = documents + 1, size + len(ids)
                tokens = np.unique(ids)
                if tokens[-1] >= len(df):
                    df = np.pad(df, (0, int(tokens[-1]) + 1 - len(df)))
                df[tokens] += 1
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], held])),
                                          pa.array(np.concatenate([[documents, size], df[held]]))], ["token", "n"])

    rows = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = {token: n for token, n in rows.collect()}
    documents, size = counts.pop(-2, 0), counts.pop(-1, 0)
    df = np.zeros(max(counts, default=-1) + 1)
    df[list(counts)] = list(counts.values())
    return Corpus(np.log1p((documents - df + 0.5) / (df + 0.5)), size / max(1, documents), df > 1, documents)


class Topics(NamedTuple):
    """Where a document stands in the order by content."""

    corpus: Corpus
    centers: np.ndarray

    def place(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each document's cell, and a key that documents with the same rare tokens are likely to share."""
        vectors, keys = np.zeros((len(documents), _DIMENSIONS)), np.zeros(len(documents), np.int64)
        spread = _directions(len(self.corpus.idf))
        order = (np.arange(len(self.corpus.idf), dtype=np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1)
        for n, ids in enumerate(documents):
            tokens, count = np.unique(ids, return_counts=True)
            vectors[n] = self.corpus.weight(tokens, count, len(ids)) @ spread[tokens]
            tokens = tokens[self.corpus.shared[tokens]]
            rare = tokens[np.argsort(-self.corpus.idf[tokens], kind="stable")[:_RARE]]
            keys[n] = order[rare].min(initial=_LAST)
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors /= np.where(length > 0, length, 1)
        return (vectors @ self.centers.T).argmax(axis=1) if len(self.centers) else vectors, keys


@cache
def _directions(tokens: int) -> np.ndarray:
    """A fixed random direction for each token."""
    return np.random.default_rng(0).standard_normal((tokens, _DIMENSIONS), np.float32)


def topics_of(encoded: DataFrame, corpus: Corpus, kind: np.dtype, shard_documents: int, most_cells: int = 1_024,
              sample: int = 32) -> Topics:
    """Centroids from about `sample` documents for each cell; there is a cell for every shard, up to `most_cells`."""
    cells = min(most_cells, -(-corpus.documents // shard_documents))
    asked = encoded.where(F.pmod(F.xxhash64("ids"), F.lit(max(1, corpus.documents))) < sample * cells)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = Topics(corpus, np.empty((0, _DIMENSIONS))).place([np.frombuffer(x, kind) for x in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64()))], ["vector"])

    vectors = asked.select("ids").distinct().mapInArrow(project, "vector array<double>").toArrow()["vector"].to_pylist()
    return Topics(corpus, centroids(np.array(vectors).reshape(-1, _DIMENSIONS), cells))


class Neighbours:
    """BM25 index of a shard: for every token the documents that hold it, with their weights."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus):
        n = len(documents)
        sizes = np.array([len(x) for x in documents])
        pairs, count = np.unique(np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), sizes),
                                 return_counts=True)
        tokens = pairs // n
        df = np.bincount(tokens)
        owner = pairs % n
        weight = corpus.weight(tokens, count, sizes[owner])
        # Tokens of many documents have a row of weights each, which is faster to add up than a list.
        often = 10 * df > n
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        dense = often[tokens]
        self.rows = np.zeros((np.count_nonzero(often), n), np.float32)
        self.rows[self.row[tokens[dense]], owner[dense]] = weight[dense]
        self.owner, self.weight = owner[~dense], weight[~dense]
        self.begin = np.searchsorted(tokens[~dense], np.arange(len(df) + 1))
        self.used = np.zeros(n, bool)

    def of(self, ids: np.ndarray, most: int) -> np.ndarray:
        """Unused documents, best match first; those without a common token come last."""
        tokens = np.unique(ids)
        begin, size = self.begin[tokens], self.begin[tokens + 1] - self.begin[tokens]
        places = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        asked = np.zeros(len(self.rows), np.float32)
        asked[self.row[tokens][self.row[tokens] >= 0]] = 1
        score = np.bincount(self.owner[places], self.weight[places], len(self.used)) + asked @ self.rows
        free = np.flatnonzero(~self.used)
        if len(free) > most:
            free = free[np.argpartition(-score[free], most)[:most]]
        return free[np.lexsort((free, -score[free]))]


def pack(documents: list[np.ndarray], window: int, corpus: Corpus) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of a shard once."""
    index = Neighbours(documents, corpus)
    pieces: list[tuple[int, int, int, int, int]] = []
    todo = sum(map(len, documents))
    sequence, offset, room = 0, 0, _room(todo, window)
    seed = documents[0]

    def place(document: int) -> bool:
        """Put a document into the open sequence and those after it; true if it opened a new one."""
        nonlocal todo, sequence, offset, room, seed
        index.used[document] = True
        ids, start, opened = documents[document], 0, False
        while start < len(ids):
            if offset == 0:
                seed, opened = ids[start:start + window], True
            length = min(len(ids) - start, room - offset)
            pieces.append((document, start, length, sequence, offset))
            start, offset, todo = start + length, offset + length, todo - length
            if offset == room:
                sequence, offset, room = sequence + 1, 0, _room(todo, window)
        return opened

    for first in np.argsort([-len(x) for x in documents], kind="stable").tolist():
        if not index.used[first]:
            place(first)
        while offset:  # the sequence is open: fill it with its seed's neighbours
            for neighbour in index.of(seed, 32).tolist():
                if place(neighbour) or not offset:
                    break
    return pieces


def _room(todo: int, window: int) -> int:
    """The next sequence's size: a full window, or the largest power of two that can still be filled."""
    return window if todo >= window else 1 << todo.bit_length() - 1 if todo else 0


def packed_sequences(docs: DataFrame, rank_file: str, window: int = 2048, end_id: int = 1,
                     shard_documents: int = 2_000) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    `start` counts the document's ids before the piece, `ids` are the piece's token ids as
    little-endian 32-bit integers, `doc_tokens` counts the document's ids with the closing `end_id`.
    The pieces of a sequence lie side by side from offset 0 and fill `window` ids, or a smaller power
    of two at a shard's end.  A null or empty text is its closing id alone; repeated rows are packed
    each; an empty table gives no rows.  `window` must be a power of two.
    """
    largest = max(_encoding(rank_file).max_token_value, end_id)
    kind = np.dtype("<u2" if largest < 65_536 else _ID)  # stored ids take up as little room as they can

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = _encoding(rank_file), np.array([end_id], kind).tobytes()
        encode = lambda text: encoding.encode_to_numpy(text or "", allowed_special="all").astype(kind).tobytes() + end
        for part in _parts(batches, 500):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(encode, part.column(1).to_pylist()), pa.binary())],
                                             ["doc_id", "ids"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, 500):
            cell, key = topics.place([np.frombuffer(x, kind) for x in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell), pa.array(key)], ["doc_id", "ids", "cell", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40  # no two tasks share a number
        for shard in _parts(batches, shard_documents):
            ids = [np.frombuffer(x, kind) for x in shard.column(1).to_pylist()]
            document, start, length, number, offset = (np.array(x, np.int64) for x in zip(*pack(ids, window, corpus)))
            yield pa.RecordBatch.from_arrays(
                [shard.column(0).take(pa.array(document)), pa.array(start), pa.array(length),
                 pa.array([ids[d][s:s + n].astype(_ID).tobytes() for d, s, n in zip(document, start, length)], pa.binary()),
                 pa.array(np.array([len(x) for x in ids], np.int64)[document]), pa.array(number + sequence),
                 pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += int(number[-1]) + 1

    id_kind = dict(docs.dtypes)["doc_id"]
    encoded = written(docs.select(docs["doc_id"], docs["text"].cast("string")).mapInArrow(tokenise, f"doc_id {id_kind}, ids binary"))
    corpus = corpus_of(encoded, kind)
    topics = topics_of(encoded, corpus, kind, shard_documents)
    placed = encoded.mapInArrow(place, f"doc_id {id_kind}, ids binary, cell long, key long")
    order, tasks = ["cell", "key", "doc_id"], min(partitions(docs), max(1, corpus.documents // shard_documents))
    return placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(
        run, f"doc_id {id_kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        free()
