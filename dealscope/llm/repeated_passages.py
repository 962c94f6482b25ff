"""Removal of passages that occur more than once, found with fixed-block anchors.

The index holds every document's non-overlapping blocks of words.  All rolling windows of the block's
length probe it.  A passage of `window` words always contains a whole block, so if it occurs twice, both
places are hit.  Hits are then extended: all `window`-word runs around them are compared in full, and
those that occur again make up the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.corpus_counts import ask, ask_again, classes, dealt, in_order
from dealscope.llm.shared import WordHashes, partitions, rolling


def _rolled(documents: list[bytes], width: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of a bucket, their first word's place in the bucket, and that in the document."""
    parts, places, own, begin = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for text in documents:
        words = text.split()
        if len(words) >= width:
            parts.append(rolling(hashes.of(words), width))
            own.append(np.arange(len(parts[-1])))
            places.append(own[-1] + begin)
        begin += len(words)
    return np.concatenate(parts), np.concatenate(places), np.concatenate(own)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (the words left, joined by one space).

    Words are runs of characters other than ASCII white space.  A word goes if it lies in any `window`
    consecutive words that also start elsewhere, in this or another document; all copies of a passage
    go, as windows are judged on the input.  Null and empty texts have no words and keep an empty text.
    A repeated row counts as a document of its own.
    """
    block = (window + 1) // 2  # any `window` words hold a whole block that starts at a multiple of this
    parts = partitions(docs)
    documents = dealt(docs)

    def probes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys, _, own = _rolled(texts, block, WordHashes())
        return keys, own % block == 0  # the index holds the blocks that don't overlap

    def candidates(texts: list[bytes], told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = WordHashes()
        keys, places, _ = _rolled(texts, block, hashes)
        hit = np.zeros(sum(len(x.split()) for x in texts) + window, np.int64)
        hit[places] = classes(told, keys, parts) > 0
        near = np.cumsum(np.append(0, hit))
        keys, places, _ = _rolled(texts, window, hashes)
        # A repeated run has a repeated block among its first `block` windows.
        chosen = near[places + block] > near[places]
        return keys[chosen], places[chosen]

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        table, texts = in_order(table)
        words = [x.split() for x in texts]
        ends = np.cumsum([len(x) for x in words])
        starts = np.frombuffer(b"".join(told["answers"].to_pylist()), np.uint32).astype(np.int64)
        change = np.zeros(int(ends[-1] if len(ends) else 0) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        kept = np.split(np.cumsum(change[:-1]) == 0, ends[:-1])
        removed = [len(x) - int(k.sum()) for x, k in zip(words, kept)]
        left = [b" ".join(x if not gone else [w for w, k in zip(x, own.tolist()) if k])
                for x, own, gone in zip(words, kept, removed)]
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array([len(x) for x in words], pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(left, pa.binary()).cast(pa.string())})

    repeated = ask_again(documents, ask(documents, probes), candidates)
    kind = dict(docs.dtypes)["doc_id"]
    return documents.groupBy("bucket").cogroup(repeated.groupBy("bucket")).applyInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
