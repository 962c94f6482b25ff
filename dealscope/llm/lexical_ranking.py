"""BM25 ranking of all documents for each query text, counted straight from the documents.

There is no index of the documents.  One automaton holds the terms of all items; it reads each text once
and reports every term where it stands, however many items ask for it.  Terms carry a space on both sides, so
that they only match whole words.  A term's number leads to the items that hold it.

A first pass over the documents counts how many hold each term, a second one scores them.  Each task
keeps the best documents of each item only, and those are merged in two steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.shared import texts, written
from dealscope.llm.suffix_matches import words_of

#: A task scores so few documents at once that their table with all terms or items has no more cells.
_CELLS = 1_000_000


class Items:
    """Query texts as numbered terms, repeats included."""

    def __init__(self, items: list[tuple[int, str]]):
        numbers: dict[bytes, int] = {}
        self.rows = np.array([row for row, _ in items], np.int64)
        self.terms = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(text)], np.int64) for _, text in items]
        self.words = [w.decode() for w in numbers]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, word in enumerate(self.words):
            found.add_word(f" {word} ", number)
        found.make_automaton()
        return found


class Corpus(NamedTuple):
    """Documents with terms, their terms with repeats, and how many documents hold each of the items' terms."""

    documents: int
    terms: int
    holding: np.ndarray


class Counted(NamedTuple):
    """What the automaton found in a run of documents: one entry for each document and term."""

    sizes: np.ndarray
    owner: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _counted(column: pa.Array, automaton: ahocorasick.Automaton) -> Counted:
    sizes, owner, term, times = [], [], [], []
    for n, text in enumerate(texts(column)):
        words = words_of(text)
        own = Counter(map(itemgetter(1), automaton.iter(f" {b' '.join(words).decode()} "))) if words and len(automaton) else {}
        sizes.append(len(words))
        owner += [n] * len(own)
        term += own.keys()
        times += own.values()
    return Counted(*(np.array(x, np.int64) for x in (sizes, owner, term, times)))


def _batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def corpus_of(docs: DataFrame, items: Items) -> Corpus:
    """Counts over all documents; one row for each term of the items comes to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, totals = items.automaton(), np.zeros(len(items.words) + 2, np.int64)
        for batch in _batches(batches):
            found = _counted(batch.column(0), automaton)
            totals[:-2] += np.bincount(found.term, minlength=len(items.words))
            totals[-2:] += np.count_nonzero(found.sizes), found.sizes.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "n"])

    counts = np.zeros(len(items.words) + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return Corpus(int(counts[-2]), int(counts[-1]), counts[:-2])


def term_scores(found: Counted, corpus: Corpus) -> np.ndarray:
    """What each entry adds to the score of an item that holds its term once, in whole numbers."""
    weight = np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * corpus.holding + 1))).astype(np.int64)
    length = 75 + 25 * found.sizes * corpus.documents // max(1, corpus.terms)
    return weight[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 12 * length[found.owner]))


class Best:
    """The k best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.id = self.score = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of every item (row) for some documents (column)."""
        item, place = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, ids, score = (np.concatenate(x) for x in zip((self.item, self.id, self.score),
                                                          (item, ids[place], scores[item, place])))
        order = np.lexsort((ids, -score, item))
        item, ids, score = item[order], ids[order], score[order]
        starts = np.searchsorted(item, np.arange(len(self.least)))
        nth = np.arange(len(item)) - starts[item]
        last = nth == self.k - 1
        self.least[item[last]] = score[last]
        self.item, self.id, self.score = (x[nth < self.k] for x in (item, ids, score))


def _ranked(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The best k documents of each item in each task: item (row number), doc_id, score, task."""
    corpus = corpus_of(docs, items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best = items.automaton(), Best(len(items.terms), k)
        for batch in _batches(batches, max(1, min(1_000, _CELLS // max(len(items.words), len(items.terms))))):
            found = _counted(batch.column(1), automaton)
            table = np.zeros((len(items.words), batch.num_rows), np.int64)
            table[found.term, found.owner] = term_scores(found, corpus)
            best.add(np.stack([table[own].sum(axis=0) for own in items.terms]), np.array(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            items.rows[best.item], best.id, best.score, np.full(len(best.id), TaskContext.get().partitionId()))],
            ["item", "doc_id", "score", "task"])

    return docs.where("doc_id is not null").mapInArrow(score, "item long, doc_id long, score long, task long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 1_000_000) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id, score.

    `docs` has doc_id and text, `items` item_id and text.  Terms are runs of letters and digits, where only A-Z
    is lower-cased and all characters outside ASCII count as letters.  Documents that score 0 are left
    out, and equal scores go to the smaller doc_id.  Null and empty texts have no terms.  Documents without an
    id count in the statistics but aren't returned.  Repeated rows are ranked each, and so are repeated items.

    Items go out to the tasks in blocks of about `block_bytes` of text, each of which takes two passes over the
    documents, so any number of items can be ranked.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    asked = written(items.select(items["item_id"], items["text"].cast("string").alias("text"))
                    .withColumn("item", F.monotonically_increasing_id()))
    none = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long, task long")
    found, block, size = none, [], 0
    for item, text in asked.where("text is not null").select("item", "text").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_bytes:
            found, block, size = found.union(written(_ranked(docs, Items(block), k))), [], 0
    if block:
        found = found.union(_ranked(docs, Items(block), k))
    order = [F.desc("score"), F.col("doc_id")]
    for group in (["item", F.col("task") % 1_000], ["item"]):  # a third of all tasks may have rows for every item
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return found.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
