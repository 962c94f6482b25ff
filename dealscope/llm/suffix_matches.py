"""Verbatim benchmark passages in training documents, found with suffix arrays over the documents.

Each task builds suffix arrays over shards of the documents that it reads: the word positions sorted
by the words that follow.  Every benchmark suffix is looked up by binary search.  The equal range
gives all places of its first `window` words, and each place is followed as far as the words agree,
which gives the longest verbatim match.  Suffixes whose first words don't all occur in the benchmark
can't match and are left out of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.shared import texts

#: Upper case becomes lower case; every ASCII byte that is neither letter nor digit becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))
_FOUND = "n_words long, n_hit long, item_ids array<string>, longest long, longest_at long, hits binary"


def words_of(text: str | bytes | None) -> list[bytes]:
    """Runs of lower-cased letters and digits; all characters outside ASCII count as letters."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_LETTERS).split()


class BenchmarkBlock:
    """Benchmark items as numbered words, and where their windows start.

    A window is `window` consecutive words of an item; a shorter item is one window.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        words: list[int] = []
        starts, lengths, owners = [], [], []
        for item_id, text in items:
            own = [number(w) for w in words_of(text)]
            for start in range(max(1, len(own) - window + 1) if own else 0):
                starts.append(len(words) + start)
                lengths.append(min(window, len(own)))
                owners.append(item_id)
            words += [*own, -1]  # no document has this word, so no match crosses an item's end
        self.words = np.array(words + [-1] * window, np.int32)
        # Equal windows of several items are looked up once.
        first: dict[bytes, int] = {}
        self.owners: list[set[str]] = []
        kept, copies = [], []
        for start, length, owner in zip(starts, lengths, owners):
            n = first.setdefault(self.words[start:start + length].tobytes(), len(first))
            if n == len(self.owners):
                self.owners.append(set())
                kept.append((start, length))
                copies.append([])
            self.owners[n].add(owner)
            copies[n].append(start)
        self.starts, self.lengths = (np.array(x, np.int64) for x in (zip(*kept) if kept else ((), ())))
        self.copies = np.array([s for own in copies for s in own], np.int64)
        self.n_copies = np.array([len(own) for own in copies], np.int64)


class SuffixArray:
    """Suffixes of a shard of numbered words, sorted by their first `depth` words."""

    def __init__(self, words: np.ndarray, depth: int, least: int):
        self.words = np.concatenate([words, np.full(depth + 1, -2, np.int32)])
        known = np.concatenate([[0], np.cumsum(words > 0)])
        places = np.flatnonzero(known[least:] - known[:len(known) - least] == least) if len(words) >= least else np.empty(0, np.int64)
        # Sort by the first word, then only within runs that are still equal, word by word.
        self.suffixes = places[np.argsort(self.words[places], kind="stable")]
        group = self._groups(np.zeros(len(places), np.int64), 0)
        for n in range(1, depth):
            tied = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1) if len(group) else group
            if not len(tied):
                break
            part = self.suffixes[tied]
            self.suffixes[tied] = part[np.lexsort((self.words[part + n], group[tied]))]
            group = self._groups(group, n)

    def _groups(self, group: np.ndarray, n: int) -> np.ndarray:
        """Numbers for runs of suffixes that agree in the word `n` and all before it."""
        word = self.words[self.suffixes + n]
        return np.cumsum(np.concatenate([[0], (word[1:] != word[:-1]) | (group[1:] != group[:-1])])[:len(group)])

    def ranges(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the suffixes that begin with text[start:start + length] lie, by binary search."""
        step = np.arange(int(lengths.max(initial=1)))
        used = step < lengths[:, None]
        query = np.where(used, text[np.minimum(starts[:, None] + step, len(text) - 1)], 0)
        bounds = []
        for after in (False, True):
            low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.suffixes))
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                place = np.minimum(self.suffixes[middle][:, None] + step, len(self.words) - 1)
                less = np.where(used[active], np.sign(self.words[place] - query[active]), 0)
                first = less[np.arange(len(active)), (less != 0).argmax(1)]
                right = first <= 0 if after else first < 0
                low[active[right]] = middle[right] + 1
                high[active[~right]] = middle[~right]
            bounds.append(low)
        return bounds[0], bounds[1]


def _match(documents: list[list[bytes]], block: BenchmarkBlock, window: int) -> list[tuple]:
    """For each document: hit words, items, and the length and place of the longest match."""
    get = block.vocabulary.get
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    words = np.zeros(begins[-1], np.int32)  # a zero between documents ends every match
    for begin, own in zip(begins, documents):
        words[begin:begin + len(own)] = [get(w, 0) for w in own]
    array = SuffixArray(words, window, int(block.lengths.min(initial=window)))
    low, high = array.ranges(block.words, block.starts, block.lengths)
    which, rows = _spread(low, high - low)
    places = array.suffixes[rows]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + block.lengths[which], -1)
    hit = np.cumsum(change[:-1]) > 0
    reach = _reach(array.words, places, block, which)
    out: list[tuple] = [(None, (), 0, None)] * len(documents)
    owner = np.searchsorted(begins, places, side="right") - 1
    order = np.lexsort((places, -reach, owner))
    items: dict[bytes, set] = {}  # documents with the same windows share one set
    for rows in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
        n, best, windows = owner[rows[0]], rows[0], np.unique(which[rows])
        if (own := items.get(windows.tobytes())) is None:
            own = items[windows.tobytes()] = set().union(*(block.owners[w] for w in windows))
        out[n] = (hit[begins[n]:begins[n] + lengths[n]], own, int(reach[best]), int(places[best] - begins[n]))
    return out


def _reach(words: np.ndarray, places: np.ndarray, block: BenchmarkBlock, which: np.ndarray, most: int = 1_000_000) -> np.ndarray:
    """How many words match from each place on, in the item that matches furthest of those with the place's window.

    At most about `most` pairs of a place and an item are followed at once, or one place's.
    """
    reach, copies = block.lengths[which], block.n_copies[which]
    first, part = (np.cumsum(block.n_copies) - block.n_copies)[which], np.cumsum(copies) // most
    for rows in np.split(np.arange(len(places)), np.flatnonzero(np.diff(part)) + 1):
        pair, copy = _spread(first[rows], copies[rows])
        place, start = places[rows][pair], block.copies[copy]
        far = reach[rows][pair]
        going = np.arange(len(far))
        while len(going):
            left = words[np.minimum(place[going] + far[going], len(words) - 1)]
            right = block.words[np.minimum(start[going] + far[going], len(block.words) - 1)]
            going = going[(left == right) & (left > 0)]
            far[going] += 1
        np.maximum.at(reach, rows[pair], far)
    return reach


def _spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the runs start, start + 1, ... of the given sizes, each with its run's number."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _blocks(benchmark: DataFrame, window: int, most_bytes: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of bounded size, so that any number of items can be sent out."""
    items, size = [], 0
    rows = benchmark.select(benchmark["item_id"].cast("string"), benchmark["text"].cast("string"))
    for item_id, text in rows.where("item_id is not null and text is not null").toLocalIterator():
        items.append((item_id, text))
        size += len(text)
        if size >= most_bytes:
            yield BenchmarkBlock(items, window)
            items, size = [], 0
    if items:
        yield BenchmarkBlock(items, window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 8_000_000,
                      shard_bytes: int = 4_000_000) -> DataFrame:
    """Every document as struct `row`, with what it shares with the benchmark.

    Columns: row, n_words, n_hit (words inside an occurrence of a window), item_ids (sorted strings of
    the items with occurring windows), longest (words in the longest verbatim match) and longest_at (its
    first word; null without a match).  A null text has no words.  Items without an id or text are
    ignored; items with equal ids count as one.  An empty benchmark matches nothing.  Each block of the
    benchmark takes one pass over the documents, without a shuffle.
    """
    def search(block: BenchmarkBlock):
        def run(column: pa.Array, before: pa.Array) -> pa.Array:
            found = []
            for shard in _shards(texts(column), shard_bytes):
                documents = [words_of(x) for x in shard]
                found += zip(map(len, documents), _match(documents, block, window))
            return pa.array([{"n_words": n, **_merged(new, old)} for (n, new), old in zip(found, before.to_pylist())],
                            before.type)
        return F.arrow_udf(run, _FOUND).asNondeterministic()

    text, found = docs["text"].cast("string"), F.lit(None).cast(f"struct<{_FOUND.replace(' ', ':').replace(',:', ',')}>")
    blocks = _blocks(benchmark, window, block_bytes)
    found = search(next(blocks, BenchmarkBlock([], window)))(text, found)
    for block in blocks:
        found = search(block)(text, found)
    return docs.select(F.struct("*").alias("row"), found.alias("found")).select(
        "row", *(f"found.{x}" for x in ("n_words", "n_hit", "item_ids", "longest", "longest_at")))


def _shards(documents: list[bytes], most: int) -> Iterator[list[bytes]]:
    """Runs of whole documents with about `most` bytes."""
    begin = size = 0
    for end, own in enumerate(documents, 1):
        size += len(own)
        if size >= most or end == len(documents):
            yield documents[begin:end]
            begin, size = end, 0


def _merged(new: tuple, old: dict | None) -> dict:
    """What this block and the blocks before it found in one document."""
    hit, items, longest, at = new
    old = old or {"hits": None, "item_ids": [], "longest": 0, "longest_at": None}
    hits = old["hits"] if hit is None else np.packbits(hit).tobytes()
    if hit is not None and old["hits"]:
        hits = (np.frombuffer(hits, np.uint8) | np.frombuffer(old["hits"], np.uint8)).tobytes()
    if old["longest"] >= longest:
        longest, at = old["longest"], old["longest_at"]
    return {"n_hit": int(np.bitwise_count(np.frombuffer(hits or b"", np.uint8)).sum()), "hits": hits,
            "item_ids": sorted({*items, *old["item_ids"]}), "longest": longest, "longest_at": at}
