"""Ask of every shingle or window in a corpus how often it occurs in the whole corpus.

Joining one row per shingle would move many times the text.  Here documents are dealt into buckets,
and each bucket sends its keys to the partitions that own them as packed arrays.  The owner counts
them and answers in the same order, one byte per key, so neither document ids nor positions travel.
The bucket then reads its documents again and puts the answers back in place.  Spark reuses the
dealt documents, so texts are shuffled once.

A bucket sends each key once, however often it holds it.  An owner so gets no more entries of a key
than there are buckets, even of a passage that a third of all documents repeat.

`spark.sql.shuffle.partitions` sets the number of buckets and owners; a partition's texts and keys
have to fit in a task's memory, as for any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.shared import partitions, texts

_ASKED = "owner int, bucket int, keys binary, places binary, several binary, anchors binary"
_TOLD = "owner int, bucket int, answers binary"


def dealt(docs: DataFrame) -> DataFrame:
    """doc_id and text in buckets of about equal size; copies of a text with other ids are spread."""
    n = partitions(docs)
    bucket = F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(2 * n)).cast("int")
    return docs.select(docs["doc_id"], docs["text"].cast("string"), bucket.alias("bucket")).repartition(n, "bucket")


def in_order(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """A bucket's rows in the same order each time it is read, and their texts."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table, texts(table["text"])


def _owners(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys' places sorted by owner, and where each owner's run starts."""
    owner = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.uint16 if parts < 65_536 else np.uint32)
    return np.argsort(owner, kind="stable"), np.append(0, np.cumsum(np.bincount(owner, minlength=parts)))


def _sent(bucket: int, keys: np.ndarray, parts: int, **columns: np.ndarray) -> pa.Table:
    """One row for each owner of a bucket's distinct keys, with what belongs to them; flags are packed."""
    order, starts = _owners(keys, parts)
    where = [n for n in range(parts) if starts[n] < starts[n + 1]]

    def blobs(x: np.ndarray | None) -> pa.Array:
        if x is None:
            return pa.nulls(len(where), pa.binary())
        runs = (x[order[starts[n]:starts[n + 1]]] for n in where)
        return pa.array([(np.packbits(r) if r.dtype == bool else r).tobytes() for r in runs], pa.binary())

    # An owner knows the upper half in part, so the lower half tells its keys apart well enough for
    # a first count; keys that come with places are compared in full.
    return pa.table({"owner": pa.array(where, pa.int32()), "bucket": pa.array([bucket] * len(where), pa.int32()),
                     "keys": blobs(keys if "places" in columns else keys.astype(np.uint32)),
                     **{name: blobs(columns.get(name)) for name in ("places", "several", "anchors")}})


def _counts(keys: np.ndarray, several: np.ndarray | None, anchors: np.ndarray | None) -> np.ndarray:
    """For each entry, how many entries equal it, where those of `several` count twice.

    With anchors, 1 for keys that no anchor has.
    """
    if not len(keys):
        return np.empty(0, np.int64)
    order = np.argsort(keys)
    ranked = keys[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    runs = np.diff(np.append(starts, len(keys)))
    number = runs if several is None else runs + np.add.reduceat(several[order], starts, dtype=np.int64)
    if anchors is not None:
        number = np.where(np.logical_or.reduceat(anchors[order], starts), number, 1)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(number, runs)
    return out


def _told(table: pa.Table) -> pa.Table:
    """Answers in the order of the keys.

    For keys with places: the places of those that other buckets have too, and all places that came
    without a key.  For others a class: 0 for a single key, else the binary length of its number less 1.
    """
    blobs = table["keys"].to_pylist()
    exact = table["places"][0].is_valid
    keys = np.frombuffer(b"".join(blobs), np.uint64 if exact else np.uint32)
    sizes = [len(x) // keys.itemsize for x in blobs]

    def flags(name: str) -> np.ndarray | None:
        if table[name][0].is_valid:
            return np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)
                                   for x, n in zip(table[name].to_pylist(), sizes)])

    number = np.split(_counts(keys, flags("several"), flags("anchors")), np.cumsum(sizes)[:-1])
    if exact:
        places = [np.frombuffer(x, np.uint32) for x in table["places"].to_pylist()]
        answers = [np.append(x[:len(n)][n > 1], x[len(n):]) for x, n in zip(places, number)]
    else:
        answers = [(np.frexp(n)[1] - 1).astype(np.uint8) for n in number]
    return pa.table({"owner": table["owner"], "bucket": table["bucket"],
                     "answers": pa.array([x.tobytes() for x in answers], pa.binary())})


def ask(documents: DataFrame, keys_of: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """Count the 64-bit keys of all buckets; the answers are read with `classes`.

    `keys_of` gives a bucket's keys and, if only some of them form the index that all others probe,
    which ones do.
    """
    parts = partitions(documents)

    def send(table: pa.Table) -> pa.Table:
        keys, anchors = keys_of(in_order(table)[1])
        distinct, entry, count = np.unique(keys, return_inverse=True, return_counts=True)
        flags = {"several": count > 1}
        if anchors is not None:
            flags["anchors"] = np.zeros(len(distinct), bool)
            flags["anchors"][entry[anchors]] = True
        return _sent(table["bucket"][0].as_py(), distinct, parts, **flags)

    return documents.groupBy("bucket").applyInArrow(send, _ASKED).groupBy("owner").applyInArrow(_told, _TOLD)


def classes(told: pa.Table, keys: np.ndarray, parts: int) -> np.ndarray:
    """The answers of `ask` for all keys of the bucket, in their order there."""
    distinct, entry = np.unique(keys, return_inverse=True)
    out = np.zeros(len(distinct), np.uint8)
    out[_owners(distinct, parts)[0]] = np.frombuffer(b"".join(told.sort_by("owner")["answers"].to_pylist()), np.uint8)
    return out[entry]


def ask_again(documents: DataFrame, told: DataFrame,
              keys_of: Callable[[list[bytes], pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Send chosen keys with their places in the bucket and compare them in full.

    The answers hold the places of the keys that occur more than once.  What a bucket repeats by itself
    needs no comparison; those places go to an owner of the bucket's own, not to that of the key.
    """
    parts = partitions(documents)

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, places = keys_of(in_order(table)[1], answers)
        places, bucket = places.astype(np.uint32), table["bucket"][0].as_py()
        distinct, first, entry, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        sent = _sent(bucket, distinct, parts, places=places[first])
        known = {"owner": bucket % parts, "bucket": bucket, "keys": b"", "places": places[count[entry] > 1].tobytes()}
        return pa.concat_tables([sent, pa.Table.from_pylist([known], sent.schema)])

    asked = documents.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(send, _ASKED)
    return asked.groupBy("owner").applyInArrow(_told, _TOLD)
