"""Words, hashes and storage that several operators share."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from dealscope.sources.store import checkpoint_root

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(29)


class WordHashes(dict):
    """64-bit hash of each word, remembered for repeated words up to a fixed number of them."""

    def __init__(self, most: int = 200_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every `width` consecutive entries (none when there are fewer).

    Runs are combined by doubling, so a wide window costs a few passes only.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    done, out, block, size = 0, np.full(n, width, np.uint64), hashes, 1
    while size <= width:
        if width & size:
            out = _join(out, block[done:done + n])
            done += size
        if 2 * size <= width:
            block = _join(block[:-size], block[size:])
        size *= 2
    return out


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> _HALF)) * _MIX
    mixed += right
    return (mixed ^ (mixed >> _HALF)) * _MIX


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column, with nothing for null."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def free() -> None:
    """Give memory that is no longer used back to the machine.

    Worker processes stay alive between tasks, next to those of later stages, and would keep it.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some systems have it
        trim(0)


def then_free(run: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """What a function makes of a group's rows; the memory it used meanwhile is given back."""
    out = run(*tables)
    free()
    return out


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder.

    The short-lived cache saves the second run that a checkpoint alone would make.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        return held.checkpoint()
    finally:
        held.unpersist()


def written(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written as a Parquet table in the shared checkpoint folder.

    Only one copy takes up disk, and it is compressed.  The table stays until it is expired there.
    """
    path = f"{checkpoint_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
