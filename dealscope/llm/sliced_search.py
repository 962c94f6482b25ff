"""Exact top-k inner-product search on a bit-sliced index.

Vectors are quantised to integers.  A block of rows is stored as bitmaps: one per dimension and
binary digit, with one bit per row.  A query's scores for all rows of a block are then a sum of
shifted bitmaps, made with AND, XOR and OR on 64 rows at a time.  The sum is itself bit-sliced, so
the top rows are read off from the most significant slice downward; the rows still tied at the end
have equal scores, and the smaller ids win.  Nothing is approximated.

Each block of queries meets each block of rows in a task of its own, which returns k rows per query;
a last step merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.shared import stored

_WORD = 64


def quantised(embedding: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for a vector that is or holds null or isn't finite."""
    value = embedding.cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(value.isNotNull() & ~F.coalesce(bad, F.lit(False)),
                  F.transform(value, lambda x: F.floor(x * scale).cast("long")))


def sliced_search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                  rows_per_block: int = 65_536, queries_per_block: int = 512) -> DataFrame:
    """One row per query and neighbour: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and embedding; `is_query` marks the rows that are queries.  Every other row
    is a candidate, copies of the query included.  A query gets its k highest scores, or all if there
    are fewer; ties go to the smaller vec_id.  Vectors with null or non-finite components, and rows
    without an id, take no part.  A shorter vector counts as padded with zeros.
    """
    rows = stored(vectors.select(vectors["vec_id"].cast("long").alias("vec_id"),
                                 quantised(vectors["embedding"], scale).alias("vec"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks"))
                  .where("vec_id is not null and vec is not null")
                  .withColumn("row", F.monotonically_increasing_id()))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"),
                    F.max(F.size("vec")).alias("dims")).first()
    blocks = max(1, -(-size["n"] // rows_per_block))
    groups = max(1, -(-size["asks"] // queries_per_block))
    dims = size["dims"] or 0

    def dealt(df: DataFrame, parts: int) -> DataFrame:
        return df.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))

    index = dealt(rows, blocks).groupBy("block").applyInArrow(
        lambda table: _index(table, dims), "block int, ids binary, rows binary, low long, digits int, slices binary")
    asked = dealt(rows.where("asks"), groups).groupBy("block").applyInArrow(
        _queries, "group int, ids binary, rows binary, vectors binary")
    pair = ["block", "group"]
    tasks = min(blocks * groups, 100_000)
    met = (index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(tasks, *pair)
           .join(asked.select("group", F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"), "vectors")
                 .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(tasks, *pair),
                 pair))
    found = met.mapInArrow(lambda batches: _search(batches, dims, k),
                           "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Rows of equal length from lists, padded with zeros."""
    flat = column.combine_chunks()
    length = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(length), dims), np.int64)
    out[np.arange(dims) < length[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return out


def _index(table: pa.Table, dims: int) -> pa.Table:
    """The bitmaps of one block, rows in order of their ids."""
    table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    values = _matrix(table["vec"], dims)
    low = int(values.min(initial=0))
    values -= low  # no negative numbers in the slices
    digits = max(1, int(values.max(initial=0)).bit_length())
    bits = np.zeros((dims, digits, -(-len(values) // _WORD) * _WORD), bool)
    for digit in range(digits):
        bits[:, digit, :len(values)] = ((values >> digit) & 1).T
    return pa.table({
        "block": pa.array([table["block"][0].as_py()], pa.int32()),
        "ids": [table["vec_id"].to_numpy().tobytes()], "rows": [table["row"].to_numpy().tobytes()],
        "low": pa.array([low], pa.int64()), "digits": pa.array([digits], pa.int32()),
        "slices": [np.packbits(bits, axis=-1, bitorder="little").tobytes()]})


def _queries(table: pa.Table) -> pa.Table:
    vec = table["vec"].combine_chunks()
    lengths = np.diff(vec.offsets.to_numpy())
    flat = vec.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return pa.table({
        "group": pa.array([table["block"][0].as_py()], pa.int32()),
        "ids": [table["vec_id"].to_numpy().tobytes()], "rows": [table["row"].to_numpy().tobytes()],
        "vectors": [np.concatenate([[len(lengths)], lengths, flat]).astype(np.int64).tobytes()]})


def _search(batches: Iterator[pa.RecordBatch], dims: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            ids, rows = (np.frombuffer(part[x], np.int64) for x in ("ids", "rows"))
            place = {int(row): n for n, row in enumerate(rows)}
            slices = np.frombuffer(part["slices"], np.uint64).reshape(dims, part["digits"], -1) if dims else None
            packed = np.frombuffer(part["vectors"], np.int64)
            ends = 1 + packed[0] + np.cumsum(packed[1:1 + packed[0]])
            starts = ends - packed[1:1 + packed[0]]
            out: list[tuple[np.ndarray, ...]] = []
            for query, row, start, end in zip(np.frombuffer(part["query_ids"], np.int64),
                                              np.frombuffer(part["query_rows"], np.int64), starts, ends):
                where, score = top_rows(slices, packed[start:end], part["low"], len(ids), k, place.get(int(row)))
                out.append((np.full(len(where), row), np.full(len(where), query), ids[where], score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)],
                                                 ["query_row", "query_id", "vec_id", "score"])


def top_rows(slices: np.ndarray | None, query: np.ndarray, low: int, n_rows: int, k: int,
             own: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best rows of one block; of equal scores, the first rows.

    `slices[dimension, digit]` are the bitmaps of the values less `low`; `own` is the query's place.
    """
    words = -(-n_rows // _WORD)
    alive = np.zeros(words * _WORD, bool)
    alive[:n_rows] = True
    if own is not None:
        alive[own] = False
    ties = np.packbits(alive, bitorder="little").view(np.uint64)
    total, base = _sum(slices, query, low) if len(query) and slices is not None else ([], 0)
    sure = np.zeros(words, np.uint64)
    n_sure = 0
    for digit in reversed(total):  # from the most significant slice downward
        high = ties & digit
        count = int(np.bitwise_count(high).sum())
        if n_sure + count > k:
            ties = high
        else:
            sure, n_sure, ties = sure | high, n_sure + count, ties & ~digit
    where = np.concatenate([_places(sure), _places(ties)[:k - n_sure]])
    score = np.full(len(where), base, np.int64)
    word, bit = where // _WORD, (where % _WORD).astype(np.uint64)
    for n, digit in enumerate(total):
        score += ((digit[word] >> bit) & np.uint64(1)).astype(np.int64) << n
    return where, score


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _sum(slices: np.ndarray, query: np.ndarray, low: int) -> tuple[list[np.ndarray], int]:
    """The slices of every row's score, least significant first, and the constant to add to them.

    A negative weight -w times a value v is w times v's complement, less a constant.
    """
    digits = slices.shape[1]
    base = low * int(query.sum())
    columns: list[list[np.ndarray]] = []  # up to two bitmaps that wait at each binary place
    for values, weight in zip(slices, query.tolist()):
        if weight < 0:
            values, weight = ~values, -weight
            base -= weight * ((1 << digits) - 1)
        shift = 0
        while weight >> shift:
            if weight >> shift & 1:
                for digit in range(digits):
                    _add(columns, shift + digit, values[digit])
            shift += 1
    place = 0
    while place < len(columns):  # the last two bitmaps of each place, with what they carry
        if len(columns[place]) == 2:
            left, right = columns[place]
            columns[place] = [left ^ right]
            _add(columns, place + 1, left & right)
        place += 1
    empty = np.zeros(slices.shape[2], np.uint64)
    return [x[0] if x else empty for x in columns], base


def _add(columns: list[list[np.ndarray]], place: int, bitmap: np.ndarray) -> None:
    """Add a bitmap at a binary place; three of them become one there and one at the next place."""
    while True:
        while len(columns) <= place:
            columns.append([])
        waiting = columns[place]
        if len(waiting) < 2:
            waiting.append(bitmap)
            return
        left, right = waiting
        either = left ^ right
        waiting[:] = [either ^ bitmap]
        bitmap = (left & right) | (either & bitmap)
        place += 1
