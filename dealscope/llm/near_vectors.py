"""Near-duplicate vectors by cosine, compared within the cells of a spherical k-means.

1. Vectors with equal components become one.
2. Unit centroids are learned from a sample of bounded size.  Each vector lives in the cell of the centroid
   nearest to it.
3. A pair that stands on both sides of a border would be missed.  So a vector also visits each cell whose
   border it is close to, and is compared with those that live there.
4. Cells are cut into blocks.  Each pair of blocks is a task of its own, which multiplies the vectors
   and returns how many links each one has and a forest that connects them, never the pairs.
5. Connected components over those forests are the groups; the vector with the smallest id is kept.

How far a visitor may stand from the border is a matter of geometry.  Two unit vectors with cosine t are
sqrt(2 - 2t) apart, and at least one of them is no further than half of that from the border.  In most
directions they are far closer, about sqrt((1 - t * t) / dimensions), and `reach` says how many times that distance
is covered.  An infinite `reach` finds every pair, whatever the vectors, and costs many more comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.joins import skew_join
from dealscope.llm.components import connected_components
from dealscope.llm.shared import written

#: Sampled vectors for each centroid.
_SAMPLE = 32


def comparable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite component, and not all of them 0."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pa.Array, dims: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are padded with zeros."""
    length = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < length[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(out):
        out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small numbers don't fit
        out /= np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]
    return out


def centroids(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of a spherical k-means over unit vectors."""
    sample = np.unique(sample, axis=0)
    found = sample[np.random.default_rng(0).permutation(len(sample))[:cells]]
    for _ in range(rounds if len(sample) > len(found) else 0):
        nearest = (sample @ found.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts)
        length = np.linalg.norm(sums, axis=1)
        found[used[length > 0]] = sums[length > 0] / length[length > 0, None]
    return found


class Cells(NamedTuple):
    """Centroids, and how near to a border a vector visits the cell behind it."""

    centers: np.ndarray
    border: float

    def of(self, units: np.ndarray) -> list[np.ndarray]:
        """For each vector its own cell, followed by those that it visits."""
        near = units @ self.centers.T
        own = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * self.centers[own] @ self.centers.T))
        beyond = near[np.arange(len(own)), own][:, None] - near <= self.border * apart
        beyond[np.arange(len(own)), own] = False
        return [np.append(o, np.flatnonzero(b)).astype(np.int32) for o, b in zip(own, beyond)]


def _cells(vectors: DataFrame, n: int, dims: int, threshold: float, reach: float, cell_vectors: int, most_cells: int) -> Cells:
    cells = min(most_cells, -(-n // cell_vectors))
    chosen = F.pmod(F.xxhash64("vector"), F.lit(max(1, n))) < _SAMPLE * cells  # all copies of a vector, or none
    sample = vectors.where(chosen).select("vector").distinct().toArrow()["vector"].combine_chunks()
    centers = centroids(_units(sample, dims), cells)
    if not len(centers):
        centers = np.eye(1, dims)
    border = min(math.sqrt(2 - 2 * threshold), reach * math.sqrt((1 - threshold ** 2) / max(1, dims))) / 2
    return Cells(centers, border + 1e-9)


def near_vectors(vectors: DataFrame, threshold: float = 0.9, reach: float = 3.0, cell_vectors: int = 500,
                 most_cells: int = 4_096, block_vectors: int = 4_096) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine in double precision is at least `threshold`.  `n_links` counts the
    rows linked with this one, `component_id` is the smallest vec_id that links lead to, and `kept` marks the
    row with that id; rows that share an id are in one group.  Vectors that are null or zero, or hold null or non-finite components, and rows
    without an id are linked with nothing.  A shorter vector counts as padded with zeros.  Repeated rows are
    linked with each other.  The centroids come from at most about 32 vectors for each of `most_cells` cells.
    """
    id_kind, kind = dict(vectors.dtypes)["vec_id"], dict(vectors.dtypes)["embedding"]
    rows = vectors.select(vectors["vec_id"], vectors["embedding"].alias("vector"))
    usable = rows["vec_id"].isNotNull() & comparable(rows["vector"])
    sizes = rows.where(usable).agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = sizes["dims"] or 0
    cells = _cells(rows.where(usable), sizes["n"], dims, threshold, reach, cell_vectors, most_cells)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1_000) for at in range(0, batch.num_rows, 1_000)):
                found = cells.of(_units(part.column("vector"), dims))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(pa.int32()))], [*part.schema.names, "cells"])

    # Equal vectors are found by a digest, which is shorter than the vector and as good as unique.
    content = F.when(usable, F.md5(F.col("vector").cast("string").cast("binary")))
    kinds = rows.where(usable).groupBy(content.alias("content")).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    kinds = written(kinds.mapInArrow(placed, f"content string, node {id_kind}, copies long, vector {kind}, cells array<int>"))
    links = written(_links(kinds, len(cells.centers), dims, threshold, id_kind, block_vectors))

    joined = connected_components(links.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    found = (kinds.select("content", "node", (F.col("copies") - 1).alias("others"))
             .join(links.groupBy("content").agg(F.sum("links").alias("links")), "content", "left").join(joined, "node", "left")
             .select("content", F.coalesce("component", "node").alias("component_id"),
                     (F.col("others") + F.coalesce("links", F.lit(0))).alias("n_links")))
    # At most 1024 vectors stand for a thousandth of the rows each; their copies are spread over several tasks.
    hot = kinds.where(F.col("copies") * 1024 >= sizes["n"]).select("content", F.lit(True).alias("_hot"))
    return skew_join(rows.select("vec_id", content.alias("content")), found, "content", "left", salt_by="vec_id", hot=hot).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def _links(kinds: DataFrame, n_cells: int, dims: int, threshold: float, id_kind: str, block_vectors: int) -> DataFrame:
    """Links within each cell: content, node, parent (connected with it), links (rows linked, copies included)."""
    entries = kinds.select("*", F.explode("cells").alias("cell"))
    blocks = entries.groupBy("cell").agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"))  # one row per cell
    met = entries.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "content", "node", "copies", "vector", "cells")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("content")
        cell, low, high = (table[x][0].as_py() for x in ("cell", "low", "high"))
        units, copies = _units(table["vector"].combine_chunks(), dims), np.array(table["copies"])
        own = table["cells"].to_pylist()
        home, block = np.array([x[0] for x in own]), np.array(table["block"])
        lives, visits = home == cell, np.zeros((len(own), n_cells), bool)
        for n, x in enumerate(own):
            visits[n, x] = True
        counts, parent = np.zeros(len(home), np.int64), np.arange(len(home))

        def meet(left: np.ndarray, right: np.ndarray, both: bool) -> None:
            """Compare those who live here with others; `both` if no pair is seen from either side."""
            linked = np.empty((len(left), len(right)), bool)
            told = right if both else right[~lives[right]]
            for at in range(0, len(left), 256):
                some = left[at:at + 256]
                near = (units[some] @ units[right].T >= threshold) & (some[:, None] != right)
                # A pair that also meets in the visitor's own cell is counted in the one with the smaller number.
                near &= ~(visits[some][:, home[right]] & (home[right] < cell))
                counts[some] += near @ copies[right]
                counts[told] += copies[some] @ (near if both else near[:, ~lives[right]])
                linked[at:at + 256] = near
            _connect(parent, left, right, linked)

        if low == high:
            meet(np.flatnonzero(lives), np.arange(len(home)), False)
        else:
            one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
            meet(one[lives[one]], two, True)
            meet(two[lives[two]], one[~lives[one]], True)
        kept = np.flatnonzero(counts)
        return pa.table({"content": table["content"].take(pa.array(kept)), "node": table["node"].take(pa.array(kept)),
                         "parent": table["node"].take(pa.array(parent[kept])), "links": pa.array(counts[kept])})

    return met.groupBy("cell", "low", "high").applyInArrow(
        compare, f"content string, node {id_kind}, parent {id_kind}, links long")


def _connect(parent: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> None:
    """Give all entries that links connect the same parent, also with what connected them before."""
    todo = linked.any(axis=1)
    while todo.any():
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        new = np.zeros(len(left), bool)
        new[todo.argmax()] = True
        while new.any():
            rows |= new
            reached = linked[new].any(axis=0) & ~columns
            columns |= reached
            new = linked[:, reached].any(axis=1) & ~rows
        todo &= ~rows
        roots = np.unique(parent[np.concatenate([left[rows], right[columns]])])
        parent[np.isin(parent, roots)] = roots[0]
