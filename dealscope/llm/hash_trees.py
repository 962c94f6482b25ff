"""Merkle trees over the rows of a dataset: a manifest against which any single row can be checked.

The rows of each group form a tree: every 16 consecutive digests are hashed together, level by level,
until one is left.  The groups' roots form one more tree, whose root stands for the whole dataset.

An aligned block of 256 rows keeps each of its levels as one string of digests side by side.  Digests have a
fixed width, so a parent is the hash of a substring, and a digest's siblings are the substrings beside
it.  The blocks' own roots are treated as rows again, until every tree is a single block.  Then the
siblings are handed down the same way.  Only digests and the caller's columns are shuffled, and no task holds more than
one block of a tree, however large its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.shared import partitions, written

#: Digests hashed together, the width of one, and the rows of a block (two levels).
FANOUT, WIDTH, BLOCK = 16, 64, 256
_PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """One digest for several values: each as its byte count, a colon and the value; `-` for null.

    The byte counts keep apart rows whose values only differ in where one ends and the next begins.
    """
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)))


def siblings(path: Column) -> Column:
    """All digests of a path, from the row up to the root, each level from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def root_from(leaf: Column, path: Column) -> Column:
    """The dataset's root as it follows from one row's digest and its path; another root means another row."""
    return F.aggregate(path, leaf, lambda own, level: digest(F.concat(level["before"], own, level["after"])))


def hash_trees(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Every row with its place in the trees: row (struct), subroot, root and path.

    `leaf` names the column with the row's digest, `group` and `order` those that choose its tree and its
    place there.  `path` has one entry for each level, with the digests `before` and `after` the row's own side of
    the tree.  A null group is a group of its own and comes first; null places come first; rows with equal
    places are ordered by their digests, so equal rows can't change the root.  A lone row is its group's
    root, and a lone group's root is that of the dataset.  An empty table gives no rows.  Columns may have any
    names and all types but maps.
    """
    tree = F.coalesce(F.concat(F.lit("+"), rows[group].cast("string")), F.lit(""))  # "" sorts before all others
    nodes = written(rows.select(tree.alias("tree"), rows[leaf].alias("digest"), F.struct("*").alias("row")))
    groups = _climb(_placed(nodes, F.col("row")[order], F.col("digest")))
    tops = groups[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("row"))
    whole = _climb(_placed(tops, F.col("row.tree")))
    root = whole[-1].select("tree", F.struct(F.col("digest").alias("root")).alias("known"), F.array().cast(_PATH).alias("path"))
    above = _descend(whole, root).select(
        "row.tree", F.struct("row.subroot", "known.root").alias("known"), "path")
    return _descend(groups, above).select("row", "known.subroot", "known.root", "path")


def _placed(nodes: DataFrame, *order: Column) -> DataFrame:
    """Nodes with their position in their tree and the tree's size, without holding a tree in one task."""
    ranged = written(nodes.repartitionByRange(partitions(nodes), F.col("tree"), *order)
                     .withColumn("part", F.spark_partition_id()))
    # Only the first and the last tree of a partition can go on in another one.
    ends = ranged.groupBy("part").agg(F.min("tree").alias("low"), F.max("tree").alias("high"))
    along = Window.partitionBy("tree")
    before = along.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    split = (ranged.groupBy("part", "tree").agg(F.count("*").alias("own")).join(F.broadcast(ends), "part")
             .where("tree = low or tree = high")
             .select("part", "tree", F.sum("own").over(before).alias("before"), F.sum("own").over(along).alias("all")))
    inside = Window.partitionBy("part", "tree")
    return (ranged.withColumn("nth", F.row_number().over(inside.orderBy(*order)))
            .withColumn("own", F.count("*").over(inside)).join(F.broadcast(split), ["part", "tree"], "left")
            .select("tree", "digest", "row", F.coalesce("all", "own").alias("size"),
                    (F.coalesce("before", F.lit(0)) + F.col("nth") - 1).alias("position")))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks, and so on; in the last table each tree is one block."""
    found = []
    while True:
        block = F.floor(F.col("position") / BLOCK).alias("block")
        own = F.array_sort(F.collect_list(F.struct("position", "digest", "row")))  # at most 256
        levels = (nodes.groupBy("tree", block).agg(F.first("size").alias("size"), own.alias("nodes"))
                  .withColumn("low", F.array_join("nodes.digest", ""))
                  .withColumn("high", F.when(F.col("size") > 1, _parents(F.col("low"))))
                  .withColumn("digest", F.when(F.col("size") > FANOUT, _parents(F.col("high"))).otherwise(F.coalesce("high", "low"))))
        found.append(written(levels))
        if (found[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return found
        nodes = found[-1].select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
                                 F.struct("block").alias("row"))


def _digests(level: Column, first: Column, number: Column) -> Column:
    """Some neighbouring digests of a level; bytes are cut, as finding a string's n-th character takes a scan."""
    return level.cast("binary").substr(first * WIDTH + 1, number * WIDTH).cast("string")


def _parents(level: Column) -> Column:
    """The next level of a block: the hash of every 16 digests, side by side."""
    starts = F.sequence(F.lit(0), F.floor(F.octet_length(level) / WIDTH).cast("int") - 1, F.lit(FANOUT))
    return F.array_join(F.transform(starts, lambda at: digest(_digests(level, at, F.lit(FANOUT)))), "")


def _beside(level: Column, place: Column) -> Column:
    """The digests before and after a place in its run of 16."""
    nth = place % FANOUT
    return F.struct(_digests(level, place - nth, nth).alias("before"),
                    _digests(level, place + 1, FANOUT - 1 - nth).alias("after"))


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path of every node of the first table, given what is known of each tree: tree, known, path."""
    above, key = above.withColumn("block", F.lit(0).cast("long")), ["tree", "block"]
    none = F.array().cast(_PATH)
    for blocks in reversed(levels):
        def node(own: Column, place: Column) -> Column:
            low = F.when(F.col("size") > 1, F.array(_beside(F.col("low"), place))).otherwise(none)
            high = F.when(F.col("size") > FANOUT, F.array(_beside(F.col("high"), F.floor(place / FANOUT).cast("int")))).otherwise(none)
            return F.struct(own["row"].alias("row"), F.concat(low, high, F.col("path")).alias("path"))

        # A block gives 256 long rows, so a fixed number of tasks shares the blocks, small as they are.
        tasks = partitions(blocks)
        found = blocks.repartition(tasks, *key).join(above.repartition(tasks, *key).hint("merge"), key).select(
            "tree", "known", F.explode(F.transform("nodes", node)).alias("node")).select("tree", "known", "node.row", "node.path")
        if blocks is not levels[0]:
            above = found.select("tree", "known", "path", "row.block")
    return found
