"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a client with a
third of all deals would make one task do a third of the work.  `skew_join`
finds the hot keys first (keys holding at least 1/max_hot of the fact rows,
hence at most `max_hot` of them, so their set is broadcast with a proven size
bound), spreads each hot key's fact rows over `salts` sub-keys by a hash of a
row-unique column, and replicates only the matching dimension rows once per
sub-key.  Rows with a null key, which match nothing but stay in a left join, are
spread the same way.  Cold keys join exactly as before (sub-key 0).  Equal results to a
plain join, for inner, left outer, left semi and left anti joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 1024
DEFAULT_SALTS = 32


def hot_keys(fact: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame:
    """Keys holding at least 1/max_hot of the fact rows (at most max_hot keys)."""
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = fact.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("_n") * F.lit(max_hot) >= F.col("_total"))
            .select(key, F.lit(True).alias("_hot")))


def skew_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", salt_by: str | Column = "deal_id",
              hot: DataFrame | None = None, max_hot: int = DEFAULT_MAX_HOT,
              salts: int = DEFAULT_SALTS) -> DataFrame:
    """`fact.join(dim, key, how)` with hot keys of `fact` split over `salts` tasks.

    `salt_by` is a column of `fact` that varies within a key (such as a row
    id), so that a hot key's rows spread evenly; the salt is a hash of it and
    therefore the same on every retry.  `hot` may pass hot keys computed once
    from a base table (`hot_keys`), so that chained joins do not recompute
    their growing inputs.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = F.broadcast(hot if hot is not None else hot_keys(fact, key, max_hot))
    salt_col = F.col(salt_by) if isinstance(salt_by, str) else salt_by
    f = fact.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(salt_col), F.lit(salts))).otherwise(F.lit(0)))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    d = dim.join(hot, key, "left").withColumn("_salt", F.explode(copies.cast("array<bigint>")))
    f = f.withColumn("_salt", F.col("_salt").cast("long")).drop("_hot")
    d = d.drop("_hot")
    return f.join(d, [key, "_salt"], how).drop("_salt")
