"""Reproducible synthetic flat deals drawn from the real dimensions.

Every random choice is a hash of (seed, deal_id, field), so a row depends only
on its id and the parameters: the output is identical however the job is
partitioned or retried, and generation scales with `spark.range`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.ranking import dense_index
from dealscope.model import SalesModel

# Stage weights of generated deals: Closed Won 68%, Closed Lost 20%, In Progress 12%.
STAGE_WEIGHTS = (("Closed Won", 0.68), ("Closed Lost", 0.20), ("In Progress", 0.12))
VALUE_OFFSET = (-2000, 8000)   # added to the program's base price
VALUE_FLOOR = 2000


def _draw(seed: int, field: str, modulus) -> "F.Column":
    """A uniform whole number in [0, modulus) from a hash of (seed, deal_id, field)."""
    h = F.xxhash64(F.lit(int(seed)), F.col("deal_id"), F.lit(field))
    return F.pmod(h, modulus)


def _unit(seed: int, field: str) -> "F.Column":
    return _draw(seed, field, F.lit(1 << 40)).cast("double") / float(1 << 40)


def generate_sample_deals(spark: SparkSession, m: SalesModel, n: int = 300, seed: int = 42,
                          start: dt.date = dt.date(2024, 1, 1),
                          end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """n flat deal records (ids 1..n) with uniform client, program, rep and close date.

    Reps without a name are never drawn, as a flat record has nothing else to tell them by.
    """
    named = m.reps.where(F.col("full_name").isNotNull())
    acc = dense_index(m.accounts.select("client_id", "client_name", "industry", "region", "state"),
                      "client_id", "a_idx")
    prog = dense_index(m.programs.where(F.col("base_price").isNotNull())
                       .select("program_id", "program_name", "base_price"), "program_id", "p_idx")
    reps = dense_index(named.select("rep_id", "full_name"), "rep_id", "r_idx")
    sizes = (m.accounts.agg(F.count(F.lit(1)).alias("na"))
             .crossJoin(m.programs.where(F.col("base_price").isNotNull())
                        .agg(F.count(F.lit(1)).alias("np")))
             .crossJoin(named.agg(F.count(F.lit(1)).alias("nr"))))
    days = (end - start).days + 1
    ids = spark.range(1, n + 1).withColumnRenamed("id", "deal_id").crossJoin(F.broadcast(sizes))
    u = _unit(seed, "stage")
    cut1 = STAGE_WEIGHTS[0][1]
    cut2 = cut1 + STAGE_WEIGHTS[1][1]
    draws = ids.select(
        "deal_id",
        _draw(seed, "client", F.col("na")).alias("a_idx"),
        _draw(seed, "program", F.col("np")).alias("p_idx"),
        _draw(seed, "rep", F.col("nr")).alias("r_idx"),
        (_draw(seed, "value", F.lit(VALUE_OFFSET[1] - VALUE_OFFSET[0] + 1)) + VALUE_OFFSET[0])
        .alias("offset"),
        F.when(u < cut1, STAGE_WEIGHTS[0][0]).when(u < cut2, STAGE_WEIGHTS[1][0])
        .otherwise(STAGE_WEIGHTS[2][0]).alias("stage"),
        F.date_add(F.lit(start), _draw(seed, "close", F.lit(days)).cast("int")).alias("close_date"))
    j = draws.join(acc, "a_idx").join(prog, "p_idx").join(reps, "r_idx")
    value = F.greatest(F.col("base_price") + F.col("offset"), F.lit(VALUE_FLOOR))
    return j.select("deal_id", "client_name", "industry", "region", "state",
                    F.col("program_name").alias("program"),
                    value.cast("decimal(12,2)").alias("deal_value"), "stage", "close_date",
                    F.col("full_name").alias("rep"))
