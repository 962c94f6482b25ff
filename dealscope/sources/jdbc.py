"""Reading the deals table from a relational database in parallel key-range slices.

Connection settings come from the environment (DB_HOST, DB_NAME, DB_USER,
DB_PASS).  The key bounds are read first with one small query; Spark then
issues one range query per slice, so the read is spread over the executors
and every row is read exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.model import DEALS


def jdbc_settings(env: dict | None = None, driver: str = "mysql") -> dict:
    """JDBC url and credentials from DB_HOST, DB_NAME, DB_USER and DB_PASS."""
    env = os.environ if env is None else env
    host, name = env.get("DB_HOST", "localhost"), env.get("DB_NAME", "sales")
    return {"url": f"jdbc:{driver}://{host}/{name}", "user": env.get("DB_USER", ""),
            "password": env.get("DB_PASS", "")}


def read_jdbc(spark: SparkSession, table: str = "deals", key: str = "deal_id",
              slices: int | None = None, options: dict | None = None) -> DataFrame:
    """The table's rows, read in `slices` parallel ranges of `key`, cast to the declared types."""
    opts = dict(jdbc_settings())
    opts.update(options or {})
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if bounds is not None and bounds["lo"] is not None:
        n = slices or int(spark.sparkContext.defaultParallelism)
        reader = (reader.option("partitionColumn", key).option("lowerBound", int(bounds["lo"]))
                  .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", max(1, n)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DEALS.fields])
