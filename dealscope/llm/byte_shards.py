"""Contiguous shards of nearly equal size, cut by global prefix sums of bytes.

Documents are ordered by id across range partitions.  Every partition reports its total size; the
running sum of those totals gives each partition its starting byte, and a running sum inside the
partition gives each document its own.  The shard is the equal share of all bytes in which the
document starts, so two shards differ by less than the size of two documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.shared import partitions, stored


def byte_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0), slot (from 0 in its shard).

    `size` is the UTF-8 length of the text plus 1 for its separator, so a null or empty text counts
    1.  Null ids come first; repeated ids and repeated rows each keep their own slot.  An empty table
    gives no rows.  Only ids, sizes and checksums are shuffled, never texts.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    order = ["doc_id", "text_crc32", "size", "copy"]
    sized = docs.select(docs["doc_id"], (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.monotonically_increasing_id().alias("copy"))
    # Range bounds come from a sample, so the dealt rows are stored before they are read twice.
    ranged = stored(sized.repartitionByRange(partitions(docs), *order)
                    .withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = totals.select(
        "part", F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy(*order)
    start = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")
    placed = ranged.join(F.broadcast(starts), "part").select(
        "doc_id", "size", "text_crc32",
        F.expr("rows_before").alias("rows_before"), F.row_number().over(inside).alias("nth"),
        # Whole numbers throughout: a rounded quotient could reach the number of shards.
        F.call_function("div", start.cast("decimal(38,0)") * shards, F.col("all_bytes")).cast("int").alias("shard"))
    placed = placed.withColumn("position", F.col("rows_before") + F.col("nth") - 1)
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))
