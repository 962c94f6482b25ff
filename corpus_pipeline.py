"""From raw documents to packed training sequences, in stages that can each be rerun.

Every stage takes (spark, docs, data folder) and works on all documents that the one before it kept.
All but the last return documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.jaccard_join import near_duplicates
from dealscope.llm.passage_quality import fit_quality, quality_score
from dealscope.llm.queries import QUALITY_THRESHOLD, contaminated, surrogate_key, tokenizer_file
from dealscope.llm.retrieval_packing import packed_sequences
from dealscope.llm.suffix_matches import benchmark_matches
from dealscope.llm.surrogates import with_surrogates
from dealscope.sources.store import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_score(model, docs["text"]) >= QUALITY_THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies: the one with the smallest id.

    Documents without an id are in no group and stay.  Of rows with equal id and text one stays.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["kept"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.where(docs["doc_id"].isNull()))


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't give benchmark items away."""
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~contaminated()).select("row.*")


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets; n_chars follows the new text."""
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return with_surrogates(docs, surrogate_key(spark)).select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("surrogates for personal data", private_documents),
    ("retrieval packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table.

    What each stage keeps is written to a new folder under the session's checkpoint folder and read
    again, so a lost executor costs one stage's work at most.  Those tables stay until they are expired there.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
