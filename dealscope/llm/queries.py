"""Ready-made runs of the operators over a folder of tables, as functions of (spark, data folder)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.byte_shards import byte_shards
from dealscope.llm.hash_trees import digest, hash_trees, root_from, row_digest, siblings
from dealscope.llm.jaccard_join import near_duplicates
from dealscope.llm.lexical_ranking import ranked_documents
from dealscope.llm.near_vectors import near_vectors
from dealscope.llm.passage_quality import fit_quality, held_out, quality_score
from dealscope.llm.repeated_passages import without_repeats
from dealscope.llm.retrieval_packing import packed_sequences
from dealscope.llm.sliced_search import sliced_search
from dealscope.llm.suffix_matches import benchmark_matches
from dealscope.llm.surrogates import with_surrogates
from dealscope.llm.token_counts import token_counts
from dealscope.llm.url_rules import judged_urls, page_links

#: Which sites may be used: verdict, and host with path.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
#: A document is good enough from this score on.
QUALITY_THRESHOLD = 0.7
#: Session setting with the key of the surrogates; keep it secret, and the same for all runs that belong together.
SURROGATE_KEY = "dealscope.surrogateKey"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on its address and on its aliases."""
    pages = _table(spark, data_dir, "pages")
    return judged_urls(pages, page_links(pages), URL_RULES)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose personal data and secrets are replaced: doc_id, text, n_replaced."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return with_surrogates(docs, surrogate_key(spark)).select("row.doc_id", F.col("clean").alias("text"), "n_replaced")


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, "dealscope")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, with a mark on the quarter that was never learned from."""
    docs = _table(spark, data_dir, "documents")
    model = fit_quality(docs, _table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def contaminated() -> F.Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that each document repeats, and whether it should be left out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, _table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"), "longest", "longest_at")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed with their lexical neighbours into sequences of 2048 tokens, as a digest per piece."""
    packed = packed_sequences(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 35 words or more leaves of each document."""
    return without_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight contiguous shards of nearly equal size."""
    return byte_shards(_table(spark, data_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return token_counts(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return sliced_search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, tried out: every fifth document is checked with its text in lower case.

    `verified` must then be false for the documents whose text changed, and true for all others.
    """
    docs = _table(spark, data_dir, "documents")
    values = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select("doc_id", "source", row_digest(*values.values()).alias("leaf"),
                       F.when(changed, row_digest(*(values | {"text": lower}).values())).alias("altered"))
    folded = root_from(F.coalesce("row.altered", "row.leaf"), F.col("path"))
    return hash_trees(rows, "source", "doc_id", "leaf").select(
        "row.doc_id", "row.leaf", "subroot", "root", digest(siblings(F.col("path"))).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and which one of each group to keep."""
    return near_vectors(_table(spark, data_dir, "embeddings"), 0.9)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 20)
