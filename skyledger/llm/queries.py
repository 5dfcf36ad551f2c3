"""Predefined queries, each applying one operator to a full table in a dataset directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, language_id, lm_scoring
from skyledger.llm.chat import format_conversations
from skyledger.llm.decontamination import flag_contamination
from skyledger.llm.near_duplicates import cluster_near_duplicates
from skyledger.llm.style_tree import extract_main_text
from skyledger.llm.tables import read_table
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.top_k import quantize, top_k
from skyledger.llm.vocabularies import resolve_tokenizer_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums for verifying the token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BPE_RANKS_FILE)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks_path), ranks_path
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 512-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BPE_TOKENIZER_FILE),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its role sequence."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under recurrent and unigram models trained with a 1/7 holdout."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(7, 2), "text"
    )
    model = lm_scoring.train(documents.filter("NOT held_out"))
    scored = lm_scoring.score(documents, model).withColumn(
        "train_tokens", F.lit(model.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 1/5 holdout."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), "text", "lang"
    )
    model = language_id.fit(
        documents.filter("NOT held_out"), resolve_tokenizer_path(LANGUAGE_VOCAB_FILE)
    )
    return language_id.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's best match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Flag documents held out from training. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(holdout_fold)
        .alias("held_out")
    )


def _hash_token_ids(ids_col: str) -> Column:
    """Compute the SHA-256 of a list of token ids serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def compute_digests(encodings: pa.Array) -> pa.Array:
        buffers = (encoding.values.to_numpy().astype("<u4") for encoding in encodings)
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    return compute_digests(ids_col)
