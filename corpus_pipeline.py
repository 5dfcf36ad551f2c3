"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination and BPE tokenization.

Each stage takes the Spark session, the previous stage's output and the dataset directory.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, language_id
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import BPE_RANKS_FILE, LANGUAGE_VOCAB_FILE
from skyledger.llm.tables import read_table
from skyledger.llm.vocabularies import resolve_tokenizer_path
from skyledger.runtime import (
    build_session,
    scratch_folder,
    scratch_scope,
    write_and_reload,
)
from skyledger.sources.filesystem import FileSystem


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop documents that clearly match no known language."""
    return language_id.filter_by_language_score(
        docs, language_id.fit(docs, resolve_tokenizer_path(LANGUAGE_VOCAB_FILE))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ids, token count and the result of a round-trip check."""
    encoded = bpe.encode_and_verify(docs, resolve_tokenizer_path(BPE_RANKS_FILE))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared scratch directory."""
    return run_with_checkpoints(spark, sf_dir, scratch_folder(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under its name in ``output_dir``.

    Output is moved to its final path only once complete, so an interrupted run resumes after its last finished stage.
    New input therefore needs a new output directory. A stage's intermediate results are removed when it ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    fs = FileSystem(spark, output_dir)
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        temp_path = f"{output_dir}/unfinished_{name}_{uuid.uuid4().hex}"
        if not fs.exists(path):
            with scratch_scope(spark):
                write_and_reload(stage(spark, docs, sf_dir), temp_path)
            fs.move(temp_path, path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from a shell or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the documents and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    options = parser.parse_args()
    run_with_checkpoints(
        build_session("corpus pipeline"), options.input, options.output
    )


if __name__ == "__main__":
    main()
