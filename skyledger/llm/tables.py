"""Input tables for this package's predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.datasets import dataset_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema, which includes at least the columns in :data:`TABLE_SCHEMAS`."""
    return spark.read.parquet(dataset_path(data_dir, name))
