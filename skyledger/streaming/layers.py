"""Streaming loads for each layer: landing to raw, raw to bronze, bronze to fact, and revision upserts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from skyledger.functions.clock import utc_date
from skyledger.operators.cleaning import nullify_invalid_keys, cast_reports
from skyledger.operators.imputation import (
    impute_with_means,
    measure_means,
    normalize_readings,
)
from skyledger.operators.keys import with_fact_names
from skyledger.operators.skew import broadcast_if_small, first_per_group
from skyledger.plans.landing import parse_csv_files, is_csv_file
from skyledger.runtime import scratch_scope
from skyledger.schema import BRONZE_SCHEMA, FACT_COLUMNS, string_fields
from skyledger.sources.datasets import DATASET_SCHEMAS, REVISION_ORDER_FIELDS
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.filesystem import write_if_absent
from skyledger.sources.warehouse import FACT_LAYOUT
from skyledger.streaming.jobs import StreamJob, append_to_table, start, table_path

# Each cleaned report also stores its station and timestamp from before invalid keys were nulled, and a day for lookups.
STREAMED_BRONZE_LAYOUT = Layout(
    StructType(
        [
            *BRONZE_SCHEMA,
            *string_fields("sent_station"),
            StructField("sent_valid", TimestampType()),
            StructField("day", DateType()),
        ]
    ),
    cluster_by=("day",),
)
REVISED_FACT_LAYOUT = replace(
    FACT_LAYOUT, schema=DATASET_SCHEMAS["observation_revisions"]
)


def ingest_files(
    files: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Append rows from incoming CSV files to an all-string raw table. Malformed content never fails the stream."""
    parsed_df = parse_csv_files(files.filter(is_csv_file()), keep=("path", "run_month"))
    return append_to_table(parsed_df, "run_month", output_dir, every)


def clean_to_bronze(
    raw: DataFrame,
    output_dir: str,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamJob:
    """Append cleaned reports to a bronze table, producing the same rows as the monthly batch job.

    Duplicates are dropped no matter how late they arrive. The state store would have to hold every report to do
    that, so each micro-batch is instead deduplicated against the table's rows for the same run months and days.
    This also makes replaying a batch idempotent.
    """
    spark = raw.sparkSession
    table = DatedTable(spark, table_path(output_dir), STREAMED_BRONZE_LAYOUT)

    def append_new_reports(batch_df: DataFrame, _batch_id: int) -> None:
        deduplicated_df = batch_df.distinct()
        if table.exists():
            deduplicated_df = deduplicated_df.subtract(
                _read_stored_with_original_keys(
                    table, nullify_invalid_keys(batch_df, as_of)
                )
            )
        new_df = deduplicated_df.withColumns(
            {"sent_station": F.col("station"), "sent_valid": F.col("valid")}
        )
        table.append(
            nullify_invalid_keys(new_df, as_of).withColumn("day", utc_date("valid")),
            shuffle=False,
        )

    query = start(
        spark,
        cast_reports(raw).writeStream.foreachBatch(append_new_reports),
        output_dir,
        every,
    )
    return StreamJob(query, lambda: table.read().select(*BRONZE_SCHEMA.names))


def fill_to_fact(
    bronze: DataFrame, fact: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Impute and append incoming reports, including late ones, using the means of ``fact`` as of the first run.

    IDs are random, which distinguishes identical reports without any state or shuffle.
    """
    means_df = broadcast_if_small(
        write_if_absent(measure_means(fact), f"{output_dir}/means")
    )
    imputed_df = impute_with_means(
        normalize_readings(with_fact_names(bronze)), means_df
    )
    output_df = imputed_df.withColumn("observation_id", F.md5(F.expr("uuid()"))).select(
        *FACT_COLUMNS
    )
    return append_to_table(output_df, "partition_date", output_dir, every)


def merge_revisions(
    revisions: DataFrame, fact: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Upsert revisions into a copy of ``fact``, tolerating out-of-order and duplicate delivery.

    Each row is versioned by ``(batch_no, revision_id)`` and is only overwritten by a higher version.
    """
    spark = revisions.sparkSession
    table = DatedTable(spark, table_path(output_dir), REVISED_FACT_LAYOUT)
    if not table.exists():
        table.append(
            fact.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in REVISION_ORDER_FIELDS
                }
            )
        )
    version = F.struct("batch_no", "revision_id")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            table.merge(
                first_per_group(batch_df, ["observation_id"], [version.desc()]),
                ["observation_id"],
                version=version,
            )

    return StreamJob(
        start(
            spark, revisions.writeStream.foreachBatch(upsert_batch), output_dir, every
        ),
        table.read,
    )


def _read_stored_with_original_keys(
    table: DatedTable, cleaned_df: DataFrame
) -> DataFrame:
    """Read the stored reports that ``cleaned_df`` could duplicate, with their original keys restored."""
    months, days = cleaned_df.agg(
        F.collect_set("run_month"), F.collect_set(utc_date("valid"))
    ).first()
    candidates_df = table.read(months).filter(
        F.col("day").isin(days) | F.col("day").isNull()
    )
    restored_df = candidates_df.withColumns(
        {"station": F.col("sent_station"), "valid": F.col("sent_valid")}
    )
    return restored_df.select(*BRONZE_SCHEMA.names)
