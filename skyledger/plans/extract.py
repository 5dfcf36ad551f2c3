"""Extract job: plan requests from station catalogs, fetch feed responses, and write landing CSV and raw Parquet."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from skyledger.functions.csv_text import (
    classify_payload_failure,
    payload_lines,
    classify_transport_failure,
)
from skyledger.functions.file_names import is_valid_partition_value
from skyledger.operators.skew import materialize_lookup
from skyledger.runtime import (
    get_parallelism,
    run_concurrently,
    job_settings,
    create_literal_df,
    materialize,
)
from skyledger.schema import RUN_MONTH_FIELD, string_fields
from skyledger.sources.catalogs import REQUEST_KEY, plan_requests
from skyledger.sources.csv_files import (
    PARSED_COLUMNS,
    distribute_chunks,
    parse_documents,
    read_chunks,
    split_documents,
    with_extra_columns,
    write_chunks,
)
from skyledger.sources.datasets import DATASET_SCHEMAS
from skyledger.sources.dated_table import PARQUET_FORMAT, DatedTable, Layout
from skyledger.sources.feed import Feed
from skyledger.sources.file_trees import find_month_folders, overwrite_partitions
from skyledger.sources.small_files import is_on_disk, write_partitioned_files

LANDING_FOLDERS = ("run_month", "network", "file_station")
LANDING_SCHEMA = StructType(
    [
        *string_fields(*PARSED_COLUMNS),
        RUN_MONTH_FIELD,
        *string_fields("network", "file_station"),
    ]
)

RAW_TREE_FOLDERS = ("network", "year", "month", "file_station")
RAW_TREE_SCHEMA = StructType(
    [
        *string_fields(*PARSED_COLUMNS),
        RUN_MONTH_FIELD,
        *string_fields(*RAW_TREE_FOLDERS),
    ]
)

WRITE_FAILED = "write_failed"

RESPONSES_LAYOUT = Layout(DATASET_SCHEMAS["feed_responses"])
FAILURES_LAYOUT = Layout(
    StructType(
        [
            *string_fields("network"),
            RUN_MONTH_FIELD,
            *string_fields("station"),
            StructField("attempts", LongType()),
            *string_fields("reason"),
            StructField("last_status", IntegerType()),
        ]
    )
)


def planned_requests(
    feed: Feed, months: Sequence[date], networks: Sequence[str] | None = None
) -> DataFrame:
    """Return the requests for ``months``, materialized so Spark knows whether they are small enough to broadcast."""
    return materialize(plan_requests(feed.catalogs(months, networks)))


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Assign each response a ``verdict`` and count the ``data_lines`` of valid responses."""
    body = F.col("body")
    classified_df = attempts.withColumn(
        "verdict", classify_payload_failure(F.col("status"), body).otherwise("ok")
    )
    data_line_count = F.greatest(
        F.size(F.array_remove(payload_lines(body), "")) - 1, F.lit(0)
    ).cast("long")
    return classified_df.select(
        "response_id",
        "station",
        "run_month",
        "verdict",
        F.when(F.col("verdict") == "ok", data_line_count).alias("data_lines"),
    )


def validate_attempts(attempts: DataFrame) -> DataFrame:
    """Validate each response body once and record any failure as ``reason``.

    The result is materialized without the bodies, since downstream selection needs only this metadata.
    """
    reason = classify_payload_failure(F.col("status"), F.col("body"))
    return materialize(
        attempts.select(
            *REQUEST_KEY, "response_id", _body_hash(), "status", reason.alias("reason")
        )
    )


def failed_requests(
    requests: DataFrame, validated_df: DataFrame, failed_writes: DataFrame | None = None
) -> DataFrame:
    """Return the requests without a valid response, with the ``reason`` and ``last_status`` of their last attempt.

    Requests that have a valid response but appear in ``failed_writes`` are included with the reason ``write_failed``.
    """
    outcomes = validated_df.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("attempts"),
        F.count("reason").alias("failures"),
        F.max(F.struct("response_id", "reason", "status")).alias("last"),
    )
    failed_write_keys = (
        (requests.limit(0) if failed_writes is None else failed_writes)
        .select(*REQUEST_KEY)
        .distinct()
    )
    fetch_failure_reason = F.when(
        F.col("attempts").eqNullSafe(F.col("failures")),
        F.coalesce("last.reason", F.lit("not_fetched")),
    )
    return (
        requests.join(outcomes, list(REQUEST_KEY), "left")
        .join(
            failed_write_keys.withColumn("refusal", F.lit(WRITE_FAILED)),
            list(REQUEST_KEY),
            "left",
        )
        .select(
            *REQUEST_KEY,
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            fetch_failure_reason.otherwise(F.col("refusal")).alias("reason"),
            F.col("last.status").alias("last_status"),
        )
        .filter(F.col("reason").isNotNull())
    )


def parse_latest_responses(attempts: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Parse the latest valid response for each request into rows. ``file_station`` is the requested station.

    Responses are selected and range-partitioned using only their keys, so the bodies are shuffled just once.
    Adjacent keys go to the same task, so each task writes to only a few partition directories.
    """
    valid_df = validated_df.filter(F.isnull("reason"))
    latest_df = valid_df.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("response_id", "body_hash")).alias("best")
    )
    partitioned_df = latest_df.repartitionByRange(
        get_parallelism(attempts.sparkSession), *REQUEST_KEY
    )
    latest_keys = materialize_lookup(
        partitioned_df.select(
            *REQUEST_KEY, "best.*", F.spark_partition_id().alias("slot")
        )
    )
    responses = attempts.select("*", _body_hash()).join(
        latest_keys, [*REQUEST_KEY, "response_id", "body_hash"]
    )
    chunks = distribute_chunks(
        split_documents(responses, payload_lines(F.col("body")), (*REQUEST_KEY, "slot"))
    )
    # If a response was recorded twice, its duplicate chunks are colocated in the same task.
    unique_chunks = chunks.dropDuplicates(
        ["slot", *REQUEST_KEY, "chunk"]
    ).withColumnRenamed("station", "file_station")
    return parse_documents(unique_chunks, LANDING_FOLDERS).to(LANDING_SCHEMA)


def fetch_responses(
    spark: SparkSession,
    feed: Feed,
    months: Sequence[date],
    responses_dir: str,
    networks: Sequence[str] | None = None,
) -> DataFrame:
    """Fetch ``months`` for every catalog station and record all attempts with their response bodies.

    A request with no attempts is stored as a row with only its key columns populated.
    """
    requests = planned_requests(feed, months, networks)
    attempts = feed.attempts(requests)
    unattempted_df = requests.select(*REQUEST_KEY).join(
        attempts, list(REQUEST_KEY), "left_anti"
    )
    responses = attempts.unionByName(unattempted_df, allowMissingColumns=True)
    return _overwrite_runs(
        DatedTable(spark, responses_dir, RESPONSES_LAYOUT),
        responses,
        months,
        _network_filter(networks),
    )


def latest_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome, status, body size and checksum of each request's last attempt in :func:`fetch_responses`."""
    attempt = F.struct(
        "response_id",
        "status",
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.md5("body").alias("body_md5"),
    )
    attempts_by_request = responses.select(
        *REQUEST_KEY, attempt.alias("attempt")
    ).groupBy(*REQUEST_KEY)
    return attempts_by_request.agg(F.max("attempt").alias("last")).select(
        *REQUEST_KEY,
        classify_transport_failure(F.col("last.status"))
        .otherwise("fetched")
        .alias("outcome"),
        "last.status",
        "last.body_bytes",
        "last.body_md5",
    )


def quarantine_failures(
    requests: DataFrame,
    validated_df: DataFrame,
    months: Sequence[date],
    failures_dir: str,
    networks: Sequence[str] | None = None,
) -> DataFrame:
    """Write :func:`failed_requests`, overwriting earlier failures for the same networks and months."""
    table = DatedTable(requests.sparkSession, failures_dir, FAILURES_LAYOUT)
    return _overwrite_runs(
        table,
        failed_requests(requests, validated_df),
        months,
        _network_filter(networks),
    )


def land_feed(
    spark: SparkSession,
    feed: Feed,
    months: Sequence[date],
    landing_dir: str,
    failures_dir: str,
    networks: Sequence[str] | None = None,
) -> DataFrame:
    """Land the feed's reports as CSV partitioned by month and network, and return the failed requests.

    A rerun overwrites only its own partitions.
    """
    requests = planned_requests(feed, months, networks)
    partition_columns = LANDING_FOLDERS[:2]
    attempts = feed.attempts(requests)
    validated_df = validate_attempts(attempts)
    write = partial(
        write_chunks,
        parse_latest_responses(attempts, validated_df).drop("file_station"),
    )
    failed_partitions = overwrite_partitions(
        spark, write, landing_dir, partition_columns, months
    )
    failed_writes = requests.join(
        failed_partitions.withColumn("run_month", F.to_date("run_month")),
        list(partition_columns),
    )
    failures_table = DatedTable(spark, failures_dir, FAILURES_LAYOUT)
    return _overwrite_runs(
        failures_table,
        failed_requests(requests, validated_df, failed_writes),
        months,
        _network_filter(networks),
    )


def read_landed(
    spark: SparkSession, landing_dir: str, months: Sequence[date]
) -> DataFrame:
    """Read the landing rows written by :func:`land_feed` or :func:`extract_stations` for ``months``."""
    folders = [
        folder
        for month in months
        for folder in find_month_folders(spark, landing_dir, month)
    ]
    return read_chunks(spark, folders, LANDING_SCHEMA, LANDING_FOLDERS).drop("file")


def extract_stations(
    spark: SparkSession,
    feed: Feed,
    months: Sequence[date],
    output_dir: str,
    networks: Sequence[str] | None = None,
    retry: bool = False,
) -> DataFrame:
    """Run the full extract job and return the failed requests.

    Writes ``landing`` (CSV partitioned by month, network and station), ``raw`` (all-string Parquet partitioned by
    network, year, month and station, with extra columns under their own names) and ``failures`` to ``output_dir``.
    A rerun, including after an interruption, overwrites the files of successfully fetched stations. Failed stations
    keep their existing data, as do stations whose id is not a valid partition value or whose partition cannot be
    written. The last two cases are recorded as ``write_failed``, and ``retry`` reruns only those requests.
    """
    failures_table = DatedTable(spark, f"{output_dir}/failures", FAILURES_LAYOUT)
    replace_where = _network_filter(networks)
    requests = planned_requests(feed, months, networks)
    if retry:
        replace_where &= F.col("reason") == WRITE_FAILED
        requests = materialize(
            requests.join(
                failures_table.read(months).filter(replace_where),
                list(REQUEST_KEY),
                "left_semi",
            )
        )
    attempts = feed.attempts(requests)
    validated_df = validate_attempts(attempts)
    has_valid_partition = is_valid_partition_value(
        F.col("network"), "network"
    ) & is_valid_partition_value(F.col("station"), "file_station")
    reports = materialize(
        parse_latest_responses(attempts, validated_df.filter(has_valid_partition))
    )

    def write_landing() -> DataFrame:
        write = partial(write_chunks, reports)
        failed_partitions = overwrite_partitions(
            spark, write, f"{output_dir}/landing", LANDING_FOLDERS, months
        )
        return failed_partitions.select(
            "network", F.to_date("run_month"), "file_station"
        )

    def write_raw() -> DataFrame:
        run_month = F.col("run_month").cast("string")
        raw_df = reports.withColumns(
            {"year": run_month.substr(1, 4), "month": run_month.substr(6, 2)}
        )
        write = partial(_write_parquet, with_extra_columns(raw_df))
        failed_partitions = overwrite_partitions(
            spark, write, f"{output_dir}/raw", RAW_TREE_FOLDERS, months
        )
        return failed_partitions.selectExpr(
            "network", "make_date(int(year), int(month), 1)", "file_station"
        )

    landing_failures, raw_failures = run_concurrently(spark, [write_landing, write_raw])
    failed_writes = (
        requests.filter(~has_valid_partition)
        .select(*REQUEST_KEY)
        .union(landing_failures)
        .union(raw_failures)
    )
    return _overwrite_runs(
        failures_table,
        failed_requests(requests, validated_df, failed_writes),
        months,
        replace_where,
    )


def read_extracted(
    spark: SparkSession, raw_dir: str, months: Sequence[date]
) -> DataFrame:
    """Read the raw rows written by :func:`extract_stations` for ``months``, without listing other months' files."""
    folders = [
        folder
        for month in months
        for folder in find_month_folders(spark, raw_dir, month)
    ]
    if not folders:
        return create_literal_df(spark, [], RAW_TREE_SCHEMA)
    with job_settings(spark):
        return (
            spark.read.schema(RAW_TREE_SCHEMA)
            .option("basePath", raw_dir)
            .parquet(*folders)
        )


def extract_to_raw(
    spark: SparkSession,
    feed: Feed,
    months: Sequence[date],
    output_dir: str,
    networks: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`extract_stations` and return the raw rows for ``months`` and the failed requests."""
    failures = extract_stations(spark, feed, months, output_dir, networks)
    return read_extracted(spark, f"{output_dir}/raw", months), failures


def _write_parquet(
    rows: DataFrame, root: str, path: str, levels: Sequence[str]
) -> None:
    if is_on_disk(rows.sparkSession, path):
        write_partitioned_files(rows, root, path, levels, PARQUET_FORMAT)
    else:
        rows.write.mode("overwrite").partitionBy(*levels).options(
            partitionOverwriteMode="static"
        ).parquet(path)


def _body_hash() -> Column:
    return F.xxhash64("body").alias("body_hash")


def _network_filter(networks: Sequence[str] | None) -> Column:
    return F.lit(True) if networks is None else F.col("network").isin(list(networks))


def _overwrite_runs(
    table: DatedTable, rows: DataFrame, months: Sequence[date], replace_where: Column
) -> DataFrame:
    """Overwrite the rows of ``table`` in ``months`` that match ``replace_where``, and read that subset back."""
    table.replace_partitions(
        rows.unionByName(table.read(months).filter(~replace_where)),
        months,
        shuffle=False,
    )
    return table.read(months).filter(replace_where)
