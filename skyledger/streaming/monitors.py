"""Streaming aggregations that monitor feed health and weather conditions.

Results with one row per station use Spark's state store. Results that grow with report volume or over time
are merged into their output table batch by batch, which avoids unbounded state.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    from_micros,
    truncate_to_month,
    utc_date,
    utc_hour,
    utc_month,
)
from skyledger.functions.csv_text import classify_payload_failure
from skyledger.operators.imputation import drop_null_keys, normalize_readings
from skyledger.operators.keys import with_fact_names
from skyledger.operators.series import merge_intervals
from skyledger.plans.fill_values import measure_totals
from skyledger.runtime import create_literal_df
from skyledger.schema import MEASURE_COLUMNS
from skyledger.sources.dated_table import DatedTable, Layout, Partition
from skyledger.sources.filesystem import write_if_absent
from skyledger.streaming.jobs import StreamJob, snapshot_to_table, start, table_path

CONDITION_COLUMNS = ("valid", "tmpf", "dwpf", "sknt", "drct", "vsby", "wxcodes")
HOURLY_MEAN_COLUMNS = ("tmpf", "sknt")
HOURLY_EXTREMES = {
    "max_gust": (F.max, "gust"),
    "max_p01i": (F.max, "p01i"),
    "min_vsby": (F.min, "vsby"),
}


def watch_feed(
    responses: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Track the response failure ratio in one-hour windows sliding every 15 minutes (UTC), partitioned by month."""
    is_failure = classify_payload_failure(F.col("status"), F.col("body")).isNotNull()
    counts_df = responses.select(
        "fetched_at",
        F.lit(1).alias("responses"),
        is_failure.cast("int").alias("failures"),
    )
    windowed_df = counts_df.withColumn(
        "period_start", F.window("fetched_at", "60 minutes", "15 minutes").start
    )

    def aggregate(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("period_start").agg(
            *(F.sum(name).alias(name) for name in ("responses", "failures"))
        )
        return totals_df.withColumns(
            {
                "failure_ratio": F.expr("failures / responses"),
                "month": utc_month("period_start"),
            }
        )

    def get_affected_months(_table: DatedTable, batch_df: DataFrame) -> list[Partition]:
        return [
            month
            for (month,) in batch_df.select(utc_month("period_start"))
            .distinct()
            .collect()
        ]

    return _merge_into_table(
        windowed_df.drop("fetched_at"),
        "month",
        aggregate,
        get_affected_months,
        output_dir,
        every,
    )


def track_conditions(
    bronze: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Track the latest report for each station, breaking timestamp ties by the highest readings."""
    by_station = drop_null_keys(bronze).groupBy("station")
    latest_df = by_station.agg(
        F.max(F.struct(*CONDITION_COLUMNS)).alias("latest"),
        F.count("*").alias("reports"),
    )
    return snapshot_to_table(
        latest_df.select("station", "latest.*", "reports"), output_dir, every
    )


def track_means(
    bronze: DataFrame, fact: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Track per-station means over ``fact`` and all streamed reports. ``fact`` is read only on the first run."""
    fact_totals_df = write_if_absent(measure_totals(fact), f"{output_dir}/fact_totals")

    def compute_combined_means(totals_df: DataFrame) -> DataFrame:
        measure_exprs = (
            f"struct('{name}' AS measure, sum(count_{name}) AS n, sum(sum_{name}) AS total)"
            for name in MEASURE_COLUMNS
        )
        combined_df = (
            totals_df.union(fact_totals_df)
            .groupBy("station")
            .agg(F.expr(f"array({', '.join(measure_exprs)}) AS all"))
        )
        observed_df = combined_df.select("station", F.inline("all")).filter(
            F.col("n") > 0
        )
        return observed_df.select(
            "station", "measure", "n", (F.col("total") / F.col("n")).alias("mean")
        )

    stream_totals_df = measure_totals(normalize_readings(with_fact_names(bronze)))
    return snapshot_to_table(
        stream_totals_df, output_dir, every, compute_combined_means
    )


def track_hourly_weather(
    bronze: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Track hourly aggregates per station, partitioned by day. Each batch rewrites only the affected partitions."""
    reports_df = drop_null_keys(bronze).select(
        "station",
        utc_hour("valid").alias("hour_start"),
        utc_date("valid").alias("day"),
        F.lit(1).alias("reports"),
        *(F.col(name).alias(f"sum_{name}") for name in HOURLY_MEAN_COLUMNS),
        *(
            F.col(name).isNotNull().cast("int").alias(f"count_{name}")
            for name in HOURLY_MEAN_COLUMNS
        ),
        *(
            F.col(source_column).alias(name)
            for name, (_, source_column) in HOURLY_EXTREMES.items()
        ),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        sum_columns = [
            "reports",
            *(
                f"{prefix}_{name}"
                for name in HOURLY_MEAN_COLUMNS
                for prefix in ("sum", "count")
            ),
        ]
        hourly_df = df.groupBy("station", "hour_start", "day").agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in HOURLY_EXTREMES.items()
            ),
        )
        return hourly_df.withColumns(
            {
                f"avg_{name}": F.try_divide(f"sum_{name}", f"count_{name}")
                for name in HOURLY_MEAN_COLUMNS
            }
        )

    def get_affected_days(_table: DatedTable, batch_df: DataFrame) -> list[Partition]:
        return [row.day for row in batch_df.select("day").distinct().collect()]

    return _merge_into_table(
        reports_df, "day", aggregate, get_affected_days, output_dir, every
    )


def track_low_visibility(
    bronze: DataFrame,
    output_dir: str,
    below_miles: float = 3.0,
    max_pause: timedelta = timedelta(minutes=90),
    every: str | None = None,
) -> StreamJob:
    """Sessionize each station's low-visibility reports into episodes. A late report can merge two stored episodes."""
    low_visibility_df = drop_null_keys(bronze).filter(F.col("vsby") < below_miles)
    intervals_df = low_visibility_df.selectExpr(
        "station",
        "valid AS episode_start",
        "valid AS episode_end",
        "1 AS reports",
        "vsby AS min_vsby",
    )
    aggregations = {"reports": F.sum("reports"), "min_vsby": F.min("min_vsby")}

    def aggregate(df: DataFrame) -> DataFrame:
        episodes_df = merge_intervals(
            df, "episode_start", "episode_end", max_pause, aggregations
        )
        return episodes_df.withColumn("end_month", utc_month("episode_end"))

    def get_affected_months(table: DatedTable, batch_df: DataFrame) -> list[Partition]:
        earliest_start = from_micros(
            batch_df.agg(F.unix_micros(F.min("episode_start"))).first()[0]
        )
        return (
            table.partitions(since=truncate_to_month(earliest_start - max_pause))
            if earliest_start
            else []
        )

    return _merge_into_table(
        intervals_df, "end_month", aggregate, get_affected_months, output_dir, every
    )


def _merge_into_table(
    stream_df: DataFrame,
    partition_column: str,
    aggregate: Callable[[DataFrame], DataFrame],
    get_affected_partitions: Callable[[DatedTable, DataFrame], list[Partition]],
    output_dir: str,
    every: str | None,
) -> StreamJob:
    """Re-aggregate the affected partitions with each micro-batch and overwrite them, exactly once per batch."""
    spark = stream_df.sparkSession
    schema = aggregate(create_literal_df(spark, [], stream_df.schema)).schema
    table = DatedTable(spark, table_path(output_dir), Layout(schema, partition_column))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch@{batch_id}"
        if not table.has_applied(label):
            partitions = (
                get_affected_partitions(table, batch_df) if table.exists() else []
            )
            existing_df = table.read(partitions).select(*batch_df.columns)
            table.replace_partitions(
                aggregate(batch_df.union(existing_df)), partitions, label=label
            )

    return StreamJob(
        start(
            spark, stream_df.writeStream.foreachBatch(merge_batch), output_dir, every
        ),
        table.read,
    )
