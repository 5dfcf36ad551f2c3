"""Source delivery audits: duplicate input, station freshness and the impact of revisions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, minutes_between
from skyledger.functions.csv_text import split_lines
from skyledger.operators.cleaning import cast_reports, cast_feed_column
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.skew import (
    first_per_group,
    materialize_lookup,
    allow_skew_join,
)
from skyledger.plans.landing import is_csv_file
from skyledger.runtime import materialize
from skyledger.schema import FACT_COLUMNS, FEED_COLUMNS

REVISABLE_COLUMNS = tuple(name for name in FACT_COLUMNS if name != "observation_id")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find landed CSV files that duplicate another file's content, so their ``data_lines`` are ingested twice.

    The original is the first of the identical files by run month, then path. Only digests are shuffled, not content.
    """
    data_lines = (F.size(F.array_remove(split_lines(F.col("content")), "")) - 1).cast(
        "long"
    )
    digests = files.filter(is_csv_file()).select(
        "path",
        "run_month",
        F.sha2("content", 256).alias("digest"),
        data_lines.alias("data_lines"),
    )
    digests = materialize(digests).filter(F.col("data_lines") > 0)
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("run_month", "path"))["path"].alias("original_path")
    )
    duplicates = digests.join(allow_skew_join(originals), "digest").filter(
        F.col("path") != F.col("original_path")
    )
    return duplicates.select("path", "run_month", "original_path", "data_lines")


def count_cross_month_duplicates(raw: DataFrame) -> DataFrame:
    """Count the reports that each station resent in a run month after their ``first_run_month``.

    Cleaning deduplicates only within a run month, so these duplicates remain in the bronze table. Only the
    few reports whose station and timestamp occur in multiple months are cast and compared on all columns.
    """
    key_columns = [cast_feed_column(name).alias(name) for name in ("station", "valid")]
    months = F.col("months")
    keys = raw.groupBy(key_columns).agg(
        (F.min("run_month") < F.max("run_month")).alias("recurs")
    )
    recurring_keys = materialize_lookup(
        keys.filter("recurs").select(F.struct("station", "valid").alias("key"))
    )
    candidates = raw.join(
        recurring_keys, F.struct(key_columns) == F.col("key"), "left_semi"
    )
    grouped = materialize(cast_reports(candidates).distinct()).groupBy(*FEED_COLUMNS)
    reports = grouped.agg(F.sort_array(F.collect_list("run_month")).alias("months"))
    later_months = F.explode(F.slice(months, 2, F.size(months)))
    duplicates = reports.select(
        later_months.alias("run_month"), "station", months[0].alias("first_run_month")
    )
    return duplicates.groupBy(*duplicates.columns).agg(F.count("*").alias("reports"))


def freshness(
    bronze: DataFrame,
    fact: DataFrame,
    late_after: timedelta = timedelta(days=1),
    silent_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Classify each station as ``fresh``, ``late`` or ``silent`` by its lag behind the latest report overall."""
    report_times = (
        drop_null_keys(bronze)
        .select("station", "valid")
        .union(fact.select("station", "observation_time"))
    )
    stations = materialize(
        report_times.groupBy("station").agg(F.max("valid").alias("last_time"))
    )
    lag_minutes = F.col("minutes_behind")
    status = F.when(lag_minutes > silent_after / MINUTE, "silent").when(
        lag_minutes > late_after / MINUTE, "late"
    )
    global_max_time = stations.agg(F.max("last_time")).scalar()
    station_lags = stations.withColumn(
        "minutes_behind", minutes_between("last_time", global_max_time)
    )
    return station_lags.withColumn("status", status.otherwise("fresh"))


def preview_revision_changes(revisions: DataFrame, fact: DataFrame) -> DataFrame:
    """Dry-run merging the revision batches into ``fact`` in order, counting changes per batch and column.

    A cell in an updated row counts as ``changed`` (new value), ``withdrawn`` (set to null) or ``supplied`` (was null).
    """
    latest_revisions = first_per_group(
        revisions, ["observation_id", "batch_no"], [F.desc("revision_id")]
    )
    existing_rows = fact.join(
        materialize_lookup(revisions.select("observation_id").distinct()),
        "observation_id",
        "left_semi",
    )
    # The existing row has a null batch_no, so it sorts first, followed by at most one row per batch for each id.
    batch_window = Window.partitionBy("observation_id").orderBy("batch_no")
    transitions = (
        latest_revisions.unionByName(existing_rows, allowMissingColumns=True)
        .withColumn("old", F.lag(F.struct(*REVISABLE_COLUMNS)).over(batch_window))
        .filter(F.col("batch_no").isNotNull())
    )
    change_types = [
        _classify_change(F.col("old"), name).alias(name) for name in REVISABLE_COLUMNS
    ]
    cells = transitions.unpivot("batch_no", change_types, "column_name", "effect")
    change_type = F.col("effect")
    return cells.groupBy("batch_no", "column_name").agg(
        F.count_if(change_type == "inserted").alias("inserted_rows"),
        F.count_if(change_type != "inserted").alias("replaced_rows"),
        *(
            F.count_if(change_type == name).alias(name)
            for name in ("changed", "withdrawn", "supplied")
        ),
    )


def _classify_change(old_row: Column, column: str) -> Column:
    old, new = old_row[column], F.col(column)
    return (
        F.when(old_row.isNull(), "inserted")
        .when(old.eqNullSafe(new), "same")
        .when(old.isNull(), "supplied")
        .when(new.isNull(), "withdrawn")
        .otherwise("changed")
    )
