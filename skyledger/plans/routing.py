"""Route Parquet files into network/year/month/station directories based on their file names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.file_names import (
    FILE_NAME_COLUMNS,
    file_name,
    is_valid_file_name,
    parse_file_name,
)
from skyledger.operators.skew import spread
from skyledger.runtime import materialize_and_count
from skyledger.sources.file_trees import write_binary_files

ROUTE_COLUMNS = ("path", "action", *FILE_NAME_COLUMNS, "target_path")


def with_routes(files: DataFrame) -> DataFrame:
    """Add ``target_path``, the parsed file name parts, and ``action`` (``in_place``, ``route`` or ``skip``)."""
    is_routable = is_valid_file_name("path") & F.col("path").rlike(r"(?i)\.parquet\z")
    parts = parse_file_name("path")
    target_path = F.concat_ws(
        "/",
        "network",
        parts["file_year"],
        parts["file_month"],
        parts["file_station"],
        file_name("path"),
    )
    action = (
        F.when(~is_routable, "skip")
        .when(target_path == F.col("path"), "in_place")
        .otherwise("route")
    )
    route_cols = {
        name: F.when(is_routable, value)
        for name, value in {**parts, "target_path": target_path}.items()
    }
    return files.withColumns({"action": action, **route_cols})


def route_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Copy each routable file to its target path under ``output_dir``, and return the routes for all files.

    If multiple files share a target, prefer the one already in place, then the one whose path sorts first.
    """
    routes = with_routes(files)
    has_target = F.col("target_path").isNotNull()
    priority = F.struct((F.col("action") != "in_place").alias("moves"), "path")
    by_target = routes.filter(has_target).groupBy("target_path")
    target_stats = by_target.agg(
        F.count("*").alias("claims"), F.min(priority).alias("winner")
    )
    conflicts, conflict_count = materialize_and_count(
        target_stats.filter(F.col("claims") > 1)
    )
    files_to_copy = spread(routes.filter(has_target))
    if conflict_count:
        joined = files_to_copy.join(conflicts, "target_path", "left")
        files_to_copy = joined.filter(
            F.col("winner").isNull() | (F.col("winner.path") == F.col("path"))
        )
    write_binary_files(
        files_to_copy.select(F.col("target_path").alias("path"), "content"), output_dir
    )
    return routes.select(*ROUTE_COLUMNS)
