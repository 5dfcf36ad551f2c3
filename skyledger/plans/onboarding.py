"""Backfill the history of new networks into an existing warehouse.

Their reports predate the watermark, so the monthly loads would drop them. They are therefore loaded into an isolated
warehouse with its own watermarks and means, whose tables are then appended to the production tables.
"""

import hashlib
import json
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cleaning import clean_by_station
from skyledger.plans import models
from skyledger.plans.backfill import load_months
from skyledger.plans.bronze import bronze_folders
from skyledger.runtime import run_concurrently, use_small_shuffle_partitions
from skyledger.sources.raw_files import read_raw, extract_source_network
from skyledger.sources.warehouse import Warehouse

ONBOARDINGS = "onboardings"


def onboard_networks(
    warehouse: Warehouse,
    raw_dir: str,
    bronze_dir: str,
    networks: Sequence[str],
    months: Sequence[date],
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Load the raw rows for ``networks`` and ``months`` into all layers, then publish and return the models.

    Existing rows are never modified. Each append is idempotent, so the job is safe to rerun or restart. New rows get
    salted IDs because another network may have delivered the same report. Do not pass months later than those already
    loaded, or the watermark will advance past the other networks' next reports.
    """
    spark = warehouse.spark
    label = _register_onboarding(warehouse, networks, months)
    backfill_warehouse = Warehouse(
        spark, f"{warehouse.path(ONBOARDINGS)}/{label}/prepared"
    )
    if not backfill_warehouse.bronze.exists():
        raw = read_raw(spark, raw_dir, months).filter(
            extract_source_network(spark, raw_dir).isin(list(networks))
        )
        with use_small_shuffle_partitions(spark):
            backfill_warehouse.bronze.append(
                clean_by_station(raw, as_of), shuffle=False
            )
    load_months(
        backfill_warehouse,
        backfill_warehouse.bronze.read(),
        backfill_warehouse.bronze.partitions(),
        id_salt=label,
    )

    table_pairs = [
        (bronze_folders(spark, bronze_dir), backfill_warehouse.bronze),
        (warehouse.bronze, backfill_warehouse.bronze),
        (warehouse.staging, backfill_warehouse.staging),
        (warehouse.fact, backfill_warehouse.fact),
    ]
    run_concurrently(
        spark,
        (partial(target.append_table, source, label) for target, source in table_pairs),
    )
    return models.publish(warehouse)


def growth_report(previous_counts: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the previous ``count``, current row count and mean temperature per station and month in ``fact``."""
    keys = ["station", "partition_date"]
    current_stats = fact.groupBy(keys).agg(
        F.count("*").alias("rows_after"),
        F.avg("air_temperature").alias("avg_air_temperature"),
    )
    joined = current_stats.join(previous_counts, keys, "left")
    return joined.select(
        *keys,
        F.coalesce("count", F.lit(0)).alias("rows_before"),
        "rows_after",
        "avg_air_temperature",
    )


def _register_onboarding(
    warehouse: Warehouse, networks: Sequence[str], months: Sequence[date]
) -> str:
    """Record the scope of this onboarding and return its label.

    Raises ValueError if it overlaps a different, earlier onboarding, since that would duplicate rows.
    """
    files = warehouse.files
    root = warehouse.path(ONBOARDINGS)
    scope = {
        "networks": sorted(set(networks)),
        "months": sorted({str(month) for month in months}),
    }
    label = f"onboarding_{hashlib.sha256(json.dumps(scope).encode()).hexdigest()[:16]}"
    for name in files.names(root):
        if name.endswith(".json") and name != f"{label}.json":
            existing_scope = json.loads(files.read_text(f"{root}/{name}"))
            if all(set(existing_scope[key]) & set(scope[key]) for key in scope):
                raise ValueError(
                    f"An earlier onboarding already covers part of this one: {existing_scope}"
                )
    files.create_text(f"{root}/{label}.json", json.dumps(scope))
    return label
