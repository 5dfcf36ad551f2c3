"""Sequential backfill of a range of months, with a load log for resuming interrupted runs.

Each month is imputed using means computed from the earlier months, so months cannot be loaded in parallel.
"""

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from skyledger.functions.clock import truncate_to_month
from skyledger.plans.fill_values import monthly_totals, refresh_means
from skyledger.plans.loads import (
    MIN_WATERMARK,
    impute_and_merge_fact,
    high_water_mark,
    stage_after_watermark,
    read_after_watermark,
)
from skyledger.runtime import run_concurrently, create_literal_df
from skyledger.schema import RUN_MONTH_FIELD
from skyledger.sources.datasets import run_months
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)

LOAD_LOG_LAYOUT = Layout(
    StructType(
        [
            RUN_MONTH_FIELD,
            *(
                StructField(name, LongType())
                for name in ("rows_read", "rows_staged", "rows_added", "fact_rows")
            ),
            StructField("fact_mark", TimestampType()),
            StructField("avg_air_temperature", DoubleType()),
        ]
    )
)


class MonthLoad:
    """An idempotent load of one month. Staging and fact writes are labelled by month, so a restart skips completed ones."""

    def __init__(
        self, warehouse: Warehouse, bronze: DataFrame, month: date, id_salt: str = ""
    ):
        self.warehouse = warehouse
        self.month = month
        self.id_salt = id_salt
        self.label = f"run_month_{month}"
        self.bronze = bronze.filter(F.col("run_month") == month)
        watermark_queries = [
            lambda: high_water_mark(warehouse.staging),
            lambda: high_water_mark(warehouse.fact),
        ]
        self.staging_mark, self.fact_mark = run_concurrently(
            warehouse.spark, watermark_queries
        )
        self.opening_mark = self._recall_opening_mark()

    def stage(self) -> None:
        """Load the month's new rows into staging."""
        stage_after_watermark(
            self.warehouse,
            self.bronze,
            self.staging_mark,
            self.label,
            self.id_salt,
            bulk=True,
        )

    def run(self) -> None:
        """Stage the month's rows, impute and merge them into the fact table, and record completion in the load log."""
        warehouse = self.warehouse
        LOG.info(
            "Loading run month %s past %s (staging) and %s (fact)",
            self.month,
            self.staging_mark,
            self.opening_mark,
        )
        if not warehouse.fact.has_applied(self.label):
            _, means_df = run_concurrently(
                warehouse.spark, [self.stage, lambda: refresh_means(warehouse)]
            )
            staged_df = read_after_watermark(
                warehouse.staging, self.opening_mark, bulk=True
            )
            if self.fact_mark != self.opening_mark:
                # Another job has changed the fact table since the first attempt and may have loaded some of these rows.
                staged_df = staged_df.join(
                    read_after_watermark(warehouse.fact, self.opening_mark),
                    "observation_id",
                    "left_anti",
                )
            impute_and_merge_fact(warehouse, staged_df, means_df, self.label)
        load_log(warehouse).append(self._log_entry(), shuffle=False)

    def _recall_opening_mark(self) -> datetime | None:
        """Return the fact table's watermark from before this month's first attempt.

        It is saved to a file on the first attempt because a restart can no longer derive it from the table.
        """
        files = self.warehouse.files
        path = f"{self.warehouse.path('load_starts')}/{self.month}.txt"
        files.create_text(path, self.fact_mark.isoformat() if self.fact_mark else "")
        return (
            datetime.fromisoformat(saved_watermark)
            if (saved_watermark := files.read_text(path))
            else None
        )

    def _log_entry(self) -> DataFrame:
        """Build the month's load log row from its write metrics and the fact table's monthly totals."""
        warehouse = self.warehouse
        staging_metrics = warehouse.staging.tally(self.label)
        fact_metrics = warehouse.fact.tally(self.label)
        metric_queries = [
            self.bronze.count,
            lambda: monthly_totals(warehouse).agg(F.sum("reports")).first()[0] or 0,
            lambda: high_water_mark(warehouse.fact),
        ]
        rows_read, fact_rows, watermark = run_concurrently(
            warehouse.spark, metric_queries
        )
        counts = rows_read, staging_metrics["rows"], fact_metrics["rows"], fact_rows
        entry = (
            self.month,
            *counts,
            None if watermark == MIN_WATERMARK else watermark,
            fact_metrics["avg_air_temperature"],
        )
        return create_literal_df(warehouse.spark, [entry], LOAD_LOG_LAYOUT.schema)


def load_log(warehouse: Warehouse) -> DatedTable:
    """Return the load log: one row per completed month with rows read, staged and added, and the resulting fact state."""
    return DatedTable(warehouse.spark, warehouse.path("load_log"), LOAD_LOG_LAYOUT)


def get_pending_months(warehouse: Warehouse, months: Iterable[date]) -> list[date]:
    """Return the ``months`` not yet in the load log, oldest first."""
    return sorted(set(months) - set(load_log(warehouse).partitions()))


def load_months(
    warehouse: Warehouse, bronze: DataFrame, months: Iterable[date], id_salt: str = ""
) -> None:
    """Load the pending ``months`` into the staging and fact tables, oldest first."""
    for month in get_pending_months(warehouse, months):
        MonthLoad(warehouse, bronze, month, id_salt).run()


def backfill(
    warehouse: Warehouse,
    bronze: DataFrame,
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Backfill run months from ``start_date`` through ``end_date``. Months missing from ``bronze`` are left for a later run."""
    load_months(
        warehouse,
        bronze,
        (
            month
            for month in run_months(bronze)
            if truncate_to_month(start_date) <= month <= end_date
        ),
    )
