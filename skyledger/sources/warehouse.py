"""Warehouse tables: bronze, staging, the fact table and its derived models."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import scratch_folder, write_and_reload
from skyledger.schema import BRONZE_SCHEMA, FACT_SCHEMA
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.filesystem import FileSystem

BRONZE_TABLE_LAYOUT = Layout(BRONZE_SCHEMA, cluster_by=("station",))
FACT_LAYOUT = Layout(
    FACT_SCHEMA,
    partition="partition_date",
    cluster_by=("station", "observation_time"),
    unique_key="observation_id",
)


class Warehouse:
    """A warehouse directory with one subdirectory per table.

    All state is stored in these directories, so a new session can resume from them. If ``database`` is set, tables
    and views can also be read by name, as ``<database>.<table>``.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        if database is not None and not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and underscores: {database!r}"
            )
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualified(location)
        self.database = database
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{path}}",
                path=self.location,
            )
            registered_location = unquote(
                spark.catalog.getDatabase(database).locationUri
            )
            if (
                FileSystem(spark, registered_location).qualified(registered_location)
                != self.location
            ):
                raise ValueError(
                    f"The database {database} already names the tables in {registered_location}"
                )
        self.bronze = self.dated_table("bronze", BRONZE_TABLE_LAYOUT)
        self.staging = self.dated_table("staging", FACT_LAYOUT)
        self.fact = self.dated_table("fact", FACT_LAYOUT)
        self.trial_staging = self.dated_table("trial_staging", FACT_LAYOUT)
        self.trial_fact = self.dated_table("trial_fact", FACT_LAYOUT)

    @classmethod
    def in_scratch(cls, spark: SparkSession, named: bool = False) -> "Warehouse":
        """Create an empty warehouse in scratch space, with its own database if ``named`` is true."""
        location = scratch_folder(spark, "warehouse")
        return cls(
            spark, location, database=location.rsplit("/", 1)[1] if named else None
        )

    def path(self, table: str) -> str:
        """Return the directory of a table."""
        return f"{self.location}/{table}"

    def name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        if not self.database:
            raise ValueError(
                "This warehouse has no database, so its tables have no names"
            )
        return f"{self.database}.{table}"

    def dated_table(self, table: str, layout: Layout) -> DatedTable:
        """Return a handle for a date-partitioned table."""
        return DatedTable(
            self.spark,
            self.path(table),
            layout,
            self.name(table) if self.database else None,
        )

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back."""
        reloaded_df = write_and_reload(df, self.path(table))
        if self.database:
            self.link_table(table, self.path(table), reloaded_df.schema.toDDL())
        return reloaded_df

    def link_table(self, table: str, path: str, columns: str) -> None:
        """Register the Parquet data at ``path`` as an external table, without copying it."""
        name = self.name(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {{path}}",
            path=FileSystem(self.spark, path).qualified(path),
        )
        self.spark.catalog.refreshTable(name)

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view, whose ``query`` is evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")
