"""Parquet tables partitioned by month or day, with crash-recoverable writes.

Plain Parquet has no transactions: an interrupted append leaves partial data, and an interrupted overwrite
loses the old data. Each change is therefore written in full to the table's hidden ``_staged`` directory and then
published using only renames: replaced data moves to ``_retired``, and the new partitions or files move into place.
Publishing is idempotent, and the next operation on the table completes an interrupted publish.
A table supports one writer at a time; other readers use ``spark.read.parquet`` or the table name.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from skyledger.functions.file_names import HIVE_DEFAULT_PARTITION
from skyledger.operators.skew import (
    broadcast_if_small,
    materialize_lookup,
    save_and_check_size,
)
from skyledger.runtime import (
    NO_CHECKSUM_OPTIONS,
    run_concurrently,
    job_settings,
    create_literal_df,
    materialize,
)
from skyledger.sources.filesystem import RETIRED_DIR, FileSystem
from skyledger.sources.small_files import (
    copy_partitioned_files,
    coalesce_small_file_scan,
    is_on_disk,
    split_into_partitions,
    write_partitioned_files,
)
from skyledger.tasks.folders import FileFormat, write_parquet

LOG = logging.getLogger(__name__)

Partition = date | None

# Reports compress so well that a file would otherwise be a single row group, which readers cannot skip or split.
FILE_ROWS, GROUP_ROWS = 4_000_000, 125_000
FILE_OPTIONS = {
    "maxRecordsPerFile": FILE_ROWS,
    "parquet.block.row.count.limit": GROUP_ROWS,
    **NO_CHECKSUM_OPTIONS,
}
PARQUET_FORMAT = FileFormat(
    ".snappy.parquet", write_parquet, GROUP_ROWS, FILE_ROWS // GROUP_ROWS
)

# A station's monthly file is only a few kilobytes, so vectored I/O on other threads just adds latency.
SMALL_FILE_READ_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}

# If either is LEGACY, Spark rebases old dates and timestamps to a calendar that only its own reader converts back.
REBASE_MODE_SETTINGS = (
    "spark.sql.parquet.datetimeRebaseModeInWrite",
    "spark.sql.parquet.int96RebaseModeInWrite",
)

# The parts of a staged change and their destinations under the table: incoming rows, existing rows carried over
# by a merge, and the merged keys.
NEW_ROWS = "new"
KEPT_ROWS = "kept"
MERGED_KEYS = "keys"
OUTPUT_SUBDIRS = {NEW_ROWS: "", KEPT_ROWS: "", MERGED_KEYS: "/_merged_keys"}


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    ``partition`` is the top-level date partition column, and ``folders`` are the subpartition columns. Files
    are sorted by ``cluster_by`` so that filters on those columns skip most of the data. With a ``unique_key``,
    rows are also range-partitioned across files.
    """

    schema: StructType
    partition: str = "run_month"
    folders: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    unique_key: str | None = None

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to produce few files while spreading a large month or station across many tasks."""
        keys = (self.partition, *self.folders, *self.cluster_by)
        return (
            rows.repartitionByRange(*keys, self.unique_key)
            if self.unique_key
            else rows.hint("rebalance", *keys)
        )

    def subdivides(self, other: "Layout") -> bool:
        """Return whether splitting the files of ``other`` on leading string sort columns produces this layout."""
        all_strings = all(
            self.schema[name].dataType == StringType() for name in self.folders
        )
        return all_strings and other == replace(
            self, folders=(), cluster_by=(*self.folders, *self.cluster_by)
        )


class DatedTable:
    """A write handle for a date-partitioned table. If ``name`` is set, the session catalog is kept in sync.

    Pass ``shuffle=False`` to the write methods when rows are already distributed as the layout requires.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, name: str | None = None
    ):
        if name and layout.folders:
            raise ValueError("Only a table with one level of folders can have a name")
        self._files = FileSystem(spark, path)
        self.spark = spark
        self.path = self._files.qualified(path)
        self.layout = layout
        self.name = name
        self._schema = layout.schema.toNullable()
        self._staged = f"{self.path}/_staged"
        self._new = f"{self._staged}/{NEW_ROWS}"
        self._pending = f"{self._new}/_pending"

    def exists(self) -> bool:
        """Return whether any write has been published, even an empty one."""
        return bool(self.partitions()) or self._files.exists(f"{self.path}/_SUCCESS")

    def partitions(self, since: date | None = None) -> list[Partition]:
        """List the partition dates in ascending order, with the null partition (None) last."""
        self._recover()
        existing = self._partitions_in(self.path)
        return (
            existing
            if since is None
            else [day for day in existing if day and day >= since]
        )

    def partition_path(self, partition: Partition) -> str:
        """Return the directory of a partition."""
        return f"{self.path}/{self._folder(partition)}"

    def versions(self) -> dict[Partition, str]:
        """Return a version per partition that changes with its rows. Version markers avoid listing data files."""
        partitions = self.partitions()
        marked_versions = self._marked_versions()
        return {
            day: marked_versions.get(self._folder(day))
            or self._files.fingerprint(self.partition_path(day))
            for day in partitions
        }

    def has_applied(self, label: str) -> bool:
        """Return whether the change identified by ``label`` has been applied.

        For labels of the form ``series@number``, used by streaming batches, only the latest is retained.
        """
        self._recover()
        return self._files.exists(f"{self.path}/_applied/{label}")

    def tally(self, label: str) -> dict:
        """Return the metrics recorded for the append identified by ``label``."""
        return json.loads(self._files.read_text(f"{self.path}/_applied/{label}"))

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in other partitions."""
        self._recover()
        return self._read(self.path, partitions)

    def append(
        self,
        rows: DataFrame,
        shuffle: bool = True,
        label: str | None = None,
        tally: Sequence[Column] = (),
    ) -> None:
        """Append ``rows``. A ``label`` makes the append idempotent and records the numeric aggregates in ``tally``."""
        if label and self.has_applied(label):
            return
        rows = self._arrange(rows, shuffle)
        metrics = Observation()
        self._stage(rows.observe(metrics, *tally) if tally else rows)
        self._commit(retire=[], label=label, tally=metrics.get if tally else {})

    def append_table(self, source: "DatedTable", label: str) -> None:
        """Append all rows of ``source``, using ``label`` as the idempotency key."""
        if not self.has_applied(label):
            self._stage_table(source, source.partitions())
            self._commit(retire=[], label=label, tally={})

    def replace_from(
        self, source: "DatedTable", partitions: Sequence[Partition]
    ) -> None:
        """Overwrite ``partitions`` with the corresponding partitions of ``source``."""
        self._stage_table(source, partitions)
        self._commit(
            retire=[self._folder(day) for day in self.partitions() if day in partitions]
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        shuffle: bool = True,
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``partitions``.

        The rows may be read from this table. Pass a ``label`` to record a change that must not be repeated.
        """
        self._stage(self._arrange(rows, shuffle))
        target_partitions = {*partitions, *self._partitions_in(self._new)}
        self._commit(
            retire=[
                self._folder(day)
                for day in self.partitions()
                if day in target_partitions
            ],
            label=label,
        )

    def replace_all(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace_partitions(rows, self.partitions(), shuffle)

    def merge(
        self,
        rows: DataFrame,
        on: Sequence[str],
        search_partitions: Iterable[Partition] | None = None,
        shuffle: bool = True,
        version: Column | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows that match on the key columns ``on``.

        One scan of the key columns in ``search_partitions`` (default: all) finds the files with matches, and only
        those are rewritten. With ``version``, an incoming row is skipped if the existing version is equal or higher.
        """
        on, search_partitions = list(on), (
            self.partitions() if search_partitions is None else list(search_partitions)
        )
        if version is None:
            self._stage(self._arrange(rows, shuffle))
            matches = self._matches(
                self._read(self._new), on, search_partitions, F.lit(0)
            )
        else:
            rows = materialize(rows)
            matches = materialize(self._matches(rows, on, search_partitions, version))
            stale_keys = materialize_lookup(matches.filter("NOT is_newer").select(*on))
            self._stage(self._arrange(rows.join(stale_keys, on, "left_anti"), shuffle))
            matches = matches.filter("is_newer")

        parts = [NEW_ROWS]
        steps = [lambda: self._stage_unmatched(matches, on)]
        if on == [self.layout.unique_key]:
            keys = self._read(self._new).select(self.layout.partition, *on)
            parts.append(MERGED_KEYS)
            steps.append(lambda: self._write(keys, f"{self._staged}/{MERGED_KEYS}"))
        affected_files, *_ = run_concurrently(self.spark, steps)
        self._commit(
            retire=affected_files,
            parts=[*parts, KEPT_ROWS] if affected_files else parts,
        )

    def merged_keys(self) -> DataFrame | None:
        """Return the keys upserted by unique-key merges and their partitions at merge time, or None if none exist."""
        path = f"{self.path}{OUTPUT_SUBDIRS[MERGED_KEYS]}"
        self._recover()
        if not self._files.names(path):
            return None
        key_schema = StructType(
            [self._schema[self.layout.unique_key], self._schema[self.layout.partition]]
        )
        return self.spark.read.schema(key_schema).parquet(path)

    def register(self) -> None:
        """Register the table in the session catalog and sync its partitions with storage."""
        if not self.name:
            return
        spark, column = self.spark, self.layout.partition
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({column}) LOCATION {{path}}",
            path=self.path,
        )
        registered = {
            self._partition(folder)
            for (folder,) in spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        existing = set(self._partitions_in(self.path))
        clauses = {
            day: f"PARTITION ({column} = {repr(str(day)) if day else 'null'})"
            for day in registered ^ existing
        }
        if added := existing - registered:
            spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(clauses.get, added))}"
            )
        if dropped := registered - existing:
            spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(clauses.get, dropped))}"
            )
        spark.catalog.refreshTable(self.name)

    def _arrange(self, rows: DataFrame, shuffle: bool) -> DataFrame:
        if missing_columns := set(self._schema.names) - set(rows.columns):
            raise ValueError(
                f"Rows for {self.path} lack the columns {sorted(missing_columns)}"
            )
        rows = rows.to(self._schema)
        return self.layout.distribute(rows) if shuffle else rows

    def _stage(self, rows: DataFrame) -> None:
        self._recover()
        self._write(rows, self._new)

    def _stage_table(
        self, source: "DatedTable", partitions: Sequence[Partition]
    ) -> None:
        """Stage ``partitions`` of ``source``. On local disk, compatible files are copied or split directly."""
        self._recover()
        spark, layout = self.spark, self.layout
        partition_columns = [layout.partition, *layout.folders]
        source_dirs = [
            source.partition_path(day)
            for day in source.partitions()
            if day in partitions
        ]
        on_disk = is_on_disk(spark, self.path) and is_on_disk(spark, source.path)
        legacy_rebase = any(
            spark.conf.get(setting).upper() == "LEGACY"
            for setting in REBASE_MODE_SETTINGS
        )
        if on_disk and layout == source.layout:
            copy_partitioned_files(
                spark, source_dirs, len(partition_columns) + 1, self.path, self._new
            )
        elif (
            on_disk
            and source_dirs
            and layout.subdivides(source.layout)
            and not legacy_rebase
        ):
            split_into_partitions(
                spark,
                source_dirs,
                self._schema,
                self.path,
                self._new,
                partition_columns,
                PARQUET_FORMAT,
            )
        else:
            self._write(
                self._arrange(source.read(partitions), shuffle=False), self._new
            )

    def _matches(
        self,
        rows: DataFrame,
        on: list[str],
        search_partitions: list[Partition],
        version: Column,
    ) -> DataFrame:
        """Join materialized ``rows`` to the table, returning keys, ``file`` and whether the new row ``is_newer``."""
        target_df = self.read(search_partitions).select(
            *on, F.input_file_name().alias("file"), version.alias("stored_version")
        )
        source_df = rows.select(*on, version.alias("version"))
        source_df = (
            broadcast_if_small(source_df)
            if on == [self.layout.unique_key]
            else materialize_lookup(source_df.distinct())
        )
        return target_df.join(source_df, on).selectExpr(
            *on, "file", "version > stored_version AS is_newer"
        )

    def _stage_unmatched(self, matches: DataFrame, on: list[str]) -> list[str]:
        """Stage the unmatched rows of files containing ``matches``, and return those files' table-relative paths."""
        metrics = Observation()
        keys, can_broadcast = save_and_check_size(
            matches.observe(metrics, F.collect_set("file").alias("files")).select(*on)
        )
        depth = len(self.layout.folders) + 2
        affected_files = [
            "/".join(unquote(uri).split("/")[-depth:]) for uri in metrics.get["files"]
        ]
        if affected_files:
            # A broadcast join preserves the clustering of the unmatched rows; a shuffle join does not.
            affected_df = self._scan(
                self.path, [f"{self.path}/{file}" for file in affected_files]
            )
            unmatched_df = affected_df.join(
                F.broadcast(keys) if can_broadcast else keys.distinct(), on, "left_anti"
            )
            self._write(
                self._arrange(unmatched_df, shuffle=not can_broadcast),
                f"{self._staged}/{KEPT_ROWS}",
            )
        return affected_files

    def _commit(
        self,
        retire: list[str],
        parts: Sequence[str] = (NEW_ROWS,),
        label: str | None = None,
        tally: dict | None = None,
    ) -> None:
        """Write the commit manifest and publish. Once the manifest exists, the change survives a crash."""
        steps = {}
        for path in retire:
            steps.setdefault(path.split("/")[0], {"retire": [], "parts": []})[
                "retire"
            ].append(path)
        for part in parts:
            for folder in self._files.names(f"{self._staged}/{part}"):
                steps.setdefault(folder, {"retire": [], "parts": []})["parts"].append(
                    part
                )
        manifest = {
            "id": uuid.uuid4().hex,
            "folders": steps,
            "label": label,
            "tally": tally,
        }
        self._files.create_text(self._pending, json.dumps(manifest))
        self._publish()

    def _recover(self) -> None:
        if self._files.exists(self._pending):
            LOG.warning("Finishing an interrupted change to %s", self.path)
            self._publish()

    def _publish(self) -> None:
        """Apply the committed change one partition at a time. Replacing a partition takes two renames."""
        fs = self._files
        manifest = json.loads(self._files.read_text(self._pending))
        for folder, step in manifest["folders"].items():
            for path in step["retire"]:
                fs.set_aside(
                    f"{self.path}/{path}",
                    f"{self.path}/{RETIRED_DIR}/{manifest['id']}/{path}",
                )
            for part in step["parts"]:
                fs.create_text(f"{self.path}{OUTPUT_SUBDIRS[part]}/_SUCCESS")
                if fs.exists(staged_path := f"{self._staged}/{part}/{folder}"):
                    fs.move(staged_path, f"{self.path}{OUTPUT_SUBDIRS[part]}/{folder}")
            self._mark("_versions", f"{folder}@{manifest['id']}")
        fs.create_text(f"{self.path}/_SUCCESS")
        if manifest["label"]:
            self._mark("_applied", manifest["label"], json.dumps(manifest["tally"]))
        self.register()
        if self.layout.folders:
            # A subpartitioned table reuses the emptied staging directory as is on its next write.
            fs.set_aside(
                self._pending, f"{self.path}/{RETIRED_DIR}/{manifest['id']}/_published"
            )
        else:
            fs.move(self._pending, f"{self._new}/_published")

    def _mark(self, folder: str, name: str, text: str = "") -> None:
        """Create a marker file. For a ``series@value`` name, rename the series' previous marker if there is one."""
        path, (series, _, value) = f"{self.path}/{folder}", name.partition("@")
        previous_markers = (
            [
                marker
                for marker in self._files.names(path)
                if marker.startswith(f"{series}@")
            ]
            if value
            else []
        )
        if previous_markers and name not in previous_markers:
            self._files.move(f"{path}/{previous_markers[0]}", f"{path}/{name}")
        self._files.create_text(f"{path}/{name}", text)

    def _marked_versions(self) -> dict[str, str]:
        return dict(
            name.split("@") for name in self._files.names(f"{self.path}/_versions")
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        partition_columns = [
            name
            for name in (self.layout.partition, *self.layout.folders)
            if name in rows.columns
        ]
        sort_columns = [name for name in self.layout.cluster_by if name in rows.columns]
        if len(partition_columns) > 1 and is_on_disk(self.spark, path):
            write_partitioned_files(
                rows, self.path, path, partition_columns, PARQUET_FORMAT, sort_columns
            )
            return
        writer = rows.sortWithinPartitions(
            *partition_columns, *sort_columns
        ).write.partitionBy(partition_columns)
        with job_settings(self.spark):
            writer.mode("overwrite").options(
                partitionOverwriteMode="static", **FILE_OPTIONS
            ).parquet(path)

    def _read(
        self, root: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        existing = self._partitions_in(root)
        requested = set(existing if partitions is None else partitions)
        return self._scan(
            root,
            [f"{root}/{self._folder(day)}" for day in existing if day in requested],
        )

    def _scan(self, root: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", root)
        with job_settings(self.spark):
            if not self.layout.folders:
                return reader.parquet(*paths).to(self._schema)
            return coalesce_small_file_scan(
                reader.options(**SMALL_FILE_READ_OPTIONS)
                .parquet(*paths)
                .to(self._schema)
            )

    def _partitions_in(self, root: str) -> list[Partition]:
        return [self._partition(folder) for folder in self._files.names(root)]

    def _folder(self, partition: Partition) -> str:
        return f"{self.layout.partition}={partition or HIVE_DEFAULT_PARTITION}"

    def _partition(self, folder: str) -> Partition:
        column, _, value = folder.partition("=")
        if column != self.layout.partition:
            raise ValueError(
                f"{self.path} is not partitioned by {self.layout.partition}: it holds {folder}"
            )
        return None if value == HIVE_DEFAULT_PARTITION else date.fromisoformat(value)
