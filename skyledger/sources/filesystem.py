"""Directory listings and small marker files on any file system accessible to Spark."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import write_and_reload

# Hidden directory under a table or directory tree that archives overwritten data. It is never read.
RETIRED_DIR = "_retired"

# Larger listings are fetched from the JVM as one string to avoid several Py4J calls per entry.
SMALL_LISTING_THRESHOLD = 8


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``. It exposes no delete operation."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. A missing directory is treated as empty."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        if len(entries) <= SMALL_LISTING_THRESHOLD:
            names = (entry.getPath().getName() for entry in entries)
        else:
            paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
            listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                paths
            ).mkString("\0")
            names = (path.rsplit("/", 1)[1] for path in listing.split("\0"))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_folders(self, path: str) -> bool:
        """Return whether ``path`` contains any non-hidden subdirectories."""
        return any(
            self._fs.isDirectory(self._path(f"{path}/{name}"))
            for name in self.names(path)
        )

    def fingerprint(self, folder: str) -> str:
        """Hash the paths in a directory. Spark never reuses a file name, so every write changes the hash."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        # Fetch the listing as one string to avoid several Py4J calls per file.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return hashlib.sha256(
            repr(sorted(listing.strip("{}").split(","))).encode()
        ).hexdigest()[:32]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``."""
        return [
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. If ``target`` is an existing directory, merge the contents into it."""
        if self._fs.isDirectory(self._path(target)):
            for name in self.names(source):
                self.move(f"{source}/{name}", f"{target}/{name}")
        elif not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def set_aside(self, source: str, target: str) -> None:
        """Move ``source`` to ``target`` if it exists. An existing ``target`` means an earlier attempt moved it."""
        if self.exists(source) and not self.exists(target):
            self._fs.mkdirs(self._path(target).getParent())
            self.move(source, target)

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Create a UTF-8 text file using :meth:`create`."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file unless it already exists."""
        if self.exists(path):
            return
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/.{name}.draft"
        stream = self._fs.create(self._path(temp_path), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)


def write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet unless an earlier run completed the write, then read it back."""
    spark = df.sparkSession
    fs = FileSystem(spark, path)
    success_marker = f"{path}/_SUCCESS"
    if not fs.exists(success_marker):
        write_and_reload(df, path)
        fs.create_text(success_marker)
    return spark.read.schema(df.schema).parquet(path)
