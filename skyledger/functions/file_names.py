"""What a name such as ``BOS_202301_chunk0.csv`` says about its file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station, year and month at the start of a file name.
FILE_NAME_PATTERN = r"\A([A-Za-z0-9]+)_([0-9]{4})([0-9]{2})"
FILE_NAME_COLUMNS = ("file_station", "file_year", "file_month")

# Spark's null partition value, the characters it escapes in partition paths, and the usual file name length limit.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = r"""[\p{Cntrl}"#%'*/:=?\\{\[\]^]"""
MAX_NAME_BYTES = 255


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def extract_file_prefix(path: Column | str) -> Column:
    """Return the file name up to its first underscore, or the whole name if it has none."""
    return F.substring_index(file_name(path), "_", 1)


def is_valid_file_name(path: Column | str) -> Column:
    """Check whether the file name starts with a station ID, an underscore and six digits."""
    return file_name(path).rlike(FILE_NAME_PATTERN)


def parse_file_name(path: Column | str) -> dict[str, Column]:
    """Extract ``file_station``, ``file_year`` and ``file_month`` from a valid file name as raw strings."""
    name = file_name(path)
    return {
        column: F.regexp_extract(name, FILE_NAME_PATTERN, group)
        for group, column in enumerate(FILE_NAME_COLUMNS, 1)
    }


def unescape_path(text: Column) -> Column:
    """Percent-decode a path or URI, preserving plus signs."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def extract_partition_value(path: Column, level: str) -> Column:
    """Return the unescaped value of the ``level=...`` partition directory in ``path``, or null."""
    # Avoid a regex: this runs for every row of a file, and matching would cost more than reading the row.
    value = F.substring_index(
        F.substring_index(F.concat(F.lit("/"), path), f"/{level}=", -1), "/", 1
    )
    return F.when(~value.isin("", HIVE_DEFAULT_PARTITION), unescape_path(value))


def is_valid_partition_value(value: Column, level: str) -> Column:
    """Check whether ``level=value`` fits in a directory name after Spark escapes it, and round-trips unchanged."""
    escaped_bytes = F.octet_length(value) + 2 * F.regexp_count(
        value, F.lit(PARTITION_ESCAPE_PATTERN)
    )
    return (
        (len(level) + 1 + escaped_bytes <= MAX_NAME_BYTES)
        & ~value.contains("\0")
        & (value != HIVE_DEFAULT_PARTITION)
    )
