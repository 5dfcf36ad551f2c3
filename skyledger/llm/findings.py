"""Join per-text results back to all source rows with that text."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import materialize_lookup


def hash_text(text_col: str) -> Column:
    """Return a 128-bit content hash, treating null as empty. Unlike an ID, it is non-null and unique per text."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256), 1, 32)
    )


def attach(
    df: DataFrame,
    join_key: Column,
    findings_df: DataFrame,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Left join ``findings_df`` on ``join_key`` to add the columns in ``defaults``, filling nulls with their defaults.

    Temporary columns get unique names to avoid collisions with ``df``, which is not shuffled as long as the
    findings are small enough to broadcast.
    """
    key_col, finding_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "finding"))
    lookup_df = materialize_lookup(findings_df).select(
        F.col("key").alias(key_col), F.struct(*defaults).alias(finding_col)
    )
    joined_df = df.withColumn(key_col, join_key).join(lookup_df, key_col, "left")
    output_cols = {
        name: F.coalesce(F.col(finding_col)[name], default)
        for name, default in defaults.items()
    }
    return joined_df.withColumns(output_cols).drop(key_col, finding_col)
