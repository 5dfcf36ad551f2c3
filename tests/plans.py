"""Test helpers for inspecting query plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
