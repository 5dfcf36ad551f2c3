"""Single-pass aggregation of multiple columns, with the results unpivoted to long format."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    aggregations: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group and column, with the column name in ``label_col`` and the ``aggregations`` results.

    The data is aggregated in wide format and only the results are unpivoted. Unpivoting first would send
    every value through the aggregation's hash table as a separate row.
    """
    agg_exprs = (
        agg_func(F.col(column)).alias(f"{name}_of_{column}")
        for column in columns
        for name, agg_func in aggregations.items()
    )
    struct_exprs = (
        f"struct('{column}' AS {label_col}, {', '.join(f'{name}_of_{column} AS {name}' for name in aggregations)})"
        for column in columns
    )
    return (
        df.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*keys, f"inline(array({', '.join(struct_exprs)}))")
    )
