"""Declarative data quality constraints, evaluated in at most two passes over each model."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import create_literal_df

LOG = logging.getLogger(__name__)

WARN, ERROR = "warn", "error"


class ConstraintError(Exception):
    """Raised when a constraint with severity ``error`` fails."""


@dataclass(frozen=True)
class Constraint:
    """A validation rule for one column of a model. Create instances with the factory functions below."""

    model: str
    column: str
    rule: str
    severity: str = WARN
    offends: Callable[[Column], Column] | None = None
    parent: tuple[str, str] | None = None


def not_null(model: str, column: str, severity: str = WARN) -> Constraint:
    """Build a constraint that counts rows where the column is null. This is the only rule that fails on nulls."""
    return Constraint(
        model, column, "not_null", severity, offends=lambda value: value.isNull()
    )


def holds(
    model: str,
    column: str,
    rule: str,
    condition: Callable[[Column], Column],
    severity: str = WARN,
) -> Constraint:
    """Build a constraint named ``rule`` that counts rows where ``condition`` is false."""
    return Constraint(
        model, column, rule, severity, offends=lambda value: ~condition(value)
    )


def accepted_values(
    model: str, column: str, values: Sequence, severity: str = WARN
) -> Constraint:
    """Build a constraint that counts distinct values not in ``values``."""
    return Constraint(
        model,
        column,
        "accepted_values",
        severity,
        offends=lambda value: ~value.isin(*values),
    )


def unique(model: str, column: str, severity: str = WARN) -> Constraint:
    """Build a constraint that counts distinct values occurring more than once."""
    return Constraint(model, column, "unique", severity)


def relationship(
    model: str, column: str, parent: tuple[str, str], severity: str = WARN
) -> Constraint:
    """Build a foreign key constraint that counts rows with no match in ``parent``, a (model, column) of the same type."""
    return Constraint(model, column, "relationships", severity, parent=parent)


def evaluate(
    constraints: Sequence[Constraint], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per constraint with its ``failures`` count and ``status`` (``pass``, or its severity on failure).

    A single aggregation per model counts the violating rows and the values needed for foreign key and
    accepted-value checks. Parent models add their keys for the constraints that reference them. Aggregating
    these together avoids a join, and hot keys are partially aggregated before the shuffle. Only uniqueness
    checks need a second pass, which reads just the key column.
    """
    model_names = {constraint.model for constraint in constraints} | {
        constraint.parent[0] for constraint in constraints if constraint.parent
    }
    uniqueness_dfs = (
        models[constraint.model]
        .select(_build_entry(index, F.col(constraint.column), F.lit(1)).alias("entry"))
        .select("entry.*")
        for index, constraint in enumerate(constraints)
        if constraint.rule == "unique"
    )
    entries_df = reduce(
        DataFrame.union,
        [
            *(
                _constraint_entries(name, models[name], constraints)
                for name in sorted(model_names)
            ),
            *uniqueness_dfs,
        ],
    )
    value_counts_df = (
        entries_df.filter(F.col("value").isNotNull())
        .groupBy("number", "value")
        .agg(F.sum("rows").alias("rows"), F.max("is_parent").alias("known"))
    )
    totals_df = value_counts_df.groupBy("number").agg(
        F.count_if(F.col("rows") > 1).alias("repeated_values"),
        F.count("*").alias("values"),
        F.sum(F.when(~F.col("known"), F.col("rows"))).alias("rows"),
    )
    constraints_df = create_literal_df(
        entries_df.sparkSession,
        [
            (
                index,
                constraint.model,
                constraint.column,
                constraint.rule,
                constraint.severity,
            )
            for index, constraint in enumerate(constraints)
        ],
        "number int, model string, column_name string, rule string, severity string",
    )
    count_for_rule = (
        F.when(F.col("rule") == "unique", F.col("repeated_values"))
        .when(F.col("rule") == "accepted_values", F.col("values"))
        .otherwise(F.col("rows"))
    )
    failures = F.coalesce(count_for_rule, F.lit(0))
    return constraints_df.join(totals_df, "number", "left").select(
        "model",
        "column_name",
        "rule",
        "severity",
        failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise(F.col("severity")).alias("status"),
    )


def enforce(report_df: DataFrame) -> None:
    """Raise :class:`ConstraintError` if the report from :func:`evaluate` contains errors. Warnings are only logged."""
    messages = {WARN: [], ERROR: []}
    for row in sorted(report_df.filter(F.col("failures") > 0).collect()):
        messages[row.severity].append(
            f"{row.rule} on {row.model}.{row.column_name} ({row.failures} failures)"
        )
    if messages[WARN]:
        LOG.warning("Constraints with warnings: %s", "; ".join(messages[WARN]))
    if messages[ERROR]:
        raise ConstraintError("; ".join(messages[ERROR]))


def _constraint_entries(
    model_name: str, model: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Aggregate one model into the entries needed by all constraints except uniqueness checks."""
    group_cols = set()
    count_exprs = [F.count("*").alias("all_rows")]
    entries = [_build_entry(-1, F.lit(None), F.lit(0))]
    for index, constraint in enumerate(constraints):
        value = F.col(constraint.column)
        if constraint.parent and constraint.parent[0] == model_name:
            group_cols.add(constraint.parent[1])
            entries.append(
                _build_entry(
                    index, F.col(constraint.parent[1]), F.lit(0), is_parent=True
                )
            )
        if constraint.model == model_name and (
            constraint.parent or constraint.rule == "accepted_values"
        ):
            group_cols.add(constraint.column)
            entries.append(
                _build_entry(
                    index,
                    (
                        value
                        if constraint.parent
                        else F.when(constraint.offends(value), value)
                    ),
                    F.col("all_rows"),
                )
            )
        elif constraint.model == model_name and constraint.offends:
            count_exprs.append(
                F.count_if(constraint.offends(value)).alias(f"offending_{index}")
            )
            entries.append(_build_entry(index, F.lit(""), F.col(f"offending_{index}")))
    return (
        model.groupBy(*sorted(group_cols))
        .agg(*count_exprs)
        .select(F.inline(F.array(*entries)))
    )


def _build_entry(
    constraint_index: int, value: Column, row_count: Column, is_parent: bool = False
) -> Column:
    fields = {
        "number": F.lit(constraint_index),
        "value": value.cast("string"),
        "rows": row_count.cast("long"),
        "is_parent": F.lit(is_parent),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))
