"""Render conversations as training text after a minimum-cost repair of their role sequences.

Turns are grouped into chunks of bounded size, and nearly every conversation fits in one chunk. For longer ones, each
chunk is reduced to a cost matrix, and a tree reduction over the matrices finds each chunk's optimal entry and exit
states. The repair is therefore globally optimal, even though no single task holds the whole conversation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.llm import role_automaton as automaton
from skyledger.llm.role_automaton import (
    END,
    START,
    STATES,
    UNKNOWN,
    RepairCosts,
    Transition,
)
from skyledger.llm.workers import prepare_workers
from skyledger.operators.skew import broadcast_if_small, number_rows
from skyledger.runtime import materialize, materialize_and_count

TURNS_PER_CHUNK = 1024
FAN_IN = 1024

# Aliases that chat datasets use for each canonical role.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human"),
    "assistant": ("assistant", "bot", "gpt", "model"),
    "tool": ("tool", "function"),
}
RENDERED_SCHEMA = """
    text string, roles array<string>, assistant_spans array<struct<start: long, end: long>>,
    n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message prefix, message suffix and separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_conversations(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Repair and render a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    A valid conversation has an optional system message, alternates between user and assistant, and ends with the
    assistant; a tool may respond to the assistant. The output has one row per ``conv_id`` and zero-based ``part``.
    Only conversations with at least ``part_turns`` turns have multiple parts, whose texts concatenate in order. Each
    row has the ``text``, the ``roles`` of the messages that start in it, the ``assistant_spans`` (in code points)
    covering assistant content, and the edit counts and ``cost``.

    Rows are deduplicated on all four columns. Turns are ordered by number with nulls last, then by role and text.
    Null text is treated as empty, null or unknown roles are always relabelled, and rows with a null ``conv_id`` form
    one conversation. Text is never dropped or modified, even if it contains the template's markers.
    """
    prepare_workers(turns_df.sparkSession)
    turns_df = turns_df.select(
        F.struct("conv_id").alias("conversation"), _turn_struct().alias("turn")
    )
    counts_df = turns_df.groupBy("conversation").count()
    long_keys_df, long_count = materialize_and_count(
        counts_df.where(F.col("count") >= part_turns).select("conversation")
    )
    long_keys_df = broadcast_if_small(long_keys_df)
    short_groups = turns_df.join(long_keys_df, "conversation", "left_anti").groupBy(
        "conversation", F.lit(0).cast("long").alias("part")
    )
    chunks_df = _with_default_boundary_states(
        _sort_turns(
            short_groups.agg(
                F.array_append(F.collect_set("turn"), _sentinel_turn()).alias("turns")
            )
        )
    )
    if long_count:
        long_chunks_df = materialize(
            _split_into_chunks(
                turns_df.join(long_keys_df, "conversation", "left_semi"),
                long_keys_df,
                part_turns,
            )
        )
        states_df = _resolve_boundary_states(
            long_chunks_df.select(
                "conversation",
                "part",
                _compute_chunk_costs("roles", costs).alias("costs"),
            )
        )
        chunks_df = chunks_df.unionByName(
            long_chunks_df.join(states_df, ["conversation", "part"])
        )

    rendered_type = to_arrow_type(StructType.fromDDL(RENDERED_SCHEMA))

    @F.arrow_udf(RENDERED_SCHEMA)
    def render_udf(batch: pa.Array) -> pa.Array:
        rendered = []
        for chunk in batch.to_pylist():
            transitions = automaton.cheapest_moves(
                tuple(chunk["roles"]), chunk["enter"], chunk["leave"], costs
            )
            rendered.append(
                _render(
                    transitions,
                    [text or "" for text in chunk["texts"]],
                    chunk["enter"],
                    template,
                )
            )
        return pa.array(rendered, rendered_type)

    result = render_udf(F.struct("roles", "texts", "enter", "leave")).alias("rendered")
    return chunks_df.select("conversation.conv_id", "part", result).select(
        "conv_id", "part", "rendered.*"
    )


def _turn_struct() -> Column:
    """Build a turn struct that sorts in conversation order and includes the canonical role for the automaton."""
    normalized_role = F.lit(UNKNOWN)
    for canonical, aliases in ROLE_ALIASES.items():
        normalized_role = F.when(
            F.lower(F.trim("role")).isin(*aliases), canonical
        ).otherwise(normalized_role)
    nulls_last_key = F.isnull("turn").cast("int")
    turn_number = F.col("turn").cast("long")
    return F.struct(
        nulls_last_key.alias("lateness"),
        turn_number.alias("number"),
        "role",
        "text",
        normalized_role.alias("observed"),
    )


def _sentinel_turn() -> Column:
    """Build the sentinel turn that marks the end of a conversation."""
    return F.expr(
        f"struct(2 AS lateness, 0L AS number, '' AS role, '' AS text, '{END}' AS observed)"
    )


def _sort_turns(parts: DataFrame) -> DataFrame:
    sorted_df = parts.withColumn("turns", F.sort_array("turns"))
    return sorted_df.selectExpr(
        "conversation", "part", "turns.observed AS roles", "turns.text AS texts"
    )


def _split_into_chunks(
    turns_df: DataFrame, conversations: DataFrame, part_turns: int
) -> DataFrame:
    with_sentinel_df = turns_df.distinct().union(
        conversations.withColumn("turn", _sentinel_turn())
    )
    numbered_df = number_rows(
        materialize(with_sentinel_df), ["conversation"], ["turn"], "place"
    )
    chunk_groups = numbered_df.groupBy(
        "conversation", F.expr(f"(place - 1) div {part_turns}").alias("part")
    )
    return _sort_turns(chunk_groups.agg(F.collect_list("turn").alias("turns")))


def _with_default_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"enter": F.lit(START), "leave": F.lit(END)})


def _compute_chunk_costs(roles_col: str, costs: RepairCosts) -> Column:
    @F.arrow_udf("array<double>")
    def chunk_costs_udf(batch: pa.Array) -> pa.Array:
        matrices_by_chunk = (
            [automaton.turn_costs(role, costs) for role in chunk]
            for chunk in batch.to_pylist()
        )
        return pa.array(
            [
                automaton.min_plus_product(turn_matrices).ravel()
                for turn_matrices in matrices_by_chunk
            ]
        )

    return chunk_costs_udf(roles_col)


def _resolve_boundary_states(spans_df: DataFrame) -> DataFrame:
    """Compute each span's optimal ``enter`` and ``leave`` states from the ``costs`` matrices of all spans."""

    def to_matrices(children: pa.ListScalar) -> np.ndarray:
        return (
            children.values.flatten().to_numpy().reshape(-1, len(STATES), len(STATES))
        )

    @F.arrow_udf("array<double>")
    def combine_costs_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                automaton.min_plus_product(to_matrices(children)).ravel()
                for children in batch
            ]
        )

    @F.arrow_udf("array<string>")
    def child_states_udf(
        batch: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    automaton.cheapest_states,
                    map(to_matrices, batch),
                    entry_states.tolist(),
                    exit_states.tolist(),
                )
            )
        )

    keyed_df = spans_df.selectExpr(
        "conversation", f"part div {FAN_IN} AS part", "struct(part, costs) AS child"
    )
    parents_df = keyed_df.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list("child")).costs.alias("children")
    )
    parents_df, extra_parent_count = materialize_and_count(parents_df, "part > 0")
    if extra_parent_count:
        parent_states_df = _resolve_boundary_states(
            parents_df.select(
                "conversation", "part", combine_costs_udf("children").alias("costs")
            )
        )
        parents_df = parents_df.join(parent_states_df, ["conversation", "part"])
    else:
        parents_df = _with_default_boundary_states(parents_df)
    resolved_df = parents_df.withColumn(
        "states", child_states_udf("children", "enter", "leave")
    )
    children_df = resolved_df.withColumn(
        "child", F.explode(F.expr("sequence(0, size(children) - 1)"))
    )
    return children_df.selectExpr(
        "conversation",
        f"part * {FAN_IN} + child AS part",
        "states[child] AS enter",
        "states[child + 1] AS leave",
    )


def _render(
    transitions: list[Transition], texts: list[str], state: str, template: ChatTemplate
) -> tuple:
    fragments = []
    roles = []
    spans = []
    length = 0
    has_content = True
    for transition, text in zip(transitions, texts):
        prefix = template.joiner if transition.merged and has_content and text else ""
        has_content = bool(text) or (transition.merged and has_content)
        for role in (
            () if transition.merged else (*transition.inserted, transition.role)
        ):
            prefix += "" if state == START else template.closing
            if role != END:
                prefix += template.opening.format(role=role)
                roles.append(role)
            state = role
        fragments += [prefix, text]
        length += len(prefix) + len(text)
        if state == "assistant" and text:
            spans.append((length - len(text), length))
    turn_stats = [
        (t.role != END, t.merged, t.relabelled, len(t.inserted), t.cost)
        for t in transitions
    ]
    return "".join(fragments), roles, spans, *map(sum, zip(*turn_stats))
