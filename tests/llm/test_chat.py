"""Tests that role repairs are valid and match the brute-force minimum edit cost. All turns are synthetic."""

import random
import re
from itertools import product

from pyspark.sql import functions as F

from skyledger.llm import chat, queries
from skyledger.llm.chat import ChatTemplate, format_conversations
from skyledger.llm.role_automaton import END, START, RepairCosts, cheapest_moves
from skyledger.llm.tables import TABLE_SCHEMAS, read_table
from skyledger.runtime import create_literal_df
from tests.llm.samples import sample_dir

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "unknown"}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", "+")


def brute_force_edit_cost(
    observed: str, target: str, costs: RepairCosts, current_role: str = ""
) -> float:
    """Return the minimum cost of editing the ``observed`` roles into ``target``, using exhaustive search."""

    def relabel_cost(role: str) -> float:
        return (
            0
            if role == observed[0]
            else costs.relabel if role in "ua" else float("inf")
        )

    candidates = (
        [costs.insert + brute_force_edit_cost(observed, target[1:], costs, target[0])]
        if target[:1] in ("u", "a")
        else []
    )
    if observed and target:
        candidates.append(
            relabel_cost(target[0])
            + brute_force_edit_cost(observed[1:], target[1:], costs, target[0])
        )
    if observed and current_role:
        candidates.append(
            relabel_cost(current_role)
            + costs.merge
            + brute_force_edit_cost(observed[1:], target, costs, current_role)
        )
    return min(candidates, default=float("inf") if observed or target else 0)


def turns(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, TABLE_SCHEMAS["conversations"])


def test_all_short_sequences_get_valid_minimum_cost_repair():
    targets = [
        sequence
        for length in range(2, 9)
        for roles in product("suat", repeat=length)
        if VALID_ROLE_PATTERN.fullmatch(sequence := "".join(roles))
    ]
    for costs, length in product(
        [RepairCosts(), RepairCosts(merge=9, insert=1, relabel=3)], range(1, 4)
    ):
        for observed in map("".join, product(ROLES, repeat=length)):
            moves = cheapest_moves((*map(ROLES.get, observed), END), START, END, costs)
            repaired = "".join(
                role[0]
                for move in moves
                if not move.merged
                for role in (*move.inserted, move.role)
            )
            assert VALID_ROLE_PATTERN.fullmatch(repaired[:-1])
            assert sum(move.cost for move in moves) == min(
                brute_force_edit_cost(observed, target, costs) for target in targets
            )


def test_handles_all_edit_types_and_edge_case_rows(spark):
    rows = [
        *(
            (1, n, role, text)
            for n, (role, text) in enumerate(
                [("system", "S"), (" Human", "Q"), ("gpt", "Å")]
            )
        ),
        *(
            (2, n, role, text)
            for n, (role, text) in enumerate(
                [("user", "Q"), ("user", "R"), ("assistant", "A")]
            )
        ),
        *(
            (3, n, role, str(n))
            for n, role in enumerate(["user", "user", "user", "assistant"])
        ),
        (4, 7, "assistant", "A" * 200_000),
        *[
            (5, 0, None, "Q"),
            (5, 0, None, "Q"),
            (5, None, "assistant", "late"),
            (5, 1, "assistant", None),
        ],
        *[(None, 0, "user", "b"), (None, 0, "user", "a")],
    ]
    df = turns(spark, rows).withColumns(
        {"part": F.lit(9), "number": F.lit(9), "conversation": F.lit(9)}
    )
    actual = {
        row.conv_id: row
        for row in format_conversations(df, template=BRACKET_TEMPLATE).collect()
    }
    assert {
        conv_id: (row.text, row.n_merged, row.n_relabelled, row.n_inserted, row.cost)
        for conv_id, row in actual.items()
    } == {
        1: ("[system:S][user:Q][assistant:Å]", 0, 0, 0, 0),
        2: ("[user:Q+R][assistant:A]", 1, 0, 0, 3),
        3: ("[user:0][assistant:1][user:2][assistant:3]", 0, 1, 0, 5),
        4: (f"[user:][assistant:{'A' * 200_000}]", 0, 0, 1, 4),
        5: ("[user:Q][assistant:late]", 1, 1, 0, 8),
        None: ("[user:a][assistant:b]", 0, 1, 0, 5),
    }
    assert [actual[3].text[start:end] for start, end in actual[3].assistant_spans] == [
        "1",
        "3",
    ]
    assert format_conversations(turns(spark, [])).collect() == []


def test_splitting_conversation_preserves_minimum_repair_cost(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(chat, "FAN_IN", 5)
    rng = random.Random(1)
    roles = {
        conv_id: rng.choices(list(ROLES.values()), k=n_turns)
        for conv_id, n_turns in enumerate([300, 3, 4, 5, 19, 20])
    }
    rows = [
        (conv_id, n, role, f"<{n}>")
        for conv_id, observed in roles.items()
        for n, role in enumerate(observed)
    ]
    parts = sorted(
        format_conversations(
            turns(spark, rows), template=BRACKET_TEMPLATE, part_turns=4
        ).collect()
    )
    assert max(part.n_turns for part in parts) == 4
    for conv_id, observed in roles.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.cost for part in conv_parts) == sum(
            move.cost
            for move in cheapest_moves((*observed, END), START, END, RepairCosts())
        )
        assert VALID_ROLE_PATTERN.fullmatch(re.sub(r"\[(.)\w+:[<\d>+]*]", r"\1", text))
        assert re.findall(r"\d+", text) == [str(n) for n in range(len(observed))]


def test_query_renders_every_turn(spark):
    rendered = {
        row.conv_id: row
        for row in queries.formatted_conversations(
            spark, sample_dir("sf0.01")
        ).collect()
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        for row in rendered.values()
    )
    for turn in read_table(spark, sample_dir("sf0.01"), "conversations").collect():
        assert turn.text in rendered[turn.conv_id].text
