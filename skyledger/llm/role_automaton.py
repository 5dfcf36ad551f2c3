"""A state machine for valid chat role sequences, with minimum-cost repair of invalid ones.

The state is the role of the previous turn. Each turn has a transition cost matrix, and a sequence of turns has the
min-plus product of their matrices. Chunks of a conversation can therefore be reduced separately and combined later.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import numpy as np

START, END, UNKNOWN = "start", "end", "unknown"
# Valid next roles for each state. Ties between equal-cost repairs go to the states listed first.
ALLOWED_TRANSITIONS = {
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "system": ("user",),
    "tool": ("assistant",),
    START: ("user", "system"),
    END: (),
}
STATES = tuple(ALLOWED_TRANSITIONS)
# The only roles a repair may assign when relabelling or inserting a turn.
SPEAKER_ROLES = ("user", "assistant")


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous one, inserting an empty turn, and relabelling. Must be positive."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5


class Transition(NamedTuple):
    """The repair for one turn: its resulting ``role``, the turns ``inserted`` before it, and any other edits."""

    cost: int
    role: str
    inserted: tuple[str, ...]
    merged: bool
    relabelled: bool


@lru_cache(maxsize=256)
def cheapest_moves(
    roles: tuple[str, ...], enter: str, leave: str, costs: RepairCosts
) -> list[Transition]:
    """Return one transition per observed role along the minimum-cost path from state ``enter`` to ``leave``."""
    states = cheapest_states([turn_costs(role, costs) for role in roles], enter, leave)
    return [
        _cheapest_transition(role, before, after, costs)
        for role, before, after in zip(roles, states, states[1:])
    ]


def cheapest_states(
    matrices: Sequence[np.ndarray], enter: str, leave: str
) -> list[str]:
    """Return the states on the minimum-cost path through ``matrices``, including both endpoints."""
    suffix_costs = [np.where(np.array(STATES) == leave, 0, np.inf)]
    for matrix in matrices[:0:-1]:
        suffix_costs.append((matrix + suffix_costs[-1]).min(axis=1))
    path = [STATES.index(enter)]
    for matrix, suffix_cost in zip(matrices, reversed(suffix_costs)):
        path.append((matrix[path[-1]] + suffix_cost).argmin())
    return [STATES[state] for state in path]


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between each pair of states after applying ``matrices`` in order."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)


@cache
def turn_costs(observed: str, costs: RepairCosts) -> np.ndarray:
    """Build the matrix of minimum transition costs for one turn. Impossible transitions have infinite cost."""
    transitions = [
        [_cheapest_transition(observed, before, after, costs) for after in STATES]
        for before in STATES
    ]
    return np.array(
        [
            [transition.cost if transition else np.inf for transition in row]
            for row in transitions
        ]
    )


@cache
def _cheapest_transition(
    observed: str, before: str, after: str, costs: RepairCosts
) -> Transition | None:
    relabelled = after != observed
    if relabelled and (observed == END or after not in SPEAKER_ROLES):
        return None
    base_cost = costs.relabel * relabelled
    candidates = (
        [Transition(base_cost + costs.merge, after, (), True, relabelled)]
        if before == after != END
        else []
    )
    for inserted in (
        (),
        SPEAKER_ROLES[:1],
        SPEAKER_ROLES[1:],
        SPEAKER_ROLES,
        SPEAKER_ROLES[::-1],
    ):
        if all(
            role in ALLOWED_TRANSITIONS[prev]
            for prev, role in zip((before, *inserted), (*inserted, after))
        ):
            candidates.append(
                Transition(
                    base_cost + costs.insert * len(inserted),
                    after,
                    inserted,
                    False,
                    relabelled,
                )
            )
    return min(candidates, default=None)
