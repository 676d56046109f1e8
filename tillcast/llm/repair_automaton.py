"""Minimum-cost edits that make conversations well-formed, computed once per shared suffix.

A conversation's *signature* has one symbol per row and encodes everything its repair depends on. Signatures are merged
from the end into an acyclic word graph with one node per distinct suffix. For each grammar state, a node stores the
cost of repairing its suffix and the corresponding edits, both derived from its single successor.

The grammar accepts an optional system turn followed by pairs of user and assistant turns, or an empty conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from enum import IntEnum
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import distribute_package

# A row's symbol is its role's initial, or OTHER_ROLE, in upper case if the row is truncated. A row that must be deleted
# is DOOMED regardless of role. A signature ends in LAST, or in MORE if the conversation has further rows.
OTHER_ROLE = "o"
DOOMED = "x"
LAST = "$"
MORE = "+"

OPTIONS_TYPE = "array<struct<entry: int, audit: string, cost: bigint, exit: int>>"


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for keeping a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class State(IntEnum):
    """States of the conversation grammar."""

    EMPTY = 0
    AFTER_SYSTEM = 1
    AFTER_USER = 2
    AFTER_ASSISTANT = 3

    @property
    def due(self) -> tuple[str, State]:
        """The initial of the next expected role, and the state after its turn."""
        return (
            ("a", State.AFTER_ASSISTANT)
            if self is State.AFTER_USER
            else ("u", State.AFTER_USER)
        )


class RepairOption(NamedTuple):
    """The minimum-cost repair of a segment from state ``entry`` to ``exit``. ``audit`` lists the initials of its edits."""

    entry: int
    audit: str
    cost: int
    exit: int


# Maps a suffix's entry state -> reachable exit state -> (minimum cost, lexicographically smallest audit at that cost).
Node = dict[State, dict[State, tuple[int, str]]]


def _make_sink_node(terminator: str, costs: EditCosts) -> Node:
    """Build the node for the empty suffix. At the end of a conversation, any missing turns are inserted."""
    if terminator == MORE:
        return {state: {state: (0, "")} for state in State}
    missing_turns = {
        State.EMPTY: 0,
        State.AFTER_SYSTEM: 2,
        State.AFTER_USER: 1,
        State.AFTER_ASSISTANT: 0,
    }
    return {
        state: {State.EMPTY: (count * costs.insert, "I" * count)}
        for state, count in missing_turns.items()
    }


def _iter_transitions(
    symbol: str, state: State, costs: EditCosts
) -> Iterator[tuple[str, int, State]]:
    """Yield the edit code, cost and next state for each possible edit of one row."""
    yield "D", costs.delete, state
    if symbol != DOOMED:
        (role, next_state), penalty = state.due, costs.truncated * symbol.isupper()
        yield (
            ("K", penalty, next_state)
            if symbol.lower() == role
            else ("R", costs.rerole + penalty, next_state)
        )
        if symbol.lower() == "s" and state is State.EMPTY:
            yield "K", penalty, State.AFTER_SYSTEM


def _moves(symbol: str, state: State, costs: EditCosts) -> list[tuple[str, int, State]]:
    """List a row's transitions with and without a preceding insertion. Two insertions would restore the expected role."""
    inserted = [
        (f"I{edit}", costs.insert + cost, target)
        for edit, cost, target in _iter_transitions(symbol, state.due[1], costs)
    ]
    return [*_iter_transitions(symbol, state, costs), *inserted]


class SuffixGraph:
    """Caches the latest signature's nodes. If input is sorted by reversed signature, no evicted node is needed again."""

    def __init__(self, costs: EditCosts):
        symbols = f"sua{OTHER_ROLE}SUA{OTHER_ROLE.upper()}{DOOMED}"
        self._moves = {
            symbol: {state: _moves(symbol, state, costs) for state in State}
            for symbol in symbols
        }
        self._costs, self._backwards = costs, ""
        self._nodes: list[Node] = []
        self.node_count = 0

    def options(self, signature: str) -> list[RepairOption]:
        """Return the signature's optimal repairs, sorted by entry state and audit. Only uncached nodes are computed."""
        reversed_signature = signature[::-1]
        del self._nodes[len(commonprefix([self._backwards, reversed_signature])) :]
        for symbol in reversed_signature[len(self._nodes) :]:
            self._nodes.append(
                self._before(self._nodes[-1], symbol)
                if self._nodes
                else _make_sink_node(symbol, self._costs)
            )
            self.node_count += 1
        self._backwards = reversed_signature
        paths = [
            (entry_state, *path)
            for entry_state, exits in self._nodes[-1].items()
            for path in exits.items()
        ]
        return sorted(
            RepairOption(entry_state, audit, cost, exit_state)
            for entry_state, exit_state, (cost, audit) in paths
        )

    def _before(self, successor: Node, symbol: str) -> Node:
        node: Node = {}
        for state, transitions in self._moves[symbol].items():
            best = node[state] = {}
            for edit, cost, next_state in transitions:
                for exit_state, (cost_to_go, audit) in successor[next_state].items():
                    candidate = (cost + cost_to_go, edit + audit)
                    best[exit_state] = min(best.get(exit_state, candidate), candidate)
        return node


def solve_signatures(
    signatures: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Compute the repair options for each distinct signature, returning ``signature, options``.

    Range partitioning by reversed signature gives each task a branch of the graph. Two tasks share only the nodes of
    one signature at their partition boundary, and each task holds the nodes of one signature at a time.
    """
    if min(costs) < 0 or costs.insert < 1 or costs.rerole < 1:
        raise ValueError(
            "No cost may be negative, and inserting or changing a role cannot be free"
        )
    distribute_package(signatures.sparkSession)
    option_type = pa.struct(
        [
            ("entry", pa.int32()),
            ("audit", pa.string()),
            ("cost", pa.int64()),
            ("exit", pa.int32()),
        ]
    )

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixGraph(costs)
        for batch in batches:
            options = [
                graph.options(signature) for signature in batch["signature"].to_pylist()
            ]
            yield batch.append_column(
                "options", pa.array(options, pa.list_(option_type))
            )

    sort_key = F.reverse("signature")
    partitioned = (
        signatures.select("signature")
        .distinct()
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
    )
    return partitioned.mapInArrow(
        solve_partition, f"signature string, options {OPTIONS_TYPE}"
    )


def find_min_cost_path(segments: Sequence[Sequence[tuple[int, int, int]]]) -> list[int]:
    """Return the optimal option index for each segment of a conversation, given options as ``entry, cost, exit``.

    Options are sorted by audit and no audit is a prefix of another, so breaking cost ties by index picks the smallest audit.
    """
    cost_to_go, choices = dict.fromkeys(State, 0), []
    for options in reversed(segments):
        best: dict[int, tuple[int, int]] = {}
        for index, (entry_state, cost, exit_state) in enumerate(options):
            candidate = (cost + cost_to_go[exit_state], index)
            best[entry_state] = min(best.get(entry_state, candidate), candidate)
        cost_to_go = {entry_state: cost for entry_state, (cost, _) in best.items()}
        choices.append([best[state][1] for state in State])
    state, path = State.EMPTY, []
    for options, choice in zip(segments, reversed(choices)):
        path.append(choice[state])
        state = options[path[-1]][2]
    return path
