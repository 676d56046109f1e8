"""Test conversation repair against a brute-force search over edits. All chat turns defined here are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm import texts
from tillcast.llm import conversations, jobs
from tillcast.llm.repair_automaton import EditCosts, SuffixGraph
from tillcast.session import create_small_dataframe

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def reference_first_faults(rows):
    for i, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in rows[:i]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def brute_force_repair(rows, costs=EditCosts()):
    """Return ``(cost, audit, turns)`` for the first valid repair, searching in order of cost, then audit string."""
    faults = list(reference_first_faults(rows))
    visited = set()
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, pos, turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (pos, role_codes[-1:]) in visited
        ):
            continue
        visited.add((pos, role_codes[-1:]))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, turns
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ROLES.values()]
        if pos < len(rows):
            edits.append((costs.delete, "D", 1, []))
        if pos < len(rows) and faults[pos] in (None, "truncated"):
            penalty = costs.truncated if faults[pos] else 0
            edits.append((penalty, "K", 1, [rows[pos]]))
            edits += [
                (costs.rerole + penalty, "R", 1, [(role, rows[pos][1])])
                for role in ROLES.values()
            ]
        for edit_cost, edit_code, consumed, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    pos + consumed,
                    (*turns, *new_turns),
                ),
            )


def reference_repairs(rows):
    """Return the expected report metrics and repaired turns, keyed by conversation id."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn, role or "", text or ""))
    repairs = {}
    for conv_id, group in grouped.items():
        messages, turn_ids = [row[2:] for row in sorted(group)], {
            turn for has_turn, turn, *_ in group if has_turn
        }
        faults, (cost, audit, turns) = list(
            reference_first_faults(messages)
        ), brute_force_repair(messages)
        gaps = max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0
        invalid_transitions = sum(
            (a[:1], b[:1]) not in map(tuple, ("su", "ua", "au"))
            for (a, _), (b, _) in pairwise(messages)
        )
        repairs[conv_id] = (
            gaps,
            *map(faults.count, conversations.FAULTS),
            invalid_transitions,
            cost,
            audit,
        ), turns
    return repairs


def transcript_digest(turns):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


def make_edge_case_turns():
    """Generate conversations of varying length with nulls in every column, tied turns, duplicates and a long text."""
    rng, rows = random.Random(4), []
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    endings = [".", ".", "!", "?\n ", "", ". ", "…"]
    for conv_id, length in [
        (None, 9),
        (-1, 150),
        *[(i, i % 12 + 1) for i in range(240)],
    ]:
        for turn in range(length):
            edge_case_text = rng.choice(
                [None, "", " \t\x0b", "Again.", "Again", "line\nbreak 😀."]
            )
            text = (
                edge_case_text
                if rng.random() < 0.25
                else texts.prose(len(rows), 3) + rng.choice(endings)
            )
            rows.append(
                (
                    conv_id,
                    rng.choice([turn, turn, turn, turn + 2, None]),
                    rng.choice(roles),
                    text,
                )
            )
    single_turn_rows = [
        (300, None, "system", "Be brief."),
        (301, 0, "user", texts.prose("long", 40_000) + "?"),
    ]
    return [
        *rows,
        *rows[::17],
        *single_turn_rows,
        *[(302, 1, "user", "Hello?")] * 40,
        *[(303, 2, "user", None)] * 12,
    ]


@pytest.mark.parametrize(("part_rows", "broadcast_symbols"), [(256, 250_000), (4, 0)])
def test_repairs_match_brute_force_regardless_of_part_size(
    spread_out, monkeypatch, part_rows, broadcast_symbols
):
    monkeypatch.setattr(conversations, "BROADCAST_SYMBOLS", broadcast_symbols)
    rows = make_edge_case_turns()
    colliding_cols = dict.fromkeys(
        ["key", "rows", "cost", "rank", "count", "signature"], F.lit("mine")
    )
    turns_df = (
        create_small_dataframe(spread_out, rows, SCHEMA)
        .repartition(3)
        .withColumns(colliding_cols)
    )
    repair = conversations.repair(turns_df, part_rows=part_rows)
    expected = reference_repairs(rows).items()
    assert texts.rows_equal(
        repair.report().collect(),
        [(conv_id, *metrics) for conv_id, (metrics, _) in expected],
    )
    expected_digests = [
        (conv_id, transcript_digest(turns)) for conv_id, (_, turns) in expected
    ]
    assert texts.rows_equal(repair.digests().collect(), expected_digests)
    expected_turns = [
        (conv_id, turn, *message, edit)
        for conv_id, (metrics, turns) in expected
        for turn, (message, edit) in enumerate(
            zip(turns, metrics[-1].replace("D", ""), strict=True)
        )
    ]
    assert texts.rows_equal(repair.turns().collect(), expected_turns)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1, truncated=1)]
)
def test_suffix_graph_solves_short_signatures_with_one_node_per_suffix(costs):
    signatures = [
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoSUx", repeat=length)
    ]
    graph = SuffixGraph(costs)
    for signature in sorted(signatures, key=lambda sig: sig[::-1]):
        rows = [
            (sym.lower(), "" if sym == "x" else f"{i}{'.' * sym.islower()}")
            for i, sym in enumerate(signature)
        ]
        best = graph.options(f"{signature}$")[0]
        assert (best.cost, best.audit) == brute_force_repair(rows, costs)[:2]
    assert graph.node_count == len(signatures)


def test_empty_input_returns_no_rows(spark):
    repair = conversations.repair(create_small_dataframe(spark, [], SCHEMA))
    assert (
        repair.report().collect()
        == repair.digests().collect()
        == repair.turns().collect()
        == []
    )


def test_job_writes_well_formed_conversations_and_preserves_valid_ones(
    spark, sample_dir, tmp_path
):
    report = jobs.conversation_repairs(
        spark, sample_dir, output_dir=str(tmp_path)
    ).collect()
    roles = defaultdict(str)
    for row in spark.read.parquet(str(tmp_path)).orderBy("conv_id", "turn").collect():
        roles[row.conv_id] += row.role[0]
    assert roles and all(
        re.fullmatch("s?(ua)+", role_codes) for role_codes in roles.values()
    )
    valid_rows = [row for row in report if row.cost == 0]
    assert valid_rows and all(
        row.audit == "K" * len(roles[row.conv_id]) for row in valid_rows
    )
