"""Repair the structure of chat transcripts so that they conform to a chat template.

Each row is assigned the first fault that applies: *blank* if it contains nothing but ASCII whitespace, *duplicate* if
an earlier row in the conversation has the same role and text, or *truncated* if its last non-whitespace character does
not end a sentence. The repair keeps, relabels, deletes and inserts turns at minimum cost. Blank and duplicate rows are
always deleted.

Conversations are split from the end into parts of bounded length, and nearly all fit in a single part. Longer ones are
distributed across tasks, and only a small summary of each part is shuffled to one task to find the minimum-cost path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast import workspace
from tillcast.llm import repair_automaton as automaton
from tillcast.llm.corpus import text_or_empty
from tillcast.llm.repair_automaton import EditCosts, State
from tillcast.llm.spans import bind_once
from tillcast.operators.lookups import broadcast_if_small
from tillcast.operators.ranking import ordinal_rank
from tillcast.sources.outputs import write_table

FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = ("su", "ua", "au")

PART_ROWS = 256

# Broadcast threshold for solved signatures, in total symbols. The options take less than 100 bytes per symbol.
BROADCAST_SYMBOLS = 250_000

_PART = ["key", "parts_after"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _split_long_conversations(rows: DataFrame, part_rows: int) -> DataFrame:
    """Add ``parts_after`` and ``said_before``, which flags rows whose role and text also occur in an earlier part."""
    # Identical rows are interchangeable, so an arbitrary tiebreaker can spread many of them across range partitions.
    with_row_ids = workspace.materialize(
        rows.withColumn("copy", F.monotonically_increasing_id())
    )
    ranked = ordinal_rank(
        with_row_ids, ["turn", "role", "text", "copy"], ["key"]
    ).withColumns(
        {
            "parts_after": F.floor((F.col("group_size") - F.col("rank")) / part_rows),
            "digest": F.sha2("text", 256),
        }
    )
    dedup_keys = ["key", "role", "digest"]
    first_occurrences = broadcast_if_small(
        ranked.groupBy(*dedup_keys).agg(F.max("parts_after").alias("earliest"))
    )
    in_earlier_part = (F.col("earliest") > F.col("parts_after")).alias("said_before")
    return ranked.join(first_occurrences, dedup_keys).select(
        *rows.columns, "parts_after", in_earlier_part
    )


def _parts(turns: DataFrame, part_rows: int) -> DataFrame:
    """Group turns into ``key, parts_after, is_whole, rows``. ``key`` wraps the id in a struct to make joins null-safe."""
    rows = turns.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    oversized_keys = broadcast_if_small(
        rows.groupBy("key").count().filter(F.col("count") > part_rows).select("key")
    )
    single_part_cols = {
        "parts_after": F.lit(0).cast("bigint"),
        "said_before": F.lit(False),
        "is_whole": F.lit(True),
    }
    with_parts = rows.withColumns(single_part_cols)
    if not oversized_keys.isEmpty():
        split_rows = _split_long_conversations(
            rows.join(oversized_keys, "key", "left_semi"), part_rows
        ).withColumn("is_whole", F.lit(False))
        with_parts = with_parts.join(oversized_keys, "key", "left_anti").unionByName(
            split_rows
        )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "said_before"))
    )
    return with_parts.groupBy("key", "parts_after", "is_whole").agg(
        sorted_rows.alias("rows")
    )


def _detect_faults(rows: Column) -> Column:
    """Return the first fault that applies to each row, or null if there is none."""

    def classify_rows(dedup_keys: Column) -> Column:
        def classify_row(row: Column, index: Column) -> Column:
            text = F.rtrim(row["text"], F.lit(_WHITE_SPACE))
            return (
                F.when(text == "", "blank")
                .when(
                    row["said_before"]
                    | (F.array_position(dedup_keys, dedup_keys[index]) <= index),
                    "duplicate",
                )
                .when(
                    ~(text.endswith(".") | text.endswith("!") | text.endswith("?")),
                    "truncated",
                )
            )

        return F.transform(rows, classify_row)

    return bind_once(
        F.transform(rows, lambda row: F.array(row["role"], row["text"])), classify_rows
    )


def _signature(initials: Column, faults: Column, is_last: Column) -> Column:
    def to_symbol(initial: Column, fault: Column) -> Column:
        return (
            F.when(fault.isNull(), initial)
            .when(fault == "truncated", F.upper(initial))
            .otherwise(automaton.DOOMED)
        )

    terminator = F.when(is_last, automaton.LAST).otherwise(automaton.MORE)
    return F.concat(
        F.array_join(F.zip_with(initials, faults, to_symbol), ""), terminator
    )


def _role_initial(role: Column) -> Column:
    return F.when(role.substr(1, 1).isin(*"sua"), role.substr(1, 1)).otherwise(
        automaton.OTHER_ROLE
    )


def _choose_repair_path(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by([("parts_after", "descending")])
    options = [
        list(zip(*lists))
        for lists in zip(
            *[parts[name].to_pylist() for name in ("entry", "cost", "exit")]
        )
    ]
    choices = pa.array(automaton.find_min_cost_path(options), pa.int32())
    return parts.select(_PART).append_column("choice", choices)


def _with_best_option(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's ``entry`` state, ``audit`` and ``cost`` under the minimum-cost repair."""
    solutions = workspace.materialize(automaton.solve_signatures(parts, costs))
    signature = F.col("signature")
    num_symbols, has_splits = solutions.agg(
        F.sum(F.length(signature)), F.bool_or(signature.endswith(automaton.MORE))
    ).first()
    with_options = parts.join(
        (
            F.broadcast(solutions)
            if (num_symbols or 0) <= BROADCAST_SYMBOLS
            else solutions
        ),
        "signature",
    )
    choice = F.lit(0)
    if has_splits:
        transitions = with_options.filter(~F.col("is_whole")).select(
            *_PART, "options.entry", "options.cost", "options.exit"
        )
        schema = StructType([*transitions.select(*_PART).schema]).add(
            "choice", "integer"
        )
        paths = broadcast_if_small(
            transitions.groupBy("key").applyInArrow(_choose_repair_path, schema)
        )
        with_options = with_options.join(paths, _PART, "left")
        choice = F.coalesce("choice", choice)
    best = F.col("options")[choice]
    return with_options.withColumns(
        {name: best[name] for name in ("entry", "audit", "cost")}
    ).drop("options", "choice")


def _apply_edits(rows: Column, audit: Column, entry_state: Column) -> Column:
    """Apply a part's edits and return its turns as ``edit, role, text`` structs."""

    def apply_row_edits(edits: Column, row: Column) -> Column:
        inserted = F.struct(
            F.lit("I").alias("edit"), F.lit("").alias("role"), F.lit("").alias("text")
        )
        original = F.struct(
            F.right(edits, F.lit(1)).alias("edit"),
            row["role"].alias("role"),
            row["text"].alias("text"),
        )
        is_retained = (edits.endswith("K") | edits.endswith("R")).cast("int")
        return F.concat(
            F.array_repeat(inserted, F.regexp_count(edits, F.lit("I"))),
            F.array_repeat(original, is_retained),
        )

    def assign_roles(turns: Column) -> Column:
        starts_with_system = (F.get(turns, 0)["edit"] == "K") & F.get(turns, 0)[
            "role"
        ].startswith("s")
        user_parity = (
            starts_with_system | (entry_state == State.AFTER_USER.value)
        ).cast("int")

        def assign_role(turn: Column, index: Column) -> Column:
            expected_role = F.when(index % 2 == user_parity, "user").otherwise(
                "assistant"
            )
            return turn.withField(
                "role",
                F.when(turn["edit"] == "K", turn["role"]).otherwise(expected_role),
            )

        return F.transform(turns, assign_role)

    # The pattern matches once per row, including the insertions before it, and once more for any trailing insertions.
    return bind_once(
        F.flatten(
            F.zip_with(
                F.regexp_extract_all(audit, F.lit("I*[DKR]|I+"), 0),
                rows,
                apply_row_edits,
            )
        ),
        assign_roles,
    )


def _stream_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in batches for part in zip(batch["key"], batch["transcript"])
    )
    for key, group in groupby(parts, itemgetter(0)):
        digest, separator = hashlib.sha256(), b""
        for _, transcript in group:
            if transcript.as_buffer().size:
                digest.update(separator)
                digest.update(transcript.as_buffer())
                separator = b"\n"
        yield pa.record_batch(
            {"key": pa.repeat(key, 1), "repaired_sha256": [digest.hexdigest()]}
        )


@dataclass(frozen=True)
class RepairPlan:
    """The edits selected for each conversation, used to derive the repaired turns and the report."""

    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``conv_id, turn, role, text, edit``, with turns renumbered from 0."""
        sizes = self.parts.select(
            "key", "parts_after", F.length(F.replace("audit", F.lit("D"))).alias("size")
        )
        offset = F.sum("size").over(
            Window.partitionBy("key").orderBy(F.desc("parts_after"))
        ) - F.col("size")
        part_offsets = broadcast_if_small(
            sizes.withColumn("first", offset).filter(F.col("first") > 0).drop("size")
        )
        with_offsets = (
            self._edited().join(part_offsets, _PART, "left").fillna({"first": 0})
        )
        turns = with_offsets.select(
            "key", "first", F.posexplode("turns").alias("at", "own")
        )
        return turns.selectExpr(
            "key.conv_id", "first + at AS turn", "own.role", "own.text", "own.edit"
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts before repair, along with the repair's ``cost`` and ``audit``.

        ``gaps`` counts the missing turn numbers between the lowest and the highest. ``blank``, ``duplicate`` and
        ``truncated`` count rows, and ``illegal`` counts invalid role transitions between adjacent rows.
        """
        initials = F.col("initials")
        turn_numbers = F.array_compact("rows.turn")
        illegal = F.filter(
            initials,
            lambda initial, index: ~F.concat(F.get(initials, index - 1), initial).isin(
                *LEGAL_PAIRS
            ),
        )
        part_stats = self.parts.select(
            "key",
            "parts_after",
            "cost",
            "audit",
            *[
                (F.size("faults") - F.size(F.array_remove("faults", fault))).alias(
                    fault
                )
                for fault in FAULTS
            ],
            F.size(illegal).alias("illegal"),
            F.size(F.array_distinct(turn_numbers)).alias("numbers"),
            F.struct(
                F.array_min(turn_numbers).alias("turn"),
                F.element_at(initials, 1).alias("initial"),
            ).alias("first"),
            F.struct(
                F.array_max(turn_numbers).alias("turn"),
                F.element_at(initials, -1).alias("initial"),
            ).alias("last"),
        )
        with_previous = part_stats.withColumn(
            "before",
            F.lead("last").over(Window.partitionBy("key").orderBy("parts_after")),
        )
        num_distinct_turns = F.sum("numbers") - F.count_if(
            F.col("before.turn") == F.col("first.turn")
        )
        gaps = (
            F.max("last.turn").cast("decimal(20,0)")
            - F.min("first.turn")
            + 1
            - num_distinct_turns
        )
        illegal_at_boundaries = F.count_if(
            ~F.concat("before.initial", "first.initial").isin(*LEGAL_PAIRS)
        )
        audits = F.sort_array(
            F.collect_list(F.struct("parts_after", "audit")), asc=False
        )["audit"]
        report = with_previous.groupBy("key").agg(
            F.coalesce(gaps, F.lit(0)).try_cast("bigint").alias("gaps"),
            *[F.sum(fault).alias(fault) for fault in FAULTS],
            (F.sum("illegal") + illegal_at_boundaries).alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_join(audits, "").alias("audit"),
        )
        return report.select("key.conv_id", *report.columns[1:])

    def digests(self) -> DataFrame:
        """Return ``conv_id, repaired_sha256``, the digest of the repaired ``role:text`` lines joined by newlines.

        SHA-256 must be computed sequentially, so the parts of a long conversation are streamed through a single task.
        """
        lines = F.transform(
            "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
        )
        parts = self._edited().withColumn("transcript", F.array_join(lines, "\n"))
        single_part_digests = parts.filter("is_whole").select(
            "key", F.sha2("transcript", 256).alias("repaired_sha256")
        )
        split_parts = (
            parts.filter(~F.col("is_whole"))
            .repartition("key")
            .sortWithinPartitions("key", F.desc("parts_after"))
        )
        multi_part_digests = split_parts.select("key", "transcript").mapInArrow(
            _stream_digests, single_part_digests.schema
        )
        return single_part_digests.union(multi_part_digests).select(
            "key.conv_id", "repaired_sha256"
        )

    def _edited(self) -> DataFrame:
        return self.parts.withColumn(
            "turns", _apply_edits(F.col("rows"), F.col("audit"), F.col("entry"))
        )


def repair(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> RepairPlan:
    """Find the minimum-cost repair for each conversation, given rows of ``conv_id, turn, role, text``.

    Rows are ordered by turn (nulls first), then by role and text. Roles are identified by their first letter, and kept
    rows retain their original role. A null role is treated as unknown, null text as blank, and rows with a null id as
    one conversation. Repeated rows count as duplicates. Cost ties are broken by the ASCII order of the audit string.
    Other columns are ignored, and empty input yields empty output. ``part_rows`` only controls how the work is split
    and does not affect the result.
    """
    parts = _parts(turns, part_rows).withColumns(
        {
            "initials": F.transform("rows.role", _role_initial),
            "faults": _detect_faults(F.col("rows")),
        }
    )
    with_signatures = parts.withColumn(
        "signature",
        _signature(F.col("initials"), F.col("faults"), F.col("parts_after") == 0),
    )
    # Columnar storage lets later steps read the signatures and statistics without scanning the text.
    stored_parts = write_table(
        with_signatures,
        workspace.resolve_job_folder(turns.sparkSession, "conversation-parts"),
    )
    return RepairPlan(_with_best_option(stored_parts, costs))
