"""Best-fit bin packing of tokenised documents into training sequences, in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (the free space in each sequence), largest first. A
sequential sweep would push each gap onto a stack and pop one for each piece: the tightest fit not taken by a larger
piece. The stack height is a prefix sum, so each partition can be swept independently given its starting height.
Pieces competing for the same gap get consecutive stack levels by rank, and each is assigned the gap at its level. The
gap sizes are then updated, and unassigned pieces carry over to the next round.

New sequences are opened only when the largest pending pieces provably need them. The number of rounds depends on the
length distribution, not on the number of pieces, and is typically about ten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillcast.llm import arrays, tokens
from tillcast.llm.corpus import unique_column_name
from tillcast.session import create_small_dataframe
from tillcast.workspace import materialize

SEQUENCE_TOKENS = 2048

_PIECES_TYPE = "array<struct<piece int, start bigint, length bigint, ids binary>>"


def _split_token_ids(
    token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.ListArray:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = arrays.places(piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    id_bytes = arrays.binary_array(
        token_ids.astype("<u4").view(np.uint8),
        4 * arrays.lengths_to_offsets(ends - starts),
    )
    columns = [
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        id_bytes.cast(pa.binary()),
    ]
    pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
    return arrays.list_array(pieces, arrays.lengths_to_offsets(piece_counts))


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise and split documents into ``doc_id, piece, start, length, ids`` rows, with ids as little-endian uint32.

    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1. Only documents longer
    than ``capacity`` are split, and only their first piece may be shorter than that. Rows are not deduplicated.
    """
    tokenizer_broadcast = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        return _split_token_ids(
            *tokens.encode_with_eos(tokenizer_broadcast.value, texts, end_id), capacity
        )

    pieces = arrays.map_text_blocks(
        docs.sparkSession, encode_and_split, _PIECES_TYPE, tokens.ENCODE_BYTES
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def _min_new_sequences(runs: Sequence[Row], max_length: int, capacity: int) -> int:
    """Return a lower bound, by tokens and by slots, on the new sequences needed for pieces over half ``max_length``."""
    gap_counts, piece_counts = counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        counts[int(run.is_piece), run.size] += run.rows
    sizes, num_new = np.arange(capacity + 1), 0
    for min_size in np.flatnonzero(piece_counts * (sizes > max_length // 2)):
        spare_tokens = (gap_counts - piece_counts)[min_size:] @ sizes[min_size:]
        spare_slots = gap_counts @ (sizes // min_size) - piece_counts[min_size:].sum()
        num_new = max(
            num_new,
            -(spare_tokens // capacity),
            -(spare_slots // (capacity // min_size)),
        )
    return int(num_new)


class _SweepState(NamedTuple):
    """Sweep state at the start of a run of same-sized pieces or gaps within a partition.

    ``height`` is the stack height, ``emptied`` counts how often the stack has been emptied, and ``waiting`` is the
    number of pieces left to process.
    """

    slice: int
    size: int
    is_piece: bool
    first: int
    rows: int
    height: int
    emptied: int
    waiting: int


def _compute_sweep_states(
    runs: Sequence[Row], height: int, max_length: int
) -> list[_SweepState]:
    states = []
    times_emptied = 0
    num_pending = sum(run.rows for run in runs if run.is_piece)
    for run in sorted(runs, key=lambda run: run.first):
        states.append(_SweepState(*run, height, times_emptied, num_pending))
        if run.is_piece:
            height = max(height - run.rows, 0)
            num_pending = num_pending - run.rows
            times_emptied += height == 0
        else:
            height += run.rows * max(run.size // max_length, 1)
    return states


def _range_sort(df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Sort rows into sweep order and collect their runs: at most two per size, plus one per partition."""
    sort_keys = [F.desc("size"), "is_piece", "tie", "id"]
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = materialize(
        ordered.withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    runs = indexed.groupBy("slice", "size", "is_piece").agg(
        F.min("position").alias("first"), F.count("*").alias("rows")
    )
    return indexed, runs.collect()


def _as_gaps(sequences: DataFrame) -> DataFrame:
    return sequences.select(
        "id", "size", F.lit(False).alias("is_piece"), F.col("id").alias("tie")
    )


def _sweep(
    indexed: DataFrame, states: list[_SweepState], new_gaps: DataFrame, max_length: int
) -> DataFrame:
    """Match pieces to gaps and return both with a ``sequence_id``, which is null for unmatched pieces.

    A gap that fits the largest piece n times occupies n stack levels.
    """
    schema = ", ".join(
        f"{name} {'boolean' if name == 'is_piece' else 'bigint'}"
        for name in _SweepState._fields
    )
    runs = F.broadcast(create_small_dataframe(indexed.sparkSession, states, schema))
    ranked = indexed.join(runs, ["slice", "size", "is_piece"]).withColumn(
        "rank", F.col("position") - F.col("first")
    )
    active = (
        ranked.filter("waiting > 0").select(*new_gaps.columns).unionByName(new_gaps)
    )

    slots = F.greatest(F.floor(F.col("size") / max_length), F.lit(1))
    top = F.col("height") + F.when(F.col("is_piece"), -F.col("rank")).otherwise(
        (F.col("rank") + 1) * slots
    )
    min_level = next(
        state.height - state.waiting + 1 for state in states if state.is_piece
    )
    bottom = F.when(F.col("is_piece"), top).otherwise(
        F.least(top, F.greatest(top - slots + 1, F.lit(min_level)))
    )
    levels = active.withColumn("level", F.explode(F.sequence(bottom, top))).withColumn(
        "is_top", F.col("level") == top
    )

    # Within a level, gaps and pieces alternate in decreasing size, so a window has at most 2 * capacity rows.
    # Matches never cross a point where the stack is empty, and pieces that hit an empty stack have level <= 0.
    level_window = Window.partitionBy("emptied", "level").orderBy(
        F.desc("size"), "is_piece"
    )
    sequence_id = F.when(~F.col("is_piece"), F.col("id")).when(
        F.col("level") > 0, F.lag("id").over(level_window)
    )
    matched = levels.withColumn("sequence_id", sequence_id).filter("is_top")
    return matched.select("id", "size", "is_piece", "tie", "sequence_id")


def _assign_sequences(pending: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` to pieces given as ``id, size, is_piece, tie``."""
    spark, num_opened = pending.sparkSession, 0
    assigned = [pending.withColumn("sequence_id", F.col("id")).filter(F.lit(False))]
    while True:
        indexed, runs = _range_sort(pending)
        if not runs:
            break
        max_length = max(run.size for run in runs if run.is_piece)
        num_new = _min_new_sequences(runs, max_length, capacity)
        states = _compute_sweep_states(
            runs, num_new * (capacity // max_length), max_length
        )
        new_gaps = _as_gaps(
            spark.range(num_opened, num_opened + num_new).withColumn(
                "size", F.lit(capacity)
            )
        )
        new_gaps = new_gaps.withColumns(
            {"height": F.lit(0), "emptied": F.lit(0), "rank": F.col("id") - num_opened}
        )
        num_opened += num_new

        result = materialize(_sweep(indexed, states, new_gaps, max_length))
        is_matched = F.col("sequence_id").isNotNull()
        assigned.append(result.filter(F.col("is_piece") & is_matched))
        if all(state.height >= state.rows for state in states if state.is_piece):
            break
        free_space = F.sum(
            F.when(F.col("is_piece"), -F.col("size")).otherwise(F.col("size"))
        )
        gaps = (
            result.filter(is_matched)
            .groupBy(F.col("sequence_id").alias("id"))
            .agg(free_space.alias("size"))
        )
        pending = (
            result.filter(~is_matched)
            .drop("sequence_id")
            .unionByName(_as_gaps(gaps.filter("size > 0")))
        )
    return reduce(DataFrame.union, assigned)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``doc_id, piece, length`` rows, adding a zero-based ``sequence_id`` and a contiguous, zero-based ``offset``.

    Each row is assigned once, including duplicates and null ids. Ties in length are broken by a hash of ``doc_id`` and
    ``piece``, so the result is independent of partitioning. Rows with null or zero length get nulls, and a length above
    ``capacity`` raises an error. The packing rounds carry lengths only, not token data. Empty input yields no sequences.
    """
    row_id_col = unique_column_name(pieces, "number")
    tiebreaker = F.xxhash64("doc_id", "piece")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length_error = F.raise_error(F.lit(f"A piece is longer than {capacity} tokens"))
    size = (
        F.when(F.col("length") > capacity, length_error)
        .otherwise(F.col("length"))
        .cast("bigint")
    )
    pending = pieces.filter(F.col("length") > 0).select(
        F.col(row_id_col).alias("id"),
        size.alias("size"),
        F.lit(True).alias("is_piece"),
        tiebreaker.alias("tie"),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "tie", "id"
    )
    offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
    assigned = _assign_sequences(pending, capacity)
    placements = assigned.select(
        F.col("id").alias(row_id_col), "sequence_id", offset.alias("offset")
    )
    return pieces.join(placements, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
