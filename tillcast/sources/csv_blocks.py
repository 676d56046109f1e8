"""Track quote state through each block of CSV lines in the task that reads it, without shuffling or sorting text.

Each input line has a ``block_id``, its block's ``quotes_before`` and its own ``quotes``. A block's lines must be
contiguous and in order, as produced by a file scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import distribute_package
from tillcast.sources.csv_quotes import is_well_quoted

_QUOTE_COUNT_COLUMNS = ("block_id", "quotes_before", "quotes")


class _BlockSlice(NamedTuple):
    """Consecutive lines of one block. ``inside`` flags an open quote before each line and after the last line."""

    block_id: int
    lines: pa.RecordBatch
    inside: np.ndarray


def _iter_block_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockSlice]:
    last = None
    for batch in filter(len, batches):
        ids = batch["block_id"].to_numpy()
        for start, end in pairwise([0, *np.flatnonzero(np.diff(ids)) + 1, len(ids)]):
            lines = batch.slice(start, end - start)
            carry = (
                last.inside[-1]
                if last and last.block_id == ids[start]
                else lines["quotes_before"][0].as_py()
            )
            last = _BlockSlice(
                ids[start],
                lines,
                np.append(carry, lines["quotes"].to_numpy()).cumsum() % 2 == 1,
            )
            yield last


def _scan_misquoted_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, lines, in_quotes in _iter_block_slices(batches):
        if not np.where(in_quotes[:-1], lines["if_inside"], lines["if_outside"]).all():
            yield lines.slice(0, 1).select(["block_id"])


def find_misquoted_blocks(lines: DataFrame, text: Column) -> DataFrame:
    """Return the ``block_id`` of every block with a misplaced quote. The result may contain duplicates."""
    distribute_package(lines.sparkSession)
    quote_checks = [
        is_well_quoted(text, state == "inside").alias(f"if_{state}")
        for state in ("outside", "inside")
    ]
    return lines.select(*_QUOTE_COUNT_COLUMNS, *quote_checks).mapInArrow(
        _scan_misquoted_blocks, "block_id bigint"
    )


def _parts(
    block_id: int,
    first_part_no: int,
    lines: pa.Array,
    end_offsets: Iterable[int],
    ends_record: bool,
) -> pa.RecordBatch:
    texts = pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, end_offsets), lines),
        pa.scalar(b"\n", lines.type),
    )
    return pa.record_batch(
        {
            "block_id": np.full(len(texts), block_id),
            "part_no": np.arange(len(texts)) + first_part_no,
            "ends_record": np.full(len(texts), ends_record),
            "line_text": texts,
        }
    )


def _concat_record_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, block_slices in groupby(
        _iter_block_slices(batches), lambda block_slice: block_slice.block_id
    ):
        pending, next_part_no = [], 0
        for _, lines, in_quotes in block_slices:
            pending.append(lines["line_text"])
            if len(end_offsets := np.flatnonzero(~in_quotes[1:]) + 1):
                buffered = pa.concat_arrays(pending)
                end_offsets += len(buffered) - len(lines)
                yield _parts(block_id, next_part_no, buffered, end_offsets, True)
                pending = [buffered.slice(end_offsets[-1])]
                next_part_no = next_part_no + len(end_offsets)
        if len(buffered := pa.concat_arrays(pending)):
            yield _parts(block_id, next_part_no, buffered, [len(buffered)], False)


def build_record_parts(lines: DataFrame) -> DataFrame:
    """Return ``block_id, part_no, ends_record, line_text`` for each block's record parts, numbered from 0."""
    distribute_package(lines.sparkSession)
    raw = lines.select(*_QUOTE_COUNT_COLUMNS, F.col("line_text").cast("binary"))
    parts = raw.mapInArrow(
        _concat_record_lines,
        "block_id bigint, part_no bigint, ends_record boolean, line_text binary",
    )
    return parts.withColumn("line_text", F.col("line_text").cast("string"))
