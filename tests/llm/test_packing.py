"""Test that packing preserves all tokens, respects capacity and is as dense as single-node best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    rows_equal,
)
from tillcast.llm import jobs, packing
from tillcast.session import create_small_dataframe

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def reference_pieces(rows, tokenizer_file, capacity):
    """Yield the expected ``(doc_id, piece, start, length, ids)`` tuples using the reference tokenizer."""
    for doc_id, text, *_ in rows:
        ids = np.array([*reference_token_ids(tokenizer_file, text), 0], "<u4")
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def test_report_contains_every_piece_with_checksum(spark, tmp_path, byte_file):
    documents(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_pieces(make_edge_case_rows(), byte_file, 2048)
    ]
    actual = jobs.packed_pieces(spark, str(tmp_path)).collect()
    assert rows_equal(
        [
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in actual
        ],
        expected,
    )
    assert (
        validate_and_count_sequences(actual, 2048)
        <= best_fit_decreasing([row.length for row in actual], 2048) + 1
    )


def test_documents_are_split_packed_and_assembled_without_loss(spark, byte_file):
    rows = make_edge_case_rows()
    expected = list(reference_pieces(rows, byte_file, 256))
    packed_df = packing.pack(
        packing.split_into_pieces(documents(spark, rows), byte_file, capacity=256),
        capacity=256,
    )
    actual = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert rows_equal(
        [row[:5] for row in actual], expected
    ) and validate_and_count_sequences(actual, 256) == len(sequences)
    assert all(
        sequences[row.sequence_id].ids.startswith(row.ids, 4 * row.offset)
        for row in actual
    )


@pytest.mark.parametrize("hot_length", [1, 43])
def test_packing_skewed_lengths_is_dense_and_independent_of_partitioning(
    spark, spread_out, hot_length
):
    rng = random.Random(hot_length)
    lengths = [hot_length] * 1000 + [
        min(128, 1 + int(rng.lognormvariate(3.6, 0.8))) for _ in range(2000)
    ]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    packed = packing.pack(
        create_small_dataframe(spread_out, rows, PIECES_SCHEMA), 128
    ).collect()
    assert len(packed) == len(rows) and validate_and_count_sequences(
        packed, 128
    ) <= 1.005 * best_fit_decreasing(lengths, 128)
    assert rows_equal(
        packed,
        packing.pack(
            create_small_dataframe(spark, rows[::-1], PIECES_SCHEMA), 128
        ).collect(),
    )


def test_pieces_are_assigned_by_best_fit_largest_first(spark):
    rows = [(length, 0, length) for length in (90, 80, 70, 60, 19, 18, 5, 0, None)]
    pieces = create_small_dataframe(spark, rows, PIECES_SCHEMA).selectExpr(
        "*", "'mine' AS offset", "'mine' AS size", "'mine' AS _number"
    )
    sequence_ids = {
        row.length: row.sequence_id for row in packing.pack(pieces, 100).collect()
    }
    assert [sequence_ids[length] for length in (19, 18, 5)] == [
        sequence_ids[length] for length in (80, 70, 90)
    ]
    assert sequence_ids[0] is sequence_ids[None] is None


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark, byte_file):
    assert packing.pack(
        packing.split_into_pieces(documents(spark, []), byte_file)
    ).isEmpty()
    with pytest.raises(Exception, match="longer than 8"):
        packing.pack(create_small_dataframe(spark, [(1, 0, 9)], PIECES_SCHEMA), 8)
