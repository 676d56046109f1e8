"""Test that the token store returns the reference tokenizer's IDs in order and supports data skipping."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.faults import SimulatedCrash, stop_before_publishing
from tests.llm.texts import documents, reference_token_ids, make_edge_case_rows
from tillcast.llm import jobs
from tillcast.llm.corpus import read_documents
from tillcast.llm.token_store import StorageLayout, write_tokens


def reference_store_rows(rows, tokenizer_path):
    """Return the expected ``(doc_id, start, n_tokens, ids)`` rows in storage order."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    sequences = [[*reference_token_ids(tokenizer_path, row[1]), 1] for row in rows]
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(
            rows, accumulate(map(len, sequences), initial=0), sequences
        )
    ]


@pytest.mark.parametrize(
    ("encoding", "parquet_name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_ids_round_trip_in_full_and_range_reads(
    spread_out, tmp_path, word_file, encoding, parquet_name
):
    store = write_tokens(
        documents(spread_out, make_edge_case_rows()),
        word_file,
        str(tmp_path),
        1,
        StorageLayout(encoding),
    )
    expected = reference_store_rows(make_edge_case_rows(), word_file)
    assert (
        store.documents().orderBy("start").collect() == expected
        and store.shards().count() > 1
    )

    all_ids = list(chain(*[ids for *_, ids in expected]))
    for start, end in [(3, 9), (100, len(all_ids) - 50), (5, 5), (10**9, 10**10)]:
        range_rows = store.stretch(start, end).orderBy("start").collect()
        assert [token_id for row in range_rows for token_id in row.ids] == all_ids[
            start:end
        ]
    files = sorted(tmp_path.glob("tokens/part-*"))
    assert [
        token_id
        for file in files
        for ids in pq.read_table(file)["ids"].to_pylist()
        for token_id in ids
    ] == all_ids
    column = pq.read_metadata(files[-1]).row_group(0).column(4)
    assert (
        parquet_name in column.encodings
        and column.has_offset_index
        and column.has_column_index
    )


def test_document_lookup_uses_page_skipping_and_column_pruning(
    spark, sample_dir, tmp_path, word_file
):
    layout = StorageLayout(row_group_bytes=200_000, page_rows=16)
    store = write_tokens(
        read_documents(spark, sample_dir), word_file, str(tmp_path), 1, layout
    )
    assert (
        max(
            pq.read_metadata(file).num_row_groups
            for file in tmp_path.glob("tokens/part-*")
        )
        > 1
    )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = (
        type(store)(session, store.folder)
        .documents()
        .filter("doc_id = 500")
        .drop("ids")
    )
    assert len(lookup_df.collect()) == 1
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value() <= 16
        and "ids" not in scan.requiredSchema().fieldNames()
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path, word_file):
    assert (
        write_tokens(documents(spark, []), word_file, str(tmp_path), 1)
        .documents()
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), word_file, str(tmp_path), 1)


def test_interrupted_write_publishes_nothing_and_can_be_retried(
    spark, tmp_path, word_file
):
    with stop_before_publishing("tokens"), pytest.raises(SimulatedCrash):
        write_tokens(
            documents(spark, make_edge_case_rows()[:3]), word_file, str(tmp_path), 1
        )
    assert not (tmp_path / "tokens").exists()

    store = write_tokens(
        documents(spark, make_edge_case_rows()), word_file, str(tmp_path), 1
    )
    assert store.documents().orderBy("start").collect() == reference_store_rows(
        make_edge_case_rows(), word_file
    )
    assert len(pq.read_table(tmp_path / "tokens")) == len(make_edge_case_rows())


def test_report_contains_offsets_and_checksums(spark, sample_dir, word_file):
    expected = reference_store_rows(
        read_documents(spark, sample_dir).select("doc_id", "text").collect(), word_file
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    ]
    assert jobs.stored_tokens(spark, sample_dir).orderBy("doc_id").collect() == expected
