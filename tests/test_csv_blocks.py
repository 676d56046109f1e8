"""Tests for assembling multiline CSV records within their input block. All data is synthetic, some malformed on purpose."""

import csv
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.test_csv_quotes import generate_fuzzed_files, reference_quote_check
from tests.traffic import traffic
from tillcast.operators import lookups
from tillcast.session import create_small_dataframe
from tillcast.sources import csv_records
from tillcast.sources.csv_blocks import find_misquoted_blocks

SCHEMA = StructType().add("number", "long").add("note", "string")


def write_notes(path, notes):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([SCHEMA.names, *enumerate(notes)])


def read_notes(session, path):
    return sorted(
        map(tuple, csv_records.read_records(session, str(path), SCHEMA).collect())
    )


def test_records_within_a_block_are_not_shuffled(spark, tmp_path):
    rng = random.Random(1)
    path = tmp_path / "notes.csv"
    write_notes(
        path,
        notes := [
            f"{rng.randbytes(40).hex()}\n{rng.randbytes(40).hex()}" for _ in range(5000)
        ],
    )
    with traffic(spark) as io_metrics:
        assert read_notes(spark, path) == list(enumerate(notes))
    assert io_metrics["shuffled"] < path.stat().st_size / 50


@pytest.mark.parametrize("broadcast_rows", [0, lookups.BROADCAST_ROWS])
def test_records_stay_intact_across_batches_blocks_and_files(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    for module in (lookups, csv_records):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows)
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    notes = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "😀", "\\"], k=rng.randint(1, 12)))
        for _ in range(200)
    ]
    files = [
        [*notes[:90], "a rather long note\n" * 350, *notes[90:]],
        notes[:3],
        notes[3:9],
        [],
    ]
    for file_index, file_notes in enumerate(files):
        write_notes(tmp_path / f"{file_index}.csv", file_notes)
    assert read_notes(session, tmp_path) == sorted(
        row for file_notes in files for row in enumerate(file_notes)
    )


def test_misquoted_blocks_match_reference_parser(spark):
    files = dict(enumerate(generate_fuzzed_files().values()))
    rows = [
        (block_id, 0, text.count('"') % 2, text)
        for block_id, lines in files.items()
        for _, text in lines
    ]
    lines_df = create_small_dataframe(
        spark,
        rows,
        "block_id bigint, quotes_before bigint, quotes int, line_text string",
    ).coalesce(1)
    expected = {
        block_id
        for block_id, lines in files.items()
        if reference_quote_check(lines)[1] in ("stray", "trailing")
    }
    assert {
        row.block_id
        for row in find_misquoted_blocks(lines_df, F.col("line_text")).collect()
    } == expected
