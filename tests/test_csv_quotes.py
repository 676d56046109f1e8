"""Test quote error detection against a character-level reference parser, using synthetic CSV malformed on purpose."""

import random

import pytest

from tests.compare import assert_matches_sql
from tests.tables import write_tables
from tillcast.plans import quality, quality_sql
from tillcast.sources import csv_quotes

HEADER = "customer_id,order_id,order_date,quantity,price,total,note"


def reference_quote_check(numbered_lines):
    """Return ``good_records, fault, record_line_no, fault_line_no, fault_position`` for one file's numbered lines."""
    record_count, state = 0, "start"
    for line_no, text in numbered_lines:
        if state != "quoted":
            state, record_line_no = "start", line_no
        for position, character in enumerate(text, start=1):
            if state == "quoted":
                state = "closed" if character == '"' else state
            elif character == ",":
                state = "start"
            elif state == "closed" and character != '"':
                return record_count, "trailing", record_line_no, line_no, position - 1
            elif state == "plain" and character == '"':
                return record_count, "stray", record_line_no, line_no, position
            elif character == '"':
                if state == "start":
                    open_quote_location = line_no, position
                state = "quoted"
            else:
                state = "plain"
        record_count += state != "quoted"
    return (
        (record_count, "unclosed", record_line_no, *open_quote_location)
        if state == "quoted"
        else (record_count, None, None, None, None)
    )


def generate_fuzzed_files():
    """Generate valid CSV files with multiline fields, then apply one or two random mutations to most of them."""
    rng = random.Random(8)
    files = {}
    tokens = ['""', ",", "\n", "\n", "😀", "\\", "\r"]
    for file_index in range(600):
        fields = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(14)]
        chars = list(
            "".join(
                rng.choice([f'"{field}"', "é ", ""]) + rng.choice(",\n")
                for field in fields
            )
        )
        for _ in range(file_index % 3):
            offset = rng.randrange(len(chars))
            chars[offset : rng.choice([offset, offset + 1, offset + 1, len(chars)])] = (
                rng.choice([['"'], [], ["x"]])
            )
            chars.append("")
        lines = "".join(chars).split("\n")
        files[f"{file_index}.csv"] = list(
            zip(sorted(rng.sample(range(-5, 2 * len(lines)), len(lines))), lines)
        )
    return files | {
        "long.csv": [(1, '"a""",' * 20_000 + '"' + 'x""' * 20_000 + '"\n')],
        "feed.csv": [(1, 'a\n"b"')],
    }


@pytest.mark.parametrize("block_lines", [5, csv_quotes.BLOCK_LINES])
def test_quote_faults_match_reference_parser_for_any_block_size(
    spread_out, tmp_path, monkeypatch, block_lines
):
    monkeypatch.setattr(csv_quotes, "BLOCK_LINES", block_lines)
    files = generate_fuzzed_files()
    data_dir = write_tables(
        tmp_path,
        order_csv_lines=[(name, *line) for name in files for line in files[name][::-1]],
    )
    faults_df = quality.csv_quote_faults(spread_out, data_dir)
    expected = {
        (name, len(lines), *reference_quote_check(lines))
        for name, lines in files.items()
    }
    assert set(map(tuple, faults_df.collect())) == expected
    assert {row[3] for row in expected} == {None, "stray", "trailing", "unclosed"}
    assert_matches_sql(faults_df, quality_sql.CSV_QUOTE_FAULTS, data_dir)
