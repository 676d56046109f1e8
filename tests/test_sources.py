"""Tests for CSV input and output and for month-partitioned tables."""

import csv
import random
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tests.tables import (
    EIGHT_CUSTOMERS,
    CSV_CASES,
    make_edge_case_tables,
    make_dataframe,
    line,
    write_tables,
)
from tillcast.plans import loads, scores, trends
from tillcast.sources import exports
from tillcast.sources.archive import OrderArchive
from tillcast.sources.outputs import write_table
from tillcast.sources.tables import FULL_ROSTER, ORDER_LINES, DataFolder


def read_csv_rows(folder):
    """Read the rows of every CSV part file in a folder, ordered by file name."""
    return [
        row
        for path in sorted(folder.glob("part-*"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def files_by_month(folder):
    return {
        month.name.removeprefix("year_month="): set(month.glob("part-*"))
        for month in folder.glob("year_month=*")
    }


def test_downstream_expressions_do_not_duplicate_csv_parsing(spark, tmp_path):
    (tmp_path / "order_lines.csv").write_text(
        f"{','.join(ORDER_LINES.csv_schema.names)}\n1,A,2011-01-02,1,2,2\n"
    )
    lines_df = ORDER_LINES.read(spark, str(tmp_path))
    derived_df = lines_df.filter("total > 0 AND order_date < '2011-12-01'").withColumn(
        "rebate", F.expr("price - total")
    )
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (lines_df, derived_df)
    ]
    assert plans[0].count("RLIKE") == plans[1].count("RLIKE") > 0
    assert plans[1].count("Malformed record") == 1


def test_data_folder_parses_csv_table_once(spark, tmp_path):
    (tmp_path / "full_roster.csv").write_text("customer_id\n1\n")
    data_folder = DataFolder(spark, str(tmp_path))
    first_df = data_folder.read(FULL_ROSTER)
    (tmp_path / "full_roster.csv").write_text("customer_id\n2\n")
    assert data_folder.read(FULL_ROSTER) is first_df and first_df.collect() == [(1,)]


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_across_input_splits(spark, tmp_path, record_end):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    texts = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "\r", "\\", " ", "é", "x"], k=20))
        for _ in range(150)
    ]
    texts[70] = "longer than a block\n" * 200
    with open(tmp_path / "order_lines.csv", "w", newline="") as file:
        records = [
            (n, "A", "2011-01-02 03:04:05.000006", 1, "1.50", "1.5", text)
            for n, text in enumerate(texts)
        ]
        header = ORDER_LINES.schema.names[:-1]
        csv.writer(
            file, lineterminator=record_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows([header, *records])
    loaded_df = loads.multiline_csv_load(
        session, str(tmp_path), expected=150, output_dir=str(tmp_path / "out")
    )
    assert collect_by_key(loaded_df, "customer_id", "description") == dict(
        enumerate(texts)
    )
    lines_df = ORDER_LINES.read(session, str(tmp_path))
    assert collect_by_key(lines_df, "order_date", "total") == {
        datetime(2011, 1, 2, 3, 4, 5, 6): 1.5
    }


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_final_score_file_matches_blended_scores(spark, awkward_dir, tmp_path):
    blended = collect_by_key(
        scores.blend_saved_scores(spark, awkward_dir, output_dir=str(tmp_path)),
        "customer_id",
        "score",
    )
    published = [
        (int(row["customer_id"]), float(row["probability"]))
        for row in read_csv_rows(tmp_path / "scores/final")
    ]
    assert published == sorted(blended.items())


def test_prospects_are_exported_in_rank_order(spread_out, awkward_dir, tmp_path):
    prospects_df = scores.top_prospects(
        spread_out, awkward_dir, output_dir=str(tmp_path)
    )
    exported = [
        (int(row["prospect_rank"]), int(row["customer_id"]))
        for row in read_csv_rows(tmp_path / "prospects")
    ]
    assert exported == sorted(
        collect_by_key(prospects_df, "prospect_rank", "customer_id").items()
    )


def test_assigns_rejection_reason_to_each_malformed_line(spark):
    classified_df = exports.classify_lines(
        make_dataframe(
            spark, "order_csv_lines", make_edge_case_tables()["order_csv_lines"]
        )
    )
    cases_df = classified_df.filter(F.col("file_name") == "cases.csv")
    assert collect_by_key(cases_df, "line_text", "reason", "column_name") == {
        text: tuple(expected) for text, *expected in CSV_CASES
    }
    assert collect_by_key(
        cases_df.filter("line_no IN (3, 4)"), "order_id", "quantity"
    ) == {'A,"x"': None, " é☃ ": 0}


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "in").mkdir()
    body = [
        "" if line_no % 100 == 0 else f"{line_no},A,2011-01-02 03:04:05,1,1,1"
        for line_no in range(2, 1001)
    ]
    (tmp_path / "in/a.csv").write_text(
        "\r\n".join(["customer_id,order_id,order_date,quantity,price,total", *body, ""])
    )
    reversed_header = "total,price,quantity,order_date,order_id,customer_id"
    (tmp_path / "in/b.csv").write_text(
        f"{reversed_header}\n1,1,1,2011-01-02 03:04:05,B,2"
    )
    for _ in range(2):
        result = exports.ingest_exports(
            session, str(tmp_path / "in"), str(tmp_path / "out")
        )
    accepted = result.accepted.collect()
    assert len(accepted) == 990 and all(
        row.line_no == row.customer_id for row in accepted
    )
    assert sorted(row.line_no for row in result.rejected.collect()) == list(
        range(100, 1001, 100)
    )


def test_line_count_check_raises_on_missing_lines(spark):
    raw_df = make_dataframe(
        spark, "order_csv_lines", [("a.csv", line_no, "x") for line_no in (1, 2, 3, 4)]
    )
    with pytest.raises(RuntimeError, match="1 lines of a.csv"):
        exports.check_line_counts(
            raw_df, raw_df.filter("line_no IN (2, 3)").withColumn("lines", F.lit(1))
        )


def test_reload_month_overwrites_only_target_partition(spark, tmp_path):
    archive = OrderArchive(spark, str(tmp_path))
    guest_line = line(None, "guest", "2011-11-02", 5)
    archive.load(make_dataframe(spark, "order_lines", [*EIGHT_CUSTOMERS, guest_line]))
    assert sorted(archive.read().drop("year_month").collect()) == sorted(
        EIGHT_CUSTOMERS
    )
    assert archive.quarantined().collect() == [guest_line]

    before = files_by_month(tmp_path / "lines")
    correction_df = make_dataframe(
        spark,
        "order_lines",
        [line(9, "fix", "2011-11-09", 1), line(9, "other month", "2011-10-09", 1)],
    )
    archive.reload_month(correction_df, "2011-11")
    after = files_by_month(tmp_path / "lines")
    assert [month for month in before if before[month] != after[month]] == ["2011-11"]
    assert [row.order_id for row in archive.read("2011-11").collect()] == ["fix"]

    archive.reload_month(correction_df, "2011-06")
    assert archive.read("2011-06").isEmpty() and archive.read().count() == 10


def test_incremental_load_preserves_earlier_months_and_quarantined_rows(
    spark, tmp_path
):
    archive = OrderArchive(spark, str(tmp_path))
    jan_batch, feb_batch = (
        [line(1, day, day, 5), line(None, day, day, 5)]
        for day in ("2011-01-02", "2011-02-02")
    )
    for batch in (jan_batch, feb_batch, feb_batch):
        archive.load(make_dataframe(spark, "order_lines", batch))
    assert sorted(archive.read().drop("year_month").collect()) == [
        jan_batch[0],
        feb_batch[0],
    ]
    assert archive.quarantined().orderBy("order_id").collect() == [
        jan_batch[1],
        feb_batch[1],
    ]


def test_ingest_does_not_checkpoint_raw_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "customer_id,order_id,order_date,quantity,price,total\nbad\n"
    )
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as mock_checkpoint:
        assert (
            exports.ingest_exports(
                spark, str(tmp_path / "a.csv"), str(tmp_path / "out")
            ).rejected.count()
            == 1
        )
    assert not any(
        "line_text" in call.args[0].columns for call in mock_checkpoint.call_args_list
    )


def test_snapshot_rebuild_leaves_other_partitions_unchanged(spark, tmp_path):
    options = {"output_dir": str(tmp_path / "out"), "last_month": "2011-11"}
    trends.rolling_snapshots(
        spark, write_tables(tmp_path / "old", order_lines=EIGHT_CUSTOMERS), **options
    )
    before = files_by_month(tmp_path / "out/snapshots")
    corrected_dir = write_tables(
        tmp_path / "new",
        order_lines=[*EIGHT_CUSTOMERS, line(2, "late", "2011-10-03", 7)],
    )
    snapshots_df = trends.rolling_snapshots(
        spark, corrected_dir, first_month="2011-11", **options
    )
    after = files_by_month(tmp_path / "out/snapshots")
    assert [month for month in before if before[month] != after[month]] == ["2011-11"]
    sums = collect_by_key(
        snapshots_df.filter("customer_id = 2"), "year_month", "total_sum"
    )
    assert (sums["2011-10"], sums["2011-11"]) == (50, 57)
