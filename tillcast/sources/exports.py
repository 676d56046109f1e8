"""Ingest transaction CSV exports that may contain malformed data.

Column order varies by file and any line may be corrupt. Lines are validated independently, so a bad line never
affects the others. Each is either parsed into typed columns or quarantined with its file, line number and reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.csv_fields import (
    field_text,
    header_layout,
    parse_field,
    split_record,
)
from tillcast.operators.lookups import with_group_values
from tillcast.operators.ranking import rank_sorted_runs
from tillcast.sources.csv_records import read_lines
from tillcast.sources.outputs import write_table
from tillcast.sources.tables import TRANSACTION_SCHEMA

_COLUMNS = TRANSACTION_SCHEMA.names
_REJECT_COLUMNS = ("line_no", "line_text", "reason", "column_name")


class IngestResult(NamedTuple):
    """The accepted and rejected rows written by an ingestion run."""

    accepted: DataFrame
    rejected: DataFrame


def read_export_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Return ``file_name, line_no, line_text`` for every physical line of the files under ``folder``.

    Large files are read in parallel blocks. Line numbers are derived from per-block line counts, without a shuffle.
    """
    lines = read_lines(spark, folder, line_end)
    numbered = rank_sorted_runs(
        lines, run="block", position="position", by=["file_name"], rank="line_no"
    )
    return numbered.select("file_name", "line_no", "line_text")


def _parse_header_layouts(raw_lines: DataFrame) -> DataFrame:
    """Return the field count and column positions for each file whose header lists every column exactly once."""
    return raw_lines.filter(F.col("line_no") == 1).select(
        "file_name", *header_layout(F.col("line_text"), _COLUMNS)
    )


def _ensure_min_partitions(lines: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism if needed, since parsing is far more expensive than reading."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, "file_name", "line_no")
        if lines.rdd.getNumPartitions() < cores
        else lines
    )


def _first_failed_check(checks: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(has_failed, name) for name, has_failed in checks.items()]
    )


def classify_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns and add a rejection ``reason``, which is null for valid lines.

    The reason is the first failed check: ``header`` (absent, or not listing each column once), ``shape`` (bad quoting
    or field count), ``value`` (a malformed value) or ``missing`` (no customer or date). For the last two,
    ``column_name`` is the first invalid column. Empty fields become null.
    """
    data_lines = with_group_values(
        _ensure_min_partitions(raw_lines.filter(F.col("line_no") > 1)),
        _parse_header_layouts(raw_lines),
        ["file_name"],
    )
    text_cols = {name: F.col(f"{name}_text") for name in _COLUMNS}
    parsed_df = (
        data_lines.withColumn("fields", split_record(F.col("line_text")))
        .withColumns(
            {
                f"{name}_text": field_text(F.get("fields", f"{name}_at"))
                for name in _COLUMNS
            }
        )
        .withColumns(
            {
                field.name: parse_field(text_cols[field.name], field.dataType)
                for field in TRANSACTION_SCHEMA
            }
        )
    )
    is_well_formed = F.coalesce(
        F.array_size("fields") == F.col("field_count"), F.lit(False)
    )
    malformed_col = _first_failed_check(
        {name: text_cols[name].isNotNull() & F.col(name).isNull() for name in _COLUMNS}
    )
    missing_col = _first_failed_check(
        {name: F.col(name).isNull() for name in ("customer_id", "order_date")}
    )
    reason = _first_failed_check(
        {
            "header": F.col("field_count").isNull(),
            "shape": ~is_well_formed,
            "value": malformed_col.isNotNull(),
            "missing": missing_col.isNotNull(),
        }
    )
    invalid_col = F.when(is_well_formed, F.coalesce(malformed_col, missing_col))
    return parsed_df.select(
        *raw_lines.columns,
        *_COLUMNS,
        reason.alias("reason"),
        invalid_col.alias("column_name"),
    )


def check_line_counts(raw_lines: DataFrame, stored_df: DataFrame) -> None:
    """Raise if the stored ``lines`` counts for any ``file_name`` do not sum to that file's non-header line count."""
    expected = raw_lines.filter(F.col("line_no") > 1).select(
        "file_name", F.lit(1).alias("lines")
    )
    negated_actual = stored_df.select("file_name", -F.col("lines"))
    count_diffs = (
        expected.union(negated_actual)
        .groupBy("file_name")
        .agg(F.sum("lines").alias("lost"))
    )
    mismatch = count_diffs.filter(F.col("lost") != 0).first()
    if mismatch:
        raise RuntimeError(
            f"{mismatch.lost} lines of {mismatch.file_name} are neither accepted nor rejected"
        )


def ingest_lines(raw_lines: DataFrame, output_dir: str) -> IngestResult:
    """Write the ``outcome=accepted`` and ``outcome=quarantine`` partitions under ``<output_dir>/lines``.

    Each line is parsed and written once. A rerun overwrites both partitions.
    """
    is_rejected = F.col("reason").isNotNull()
    outcome = F.when(is_rejected, "quarantine").otherwise("accepted")
    audit_cols = {
        "line_text": F.when(is_rejected, F.col("line_text")),
        "outcome": outcome,
    }
    stored_df = write_table(
        classify_lines(raw_lines).withColumns(audit_cols),
        f"{output_dir}/lines",
        "outcome",
    )
    check_line_counts(raw_lines, stored_df.withColumn("lines", F.lit(1)))
    return IngestResult(
        accepted=stored_df.filter("outcome = 'accepted'").select(
            "file_name", "line_no", *_COLUMNS
        ),
        rejected=stored_df.filter("outcome = 'quarantine'").select(
            "file_name", *_REJECT_COLUMNS
        ),
    )


def quarantine_lines(raw_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected lines and per-file accepted counts to ``<output_dir>/audit``, and return the rejected lines."""
    reject_cols = [
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
        for name in _REJECT_COLUMNS
    ]
    audit_df = (
        classify_lines(raw_lines)
        .groupBy("file_name", *reject_cols)
        .agg(F.count("*").alias("lines"))
    )
    outcome = F.when(F.col("reason").isNotNull(), "quarantine").otherwise("accepted")
    stored_df = write_table(
        audit_df.withColumn("outcome", outcome), f"{output_dir}/audit", "outcome"
    )
    check_line_counts(raw_lines, stored_df)
    return stored_df.filter("outcome = 'quarantine'").select(
        "file_name", *_REJECT_COLUMNS
    )


def ingest_exports(
    spark: SparkSession, export_dir: str, output_dir: str
) -> IngestResult:
    """Load a folder of CSV exports into a typed table, quarantining invalid lines."""
    return ingest_lines(read_export_lines(spark, export_dir), output_dir)
