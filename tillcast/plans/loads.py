"""Jobs that load data into tables. Rerunning a job with the same ``output_dir`` resumes it or overwrites its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.defaults import LAST_SCORED_MONTH
from tillcast.functions.months import month_start
from tillcast.sources.archive import OrderArchive
from tillcast.sources.csv_files import load_transactions
from tillcast.sources.exports import ingest_lines, quarantine_lines
from tillcast.sources.tables import ORDER_CSV_LINES, ORDER_LINES, SAVED_SCORES
from tillcast.sources.upserts import (
    CurrentScoreTable,
    MonthlySpendTable,
    split_by_arrival_month,
)
from tillcast.workspace import resolve_job_folder


def ingest_order_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into a typed order-line table and quarantine invalid lines."""
    return ingest_lines(
        ORDER_CSV_LINES.read(spark, data_dir),
        resolve_job_folder(spark, "ingest", output_dir),
    ).accepted


def order_csv_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each rejected CSV line with its rejection reason so that the source data can be corrected."""
    return quarantine_lines(
        ORDER_CSV_LINES.read(spark, data_dir),
        resolve_job_folder(spark, "rejects", output_dir),
    )


def multiline_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    expected: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """The folder's ``order_lines.csv``, whose descriptions may span lines, as a typed table of ``expected`` records."""
    output_path = (
        f"{resolve_job_folder(spark, 'csv-load', output_dir)}/order_lines.parquet"
    )
    return load_transactions(
        spark, f"{data_dir}/order_lines.csv", output_path, expected
    )


def archive_order_months(
    spark: SparkSession,
    data_dir: str,
    *,
    only_month: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive order lines by calendar month, or reload the ``only_month`` partition, and return the control totals."""
    archive = OrderArchive(spark, resolve_job_folder(spark, "archive", output_dir))
    order_lines = ORDER_LINES.read(spark, data_dir)
    if only_month:
        archive.reload_month(order_lines, only_month)
    else:
        archive.load(order_lines)
    return archive.control_totals()


def monthly_spend_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_batch: str = LAST_SCORED_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert spend by customer and month: backfill lines loaded before ``first_batch``, then merge monthly batches."""
    table = MonthlySpendTable(
        spark, resolve_job_folder(spark, "monthly-spend", output_dir)
    )
    order_lines = ORDER_LINES.read(spark, data_dir)
    is_initial_load = F.col("loaded_at") < month_start(first_batch)
    table.load(f"before-{first_batch}", order_lines.filter(is_initial_load))
    for month, batch in split_by_arrival_month(
        order_lines.filter(~is_initial_load), "loaded_at"
    ).items():
        table.load(month, batch)
    return table.read()


def score_table_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert saved scores in monthly batches, keeping the latest score for each customer and model."""
    table = CurrentScoreTable(
        spark, resolve_job_folder(spark, "current-scores", output_dir)
    )
    for month, batch in split_by_arrival_month(
        SAVED_SCORES.read(spark, data_dir), "saved_at"
    ).items():
        table.load(month, batch)
    return table.read()
