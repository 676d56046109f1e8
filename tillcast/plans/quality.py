"""Data quality jobs that validate order lines, rosters and score files before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import SPEND_THRESHOLD, TARGET_MONTH, TRAILING_MONTHS
from tillcast.functions.amounts import Amount
from tillcast.operators import quality
from tillcast.operators.labels import late_label_changes
from tillcast.sources.csv_quotes import find_quote_faults
from tillcast.sources.tables import (
    FULL_ROSTER,
    ORDER_CSV_LINES,
    ORDER_LINES,
    RECENT_ROSTER,
    SAVED_SCORES,
)


def order_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys and amounts, refunds, mismatched totals, duplicates and late-arriving lines per month."""
    return quality.line_quality(ORDER_LINES.read(spark, data_dir))


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that distort purchase frequency: inconsistently formatted, or spanning customers or months."""
    return quality.order_id_conflicts(ORDER_LINES.read(spark, data_dir))


def csv_quote_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the first quoting error in each CSV export, so that malformed files can be rejected before loading."""
    return find_quote_faults(ORDER_CSV_LINES.read(spark, data_dir))


def late_line_label_changes(
    spark: SparkSession, data_dir: str, *, threshold: Amount = SPEND_THRESHOLD
) -> DataFrame:
    """Find labels changed by late-arriving order lines after month end, so that their snapshots can be rebuilt."""
    return late_label_changes(ORDER_LINES.read(spark, data_dir), threshold)


def roster_reconciliation(
    spark: SparkSession, data_dir: str, *, target_month: str = TARGET_MONTH
) -> DataFrame:
    """Reconcile the full and recent rosters against the customers eligible for scoring."""
    rosters = {
        "full": (FULL_ROSTER.read(spark, data_dir), None),
        "recent": (RECENT_ROSTER.read(spark, data_dir), TRAILING_MONTHS),
    }
    return quality.reconcile_rosters(
        ORDER_LINES.read(spark, data_dir), target_month, rosters
    )


def score_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each saved score file for invalid values, duplicate or conflicting customer scores, and roster coverage."""
    return quality.audit_score_files(
        SAVED_SCORES.read(spark, data_dir), FULL_ROSTER.read(spark, data_dir)
    )
