"""Tables maintained by idempotent batch upserts, safe across restarts and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.amounts import net_sum
from tillcast.functions.months import in_month, month_key, month_of
from tillcast.operators.scores import is_valid_probability
from tillcast.operators.spend import (
    PURCHASE_SPAN,
    line_aggregates,
    merge_partial_aggregates,
    monthly_spend,
)
from tillcast.sources.outputs import write_table
from tillcast.sources.partitioned_table import PartitionedTable


def split_by_arrival_month(df: DataFrame, arrival_col: str) -> dict[str, DataFrame]:
    """Split ``df`` into one DataFrame per calendar month of ``arrival_col``, oldest first."""
    months = (
        df.select(month_of(arrival_col).alias("month"))
        .distinct()
        .select(month_key("month"))
        .collect()
    )
    return {
        month: df.filter(in_month(arrival_col, month)) for (month,) in sorted(months)
    }


class MonthlySpendTable(PartitionedTable):
    """Spend by customer and order month. A late-arriving line updates the month of its order date."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "customer_id bigint, year_month string, spend decimal(28,2), line_count bigint, "
            "first_purchase timestamp_ntz, last_purchase timestamp_ntz, last_loaded_at timestamp_ntz"
        )
        super().__init__(
            spark,
            folder,
            schema,
            keys=["customer_id", "year_month"],
            month="year_month",
        )

    def load(self, batch_id: str, lines_df: DataFrame) -> None:
        """Merge a batch of order lines, unless ``batch_id`` has already been loaded."""
        last_loaded = F.max("loaded_at").alias("last_loaded_at")
        monthly_df = monthly_spend(
            lines_df,
            F.count("*").alias("line_count"),
            *line_aggregates(*PURCHASE_SPAN),
            last_loaded,
        )
        merge_aggs = [
            net_sum("spend").alias("spend"),
            F.sum("line_count").alias("line_count"),
            *merge_partial_aggregates(*PURCHASE_SPAN),
            F.max("last_loaded_at").alias("last_loaded_at"),
        ]
        self.merge(
            batch_id,
            monthly_df.withColumn("year_month", month_key("month")),
            merge_aggs,
        )


class CurrentScoreTable(PartitionedTable):
    """The current score per customer and model, chosen by latest month, then latest save, then highest probability.

    A rerun of an old month therefore never overwrites a newer month's score, regardless of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "customer_id bigint, model_name string, target_month string, saved_at timestamp_ntz, probability double"
        super().__init__(spark, folder, schema, keys=["customer_id", "model_name"])
        self.quarantine = f"{folder}/quarantine"

    def load(self, batch_id: str, scores_df: DataFrame) -> None:
        """Merge a batch of saved scores, writing rows with invalid probabilities to ``quarantine``."""
        if self.has(batch_id):
            return
        write_table(
            scores_df.filter(~is_valid_probability()),
            f"{self.quarantine}/batch={batch_id}",
        )
        precedence = ("target_month", "saved_at", "probability")
        latest_aggs = [
            F.max(F.struct(*precedence))[name].alias(name) for name in precedence
        ]
        self.merge(
            batch_id,
            scores_df.filter(is_valid_probability())
            .groupBy(*self.keys)
            .agg(*latest_aggs),
            latest_aggs,
        )
