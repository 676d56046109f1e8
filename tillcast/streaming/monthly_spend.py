"""Monthly spend per customer, with months that close after a grace period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.defaults import SPEND_THRESHOLD
from tillcast.functions.amounts import Amount, exceeds, net_sum
from tillcast.functions.months import day_of_next_month, month_key, month_of
from tillcast.operators.history import attributable_lines
from tillcast.sources.partitioned_table import BUCKETS
from tillcast.streaming.job import StreamJob

GRACE_DAYS = 7


class MonthlySpendStream(StreamJob):
    """Aggregates monthly spend per customer, with separate totals for lines loaded after their month has closed.

    Late lines are also written to ``late_lines`` for follow-up. Lateness is based on each line's own load time, so it
    does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Amount = SPEND_THRESHOLD,
        grace_days: int = GRACE_DAYS,
        num_partitions: int = BUCKETS,
    ):
        super().__init__(spark, folder, num_partitions)
        self._threshold = threshold
        self._grace_days = grace_days
        schema = (
            "customer_id bigint, year_month string, spend decimal(28,2), line_count bigint, "
            "late_spend decimal(28,2), late_lines bigint, over_threshold boolean"
        )
        self._months = self._table(
            "months", schema, "customer_id", "year_month", month="year_month"
        )

    def side_outputs(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        return {"late_lines": attributable_lines(stream_df).filter(self._is_late())}

    def totals(self, stream_df: DataFrame) -> DataFrame:
        is_late = self._is_late()
        return (
            attributable_lines(stream_df)
            .groupBy("customer_id", month_of("order_date").alias("month"))
            .agg(
                net_sum("total", ~is_late).alias("spend"),
                F.count_if(~is_late).alias("line_count"),
                net_sum("total", is_late).alias("late_spend"),
                F.count_if(is_late).alias("late_lines"),
            )
        )

    def absorb(self, updates_df: DataFrame, batch_id: str) -> None:
        derived_cols = {
            "year_month": month_key("month"),
            "over_threshold": exceeds("spend", self._threshold),
        }
        self._months.upsert(batch_id, updates_df.withColumns(derived_cols))

    def result(self) -> DataFrame:
        return self._months.read()

    def _is_late(self) -> Column:
        return F.col("loaded_at") >= day_of_next_month(
            "order_date", self._grace_days + 1
        )
