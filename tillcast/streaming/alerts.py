"""Alerts for customers whose running monthly spend exceeds the threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.defaults import SPEND_THRESHOLD
from tillcast.functions.amounts import Amount, exceeds, net_sum
from tillcast.functions.months import month_key
from tillcast.operators.history import attributable_lines
from tillcast.operators.ranking import running_totals
from tillcast.sources.partitioned_table import BUCKETS
from tillcast.streaming.job import StreamJob

_CUSTOMER_MONTH_KEY = ("customer_id", "year_month")


def find_first_crossings(spend_df: DataFrame, threshold: Amount) -> DataFrame:
    """Return each customer-month's first threshold crossing (null if none) and final spend.

    A single customer-month can contain any number of order timestamps, so the running sum is distributed.
    """
    running_spend = F.col("spend_before") + F.col("spend")
    crossing = F.min(
        F.when(
            exceeds(running_spend, threshold),
            F.struct("order_date", running_spend.alias("running")),
        )
    )
    return (
        running_totals(spend_df, ["order_date"], ["spend"], _CUSTOMER_MONTH_KEY)
        .groupBy(*_CUSTOMER_MONTH_KEY)
        .agg(
            crossing["order_date"].alias("crossed_at"),
            crossing["running"].alias("spend_at_crossing"),
            net_sum("spend").alias("final_spend"),
        )
        .withColumn("still_above", exceeds("final_spend", threshold))
    )


class ThresholdAlertStream(StreamJob):
    """Tracks spend per customer and order timestamp, and recomputes alerts for the customer-months in each batch.

    A late-arriving line or refund can therefore change an alert's timestamp or retract the alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Amount = SPEND_THRESHOLD,
        num_partitions: int = BUCKETS,
    ):
        super().__init__(spark, folder, num_partitions)
        self._threshold = threshold
        spend_schema = "customer_id bigint, year_month string, order_date timestamp_ntz, spend decimal(28,2)"
        self._instants = self._table(
            "instants",
            spend_schema,
            *_CUSTOMER_MONTH_KEY,
            "order_date",
            month="year_month",
        )
        alerts_schema = (
            "customer_id bigint, year_month string, crossed_at timestamp_ntz, spend_at_crossing decimal(28,2), "
            "final_spend decimal(28,2), still_above boolean"
        )
        self._alerts = self._table(
            "alerts", alerts_schema, *_CUSTOMER_MONTH_KEY, month="year_month"
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return (
            attributable_lines(stream_df)
            .groupBy("customer_id", "order_date")
            .agg(net_sum("total").alias("spend"))
        )

    def absorb(self, updates_df: DataFrame, batch_id: str) -> None:
        updates_df = updates_df.withColumn("year_month", month_key("order_date"))
        self._instants.upsert(batch_id, updates_df)
        spend_df = self._instants.read(
            matching=updates_df.select(*_CUSTOMER_MONTH_KEY).distinct()
        )
        self._alerts.upsert(
            batch_id,
            find_first_crossings(spend_df, self._threshold),
            remove=F.col("crossed_at").isNull(),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
