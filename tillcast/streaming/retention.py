"""Incremental updates to the cohort retention matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.amounts import net_sum, ratio
from tillcast.operators.cohorts import (
    CELL_KEYS,
    first_month_value,
    first_purchase_cohort,
)
from tillcast.operators.spend import monthly_spend
from tillcast.sources.partitioned_table import BUCKETS
from tillcast.streaming.job import StreamJob
from tillcast.workspace import materialize


class CohortRetentionStream(StreamJob):
    """Updates the matrix by retracting each affected customer's previous contribution and adding the current one.

    If a late-arriving line moves a customer to an earlier cohort, no stale counts remain, and empty cells are deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, num_partitions: int = BUCKETS):
        super().__init__(spark, folder, num_partitions)
        monthly_schema = "customer_id bigint, month date, spend decimal(28,2)"
        self._months = self._table("months", monthly_schema, "customer_id", "month")
        self._matrix = self._table(
            "matrix",
            "cohort date, gap_month int, customers bigint, spend decimal(28,2)",
            *CELL_KEYS,
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return monthly_spend(stream_df)

    def absorb(self, updates_df: DataFrame, batch_id: str) -> None:
        def compute_contributions(monthly_df: DataFrame, sign: int) -> DataFrame:
            signed_cols = {"customers": F.lit(sign), "spend": F.col("spend") * sign}
            return first_purchase_cohort(monthly_df).withColumns(signed_cols)

        # Update the matrix first, because its delta depends on the monthly spend from before this batch.
        previous_df = materialize(
            self._months.read(matching=updates_df.select("customer_id"))
        )
        current_df = previous_df.join(
            updates_df, self._months.keys, "left_anti"
        ).unionByName(updates_df)
        delta_df = compute_contributions(current_df, 1).unionByName(
            compute_contributions(previous_df, -1)
        )
        sums = [F.sum("customers").alias("customers"), net_sum("spend").alias("spend")]
        self._matrix.merge(
            batch_id,
            delta_df.groupBy(*CELL_KEYS).agg(*sums),
            sums,
            remove=F.col("customers") == 0,
        )
        self._months.upsert(batch_id, updates_df)

    def result(self) -> DataFrame:
        return self._matrix.read().withColumn(
            "retention", ratio("customers", first_month_value("customers"))
        )
