"""Streaming jobs that blend saved scores as they arrive and monitor their calibration against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.defaults import MODELS, SPEND_THRESHOLD
from tillcast.functions.amounts import (
    Amount,
    sum_columns,
    fill_zero,
    ratio,
    threshold_flag,
)
from tillcast.functions.months import YEAR_MONTH, month_index, month_key, month_number
from tillcast.operators.scores import (
    SCORE_FILE_KEYS,
    is_valid_probability,
    latest_scores,
    power_blend,
)
from tillcast.operators.spend import monthly_spend
from tillcast.sources.partitioned_table import BUCKETS
from tillcast.sources.tables import SAVED_SCORES
from tillcast.streaming.job import StreamJob
from tillcast.workspace import materialize

NUM_BANDS = 10

_PREDICTION_KEY = ("customer_id", "target_month")
_BAND_KEY = (*SCORE_FILE_KEYS, "band")


class ScoreBlendStream(StreamJob):
    """Tracks each model's latest valid score per customer and month, so late scores and reruns update the blend."""

    source = SAVED_SCORES
    arrival = "saved_at"

    def __init__(self, spark: SparkSession, folder: str, num_partitions: int = BUCKETS):
        super().__init__(spark, folder, num_partitions)
        schema = "customer_id bigint, target_month string, model_count int, score double, updated_at timestamp_ntz"
        self._blends = self._table(
            "blends", schema, *_PREDICTION_KEY, month="target_month"
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        model_name = F.col("model_name")
        score_struct = F.struct("saved_at", "probability")
        latest_aggs = [
            F.max(F.when(model_name == model, score_struct)).alias(model)
            for model in MODELS
        ]
        return (
            stream_df.filter(is_valid_probability() & model_name.isin(*MODELS))
            .groupBy(*_PREDICTION_KEY)
            .agg(*latest_aggs)
        )

    def absorb(self, updates_df: DataFrame, batch_id: str) -> None:
        probability_cols = {
            f"p_{model}": fill_zero(f"{model}.probability") for model in MODELS
        }
        blend_cols = {
            "model_count": sum_columns(
                F.col(model).isNotNull().cast("int") for model in MODELS
            ),
            "score": power_blend(),
            "updated_at": F.greatest(*[f"{model}.saved_at" for model in MODELS]),
        }
        self._blends.upsert(
            batch_id, updates_df.withColumns(probability_cols).withColumns(blend_cols)
        )

    def result(self) -> DataFrame:
        return self._blends.read()


class CalibrationStream(StreamJob):
    """Compares predicted probabilities, in bands of width 0.1, with the share of customers above the spend threshold.

    Scores are snapshotted when the job's folder is first used. After that, a batch updates only the bands of customers
    whose label changes: to positive after a purchase, or to negative after a refund.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scores_df: DataFrame,
        threshold: Amount = SPEND_THRESHOLD,
        num_partitions: int = BUCKETS,
    ):
        super().__init__(spark, folder, num_partitions)
        self._threshold = threshold
        band_key_schema = "target_month string, model_name string, band int"
        scores_schema = f"customer_id bigint, {band_key_schema}, probability double"
        bands_schema = f"{band_key_schema}, customers bigint, positives bigint, mean_probability double"
        self._scores = self._table(
            "scores",
            scores_schema,
            "customer_id",
            *SCORE_FILE_KEYS,
            month="target_month",
        )
        self._bands = self._table("bands", bands_schema, *_BAND_KEY)
        spend_schema = "customer_id bigint, target_month string, spend decimal(28,2)"
        self._spend = self._table(
            "spend", spend_schema, *_PREDICTION_KEY, month="target_month"
        )

        band_index = F.least(
            F.floor(F.col("probability") * NUM_BANDS), F.lit(NUM_BANDS - 1)
        )
        self._scores.upsert(
            "scores", latest_scores(scores_df).withColumn("band", band_index)
        )
        band_aggs = [
            F.count("*").alias("customers"),
            F.avg("probability").alias("mean_probability"),
        ]
        self._bands.upsert(
            "scores",
            self._scores.read()
            .groupBy(*_BAND_KEY)
            .agg(*band_aggs)
            .withColumn("positives", F.lit(0)),
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        scored_months = [
            month_number(month)
            for month in self._scores.partitions()
            if YEAR_MONTH.fullmatch(month)
        ]
        return monthly_spend(
            stream_df.filter(month_index("order_date").isin(scored_months))
        )

    def absorb(self, updates_df: DataFrame, batch_id: str) -> None:
        # Update the bands first, because their delta depends on the spend from before this batch.
        updates_df = updates_df.withColumn("target_month", month_key("month"))
        previous_df = self._spend.read(
            matching=updates_df.select(*_PREDICTION_KEY)
        ).withColumnRenamed("spend", "earlier")
        label_delta = threshold_flag("spend", self._threshold) - fill_zero(
            threshold_flag("earlier", self._threshold)
        )
        flipped_df = materialize(
            updates_df.join(previous_df, list(_PREDICTION_KEY), "left")
            .withColumn("flip", label_delta)
            .filter("flip != 0")
        )
        scored_df = flipped_df.join(
            self._scores.read(matching=flipped_df.select(*_PREDICTION_KEY)),
            list(_PREDICTION_KEY),
        )
        delta_df = scored_df.groupBy(*_BAND_KEY).agg(F.sum("flip").alias("positives"))
        passthrough_aggs = [
            F.max(name).alias(name) for name in ("customers", "mean_probability")
        ]
        self._bands.merge(
            batch_id,
            delta_df,
            [F.sum("positives").alias("positives"), *passthrough_aggs],
        )
        self._spend.upsert(batch_id, updates_df)

    def result(self) -> DataFrame:
        return self._bands.read().withColumn(
            "positive_rate", ratio("positives", "customers")
        )
