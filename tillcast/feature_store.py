"""File-based store for one copy of the transaction log and the three models' feature tables per target month.

``log/``                        order lines, in the layout defined by :mod:`tillcast.sources.order_log`
``features/<month>/<model>/``   training and scoring rows for that target month
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.defaults import (
    MODELS,
    MONTH_AHEAD,
    NETWORK,
    SPEND_THRESHOLD,
    YEAR_OVER_YEAR,
)
from tillcast.functions.amounts import Amount
from tillcast.operators import features
from tillcast.operators.lookups import union_with_tag
from tillcast.operators.preprocess import feature_profile
from tillcast.session import run_concurrently
from tillcast.sources.order_log import OrderLog
from tillcast.sources.outputs import write_table

_BUILDERS = {
    MONTH_AHEAD: features.features_expanding,
    YEAR_OVER_YEAR: features.features_year_over_year,
    NETWORK: features.features_panel,
}


class FeatureStore:
    """Feature store rooted at ``folder``. Populate it with ``log.store(lines)``; later sessions can build from it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.log = OrderLog(spark, f"{folder}/log")

    def build(
        self,
        target_month: str,
        threshold: Amount = SPEND_THRESHOLD,
        models: Sequence[str] = MODELS,
    ) -> None:
        """Build each model's feature table using only the stored log, overwriting any existing table for that month.

        Each build scans only the months needed for its features and labels, and does not shuffle the order lines.
        """
        order_log = self.log.read()

        def build_table(model: str) -> None:
            write_table(
                _BUILDERS[model](order_log, target_month, threshold).rows,
                self._path(model, target_month),
            )

        run_concurrently(self._spark, build_table, models)

    def table(self, model: str, target_month: str) -> DataFrame:
        """Read a feature table: ``customer_id, year_month, label`` followed by the model's features in order."""
        return self._spark.read.parquet(self._path(model, target_month))

    def profile(self, target_month: str, models: Sequence[str] = MODELS) -> DataFrame:
        """Compute the :func:`feature_profile` of every snapshot in the models' stored tables."""

        def profile_table(model: str) -> DataFrame:
            df = self.table(model, target_month)
            return feature_profile(
                df, df.drop(*features.KEYS, "label").columns, ["year_month"]
            )

        return union_with_tag(
            dict(zip(models, run_concurrently(self._spark, profile_table, models))),
            "model_name",
        )

    def _path(self, model: str, target_month: str) -> str:
        return f"{self._folder}/features/{target_month}/{model}"
