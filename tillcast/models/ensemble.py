"""Score with trained fold models and report their validation metrics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.models.shards import Encoder, EnsembleMember, as_matrix
from tillcast.models.stopping import LearningCurve, mean_best_auc, probability
from tillcast.operators.metrics import cv_auc_summary
from tillcast.operators.preprocess import assemble_vector, require_columns
from tillcast.session import distribute_package, create_small_dataframe

# Scoring a tree takes dozens of NumPy calls regardless of row count, so score in batches of about this many bytes.
BLOCK_BYTES = 16 << 20


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive record batches until they reach ``BLOCK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class Model(Protocol):
    """A trained model."""

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of each encoded row in fixed-point ticks."""


@dataclass(frozen=True)
class Ensemble:
    """Equally weighted models over the same features. Size is bounded by the training settings and category counts."""

    features: tuple[str, ...]
    encode: Encoder
    models: Mapping[EnsembleMember, Model]
    _shared: dict[str, Broadcast] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def shared(self, spark: SparkSession) -> Broadcast[Ensemble]:
        """Return the ensemble as a broadcast variable, created once per Spark application."""
        sc = spark.sparkContext
        if sc.applicationId not in self._shared:
            distribute_package(spark)
            self._shared[sc.applicationId] = sc.broadcast(replace(self))
        return self._shared[sc.applicationId]

    def predict(self, vectors: pa.Array) -> pa.Array:
        """Return the mean probability across all models for each feature vector."""
        inputs = self.encode(as_matrix(vectors, len(self.features)))
        return pa.array(
            sum(probability(model.log_odds(inputs)) for model in self.models.values())
            / len(self.models)
        )

    def probability(self, spark: SparkSession, vectors: Column) -> Column:
        """Apply :meth:`predict` to a column of feature vectors as an Arrow UDF."""
        broadcast_ensemble = self.shared(spark)

        def predict(batch: pa.Array) -> pa.Array:
            return broadcast_ensemble.value.predict(batch)

        return F.arrow_udf(predict, "double")(vectors)

    def score(
        self,
        df: DataFrame,
        keep: Sequence[str] = ("customer_id",),
        output_col: str = "probability",
    ) -> DataFrame:
        """Return the ``keep`` columns and the mean probability across all models, without a shuffle."""
        require_columns(df, self.features)
        broadcast_ensemble = self.shared(df.sparkSession)

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches):
                yield batch.drop_columns("_vector").append_column(
                    output_col, broadcast_ensemble.value.predict(batch["_vector"])
                )

        schema = StructType(
            [*df.select(*keep).schema, StructField(output_col, DoubleType())]
        )
        return df.select(
            *keep, assemble_vector(self.features).alias("_vector")
        ).mapInArrow(predict, schema)


@dataclass(frozen=True)
class CrossValidation:
    """An ensemble and its training table. ``fold_columns`` maps each variant to its seed's index in ``folds``.

    ``resumed_after`` holds the number of steps restored for each model that an earlier run left unfinished.
    """

    ensemble: Ensemble
    curves: Mapping[EnsembleMember, LearningCurve]
    table: DataFrame
    fold_columns: Mapping[int, int]
    resumed_after: Mapping[EnsembleMember, int]

    def out_of_fold(self) -> DataFrame:
        """Return the out-of-fold probability for each variant and training customer."""
        broadcast_ensemble = self.ensemble.shared(self.table.sparkSession)
        fold_columns = dict(self.fold_columns)

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ensemble = broadcast_ensemble.value
            for batch in _coalesce_batches(batches):
                inputs = ensemble.encode(
                    as_matrix(batch["features"], len(ensemble.features))
                )
                folds = as_matrix(batch["folds"], max(fold_columns.values()) + 1)
                for member, model in ensemble.models.items():
                    valid_indices = np.flatnonzero(
                        folds[:, fold_columns[member.variant_no]] == member.fold_no
                    )
                    yield pa.record_batch(
                        {
                            "variant_no": np.full(
                                len(valid_indices), member.variant_no, np.int32
                            ),
                            "customer_id": batch["customer_id"].take(valid_indices),
                            "label": batch["label"].take(valid_indices),
                            "fold_no": np.full(
                                len(valid_indices), member.fold_no, np.int32
                            ),
                            "probability": probability(
                                model.log_odds(inputs[valid_indices])
                            ),
                        }
                    )

        schema = "variant_no int, customer_id bigint, label int, fold_no int, probability double"
        return self.table.mapInArrow(predict, schema)

    def mean_auc(self, variant_no: int) -> float | None:
        """Return a variant's mean best validation AUC over the folds that contain both classes."""
        return mean_best_auc(
            curve
            for member, curve in self.curves.items()
            if member.variant_no == variant_no
        )

    def auc_report(self) -> DataFrame:
        """Return the best-step AUC per variant and fold, with each variant's mean and pooled out-of-fold AUC."""
        return cv_auc_summary(self.out_of_fold(), ["variant_no"])

    def learning_curves(self) -> DataFrame:
        """Return every model's accuracy and validation AUC after each 0-based ``step_no``."""
        rows = [
            (*member, step, *point, step == curve.best)
            for member, curve in self.curves.items()
            for step, point in enumerate(curve.points)
        ]
        schema = (
            "variant_no int, fold_no int, step_no int, "
            "train_accuracy double, valid_accuracy double, valid_auc double, is_best boolean"
        )
        return create_small_dataframe(self.table.sparkSession, rows, schema)
