"""Logistic regression on sparse features, without standardisation.

MLlib standardises features during optimisation even when standardisation is disabled. When feature scales deliberately
differ by orders of magnitude, it stops far from the optimum. This module runs L-BFGS on the values as given: the rows
stay cached on the cluster, and each iteration is one pass that aggregates the loss and gradient.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays

LBFGS_HISTORY_SIZE = 10

# Each entry is 32 bits: an 18-bit column index and a 14-bit fixed-point value below 8, in units of 1/2048.
COLUMN_BITS, _VALUE_UNIT = 18, 2048

_BLOCK_BYTES = 1 << 19

# Per-task gradients are aggregated in this many slices. At 256 KiB each, the driver JVM can free them promptly.
_SLICES = 8
_SLICE_SCHEMA = "slice bigint, slopes binary, error double, loss double"

# The bias is the weight of a constant feature with this value, comparable in scale to a row's other features combined.
_CONSTANT = 10.0


class SolverSettings(NamedTuple):
    """L2 penalty on the summed loss, maximum number of passes, and tolerance on the predicted relative loss decrease."""

    l2: float
    passes: int
    tolerance: float


def pack_sparse_rows(
    offsets: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Encode each row of a sparse matrix as one binary value."""
    entries = np.rint(values * _VALUE_UNIT).astype(
        "<u4"
    ) << COLUMN_BITS | columns.astype("<u4")
    return arrays.binary_array(entries.view(np.uint8), offsets * entries.itemsize).cast(
        pa.binary()
    )


def _unpack_sparse_rows(
    packed_rows: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed rows into offsets, column indices and values, which are still scaled by ``_VALUE_UNIT``."""
    data, byte_offsets = arrays.to_byte_buffer(packed_rows)
    entries = data.view("<u4")
    columns = entries & (1 << COLUMN_BITS) - 1
    values = entries >> COLUMN_BITS
    return (
        byte_offsets // entries.itemsize,
        columns.astype(np.intp),
        values.astype(np.float32),
    )


def _sum_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one slice's partial results in task order, so that floating-point rounding is deterministic."""
    if batches := list(batches):
        partials = pa.concat_batches(batches).sort_by("task").to_pydict()
        gradient = sum(
            np.frombuffer(part, np.float32).astype(float) for part in partials["slopes"]
        )
        totals = {
            "slopes": [gradient.tobytes()],
            "error": [sum(partials["error"])],
            "loss": [sum(partials["loss"])],
        }
        yield pa.record_batch({"slice": partials["slice"][:1], **totals})


def _compute_gradient_and_loss(
    train_df: DataFrame, weights: np.ndarray, bias: float
) -> tuple[np.ndarray, float, float]:
    """Return the weight gradient, the bias gradient and the loss."""
    # In float32, the weights and gradient fit in the CPU cache, which makes random access several times faster.
    broadcast_weights = train_df.sparkSession.sparkContext.broadcast(
        (weights / _VALUE_UNIT).astype(np.float32)
    )

    def compute_partition_gradient(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = np.zeros(1 << COLUMN_BITS, np.float32)
        bias_gradient = 0.0
        loss = 0.0
        for block in (
            batch[part]
            for batch in batches
            for part in arrays.text_blocks(batch["entries"], _BLOCK_BYTES)
        ):
            labels = block["label"].to_numpy()
            sample_weights = block["weight"].to_numpy()
            offsets, columns, values = _unpack_sparse_rows(block["entries"])
            log_odds = (
                arrays.sum_segments(
                    values * broadcast_weights.value.take(columns), offsets
                )
                + bias
            )
            residuals = sample_weights * ((1 + np.tanh(log_odds / 2)) / 2 - labels)
            np.add.at(
                gradient,
                columns,
                values * residuals.astype(np.float32).repeat(np.diff(offsets)),
            )
            bias_gradient = bias_gradient + residuals.sum()
            loss = loss + sample_weights @ (
                np.logaddexp(0, log_odds) - labels * log_odds
            )
        for slice_id, gradient_slice in enumerate(np.split(gradient, _SLICES)):
            sums = {
                "slice": [slice_id],
                "slopes": [gradient_slice.tobytes()],
                "error": [bias_gradient],
                "loss": [loss],
            }
            yield pa.record_batch({**sums, "task": [TaskContext.get().partitionId()]})

    partials = train_df.mapInArrow(
        compute_partition_gradient, f"{_SLICE_SCHEMA}, task bigint"
    ).repartitionById(_SLICES, F.expr("int(slice)"))
    try:
        _, gradient_slices, bias_gradients, losses = zip(
            *sorted(partials.mapInArrow(_sum_slice, _SLICE_SCHEMA).collect())
        )
    finally:
        broadcast_weights.destroy()
    return (
        np.frombuffer(b"".join(gradient_slices)) / _VALUE_UNIT,
        bias_gradients[0],
        losses[0],
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by L-BFGS two-loop recursion over recent (step, gradient delta) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def fit(
    train_df: DataFrame, scales: np.ndarray, settings: SolverSettings
) -> tuple[np.ndarray, float]:
    """Return the weights and unregularised bias that minimise the loss, with each feature multiplied by its scale.

    ``train_df`` has ``label``, ``weight`` and ``entries`` from :func:`pack_sparse_rows`. It should be a sample of
    bounded size and partition count. Gradients are aggregated on the executors, so the driver receives one per pass.
    """
    penalty = np.append(np.full(len(scales), settings.l2), 0)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    (weights, step, gradient), loss = np.zeros((3, len(penalty))), np.inf
    train_df.persist()
    try:
        for _ in range(settings.passes):
            new_weights = weights + step
            weight_gradient, bias_gradient, new_loss = _compute_gradient_and_loss(
                train_df, new_weights[:-1] * scales, new_weights[-1] * _CONSTANT
            )
            new_gradient = (
                np.append(weight_gradient * scales, bias_gradient * _CONSTANT)
                + penalty * new_weights
            )
            new_loss += penalty @ new_weights**2 / 2
            if new_loss < loss:
                if step @ (new_gradient - gradient) > 0:
                    history.append((step, new_gradient - gradient))
                weights, loss, gradient, step = (
                    new_weights,
                    new_loss,
                    new_gradient,
                    _lbfgs_direction(new_gradient, history),
                )
            else:
                step = step / 3
            if -step @ gradient <= settings.tolerance * loss:
                break
    finally:
        train_df.unpersist()
    return weights[:-1], float(weights[-1] * _CONSTANT)
