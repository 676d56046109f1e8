"""Test that scoring coalesces Spark's Arrow batches into blocks of bounded byte size."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tillcast.models.ensemble import (
    BLOCK_BYTES,
    CrossValidation,
    Ensemble,
    _coalesce_batches,
)
from tillcast.models.shards import EnsembleMember
from tillcast.models.stopping import probability


def test_model_is_called_once_for_multiple_batches(spark):
    row_counter = SimpleNamespace(log_odds=np.cumsum)
    columns = [
        "id AS customer_id",
        "0 AS label",
        "1D AS x",
        "array(1D) AS features",
        "array(1) AS folds",
    ]
    df = spark.range(25_000, numPartitions=1).selectExpr(*columns)
    ensemble = Ensemble(("x",), np.asarray, {EnsembleMember(0, 1): row_counter})
    for scored_df in (
        ensemble.score(df),
        CrossValidation(ensemble, {}, df, {0: 0}, {}).out_of_fold(),
    ):
        assert np.array_equal(
            scored_df.toArrow()["probability"], probability(np.arange(1, 25_001))
        )


def test_coalesce_batches_preserves_row_order_and_flushes_at_size_limit():
    table = pa.table({"id": np.arange(5 * BLOCK_BYTES // 16)})
    blocks = list(_coalesce_batches(table.to_batches(BLOCK_BYTES // 16)))
    assert [block.nbytes for block in blocks] == [
        BLOCK_BYTES,
        BLOCK_BYTES,
        BLOCK_BYTES // 2,
    ]
    assert pa.Table.from_batches(blocks) == table and not list(_coalesce_batches([]))
