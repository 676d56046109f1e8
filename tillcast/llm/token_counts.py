"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive: an insert adds a document's counts, a delete subtracts them and an update does both. A batch's cost
therefore depends only on its own documents, and the corpus is never recounted. Store the output of :func:`count_tokens`
alongside the documents so that later deletes and updates do not need the old text.
"""

from __future__ import annotations

import hashlib
import uuid
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import arrays, tokens
from tillcast.llm.commits import CommitLog
from tillcast.llm.corpus import text_or_empty
from tillcast.session import create_small_dataframe

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, n_bytes bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, ``n_bytes`` and the ``tokenizer`` version (file name plus content hash).

    A null or empty text has zero tokens but still counts as a document. Requires no shuffle.
    """
    tokenizer_bc = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    version = f"{PurePosixPath(tokenizer_path).stem}@{hashlib.sha256(tokenizer_bc.value.encode()).hexdigest()[:12]}"

    def count_block_tokens(texts: pa.Array) -> pa.Array:
        return (
            tokens.library_encoder(tokenizer_bc.value)(texts)
            .value_lengths()
            .cast(pa.int64())
        )

    token_count = arrays.map_text_blocks(
        docs.sparkSession, count_block_tokens, "bigint", tokens.ENCODE_BYTES
    )
    with_bytes_df = docs.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    return with_bytes_df.withColumns(
        {"n_tokens": token_count, "tokenizer": F.lit(version)}
    )


def _signed_counts(counts_df: DataFrame, sign: int) -> DataFrame:
    measure_cols = {
        "n_docs": F.lit(1),
        "n_tokens": F.col("n_tokens"),
        "n_bytes": F.col("n_bytes"),
    }
    signed_cols = [
        (sign * F.coalesce(measure_cols[name], F.lit(0))).cast("bigint").alias(name)
        for name in MEASURES
    ]
    return counts_df.select(
        *[F.col(name).cast("string") for name in GROUP], *signed_cols
    )


def build_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Build deltas for inserted documents. Insert, update and delete deltas can be unioned into one batch."""
    return _signed_counts(counts_df, 1)


def deletes(counts_df: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from the counts they were inserted with."""
    return _signed_counts(counts_df, -1)


def build_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build deltas for documents whose text, source, language or tokenizer has changed."""
    return deletes(before_df).union(build_insert_deltas(after_df))


class TokenTotals:
    """Versioned token totals. Each batch writes a new snapshot, which becomes visible once recorded in the commit log."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._log = CommitLog(spark, base_dir)

    def commit(self, batch_id: str, deltas_df: DataFrame) -> bool:
        """Apply a batch atomically. Return False without reading any data if ``batch_id`` was already committed.

        Null sources and languages form their own groups, and duplicate rows each count. Groups whose totals reach zero
        are dropped. A batch that subtracts more than a group contains is rejected. An empty batch leaves totals unchanged.
        """
        if self._log.number_of(batch_id) is not None:
            return False
        version = self._log.length()
        totals_df = (
            self._after(version)
            .unionByName(deltas_df)
            .groupBy(*GROUP)
            .agg(*[F.sum(m).alias(m) for m in MEASURES])
        )
        snapshot_path = f"totals/{version:010d}-{uuid.uuid4().hex[:8]}"
        totals_df.filter(
            " OR ".join(f"{measure} != 0" for measure in MEASURES)
        ).write.parquet(f"{self._folder}/{snapshot_path}")
        if (
            invalid_row := self._stored(snapshot_path)
            .filter("n_docs <= 0 OR n_tokens < 0 OR n_bytes < 0")
            .first()
        ):
            raise ValueError(
                f"Batch {batch_id} deletes what was never inserted: {invalid_row.asDict()}"
            )
        self._log.append(version, batch_id, totals=snapshot_path)
        return True

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return the latest totals per group, or the snapshot written by batch ``as_of``."""
        if as_of is None:
            return self._after(self._log.length())
        if (version := self._log.number_of(as_of)) is None:
            raise KeyError(f"No batch {as_of} has been committed")
        return self._after(version + 1)

    def _after(self, num_batches: int) -> DataFrame:
        if not num_batches:
            return create_small_dataframe(self._spark, [], _TOTALS_SCHEMA)
        return self._stored(self._log.entry(num_batches - 1)["totals"])

    def _stored(self, snapshot_path: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._folder}/{snapshot_path}"
        )
