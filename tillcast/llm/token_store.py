"""Parquet storage for token ids, laid out for selective reads of one document, a token range or the metadata.

A store is a directory with two tables. ``tokens`` has one file per shard (a ``doc_id`` range), with token ids in a list
column. ``shards`` holds each shard's global token offset. It is nested inside ``tokens`` under a name that Parquet
readers skip, so a single rename publishes both tables, and an interrupted write is safe to retry.
Rows are sorted, so row group statistics and page indexes prune a read to a few pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import workspace
from tillcast.llm import arrays, tokens
from tillcast.llm.corpus import text_or_empty
from tillcast.operators.lookups import broadcast_if_small
from tillcast.session import distribute_package

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, shard_end bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_docs bigint, first bigint, end bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet file layout. ``encoding`` is either ``dictionary`` (more compact for token ids) or ``delta``."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 1 << 20
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be dictionary or delta, got {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. Format v2 delta-encodes integers when dictionary encoding is disabled."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a published token store."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return ``shard, n_docs`` and each shard's global token range, from ``first`` to ``end`` (exclusive)."""
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(
            f"{self.folder}/tokens/_shards"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``. Filters on ``doc_id`` skip pages, and ``ids`` is pruned if unused."""
        return self._located(self._rows())

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return the rows of :meth:`documents` that overlap the token range ``[start, end)``, clipped to that range."""
        overlapping_df = self.shards().filter(
            (F.col("first") < end) & (F.col("end") > start) & F.lit(start < end)
        )
        low, high = overlapping_df.agg(
            F.min(F.struct("shard", "first")), F.max(F.struct("shard", "first"))
        ).first()
        if low is None:
            return self.documents().filter(F.lit(False))
        shard = F.col("shard")
        start_filter = (shard > low.shard) | (shard == low.shard) & (
            F.col("shard_end") > start - low.first
        )
        end_filter = (shard < high.shard) | (shard == high.shard) & (
            F.col("shard_start") < end - high.first
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        docs = self._located(self._rows().filter(start_filter & end_filter))
        return docs.select(
            "doc_id",
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _located(self, tokens_df: DataFrame) -> DataFrame:
        return tokens_df.join(broadcast_if_small(self.shards()), "shard").select(
            "doc_id",
            (F.col("first") + F.col("shard_start")).alias("start"),
            (F.col("shard_end") - F.col("shard_start")).alias("n_tokens"),
            "ids",
        )


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    eos_id: int,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize the documents, append ``eos_id`` to each, and write them in ascending ``doc_id`` order.

    A null or empty text yields only the EOS token. Null ids sort first, and rows with duplicate ids are all kept,
    ordered by text hash. Other columns are ignored. Empty input produces an empty store. Texts are shuffled once.
    Fails if ``output_dir`` already contains a published store. Files left by an interrupted write are ignored.
    """
    spark = docs.sparkSession
    path = f"{output_dir}/tokens"
    if workspace.exists(spark, path):
        raise AnalysisException(f"The token store {path} already exists")
    distribute_package(spark)
    tokenizer_bc = tokens.broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for block in arrays.text_blocks(batch["text"], tokens.ENCODE_BYTES):
                ids, offsets = tokens.encode_with_eos(
                    tokenizer_bc.value, batch["text"][block], eos_id
                )
                key_cols = {name: batch[name][block] for name in ("doc_id", "shard")}
                offset_cols = {
                    "shard_start": tokens_written + offsets[:-1],
                    "shard_end": tokens_written + offsets[1:],
                }
                yield pa.record_batch(
                    {**key_cols, **offset_cols, "ids": arrays.list_array(ids, offsets)}
                )
                tokens_written += len(ids)

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    encoded_df = sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_shard, _TOKENS_SCHEMA
    )
    encoded_df.write.options(**layout.writer_options()).parquet(
        staging_path := workspace.make_staging_path(path)
    )

    by_shard = spark.read.schema(_TOKENS_SCHEMA).parquet(staging_path).groupBy("shard")
    sizes_df = by_shard.agg(F.count("*").alias("n_docs"), F.max("shard_end").alias("n"))
    end_offset = F.sum("n").over(Window.orderBy("shard"))
    shards_df = sizes_df.select(
        "shard",
        "n_docs",
        (end_offset - F.col("n")).alias("first"),
        end_offset.alias("end"),
    )
    shards_df.write.parquet(f"{staging_path}/_shards")
    workspace.publish(spark, staging_path, path)
    return TokenStore(spark, output_dir)
