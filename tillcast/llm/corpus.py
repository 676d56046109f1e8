"""Corpus table readers and column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id, turn, role, text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(fold: int) -> Column:
    """Return whether a row is in the given fold, by the CRC-32 of its decimal ``doc_id``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def row_key() -> Column:
    """Return a composite key that distinguishes documents even with null or repeated ids. Only duplicates share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def non_text_columns_json(docs: DataFrame) -> Column:
    """Serialize all columns except ``text`` to JSON, so they can be compared and hashed regardless of type."""
    return F.to_json(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
