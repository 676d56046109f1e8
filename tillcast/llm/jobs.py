"""Predefined jobs that run on a directory containing the ``documents`` table. Each returns a per-document report.

When an operator's output is as large as the corpus, the report contains its digest so that runs can be compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import workspace
from tillcast.llm import (
    arrays,
    bpe,
    conversations,
    language_model,
    manifest,
    near_duplicates,
    packing,
    pii,
    quality,
    sharding,
    token_store,
    toxicity,
)
from tillcast.llm.buckets import as_hex
from tillcast.llm.corpus import in_fold, read_conversations, read_documents, read_labels
from tillcast.llm.tokens import tokenizer_path
from tillcast.sources.outputs import write_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Folds held out from training to evaluate the toxicity classifier and the language model.
TOXICITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Report each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_documents(spark, data_dir), tokenizer or tokenizer_path(BYTE_TOKENIZER)
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model trained on the documents outside the test fold."""
    return language_model.score_corpus(
        read_documents(spark, data_dir), in_fold(LANGUAGE_TEST_FOLD)
    ).scores


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it is kept, and which of its signals are outliers within its group."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "outliers"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicates.group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the documents listed in the ``labels`` table, excluding the test fold."""
    return toxicity.train(
        docs,
        read_labels(docs.sparkSession, data_dir).filter(~in_fold(TOXICITY_TEST_FOLD)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each piece's position and the CRC-32 of its token ids."""
    pieces = packing.split_into_pieces(
        read_documents(spark, data_dir), tokenizer or tokenizer_path(BYTE_TOKENIZER)
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = arrays.flattened(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a token store, then read it back to report each document's offset, length and the CRC-32 of its ids."""
    folder = workspace.resolve_job_folder(spark, "tokens", output_dir)
    tokenizer = tokenizer or tokenizer_path(WORD_TOKENIZER)
    store = token_store.write_tokens(
        read_documents(spark, data_dir), tokenizer, folder, end_id
    )
    report_schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return store.documents().mapInArrow(_with_checksums, report_schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII entity counts by kind, the SHA-256 of its entity list, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kind_names = [kind.name for kind in pii.ENTITY_KINDS]
    return pii.find_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ],
        F.sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def conversation_repairs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Repair the ``conversations`` table, write the result, and report each conversation's faults and edits."""
    repair_plan = conversations.repair(read_conversations(spark, data_dir))
    write_table(
        repair_plan.turns(),
        workspace.resolve_job_folder(spark, "conversations", output_dir),
    )
    return repair_plan.report()


def dataset_manifest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the corpus manifest, with each document's digest and inclusion proof."""
    entries = manifest.build_manifest(read_documents(spark, data_dir))
    return write_table(
        entries, workspace.resolve_job_folder(spark, "manifest", output_dir)
    )


def shard_index(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = sharding.DEFAULT_NUM_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Report each document's size, checksum, shard and slot.

    ``law`` is the balancing strategy, always ``rows`` because shards are balanced by row count. ``grown_shard`` is
    always null because adding a shard would require reassigning all rows.
    """
    index = sharding.plan_shards(read_documents(spark, data_dir), shards, seed).index
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return index.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
