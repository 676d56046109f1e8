"""From raw documents to packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns. The first stage drops null and empty texts and the third drops duplicate rows; empty input produces empty
output. See the operators in :mod:`tillcast.llm` for details.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import workspace
from tillcast.llm import jobs, near_duplicates, packing, pii, quality
from tillcast.llm.corpus import read_documents
from tillcast.llm.tokens import tokenizer_path
from tillcast.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules for their language and source.

    Null and empty texts are dropped, and a null language or source forms its own group. Texts are never truncated.
    Duplicate rows get the same result, thresholds are inclusive, and extra columns pass through regardless of name.
    """
    return quality.drop_poor(docs)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep the documents it scores as non-toxic.

    Texts are scored in full, null is treated as empty, and a score of exactly 0.5 counts as toxic. Duplicate rows get
    the same result. Rows with a null id are scored but excluded from training. Extra columns pass through regardless
    of name.
    """
    return jobs.toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Texts are compared in full, and those without words form one group. A row with a null id is kept only if its group
    has no non-null id. Ties between duplicate rows are broken by the remaining columns. Extra columns pass through
    regardless of name.
    """
    return near_duplicates.deduplicate_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, then recompute ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, runtime is linear in text length, and duplicate rows are masked identically.
    Overlapping spans are merged into the first. Extra columns pass through regardless of name.
    """
    return pii.sanitise(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, their checksum and its position in a training sequence.

    A null or empty text yields only the end-of-text token, and long texts are split into pieces. Duplicate rows and
    rows with a null id are all packed. Extra columns are dropped.
    """
    pieces = packing.split_into_pieces(docs, tokenizer_path(jobs.BYTE_TOKENIZER))
    return packing.pack(pieces).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", drop_poor_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result to Parquet and reading it back for the next.

    Rerunning with the same ``output_dir`` after an interruption resumes after the last completed stage.
    """
    job_dir = workspace.resolve_job_folder(spark, "corpus", output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not workspace.exists(spark, f"{job_dir}/{name}"):
            staging_path = workspace.make_staging_path(f"{job_dir}/{name}")
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            workspace.publish(spark, staging_path, f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for every stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
