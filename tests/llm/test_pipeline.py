"""End-to-end pipeline tests on a corpus with a synthetic test case for each stage."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.faults import SimulatedCrash, stop_before_publishing
from tests.llm.texts import documents, library, make_edge_case_rows, prose, split_words
from tillcast.session import create_small_dataframe


def write_corpus(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return docs


def test_pipeline_handles_injected_cases_and_resumes_after_crash(
    spark, tmp_path, byte_file
):
    # The insult and email address are synthetic.
    toxic = {1000 + n: f"{prose(100 + n)} grubwort grubworts" for n in range(8)}
    low_quality, near_duplicate = prose(200).replace(" ", " ## "), prose(5).capitalize()
    injected = {
        2000: low_quality,
        2001: near_duplicate,
        2002: f"{prose(201)} x@mail.test",
    }
    rows = [
        *make_edge_case_rows(),
        *[
            (doc_id, text, "en", "web")
            for doc_id, text in {**toxic, **injected}.items()
        ],
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id, *_ in rows if doc_id != 1007]
    docs = write_corpus(spark, tmp_path, rows, labels)
    output_dir = tmp_path / "out"

    with stop_before_publishing("toxicity"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    with mock.patch.object(
        corpus_pipeline.quality, "drop_poor", side_effect=SimulatedCrash
    ):
        pieces = (
            corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
            .orderBy("piece")
            .collect()
        )

    stages = [
        docs,
        *[
            spark.read.parquet(str(output_dir / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ],
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    ids_by_stage = [{row.doc_id for row in stage.collect()} for stage in stages]
    short_ids = {doc_id for doc_id, text, *_ in rows if len(split_words(text)) < 20}
    duplicate_id = max(doc_id for doc_id, text, *_ in rows if text == prose(0))
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{*short_ids, 2000}, set(toxic), {duplicate_id, 2001}, set()]

    assert len(retained_docs := stages[-1].collect()) == len(ids_by_stage[-1])
    for doc in retained_docs:
        tokens = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc.doc_id), "<u4"
        ).tolist()
        assert library(byte_file).decode(tokens[:-1]) == doc.text and tokens[-1] == 0
        assert doc.n_chars == len(doc.text) and doc.text.endswith("[EMAIL]") == (
            doc.doc_id == 2002
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
