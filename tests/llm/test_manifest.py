"""Test the Merkle manifest against a Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import texts
from tillcast.llm import jobs, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *[
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        ]
    )


def reference_merkle_tree(leaves):
    """Return the Merkle root and the proof path for each leaf."""
    paths, level, leaves_per_node = [[] for _ in leaves], leaves, 1
    while len(level) > 1:
        for leaf_index, path in enumerate(paths):
            pos = leaf_index // leaves_per_node
            path.append(
                (
                    "".join(level[pos - pos % 8 : pos]),
                    "".join(level[pos + 1 : pos - pos % 8 + 8]),
                )
            )
        level, leaves_per_node = [
            digest(*level[i : i + 8]) for i in range(0, len(level), 8)
        ], leaves_per_node * 8
    return level[0], paths


def reference_manifest(rows):
    """Return ``(row, leaf, subroot, root, path)`` for each ``(doc_id, text, lang, source, n_chars)`` row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], reference_leaf_hash(*row))
    ):
        rows_by_lang[row[2]].append(row)
    languages = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        reference_merkle_tree([reference_leaf_hash(*row) for row in rows_by_lang[lang]])
        for lang in languages
    ]
    root, upper_paths = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row, reference_leaf_hash(*row), subroot, root, path + upper_path)
        for lang, (subroot, paths), upper_path in zip(languages, trees, upper_paths)
        for row, path in zip(rows_by_lang[lang], paths)
    ]


def make_docs_with_lengths(session, rows):
    return texts.documents(session, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def assert_matches_reference(docs, manifest_df):
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").collect()
    actual = [
        (*entry[:4], [tuple(step) for step in entry.path])
        for entry in manifest_df.collect()
    ]
    assert texts.rows_equal(
        actual, [(row[0], *rest) for row, *rest in reference_manifest(rows)]
    )


def test_proofs_match_reference_for_edge_case_rows_and_languages(spread_out):
    languages = ["", "Z", "é", "\uffff", "😀", "a", "b", "c"]
    rows = [
        *texts.make_edge_case_rows(),
        (1, "shares its id", "en", ""),
        (None, "", "en", ""),
    ]
    rows += [(5, None, lang, None) for lang in languages]
    docs = make_docs_with_lengths(spread_out, rows).withColumns(
        {name: F.lit(1) for name in ("leaf", "node", "tree", "rank")}
    )
    assert_matches_reference(docs, manifest.build_manifest(docs))


@pytest.mark.parametrize("block_levels", [1, 3])
def test_boundary_tree_sizes_match_reference_regardless_of_block_levels(
    spread_out, monkeypatch, block_levels
):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    sizes = [1, 2, 8, 9, 64, 65, 512, 513]
    docs = make_docs_with_lengths(
        spread_out,
        [(n, f"text {n}", f"l{size}", "web") for size in sizes for n in range(size)],
    )
    assert_matches_reference(docs, manifest.build_manifest(docs))


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    (entry,) = manifest.build_manifest(
        make_docs_with_lengths(spark, [(1, "one", "en", "web")])
    ).collect()
    assert (
        entry.leaf
        == entry.subroot
        == entry.root
        == reference_leaf_hash(1, "one", "en", "web", 3)
        and entry.path == []
    )
    assert manifest.build_manifest(make_docs_with_lengths(spark, [])).collect() == []


def test_only_modified_rows_fail_verification(spark):
    docs = make_docs_with_lengths(
        spark,
        [
            (n, [None, "", "a text"][n % 3], ["en", "de"][n % 2], "web")
            for n in range(30)
        ],
    )
    received_df = docs.withColumn(
        "got", F.when(F.col("doc_id") < 6, "").otherwise(F.col("text"))
    )
    entries = manifest.verify_received(received_df, {"text": "got"}).collect()
    assert sorted(entry.doc_id for entry in entries if not entry.verified) == [
        0,
        2,
        3,
        5,
    ]
    assert (
        all(entry.verified == (entry.folded_root == entry.root) for entry in entries)
        and len(entries) == 30
    )


def test_stored_manifest_has_valid_proof_for_every_document(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest_df = jobs.dataset_manifest(spark, data_dir)
    assert_matches_reference(docs, manifest_df)
    is_valid_proof = manifest.fold(manifest.leaf_hash(), F.col("path")) == F.col("root")
    assert (
        docs.join(manifest_df, "doc_id").filter(is_valid_proof).count() == docs.count()
    )
