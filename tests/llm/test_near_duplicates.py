"""Test SimHash near-duplicate grouping against an all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tests.llm.texts import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    prose,
    rows_equal,
    split_words,
)
from tillcast.llm import components, jobs, near_duplicates
from tillcast.llm.buckets import build_bucket_tables, signed
from tillcast.llm.corpus import read_documents
from tillcast.session import create_small_dataframe


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(simhashes, ids, max_distance=4):
    """Return the smallest id in each fingerprint's connected component."""
    simhashes = np.array(simhashes, np.uint64)
    ids = np.array(ids)
    adjacency = np.bitwise_count(simhashes[:, None] ^ simhashes) <= max_distance
    while ((min_ids := np.where(adjacency, ids, ids.max()).min(axis=1)) != ids).any():
        ids = min_ids
    return ids.tolist()


@pytest.mark.parametrize(("segments", "distance"), [(2, 4), (3, 4), (3, 1)])
def test_spanning_edge_components_match_brute_force(spark, segments, distance):
    rng = random.Random(segments)
    simhashes = set(range(300))
    for value in [rng.getrandbits(64) for _ in range(30)]:
        for _ in range(30):
            simhashes.add(
                value := value
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.choice([1, 4, 4, 4, 5]))
                )
            )
    distinct_df = create_small_dataframe(
        spark, zip(map(signed, simhashes)), "fingerprint bigint"
    )
    settings = near_duplicates.SimHashSettings(
        max_distance=distance, segments=segments, part_size=32
    )
    edges = near_duplicates.find_spanning_edges(distinct_df, settings)
    roots = collect_by_key(components.connected_components(edges), "node", "root")
    nodes = list(map(signed, simhashes))
    assert [roots.get(node, node) for node in nodes] == reference_component_ids(
        list(simhashes), nodes, distance
    )


@pytest.mark.parametrize(
    ("fingerprints", "segments"),
    [(0, 3), (10**3, 3), (10**7, 3), (10**8, 3), (10**10, 2)],
)
def test_segment_count_decreases_only_for_very_large_inputs(fingerprints, segments):
    assert near_duplicates.choose_segment_count(fingerprints, distance=4) == segments


def test_long_chain_across_partitions_resolves_to_one_root(spread_out):
    nodes = random.Random(1).sample(range(-100, 100), 200)
    edges = create_small_dataframe(
        spread_out,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        components.LINKS,
    )
    assert sorted(components.connected_components(edges).collect()) == [
        (node, -100) for node in range(-99, 100)
    ]


def test_components_merge_without_local_contraction(spread_out, monkeypatch):
    monkeypatch.setattr(components, "_contract", lambda batches: batches)
    edges = create_small_dataframe(
        spread_out,
        [(7, 0), (8, 1), (8, 2), *[(99, root) for root in range(20, 60)]],
        components.LINKS,
    )
    expected = [(2, 1), (7, 0), (8, 1), *[(node, 20) for node in [*range(21, 60), 99]]]
    assert sorted(components.connected_components(edges).collect()) == expected


def test_deduplication_breaks_id_and_text_ties_deterministically(spark):
    rows = [(1, prose(0), "en", source) for source in ("web", "books", "news")]
    assert [
        row.source
        for row in near_duplicates.deduplicate_documents(
            documents(spark, rows)
        ).collect()
    ] == ["books"]


def test_skewed_bucket_is_split_without_data_loss(spark):
    buckets_df = build_bucket_tables(
        spark.range(5000).toDF("fingerprint"), [1 << 40], "fingerprint", part_size=100
    )
    max_size, total_size = buckets_df.agg(
        F.max(F.size("members")), F.sum(F.size("members"))
    ).first()
    assert max_size < 150 and total_size == 5000


def test_edge_case_rows_are_grouped_and_deduplicated(spread_out):
    rows = [
        *make_edge_case_rows(),
        (900, prose("long", 40_000).upper() + " more", "en", "web"),
        (None, prose(3), "en", "web"),
    ]
    simhashes = [plain_fingerprint(text) for _, text, *_ in rows]
    group_ids = reference_component_ids(
        simhashes, [10**6 if doc_id is None else doc_id for doc_id, *_ in rows]
    )
    expected = [
        (row[0], signed(h), None if gid == 10**6 else gid)
        for row, h, gid in zip(rows, simhashes, group_ids)
    ]
    docs = documents(spread_out, rows)
    assert rows_equal(near_duplicates.group_near_duplicates(docs).collect(), expected)
    deduped_df = near_duplicates.deduplicate_documents(docs)
    assert deduped_df.columns == docs.columns
    assert rows_equal(
        [row[:4] for row in deduped_df.collect()],
        {row for row, entry in zip(rows, expected) if entry[2] == row[0]},
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    ids, texts = zip(
        *read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    simhashes = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        [f"{simhash:016x}" for simhash in simhashes],
        reference_component_ids(simhashes, ids),
    )
    assert rows_equal(jobs.near_duplicate_groups(spark, sample_dir).collect(), expected)
