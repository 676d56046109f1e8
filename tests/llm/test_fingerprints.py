"""Test weighted SimHash against a Python reference, and block-table search against an all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.compare import collect_by_key
from tests.jobs import recorded_plans
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    rows_equal,
    split_words,
)
from tillcast.llm import fingerprints
from tillcast.llm.buckets import signed
from tillcast.session import create_small_dataframe

DUPLICATE_ID_ROWS = [
    (doc_id, prose(seed), "en", "web")
    for doc_id in (1, 1000, None)
    for seed in ("one", "other")
]


def reference_fingerprint(text):
    words = set(split_words((text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(word.encode(), 42), min(len(word), 12))
        for word in words
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
        )
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + DUPLICATE_ID_ROWS, []], ids=["odd", "empty"]
)
def test_fingerprints_match_reference_without_python_udfs(spark, rows):
    with recorded_plans(spark) as plans:
        actual = (
            fingerprints.count_neighbours(
                fingerprints.fingerprints(documents(spark, rows))
            )
            .toArrow()
            .to_pylist()
        )
    expected = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in {row[:2] for row in rows}
    ]
    assert rows_equal([(row["doc_id"], row["fingerprint"]) for row in actual], expected)
    assert plans and not re.search("Python|Arrow|Pandas", str(plans))


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (2, 3)])
def test_every_neighbour_is_found_exactly_once(spread_out, radius, blocks):
    rng, simhashes = random.Random(radius), [*range(200), 5, 5]
    for centre in [rng.getrandbits(64) for _ in range(20)]:
        simhashes += [
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(15)
        ]
    df = create_small_dataframe(
        spread_out,
        enumerate([*map(signed, simhashes), None]),
        "id int, fingerprint bigint",
    )
    counts = Counter(simhashes)
    neighbour_rows = fingerprints.find_neighbours(
        fingerprints.distinct_fingerprints(df), radius, blocks, part_size=40
    ).collect()
    pairs = [
        (signed(a), signed(b), counts[b])
        for a in counts
        for b in counts
        if 0 < (a ^ b).bit_count() <= radius
    ]
    assert rows_equal(
        [
            (row.fingerprint, *neighbour)
            for row in neighbour_rows
            for neighbour in row.near
        ],
        pairs,
    )
    neighbour_counts = [
        sum((a ^ b).bit_count() <= radius for b in simhashes) - 1 for a in simhashes
    ]
    result_df = fingerprints.count_neighbours(df, radius, blocks)
    assert collect_by_key(result_df, "id", "n_near") == dict(
        enumerate([*neighbour_counts, None])
    )
