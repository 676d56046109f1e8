"""Test that token totals maintained from signed deltas match a full recount despite retries and crashes."""

from collections import defaultdict

import numpy as np
import pytest

from tests.faults import SimulatedCrash, stop_at_commit
from tests.llm.texts import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    rows_equal,
)
from tillcast.llm.token_counts import (
    TokenTotals,
    count_tokens,
    deletes,
    build_insert_deltas,
    build_update_deltas,
)


def reference_token_counts(rows, tokenizer_path, tokenizer_name):
    totals = defaultdict(int)
    for _, text, lang, source in rows:
        totals[source, lang, tokenizer_name] += np.array(
            [
                1,
                len(reference_token_ids(tokenizer_path, text)),
                len((text or "").encode()),
            ]
        )
    return [(*group, *counts.tolist()) for group, counts in totals.items()]


def strip_tokenizer_versions(totals):
    return [
        (*row[:2], row.tokenizer.split("_")[0], *row[3:]) for row in totals.collect()
    ]


def test_totals_apply_inserts_updates_and_deletes_exactly_once(
    spark, tmp_path, byte_file, word_file
):
    def compute_counts(rows, tokenizer_path=byte_file):
        return count_tokens(documents(spark, rows), tokenizer_path)

    rows = make_edge_case_rows()
    deleted_row = (1, "soon gone", "fr", "spam")
    old_row = (2, "draft", None, None)
    new_row = (2, "final words", "de", "web")
    totals = TokenTotals(spark, str(tmp_path))
    assert (
        totals.read().isEmpty()
        and totals.commit("nothing", build_insert_deltas(compute_counts([])))
        and totals.read().isEmpty()
    )
    totals.commit(
        "load", build_insert_deltas(compute_counts([*rows, deleted_row, old_row]))
    )

    deltas = build_update_deltas(
        compute_counts([old_row]), compute_counts([new_row])
    ).union(deletes(compute_counts([deleted_row])))
    for marker_written in (False, True):
        with stop_at_commit(str(tmp_path), "review", marker_written), pytest.raises(
            SimulatedCrash
        ):
            totals.commit("review", deltas)
        totals.commit("words", build_insert_deltas(compute_counts(rows, word_file)))
    assert not TokenTotals(spark, str(tmp_path)).commit("review", deltas)

    expected = reference_token_counts(
        [*rows, new_row], byte_file, "byte"
    ) + reference_token_counts(rows, word_file, "word")
    assert rows_equal(strip_tokenizer_versions(totals.read()), expected)
    assert rows_equal(
        strip_tokenizer_versions(totals.read(as_of="load")),
        reference_token_counts([*rows, deleted_row, old_row], byte_file, "byte"),
    )
    with pytest.raises(ValueError, match="never inserted"):
        totals.commit("again", deletes(compute_counts([deleted_row])))
    with pytest.raises(KeyError):
        totals.read(as_of="again")
