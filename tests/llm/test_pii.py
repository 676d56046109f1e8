"""Test entity detection against reference regexes and disclosure scores against their formula. All PII is synthetic."""

import math
import random
import re
import time
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tests.jobs import recorded_plans
from tests.llm.texts import (
    documents,
    make_numbered_docs,
    make_edge_case_rows,
    prose,
    rows_equal,
)
from tillcast.functions.barriers import optimization_barrier
from tillcast.llm import jobs, pii
from tillcast.llm.buckets import signed
from tillcast.llm.corpus import read_documents
from tillcast.llm.spans import replace_spans


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_ENTITY_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_entities(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_ENTITY_KINDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def term_key(term):
    return signed(xxhash.xxh64_intdigest(term.encode(), 42))


def test_entities_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.- +10\n",
        "a@b.test",
        "_c",
        "256",
        "192.0.2.1",
        "4111 1111 1111 1111",
        "(555)",
        "😀é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "+1 (202) 555-0100",
        "0000255.0.0.1",
        "1 " * 30_000,
        "x@" + "a." * 30_000,
        "a@b.test " * 3000,
    ]
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    ]
    actual = pii.find_spans(documents(spark, rows)).collect()
    entities = [
        (
            row.text,
            [
                (s.kind, s.start, s.end)
                for s in row.spans
                if s.kind in REFERENCE_ENTITY_KINDS
            ],
        )
        for row in actual
    ]
    assert rows_equal(
        entities, [(text, reference_entities(text)) for _, text, *_ in rows]
    )
    assert {kind for _, spans in entities for kind, *_ in spans} == set(
        REFERENCE_ENTITY_KINDS
    )


@pytest.mark.parametrize("broadcast_terms", [pii.BROADCAST_TERMS, 0])
def test_disclosing_terms_are_removed_or_generalised(
    spread_out, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(pii, "BROADCAST_TERMS", broadcast_terms)
    texts = [
        f"{verb} Quillon Vexley at Q@mail.test today"
        for verb in ("Ask", "Call", "Thank", "Meet", "Tell")
    ]
    texts += ["😀 the Vexley report", *["Signed Orlo o@mail.test"] * 5]
    texts += [f"at {prose(seed, 5)} today" for seed in range(189)]
    docs = make_numbered_docs(spread_out, texts)
    disclosures = collect_by_key(pii.compute_disclosures(docs), "term", "disclosure")
    assert len(set(texts)) == 196
    doc_freqs = {"quillon": 5, "vexley": 6, "at": 194, "today": 194}
    doc_freqs |= {"q": 5, "mail": 6, "test": 6}
    assert disclosures == pytest.approx(
        {
            signed(xxhash.xxh64_intdigest(term.encode(), 42)): math.log(
                196 / n, 196 / 5
            )
            for term, n in doc_freqs.items()
        }
    )
    with recorded_plans(spread_out) as plans:
        sanitised = pii.sanitise(docs).orderBy("doc_id").toArrow()["text"].to_pylist()
    assert sanitised[4:7] == [
        "Tell  [NAME] at [EMAIL] today",
        "😀 the [NAME] report",
        "Signed Orlo [EMAIL]",
    ]
    assert sanitised[11:] == texts[11:] and not re.search(
        "Python|Arrow|Pandas", str(plans)
    )


def test_masks_name_in_shared_signature(spark):
    # The name and email address are synthetic.
    closing = "with all the best wishes from all of us here"
    texts = [f"letter{n} {closing} Orlo o@mail.test" for n in range(5)] + [
        f"note{n} {closing}" for n in range(95)
    ]
    sanitised = (
        pii.sanitise(make_numbered_docs(spark, texts))
        .orderBy("doc_id")
        .toArrow()["text"]
        .to_pylist()
    )
    assert sanitised == [text.replace("Orlo o@mail.test", " [EMAIL]") for text in texts]


def test_duplicate_texts_do_not_lower_disclosure(spark):
    # The name and email address are synthetic.
    texts = [
        f"{verb} Quillon at q@mail.test"
        for verb in ("Ask", "Call", "Thank", "Meet", "Tell")
    ]
    texts += ["at home", *[prose(seed, 5) for seed in range(194)]]
    rows = [
        *enumerate(texts),
        *[(doc_id, texts[i]) for i in (0, 5) for doc_id in (i, 300, None)],
    ]
    disclosures = collect_by_key(
        pii.compute_disclosures(
            documents(spark, [(*row, "en", "web") for row in rows])
        ),
        "term",
        "disclosure",
    )
    assert disclosures[term_key("quillon")] == pytest.approx(1)
    assert disclosures[term_key("at")] == pytest.approx(math.log(200 / 6, 200 / 5))


def test_masks_name_regardless_of_distance_from_entity(spark):
    # The names, email address and card number are synthetic.
    texts = [f"Orlo {'and so on ' * n}o@mail.test" for n in (1, 3, 500)]
    texts += [f"Quillon Vexley, {age}, card 4111 1111 1111 1111" for age in (42, 43)]
    texts += [f"card {prose(seed, 5)} and so on" for seed in range(95)]
    sanitised = (
        pii.sanitise(make_numbered_docs(spark, texts))
        .orderBy("doc_id")
        .toArrow()["text"]
        .to_pylist()
    )
    assert sanitised[:3] == [f" {'and so on ' * n}[EMAIL]" for n in (1, 3, 500)]
    assert sanitised[3:] == [" , 42, card [CARD]", " , 43, card [CARD]", *texts[5:]]


def test_near_duplicate_pages_with_email_yield_no_disclosing_terms(spread_out):
    # The name and email addresses are synthetic.
    pages = [prose(seed, 300).split() + [f"u{seed}@mail.test"] for seed in (0, 1)]
    texts = [" ".join(pages[0]), " ".join([*pages[0], "."])]
    texts += [
        " ".join([*pages[1][: 5 * n], f"edit{n}", *pages[1][5 * n + 9 :]])
        for n in range(40)
    ]
    texts += [f"{prose(seed, 300)} Orlo o@mail.test" for seed in (2, 3)] + [
        prose(seed, 300) for seed in range(4, 200)
    ]
    sanitised = (
        pii.sanitise(make_numbered_docs(spread_out, texts))
        .orderBy("doc_id")
        .toArrow()["text"]
        .to_pylist()
    )
    assert sanitised[:42] == [
        re.sub(r"u.@mail\.test", "[EMAIL]", text) for text in texts[:42]
    ]
    assert (
        not any("Orlo" in text for text in sanitised) and sanitised[44:] == texts[44:]
    )


def test_masking_time_scales_linearly_with_log_size(spark):
    def time_masking(n_lines):
        # The IP address is synthetic.
        text = F.repeat(
            F.lit("😀 request served to 192.0.2.1\n"), F.col("id").cast("int")
        )
        spans = "transform(sequence(20, int(30 * id), 30), n -> struct(n AS start, n + 9 AS end, '' AS replacement))"
        log_df = spark.range(n_lines, n_lines + 1).select(
            optimization_barrier(text.alias("text"), F.expr(spans).alias("spans"))
        )
        start = time.perf_counter()
        assert log_df.select(
            replace_spans(F.col("text"), F.col("spans"))
        ).collect() == [("😀 request served to \n" * n_lines,)]
        return time.perf_counter() - start

    assert 25 * time_masking(3_200) > time_masking(32_000)


def reference_disclosures(texts):
    entities = [
        {text[start:end] for _, start, end in reference_entities(text)}
        for text in texts
    ]
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    entity_doc_freqs, term_doc_freqs = (
        Counter(item for items in item_sets for item in items)
        for item_sets in (entities, terms)
    )
    near_duplicates = [
        [
            i
            for i, other in enumerate(terms)
            if len(doc_terms & other) - len(doc_terms ^ other) >= 16
        ]
        for doc_terms in terms
    ]
    cluster_ids = [
        min([i, *neighbours]) for i, neighbours in enumerate(near_duplicates)
    ]
    clusters_by_pair = defaultdict(list)
    disclosures = {}
    for cluster_id, *item_sets in zip(cluster_ids, entities, terms):
        for pair in product(*item_sets):
            clusters_by_pair[pair].append(cluster_id)
    for (entity, term), clusters in clusters_by_pair.items():
        if len(set(clusters)) >= 2:
            cooccurrences = len(clusters)
            score = 1 + math.log(
                cooccurrences / term_doc_freqs[term],
                len(texts) / entity_doc_freqs[entity],
            )
            disclosures[term_key(term)] = max(
                score, disclosures.get(term_key(term), score)
            )
    return disclosures


@pytest.mark.parametrize(
    ("at_least", "block_entities"), [(-math.inf, 1), (0.9, pii.BLOCK_ENTITIES)]
)
def test_disclosures_match_all_pairs_reference(
    spread_out, monkeypatch, at_least, block_entities
):
    monkeypatch.setattr(pii, "BLOCK_ENTITIES", block_entities)
    # The email addresses are synthetic. For an entity in 4 of 200 documents, a term in 5 reaches 0.9 but one in 6 does not.
    rng = random.Random(1)
    addresses = [f"u{n}@mail.test" for n in range(30)]
    texts = [
        f"five six {prose(seed, 20)} a@pair.test b@pair.test a@pair.test"
        for seed in range(4)
    ]
    texts += ["five six", "six", *[prose(seed, 20) for seed in range(30, 144)]]
    texts += [
        f"{prose(seed % 50, 20)} {' '.join(rng.sample(addresses, 2))} all@mail.test"
        for seed in range(80)
    ]
    expected = {
        term: score
        for term, score in reference_disclosures(texts).items()
        if score >= at_least
    }
    docs = make_numbered_docs(spread_out, texts + texts[::3] * 2)
    actual = collect_by_key(
        pii.compute_disclosures(docs, at_least=at_least), "term", "disclosure"
    )
    assert actual == pytest.approx(expected) and term_key("five") in actual


def test_merges_overlapping_spans_and_leaves_other_rows_unchanged(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Dial +1 202.55.50.100, or Fell Fever; not fell fevers", None, None),
    ]
    docs = documents(spark, rows)
    sanitised = pii.sanitise(docs, pii.SanitiserSettings(protected=("fell fever",)))
    expected = [
        *rows[:-1],
        (1, "Dial [PHONE], or [PROTECTED]; not fell fevers", None, None),
    ]
    assert sanitised.columns == docs.columns and rows_equal(
        [row[:4] for row in sanitised.collect()], expected
    )
    assert pii.find_spans(documents(spark, [])).isEmpty()


def test_report_lists_all_entities_with_few_false_positives(spark, sample_dir):
    texts = collect_by_key(read_documents(spark, sample_dir), "doc_id", "text")
    false_positives = 0
    for row in jobs.personal_data(spark, sample_dir).collect():
        expected_spans = [
            ":".join(map(str, span))
            for span in reference_entities(texts.pop(row.doc_id))
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_ENTITY_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans and not expected_spans)
    assert not texts and false_positives <= 5
