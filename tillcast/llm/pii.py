"""Information-theoretic sanitisation: mask PII and the terms that could re-identify it.

Masking an address helps little if a rare name remains next to it. Following Sánchez and Batet ("C-sanitized", 2016), a
term's disclosure score for an entity is PMI(entity; term) / IC(entity): the fraction of the entity's information content
that the term reveals. It is 1 if the term occurs only with the entity and 0 if the two are independent. Both quantities
come from corpus-wide document frequencies. Only built-in DataFrame functions are used, so no Python runs on executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import spans
from tillcast.llm.corpus import row_key, unique_column_name, text_or_empty
from tillcast.llm.pii_families import families
from tillcast.llm.pii_patterns import (
    ENTITY_KINDS,
    TERM_CHARACTER,
    Kind,
    protected_phrases,
)
from tillcast.operators.lookups import broadcast_if_small
from tillcast.workspace import materialize

TERM = f"{TERM_CHARACTER}+"

# Broadcast the per-document table of risky terms if it has at most this many terms in total (16 bytes each).
BROADCAST_TERMS = 250_000

# Join a text's terms to its entities in blocks of about this size, so entity-heavy texts such as address directories
# are spread across tasks.
BLOCK_ENTITIES = 64


@dataclass(frozen=True)
class SanitiserSettings:
    """Disclosure thresholds: terms are generalised at or above ``generalise_from``, removed at or above ``remove_from``.

    A term and an entity co-occur when they appear in the same document. They must do so in at least ``min_documents``
    documents that are not near-duplicates; otherwise every rare word on a copied page would disclose its address.
    Identical texts always count as one document, while a passage shared by different texts counts once per text.
    ``protected`` lists phrases to treat as entities in addition to addresses and numbers.
    """

    min_documents: int = 2
    generalise_from: float = 0.9
    remove_from: float = 0.99
    protected: tuple[str, ...] = ()

    @property
    def kinds(self) -> tuple[Kind, ...]:
        """Entity kinds in priority order, used to break ties between spans."""
        return (
            (*ENTITY_KINDS, protected_phrases(self.protected))
            if self.protected
            else ENTITY_KINDS
        )


def _text_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_key")


def _term_key(term: Column) -> Column:
    return F.xxhash64(F.lower(term))


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text_or_empty(), F.lit(TERM), 0), _term_key)
    )


def _make_span(
    start: Column, rank: int, end: Column, kind: Column | str, replacement: Column | str
) -> Column:
    fields = {
        "start": start,
        "rank": rank,
        "end": end,
        "kind": kind,
        "replacement": replacement,
    }
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _extract_entities(settings: SanitiserSettings, as_keys: bool = False) -> Column:
    """Extract the text's entities as spans or, with ``as_keys``, as hashes of their normalised values."""

    def extract_kind(rank: int, kind: Kind) -> Column:
        def convert_match(match: Column, start: Column, end: Column) -> Column:
            if as_keys:
                return F.when(
                    kind.is_valid(match), F.xxhash64(F.lit(rank), kind.identity(match))
                )
            return F.when(
                kind.is_valid(match),
                _make_span(start, rank, end, kind.name, f"[{kind.name.upper()}]"),
            )

        matches = spans.find(text_or_empty(), kind.pattern, convert_match)
        return F.when(text_or_empty().rlike(kind.clue), matches).otherwise(F.array())

    return F.concat(
        *[extract_kind(rank, kind) for rank, kind in enumerate(settings.kinds)]
    )


def _document_terms(docs: DataFrame) -> DataFrame:
    """Return ``key, term`` for each distinct term in each row."""
    terms = _distinct_terms()
    # Compute the key in a generator so the text is hashed once per row rather than once per term.
    keyed = docs.select(
        F.inline(
            F.array(F.struct(F.xxhash64(row_key()).alias("key"), terms.alias("terms")))
        )
    )
    return keyed.select("key", F.explode("terms").alias("term"))


def _find_texts_with_entities(
    docs: DataFrame, settings: SanitiserSettings
) -> DataFrame:
    """Return ``text_key, entities, terms`` for each distinct text containing an entity. Both arrays are deduplicated."""
    # Wrap the extraction in a generator so the filter does not evaluate it again.
    entities = F.explode(
        F.array(F.array_distinct(_extract_entities(settings, as_keys=True)))
    ).alias("entities")
    entity_texts = (
        docs.select("text", entities)
        .filter(F.size("entities") > 0)
        .withColumn("terms", _distinct_terms())
    )
    return materialize(
        entity_texts.select(_text_key(), "entities", "terms").dropDuplicates(
            ["text_key"]
        )
    )


def _find_frequent_mentions(
    entity_texts: DataFrame, settings: SanitiserSettings
) -> DataFrame:
    """Return ``text_key, entity, entity_docs`` for entities that appear in at least ``min_documents`` documents.

    Entities that appear in exactly the same texts have identical disclosure scores, so only one representative is kept.
    This avoids a cross product of addresses and terms for a shared address list.
    """
    mentions = entity_texts.select("text_key", F.explode("entities").alias("entity"))
    text_set_hash = F.bit_xor(F.xxhash64("text_key")).alias("texts")
    entity_counts = mentions.groupBy("entity").agg(
        F.count("*").alias("entity_docs"), text_set_hash
    )
    groups = entity_counts.filter(
        F.col("entity_docs") >= settings.min_documents
    ).groupBy("entity_docs", "texts")
    return materialize(
        mentions.join(
            broadcast_if_small(
                groups.agg(F.min("entity").alias("entity")).drop("texts")
            ),
            "entity",
        )
    )


def _build_candidate_texts(entity_texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return ``text_key, terms, family`` for texts with mentions, plus their maximum ``limit`` and number of ``blocks``."""
    aggs = F.max("limit").alias("limit"), F.ceil(F.count("*") / BLOCK_ENTITIES).alias(
        "blocks"
    )
    texts = entity_texts.drop("entities").join(
        broadcast_if_small(mentions.groupBy("text_key").agg(*aggs)), "text_key"
    )
    clustered = texts.join(
        broadcast_if_small(families(texts.select("text_key", "terms"))),
        "text_key",
        "left",
    )
    return clustered.withColumn("family", F.coalesce("family", "text_key"))


def _compute_document_frequencies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Count the distinct texts containing each term, as ``term, term_docs``. Duplicates are weighted by 1 / copies."""
    duplicates = broadcast_if_small(copies.filter(F.col("copies") > 1))
    texts = (
        docs.select("text", _text_key())
        .join(duplicates, "text_key", "left")
        .fillna({"copies": 1})
    )
    terms = texts.select("copies", F.explode(_distinct_terms()).alias("term"))
    return terms.groupBy("term").agg(
        F.round(F.sum(1 / F.col("copies"))).cast("bigint").alias("term_docs")
    )


def compute_disclosures(
    docs: DataFrame,
    settings: SanitiserSettings = SanitiserSettings(),
    at_least: float = -math.inf,
) -> DataFrame:
    """Return ``term, disclosure``: the XXH64 hash of each lower-cased term and its maximum score over all entities.

    Terms scoring below ``at_least`` are omitted. For an entity in e of n documents, a term in t documents scores
    at most log(n / t) / log(n / e), so pairs with t > e * (n / e) ** (1 - at_least) can be pruned before counting.
    """
    copies = materialize(docs.groupBy(_text_key()).agg(F.count("*").alias("copies")))
    num_texts = copies.count()
    entity_texts = _find_texts_with_entities(docs, settings)
    inverse_frequency = num_texts / F.col("entity_docs")
    max_term_docs = F.ceil(
        F.col("entity_docs") * F.pow(inverse_frequency, 1 - max(at_least, 0.0))
    )
    mentions = _find_frequent_mentions(entity_texts, settings).withColumn(
        "limit", max_term_docs
    )
    is_rare = F.col("term_docs") <= F.col("limit")
    has_min_support = F.col("families") >= settings.min_documents
    family_count = F.count_distinct("family").alias("families")

    texts = _build_candidate_texts(entity_texts, mentions)
    terms = texts.withColumn("term", F.explode("terms")).drop("terms")
    candidates = (
        terms.groupBy("term")
        .agg(family_count, F.max("limit").alias("limit"))
        .filter(has_min_support)
    )
    term_docs = _compute_document_frequencies(docs, copies)
    rare_terms = broadcast_if_small(
        term_docs.join(candidates, "term").filter(is_rare).select("term", "term_docs")
    )

    all_salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    entity_salt = F.pmod("entity", "blocks")
    salted = mentions.join(texts.select("text_key", "blocks"), "text_key").withColumn(
        "block", entity_salt
    )
    pairs = (
        terms.drop("limit")
        .join(rare_terms, "term")
        .withColumn("block", all_salts)
        .join(salted, ["text_key", "block"])
    )
    grouped = pairs.filter(is_rare).groupBy(
        "entity", "term", "entity_docs", "term_docs"
    )
    pair_counts = grouped.agg(F.count("*").alias("together"), family_count).filter(
        has_min_support
    )
    information_content = F.log(inverse_frequency)
    pmi = information_content + F.log(F.col("together") / F.col("term_docs"))
    max_scores = pair_counts.groupBy("term").agg(
        F.max(F.try_divide(pmi, information_content)).alias("disclosure")
    )
    return max_scores.filter(F.col("disclosure") >= at_least)


def _risks_by_document(docs: DataFrame, settings: SanitiserSettings) -> DataFrame:
    """Return ``key, risks`` for rows containing risky terms, where ``risks`` maps each to its disclosure score."""
    risky_terms = broadcast_if_small(
        compute_disclosures(docs, settings, at_least=settings.generalise_from)
    )
    risks = F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias(
        "risks"
    )
    lookup = materialize(
        _document_terms(docs).join(risky_terms, "term").groupBy("key").agg(risks)
    )
    return (
        F.broadcast(lookup)
        if (lookup.agg(F.sum(F.size("risks"))).first()[0] or 0) <= BROADCAST_TERMS
        else lookup
    )


def _term_spans(risks: Column, settings: SanitiserSettings) -> Column:
    def convert_match(term: Column, start: Column, end: Column) -> Column:
        disclosure = risks[_term_key(term)]
        rank = len(settings.kinds)
        placeholder = (
            F.when(term.rlike(r"\p{N}"), "[NUMBER]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        removal_case = F.when(
            disclosure >= settings.remove_from,
            _make_span(start, rank, end, "identifying", ""),
        )
        return removal_case.when(
            disclosure.isNotNull(),
            _make_span(start, rank, end, "revealing", placeholder),
        )

    return F.when(
        risks.isNotNull(), spans.find(text_or_empty(), TERM, convert_match)
    ).otherwise(F.array())


def _with_spans(docs: DataFrame, name: str, settings: SanitiserSettings) -> DataFrame:
    key_col = unique_column_name(docs, "key")
    risks_col = unique_column_name(docs, "risks")
    doc_risks = _risks_by_document(docs, settings).toDF(key_col, risks_col)
    sorted_spans = F.sort_array(
        F.concat(_extract_entities(settings), _term_spans(F.col(risks_col), settings))
    )
    joined = docs.join(doc_risks, F.xxhash64(row_key()) == F.col(key_col), "left")
    # Wrap the spans in a generator so they are computed once, however many expressions reference them.
    return joined.withColumn(name, F.explode(F.array(sorted_spans))).drop(
        key_col, risks_col
    )


def find_spans(
    docs: DataFrame, settings: SanitiserSettings = SanitiserSettings()
) -> DataFrame:
    """Add a ``spans`` array with ``start, end, kind, replacement`` fields, sorted by start and then by kind priority.

    Entities are the leftmost non-overlapping matches of each kind that pass validation; spans of different kinds may
    overlap. Every occurrence of a risky term is labelled ``revealing`` (to generalise) or ``identifying`` (to remove).
    Null and empty texts have no spans. Duplicate rows and null ids are preserved, and identical texts get identical spans.
    """
    return _with_spans(docs, "spans", settings)


def sanitise(
    docs: DataFrame, settings: SanitiserSettings = SanitiserSettings()
) -> DataFrame:
    """Replace the sensitive spans in each row's ``text``. Null texts stay null, and other columns are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    return (
        _with_spans(docs, spans_col, settings)
        .withColumn("text", spans.replace_spans(F.col("text"), F.col(spans_col)))
        .drop(spans_col)
    )
