"""Cluster near-duplicate texts into families, so each family counts only once as evidence of a co-occurrence.

MinHash LSH generates a few candidates with smaller keys for each text, which are then verified by exact term overlap.
Only built-in DataFrame functions are used, so no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.workspace import materialize

BANDS, BAND_HASHES = 16, 3

# Texts are near-duplicates if shared terms outnumber differing terms by at least this margin. A common greeting or
# signature is too short to make two messages near-duplicates, even if they contain little else.
MARGIN_TERMS = 16


def _find_family_representatives(texts: DataFrame) -> DataFrame:
    """Return ``text_key, family`` for texts with a lower-keyed near-duplicate. ``family`` is the lowest key found."""
    minhashes = [
        F.min(F.xxhash64(F.lit(i), "term")).alias(f"least_{i}")
        for i in range(BANDS * BAND_HASHES)
    ]
    signatures = (
        texts.select("text_key", F.explode("terms").alias("term"))
        .groupBy("text_key")
        .agg(*minhashes)
    )
    bands = [
        F.xxhash64(*[f"least_{band * BAND_HASHES + i}" for i in range(BAND_HASHES)])
        for band in range(BANDS)
    ]
    banded = materialize(
        signatures.select("text_key", F.explode(F.array(*bands)).alias("band"))
    )
    buckets = banded.groupBy("band").agg(
        F.min("text_key").alias("family"), F.count("*").alias("texts")
    )
    # With both join sides materialised, adaptive query execution can split partitions skewed by a hot band or text.
    candidates = banded.join(materialize(buckets.filter("texts > 1")), "band").filter(
        "family < text_key"
    )
    pairs = (
        candidates.select("text_key", "family")
        .distinct()
        .join(texts.toDF("family", "theirs"), "family")
    )
    overlap = F.size(F.array_intersect("terms", "theirs"))
    near_duplicates = pairs.join(texts, "text_key").filter(
        3 * overlap - F.size("terms") - F.size("theirs") >= MARGIN_TERMS
    )
    return materialize(
        near_duplicates.groupBy("text_key").agg(F.min("family").alias("family"))
    )


def families(texts: DataFrame) -> DataFrame:
    """Cluster ``text_key, terms`` rows and return ``text_key, family`` for every text except each family's root."""
    parents = _find_family_representatives(texts)
    while True:
        with_grandparents = materialize(
            parents.join(parents.toDF("family", "further"), "family", "left")
        )
        if with_grandparents.filter(F.col("further").isNotNull()).isEmpty():
            return parents
        parents = with_grandparents.select(
            "text_key", F.coalesce("further", "family").alias("family")
        )
