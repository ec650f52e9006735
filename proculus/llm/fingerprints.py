"""Document fingerprints: the k smallest hashes of a text's word shingles, from built-in SQL functions only.

Fingerprints of parts merge into the fingerprint of the whole. Two of them estimate how much two texts have in common
(resemblance, containment), and one how many distinct shingles its text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept; the standard error of a resemblance is at most 0.5 / sqrt(KEPT).
KEPT = 128
#: Words in a shingle.
WORDS = 5


def fingerprint(text: Column, *, words: int = WORDS, kept: int = KEPT) -> Column:
    """The fingerprint of a text as array<bigint> in rising order.

    Words are what white space separates. A text with fewer words than a shingle is one shingle; NULL and texts without
    a word have the empty fingerprint.
    """
    each = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        joined = lambda at: F.xxhash64(*[F.get(hashes, at + k) for k in range(words)])  # past the end NULL, which adds nothing
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0))), joined))

    # A one-element array and its transform name the word hashes, so that they are worked out once and not for each use.
    found = F.transform(F.array(F.transform(each, lambda w: F.xxhash64(w))), shingles)[0]
    return F.slice(F.sort_array(F.array_distinct(found)), 1, kept)


def merged(a: Column, b: Column, *, kept: int = KEPT) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, kept)


def merge_parts(parts: DataFrame, keys: list[str], fingerprint_col: str, *, kept: int = KEPT) -> DataFrame:
    """One fingerprint for all parts that share the keys; each task passes on no more than the hashes that are kept."""
    smallest = Window.partitionBy(*keys).orderBy("_hash")
    each = parts.select(*keys, F.explode(fingerprint_col).alias("_hash"))
    few = each.withColumn("_rank", F.dense_rank().over(smallest)).where(F.col("_rank") <= kept)
    return few.groupBy(*keys).agg(F.sort_array(F.collect_set("_hash")).alias(fingerprint_col))


def resemblance(a: Column, b: Column, *, kept: int = KEPT) -> Column:
    """Estimated share of common shingles among all shingles of both texts, from 0 to 1. Two empty ones are alike."""
    both = merged(a, b, kept=kept)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, *, kept: int = KEPT) -> Column:
    """Estimated number of distinct shingles; exact below the number of hashes kept."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < kept, F.size(a).cast("double")).otherwise((F.lit(kept) - 1) / share)


def containment(a: Column, b: Column, *, kept: int = KEPT) -> Column:
    """Estimated share of a's shingles that b has too, from 0 to 1; 1 for an empty a."""
    alike = resemblance(a, b, kept=kept)
    common = alike / (1 + alike) * (distinct_shingles(a, kept=kept) + distinct_shingles(b, kept=kept))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, kept=kept)))


def as_text(a: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
