"""Incremental document fingerprints: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors
modulo 2^32 (based on Bellare and Micciancio, 1997). It ignores paragraph order but counts
duplicates, and a paragraph can be added or removed without reading the others.

Lane values are small and zero-centred, so the sum is also a random projection of the multiset,
which :func:`tanimoto_similarity` uses for its estimate. The hash resists accidental collisions
but not adversarial ones.

Everything is built from native column expressions, with no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import LINE_BREAK, split_paragraphs

LANES = 128

_MODULUS = 1 << 32
_ENTRY_BITS = 9


def with_fingerprints(docs: DataFrame, separator: str = LINE_BREAK) -> DataFrame:
    """Add or replace ``fingerprint``, computed from ``text``, preserving duplicate rows."""
    return docs.withColumn("fingerprint", fingerprint("text", separator))


def fingerprint(text: Column | str, separator: str = LINE_BREAK) -> Column:
    """Compute the fingerprint of the full text as an array of ``LANES`` signed integers.

    Paragraphs are split on the ``separator`` regex and compared exactly. Empty paragraphs are
    ignored, so null or empty text yields all zeros.
    """
    paragraphs = F.array_remove(split_paragraphs(text, separator), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(sums: Column, digest: Column) -> Column:
        return F.transform(sums, lambda total, lane: total + _lane_value(digest, lane))

    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(
        digests, zeros, add_digest, lambda sums: F.transform(sums, _wrap_to_int32)
    )


def add_fingerprint(base: Column | str, delta: Column | str) -> Column:
    """Return ``base`` updated to include the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract_fingerprint(base: Column | str, delta: Column | str) -> Column:
    """Return ``base`` updated to remove the paragraphs whose fingerprint is ``delta``."""
    return F.zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def sum_fingerprints(fingerprint_col: str) -> Column:
    """Sum a group's fingerprints into one, using partial aggregation before any shuffle."""
    sums = (
        F.coalesce(F.sum(F.col(fingerprint_col)[lane]), F.lit(0))
        for lane in range(LANES)
    )
    return F.transform(F.array(*sums), _wrap_to_int32)


def tanimoto_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs shared by two texts, to within about 0.1.

    Returns the Tanimoto coefficient of the fingerprints, from 0 to 1. Identical fingerprints
    score exactly 1, even for empty texts. An empty text scores 0 against any non-empty text.
    """

    def sum_over_lanes(term_fn) -> Column:
        terms = F.zip_with(left, right, lambda a, b: term_fn(a.cast("double"), b))
        return F.aggregate(terms, F.lit(0.0), lambda acc, value: acc + value)

    dot_product = F.greatest(sum_over_lanes(lambda a, b: a * b), F.lit(1e-300))
    return F.round(
        1 / (1 + sum_over_lanes(lambda a, b: (a - b) * (a - b)) / dot_product), 12
    )


def to_hex(lanes: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(
        lanes, lambda lane: F.substring(F.hex(lane + 2 * _MODULUS), 2, 8)
    )
    return F.lower(F.array_join(digits, ""))


def from_hex(text: Column | str) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""
    lanes = F.regexp_extract_all(text, F.lit(".{8}"), 0)
    return F.transform(
        lanes, lambda digits: _wrap_to_int32(F.conv(digits, 16, 10).cast("long"))
    )


def _lane_value(digest: Column, lane: Column) -> Column:
    """Hash a digest and lane index to an odd integer in [-255, 255]."""
    return F.shiftright(F.xxhash64(lane, digest), 64 - _ENTRY_BITS).bitwiseOR(1)


def _wrap_to_int32(value: Column) -> Column:
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")
