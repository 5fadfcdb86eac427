"""Preparation of labelled training data, and deterministic sampling with a size limit."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.folders import materialized

# Broadcast up to this many labels to avoid shuffling the texts.
_MAX_BROADCAST_LABELS = 4_000_000


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, or all rows if there are fewer.

    A pre-filter keeps slightly more than ``size`` rows, which also bounds the final sort.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 11) / float(
        1 << 53
    )
    fraction = (size + 8 * math.sqrt(size) + 8) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < fraction)
        .orderBy(uniform_hash, *df.columns)
        .limit(size)
    )


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id, label`` rows with a non-null id and a label of 0 or 1.

    An id with conflicting labels is kept as an example of both classes.
    """
    non_null_df = labels_df.select("doc_id", F.col("label").cast("int")).dropna()
    return non_null_df.filter(F.col("label").isin(0, 1)).distinct()


def labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int | None = None
) -> DataFrame:
    """Join documents to labels, returning ``doc_id, text, label`` in a form that is cheap to reread.

    Duplicate rows in ``docs_df`` are kept; deduplication is cheaper once the text is reduced. With
    ``max_per_class``, sample at most that many ids per class and return only their distinct rows.
    """
    valid_labels_df, texts_df = clean_labels(labels_df), docs_df.select(
        "doc_id", "text"
    )
    if max_per_class is not None:
        negative_df, positive_df = (
            bounded_sample(
                valid_labels_df.filter(F.col("label") == label), "doc_id", max_per_class
            )
            for label in (0, 1)
        )
        return materialized(
            labelled_texts(docs_df, negative_df.union(positive_df)).distinct()
        )
    valid_labels_df = materialized(valid_labels_df)
    if valid_labels_df.count() <= _MAX_BROADCAST_LABELS:
        return texts_df.join(F.broadcast(valid_labels_df), "doc_id")
    return materialized(texts_df.join(valid_labels_df, "doc_id"))
