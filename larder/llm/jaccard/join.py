"""Jaccard similarity self-join for near-duplicate detection.

Deduplicates identical shingle sets, generates candidates with Chosen Path, verifies them, and
clusters the matches by connected components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.jaccard.chosen_path import ChosenPath, find_candidate_links
from larder.llm.jaccard.components import connected_components
from larder.llm.jaccard.shingles import shingle_array, minhash_summary
from larder.llm.jaccard.verification import verify_candidates
from larder.settings import SEED
from larder.sources.folders import (
    materialized,
    create_scratch_folder,
    scratch_scope,
    write_table,
)


def similarity_classes(
    docs: DataFrame,
    ngram_size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    bucket_size: int = 500,
    tile_sets: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id, text``) to a near-duplicate cluster.

    Returns ``doc_id, class_id, n_links, row_key``. Two rows are linked if their sets of
    lower-cased ``ngram_size``-word shingles have a Jaccard similarity of at least ``threshold``.
    ``n_links`` counts a row's links, ``class_id`` is the minimum id in its connected component,
    and ``row_key`` is a hash of id and text.

    Every link is verified on the full shingle sets. A pair exactly at the threshold is found with
    probability at least ``recall``, and more similar pairs with higher probability. Buckets of up
    to ``bucket_size`` sets are searched by brute force, and a task verifies about twice
    ``tile_sets`` sets at a time.

    A text shorter than ``ngram_size`` words matches only the same word sequence, and a null or
    blank text matches nothing. Duplicate rows are all returned and count as copies of one another.
    Null ids are ignored when choosing ``class_id``. Other columns are ignored, and empty input
    gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    keyed_docs = docs.select("doc_id", "text", _row_key().alias("row_key"))
    with_summary = keyed_docs.withColumn(
        "summary", minhash_summary("text", ngram_size, seed)
    )
    doc_sketches = materialized(with_summary.select("doc_id", "row_key", "summary.*"))
    output_dir = create_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        sets = materialized(_distinct_sets(doc_sketches))
        search = ChosenPath(threshold, recall, bucket_size, seed)
        candidates = materialized(
            connected_components(find_candidate_links(sets, search))
            .join(sets.drop("sketch", "first_id"), "node")
            .join(keyed_docs.select("row_key", "text"), "row_key")
            .dropDuplicates(["row_key"])
        )
        links = verify_candidates(
            candidates, shingle_array("text", ngram_size), threshold, tile_sets
        )
        set_classes = write_table(
            _with_classes(sets, materialized(links)), f"{output_dir}/sets"
        )
    return doc_sketches.join(set_classes, "node", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "row_key",
    )


def one_per_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` equals their ``class_id`` from :func:`similarity_classes`.

    All columns are preserved, and rows are deduplicated on id and text. A row with a null id is
    kept if its ``class_id`` is also null.
    """
    representatives = classes.filter(
        F.col("doc_id").eqNullSafe(F.col("class_id"))
    ).select("row_key")
    return (
        docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
        .join(representatives, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _distinct_sets(doc_sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its row count and a join key back to its text."""
    return (
        doc_sketches.filter("size > 0")
        .groupBy("node", "size", "sketch")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
        )
    )


def _with_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``node, class_id, n_links`` for every set, counting its duplicates as links too."""
    components = connected_components(links)
    class_ids = (
        components.join(sets, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("least_id"))
    )
    return (
        sets.join(components.join(materialized(class_ids), "component"), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "node",
            F.coalesce("least_id", "first_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
