"""Tests for the chosen-path similarity join."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import jaccard
from larder.llm.jaccard import verification
from larder.llm.jaccard.components import connected_components
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_by_id,
    make_edge_case_docs,
    prose,
    words,
)


def apply_edits(base_words: list[str], seed, num_edits: int) -> str:
    rng = random.Random(seed)
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited_words[position] = f"edit{rng.random()}"
    return " ".join(edited_words)


def brute_force(texts: list[str]) -> dict[int, tuple[int, int]]:
    """Compute each text's class ID and link count by comparing all pairs."""
    ngram_sets = [
        set(zip(*(text.lower().split()[n:] for n in range(5)))) for text in texts
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if 5 * overlap >= 4 * (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted([class_ids[a], class_ids[b]])
            class_ids = (
                class_ids
                if low == high
                else [low if c == high else c for c in class_ids]
            )
    return dict(enumerate(zip(class_ids, link_counts)))


def compute_duplicate_classes(
    spark, texts: list[str], **options
) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    rows_by_id = collect_by_id(jaccard.similarity_classes(docs, **options))
    return {doc_id: (row.class_id, row.n_links) for doc_id, row in rows_by_id.items()}


def test_dense_clusters_chains_and_shared_passages_match_brute_force(spark):
    chain_words = words("chain", 400)
    texts = [
        *(apply_edits(words("crowd", 200), n, n % 5) for n in range(240)),
        *(" ".join(chain_words[start : start + 120]) for start in range(0, 280, 8)),
        *(f"{prose('passage', 70)} {prose(n, 40)}" for n in range(120)),
        *(apply_edits(words(n // 3, 150), n, n % 3 * 2) for n in range(600, 690)),
        prose("cased").upper(),
        prose("cased").replace(" ", "\n "),
    ]
    random.Random(0).shuffle(texts)
    assert compute_duplicate_classes(
        spark, texts, bucket_size=30, tile_sets=60
    ) == brute_force(texts)


def test_links_near_duplicate_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(verification, "_similar_pairs", None)
    texts = [apply_edits(words("crowd", 150), n, 1) for n in range(3000)]
    assert set(compute_duplicate_classes(spark, texts + texts[:50]).values()) == {
        (0, 3049)
    }


def test_meets_recall_target_at_threshold_without_false_positives(spark):
    texts = [
        prose(n, length) for n in range(400) for length in (104, 84 if n < 300 else 83)
    ]
    classes = compute_duplicate_classes(spark, texts)
    assert sum(classes[2 * n + 1] == (2 * n, 1) for n in range(300)) >= 297
    assert all(classes[n] == (n, 0) for n in range(600, 800))


def test_overlaps_of_frequent_and_rare_ngrams_are_exact(monkeypatch):
    monkeypatch.setattr(verification, "_COLUMNS_AT_ONCE", 16)
    monkeypatch.setattr(verification, "_PAIRS_AT_ONCE", 100)
    rng = random.Random(3)
    sets = [
        {*rng.sample(range(40), 20), *rng.sample(range(40, 3000), 20)}
        for _ in range(300)
    ]
    ngram_lists = pa.array(map(sorted, sets))
    actual = verification._similar_pairs(
        ngram_lists, slice(0, 140), slice(140, 300), 0.18
    )
    pairs = [(a, b) for a in range(140) for b in range(140, 300)]
    expected = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.18
    ]
    assert expected and list(zip(*actual)) == expected


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((200, n) for n in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, ["node", "other"])).collect()
    )
    assert actual == dict.fromkeys(range(60), 0) | dict.fromkeys(
        [*range(100, 150), 200], 100
    )


def test_assigns_classes_and_deduplicates_edge_case_rows(spark):
    docs = make_edge_case_docs(spark, "class_id", "row_key", "node", "row")
    extra_rows = [(7, "ONE"), (8, prose("long", 119_000)), (9, "one two")]
    docs = docs.unionByName(
        spark.createDataFrame(extra_rows, DOCS_SCHEMA), allowMissingColumns=True
    )
    classes = jaccard.similarity_classes(docs)
    actual = sorted((row[:3] for row in classes.collect()), key=str)
    singletons = [(doc_id, doc_id, 0) for doc_id in (0, 1, 2, 4, 9, None)]
    duplicates = [(3, 3, 1), (7, 3, 1), (5, 5, 1), (8, 5, 1), (6, 6, 1), (6, 6, 1)]
    assert actual == sorted(singletons + duplicates, key=str)
    deduplicated = jaccard.one_per_class(docs, classes)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        *range(7),
        9,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_duplicate_classes(spark, []) == {}


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        compute_duplicate_classes(spark, [], threshold=0)
