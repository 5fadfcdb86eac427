"""Tests for token hashing, batching and sampling."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import sampling, tokens
from larder.llm.batches import slices_by_size
from larder.llm.sampling import bounded_sample, labelled_texts
from tests.llm.corpora import DOCS_SCHEMA

TEXTS = st.lists(st.text("ab é漢😀.!\n\x00\xa0", max_size=30), min_size=1, max_size=6)


def assert_one_to_one(actual: tokens.Tokens, expected: list[list]) -> None:
    assert actual.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    pairs = set(zip(actual.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({token_hash for token_hash, _ in pairs})
        == len({token for _, token in pairs})
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_map_one_to_one_to_words_and_terms(texts):
    assert_one_to_one(tokens.words(texts), [text.split() for text in texts])
    terms = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    assert_one_to_one(tokens.tokenize(texts), terms)
    stemmed = [
        [p for t in doc_terms for p in (t[:2], "+" + t[2:]) if p != "+"]
        for doc_terms in terms
    ]
    assert_one_to_one(tokens.tokenize(texts, stem_length=2), stemmed)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_ngrams_do_not_cross_document_boundaries(texts):
    ngrams_per_doc = [tokens.words([text]).ngrams(3) for text in texts]
    assert (
        tokens.words(texts).ngrams(3).tolist()
        == np.concatenate(ngrams_per_doc).tolist()
    )


def test_slices_cover_all_items_and_respect_soft_size_limit():
    sizes = np.array([4, 4, 4, 100, 1, 1, 9])
    batches = [sizes[batch_slice].tolist() for batch_slice in slices_by_size(sizes, 10)]
    assert sum(batches, []) == sizes.tolist()
    assert all(sum(batch[:-1]) < 10 for batch in batches)
    assert not list(slices_by_size(sizes[:0], 10))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, "id", 100).collect()
    assert len(sample) == 100
    assert bounded_sample(df.repartition(7), "id", 100).collect() == sample


def test_sample_limit_applies_per_class(spark):
    docs = spark.createDataFrame([(n, "text") for n in [*range(50), 0]], DOCS_SCHEMA)
    label_rows = [
        *((n, int(n < 3)) for n in range(40)),
        (0, 1),
        (41, None),
        (None, 1),
        (42, 7),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    class_counts_df = labelled_texts(docs, labels, 10).groupBy("label").count()
    assert dict(class_counts_df.collect()) == {0: 10, 1: 3}


def test_returns_all_examples_when_labels_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "_MAX_BROADCAST_LABELS", 10)
    docs = spark.range(50).selectExpr("id AS doc_id", "'text' AS text")
    labels = spark.range(40).selectExpr("id AS doc_id", "int(id < 3) AS label")
    assert dict(labelled_texts(docs, labels).groupBy("label").count().collect()) == {
        0: 37,
        1: 3,
    }
