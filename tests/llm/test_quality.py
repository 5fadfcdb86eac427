"""Tests for the document quality classifier."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import quality
from tests.llm.corpora import (
    DOCS_SCHEMA,
    collect_by_id,
    make_edge_case_docs,
    prose,
    words,
)


def make_doc_text(doc_id: int) -> str:
    """Generate document text. Every fourth document is low quality: all caps or keyword-stuffed."""
    if doc_id % 4:
        return prose(doc_id)
    if doc_id % 8:
        return "!! ".join(words(doc_id, 40)).upper()
    return " ".join([f"stuffing{doc_id}"] * 30)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(n, make_doc_text(n)) for n in range(400)], DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(n % 4 > 0)) for n in range(300)] + [(0, 0), (None, 1), (301, None)]
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(docs, labels):
    return quality.train(docs, labels)


def test_classifies_held_out_docs_correctly(docs, model):
    rows_by_id = collect_by_id(model.classify(docs.filter("doc_id >= 300")))
    assert {n: row.predicted for n, row in rows_by_id.items()} == {
        n: n % 4 > 0 for n in range(300, 400)
    }


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    docs, labels, monkeypatch
):
    monkeypatch.setattr(quality, "_FEATURES_PER_SHARD", 8000)
    baseline_model = quality.train(docs, labels, epochs=2)
    repartitioned_model = quality.train(
        docs.repartition(7), labels.repartition(3), epochs=2
    )
    assert np.allclose(baseline_model.weights, repartitioned_model.weights)
    assert (
        baseline_model.classify(docs)
        .filter("predicted != int(doc_id % 4 > 0)")
        .isEmpty()
    )


def test_training_uses_every_labelled_doc(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    labels = docs.selectExpr("doc_id", "1 AS label")
    model = quality.train(docs, labels, epochs=1, ftrl=quality.Ftrl(l1=0))
    _, buckets, _ = model.features.of(pa.array([f"word{n}" for n in range(12_000)]))
    assert (model.weights[buckets] > 0).all()


def test_features_are_normalised_ngram_counts():
    row_indices, _, values = quality.NgramFeatures().of(pa.array(["a b a b", None]))
    counts = Counter(["a", "b", "a", "b", "^a", "ab", "ba", "ab"]).values()
    l2_norm = math.hypot(*counts)
    assert sorted(values) == pytest.approx(sorted(n / l2_norm for n in counts))
    assert set(row_indices) == {0}


def test_ftrl_update_produces_expected_state_and_weights():
    ftrl = quality.Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), label=1, prior=0.0)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert ftrl.weights(*state) == pytest.approx([0.4 / (1.5 / 0.5 + 2), 0, 0])


def test_scores_all_edge_case_docs(spark, model):
    scored_df = model.classify(
        make_edge_case_docs(spark, "score", "predicted", "label")
    )
    assert scored_df.columns == ["doc_id", "text", "score", "predicted", "label"]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 9
    rows_by_id = collect_by_id(scored_df)
    assert rows_by_id[0].score == rows_by_id[1].score == rows_by_id[2].score
    assert rows_by_id[0].score == pytest.approx((225 + 1) / (300 + 2))


def test_unseen_words_do_not_cause_rejection(spark, model):
    docs = spark.createDataFrame(
        [(0, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina")], DOCS_SCHEMA
    )
    assert model.classify(docs).first().score > 0.6


def test_end_of_long_doc_affects_prediction(spark, model):
    prefix = prose(1, 20_000)
    docs = spark.createDataFrame(
        [(0, prefix), (1, prefix + " spam" * 40_000)], DOCS_SCHEMA
    )
    assert {
        n: row.predicted for n, row in collect_by_id(model.classify(docs)).items()
    } == {0: 1, 1: 0}


def test_empty_training_set_gives_neutral_scores(docs, labels):
    empty_model = quality.train(docs.limit(0), labels.limit(0))
    assert {row.score for row in empty_model.classify(docs).collect()} == {0.5}
    assert empty_model.classify(docs.limit(0)).collect() == []
