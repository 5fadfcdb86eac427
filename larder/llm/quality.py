"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal, the follow-the-regularised-leader algorithm of McMahan et al.
(2013). Shards are trained in parallel, and their optimiser states are averaged after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import tokens
from larder.llm.batches import to_python_strings, apply_in_chunks, map_text_chunks
from larder.llm.sampling import labelled_texts, clean_labels
from larder.session import short_lived_shuffles, get_parallelism
from larder.sources.folders import scratch_scope

THRESHOLD = 0.3

_FEATURES_PER_SHARD = 500_000
# Each task pre-aggregates the updates of its shards, so it should process several of them.
_SHARDS_PER_TASK = 16
_REPEATED_WORD_HASH = np.uint64(1)


@dataclass(frozen=True)
class NgramFeatures:
    """Counts of the word n-grams up to ``order``, hashed into 2^``bits`` buckets.

    Punctuation is tokenized and case is preserved. A word that repeats the previous one is
    replaced with a sentinel, so keyword stuffing is detected even for words unseen in training.
    """

    order: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO matrix as (rows, buckets, values), L2-normalised per text."""
        tokenized = tokens.tokenize(to_python_strings(texts))
        masked_hashes = np.where(
            tokenized.hashes == tokenized.earlier(1),
            _REPEATED_WORD_HASH,
            tokenized.hashes,
        )
        tokenized = tokens.Tokens(masked_hashes, tokenized.counts)
        row_offsets = tokenized.owners() << self.bits
        flat_indices = [
            row_offsets
            + (tokenized.ngrams(length) >> np.uint64(64 - self.bits)).view(np.int64)
            for length in range(1, self.order + 1)
        ]
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = unique_indices >> self.bits
        buckets = unique_indices & ((1 << self.bits) - 1)
        return rows, buckets, counts / np.sqrt(np.bincount(rows, counts * counts))[rows]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; 0 where ``|z| <= l1``."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        buckets: np.ndarray,
        values: np.ndarray,
        label: int,
        prior: float,
    ) -> None:
        """Update ``state``, whose two rows are z and n, in place with one example."""
        z, n = state.take(buckets, axis=1)
        weights = self.weights(z, n)
        gradient = (_sigmoid(prior + weights @ values) - label) * values
        updated_n = n + gradient * gradient
        state[0, buckets] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, buckets] = updated_n


@dataclass(frozen=True)
class QualityModel:
    """A model with one weight per feature bucket and the log-odds of a good label as ``prior``.

    The prior replaces a fitted intercept, which could cause a text to be rejected just for being
    short or in an unseen language.
    """

    features: NgramFeatures
    weights: np.ndarray
    prior: float

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty text gets the prior."""

        def score_chunk(texts: pa.Array) -> pa.Array:
            rows, buckets, values = self.features.of(texts)
            dot_products = np.bincount(rows, self.weights[buckets] * values, len(texts))
            return pa.array(_sigmoid(self.prior + dot_products))

        return apply_in_chunks(text, score_chunk, "double")

    def classify(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace the ``score`` and ``predicted`` (1: good) columns."""
        scored_df = docs_df.withColumn("score", self.probability("text"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    examples_per_class: int | None = None,
    epochs: int = 4,
    features: NgramFeatures = NgramFeatures(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit the model on all good (label 1) and bad (label 0) documents.

    Rows with a null id or label are ignored, and examples are deduplicated. With no examples,
    every text scores 0.5. The model does not depend on input ordering or partitioning.
    Set ``examples_per_class`` to cap the size of each class for a quick trial.
    """

    def count_features(texts: pa.Array) -> pa.Array:
        return pa.array(np.bincount(features.of(texts)[0], minlength=len(texts)))

    spark = docs_df.sparkSession
    is_positive = F.col("label") == 1
    num_positive, num_negative = (
        clean_labels(labels_df)
        .agg(F.count_if(is_positive), F.count_if(~is_positive))
        .first()
    )
    prior = math.log((num_positive + 1) / (num_negative + 1))
    state = np.zeros((2, 1 << features.bits))
    with scratch_scope(spark), short_lived_shuffles(spark):
        examples_df = labelled_texts(docs_df, labels_df, examples_per_class).select(
            F.xxhash64("doc_id", "text", "label").alias("key"), "text", "label"
        )
        counts_df = examples_df.select(
            "key", apply_in_chunks("text", count_features, "long").alias("cells")
        )
        total_features = counts_df.distinct().agg(F.sum("cells")).first()[0] or 0
        num_shards = math.ceil(total_features / _FEATURES_PER_SHARD)
        num_tasks = max(
            num_shards // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        sharded_df = examples_df.withColumn("shard", F.pmod("key", F.lit(num_shards)))
        sharded_df = sharded_df.repartitionById(
            min(num_tasks, get_parallelism(spark)), F.col("shard").cast("int")
        )
        for epoch in range(epochs if num_shards else 0):
            state = (
                state
                + _sum_shard_updates(sharded_df, state, prior, features, ftrl, epoch)
                / num_shards
            )
    return QualityModel(features, ftrl.weights(*state), prior)


def _sum_shard_updates(
    examples_df: DataFrame,
    start: np.ndarray,
    prior: float,
    features: NgramFeatures,
    ftrl: Ftrl,
    epoch: int,
) -> np.ndarray:
    """Train every shard from the same initial state and sum the state deltas per bucket.

    Features are larger than their source texts, so they are recomputed rather than persisted.
    """

    def featurize(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            rows, buckets, values = features.of(chunk["text"])
            offsets = np.searchsorted(rows, np.arange(1, len(chunk)))
            metadata = (chunk[name].to_pylist() for name in ("shard", "key", "label"))
            feature_arrays = (
                np.split(array, offsets)
                for array in (buckets, values.astype(np.float32))
            )
            yield from zip(*metadata, *feature_arrays)

    def train_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(start)
        for _, shard in groupby(featurize(chunks), itemgetter(0)):
            state = start.copy()
            for _, duplicates in groupby(shard, itemgetter(1)):
                *_, label, buckets, values = next(duplicates)
                ftrl.learn(state, buckets, values, label, prior)
            total += state - start
        updated = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            {"bucket": updated, "z": total[0, updated], "n": total[1, updated]}
        )

    sorted_df = examples_df.sortWithinPartitions(
        "shard", F.xxhash64("key", F.lit(epoch)), "key"
    )
    updates = (
        map_text_chunks(sorted_df, train_partition, "bucket long, z double, n double")
        .groupBy("bucket")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    deltas = np.zeros_like(start)
    deltas[:, updates["bucket"].to_numpy()] = (
        updates["z"].to_numpy(),
        updates["n"].to_numpy(),
    )
    return deltas


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
