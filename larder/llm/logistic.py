"""Logistic regression on hashed terms: fitted by MLlib, applied as a Spark SQL expression."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import constant

BUCKETS = 1 << 16

_MIN_EXAMPLES = 3


@dataclass(frozen=True)
class HashedLogistic:
    """Multinomial model with per-class intercepts and sparse weights keyed by hash bucket."""

    intercepts: list[float]
    weights: dict[int, list[float]]

    def margins(self, terms: Column) -> Column:
        """Return the unnormalized logit of each class for an array of integer terms."""
        weight_table = constant(
            [self.weights.get(n) for n in range(BUCKETS)], "array<array<double>>"
        )

        def add_weights(acc: Column, bucket: Column) -> Column:
            return F.coalesce(
                F.zip_with(weight_table[bucket], acc, lambda a, b: a + b), acc
            )

        return F.aggregate(
            _hash_to_buckets(terms),
            constant(self.intercepts, "array<double>"),
            add_weights,
        )


def fit(examples: DataFrame, reg_param: float, telling: Column) -> HashedLogistic:
    """Fit on a bounded table of ``terms`` and ``label``; labels must be contiguous from 0.

    Features are binary bucket indicators. A bucket gets weights only if it occurs in at least
    ``_MIN_EXAMPLES`` rows matching the ``telling`` predicate, which keeps the model sparse when
    one class is a catch-all.
    """
    occurrences = examples.filter(telling).select(
        F.explode(_hash_to_buckets(F.col("terms"))).alias("bucket")
    )
    frequent_buckets = (
        occurrences.groupBy("bucket").count().filter(F.col("count") >= _MIN_EXAMPLES)
    )
    buckets = sorted(row.bucket for row in frequent_buckets.collect()) or [0]
    hashing_tf = HashingTF(
        numFeatures=BUCKETS, binary=True, inputCol="terms", outputCol="hashed"
    )
    slicer = VectorSlicer(indices=buckets, inputCol="hashed", outputCol="features")
    regression = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, tol=1e-5
    )
    model = regression.fit(slicer.transform(hashing_tf.transform(examples)))
    bucket_weights = model.coefficientMatrix.toArray().T.round(3).tolist()
    return HashedLogistic(
        model.interceptVector.toArray().tolist(), dict(zip(buckets, bucket_weights))
    )


def _hash_to_buckets(terms: Column) -> Column:
    """Hash integer terms to distinct bucket indices, matching ``HashingTF``."""
    return F.array_distinct(
        F.transform(terms, lambda term: F.pmod(F.hash(term), F.lit(BUCKETS)))
    )
