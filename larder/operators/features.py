"""Customer feature vectors: six profile features followed by one feature per dish sold.

The customer-by-dish matrix is never pivoted. It stays in long format (``cells``) or as one sparse
row per customer, so its size scales with purchases rather than customers times dishes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import finite_or_zero
from larder.operators import purchases
from larder.operators.clustering.points import Points
from larder.operators.ordering import with_row_number
from larder.operators.purchases import DEMOGRAPHIC_COLUMNS, PROFILE_ATTRIBUTES
from larder.session import run_concurrently, spread
from larder.sources.folders import materialized

PROFILE_FEATURES = (*PROFILE_ATTRIBUTES, "total_spent")
FIRST_DISH_POSITION = len(PROFILE_FEATURES)


def label_dictionaries(clean_events: DataFrame) -> DataFrame:
    """Build a label encoding for each demographic column, numbered from 0 in code point order."""
    counts = (
        clean_events.unpivot([], list(DEMOGRAPHIC_COLUMNS), "feature", "label")
        .groupBy("feature", "label")
        .agg(F.count("*").alias("event_count"))
    )
    encoded = with_row_number(counts, ["feature"], ["label"], "code", first=0)
    return encoded.select("feature", "label", "code", "event_count")


def dish_positions(units: DataFrame) -> DataFrame:
    """Assign a ``feature_index`` to each dish bought by a known customer, ordered by id."""
    item_ids = purchases.filter_known_customers(units).select("item_id").distinct()
    return with_row_number(
        item_ids, [], ["item_id"], "feature_index", first=FIRST_DISH_POSITION
    )


@dataclass(frozen=True)
class CustomerFeatures:
    """Customer ``profiles`` and ``units``, with their ``labels`` and ``dishes`` encoding tables."""

    profiles: DataFrame
    units: DataFrame
    labels: DataFrame
    dishes: DataFrame
    customer_count: int
    width: int
    unseen_codes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def learn(cls, clean_events: DataFrame) -> CustomerFeatures:
        """Build customer features from the events, fitting the encoding on the same events."""

        def build_profiles() -> tuple[DataFrame, int]:
            profiles = materialized(purchases.user_profiles(clean_events))
            return profiles, profiles.count()

        def build_dish_features() -> tuple[DataFrame, DataFrame, int]:
            units = materialized(purchases.aggregate_units_bought(clean_events))
            dishes = dish_positions(units)
            return units, dishes, FIRST_DISH_POSITION + dishes.count()

        (profiles, customer_count), (units, dishes, num_features), labels = (
            run_concurrently(
                clean_events.sparkSession,
                build_profiles,
                build_dish_features,
                lambda: label_dictionaries(clean_events),
            )
        )
        return cls(profiles, units, labels, dishes, customer_count, num_features)

    @classmethod
    def encoded_as(
        cls, profiles: DataFrame, units: DataFrame, labels: DataFrame, scaler: DataFrame
    ) -> CustomerFeatures:
        """Build features using the encoding from a previous training run.

        Unseen labels are assigned the code after the last known one, and unseen dishes are
        dropped.
        """
        profiles = materialized(profiles)
        dishes = scaler.select("item_id", "feature_index").dropna()
        customer_count, num_features, label_counts = run_concurrently(
            profiles.sparkSession,
            profiles.count,
            scaler.count,
            labels.groupBy("feature").count().collect,
        )
        return cls(
            profiles,
            units,
            labels,
            dishes,
            customer_count,
            num_features,
            unseen_codes=dict(label_counts),
        )

    def event_count(self) -> int:
        """Count the events passed to :meth:`learn`; each has one label per demographic column."""
        (label_total,) = self.labels.agg(F.sum("event_count")).first()
        return (label_total or 0) // len(DEMOGRAPHIC_COLUMNS)

    def cells(self) -> DataFrame:
        """Return (user_id, feature_index, amount) for all profile features and purchased dishes."""
        entries = [
            _profile_entry(name, self.unseen_codes.get(name))
            for name in PROFILE_FEATURES
        ]
        profile_cells = (
            self.profiles.select("user_id", F.inline(F.array(*entries)))
            .join(self.labels, ["feature", "label"], "left")
            .select(
                "user_id", "feature_index", F.coalesce("code", "number").alias("amount")
            )
        )
        dish_cells = (
            purchases.filter_known_customers(self.units)
            .join(self.dishes, "item_id")
            .select("user_id", "feature_index", F.col("total_purchases").cast("double"))
        )
        return profile_cells.union(dish_cells)

    def vectors(self) -> DataFrame:
        """Return a sparse vector per customer: ascending ``positions`` and non-zero ``amounts``."""
        nonzero_cell = F.when(F.col("amount") != 0, F.struct("feature_index", "amount"))
        return (
            self.cells()
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(nonzero_cell)).alias("cells"))
            .select(
                "user_id",
                F.lit(self.width).alias("vector_size"),
                F.col("cells.feature_index").alias("positions"),
                F.col("cells.amount").alias("amounts"),
            )
        )

    def scaler(self) -> DataFrame:
        """Compute each feature's mean and population standard deviation over all customers.

        Customers who never bought a dish have no row; their zeros are pooled in as a second group.
        """
        density = F.count("*") / max(self.customer_count, 1)
        mean = F.avg("amount")
        variance = F.when(
            F.min("amount") < F.max("amount"), F.var_pop("amount")
        ).otherwise(0.0)
        moments = (
            self.cells()
            .groupBy("feature_index")
            .agg(
                (density * mean).alias("mean_value"),
                F.sqrt(density * (variance + (1 - density) * mean * mean)).alias(
                    "std_value"
                ),
                F.count_if(F.col("amount") != 0).alias("nonzero_users"),
            )
        )
        feature_name = F.coalesce(
            F.get(F.lit(list(PROFILE_FEATURES)), "feature_index"),
            F.concat(F.lit("item_"), F.col("item_id").cast("string")),
        )
        return moments.join(self.dishes, "feature_index", "left").select(
            "feature_index",
            feature_name.alias("feature"),
            "item_id",
            *moments.columns[1:],
        )

    def standardized(self, scaler: DataFrame) -> DataFrame:
        """Return each customer's profile z-scores and sum of squared z-scores over all features."""
        (baseline_squared_norm,) = scaler.agg(
            F.sum(_scaled_mean() * _scaled_mean())
        ).first()
        value = _scaled_value()
        feature_index = F.col("feature_index")
        z_scores = [
            F.max(F.when(feature_index == position, value)).alias(f"z_{name}")
            for position, name in enumerate(PROFILE_FEATURES)
        ]
        squared_norm = F.sum(value * (value - 2 * _scaled_mean())) + F.lit(
            baseline_squared_norm
        )
        return (
            self.cells()
            .join(scaler, "feature_index")
            .groupBy("user_id")
            .agg(*z_scores, F.greatest(squared_norm, F.lit(0.0)).alias("squared_norm"))
        )

    def points(self, scaler: DataFrame) -> Points:
        """Return customers as sparse points that preserve distances between standardized vectors.

        The points are materialized, so losing an executor while iterating costs only a re-read.
        """
        points_df = materialized(
            self.cells()
            .join(scaler, "feature_index")
            .select(
                "user_id",
                F.struct("feature_index", _scaled_value().alias("value")).alias("cell"),
            )
            .transform(spread, ["user_id"])
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
            .selectExpr(
                "user_id",
                "cells.feature_index AS positions",
                "cells.value AS coordinates",
            )
        )
        return Points(
            points_df, self.customer_count, self.width, points_df.rdd.getNumPartitions()
        )


def standardize_centres(centres: DataFrame, scaler: DataFrame) -> DataFrame:
    """Convert each cluster centre of :meth:`CustomerFeatures.points` to an array of z-scores.

    Centres are keyed by all columns other than ``feature_index`` and ``value``.
    """
    keys = [name for name in centres.columns if name not in ("feature_index", "value")]
    cell = F.struct("feature_index", (F.col("value") - _scaled_mean()).alias("z"))
    return (
        centres.join(scaler, "feature_index")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(cell))["z"].alias("centre"))
    )


def _profile_entry(name: str, unseen_code: int | None) -> Column:
    """Build a profile feature struct, with ``number`` as the fallback if ``label`` has no code."""
    if name in DEMOGRAPHIC_COLUMNS:
        label = F.col(name)
        numeric_value = F.lit(unseen_code).cast("double")
    else:
        label = F.lit(None).cast("string")
        numeric_value = finite_or_zero(F.col(name))
    return F.struct(
        F.lit(PROFILE_FEATURES.index(name)).alias("feature_index"),
        F.lit(name).alias("feature"),
        label.alias("label"),
        numeric_value.alias("number"),
    )


def _divide_by_std(amount: Column) -> Column:
    return F.when(F.col("std_value") > 0, amount / F.col("std_value")).otherwise(0.0)


def _is_dish() -> Column:
    return F.col("feature_index") >= FIRST_DISH_POSITION


def _scaled_value() -> Column:
    """Return the z-score plus :func:`_scaled_mean`. Dishes stay uncentred to preserve sparsity."""
    amount = F.col("amount")
    return _divide_by_std(
        F.when(_is_dish(), amount).otherwise(amount - F.col("mean_value"))
    )


def _scaled_mean() -> Column:
    """Return a feature's mean after scaling: mean / std for dishes, 0 for profile features."""
    return F.when(_is_dish(), _divide_by_std(F.col("mean_value"))).otherwise(0.0)
