"""Recommender storage: one table per component, plus metadata that is written last."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import in_utc
from larder.session import run_concurrently
from larder.sources import folders
from larder.sources.outages import READ_ERRORS
from larder.sources.schemas import to_ddl
from larder.sources.versions import FULL_VERSION, VersionedFolder

log = logging.getLogger(__name__)

MODEL_PATH = "recommendation_models/"

_DESCRIPTION_COLUMNS = {"title": "string", "price": "double"}
_SALES_COLUMNS = {"total_purchases": "bigint", "unique_users": "bigint"}
COMPONENTS = {
    "kmeans_model": {"cluster": "int", "feature_index": "int", "value": "double"},
    "scaler": {
        "feature_index": "int",
        "feature": "string",
        "item_id": "bigint",
        "mean_value": "double",
        "std_value": "double",
        "nonzero_users": "bigint",
    },
    "label_encoders": {"feature": "string", "label": "string", "code": "int"},
    "user_clusters": {
        "user_id": "string",
        "cluster": "int",
        "squared_distance": "double",
    },
    "cluster_recommendations": {
        "cluster": "int",
        "item_id": "bigint",
        **_SALES_COLUMNS,
        "popularity_score": "double",
        "cluster_rank": "int",
        **_DESCRIPTION_COLUMNS,
        "time_of_day": "string",
    },
    "item_details": {
        "item_id": "bigint",
        **_DESCRIPTION_COLUMNS,
        "currencycode": "string",
        "time_of_day": "string",
        **_SALES_COLUMNS,
    },
}
SEGMENT_COMPONENTS = ("kmeans_model", "scaler", "label_encoders", "user_clusters")
# Version kind with only SEGMENT_COMPONENTS: supports cluster assignment but not recommendations.
_SEGMENTS_ONLY = "segments"

METADATA_COLUMNS = {
    "model_version": "string",
    "training_date": "string",
    "n_clusters": "int",
    "random_state": "int",
    "model_path": "string",
    "total_users": "bigint",
    "total_items": "bigint",
}
_LAYOUT_COLUMNS = {"row_counts": "map<string, bigint>", "dish_id_type": "string"}


class CorruptStoreError(RuntimeError):
    """Raised when part of a stored recommender is missing or unreadable."""


@dataclass(frozen=True)
class Recommender:
    """A stored recommender version: its path, metadata and loaded components."""

    path: str
    metadata: Row
    components: Mapping[str, DataFrame]

    @property
    def ranking(self) -> DataFrame:
        """The dishes ranked by popularity within each cluster."""
        return self.components["cluster_recommendations"]

    def _additions(self) -> VersionedFolder:
        spark = self.components["user_clusters"].sparkSession
        return VersionedFolder(spark, f"{self.path}/added_customers")

    def customers(self) -> DataFrame:
        """Return all cluster assignments, flagging customers added after training as ``is_new``."""
        trained_df = self.components["user_clusters"]
        customers_df = trained_df.withColumn("is_new", F.lit(False))
        paths = self._additions().paths()
        if paths:
            added_df = trained_df.sparkSession.read.schema(trained_df.schema).parquet(
                *paths
            )
            customers_df = customers_df.union(
                added_df.withColumn("is_new", F.lit(True))
            )
        return customers_df

    def customer_count(self) -> int:
        """Return the number of :meth:`customers`, using the metadata if none were added."""
        if self.metadata.total_users is None or not self._additions().is_empty():
            return self.customers().count()
        return self.metadata.total_users

    def add_customers(self, assignments_df: DataFrame) -> None:
        """Append cluster assignments for new customers without rewriting existing rows."""
        with self._additions().new_version("added") as path:
            assignments_df.select(*COMPONENTS["user_clusters"]).write.parquet(path)


class RecommenderStore:
    """Model store with one version per training run, committed after its metadata is written."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or folders.create_scratch_folder(spark)
        self.folder = VersionedFolder(spark, f"{root}/{MODEL_PATH}")

    def save(
        self,
        components: Mapping[str, DataFrame],
        as_of: datetime,
        n_clusters: int,
        seed: int,
    ) -> Recommender:
        """Write the components, then the metadata with each component's row count."""

        def write_component(name: str) -> tuple[DataFrame, int]:
            df = components[name].select(*COMPONENTS[name])
            table = folders.write_table(df, f"{path}/{name}")
            return table, table.count()

        kind = (
            FULL_VERSION if components.keys() == COMPONENTS.keys() else _SEGMENTS_ONLY
        )
        with self.folder.new_version(kind) as path:
            tables, counts = zip(
                *run_concurrently(
                    self.spark, *(partial(write_component, n) for n in components)
                )
            )
            row_counts = dict(zip(components, counts))
            metadata = Row(
                model_version=f"{in_utc(as_of):%Y%m%d_%H%M%S}",
                training_date=f"{in_utc(as_of):%Y-%m-%dT%H:%M:%S}",
                n_clusters=n_clusters,
                random_state=seed,
                model_path=MODEL_PATH,
                total_users=row_counts.get("user_clusters"),
                total_items=row_counts.get("item_details"),
                row_counts=row_counts,
                dish_id_type=dict(components["scaler"].dtypes)["item_id"],
            )
            metadata_json = json.dumps(metadata.asDict())
            folders.write_text(
                self.spark, f"{path}/metadata/metadata.json", metadata_json
            )
        return Recommender(path, metadata, dict(zip(components, tables)))

    def metadata(self, path: str) -> DataFrame:
        """Read the metadata of the version at ``path`` as a single-row DataFrame."""
        reader = self.spark.read.schema(to_ddl(METADATA_COLUMNS | _LAYOUT_COLUMNS))
        return reader.json(f"{path}/metadata", mode="FAILFAST")

    def load(
        self, names: Sequence[str] = tuple(COMPONENTS), carry_on: bool = False
    ) -> Recommender:
        """Load the metadata and named components from the latest version that has them all.

        Missing or corrupt components raise an error, or with ``carry_on`` are logged and skipped.
        """
        kinds = (
            (FULL_VERSION, _SEGMENTS_ONLY)
            if set(names) <= set(SEGMENT_COMPONENTS)
            else (FULL_VERSION,)
        )
        path = self.folder.latest(*kinds).path
        try:
            (metadata,) = self.metadata(path).take(1)
        except (*READ_ERRORS, ValueError) as error:
            raise CorruptStoreError(
                f"{path}: metadata is missing or unreadable"
            ) from error

        def read_component(name: str) -> DataFrame | str:
            if not folders.exists(self.spark, f"{path}/{name}"):
                return f"{name} is missing"
            columns = dict(COMPONENTS[name])
            if "item_id" in columns and metadata.dish_id_type:
                columns["item_id"] = metadata.dish_id_type
            table = self.spark.read.schema(to_ddl(columns)).parquet(f"{path}/{name}")
            try:
                actual = table.count()
            except READ_ERRORS:
                return f"{name} is unreadable"
            expected = (metadata.row_counts or {}).get(name, actual)
            return (
                table
                if actual == expected
                else f"{name} has {actual} of {expected} rows"
            )

        results = run_concurrently(
            self.spark, *(partial(read_component, name) for name in names)
        )
        if errors := "; ".join(result for result in results if isinstance(result, str)):
            if not carry_on:
                raise CorruptStoreError(f"{path}: {errors}")
            log.warning("serving from a damaged store, %s: %s", path, errors)
        valid_components = {
            name: table
            for name, table in zip(names, results)
            if not isinstance(table, str)
        }
        return Recommender(path, metadata, valid_components)

    def summary(self) -> DataFrame:
        """Validate the latest full version and return its metadata and component names."""
        recommender = self.load()
        component_names = F.lit(sorted(recommender.components)).alias("components")
        return self.metadata(recommender.path).select(
            *METADATA_COLUMNS, component_names
        )
