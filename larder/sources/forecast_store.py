"""Forecast model storage: a models table and an index of the successful fits."""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import in_utc
from larder.sources import folders
from larder.sources.schemas import to_ddl
from larder.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_KEY_COLUMNS = {"place_id": "bigint", "item_id": "bigint"}
_FIT_COLUMNS = {"aic": "double", "training_data_points": "int"}
MODEL_COLUMNS = _KEY_COLUMNS | {
    "ar": "array<double>",
    "ma": "array<double>",
    "sigma2": "double",
    "converged": "boolean",
    "forecast": "array<double>",
    "recursion": "array<double>",
    "last_week": "date",
}
INDEX_COLUMNS = (
    _KEY_COLUMNS
    | {"model_key": "string"}
    | _FIT_COLUMNS
    | {"last_updated": "timestamp"}
)

_IS_VALID_MODEL = """
    sigma2 >= 0 AND last_week IS NOT NULL AND size(forecast) >= size(recursion)
    AND forall(concat(ar, ma, forecast, recursion), weight -> weight IS NOT NULL)
"""


class LoadedModels(NamedTuple):
    """A store's ``index`` and the ``readable`` rows of its models table."""

    index: DataFrame
    readable: DataFrame

    @property
    def models(self) -> DataFrame:
        """The readable models joined to their index rows."""
        return self.readable.join(self.index, list(_KEY_COLUMNS))

    def unreadable(self) -> DataFrame:
        """Return the index rows whose model is missing or corrupt."""
        return self.index.join(self.readable, list(_KEY_COLUMNS), "left_anti")


class ForecastStore:
    """Model store with one version per training run, committed after its index is written."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def save(self, fits_df: DataFrame, as_of: datetime) -> int:
        """Save the fits and return the number indexed. Failed fits are stored but not indexed."""
        fits_df = fits_df.select(*MODEL_COLUMNS, *_FIT_COLUMNS, "error")
        with self.folder.new_version() as path:
            models_df = folders.write_table(fits_df, f"{path}/models")
            index_df = models_df.filter("error IS NULL").withColumns(
                {
                    "model_key": F.concat_ws("_", *_KEY_COLUMNS),
                    "last_updated": F.lit(in_utc(as_of)),
                }
            )
            folders.write_table(index_df.select(*INDEX_COLUMNS), f"{path}/index")
        total_count, failed_count = models_df.agg(
            F.count("*"), F.count("error")
        ).first()
        if failed_count:
            log.warning(
                "%d of %d fits failed; see the errors in %s/models",
                failed_count,
                total_count,
                path,
            )
        return total_count - failed_count

    def index(self, path: str | None = None) -> DataFrame:
        """Read the index of the version at ``path``, defaulting to the latest version."""
        path = path or self.folder.latest().path
        return self.spark.read.schema(to_ddl(INDEX_COLUMNS)).parquet(f"{path}/index")

    def load(
        self, series_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> LoadedModels:
        """Load the latest models. A corrupt index raises; corrupt models are logged and skipped.

        ``series_filter`` is applied first, so only the selected series are joined and validated.
        """
        path = self.folder.latest().path
        tables = self.index(path), self._stored(path, MODEL_COLUMNS).filter(
            _IS_VALID_MODEL
        )
        loaded = LoadedModels(
            *(map(series_filter, tables) if series_filter else tables)
        )
        skipped_count, sample_key = (
            loaded.unreadable().agg(F.count("*"), F.min("model_key")).first()
        )
        if skipped_count:
            log.warning(
                "skipping %d unreadable model(s) in %s, such as %s",
                skipped_count,
                path,
                sample_key,
            )
        return loaded

    def failures(self) -> DataFrame:
        """Return the series that failed to fit in the latest version, each with its ``error``."""
        return self._stored(
            self.folder.latest().path, _KEY_COLUMNS | {"error": "string"}
        ).dropna()

    def no_models(self) -> DataFrame:
        """Return an empty DataFrame with the schema of loaded models."""
        return self.spark.createDataFrame([], to_ddl(MODEL_COLUMNS | INDEX_COLUMNS))

    def _stored(self, path: str, columns: dict[str, str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "ignoreCorruptFiles", True
        )
        return reader.parquet(f"{path}/models")
