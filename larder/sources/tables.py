"""Read the input tables with their declared schemas."""

import logging
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import run_concurrently
from larder.sources import folders
from larder.sources.schemas import SCHEMAS, require_columns
from larder.sources.versions import read_published

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"
WEEKLY_PREFIX = "weekly:"
FILE_FORMATS = ("parquet", "orc")

_DISH_ID_COLUMNS = {"catalog_items": "id", "user_events": "item_id"}


def conform_to_schema(
    df: DataFrame, table: str, keep_extra: bool = False, dish_id_type: str | None = None
) -> DataFrame:
    """Select and cast the table's declared columns, raising if any is missing.

    Strings that cannot be cast become null, and their counts are logged. String dish IDs
    remain strings unless ``dish_id_type`` overrides the type.
    """
    schema = _resolve_schema(df, table, dish_id_type)
    quoted_names = _quoted_column_names(df)
    if cast_checks := unreadable(df, table, dish_id_type):
        counts = df.agg(
            *(F.count_if(check).alias(name) for name, check in cast_checks.items())
        ).first()
        if invalid_counts := {
            name: count for name, count in counts.asDict().items() if count
        }:
            log.warning(
                "unreadable values in %s count as null: %s", table, invalid_counts
            )
    cast_exprs = [
        f"{'TRY_CAST' if name in cast_checks else 'CAST'}({quoted_names[name]} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    ]
    extra_columns = [
        quoted
        for name, quoted in quoted_names.items()
        if keep_extra and name not in schema
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def unreadable(
    df: DataFrame, table: str, dish_id_type: str | None = None
) -> dict[str, Column]:
    """Return a predicate flagging failed casts for each string column declared as another type."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    quoted_names = _quoted_column_names(df)
    return {
        name: F.col(quoted_names[name]).isNotNull()
        & F.col(quoted_names[name]).try_cast(dtype).isNull()
        for name, dtype in _resolve_schema(df, table, dish_id_type).items()
        if source_types[name] == "string" != dtype
    }


def _resolve_schema(
    df: DataFrame, table: str, dish_id_type: str | None
) -> dict[str, str]:
    require_columns(table, df.columns)
    if table not in _DISH_ID_COLUMNS:
        return SCHEMAS[table]
    is_string = (_DISH_ID_COLUMNS[table], "string") in {
        (name.lower(), dtype) for name, dtype in df.dtypes
    }
    return SCHEMAS[table] | {
        _DISH_ID_COLUMNS[table]: dish_id_type or ("string" if is_string else "bigint")
    }


def _quoted_column_names(df: DataFrame) -> dict[str, str]:
    return {name.lower(): f"`{name}`" for name in df.columns}


class Tables:
    """Lazily loaded input tables from a single source.

    ``source`` is one of:

    * a folder containing ``<table>.parquet`` or ``<table>.orc``, each a file or a folder of files;
    * a folder written by the loaders in :mod:`larder.sources.exports`;
    * ``catalog:<namespace>``, for tables in any catalog configured in the session, such as a
      metastore or a warehouse connector;
    * ``weekly:<folder>``, for weekly demand that was published, merged or streamed there. Jobs that
      need nothing else then skip the join of orders and lines, which is their largest shuffle.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = str(source).rstrip("/")

    @property
    def weekly_folder(self) -> str | None:
        """The weekly demand folder for a ``weekly:`` source, otherwise None."""
        is_weekly = self.source.startswith(WEEKLY_PREFIX)
        return self.source.removeprefix(WEEKLY_PREFIX) if is_weekly else None

    def read(self, table: str, keep_extra: bool = False) -> DataFrame:
        """Read a table by name. ``keep_extra`` retains columns outside its declared schema."""
        return conform_to_schema(self.raw(table), table, keep_extra)

    def unless_given(self, df: DataFrame | None, table: str) -> DataFrame:
        """Conform ``df`` to the table's schema, or read the table if ``df`` is None."""
        return self.read(table) if df is None else conform_to_schema(df, table)

    def raw(self, table: str) -> DataFrame:
        """Read a table as stored, without applying its declared schema."""
        if self.weekly_folder:
            raise ValueError(
                f"this job reads {table}, but {self.source} holds only weekly demand"
            )
        if self.source.startswith(CATALOG_PREFIX):
            return self.spark.table(
                f"{self.source.removeprefix(CATALOG_PREFIX)}.{table}"
            )
        for file_format in FILE_FORMATS:
            path = f"{self.source}/{table}.{file_format}"
            if folders.exists(self.spark, path):
                return self.spark.read.format(file_format).load(path)
        return read_published(self.spark, f"{self.source}/{table}")

    @cached_property
    def places(self) -> DataFrame:
        return self.read("places")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("food_orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self.read("order_items")

    def order_tables(self) -> list[DataFrame]:
        """Load places, orders and lines concurrently, as file listing is slow for large tables."""
        return run_concurrently(
            self.spark, lambda: self.places, lambda: self.orders, lambda: self.lines
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog, with IDs cast to match the dish ID type of the purchase events."""
        try:
            id_type = _resolve_schema(self.raw("user_events"), "user_events", None)[
                "item_id"
            ]
        except (FileNotFoundError, AnalysisException):
            id_type = SCHEMAS["catalog_items"]["id"]
        return conform_to_schema(
            self.raw("catalog_items"), "catalog_items", dish_id_type=id_type
        )

    @cached_property
    def events(self) -> DataFrame:
        return self.read("user_events")

    @cached_property
    def forecast_requests(self) -> DataFrame:
        return self.read("forecast_requests")

    @cached_property
    def recommendation_requests(self) -> DataFrame:
        return self.read("recommendation_requests")
