"""Data quality checks that count raw rows the jobs would silently drop or duplicate."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.measures import is_positive
from larder.functions.times import parse_instant

AUDITED_TABLES = (
    "places",
    "food_orders",
    "order_items",
    "catalog_items",
    "user_events",
)


def aggregate_named_counts(
    df: DataFrame, label_col: str, counts: Mapping[str, Column]
) -> DataFrame:
    """Compute ``counts`` in one pass as (``label_col``, row_count) rows, replacing null with 0."""
    aggregates = [
        F.coalesce(count, F.lit(0)).alias(label) for label, count in counts.items()
    ]
    return df.agg(*aggregates).unpivot([], list(counts), label_col, "row_count")


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (source, issue, row_count) per check. Duplicate rows match on every input column."""
    findings = [
        _count_key_violations(tables, "food_orders", "place_id", parent="places"),
        _count_key_violations(tables, "order_items", "order_id", parent="food_orders"),
        _count_key_violations(tables, "user_events", "item_id", parent="catalog_items"),
        _count_duplicate_rows(tables, "order_items"),
        _count_duplicate_rows(tables, "user_events"),
        _count_value_issues(
            tables, "food_orders", null_created=_count_nulls("created")
        ),
        _count_value_issues(tables, "order_items", null_item=_count_nulls("item_id")),
        _count_value_issues(
            tables,
            "catalog_items",
            bad_price=_count_non_positive("price"),
            bad_time=_count_invalid_timestamps("availabletime"),
        ),
        _count_value_issues(
            tables,
            "user_events",
            null_visitor=_count_nulls("visitorid"),
            bad_price=_count_non_positive("originalprice"),
            bad_quantity=_count_non_positive("quantity"),
            bad_time=_count_invalid_timestamps("eventtime"),
        ),
    ]
    parts = F.split("finding", "/")
    return reduce(DataFrame.union, findings).select(
        parts[0].alias("source"), parts[1].alias("issue"), "row_count"
    )


def _count_value_issues(
    tables: Mapping[str, DataFrame], source: str, **issues: Column
) -> DataFrame:
    counts = {f"{source}/{issue}": count for issue, count in issues.items()}
    return aggregate_named_counts(tables[source], "finding", counts)


def _count_duplicate_rows(tables: Mapping[str, DataFrame], source: str) -> DataFrame:
    df = tables[source]
    row_counts = df.groupBy(*(f"`{name}`" for name in df.columns)).agg(
        F.count("*").alias("_rows")
    )
    return aggregate_named_counts(
        row_counts, "finding", {f"{source}/repeated_row": F.sum(F.col("_rows") - 1)}
    )


def _count_key_violations(
    tables: Mapping[str, DataFrame], child: str, foreign_key: str, parent: str
) -> DataFrame:
    """Count child rows whose ``foreign_key`` matches no parent, and duplicate parent ids.

    Both sides are counted per id instead of being joined, so partial aggregation reduces a null
    or hot key to a single row per task.
    """
    child_keys = tables[child].select(
        F.col(foreign_key).alias("id"), F.lit(False).alias("is_parent")
    )
    counts_by_id = (
        child_keys.union(tables[parent].select("id", F.lit(True)))
        .groupBy("id")
        .agg(F.count_if("is_parent").alias("parents"), F.count("*").alias("rows"))
    )
    has_parent = F.col("id").isNotNull() & (F.col("parents") > 0)
    orphan_count = F.when(~has_parent, F.col("rows") - F.col("parents"))
    counts = {
        f"{child}/unknown_{foreign_key.removesuffix('_id')}": F.sum(orphan_count),
        f"{parent}/repeated_id": F.sum(F.when(has_parent, F.col("parents") - 1)),
    }
    return aggregate_named_counts(counts_by_id, "finding", counts)


def _count_nulls(col_name: str) -> Column:
    return F.count_if(F.col(col_name).isNull())


def _count_non_positive(col_name: str) -> Column:
    return F.count("*") - F.count_if(is_positive(F.col(col_name)))


def _count_invalid_timestamps(col_name: str) -> Column:
    return F.count("*") - F.count(parse_instant(F.col(col_name)))
