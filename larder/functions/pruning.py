"""Prefilter a large table before joining it to a small one, without changing the join result."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

MAX_BROADCAST_BYTES = 4 * 2**20
_BYTES_PER_ROW = 16


def within_range(df: DataFrame, key: str) -> Column:
    """Build a predicate that checks whether ``key`` lies between its min and max in ``df``.

    The bounds are pushed down to the scan, which can then skip most files when the column
    increases over time, as ids and dates do.
    """
    return _between(df.schema[key], df.agg(*_min_max_as_strings(key)).first())


def build_key_filter(
    lookup_df: DataFrame, keys: Sequence[str], exactly: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prunes rows that cannot join to ``lookup_df``, without a shuffle.

    The first join key is range-filtered as in :func:`within_range`. If the lookup keys are small
    enough to broadcast, a semi join then keeps only exact matches. Setting ``exactly`` forces the
    semi join, at the cost of a shuffle when the keys are too large to broadcast.
    """
    size_expr = F.sum(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ROW)
    estimated_bytes, *bounds = lookup_df.agg(
        size_expr, *_min_max_as_strings(keys[0])
    ).first()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        in_range_df = df.filter(_between(lookup_df.schema[keys[0]], bounds))
        keys_df = lookup_df.select(*keys)
        if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
            keys_df = F.broadcast(keys_df)
        elif not exactly:
            return in_range_df
        return in_range_df.join(keys_df, list(keys), "left_semi").select(*df.columns)

    return filter_by_keys


def _min_max_as_strings(key: str) -> list[Column]:
    """Return min and max aggregates cast to string, since Python dates stop at year 9999."""
    return [F.min(key).cast("string"), F.max(key).cast("string")]


def _between(key: StructField, bounds: Sequence[str | None]) -> Column:
    return F.col(key.name).between(
        *(F.lit(bound).cast(key.dataType) for bound in bounds)
    )
