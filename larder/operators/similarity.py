"""Item-item cosine similarity between the columns of the customer-item purchase matrix.

A self-join on customer would be quadratic for a shared account. Instead, the matrix is partitioned
into item blocks and customer shards, and each task multiplies two blocks within a shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_lookup
from larder.operators.ordering import top_n_per_group
from larder.session import spread
from larder.sources.folders import materialized

DISHES_PER_BLOCK = 1000
ROWS_PER_TASK = 200_000

_CUSTOMERS_PER_BLOCK = 2000


def find_similar_items(units: DataFrame, count: int) -> DataFrame:
    """Return each item's top ``count`` neighbours by cosine similarity; ties go to the lower id."""
    units = materialized(units)
    norms = materialized(
        units.groupBy("item_id").agg(
            F.sqrt(F.sum(F.pow("total_purchases", 2))).alias("length")
        )
    )
    pairs = _products(units, blocks=norms.count() // DISHES_PER_BLOCK + 1)
    pairs = join_lookup(pairs, norms, ["item_id"])
    pairs = join_lookup(
        pairs, norms.toDF("similar_item_id", "other_length"), ["similar_item_id"]
    )
    cosine = F.col("product") / (F.col("length") * F.col("other_length"))
    order_by = [F.round("similarity", 9).desc(), "similar_item_id"]
    top_pairs = top_n_per_group(
        pairs.withColumn("similarity", cosine), ["item_id"], order_by, count, "pick"
    )
    return top_pairs.select(
        "item_id", "pick", "similar_item_id", "shared_users", "similarity"
    )


def _products(units: DataFrame, blocks: int) -> DataFrame:
    """Compute the dot ``product`` and ``shared_users`` for item pairs with a customer in common."""
    num_shards = units.count() // (blocks * ROWS_PER_TASK) + 1
    blocked_units = units.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    )
    user_blocks = blocked_units.groupBy("user_id").agg(
        F.collect_set("block").alias("visited")
    )
    partition_cols = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
        "shard": F.pmod(F.xxhash64("user_id"), F.lit(num_shards)),
    }
    replicated = join_lookup(blocked_units, user_blocks, ["user_id"]).withColumn(
        "facing", F.explode("visited")
    )
    id_type = dict(units.dtypes)["item_id"]
    schema = f"item_id {id_type}, similar_item_id {id_type}, shared_users long, product double"
    return (
        spread(
            replicated.withColumns(partition_cols).drop("visited", "facing"),
            list(partition_cols),
        )
        .groupBy(*partition_cols)
        .applyInArrow(_multiply_blocks, schema)
        .groupBy("item_id", "similar_item_id")
        .agg(
            F.sum("shared_users").alias("shared_users"),
            F.sum("product").alias("product"),
        )
    )


def _multiply_blocks(cells: pa.Table) -> pa.Table:
    customers, items = (
        cells[name].combine_chunks().dictionary_encode()
        for name in ("user_id", "item_id")
    )
    chunk_ids, row_indices = np.divmod(
        customers.indices.to_numpy(), _CUSTOMERS_PER_BLOCK
    )
    col_indices = items.indices.to_numpy()
    quantities = cells["total_purchases"].to_numpy()
    num_items = len(items.dictionary)
    dot_products, shared_users = np.zeros((2, num_items, num_items))
    for chunk_id in range(chunk_ids.max() + 1):
        mask = chunk_ids == chunk_id
        matrix = np.zeros((row_indices[mask].max() + 1, num_items))
        matrix[row_indices[mask], col_indices[mask]] = quantities[mask]
        indicator = (matrix != 0).astype(np.float32)
        dot_products += matrix.T @ matrix
        shared_users += indicator.T @ indicator

    # Emit only cross-block pairs for two distinct blocks, and off-diagonal pairs for a single one.
    pair_sides = np.arange(num_items)
    if cells["low"][0] != cells["high"][0]:
        pair_sides[col_indices] = cells["block"].to_numpy()
    left_idx, right_idx = np.nonzero(shared_users * (pair_sides[:, None] != pair_sides))
    return pa.table(
        {
            "item_id": items.dictionary.take(left_idx),
            "similar_item_id": items.dictionary.take(right_idx),
            "shared_users": shared_users[left_idx, right_idx].astype(np.int64),
            "product": dot_products[left_idx, right_idx],
        }
    )
