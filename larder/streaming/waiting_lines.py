"""Buffer for order lines that arrive before their order or the order's place."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.demand import prune_orders_for_lines
from larder.sources.folders import materialized
from larder.sources.tables import Tables
from larder.sources.versions import BatchFolder

_PENDING_LINES_SCHEMA = "order_id bigint, item_id bigint, tries int"


class PendingLinesBuffer:
    """Aggregates each micro-batch of lines, plus buffered lines whose order has since arrived.

    Some lines never match an order, so retries use exponential backoff: after t retries, a line
    is retried in the next batch whose ID is a multiple of 2^t. Lines never expire, and a batch's
    work does not grow with the entire backlog. ``count`` takes the tables, orders and lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        count: Callable[[Tables, DataFrame, DataFrame], DataFrame],
        needs_place: bool,
    ):
        self.spark, self.source = spark, source
        self.count, self.needs_place = count, needs_place
        self.folder = BatchFolder(spark, state_dir)

    def counts_of(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's counts, persisted with its pending lines so replays are idempotent."""
        if self.folder.needs(batch_id):
            due_levels = [
                retries
                for retries in range(batch_id.bit_length())
                if batch_id % 2**retries == 0
            ]
            new_lines = lines.select("order_id", "item_id", F.lit(-1).alias("tries"))
            candidates = new_lines.union(self._waiting(batch_id - 1, due_levels))
            tables = Tables(self.spark, self.source)
            orders = materialized(
                prune_orders_for_lines(tables.orders, candidates).drop("status")
            )
            pending = candidates.join(
                self._decided(tables, orders), "order_id", "left_anti"
            ).dropna()
            with self.folder.new_version("batch") as path:
                self.count(tables, orders, candidates).write.parquet(f"{path}/counts")
                pending.withColumn("tries", F.col("tries") + 1).write.parquet(
                    f"{path}/waiting"
                )
        return self.spark.read.parquet(f"{self.folder.path_of(batch_id)}/counts")

    def counts_still_due(self) -> DataFrame:
        """Return the counts that pending lines whose order has arrived will add when retried."""
        num_batches = self.folder.next_number()
        lines = self._waiting(num_batches - 1, range(num_batches.bit_length() + 1))
        tables = Tables(self.spark, self.source)
        return self.count(tables, prune_orders_for_lines(tables.orders, lines), lines)

    def _decided(self, tables: Tables, orders: DataFrame) -> DataFrame:
        """Return the IDs of the orders that are not waiting for a required place record."""
        if self.needs_place:
            matched = orders.join(
                tables.places.selectExpr("id AS place_id"), "place_id", "semi"
            )
            orders = orders.filter("place_id IS NULL").unionByName(matched)
        return orders.selectExpr("id AS order_id")

    def _waiting(
        self, last_batch_id: int, retry_levels: range | list[int]
    ) -> DataFrame:
        """Read the lines with the given retry counts still pending after ``last_batch_id``."""
        reader = self.spark.read.schema(_PENDING_LINES_SCHEMA)
        dfs = [reader.parquet()]
        for retries in retry_levels if last_batch_id >= 0 else ():
            last_due_id = last_batch_id - last_batch_id % 2**retries
            batch_ids = range(last_due_id, last_batch_id + 1, 2 ** max(retries - 1, 0))
            paths = [
                f"{self.folder.path_of(batch_id)}/waiting" for batch_id in batch_ids
            ]
            dfs.append(reader.parquet(*paths).filter(F.col("tries") == retries))
        return reduce(DataFrame.union, dfs)
