"""A Parquet table with one row per key, updated by upserting numbered batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.pruning import build_key_filter
from larder.session import get_parallelism
from larder.sources.folders import materialized, create_scratch_folder
from larder.sources.partitioned import MAX_FRAGMENTS, PartitionedTable
from larder.sources.versions import pin_settings, read_pinned_settings


def hash_buckets(
    spark: SparkSession, root: str, key: str, as_shuffled: bool = False
) -> Column:
    """Build a hash bucketing expression, using the session's parallelism as the bucket count.

    With ``as_shuffled``, buckets match the key's shuffle partitions, so a task that just grouped by
    the key writes one file instead of one per bucket. A table's layout is pinned on first use.
    """
    layout = read_pinned_settings(spark, f"{root}/layout")
    if not layout:
        shuffle_layout = {
            "buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
            "murmur3": True,
        }
        layout = shuffle_layout if as_shuffled else {"buckets": get_parallelism(spark)}
        pin_settings(spark, f"{root}/layout", **layout)
    key_hash = F.hash(key) if layout.get("murmur3") else F.xxhash64(key)
    return F.pmod(key_hash, F.lit(layout["buckets"]))


class KeyedTable:
    """A plain Parquet table that supports upserts. Keys must not be null; batch IDs start at 0.

    A batch reads only the partitions containing its keys and writes only the rows it changes.
    Writes are idempotent: a replayed batch is detected by its ID and skipped. ``partition`` is an
    expression over the keys and defaults to a hash of the first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        keys: Sequence[str],
        partition: Column | None = None,
        max_pieces: int = MAX_FRAGMENTS,
    ):
        self.spark, self.keys = spark, list(keys)
        root = root or create_scratch_folder(spark)
        self._placing_keys = {keys[0]} if partition is None else set(keys)
        if partition is None:
            partition = hash_buckets(spark, root, keys[0])
        self._rows = PartitionedTable(spark, root, partition, max_pieces)
        self.folder = self._rows.folder

    def needs(self, batch_id: int) -> bool:
        """Return whether the batch has yet to be applied. Raises if earlier batches are missing."""
        return self.folder.needs(batch_id)

    def read(self, after_batch: int | None = None) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot as of ``after_batch``."""
        fragments = self._rows.pieces(after_batch).values()
        df = self._rows.read_pieces([paths[0] for paths in fragments])
        if update_paths := [path for paths in fragments for path in paths[1:]]:
            updates_df = self._rows.read_pieces(update_paths)
            df = self._newest(updates_df).unionByName(
                df.join(updates_df, self.keys, "left_anti")
            )
        return df.drop("_batch")

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the batch, as of that batch."""
        batch_path = self.folder.path_of(batch_id)
        latest_paths = [paths[-1] for paths in self._rows.pieces(batch_id).values()]
        df = self._rows.read_pieces(
            [path for path in latest_paths if path.startswith(batch_path)]
        )
        return df.filter(F.col("_batch") == batch_id).drop("_batch")

    def find(self, keys_df: DataFrame, after_batch: int | None = None) -> DataFrame:
        """Return the :meth:`read` rows matching ``keys_df``, which has some or all key columns."""
        can_prune = self._placing_keys <= set(keys_df.columns)
        df = self._rows.read(
            self._rows.partitions_of(keys_df) if can_prune else None, after_batch
        )
        df = df.transform(build_key_filter(keys_df, keys_df.columns, exactly=True))
        return self._newest(df).drop("_batch")

    def history(self) -> DataFrame:
        """Return every stored version of every row."""
        reader = self.spark.read.schema(self._rows.read_pieces([]).schema)
        df = reader.parquet(*self.folder.paths(), recursiveFileLookup=True)
        return df.dropDuplicates([*self.keys, "_batch"]).drop("_batch")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._rows.add(
            df.withColumn("_batch", F.lit(batch_id)), batch_id, self.keys, self._newest
        )

    def merge(self, df: DataFrame, batch_id: int, agg_exprs: Sequence[Column]) -> None:
        """Insert rows with new keys, and merge the rest with stored rows using ``agg_exprs``."""
        if self.needs(batch_id) and batch_id > 0:
            df = materialized(df)
            existing_df = self.find(df.select(*self.keys))
            df = df.unionByName(existing_df).groupBy(*self.keys).agg(*agg_exprs)
        self.upsert(df, batch_id)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
