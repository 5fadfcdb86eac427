"""A partitioned table where each numbered batch touches only the partitions it appends to."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources import folders
from larder.sources.versions import BatchFolder

MAX_FRAGMENTS = 8

_PARTITION_COLUMN = "partition"
_MANIFEST_FILE = "_contents.json"


class PartitionedTable:
    """A table where each batch writes one fragment (a Parquet folder) per affected partition.

    A partition holds at most ``max_pieces`` fragments. A batch that would exceed this compacts the
    newest ones, including an older one only if the newer ones total at least half its size. Most
    of a partition is therefore rarely rewritten, and reads need few paths regardless of table age.

    ``partition`` is an integer expression over the rows, with bounded cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        partition: Column,
        max_pieces: int = MAX_FRAGMENTS,
    ):
        self.spark = spark
        self.partition = partition
        self.max_pieces = max_pieces
        self.folder = BatchFolder(spark, root)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that the rows map to."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def pieces(self, after_batch: int | None = None) -> dict[int, list[str]]:
        """Return fragment paths by partition, oldest first, optionally as of ``after_batch``."""
        entries = self._contents(after_batch)["pieces"].items()
        return {
            int(pid): [f"{self.folder.root}/{name}" for name, _ in frags]
            for pid, frags in entries
        }

    def read(
        self, partitions: Collection[int] | None = None, after_batch: int | None = None
    ) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        entries = self.pieces(after_batch).items()
        selected = (
            paths for pid, paths in entries if partitions is None or pid in partitions
        )
        return self.read_pieces([path for paths in selected for path in paths])

    def read_pieces(self, paths: Collection[str]) -> DataFrame:
        """Read the given fragment paths, as returned by :meth:`pieces`."""
        schema = StructType.fromJson(self._contents()["schema"])
        return self.spark.read.schema(schema).parquet(*paths)

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        order: Collection[str],
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
        expire_below: int | None = None,
    ) -> None:
        """Append the batch unless already committed. Files are sorted by the ``order`` columns.

        During compaction, ``deduplicate`` may drop rows superseded by newer ones.
        Partitions with an ID lower than ``expire_below`` are dropped from the manifest.
        """
        if not self.folder.needs(batch_id):
            return
        fragments = (
            {int(pid): frags for pid, frags in self._contents()["pieces"].items()}
            if batch_id
            else {}
        )
        if expire_below is not None:
            df = df.filter(self.partition >= expire_below)
            fragments = {
                pid: frags for pid, frags in fragments.items() if pid >= expire_below
            }
        if full_partitions := {
            pid for pid, frags in fragments.items() if len(frags) >= self.max_pieces
        }:
            df = folders.materialized(df)
            to_compact = [
                name
                for pid in full_partitions & self.partitions_of(df)
                for name in _pop_fragments_to_compact(fragments[pid])
            ]
            df = df.unionByName(
                self.read_pieces(
                    [f"{self.folder.root}/{fragment}" for fragment in to_compact]
                )
            )
            df = deduplicate(df) if deduplicate and to_compact else df

        partitioned_df = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", F.col(_PARTITION_COLUMN)
        )
        with self.folder.new_version("pieces") as path:
            writer = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *order
            ).write
            writer.partitionBy(_PARTITION_COLUMN).parquet(path)
            for name in folders.list_folder(self.spark, path):
                if name.startswith(f"{_PARTITION_COLUMN}="):
                    size = folders.get_size_bytes(self.spark, f"{path}/{name}")
                    frags = fragments.setdefault(int(name.partition("=")[2]), [])
                    frags.append((f"{path.rpartition('/')[2]}/{name}", size))
            schema = df.schema.jsonValue()
            manifest = {
                "schema": schema,
                "pieces": fragments,
                "expired_below": expire_below,
            }
            folders.write_text(
                self.spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

    def expired_below(self) -> int | None:
        """Return the ``expire_below`` threshold used by the latest batch."""
        return self._contents().get("expired_below")

    def _contents(self, batch_id: int | None = None) -> dict:
        path = (
            self.folder.latest().path
            if batch_id is None
            else self.folder.path_of(batch_id)
        )
        return json.loads(folders.read_text(self.spark, f"{path}/{_MANIFEST_FILE}"))


def _pop_fragments_to_compact(fragments: list[tuple[str, int]]) -> list[str]:
    """Pop the newest fragment, then older ones while each is at most twice the total size popped."""
    names, total_size = [], 0
    while fragments and (not names or fragments[-1][1] <= 2 * total_size):
        name, size = fragments.pop()
        names = [*names, name]
        total_size = total_size + size
    return names
