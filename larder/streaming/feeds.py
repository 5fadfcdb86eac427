"""File-based streaming sources and append-only table sinks."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources import folders
from larder.sources.schemas import SCHEMAS, to_ddl, require_columns
from larder.sources.tables import FILE_FORMATS
from larder.sources.versions import BatchFolder


@dataclass(frozen=True)
class Feed:
    """A streaming source for files that land in ``<folder>/<table>/``.

    ``files_per_batch`` limits the micro-batch size. With a trigger ``interval`` such as
    ``"1 minute"``, a job runs until stopped; without one, it processes the available files and
    returns. ``file_format`` is ``parquet``, ``orc`` or ``json``. Parquet and ORC files must contain
    every column; in JSON Lines, missing or malformed fields are read as null.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table's files as a stream with its declared schema."""
        path = f"{self.folder}/{table}"
        has_files = any(
            not name.startswith(("_", ".")) for name in folders.list_folder(spark, path)
        )
        if has_files and self.file_format in FILE_FORMATS:
            require_columns(table, spark.read.load(path, self.file_format).columns)
        return spark.readStream.load(
            path,
            self.file_format,
            to_ddl(SCHEMAS[table]),
            maxFilesPerTrigger=self.files_per_batch,
        )

    def arrivals(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        """Union several tables into one stream of each row's source ``table`` and ``file``."""
        file = F.col("_metadata.file_path").alias("file")
        streams = (
            self.read(spark, name).select(F.lit(name).alias("table"), file)
            for name in tables
        )
        return reduce(DataFrame.union, streams)

    def rows_of(
        self, batch_df: DataFrame, tables: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Return each table's rows for a micro-batch of :meth:`arrivals`.

        Rows are read from their source files, which avoids materializing the batch and allows
        predicate pushdown.
        """
        files = batch_df.distinct().collect()

        def read_table(table: str) -> DataFrame:
            paths = [
                _to_glob_escaped_path(row.file) for row in files if row.table == table
            ]
            return batch_df.sparkSession.read.load(
                paths,
                self.file_format,
                to_ddl(SCHEMAS[table]),
                basePath=f"{self.folder}/{table}",
            )

        return {table: read_table(table) for table in tables}

    def for_each_batch(
        self,
        stream_df: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``process_batch``.

        On restart, an interrupted batch is replayed with the same batch ID.
        """

        def process_with_cleanup(batch_df: DataFrame, batch: int) -> None:
            with folders.scratch_scope(stream_df.sparkSession):
                process_batch(batch_df, batch)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_with_cleanup
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _to_glob_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that it is read as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


class AppendOnlyTable:
    """A table to which each micro-batch appends its rows exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = BatchFolder(spark, root)

    def append(self, batch: int, build_rows: Callable[[], DataFrame]) -> None:
        """Build and append the batch's rows, unless the batch is already committed."""
        if self.folder.needs(batch):
            with self.folder.new_version("batch") as path:
                build_rows().write.parquet(path)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the rows of all batches."""
        return self.folder.spark.read.schema(schema).parquet(*self.folder.paths())
