"""Versioned storage that replaces data without overwriting it.

Every write goes to a new numbered folder and is committed by a marker file. Readers use the
latest committed version, so an interrupted run leaves the previous data in use and files never
disappear during a read. This module does not delete superseded versions.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import days_before, in_utc
from larder.sources import folders

# Version kind for a full snapshot, which supersedes earlier versions.
FULL_VERSION = "full"

_COMMIT_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)-[0-9a-f]{8}")


class Version(NamedTuple):
    """A single committed write."""

    number: int
    kind: str
    path: str


class VersionedFolder:
    """A single-writer folder of versions. Uses a scratch folder if ``root`` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or folders.create_scratch_folder(spark)).rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, folders.list_folder(self.spark, self.root)
        )
        candidates = [
            Version(int(m[1]), m[2], f"{self.root}/{m[0]}") for m in matches if m
        ]
        for version in sorted(candidates, reverse=True):
            if folders.exists(self.spark, f"{version.path}/{_COMMIT_MARKER}"):
                yield version

    def paths(self) -> list[str]:
        """Return the paths of all committed versions, for folders with incremental versions."""
        return [version.path for version in self.newest_first()]

    def next_number(self) -> int:
        """Return the next version number, or 0 for an empty folder."""
        return next((version.number + 1 for version in self.newest_first()), 0)

    def is_empty(self) -> bool:
        """Return whether the folder has no committed versions."""
        return self.next_number() == 0

    def latest(self, *kinds: str) -> Version:
        """Return the latest committed version, optionally restricted to the given kinds."""
        for version in self.newest_first():
            if not kinds or version.kind in kinds:
                return version
        raise FileNotFoundError(f"found no complete data at {self.root}")

    @contextmanager
    def new_version(self, kind: str = FULL_VERSION) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block succeeds."""
        path = f"{self.root}/{self.next_number():08d}-{kind}-{uuid.uuid4().hex[:8]}"
        yield path
        folders.write_text(self.spark, f"{path}/{_COMMIT_MARKER}")


class BatchFolder(VersionedFolder):
    """A folder with one version per batch ID. All writes must go through this instance.

    The folder is listed only once, so a stream does not slow down as batches accumulate.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._complete = list(super().newest_first())[::-1]

    def newest_first(self) -> Iterator[Version]:
        return reversed(self._complete)

    def path_of(self, batch_id: int) -> str:
        """Return the path of a committed batch."""
        return self._complete[batch_id].path

    def needs(self, batch_id: int | None) -> bool:
        """Return whether the batch has yet to be written. Raises if earlier batches are missing."""
        expected_id = self.next_number()
        if batch_id is None:
            raise ValueError(
                f"give the batch a number; {self.root} needs {expected_id} next"
            )
        if batch_id > expected_id:
            raise ValueError(
                f"{self.root} needs batch {expected_id} before batch {batch_id}"
            )
        return batch_id == expected_id

    @contextmanager
    def new_version(self, kind: str = FULL_VERSION) -> Iterator[str]:
        with super().new_version(kind) as path:
            yield path
        self._complete.append(Version(self.next_number(), kind, path))


def publish(df: DataFrame, output: str | None) -> DataFrame:
    """Write the DataFrame as the latest version of the table at ``output``, and read it back."""
    with VersionedFolder(df.sparkSession, output).new_version() as path:
        return folders.write_table(df, path)


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published version of the table at ``output``."""
    return spark.read.parquet(VersionedFolder(spark, output).latest().path)


def publish_documents(responses_df: DataFrame, output: str | None) -> DataFrame:
    """Publish responses as JSON Lines, each with its request ID, status and nested ``document``."""
    spark = responses_df.sparkSession
    json_line = F.concat(
        F.lit('{"request_id":'),
        F.col("request_id").cast("string"),
        F.lit(',"status":"'),
        "status",
        F.lit('","document":'),
        "document",
        F.lit("}"),
    )
    with VersionedFolder(spark, output).new_version() as path:
        responses_df.select(json_line).write.text(path)
    return spark.read.schema("request_id bigint, status string, document string").json(
        path
    )


def read_pinned_settings(spark: SparkSession, folder: str) -> dict[str, object]:
    """Return the settings saved by :func:`pin_settings`, if any, with timestamps as strings."""
    for version in VersionedFolder(spark, f"{folder}/settings").newest_first():
        return json.loads(folders.read_text(spark, f"{version.path}/settings.json"))
    return {}


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Persist an incremental table's settings on first use, and raise if they later differ.

    Combining batches aggregated under different settings would silently produce incorrect results.
    """
    settings_json = json.dumps(settings, default=str)
    pinned = read_pinned_settings(spark, folder)
    if not pinned:
        with VersionedFolder(spark, f"{folder}/settings").new_version() as path:
            folders.write_text(spark, f"{path}/settings.json", settings_json)
    elif pinned != json.loads(settings_json):
        raise ValueError(
            f"{folder} was built with {pinned} and cannot continue with {settings_json}"
        )


def pin_lookback_start(
    spark: SparkSession, folder: str, as_of: datetime | None, days: int
) -> datetime:
    """Return the start of the lookback window, pinning it for the lifetime of the folder.

    ``as_of`` defaults to the pinned value, or to the current time for a new folder.
    """
    pinned = read_pinned_settings(spark, folder).get("as_of")
    as_of = as_of or (
        datetime.fromisoformat(pinned) if pinned else datetime.now(timezone.utc)
    )
    pin_settings(spark, folder, as_of=in_utc(as_of), since=days_before(as_of, days))
    return days_before(as_of, days)
