"""Atomic output commits for restartable jobs.

Each entry is written to a hidden staging directory and committed by renaming it. Like Structured
Streaming checkpoints, this requires a file system with atomic renames and one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitmill.session import batched_listing
from hitmill.sources.location import Location

_ENTRY_PREFIX = "batch="
_STAGING_PREFIX = "_draft-"
_APPLIED_MARKER = "_APPLIED"


class Journal:
    """A directory of `batch=<batch_id>` entries that Spark can also read as a partitioned table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._root = Location.of(spark, folder)

    def numbers(self) -> list[int]:
        """Return the batch IDs of committed entries in ascending order."""
        names = (name for name in self._root.names() if name.startswith(_ENTRY_PREFIX))
        return sorted(int(name.removeprefix(_ENTRY_PREFIX)) for name in names)

    def next_number(self) -> int:
        """Return the next batch ID, starting at 0."""
        return max(self.numbers(), default=-1) + 1

    def entry(self, batch_id: int) -> Location:
        """Return the entry directory for `batch_id`, whether or not it exists."""
        return self._root / f"{_ENTRY_PREFIX}{batch_id}"

    def entries(self) -> list[Location]:
        """Return the directories of committed entries, oldest first."""
        return [self.entry(batch_id) for batch_id in self.numbers()]

    @contextmanager
    def drafting(self, batch_id: int) -> Iterator[Location]:
        """Yield a staging directory; commit it as `batch_id` on success or delete it on failure."""
        staging_dir = self._root / f"{_STAGING_PREFIX}{uuid4().hex}"
        try:
            yield staging_dir
            staging_dir.move_to(self.entry(batch_id))
        except BaseException:
            staging_dir.remove()
            raise

    def drafts(self) -> list[Location]:
        """Return the uncommitted staging directories."""
        return [
            self._root / name
            for name in self._root.names()
            if name.startswith(_STAGING_PREFIX)
        ]

    def read(self, schema: str) -> DataFrame:
        """Read all entries as incremental Parquet batches, with the batch ID in column `batch`."""
        paths = [str(self._root)] if self._root.exists() else []
        with batched_listing(self._spark):
            return self._spark.read.schema(f"{schema}, batch BIGINT").parquet(*paths)

    def read_latest(self, schema: str) -> DataFrame:
        """Read the latest entry as a Parquet snapshot, or return an empty DataFrame if none."""
        paths = [str(self.entry(batch_id)) for batch_id in self.numbers()[-1:]]
        return self._spark.read.schema(schema).parquet(*paths)

    def read_part(self, subdir: str, schema: str | StructType) -> DataFrame:
        """Read the Parquet data under `subdir` in every applied entry."""
        paths = [
            str(entry / subdir) for entry in self.entries() if self.is_applied(entry)
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def is_applied(self, entry: Location) -> bool:
        """Return whether the planned change recorded in `entry` has been applied."""
        return (entry / _APPLIED_MARKER).exists()

    def unapplied(self) -> list[Location]:
        """Return the entries that have not been applied yet, oldest first."""
        return [entry for entry in self.entries() if not self.is_applied(entry)]

    def mark_applied(self, entry: Location) -> None:
        """Mark `entry` as applied by creating its marker file."""
        (entry / _APPLIED_MARKER).touch()
