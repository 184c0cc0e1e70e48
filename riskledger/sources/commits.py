"""Parquet tables with atomic commits.

A commit writes to a staging directory, then renames it to the next commit number. A failure at any
point leaves either the old or the new version. If two writers conflict, the later one fails without
changing the table. Like Spark checkpoints, this requires a file system with atomic rename.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from riskledger.sources import filesystem

# Number of commits in the same compaction tier that are compacted into one.
COMPACT_AFTER = 32

# Number of commits per subdirectory, to keep directory listings small.
COMMITS_PER_SHELF = 1000

# Glob, relative to the table root, matching commits that supersede no earlier commits.
APPENDED_PATTERN = "[0-9]*/*/0.*"

PARTITION_COLUMN = "part"

_COMMIT_NO_COLUMN = "commit_no"
_LABEL_PATTERN = re.compile(r"[\w-]+", re.ASCII)

MergeStrategy = Callable[[DataFrame], DataFrame]


def upsert_by(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the row from the latest commit for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*keys, _COMMIT_NO_COLUMN)
        ]
        return df.groupBy(*keys).agg(
            *[max_by(name, _COMMIT_NO_COLUMN).alias(name) for name in value_cols]
        )

    return merge


def sum_by(*keys: str) -> MergeStrategy:
    """Return a merge strategy that sums the value columns across commits for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*keys, _COMMIT_NO_COLUMN)
        ]
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in value_cols])

    return merge


class _Commit(NamedTuple):
    """Metadata for a commit that supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    label: str

    @classmethod
    def from_name(cls, number: int, name: str) -> Self:
        superseded_count, label = name.split(".")
        return cls(number, number - int(superseded_count), label)

    @property
    def name(self) -> str:
        return f"{self.number - self.since}.{self.label}"


class CommitTable:
    """A Parquet table that uses commit labels as idempotency keys.

    Args:
        path: Root directory of the table.
        schema: Table schema, needed to read a table with no commits as an empty DataFrame.
        merge: Strategy for merging rows across commits; by default all rows are kept. If set,
            keys must be unique within each commit.
        arrange: Transform that adds ``PARTITION_COLUMN``, used to partition each commit on write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: MergeStrategy | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._merge = merge
        self._arrange = arrange
        self._list = lru_cache(partial(filesystem.list_names, spark))
        self._by_number: dict[int, _Commit] = {}
        self._by_label: dict[str, _Commit] = {}

    def has_commit(self, label: str) -> bool:
        self._commits()
        return label in self._by_label

    def labels(self) -> list[str]:
        return [commit.label for commit in self._commits().values()]

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append rows. Return False without writing if the label is already committed."""
        return self._commit(df, len(self._commits()), label)

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        """Overwrite the table, unless the label is already committed."""
        self._commits()
        return self._commit(df, 0, label)

    def compact(self) -> None:
        """Run tiered compaction to limit the active directories of a frequently appended table.

        The latest ``COMPACT_AFTER`` commits are merged when they share a tier, cascading to higher
        tiers. Write amplification is therefore logarithmic in the number of commits.
        """
        while len(latest_commits := self._live()[-COMPACT_AFTER:]) == COMPACT_AFTER:
            if len({commit.number - commit.since for commit in latest_commits}) > 1:
                return
            self._commit(self._rows(latest_commits), latest_commits[0].since, None)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or selected partitions, isolated from later commits."""
        return self._rows(self._live(), partitions)

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows written by a single commit."""
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.folder_of(label), recursiveFileLookup=True)

    def folders(self) -> list[str]:
        """Return the commit directories in the current snapshot."""
        return [self._folder(commit) for commit in self._live()]

    def folder_of(self, label: str) -> str:
        if not self.has_commit(label):
            raise FileNotFoundError(f"{self.path} has no commit {label}")
        return self._folder(self._by_label[label])

    def _commit(self, df: DataFrame, since: int, label: str | None) -> bool:
        attempt_id = uuid.uuid4().hex
        label = attempt_id if label is None else label
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, _ and -, not {label!r}"
            )
        if label in self._by_label:
            return False
        commit = _Commit(len(self._by_number), since, label)
        staging_dir = f"{self.path}/_drafts/{attempt_id}"
        df = df.select(
            *self.schema.names, lit(commit.number).cast("long").alias(_COMMIT_NO_COLUMN)
        )
        writer = (
            self._arrange(df).write.partitionBy(PARTITION_COLUMN)
            if self._arrange
            else df.write
        )
        writer.parquet(f"{staging_dir}/{commit.name}")
        filesystem.publish(self.spark, staging_dir, self._place(commit.number))
        return True

    def _commits(self) -> dict[int, _Commit]:
        """Return all completed commits. Commits are immutable, so each is cached once found.

        Cache updates are idempotent, so another thread may read while a stream writes.
        """
        for number in count(len(self._by_number)):
            names = filesystem.list_names(self.spark, self._place(number))
            if not names:
                break
            commit = _Commit.from_name(number, names[0])
            self._by_label[commit.label] = self._by_number[number] = commit
        return self._by_number

    def _live(self) -> list[_Commit]:
        commits, active_commits = self._commits(), []
        upper_bound = len(commits)
        while upper_bound > 0:
            active_commits.append(commits[upper_bound - 1])
            upper_bound = active_commits[-1].since
        return active_commits[::-1]

    def _rows(
        self, commits: list[_Commit], partitions: Iterable[object] | None = None
    ) -> DataFrame:
        paths = list(map(self._folder, commits))
        if partitions is not None:
            partition_dirs = {
                f"{PARTITION_COLUMN}={partition}" for partition in partitions
            }
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in partition_dirs.intersection(self._list(path))
            ]
        file_schema = StructType(
            [*self.schema, StructField(_COMMIT_NO_COLUMN, LongType())]
        )
        df = self.spark.read.schema(file_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if self._merge and len(commits) > 1:
            df = self._merge(df)
        return df.select(*self.schema.names)

    def _place(self, number: int) -> str:
        return f"{self.path}/{number // COMMITS_PER_SHELF:06d}/{number:012d}"

    def _folder(self, commit: _Commit) -> str:
        return f"{self._place(commit.number)}/{commit.name}"
