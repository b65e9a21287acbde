"""Merge-on-read upserts and deletes on plain Parquet.

Each delta is one Spark write to a new versioned directory, committed once Spark writes its
`_SUCCESS` marker. Readers take the latest row per key. Write cost is therefore proportional to the
rows changed, interrupted writes are invisible, and files are never modified under a running query.

Cost does not grow with table history either. Every 16 deltas are compacted into one, every 16 of
those are compacted again, and so on, leaving few active directories. These are nested in
version-range directories (kind `shelf`) of the same sizes, of which readers list only the latest.
"""

import posixpath
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from math import inf
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.times import snapshot_date
from quotelake.operators.joins import split_by_bloom_filter, bloom_anti_join
from quotelake.operators.ranking import last_per_key
from quotelake.sources.by_day import rebalance_by_day
from quotelake.sources.folders import Folder
from quotelake.sources.parquet import read_folders

IS_DELETED = "is_deleted"
_VERSION = "table_version"
_DAY = "day"

_FOLD_AFTER_CHANGES = 16
_VERSION_DIR_LEVELS = 3
# Compaction includes the base once the deltas reach this fraction of its size, which keeps the
# cost of rewriting the base proportional to the rows changed.
_FOLD_BASE_AFTER_SHARE = 0.25


class _VersionDir(NamedTuple):
    """A directory covering versions `first` to `version`: a single write or a range of writes."""

    version: int
    first: int
    kind: str
    name: str

    @classmethod
    def named(cls, name: str) -> Self:
        """Parse `<version>-<kind>-<token>[-<first>]`. A base covers all versions up to its own."""
        version, kind, _, *first = name.rpartition("/")[2].split("-")
        return cls(
            int(version), 0 if kind == "base" else int(*first or [version]), kind, name
        )

    @property
    def is_base(self) -> bool:
        return self.kind == "base"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with at most one row per `key`.

    Key columns must not be null. `day_of` may name a timestamp column that is immutable per key;
    rows are then partitioned by its UTC date, and `read_versions` can select individual days.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]
    day_of: str | None = None

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        `where` is pushed down to the scan, so it also applies to older row versions. Once the
        predicate is true for a key, it must remain true in all later versions.
        """
        df = self.read_with_deleted(before, where)
        return df.filter(~F.col(IS_DELETED)).drop(IS_DELETED)

    def read_with_deleted(
        self, before: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Like `read`, but include deleted rows, flagged with `is_deleted`."""
        return self._merged(self._live_writes(before), where)

    def read_at_least(self, keys: DataFrame) -> DataFrame:
        """Read rows for `keys` plus Bloom filter false positives; others are scanned, not merged."""
        _, candidates_df = split_by_bloom_filter(
            self._scan(self._live_writes()), keys, self.key
        )
        latest_df = last_per_key(candidates_df, self.key, [_VERSION])
        return latest_df.filter(~F.col(IS_DELETED)).drop(_VERSION, IS_DELETED)

    def read_versions(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Scan all or selected days without deduplicating, so a key may have several versions."""
        paths = [self._path_of(commit) for commit in self._live_writes(before)]
        if days is not None:
            directories = [Folder(self.spark, path) for path in paths]
            paths = [
                path
                for directory in directories
                for path in directory.partitions(_DAY, days)
            ]
        return read_folders(self.spark, paths, self._schema).drop(_VERSION, IS_DELETED)

    def read_change(self, version: int) -> DataFrame:
        """Read the rows written by a recent `upsert`, including their `is_deleted` flag."""
        commits = self._finished(lambda entry: entry.first <= version <= entry.version)
        return self._scan(
            [commit for commit in commits if commit.kind == "changes"]
        ).drop(_VERSION)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`, which must be unique by key."""
        self._write(rows, self._next_version(), "base")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert `rows`, which must be unique by key, and delete those flagged `is_deleted`.

        Streaming jobs pass the batch ID as `version`, so replayed batches are ignored.
        """
        next_version = self._next_version()
        version = next_version if version is None else version
        if version >= next_version:
            self._write(rows, version, "changes", first=version)
            if (version + 1) % _FOLD_AFTER_CHANGES == 0:
                self._fold(version)
                self._expire_own(before=version + 1 - _FOLD_AFTER_CHANGES)

    def has_version(self, version: int) -> bool:
        """Return whether the table is at `version` or later."""
        return version < self._next_version()

    def compact(self) -> None:
        """Compact all deltas into a new base that can be read without a shuffle."""
        commits = self._live_writes()
        if commits and not commits[-1].is_base:
            self._write(self._merged(commits), commits[-1].version, "base")

    def superseded_folders(self) -> list[str]:
        """List directories safe to expire: neither the latest version nor its retry reads them.

        A long-running writer expires the ones it wrote itself 16 versions later.
        """
        latest_version = self._next_version() - 1
        retained = self._live_writes(before=latest_version)
        older = [
            commit
            for commit in self._finished(lambda _: True)
            if commit.version < latest_version
        ]
        return [self._path_of(commit) for commit in older if commit not in retained]

    def _merged(
        self, commits: list[_VersionDir], where: Column | None = None
    ) -> DataFrame:
        deltas = [commit for commit in commits if not commit.is_base]
        changes_df = self._scan(deltas, where)
        if len(deltas) <= 1:
            df = changes_df
        elif self.day_of:
            df = self._merged_by_day(deltas, where)
        else:
            df = last_per_key(changes_df, self.key, [_VERSION])
        if len(deltas) < len(commits):
            base_df = self._scan(commits[:1], where)
            df = (
                df.unionByName(bloom_anti_join(base_df, changes_df, self.key))
                if deltas
                else base_df
            )
        return df.drop(_VERSION)

    def _merged_by_day(
        self, commits: list[_VersionDir], where: Column | None
    ) -> DataFrame:
        """Return the latest row per key.

        Keys never change partition, so only days present in multiple commits need deduplication.
        """
        day_dirs = [
            name
            for commit in commits
            for name in self._folder.glob(f"{commit.name}/{_DAY}=*")
        ]
        commits_per_day = Counter(map(posixpath.basename, day_dirs))
        disjoint_dirs = [
            name for name in day_dirs if commits_per_day[posixpath.basename(name)] == 1
        ]
        overlapping_dirs = [
            name for name in day_dirs if commits_per_day[posixpath.basename(name)] > 1
        ]
        latest_df = last_per_key(
            self._scan_folders(overlapping_dirs, where), self.key, [_VERSION]
        )
        return latest_df.unionByName(self._scan_folders(disjoint_dirs, where))

    def _fold(self, version: int) -> None:
        """Compact the last N versions, where N is the largest power of 16 dividing `version + 1`."""
        span = _FOLD_AFTER_CHANGES
        while (version + 1) % (span * _FOLD_AFTER_CHANGES) == 0:
            span *= _FOLD_AFTER_CHANGES
        oldest, *deltas = self._live_writes()
        recent_deltas = [commit for commit in deltas if commit.version > version - span]
        delta_bytes = sum(self._folder.size(commit.name) for commit in deltas)
        should_rewrite_base = delta_bytes >= _FOLD_BASE_AFTER_SHARE * self._folder.size(
            oldest.name
        )
        if should_rewrite_base or oldest.version > version - span:
            self.compact()
        else:
            self._write(
                self._merged(recent_deltas), version, "fold", first=version + 1 - span
            )

    def _expire_own(self, before: int) -> None:
        """Delete this writer's directories that were superseded prior to version `before`."""
        retained = {commit.name for commit in self._live_writes(before)}
        self._folder.remove_own(
            lambda name: _VersionDir.named(name).version < before
            and name not in retained
        )

    def _write(self, rows: DataFrame, version: int, kind: str, first: int = 0) -> None:
        if IS_DELETED not in rows.columns:
            rows = rows.withColumn(IS_DELETED, F.lit(False))
        rows = rows.withColumn(_VERSION, F.lit(version)).to(self._schema)
        writer = rows.write
        if self.day_of:
            dated_df = rows.withColumn(_DAY, snapshot_date(self.day_of))
            writer = rebalance_by_day(dated_df, _DAY).write.partitionBy(_DAY)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        name = f"{_version_dir_prefix(first, version)}{version:010d}-{kind}-{uuid4().hex}-{first}"
        writer.parquet(self._folder.create_own(name), mode="append")

    def _path_of(self, commit: _VersionDir) -> str:
        return f"{self.path}/{commit.name}"

    def _scan(
        self, commits: list[_VersionDir], where: Column | None = None
    ) -> DataFrame:
        return self._scan_folders([commit.name for commit in commits], where)

    def _scan_folders(self, names: list[str], where: Column | None) -> DataFrame:
        df = read_folders(
            self.spark, [f"{self.path}/{name}" for name in names], self._schema
        )
        return df if where is None else df.filter(where)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, {IS_DELETED} boolean, {_VERSION} bigint"
        )

    def _finished(
        self, predicate: Callable[[_VersionDir], bool], prefix: str = ""
    ) -> Iterator[_VersionDir]:
        """Yield matching commits, ordered by latest version and then by widest version range.

        Version-range directories are listed only if they also satisfy `predicate`.
        """
        entries = sorted(
            map(_VersionDir.named, self._folder.glob(f"{prefix}[0-9]*-*-*")),
            key=lambda entry: (-entry.version, entry.first, entry.kind, entry.name),
        )
        for entry in filter(predicate, entries):
            if entry.kind == "shelf":
                yield from self._finished(predicate, f"{entry.name}/")
            elif self._folder.exists(f"{entry.name}/_SUCCESS"):
                yield entry

    def _live_writes(self, before: int | None = None) -> list[_VersionDir]:
        """Return the fewest commits covering all versions prior to `before`, oldest first."""
        active, end = [], inf if before is None else before
        for commit in self._finished(lambda entry: entry.first < end):
            if commit.version < end:
                active, end = [commit, *active], commit.first
        return active

    def _next_version(self) -> int:
        return next(
            (commit.version + 1 for commit in self._finished(lambda _: True)), 0
        )


def _version_dir_prefix(first: int, version: int) -> str:
    """Return the version-range path for `version`, omitting ranges the write fully covers."""
    path = ""
    for level in range(_VERSION_DIR_LEVELS, 0, -1):
        size = _FOLD_AFTER_CHANGES**level
        start = version - version % size
        if first > start or version < start + size - 1:
            path += f"{start + size - 1:010d}-shelf-from-{start}/"
    return path
