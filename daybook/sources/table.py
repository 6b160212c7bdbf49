"""Mutable Parquet tables with atomic commits, so an interrupted job can be safely rerun.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists::

    crypto_price/batch=3/period=2025-03-04/part-....parquet
    crypto_price/_commits/3,append,42069,load-2025-03-04,2025-03-04,2025-03-04

An interrupted write is therefore invisible, and one whose label is already committed is skipped.
Stored files are never moved, overwritten or deleted, so this also holds on object stores. A table
supports only one writer at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators.keyed import last_by, update_by_key, anti_join_by_key
from daybook.operators.numbering import assign_ids
from daybook.session import materialize
from daybook.sources.files import Folder

COMMITS_DIR = "_commits"
APPEND_MARKER_GLOB = "[0-9]*,append,*"
_UPSERTS_BEFORE_COMPACTION = 30
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED_VALUE = "0"

# A `replace` supersedes all earlier commits; a `compact` supersedes only the partitions it holds.
_Mode = Literal["append", "upsert", "replace", "compact"]
# Tables represent partition values as strings, because Spark's date range exceeds Python's.
PartitionValue = str | date | None


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by a column's day, month or integer value. A key must never change partition."""

    column: str
    unit: Literal["day", "month", "value"] = "day"

    def period(self) -> Column:
        """Return each row's partition value as a string: its period start date or column value."""
        value = (
            F.col(self.column)
            if self.unit == "value"
            else F.col(self.column).cast("date")
        )
        return (F.trunc(value, "month") if self.unit == "month" else value).cast(
            "string"
        )


def calendar_order(period: str | date) -> tuple[int, ...]:
    """Return a chronological sort key for a partition value, however many digits its year has."""
    return tuple(map(int, str(period).rsplit("-", 2)))


class _Commit(NamedTuple):
    number: int
    mode: _Mode
    highest_id: int | None
    label: str
    # Min and max partition values written, which let reads prune commits.
    first_period: str = ""
    last_period: str = ""

    @classmethod
    def from_marker(cls, marker: str) -> "_Commit":
        number, mode, highest_id, *rest = marker.split(",")
        return cls(int(number), mode, int(highest_id) if highest_id else None, *rest)

    def marker(self) -> str:
        return ",".join("" if field is None else str(field) for field in self)

    def reaches(self, start: tuple[int, ...]) -> bool:
        return not self.last_period or calendar_order(self.last_period) >= start

    def may_hold(self, period: str) -> bool:
        if period in ("*", _NULL_PARTITION_VALUE) or not self.first_period:
            return True
        sort_key = calendar_order(period)
        return calendar_order(self.first_period) <= sort_key and self.reaches(sort_key)


class _Segment(NamedTuple):
    """The data directory of a commit, or of one of its partitions."""

    commit: _Commit
    period: str | None
    path: str


class Table:
    """A Parquet table with a commit log. Opening it creates it if absent and keeps existing rows.

    `key` is the primary key for `upsert` and `update`. `serial` names an auto-increment id column
    that `insert` populates, and is the default key. Write methods return their commit label.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        *,
        key: Sequence[str] = (),
        serial: str | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key) or ([serial] if serial else [])
        self.serial = serial
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self._markers = Folder(spark, f"{path}/{COMMITS_DIR}")

        existing_names = self._folder.names()
        if not existing_names:
            self._markers.create()
        elif COMMITS_DIR not in existing_names:
            raise ValueError(
                f"{path} holds other files; append them to a table in a new folder"
            )

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def appends(self) -> list[str]:
        """Return the labels of the append commits, oldest first."""
        return [commit.label for commit in self._commits() if commit.mode == "append"]

    def labels_missing_from(self, *others: "Table") -> list[str]:
        """Return the labels of appends that at least one downstream table has not processed."""
        processed_labels = set.intersection(*(set(other.labels()) for other in others))
        return [label for label in self.appends() if label not in processed_labels]

    def highest_id(self) -> int:
        """Return the highest serial id ever committed, or 0 if there is none."""
        commits = self._commits()
        return (commits[-1].highest_id or 0) if commits else 0

    def periods(
        self, label: str | None = None, since: str | None = None
    ) -> dict[str, int]:
        """Map non-null partition values, in chronological order, to their latest commit number.

        `label` restricts the result to one commit, and `since` is an inclusive lower bound.
        """
        start = calendar_order(since) if since else ()
        commits = [
            c for c in self._commits() if label in (None, c.label) and c.reaches(start)
        ]
        latest_commit = {
            seg.period: seg.commit.number for seg in self._period_pieces(commits, ["*"])
        }
        sorted_periods = sorted(
            latest_commit.keys() - {_NULL_PARTITION_VALUE}, key=calendar_order
        )
        return {
            period: latest_commit[period]
            for period in sorted_periods
            if calendar_order(period) >= start
        }

    def periods_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values of `df`. The date range bounds the result size."""
        return [
            value
            for (value,) in df.select(self.partitioning.period()).distinct().collect()
        ]

    def read(
        self,
        periods: Iterable[PartitionValue] | None = None,
        *,
        new_from: str | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions.

        If `new_from` is a commit label, an `is_new` column flags the rows written by that commit
        or a later one. Rows rewritten by a compaction count as written by that compaction.
        """
        commits = self._commits()
        df = self._current(commits, periods)
        if new_from:
            commit_numbers = {commit.label: commit.number for commit in commits}
            df = df.withColumn("is_new", F.col("batch") >= commit_numbers[new_from])
        return df.drop("batch")

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only the partitions that `df` would be written to."""
        commits = self._commits()
        return self._current(commits, self.periods_of(df) if commits else []).drop(
            "batch"
        )

    def read_with_last_effect(self) -> DataFrame:
        """Read current rows with the latest commit's `action`: `inserted`, `updated` or `kept`."""
        *earlier_commits, latest_commit = self._commits()
        previous_highest_id = (
            (earlier_commits[-1].highest_id or 0) if earlier_commits else 0
        )
        action = (
            F.when(F.col("batch") != latest_commit.number, "kept")
            .when(F.col(self.serial) > previous_highest_id, "inserted")
            .otherwise("updated")
        )
        return (
            self._current([*earlier_commits, latest_commit], None)
            .withColumn("action", action)
            .drop("batch")
        )

    def written(self, *labels: str) -> DataFrame:
        """Read the rows written by the commits with the given labels."""
        requested_labels = set(labels)
        commits = [
            commit for commit in self._commits() if commit.label in requested_labels
        ]
        return self._scan(self._whole_pieces(commits)).select(*self.schema.names)

    def append(
        self, df: DataFrame, label: str | None = None, *, regroup: bool = True
    ) -> str:
        """Append rows by column name, without deduplicating. In a keyed table, keys must be new.

        If each task's rows span only a few partitions, set `regroup=False` to avoid a shuffle.
        """
        return self._write(df, "append", label, regroup)

    def append_missing(self, df: DataFrame, label: str | None = None) -> str:
        """Append the rows whose key is not in the table yet. Keys must be unique within `df`."""
        existing_df = self.read_periods_of(df) if self.partitioning else self.read()
        return self.append(df.join(existing_df, self.key, "left_anti"), label)

    def insert(
        self, df: DataFrame, order: Sequence[str | Column], label: str | None = None
    ) -> str:
        """Append rows with the next serial ids, assigned in `order`.

        In a partitioned table, `order` should start with the partition column.
        """
        if label in self.labels():
            return label
        return self.append(self.with_new_ids(df, order), label, regroup=False)

    def with_new_ids(self, df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
        """Assign serial ids starting after the highest committed id, for use in the next write."""
        return assign_ids(df, order, self.serial, after=self.highest_id())

    def upsert(
        self, df: DataFrame, label: str | None = None, withdraw: Column | None = None
    ) -> str:
        """Insert or replace rows by key. `df` must contain one complete row per non-null key.

        Rows where `withdraw` is true are written as tombstones, which delete the key instead.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key")
        self._compact_upserted()
        if withdraw is not None:
            df = df.withColumn("_withdrawn", F.when(withdraw, True))
        return self._write(df, "upsert", label)

    def merge(
        self,
        updates_df: DataFrame,
        inserts_df: DataFrame,
        order: Sequence[str | Column],
    ) -> str:
        """Upsert `updates_df` and insert `inserts_df` with new serial ids, in a single commit."""
        return self.upsert(
            updates_df.unionByName(self.with_new_ids(materialize(inserts_df), order))
        )

    def update(self, changes: DataFrame, label: str | None = None) -> str:
        """Update the columns in `changes` on rows with matching keys; ignore unmatched keys."""
        return self.upsert(
            update_by_key(self.read(), changes, self.key, only_changed=True), label
        )

    def replace(self, df: DataFrame, label: str | None = None) -> str:
        """Overwrite the table's contents with `df`."""
        return self._write(df, "replace", label)

    def compact(self) -> str:
        """Rewrite the current rows as one batch, which speeds up reads after many writes."""
        return self.replace(self.read())

    def _commits(self) -> list[_Commit]:
        return sorted(map(_Commit.from_marker, self._markers.names()))

    def _compact_upserted(self) -> None:
        """Compact only the upserted partitions, once the upsert count reaches the threshold."""
        commits = self._commits()
        upserts = [
            c
            for c in _get_commits_since_last(commits, "replace", "compact")
            if c.mode == "upsert"
        ]
        if len(upserts) < _UPSERTS_BEFORE_COMPACTION:
            return
        if self.partitioning:
            affected_periods = {
                seg.period for seg in self._period_pieces(upserts, ["*"])
            }
            self._write(self._current(commits, affected_periods), "compact", None)
        else:
            self.compact()

    def _current(
        self, commits: list[_Commit], periods: Iterable[PartitionValue] | None
    ) -> DataFrame:
        segments = self._live_pieces(
            _get_commits_since_last(commits, "replace"), periods
        )
        df = self._scan([seg for seg in segments if seg.commit.mode != "upsert"])
        if upserts := [seg for seg in segments if seg.commit.mode == "upsert"]:
            upserts_df = self._scan(upserts)
            has_multiple_commits = upserts[0].commit != upserts[-1].commit
            latest_df = (
                last_by(upserts_df, self.key, ["batch"])
                if has_multiple_commits
                else upserts_df
            )
            active_df = latest_df.filter(F.col("_withdrawn").isNull())
            df = anti_join_by_key(df, upserts_df, self.key).unionByName(active_df)
        return df.select(*self.schema.names, "batch")

    def _live_pieces(
        self, live_commits: list[_Commit], periods: Iterable[PartitionValue] | None
    ) -> list[_Segment]:
        if periods is None and all(commit.mode != "compact" for commit in live_commits):
            return self._whole_pieces(live_commits)
        segments = self._period_pieces(
            live_commits, ["*"] if periods is None else periods
        )
        last_compaction = {
            seg.period: seg.commit.number
            for seg in segments
            if seg.commit.mode == "compact"
        }
        return [
            seg
            for seg in segments
            if seg.commit.number >= last_compaction.get(seg.period, 0)
        ]

    def _whole_pieces(self, commits: list[_Commit]) -> list[_Segment]:
        return [
            _Segment(commit, None, f"{self.path}/batch={commit.number}")
            for commit in commits
        ]

    def _period_pieces(
        self, commits: list[_Commit], periods: Iterable[PartitionValue]
    ) -> list[_Segment]:
        """List the segments of the given partitions, oldest commit first; `*` matches all."""
        if not self.partitioning:
            raise ValueError(f"{self.path} is not partitioned")
        partition_values = {
            _NULL_PARTITION_VALUE if period is None else str(period)
            for period in periods
        }
        candidates = {
            f"batch={c.number}": c
            for c in commits
            if any(map(c.may_hold, partition_values))
        }
        if not candidates:
            return []
        paths = self._folder.matches(
            f"{{{','.join(candidates)}}}/period={{{','.join(partition_values)}}}"
        )
        return sorted(
            _Segment(candidates[path.split("/")[-2]], path.rpartition("=")[2], path)
            for path in paths
        )

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_withdrawn", "boolean")
            .add("batch", "integer")
        )
        if not segments:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[seg.path for seg in segments]).select(*schema.names)

    def _write(
        self, df: DataFrame, mode: _Mode, label: str | None, regroup: bool = True
    ) -> str:
        label = label or uuid.uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9_.+-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits and '_.+-', not {label!r}"
            )
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return label

        batch_dirs = [
            name for name in self._folder.names() if name.startswith("batch=")
        ]
        batch_number = 1 + max(
            (int(name.removeprefix("batch=")) for name in batch_dirs), default=0
        )
        batch_path = f"{self.path}/batch={batch_number}"
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        if "_withdrawn" in df.columns:
            columns.append(F.col("_withdrawn"))
        ids = [commit.highest_id for commit in commits[-1:]]
        ids.append(self._write_files(df.select(*columns), batch_path, regroup))

        highest_id = max((value for value in ids if value is not None), default=None)
        partition_values = [
            name.partition("=")[2] for name in Folder(self.spark, batch_path).names()
        ]
        sorted_periods = sorted(
            set(partition_values) - {"", _NULL_PARTITION_VALUE}, key=calendar_order
        ) or [_UNPARTITIONED_VALUE]
        if self._commits() != commits:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; run this one again"
            )
        commit = _Commit(
            batch_number, mode, highest_id, label, sorted_periods[0], sorted_periods[-1]
        )
        self._markers.add_marker(commit.marker())
        return label

    def _write_files(self, df: DataFrame, batch_path: str, regroup: bool) -> int | None:
        """Write one batch and return its highest serial id, if any."""
        if self.partitioning:
            df = df.withColumn("period", self.partitioning.period())
            # Rebalancing avoids small files and splits large partitions across tasks.
            df = df.hint("rebalance", "period") if regroup else df
        observation = Observation()
        if self.serial:
            df = df.observe(observation, F.max(self.serial).alias("highest"))
        if self.partitioning:
            # Sorting enables data skipping for date filters within a monthly partition.
            sorted_df = df.sortWithinPartitions("period", self.partitioning.column)
            sorted_df.write.partitionBy("period").parquet(batch_path)
        else:
            df.write.parquet(batch_path)
        return observation.get["highest"] if self.serial else None


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read the written rows back."""
    table = Table(df.sparkSession, path, df.schema)
    return table.written(table.replace(df))


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a `Table`, rather than plain Parquet or nothing."""
    return bool(Folder(spark, path).matches(COMMITS_DIR))


def label_of(marker_path: str) -> str:
    """Parse the commit label from the path of a marker file in a table's `COMMITS_DIR`."""
    return _Commit.from_marker(marker_path.rpartition("/")[2]).label


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `path`, which may contain either plain Parquet or an append-only table."""
    if is_table(spark, path):
        return Table(spark, path, schema).read()
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


@contextmanager
def unread_rows(
    spark: SparkSession, path: str, schema: str, bookmark_dir: str
) -> Iterator[DataFrame]:
    """Like `read_rows`, but read a table incrementally, yielding only unprocessed appends.

    The bookmark in `bookmark_dir` advances only if the context exits without an error. Plain
    Parquet has no commit log and is always read in full.
    """
    if not is_table(spark, path):
        yield read_rows(spark, path, schema)
        return
    table = Table(spark, path, schema)
    source_hash = hashlib.sha256(Folder(spark, path).uri().encode()).hexdigest()
    bookmarks = Folder(spark, f"{bookmark_dir}/{source_hash}")
    labels = table.appends()
    offset = max(map(int, bookmarks.names()), default=0)
    yield table.written(*labels[offset:])
    if len(labels) > offset:
        bookmarks.add_marker(str(len(labels)))


def _get_commits_since_last(commits: list[_Commit], *modes: _Mode) -> list[_Commit]:
    start = max(
        (commit.number for commit in commits if commit.mode in modes), default=0
    )
    return [commit for commit in commits if commit.number >= start]
