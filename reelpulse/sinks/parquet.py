"""Parquet tables that are written batch by batch and never rewritten in place.

Plain Parquet has no transactions, so each batch is written to its own folder and becomes visible
only once an empty commit marker references it. As a result, output from failed attempts is never
read, replayed batches are stored only once, and write cost scales with batch size rather than table
size. Each table supports one writer at a time.

The writer compacts batches as they accumulate, and deletes its own folders that were superseded
before the latest compaction, which gives readers one compaction cycle to finish. Folders from
earlier runs are never deleted; `superseded_folders` lists them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse import storage

# A snapshot supersedes all earlier commits. A digest (partial compaction) supersedes those from the
# revision in its name onward.
_CHANGES = "changes"
_DIGEST = "digest-"
_SNAPSHOT = "snapshot"
_MAX_LIVE_BATCHES = 16
_COMPACTION_THRESHOLD_BYTES = 1 << 30
# Matches the names produced by `sequential_batch_name`.
_SEQUENTIAL_BATCH_PATTERN = re.compile(r"(.*#)(-?\d+)")
_WINDOW_COLUMN = "window_start"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a plain Parquet table to a new path and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _Commit(NamedTuple):
    """A parsed commit marker name. Within a revision, a kind sorts after those it supersedes."""

    revision: str
    kind: str
    attempt: str
    batch: str

    @property
    def first_revision(self) -> int:
        """The earliest revision that this commit covers."""
        start_by_kind = {_SNAPSHOT: 0, _CHANGES: self.revision}
        return int(start_by_kind.get(self.kind, self.kind.removeprefix(_DIGEST)))

    def covers(self, batch: str) -> bool:
        """Return whether this commit is for `batch` or a later batch in the same sequence."""
        committed_batch = unquote(self.batch)
        matches = [
            _SEQUENTIAL_BATCH_PATTERN.fullmatch(name)
            for name in (committed_batch, batch)
        ]
        if all(matches) and matches[0][1] == matches[1][1]:
            return int(matches[0][2]) >= int(matches[1][2])
        return committed_batch == batch


class _BatchedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._markers = f"{self._path}/_commits"
        self._schema = StructType.fromDDL(schema).toNullable()
        self._partitioning = ["revision"]
        self._own_folders: dict[_Commit, storage.ManagedFolder] = {}

    @property
    def revision(self) -> int:
        """The latest committed revision, or 0 for a new table."""
        return _latest_revision(islice(self._newest_first(), 1))

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Atomically overwrite the table. Readers see either the old rows or the new ones."""
        previous_commits = self._commits()
        self._write(rows, _SNAPSHOT, batch)
        self._discard(previous_commits)

    def superseded_folders(self) -> list[str]:
        """List the existing folders that a later commit has superseded."""
        folders = map(self._folder, _superseded_commits(self._commits()))
        return [folder for folder in folders if storage.exists(self._spark, folder)]

    def discard_superseded(self) -> None:
        """Delete superseded batches written by this instance. They must have no active readers."""
        self._discard(self._commits())

    def _discard(self, commits: Sequence[_Commit]) -> None:
        """Delete this instance's superseded folders, keeping markers needed to detect replays."""
        for commit in _superseded_commits(commits):
            if commit in self._own_folders:
                later = (other for other in commits if other > commit)
                if not commit.batch or any(
                    other.covers(unquote(commit.batch)) for other in later
                ):
                    self._own_folders.pop(commit).remove()
                else:
                    self._own_folders[commit].remove(keep_markers=True)

    def _newest_first(self, pattern: str = "*") -> Iterator[_Commit]:
        for marker in storage.iter_names_descending(
            self._spark, self._markers, pattern
        ):
            yield _Commit(*marker.split("_"))

    def _commits(self) -> list[_Commit]:
        return list(self._newest_first())

    def _live_commits(self) -> list[_Commit]:
        return _active_commits(self._commits())

    def _folder(self, commit: _Commit) -> str:
        return f"{self._path}/attempt={commit.attempt}"

    def _write(self, rows: DataFrame, kind: str, batch: str | None) -> None:
        if batch and self._has_stored(batch):
            # A replayed micro-batch must still run, or the stream's state would not advance.
            rows.write.format("noop").mode("append").save()
        else:
            self._commit(rows, self.revision + 1, kind, _encode_batch_name(batch))

    def _has_stored(self, batch: str) -> bool:
        match = _SEQUENTIAL_BATCH_PATTERN.fullmatch(batch)
        candidates = self._newest_first(
            f"*_{_encode_batch_name(match[1])}*"
            if match
            else f"*_{_encode_batch_name(batch)}"
        )
        return any(commit.covers(batch) for commit in islice(candidates, 1))

    def _commit(
        self, rows: DataFrame, revision: int, kind: str, encoded_batch: str = ""
    ) -> None:
        folder = storage.ManagedFolder(self._spark, self._path, "attempt=")
        typed_df = rows.select(self._schema.names).to(self._schema)
        writer = self._gathered(typed_df).withColumn("revision", F.lit(revision)).write
        writer.partitionBy(self._partitioning).parquet(folder.path)
        if kind != _CHANGES or storage.exists(
            self._spark, f"{folder.path}/revision={revision}"
        ):
            commit = _Commit(f"{revision:012d}", kind, folder.token, encoded_batch)
            folder.mark(f"{self._markers}/{'_'.join(commit)}")
            self._own_folders[commit] = folder
        else:
            folder.remove()

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by window to avoid writing one file per task per window.

        Applies only with adaptive query execution (AQE), which is needed to split skewed windows.
        Stateful streams run without AQE.
        """
        aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if aqe_enabled and _WINDOW_COLUMN in self._partitioning:
            return rows.hint("rebalance", _WINDOW_COLUMN)
        return rows

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read the rows of the given commits, including the `revision` column."""
        schema = (
            StructType(list(self._schema))
            .add("attempt", "string")
            .add("revision", "long")
        )
        if not commits:
            return self._spark.createDataFrame([], schema).limit(0).drop("attempt")
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self._folder, commits)).drop("attempt")


class AppendTable(_BatchedTable):
    """An unkeyed table written by appending batches.

    Small batches are compacted, so the folder count scales with the table's size, not its age.
    Folders of at least `settled_bytes` are never rewritten; set it to 0 to disable compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        settled_bytes: int = _COMPACTION_THRESHOLD_BYTES,
    ) -> None:
        super().__init__(spark, path, schema)
        self._settled_bytes = settled_bytes

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows, unless `batch` has already been committed."""
        latest = next(self._newest_first(), None)
        if (
            latest
            and latest.kind == _CHANGES
            and int(latest.revision) % _MAX_LIVE_BATCHES == 0
        ):
            self._merge_small_batches()
        self._write(rows, _CHANGES, batch)

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live_commits()).drop("revision")

    def _merge_small_batches(self) -> None:
        """Compact recent small batches. Recompact earlier output only if it grows by 50% or more."""
        small_commits, total_size = [], 0
        for commit in reversed(self._live_commits()):
            size = storage.size_in_bytes(self._spark, self._folder(commit))
            if size >= self._settled_bytes or (
                commit.kind != _CHANGES and size > 2 * total_size
            ):
                break
            small_commits.append(commit)
            total_size += size
        if len(small_commits) > 1:
            self.discard_superseded()
            kind = f"{_DIGEST}{small_commits[-1].first_revision}"
            self._commit(
                self._scan(small_commits), _latest_revision(small_commits), kind
            )


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one row per key.

    By default the latest row for each key wins, and each batch must be unique by key. `merge`
    overrides this with aggregate expressions, such as sums, that combine any rows sharing a key.
    Each must be aliased to its target column or be a struct of several columns. If `window_start`
    is part of the key, files are partitioned by it, so window filters can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._merge = list(merge)
        self._partitioning += [name for name in keys if name == _WINDOW_COLUMN]

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Upsert rows, unless `batch` has already been committed."""
        if len(self._live_commits()) >= _MAX_LIVE_BATCHES:
            self.discard_superseded()
            self._merge_changes()
        self._write(self._one_per_key(rows) if self._merge else rows, _CHANGES, batch)

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._merged(self._live_commits())

    def read_parts(self) -> DataFrame:
        """Return the unmerged rows, for callers that filter before aggregating."""
        return self._scan(self._live_commits()).drop("revision")

    def read_newest(self, row_count: int) -> DataFrame:
        """Read only the windows holding the latest `row_count` rows, found by listing partitions."""
        commits = self._live_commits()
        folders = (
            f"{self._folder(commit)}/revision={int(commit.revision)}"
            for commit in commits
        )
        names = {
            name
            for folder in folders
            for name in storage.list_names(self._spark, folder)
        }
        latest_df = merged_df = self._merged(commits)
        for window_start in sorted(
            (int(name.removeprefix(f"{_WINDOW_COLUMN}=")) for name in names),
            reverse=True,
        ):
            latest_df = merged_df.where(F.col(_WINDOW_COLUMN) >= window_start)
            if latest_df.count() >= row_count:
                break
        return latest_df

    def read_since(self, revision: int) -> DataFrame:
        """Return current rows with an `action`: `inserted`, `replaced` or `kept` since `revision`.

        Compaction discards earlier history, so `revision` must not predate the last compaction.
        """
        commits = self._live_commits()
        if (
            _latest_revision(commit for commit in commits if commit.kind != _CHANGES)
            > revision
        ):
            raise ValueError(
                f"revision {revision} is older than the table's last merge"
            )
        action = (
            F.when(F.max("revision") <= revision, "kept")
            .when(F.min("revision") <= revision, "replaced")
            .otherwise("inserted")
        )
        rows = self._one_per_key(self._scan(commits), action.alias("action"))
        return rows.select(*self._schema.names, "action")

    def compact(self) -> None:
        """Compact all batches into one snapshot for faster reads. The writer may keep running."""
        commits = self._live_commits()
        if len(commits) > 1:
            self._commit(self._merged(commits), int(commits[-1].revision), _SNAPSHOT)

    def _merge_changes(self) -> None:
        """Compact at least the newer half of the batches.

        To limit write amplification, skip leading batches larger than all later ones combined.
        """
        commits = self._live_commits()
        sizes = [
            storage.size_in_bytes(self._spark, self._folder(commit))
            for commit in commits
        ]
        start = len(commits) // 2
        start = next(
            (i for i in range(start) if sizes[i] <= sum(sizes[i + 1 :])), start
        )
        kind = f"{_DIGEST}{commits[start].first_revision}"
        self._commit(self._merged(commits[start:]), _latest_revision(commits), kind)

    def _merged(self, commits: Sequence[_Commit]) -> DataFrame:
        rows = self._scan(commits)
        return (self._one_per_key(rows) if len(commits) > 1 else rows).select(
            self._schema.names
        )

    def _one_per_key(self, rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        value_columns = [name for name in self._schema.names if name not in self._keys]
        merge = self._merge or [
            F.max_by(F.struct(*value_columns), "revision").alias("newest")
        ]
        merged_df = rows.groupBy(*self._keys).agg(*merge, *extra_aggs)
        struct_columns = [
            field.name
            for field in merged_df.schema
            if isinstance(field.dataType, StructType)
        ]
        return merged_df.select("*", *(f"{name}.*" for name in struct_columns))


def _encode_batch_name(batch: str | None) -> str:
    return quote(batch or "", safe="").replace("_", "%5F")


def _latest_revision(commits: Iterable[_Commit]) -> int:
    return max((int(commit.revision) for commit in commits), default=0)


def _active_commits(commits_desc: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded, oldest first."""
    active: list[_Commit] = []
    for commit in commits_desc:
        if not active or int(commit.revision) < active[-1].first_revision:
            active.append(commit)
    return active[::-1]


def _superseded_commits(commits_desc: Sequence[_Commit]) -> list[_Commit]:
    active = _active_commits(commits_desc)
    return [commit for commit in commits_desc if commit not in active]
