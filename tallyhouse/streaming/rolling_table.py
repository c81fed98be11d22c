"""An incrementally updated Parquet table that works on any file system without a table format."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import create_local_dataframe
from tallyhouse.joins import Lookup
from tallyhouse.sinks.folders import SUCCESS_MARKER_OPTIONS
from tallyhouse.storage import (
    iter_entries_descending,
    exists,
    escape_glob,
    get_size_bytes,
)

Merge = Callable[[DataFrame], DataFrame]

# Compaction rewrites the snapshot once the pending deltas reach this fraction of its size.
COMPACTION_RATIO = 0.25


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class RollingTable:
    """A table holding the ``merge`` of all committed batches.

    ``merge`` must give the same result whether applied to all batches at once or incrementally.

    Each version is written to a new folder and is committed once Spark adds the ``_SUCCESS`` marker. Interrupted
    writes are therefore invisible, readers always see a complete version, and replayed versions are detected.

    By default every batch rewrites the snapshot (copy-on-write), which suits small tables. For large tables, set
    ``max_pending`` and a ``key`` such that ``merge`` handles each key independently. Batches are then stored as
    deltas, and reads merge only the changed keys (merge-on-read). Once ``max_pending`` deltas have accumulated,
    the next commit compacts them into one delta, or into the snapshot if they are large enough.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge
    max_pending: int = 0
    key: Sequence[str | Column] = ()

    def commit(self, batch: DataFrame, version: int | None = None) -> None:
        """Merge ``batch`` into the table as ``version`` (default: the next). Versions up to the latest are skipped."""
        live_commits = self._live_commits()
        latest_version = live_commits[-1].version if live_commits else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        incoming_df = batch.select(*StructType.fromDDL(self.schema).names)
        if len(live_commits) <= self.max_pending:
            kind = "changes" if live_commits else "snapshot"
            merged_df = self.merge(incoming_df)
        else:
            changes = self._scan(live_commits[1:]).union(incoming_df)
            snapshot_bytes, *delta_bytes = (
                get_size_bytes(self.spark, commit.path) for commit in live_commits
            )
            if delta_bytes and sum(delta_bytes) < COMPACTION_RATIO * snapshot_bytes:
                kind, merged_df = "folded", self.merge(changes)
            else:
                kind = "snapshot"
                merged_df = self._updated(self._scan(live_commits[:1]), changes)
        merged_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        )

    def read(self, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read the table as of the last completed commit. The result is empty if there is none.

        Pass ``columns`` to prune other columns before the merge shuffle. It must include those ``merge`` relies on.
        """
        live_commits = self._live_commits()
        snapshot = self._scan(live_commits[:1]).select(*columns)
        return (
            self._updated(snapshot, self._scan(live_commits[1:]).select(*columns))
            if live_commits[1:]
            else snapshot
        )

    def superseded(self) -> list[str]:
        """List the commit folders that new readers no longer need. Deletion is left to the storage retention policy."""
        commits = list(self._newest_first())
        live_commits = self._live_commits()
        return [commit.path for commit in commits if commit not in live_commits]

    def _updated(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        if not self.key:
            return self.merge(snapshot.union(changes))
        key_hash = F.xxhash64(*self.key).alias("_key")
        changed_keys = Lookup.of(changes.select(key_hash).distinct())
        unmatched_df, matched_df = (
            changed_keys.join_onto(snapshot.select(key_hash, "*"), ["_key"], how).drop(
                "_key"
            )
            for how in ("anti", "semi")
        )
        return unmatched_df.unionByName(self.merge(matched_df.unionByName(changes)))

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(commit.path) for commit in commits)
        )

    def _newest_first(self) -> Iterator[_Commit]:
        for name in iter_entries_descending(self.spark, self.path):
            match = re.fullmatch(r"(\d+)-(snapshot|folded|changes)-\w+", name)
            folder = f"{self.path}/{name}"
            if match and exists(self.spark, f"{folder}/_SUCCESS"):
                yield _Commit(int(match[1]), match[2], folder)

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot and the subsequent deltas that have not been compacted into later ones."""
        deltas = []
        for commit in self._newest_first():
            if commit.kind == "snapshot":
                return [commit, *deltas]
            if not deltas or deltas[0].kind == "changes":
                deltas.insert(0, commit)
        return deltas


def merge_by_sum(*keys: str) -> Merge:
    """Return a merge function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in keys)
    )
