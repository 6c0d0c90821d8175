"""Parquet result tables with atomic, idempotent writes.

Each write is staged in a hidden directory and committed by renaming it to `<number>-<kind>-<tag>`.
Readers load the latest snapshot and apply later commits, so a failed run leaves the table unchanged
and a rerun replaces its contents without deleting earlier versions. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.schemas import SchemaError
from curbflow.sources.folders import Folder
from curbflow.sources.scratch import new_scratch_path

DELETED_COL = "_deleted"

_VERSION_COL = "_version"
_MAX_FOLDERS = 200
_METADATA_FILE = "_table.json"
_COMMIT_KINDS = ("snapshot", "rows", "changes")
_COMMIT_NAME_PATTERN = re.compile(rf"([0-9]{{10}})-({'|'.join(_COMMIT_KINDS)})-(.+)")


class _Commit(NamedTuple):
    number: str
    kind: str
    tag: str

    @property
    def name(self) -> str:
        return "-".join(self)


class Table:
    """A versioned Parquet table. Pass `keys` for upserts, or omit them for appends.

    Only `replace` may change the schema or keys; other writes that would do so fail before writing.

    A write may include an idempotency `tag`, such as a micro-batch ID. If the latest commit of that
    kind has the same tag, the write is treated as a retry and skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._folder = Folder(spark, path)
        self._written: list[_Commit] | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, keys: Sequence[str] = ()
    ) -> Table:
        """Create a table in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label), keys)

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        commits = self._writes()
        return int(commits[-1].number) if commits else 0

    @property
    def current_paths(self) -> list[str]:
        """The current version's directories; after `replace`, a single plain Parquet directory."""
        return [
            f"{self.path}/{commit.name}"
            for commit in _commits_since_snapshot(self._writes())
        ]

    @property
    def superseded_paths(self) -> list[str]:
        """The directories that readers no longer need, which a retention policy can delete."""
        paths = [f"{self.path}/{commit.name}" for commit in self._writes()]
        return paths[: -len(self.current_paths)]

    def replace(
        self, df: DataFrame, tag: str | None = None, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with `df`, optionally partitioned by `partition_by`."""
        self._write(df, "snapshot", tag, partition_by)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df` to a table without keys."""
        if self.keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._write(df, "rows", tag)

    def upsert(
        self,
        changes: DataFrame,
        tag: str | None = None,
        compact_every: int = 32,
        keys: Sequence[str] = (),
    ) -> None:
        """Replace all rows for each key in `changes`; an optional `_deleted` flag marks tombstones.

        Pass `keys` to apply corrections to an otherwise append-only table.

        Only the changes are written. Every `compact_every` versions they are compacted into a new
        snapshot, provided they are at least as large as the previous one or span too many
        directories to read efficiently.
        """
        if not (keys := keys or self.keys):
            raise ValueError("an upsert needs keys")
        if DELETED_COL not in changes.columns:
            changes = changes.withColumn(DELETED_COL, F.lit(False))
        versioned = changes.withColumn(_VERSION_COL, F.lit(self.version + 1))
        self._write(versioned, "changes", tag, keys=keys)
        if self.version % compact_every == 0:
            base_size, *delta_sizes = (
                self._folder.size(c.name)
                for c in _commits_since_snapshot(self._writes())
            )
            if sum(delta_sizes) >= base_size or len(delta_sizes) > _MAX_FOLDERS:
                self.replace(self.read(), tag)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        df = self.read_before(None)
        if df is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return df

    def read_before(
        self,
        tag: str | None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame | None:
        """Read the table excluding commits tagged `tag`, or return None if there are no others.

        `key_filter` can restrict the read to a subset of keys before changes are merged.
        """
        commits = _commits_since_snapshot(
            [commit for commit in self._writes() if commit.tag != tag]
        )
        commits_by_kind = {
            kind: [c for c in commits if c.kind == kind] for kind in _COMMIT_KINDS
        }
        dfs = [
            key_filter(self._load(group)) for group in commits_by_kind.values() if group
        ]
        if not dfs:
            return None
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        if not commits_by_kind["changes"]:
            return df
        key = F.struct(*self._description(commits_by_kind["changes"][-1])["keys"])
        latest_versions = (
            dfs[-1].groupBy(key.alias("_key")).agg(F.max(_VERSION_COL).alias("_latest"))
        )
        is_superseded = (key == F.col("_key")) & F.expr(
            f"coalesce({_VERSION_COL}, 0) < _latest"
        )
        current = df.filter(f"{DELETED_COL} IS NOT TRUE").join(
            latest_versions, is_superseded, "anti"
        )
        return current.drop(DELETED_COL, _VERSION_COL)

    def rows_stored_before(self, tag: str | None) -> int:
        """Return an upper bound on the row count of `read_before`, using only Parquet footers."""
        commits = _commits_since_snapshot(
            [commit for commit in self._writes() if commit.tag != tag]
        )
        commit_groups = (
            [c for c in commits if c.kind == kind] for kind in _COMMIT_KINDS
        )
        return sum(self._load(group).count() for group in commit_groups if group)

    def forget_superseded(self) -> None:
        """Delete this instance's commits before the last two snapshots; retries don't need them."""
        commits = self._writes()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == "snapshot"
        ]
        if len(snapshot_indices) > 1:
            for commit in commits[: snapshot_indices[-2]]:
                self._folder.withdraw(commit.name)
            del commits[: snapshot_indices[-2]]

    def _writes(self) -> list[_Commit]:
        """List all commits, oldest first. The writer caches them to avoid directory listings."""
        if self._written is not None:
            return self._written
        matches = map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
        return [_Commit(*match.groups()) for match in matches if match]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self._written = self._writes()
        if any(
            (commit.kind, commit.tag) == (kind, tag) for commit in self._written[-2:]
        ):
            return
        keys = list(keys or self.keys)
        if kind != "snapshot" and self._written:
            keys = self._fitting_keys(df.schema, keys)
        attempt_id = uuid.uuid4().hex
        staging_dir = f"_staged-{attempt_id}"
        df.write.parquet(f"{self.path}/{staging_dir}", partitionBy=partition_by)
        metadata = {"schema": df.schema.jsonValue(), "keys": keys}
        self._folder.write_text(f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata))
        commit = _Commit(f"{self.version + 1:010d}", kind, tag or attempt_id)
        self._folder.publish(staging_dir, commit.name)
        self._written.append(commit)

    def _fitting_keys(self, schema: StructType, keys: list[str]) -> list[str]:
        """Validate `schema` and `keys` against the previous commit and return the effective keys."""
        metadata = self._description(self._written[-1])
        existing = _column_signatures(StructType.fromJson(metadata["schema"]))
        incoming = _column_signatures(schema)
        if existing != incoming:
            raise SchemaError(
                f"{self.path} and the new rows differ in {sorted(existing ^ incoming)}"
            )
        if keys and metadata["keys"] not in ([], keys):
            raise SchemaError(
                f"{self.path} has the keys {metadata['keys']}, not {keys}"
            )
        return keys or metadata["keys"]

    def _load(self, commits: list[_Commit]) -> DataFrame:
        schema = StructType.fromJson(self._description(commits[-1])["schema"])
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        return self.spark.read.schema(schema).parquet(*paths)

    def _description(self, commit: _Commit) -> dict:
        return json.loads(self._folder.read_text(f"{commit.name}/{_METADATA_FILE}"))


def _column_signatures(schema: StructType) -> set[str]:
    return {
        field.simpleString()
        for field in schema
        if field.name not in (DELETED_COL, _VERSION_COL)
    }


def _commits_since_snapshot(commits: list[_Commit]) -> list[_Commit]:
    snapshot_indices = [
        i for i, commit in enumerate(commits) if commit.kind == "snapshot"
    ]
    return commits[snapshot_indices[-1] :] if snapshot_indices else commits
