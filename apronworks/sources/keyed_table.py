"""A merge-on-read Parquet table with one current row per key, for jobs that need upserts.

Plain Parquet has no atomic update, and rewriting a large table for a few scattered keys is wasteful.
Each update therefore writes only its own rows to a new versioned folder, which is committed once
Spark writes its ``_SUCCESS`` marker. A failure at any point leaves either the old table or the new one.
Reads apply these deltas to the latest snapshot. Accumulated deltas are compacted together, and the
snapshot is rewritten only once they reach a set fraction of its size, so the cost of an update is
proportional to the data it changes.

Concurrent writers are not supported. This module never deletes files; see ``superseded``.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from apronworks.operators.screening import hash_keys, split_by_bloom_filter
from apronworks.operators.selection import top_n_per_group
from apronworks.sources.scratch import resolve_hadoop_path
from apronworks.sources.tables import HIGH_COMPRESSION_CODEC, create_literal_df

_VERSION = "_version"
_DELETED = "_deleted"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"

# Compaction rewrites the snapshot once the deltas reach this fraction of its size in bytes.
_REWRITE_RATIO = 0.25


class _TablePart(NamedTuple):
    version: int
    kind: str
    name: str


class KeyedTable:
    """A versioned table at ``path`` whose ``keys`` form a unique, non-null primary key.

    Versions are increasing numbers chosen by the writer, such as streaming batch ids.
    Files are range-partitioned by ``sort_by``, which enables data skipping on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        compact_every: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.sort_by = list(sort_by)
        self.compact_every = compact_every

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted({part.version for part in self._parts()})

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current rows, or those at version ``as_of``."""
        parts = _get_active_parts(
            [p for p in self._parts() if as_of is None or p.version <= as_of]
        )
        df = self._scan([part for part in parts if part.kind == _SNAPSHOT])
        if delta_parts := [part for part in parts if part.kind != _SNAPSHOT]:
            # Join only the rows that may have changed, to avoid shuffling the whole snapshot.
            changes = self._scan(delta_parts)
            non_candidates, candidates = split_by_bloom_filter(
                df, self.keys, hash_keys(changes, self.keys)
            )
            unchanged = non_candidates.unionByName(
                self._join(candidates, changes, "left_anti")
            )
            df = unchanged.unionByName(self._newest(delta_parts).filter(~col(_DELETED)))
        return df.drop(_VERSION, _DELETED)

    def changes(self, since: int) -> DataFrame:
        """Return all change records written after version ``since``. Tombstones have only their keys set."""
        delta_parts = [
            p for p in self._parts() if p.kind == _CHANGES and p.version > since
        ]
        return self._scan(delta_parts).drop(_VERSION, _DELETED)

    def replaced(self, since: int) -> DataFrame:
        """Return the rows at version ``since`` that later versions updated or deleted."""
        changes = self.changes(since)
        _, candidates = split_by_bloom_filter(
            self.read(since), self.keys, hash_keys(changes, self.keys)
        )
        return self._join(candidates, changes, "left_semi")

    def stored_rows(self) -> int:
        """Count the rows that a read scans, including outdated ones, without reading any columns."""
        return self._scan(_get_active_parts(self._parts())).count()

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``. No-op if this or a later version is already committed."""
        if version >= self.next_version():
            self._write(df.withColumn(_DELETED, lit(False)), _SNAPSHOT, version)

    def upsert(
        self, df: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``, which must not also appear in ``df``.

        No-op if this or a later version is already committed, which makes replays idempotent.
        """
        if version < self.next_version():
            return
        changes = df.withColumn(_DELETED, lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, _CHANGES, version)
        if len(parts := _get_active_parts(self._parts())) > self.compact_every:
            self._compact(parts, version)

    def superseded(self) -> list[str]:
        """Return the folders that the current table no longer needs, for a retention job to remove."""
        parts = self._parts()
        active_parts = _get_active_parts(parts)
        return [
            f"{self.path}/{part.name}" for part in parts if part not in active_parts
        ]

    def _compact(self, parts: Sequence[_TablePart], version: int) -> None:
        base, *delta_parts = parts
        if base.kind == _SNAPSHOT and sum(
            map(self._bytes, delta_parts)
        ) < _REWRITE_RATIO * self._bytes(base):
            self._write(self._newest(delta_parts), _MERGED, version)
        else:
            self._write(
                self.read().withColumn(_DELETED, lit(False)), _SNAPSHOT, version
            )

    def _join(self, df: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        # Force a sort-merge join: based on compressed file sizes, Spark would broadcast millions of changed keys.
        return df.join(changes.hint("merge"), self.keys, how).select(df.columns)

    def _newest(self, delta_parts: Sequence[_TablePart]) -> DataFrame:
        df = self._scan(delta_parts)
        return (
            top_n_per_group(df, self.keys, [desc(_VERSION)], 1)
            if len(delta_parts) > 1
            else df
        )

    def _bytes(self, part: _TablePart) -> int:
        fs, folder = resolve_hadoop_path(self.spark, f"{self.path}/{part.name}")
        return fs.getContentSummary(folder).getLength()

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        folder = f"{self.path}/{kind}-{version:010d}-{uuid.uuid4().hex}"
        if self.sort_by:
            df = df.orderBy(*self.sort_by, *self.keys)
        writer = df.withColumn(_VERSION, lit(version).cast("long")).write.option(
            "compression", HIGH_COMPRESSION_CODEC
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )

    def _scan(self, parts: Sequence[_TablePart]) -> DataFrame:
        schema = f"{self.schema}, {_VERSION} bigint, {_DELETED} boolean"
        if not parts:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{part.name}" for part in parts]
        )

    def _parts(self) -> list[_TablePart]:
        """List the committed parts, oldest first. A compacted part sorts after the delta of the same version."""
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/{{{_SNAPSHOT},{_CHANGES},{_MERGED}}}-*/_SUCCESS"
        )
        parts = []
        for marker in fs.globStatus(pattern) or ():
            name = marker.getPath().getParent().getName()
            kind, version, _ = name.split("-")
            parts.append(_TablePart(int(version), kind, name))
        return sorted(parts)


def _get_active_parts(parts: list[_TablePart]) -> list[_TablePart]:
    """Return the latest snapshot, the latest merged part after it, and all subsequent deltas."""
    active_parts: list[_TablePart] = []
    for part in parts:
        if part.kind != _CHANGES:
            active_parts = active_parts[:1] if part.kind == _MERGED else []
        active_parts.append(part)
    return active_parts
