"""Parquet tables written in incremental batches.

Each batch is written to its own ``batch=<n>`` directory and becomes visible only once its commit marker exists.
Failed batches can be safely retried, and a write never modifies its input files. The marker records the first batch
that readers need, which avoids listing the table directory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardpulse.operators.cleaning import deduplicate
from cardpulse.operators.reshape import union_by_name
from cardpulse.operators.skew import bloom_semi_join
from cardpulse.schema import quoted
from cardpulse.sources.filesystem import join_path, read_json, write_text
from cardpulse.sources.tables import write_partitioned

BATCH_COL = "batch"
SNAPSHOT_EVERY = 16

_COMMIT_MARKER = "_COMMITTED"
# Only a hint for finding the latest batch; commit markers are the source of truth.
_LATEST_MARKER = "_LATEST"


class BatchTable:
    """A table of rows appended in numbered batches. A snapshot batch supersedes all earlier batches."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._path = path
        self._partition_by = partition_by

    def _folder(self, batch_id: int, compacted: bool = False) -> str:
        return join_path(
            self._path, f"{BATCH_COL}={batch_id}{'-compacted' * compacted}"
        )

    def _marker(self, batch_id: int, compacted: bool = False) -> dict[str, Any]:
        return read_json(
            self._spark, join_path(self._folder(batch_id, compacted), _COMMIT_MARKER)
        )

    def _state(self, batch_id: int) -> dict[str, Any]:
        """Return a batch's commit metadata: ``schema``, ``first`` batch to read, and whether that is ``compacted``."""
        state = self._marker(batch_id, compacted=True) or self._marker(batch_id)
        if not state:
            raise FileNotFoundError(
                f"No batch {max(batch_id, 0)} has been written to {self._path}"
            )
        return state

    def _commit(
        self, rows: DataFrame, batch_dir: str, base_state: Mapping[str, Any]
    ) -> None:
        write_partitioned(rows, batch_dir, self._partition_by)
        write_text(
            self._spark,
            join_path(batch_dir, _COMMIT_MARKER),
            json.dumps({**base_state, "schema": rows.schema.jsonValue()}),
        )

    def _load(self, batch_dirs: Sequence[str], state: Mapping[str, Any]) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add(BATCH_COL, "string")
        df = (
            self._spark.read.option("basePath", self._path)
            .schema(schema)
            .parquet(*batch_dirs)
        )
        batch_id_col = F.substring_index(BATCH_COL, "-", 1).cast("int")
        return df.select(*map(quoted, schema.names)).withColumn(BATCH_COL, batch_id_col)

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        batch_id = read_json(self._spark, join_path(self._path, _LATEST_MARKER)).get(
            BATCH_COL, 0
        )
        while self._marker(batch_id):
            batch_id += 1
        return batch_id

    def write(self, batch_id: int, rows: DataFrame, snapshot: bool = False) -> None:
        """Write the next batch, or overwrite the last one on retry."""
        expected_id = self.next_batch()
        if batch_id not in (expected_id - 1, expected_id):
            raise ValueError(
                f"{self._path} expects batch {expected_id}, not {batch_id}; is the checkpoint its own?"
            )
        base_state = (
            {"first": batch_id, "compacted": False}
            if snapshot or not batch_id
            else self._state(batch_id - 1)
        )
        self._commit(rows, self._folder(batch_id), base_state)
        write_text(
            self._spark,
            join_path(self._path, _LATEST_MARKER),
            json.dumps({BATCH_COL: batch_id}),
        )

    def compact(self, rows: DataFrame) -> None:
        """Write ``rows`` to a single directory that supersedes all existing batches. Batch ids are unchanged."""
        last_batch_id = self.next_batch() - 1
        if not self._marker(last_batch_id, compacted=True):
            self._commit(
                rows,
                self._folder(last_batch_id, compacted=True),
                {"first": last_batch_id, "compacted": True},
            )

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._load([self._folder(batch_id)], self._state(batch_id)).drop(
            BATCH_COL
        )

    def history(self, as_of_batch: int | None = None) -> DataFrame:
        """Read from the last snapshot or compaction through ``as_of_batch`` (default: latest), keeping ``batch``."""
        as_of_batch = self.next_batch() - 1 if as_of_batch is None else as_of_batch
        state = self._state(as_of_batch)
        incremental_dirs = map(self._folder, range(state["first"] + 1, as_of_batch + 1))
        return self._load(
            [self._folder(state["first"], state["compacted"]), *incremental_dirs], state
        )

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the table as of the given batch (default: latest)."""
        return self.history(as_of_batch).drop(BATCH_COL)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    Each batch stores only the changed rows. A full snapshot is written every ``snapshot_every``
    batches, which bounds the number of versions a reader must merge per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
    ) -> None:
        self.keys = list(keys)
        self._versions = BatchTable(spark, path)
        self._snapshot_every = snapshot_every

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            deduplicate(versions_df, self.keys, [F.desc(BATCH_COL), "_removed"])
            .filter(~F.col("_removed"))
            .drop(BATCH_COL)
        )

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        return self._versions.next_batch()

    def upsert(
        self, batch_id: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``cleared``, then upsert ``rows``, which must be unique by key."""
        changes_df = rows.withColumn("_removed", F.lit(False))
        if cleared is not None:
            changes_df = union_by_name(
                [changes_df, cleared.withColumn("_removed", F.lit(True))]
            )
        is_snapshot = batch_id > 0 and batch_id % self._snapshot_every == 0
        if is_snapshot:
            history_df = self._versions.history(batch_id - 1)
            changes_df = self._current(
                union_by_name(
                    [history_df, changes_df.withColumn(BATCH_COL, F.lit(batch_id))]
                )
            )
        self._versions.write(batch_id, changes_df, is_snapshot)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally Bloom-filtered on the key columns in ``near`` (allows false positives)."""
        versions_df = self._versions.history()
        filtered_df = (
            versions_df
            if near is None
            else bloom_semi_join(versions_df, near, near.columns)
        )
        return self._current(filtered_df).drop("_removed")


class AggregateTable(KeyedTable):
    """A keyed table whose upserts are aggregated with the existing row instead of replacing it.

    ``combine`` maps each column to an aggregate that can merge its own partial results, such as ``sum``, ``min``
    or ``max``. The cost of a batch therefore depends on the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]],
        snapshot_every: int = SNAPSHOT_EVERY,
    ) -> None:
        super().__init__(spark, path, keys, snapshot_every)
        self._combine = combine

    def combined(self, rows: DataFrame) -> DataFrame:
        """Aggregate rows with the table's schema to one row per key, as required by ``upsert``."""
        return rows.groupBy(self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self._combine.items())
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        last_delete_batch = F.max(
            F.when(F.col("_removed"), F.col(BATCH_COL)).otherwise(0)
        ).over(Window.partitionBy(self.keys))
        live_df = versions_df.withColumn(
            "_is_live", ~F.col("_removed") & (F.col(BATCH_COL) >= last_delete_batch)
        ).filter("_is_live")
        return self.combined(live_df).withColumn("_removed", F.lit(False))
