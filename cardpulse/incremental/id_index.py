"""A bucketed index of a ledger's transaction ids, which Spark can join without shuffling the index.

Spark reads bucketing metadata only from the catalog, so each read and write registers an external table under a
temporary name. The table is dropped afterwards, which leaves its data files intact.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.schema import to_ddl
from cardpulse.sources.filesystem import join_path, qualify_path, read_json, write_text

ID_KEY = "_id_key"

_IDS_PER_BUCKET = 5_000_000
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000

_STATE_FILE = "_STATE"


def with_id_key(df: DataFrame) -> DataFrame:
    """Add a non-null string join key for ``transaction_id``, because null-safe joins can't use bucketing."""
    return df.withColumn(
        ID_KEY, F.coalesce(F.concat(F.lit("="), "transaction_id"), F.lit(""))
    )


class IdIndex:
    """An index derived entirely from the ledger, with one identically bucketed directory per batch.

    A state file tracks the indexed batches. If it is missing, the index must be rebuilt.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = qualify_path(spark, path)

    def _state(self) -> dict[str, Any]:
        return read_json(self._spark, join_path(self._path, _STATE_FILE))

    def _folder(self, state: Mapping[str, Any], batch_pattern: int | str) -> str:
        return join_path(
            self._path, f"since-{state['first']}", f"batch-{batch_pattern}"
        )

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        table_name = f"payment_ids_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(
        self, batch_id: int, entries_df: DataFrame, state: Mapping[str, Any]
    ) -> None:
        writer = entries_df.repartition(state["buckets"], ID_KEY).write.bucketBy(
            state["buckets"], ID_KEY
        )
        with self._passing_name() as table_name:
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=self._folder(state, batch_id)
            )
        write_text(
            self._spark,
            join_path(self._path, _STATE_FILE),
            json.dumps({**state, "last": batch_id}),
        )

    def next_batch(self) -> int:
        """Return the id of the first unindexed ledger batch."""
        return self._state().get("last", -1) + 1

    def rebuild(self, batch_id: int, entries_df: DataFrame) -> None:
        """Rebuild the index from all entries through ``batch_id``, scaling the bucket count to the row count."""
        if self._state().get("first") != batch_id:
            num_buckets = max(
                self._spark.sparkContext.defaultParallelism,
                math.ceil(entries_df.count() / _IDS_PER_BUCKET),
            )
            layout = {
                "buckets": min(num_buckets, _MAX_BUCKETS),
                "columns": to_ddl(dict(entries_df.dtypes)),
            }
            self._write(batch_id, entries_df, {"first": batch_id, **layout})

    def add(self, batch_id: int, entries_df: DataFrame) -> None:
        """Index the next batch."""
        self._write(batch_id, entries_df, self._state())

    def matching(self, df: DataFrame, as_of_batch: int) -> DataFrame:
        """Return entries through ``as_of_batch`` whose id appears in ``df``. Only the ids from ``df`` are shuffled."""
        state = self._state()
        ids_df = (
            with_id_key(df)
            .select(ID_KEY)
            .distinct()
            .repartition(state["buckets"], ID_KEY)
        )
        batch_ids = ",".join(map(str, range(state["first"], as_of_batch + 1)))
        with self._passing_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({state['columns']}) USING parquet OPTIONS (path :folders) "
                f"CLUSTERED BY ({ID_KEY}) INTO {state['buckets']} BUCKETS",
                {"folders": self._folder(state, f"{{{batch_ids}}}")},
            )
            return self._spark.table(table_name).join(
                ids_df.hint("shuffle_hash"), ID_KEY, "left_semi"
            )
