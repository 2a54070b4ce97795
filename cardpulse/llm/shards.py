"""Compute corpus-wide n-gram aggregates and join them back to the documents that contain the n-grams.

A corpus has as many n-grams as words, too many to shuffle as rows, and one hot n-gram may occur in most documents.
Documents are therefore partitioned into shards of a few megabytes, and each shard emits its distinct n-grams in
packed blocks. Spark aggregates per n-gram and sends back only the few relevant results. The texts are shuffled once;
the second pass over a shard reuses the same shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardpulse.functions.aggregates import total
from cardpulse.llm.frames import get_shuffle_partitions
from cardpulse.llm.words import sizes_to_offsets

SHARD_BYTES = 4 * 2**20

_SHARDS_PER_TASK = 8
_ROW_BYTES = 64
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MAX_TASKS = 100_000


class NgramEntries(NamedTuple):
    """One value per n-gram. An n-gram is identified by its bucket and key, which come from different hash bits."""

    buckets: np.ndarray
    keys: np.ndarray
    values: np.ndarray


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its high 32 bits."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(
        np.int32
    )


def _pack(shard_id: int, entries: NgramEntries) -> pa.Table:
    """Pack entries into one block per bucket, keeping equal values adjacent for better shuffle compression."""
    order = np.argsort(
        entries.buckets.astype(np.int64) << 32 | entries.values.astype(np.uint32)
    )
    buckets, sizes = np.unique(entries.buckets, return_counts=True)
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
    return pa.table(
        {
            "shard": np.full(len(buckets), shard_id, np.int32),
            "bucket": buckets,
            "key": pa.ListArray.from_arrays(offsets, entries.keys[order]),
            "value": pa.ListArray.from_arrays(offsets, entries.values[order]),
        }
    )


def _unpack(blocks: pa.Table) -> NgramEntries:
    buckets = np.repeat(
        blocks["bucket"].to_numpy(), pc.list_value_length(blocks["key"]).to_numpy()
    )
    return NgramEntries(
        buckets,
        pc.list_flatten(blocks["key"]).to_numpy(),
        pc.list_flatten(blocks["overall"]).to_numpy(),
    )


@dataclass(frozen=True)
class Shards:
    """Rows with a ``shard`` id, and the number of hash buckets used to partition their n-grams."""

    rows: DataFrame
    buckets: int

    @classmethod
    def deal(
        cls, df: DataFrame, text: Column, shard_key: Column, shard_bytes: int
    ) -> Shards:
        """Measure the total text size and hash-partition the rows into shards of about ``shard_bytes``."""
        total_bytes = df.agg(
            total(F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        min_shards = max(1, math.ceil(total_bytes / shard_bytes))
        n_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            min(min_shards // _SHARDS_PER_TASK, _MAX_TASKS),
        )
        shard_id = F.pmod(
            F.xxhash64(shard_key), n_partitions * math.ceil(min_shards / n_partitions)
        ).cast("int")
        return cls(
            df.withColumn("shard", shard_id).repartitionById(n_partitions, "shard"),
            n_partitions,
        )

    def tally(
        self,
        extract_ngrams: Callable[[pa.Table], NgramEntries],
        key_type: str,
        agg_func: Callable[[str], Column],
    ) -> DataFrame:
        """Return one row per shard and n-gram, with the shard's ``value`` and the corpus-wide ``overall`` aggregate."""
        blocks = self.rows.groupBy("shard").applyInArrow(
            lambda key, rows: _pack(key[0].as_py(), extract_ngrams(rows)),
            f"shard int, bucket int, key array<{key_type}>, value array<bigint>",
        )
        partitioned = blocks.repartitionById(self.buckets, "bucket")
        entries = partitioned.select(
            "shard", "bucket", F.inline(F.arrays_zip("key", "value"))
        )
        return entries.withColumn(
            "overall", agg_func("value").over(Window.partitionBy("key", "bucket"))
        )

    def revisit(
        self,
        aggregates: DataFrame,
        process_shard: Callable[[pa.Table, NgramEntries], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``process_shard`` with each shard's rows and its ``overall`` values remaining in ``aggregates``."""
        packed = aggregates.groupBy("bucket", "shard").agg(
            *(F.collect_list(c).alias(c) for c in ("key", "overall"))
        )
        cogrouped = self.rows.groupBy("shard").cogroup(
            packed.repartitionById(self.buckets, "shard").groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda rows, blocks: process_shard(rows, _unpack(blocks)), schema
        )
