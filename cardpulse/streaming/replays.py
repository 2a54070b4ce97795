"""Streaming deduplication of replayed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation combines rows map-side
    first, so a producer resending the same row causes no skew. A row is new if all its occurrences share
    one batch timestamp. That timestamp is stored in the checkpoint, so a retried batch emits the same rows.
    """
    seen_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return seen_df.filter("_is_new").drop("_is_new")
