"""Backfill a streaming job from historical data, so its tables and state are populated before it goes live.

Historical data lands in the job's input directory in a few batches. After each batch the job resumes from its
checkpoint, processes the available data and stops, exactly as it does when a scheduler runs it once per delivery.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.sources import filesystem
from cardpulse.sources.csv_files import restore_csv_files
from cardpulse.sources.feed import split_by_delivery_period
from cardpulse.streaming.ingest import CsvIngest
from cardpulse.streaming.jobs import StreamJob

DEFAULT_BACKFILL_BATCHES = 3

_ROWS_PER_STATE_PARTITION = 5_000_000


def get_inbox_path(job: StreamJob) -> str:
    """Return the job's input directory, used for both the backfill and later live deliveries."""
    return filesystem.join_path(job.folder, "inbox")


def backfill_feed(
    job: StreamJob, feed: DataFrame, num_batches: int = DEFAULT_BACKFILL_BATCHES
) -> DataFrame:
    """Replay a stored feed through a new job, one delivery period at a time, and return the job's output table."""
    num_partitions = max(
        job.spark.sparkContext.defaultParallelism,
        math.ceil(feed.count() / _ROWS_PER_STATE_PARTITION),
    )
    for batch in split_by_delivery_period(feed, num_batches):
        batch.write.parquet(get_inbox_path(job), mode="append")
        job.start(
            get_inbox_path(job), state_partitions=num_partitions
        ).awaitTermination()
    return job.read()


def backfill_csv(
    job: CsvIngest, lines: DataFrame, num_batches: int = DEFAULT_BACKFILL_BATCHES
) -> DataFrame:
    """Restore CSV files from a table of lines, load them in batches with a new ingest job, and return its receipts."""
    spark, input_dir = job.spark, get_inbox_path(job)
    staging_dir = filesystem.make_unique_path(job.folder, "outbox")
    file_hash = F.hash("file_name")
    file_hashes = lines.select(file_hash.alias("draw")).distinct()
    bounds = file_hashes.approxQuantile(
        "draw", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    restore_csv_files(
        lines,
        staging_dir,
        lot=sum(((file_hash > bound).cast("int") for bound in bounds), F.lit(0)),
    )
    filesystem.make_folder(spark, input_dir)
    for batch_dir in filesystem.glob(spark, filesystem.join_path(staging_dir, "lot=*")):
        filesystem.move_into(spark, batch_dir, input_dir)
        job.start(input_dir).awaitTermination()
    return job.read()
