"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardpulse.sources import filesystem
from cardpulse.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session gets one made for it."""
    with _setup_lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if shared_dir:
            return shared_dir
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardpulse-"))
        return spark.sparkContext.getCheckpointDir()


def make_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output path."""
    return filesystem.make_unique_path(get_shared_folder(spark), prefix)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it when it is reused."""
    sc = rows.sparkSession.sparkContext
    with _setup_lock:
        shared_dir = get_shared_folder(rows.sparkSession)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, prefix: str, **options: str) -> Iterator[DataFrame]:
    """Stage a DataFrame as a Parquet table until the context exits, so readers benefit from column pruning."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(
        spark, get_shared_folder(spark), prefix
    ) as staging_dir:
        yield write_table(rows, staging_dir, "rows", **options)
