"""Base class for streaming jobs, covering the file source, output directory, checkpoint and trigger."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardpulse.schema import FEED_COLUMNS, conform, to_ddl
from cardpulse.session import brief_settings
from cardpulse.sources import filesystem

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State grows with the number of IDs, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _state_settings(spark: SparkSession, num_partitions: int | None) -> dict[str, str]:
    """Return the state store and partition settings, using RocksDB unless the session sets another provider."""
    provider = spark.conf.get(_STATE_PROVIDER_SETTING, None)
    settings = (
        dict(_ROCKSDB_STATE_SETTINGS)
        if provider in (None, _ROCKSDB_STATE_SETTINGS[_STATE_PROVIDER_SETTING])
        else {}
    )
    if num_partitions:
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one directory on shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir

    def source(self, input_dir: str, options: Mapping[str, int]) -> DataFrame:
        """Read the input directory as a stream. The default implementation reads Parquet feed files."""
        reader = self.spark.readStream.schema(to_ddl(FEED_COLUMNS)).options(
            recursiveFileLookup=True, **options
        )
        return conform(reader.parquet(input_dir))

    def batch_rows(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``batch_rows``. The last batch may be reprocessed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        With a trigger ``interval`` such as "1 minute" it runs until stopped; otherwise it processes the available data
        and exits. ``state_partitions`` defaults to the session's shuffle partitions and is fixed on the first run.
        """
        filesystem.require_path(self.spark, input_dir)
        stream_df = self.source(
            input_dir,
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {},
        )
        writer = (
            self.batch_rows(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with brief_settings(self.spark, _state_settings(self.spark, state_partitions)):
            return writer.option(
                "checkpointLocation", filesystem.join_path(self.folder, "checkpoint")
            ).start()
