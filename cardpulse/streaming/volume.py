"""Streaming aggregation of payment volume per city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import total
from cardpulse.incremental.batches import AggregateTable
from cardpulse.operators.reshape import union_by_name
from cardpulse.schema import FEED_SEQ
from cardpulse.sources.filesystem import join_path
from cardpulse.streaming.jobs import StreamJob
from cardpulse.streaming.replays import deduplicate_stream

_GROUP_KEYS = ("merchant_city", "payment_day")


class CityDailyVolume(StreamJob):
    """Maintains payment count, total value and exact distinct client count per city and payment day.

    Late-arriving payments count toward their event date. Distinct counts are not additive across batches,
    so each client's first occurrence per city and day is emitted as a separate row, and those rows are counted.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        aggregations = dict.fromkeys(
            ("txn_count", "total_value", "unique_clients"), F.sum
        )
        self._table = AggregateTable(
            spark, join_path(output_dir, "city_daily_volume"), _GROUP_KEYS, aggregations
        )

    def batch_rows(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = stream_df.withColumn(
            "payment_day", F.col("date").cast("date")
        ).dropna(subset=_GROUP_KEYS)
        payments_df = keyed_df.select(
            *_GROUP_KEYS, FEED_SEQ, "transaction_id", "amount"
        )
        return deduplicate_stream(
            union_by_name([payments_df, keyed_df.select(*_GROUP_KEYS, "client_id")])
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delta_df = batch_df.groupBy(*_GROUP_KEYS).agg(
            F.count("transaction_id").alias("txn_count"),
            total("amount").alias("total_value"),
            F.count("client_id").alias("unique_clients"),
        )
        self._table.upsert(batch_id, delta_df)

    def read(self) -> DataFrame:
        return self._table.read()
