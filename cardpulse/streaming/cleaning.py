"""Streaming feed cleaning and data quality counts.

``dropDuplicates`` keeps the first row to arrive for each ID, but the row to keep is the one with the lowest
``feed_seq``, which may arrive in a later batch. The stream therefore tracks the minimum ``feed_seq``
per ID in state, and a ledger records when a late-arriving row replaces a stored one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions.aggregates import total
from cardpulse.functions.dates import delivery_time
from cardpulse.functions.numeric import null_to_false
from cardpulse.incremental.batches import AggregateTable
from cardpulse.incremental.ledger import PaymentLedger
from cardpulse.operators.cleaning import PAYMENT_KEY, deduplicate
from cardpulse.operators.quality import build_quality_flags
from cardpulse.operators.reshape import union_by_name
from cardpulse.schema import FEED_SEQ
from cardpulse.session import cached
from cardpulse.sources.filesystem import join_path
from cardpulse.streaming.jobs import StreamJob
from cardpulse.streaming.replays import deduplicate_stream

# A micro-batch contains several kinds of rows. Ties on feed_seq are broken in this order.
_KIND_COLUMN = "_kind"
_PAYMENT, _LOWEST_SEQ, _FIRST_COPY = range(3)


def _with_kind(df: DataFrame, kind: int) -> DataFrame:
    return df.withColumn(_KIND_COLUMN, F.lit(kind))


class CleanFeed(StreamJob):
    """Maintains the cleaned feed: one row per ID, with the lowest ``feed_seq``, if its amount is positive."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.ledger = PaymentLedger(
            spark, join_path(output_dir, "payments"), [FEED_SEQ]
        )

    def payments(self, feed_df: DataFrame) -> DataFrame:
        """Select the columns to store. Subclasses override this to keep only the columns they need."""
        return feed_df

    def batch_rows(self, stream_df: DataFrame) -> DataFrame:
        """Union the incoming payments with the running minimum ``feed_seq`` for each of their IDs."""
        min_seq_df = stream_df.groupBy(*PAYMENT_KEY).agg(
            F.min(FEED_SEQ).alias(FEED_SEQ)
        )
        return union_by_name(
            [
                _with_kind(self.payments(stream_df), _PAYMENT),
                _with_kind(min_seq_df, _LOWEST_SEQ),
            ]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the payments with the lowest ``feed_seq`` for their ID. Idempotent on batch retries."""
        deduped_df = deduplicate(batch_df, PAYMENT_KEY, [FEED_SEQ, _KIND_COLUMN])
        self.ledger.merge_leaders(
            batch_id,
            deduped_df.filter(F.col(_KIND_COLUMN) == _PAYMENT).drop(_KIND_COLUMN),
        )

    def read(self) -> DataFrame:
        return self.ledger.cleaned()


class QualityCounts(CleanFeed):
    """Maintains counts of received, replayed, duplicate, invalid, kept and flagged rows per delivery date.

    Every row is initially counted as ``replayed``. The first occurrence of a ``feed_seq`` is reclassified as
    ``duplicate_ids``, and the first row of an ID is further reclassified as ``bad_amounts`` or ``kept``. That last
    step is reversed if the row is later replaced, so the four categories always sum to ``received``.
    """

    _FLAGS = {
        "invalid_credit_scores": "invalid_credit_score",
        "future_dates": "future_date",
        "null_cells": "null_cells",
    }
    _COUNTS = ("received", "replayed", "duplicate_ids", "bad_amounts", "kept", *_FLAGS)

    def __init__(
        self, spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        super().__init__(spark, output_dir)
        self._policy = policy
        aggregations = dict.fromkeys(self._COUNTS, total)
        self._table = AggregateTable(
            spark,
            join_path(output_dir, "quality_counts"),
            ["delivery_date"],
            aggregations,
        )

    def payments(self, feed_df: DataFrame) -> DataFrame:
        flags = build_quality_flags(
            feed_df, delivery_time(F.col("delivery_date")), self._policy
        )
        return feed_df.withColumns(flags).select(
            FEED_SEQ, "delivery_date", *PAYMENT_KEY, "amount", *flags
        )

    def batch_rows(self, stream_df: DataFrame) -> DataFrame:
        first_seen_df = deduplicate_stream(stream_df.select(FEED_SEQ, "delivery_date"))
        return union_by_name(
            [super().batch_rows(stream_df), _with_kind(first_seen_df, _FIRST_COPY)]
        )

    def _moved_to_their_class(self, deduped_df: DataFrame, sign: int) -> DataFrame:
        is_valid = null_to_false(F.col("amount") > 0)
        flag_deltas = (
            F.when(is_valid, F.col(flag).cast("int") * sign).alias(name)
            for name, flag in self._FLAGS.items()
        )
        return deduped_df.select(
            "delivery_date",
            F.lit(-sign).alias("duplicate_ids"),
            F.when(~is_valid, sign).alias("bad_amounts"),
            F.when(is_valid, sign).alias("kept"),
            *flag_deltas,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def is_kind(kind: int) -> Column:
            return (F.col(_KIND_COLUMN) == kind).cast("int")

        with cached(batch_df):
            super().write_batch(
                batch_df.filter(F.col(_KIND_COLUMN) != _FIRST_COPY), batch_id
            )
            changes = self.ledger.changes(batch_id)
            received_df = batch_df.filter(F.col(_KIND_COLUMN) != _LOWEST_SEQ).select(
                "delivery_date",
                is_kind(_PAYMENT).alias("received"),
                (is_kind(_PAYMENT) - is_kind(_FIRST_COPY)).alias("replayed"),
                is_kind(_FIRST_COPY).alias("duplicate_ids"),
            )
            delta_dfs = [self._moved_to_their_class(changes.added, 1), received_df]
            if changes.displaced is not None:
                delta_dfs.append(self._moved_to_their_class(changes.displaced, -1))
            self._table.upsert(batch_id, self._table.combined(union_by_name(delta_dfs)))

    def read(self) -> DataFrame:
        return self._table.read()
