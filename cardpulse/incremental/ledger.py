"""Incrementally maintained cleaned payments, with the same result as a full recompute."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.dates import month_index
from cardpulse.incremental.batches import BatchTable
from cardpulse.incremental.id_index import ID_KEY, IdIndex, with_id_key
from cardpulse.operators.cleaning import PAYMENT_KEY, deduplicate, filter_positive
from cardpulse.operators.skew import broadcast_if_small, join_null_safe, bloom_semi_join
from cardpulse.session import cached

_DISPLACES_COL = "_displaces"

# Partition columns within a batch.
_IS_DISPLACING_COL = "is_displacing"
_MONTH_COL = "payment_month"


@dataclass(frozen=True)
class BatchChanges:
    """The rows a batch added as the earliest for their id, and the stored rows they displaced, if any."""

    added: DataFrame
    displaced: DataFrame | None


class PaymentLedger:
    """An append-only table of the earliest row seen for each transaction id.

    A row with an invalid amount is stored too, because later rows with its id are still duplicates.
    Merges never rewrite existing files: a late-arriving row that sorts earlier is appended with the
    sort key of the row it displaces, and the displaced row is filtered out on read.
    """

    _FOLDERS = (_IS_DISPLACING_COL,)

    def __init__(self, spark: SparkSession, path: str, order_by: Sequence[str]) -> None:
        self._rows = BatchTable(spark, path, self._FOLDERS)
        self._order = list(order_by)

    def next_batch(self) -> int:
        """Return the id of the next batch to merge."""
        return self._rows.next_batch()

    def merge_leaders(self, batch_id: int, earliest_df: DataFrame) -> None:
        """Merge rows already known to be the earliest for their id so far. This is idempotent.

        They can only duplicate or displace stored rows that sort at or after them, so older files are skipped.
        """
        if batch_id == 0:
            self._append(batch_id, earliest_df, None)
            return
        with cached(earliest_df):
            sort_col = F.col(self._order[0])
            recent_df = self._rows.read(batch_id - 1).filter(
                sort_col >= earliest_df.agg(F.min(sort_col)).first()[0]
            )
            self._append(
                batch_id,
                earliest_df,
                with_id_key(bloom_semi_join(recent_df, earliest_df, PAYMENT_KEY)),
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add the metadata and partition columns needed for writing."""
        if _DISPLACES_COL not in df.columns:
            df = df.withColumn(
                _DISPLACES_COL, F.when(F.lit(False), F.struct(*self._order))
            )
        return df.withColumn(_IS_DISPLACING_COL, F.col(_DISPLACES_COL).isNotNull())

    def _append(
        self, batch_id: int, new_df: DataFrame, existing_df: DataFrame | None
    ) -> None:
        """Append the rows of ``new_df`` that sort before every row of ``existing_df`` with the same id."""
        if existing_df is not None:
            sort_key = F.struct(*self._order)
            min_keys_df = existing_df.groupBy(ID_KEY).agg(
                F.min(sort_key).alias(_DISPLACES_COL)
            )
            is_earliest = F.col(_DISPLACES_COL).isNull() | (
                sort_key < F.col(_DISPLACES_COL)
            )
            new_df = (
                with_id_key(new_df)
                .join(min_keys_df, ID_KEY, "left")
                .filter(is_earliest)
                .drop(ID_KEY)
            )
        self._rows.write(batch_id, self._arranged(new_df))

    @staticmethod
    def _displaced_positions(df: DataFrame) -> DataFrame | None:
        sort_keys_df = df.filter(_IS_DISPLACING_COL).select(f"{_DISPLACES_COL}.*")
        return None if sort_keys_df.isEmpty() else broadcast_if_small(sort_keys_df)

    def _payments(self, df: DataFrame) -> DataFrame:
        return df.drop(_DISPLACES_COL, *self._FOLDERS)

    def _firsts(self, max_batch_id: int | None = None) -> DataFrame:
        """Return the stored rows that no later batch has displaced."""
        df = self._rows.read(max_batch_id)
        sort_keys_df = self._displaced_positions(df)
        return (
            df
            if sort_keys_df is None
            else join_null_safe(df, sort_keys_df, self._order, "left_anti")
        )

    def changes(self, batch_id: int) -> BatchChanges:
        """Return the rows a batch added and displaced, including those with invalid amounts."""
        added_df = self._rows.batch(batch_id)
        sort_keys_df = self._displaced_positions(added_df) if batch_id else None
        displaced_df = None
        if sort_keys_df is not None:
            displaced_df = self._payments(
                self._rows.read(batch_id - 1).join(
                    sort_keys_df, self._order, "left_semi"
                )
            )
        return BatchChanges(self._payments(added_df), displaced_df)

    def cleaned(self, max_batch_id: int | None = None) -> DataFrame:
        """Return the cleaned payments as of ``max_batch_id``, which defaults to the latest batch."""
        return filter_positive(self._payments(self._firsts(max_batch_id)))

    def compact(self) -> None:
        """Compact all batches into one, dropping displaced rows. Query results are unchanged."""
        self._rows.compact(self._arranged(self._payments(self._firsts())))


class IndexedLedger(PaymentLedger):
    """A ledger that makes no assumptions about the order or uniqueness of incoming rows.

    Payments are partitioned by month, and their ids are kept in a bucketed index. A merge scans that narrow index
    in place and shuffles only the incoming batch.
    """

    _FOLDERS = (_IS_DISPLACING_COL, _MONTH_COL)

    def __init__(
        self, spark: SparkSession, path: str, index_path: str, order_by: Sequence[str]
    ) -> None:
        super().__init__(spark, path, order_by)
        self._index = IdIndex(spark, index_path)

    def _entries(self, df: DataFrame) -> DataFrame:
        return with_id_key(df).select(ID_KEY, *self._order)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._arranged(df)
            .withColumn(_MONTH_COL, month_index(F.col("date")))
            .hint("rebalance", _MONTH_COL)
        )

    def merge(self, batch_id: int, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows that sort before all stored rows with their id. This is idempotent."""
        if batch_id and not self._index.next_batch():
            self._index.rebuild(
                batch_id - 1, self._entries(self._rows.read(batch_id - 1))
            )
        for unindexed_batch_id in range(self._index.next_batch(), batch_id):
            self._index.add(
                unindexed_batch_id, self._entries(self._rows.batch(unindexed_batch_id))
            )
        existing_df = self._index.matching(df, batch_id - 1) if batch_id else None
        self._append(batch_id, deduplicate(df, PAYMENT_KEY, self._order), existing_df)

    def cleaned_in(
        self, month_filter: Callable[[Column], Column], max_batch_id: int
    ) -> DataFrame:
        """Return the cleaned payments whose ``month_index`` satisfies ``month_filter``, pruning other partitions."""
        return filter_positive(
            self._payments(
                self._firsts(max_batch_id).filter(month_filter(F.col(_MONTH_COL)))
            )
        )

    def compact(self) -> None:
        """Compact the ledger and rebuild the index with a bucket count suited to its current size."""
        super().compact()
        self._index.rebuild(self.next_batch() - 1, self._entries(self._rows.read()))
