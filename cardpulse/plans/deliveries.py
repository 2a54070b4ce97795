"""Delivery job: incrementally merges each day's payments into the stored tables instead of rebuilding them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.incremental.ledger import IndexedLedger
from cardpulse.incremental.views import LedgerView
from cardpulse.operators.cleaning import EXTRACT, FEED, MERGED_ORDER, with_origin
from cardpulse.operators.mornings import morning_figures
from cardpulse.session import run_concurrently
from cardpulse.sources.filesystem import join_path
from cardpulse.sources.tables import write_table


class PaymentStore:
    """File-based store of cleaned payments and their incrementally maintained views.

    Applying rows is idempotent, and a view left stale by an interrupted run catches up
    on the next run. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, views: Sequence[LedgerView] = ()
    ) -> None:
        self._spark = spark
        self._ledger = IndexedLedger(
            spark,
            join_path(folder, "payments"),
            join_path(folder, "payment_ids"),
            MERGED_ORDER,
        )
        self._views = views

    def apply_extract(self, extract_df: DataFrame) -> None:
        """Merge the full extract. Its rows are ordered before all feed rows."""
        self._apply(with_origin(extract_df, EXTRACT))

    def apply_delivery(self, delivery_df: DataFrame) -> None:
        """Merge a batch of feed rows. Deliveries may overlap or arrive out of order."""
        self._apply(with_origin(delivery_df, FEED))

    def payments(self) -> DataFrame:
        """Return the cleaned payments with ``origin``, ``seq`` and the payment columns."""
        return self._ledger.cleaned()

    def compact(self) -> None:
        """Compact all existing delivery folders into one, so that later runs list and open fewer files."""
        self._update_views()
        self._ledger.compact()

    def _apply(self, batch_df: DataFrame) -> None:
        self._ledger.merge(self._ledger.next_batch(), batch_df)
        self._update_views()

    def _update_views(self) -> None:
        run_concurrently(
            self._spark, *(partial(self._catch_up, view) for view in self._views)
        )

    def _catch_up(self, view: LedgerView) -> None:
        for batch_id in range(view.next_batch(), self._ledger.next_batch()):
            view.update(self._ledger, batch_id)


def run_backfill(
    extract_df: DataFrame,
    feed_df: DataFrame,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill ``run_history`` as if the daily job had run on each delivery day, and return the stored table."""
    with morning_figures(extract_df, feed_df, policy) as metrics_df:
        return write_table(metrics_df, folder, "run_history")
