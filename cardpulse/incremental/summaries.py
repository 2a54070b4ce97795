"""Per-client aggregates, maintained incrementally by merging each ledger batch into the stored values."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.incremental.batches import AggregateTable
from cardpulse.incremental.ledger import PaymentLedger
from cardpulse.operators.cleaning import filter_positive
from cardpulse.operators.skew import broadcast_if_small


class Measure(NamedTuple):
    """A per-payment expression and the function that aggregates it.

    For the earliest or latest value, take the ``min`` or ``max`` of a struct that starts with the sort key.
    """

    combine: Callable[[str], Column]
    value: Column


class ClientSummary:
    """A table with one row of measures per client, aggregated over the cleaned payments that match ``condition``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measures: Mapping[str, Measure],
        condition: Column | None = None,
    ) -> None:
        agg_funcs = {name: measure.combine for name, measure in measures.items()}
        self._table = AggregateTable(spark, path, ["client_id"], agg_funcs)
        self._measures = measures
        self._counted = F.lit(True) if condition is None else condition

    def _measured(self, df: DataFrame) -> DataFrame:
        payments_df = filter_positive(df).filter(
            F.col("client_id").isNotNull() & self._counted
        )
        return payments_df.select(
            "client_id",
            *(measure.value.alias(name) for name, measure in self._measures.items()),
        )

    def next_batch(self) -> int:
        """Return the id of the next ledger batch to apply."""
        return self._table.next_batch()

    def update(self, ledger: PaymentLedger, batch_id: int) -> None:
        """Upsert the aggregates of the clients in one ledger batch.

        Aggregates such as ``min`` aren't invertible, so the few clients with a displaced row are fully recomputed.
        """
        changes = ledger.changes(batch_id)
        updates_df = self._table.combined(self._measured(changes.added))
        stale_keys_df = None
        if changes.displaced is not None:
            stale_keys_df = (
                self._measured(changes.displaced).select("client_id").distinct()
            )
            lookup_df = broadcast_if_small(stale_keys_df)
            all_clients_df = self._table.combined(
                self._measured(ledger.cleaned(batch_id))
            )
            recomputed_df = all_clients_df.join(lookup_df, "client_id", "left_semi")
            updates_df = updates_df.join(
                lookup_df, "client_id", "left_anti"
            ).unionByName(recomputed_df)
        self._table.upsert(batch_id, updates_df, cleared=stale_keys_df)

    def entries(self) -> DataFrame:
        """Return ``client_id`` and the aggregated measures."""
        return self._table.read()
