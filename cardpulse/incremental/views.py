"""Materialized views maintained by the delivery job: client profiles, profile history, monthly trend and health scores.

Each is derived from a ledger whose rows are ordered by ``origin`` and ``seq``.
"""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions.dates import month_index, timestamp_ntz_lit
from cardpulse.functions.numeric import double_lit
from cardpulse.incremental.batches import BatchTable, KeyedTable
from cardpulse.incremental.ledger import BatchChanges, IndexedLedger
from cardpulse.incremental.summaries import ClientSummary, Measure
from cardpulse.operators.cleaning import (
    FEED,
    MERGED_ORDER,
    filter_as_of,
    filter_positive,
)
from cardpulse.operators.features import highest_income, with_health_score
from cardpulse.operators.profile_history import PROFILE_COLUMNS, build_profile_versions
from cardpulse.operators.reshape import union_by_name
from cardpulse.operators.segments import compute_monthly_totals
from cardpulse.operators.skew import join_lookup
from cardpulse.sources.filesystem import join_path
from cardpulse.sources.workspace import checkpointed


class LedgerView(Protocol):
    """A materialized view of a ledger, updated one batch at a time."""

    def next_batch(self) -> int:
        """Return the id of the next ledger batch to apply."""

    def update(self, ledger: IndexedLedger, batch_id: int) -> None:
        """Apply one ledger batch to the view."""

    def read(self) -> DataFrame:
        """Return the stored contents of the view."""


def _get_changed_payments(changes: BatchChanges) -> DataFrame:
    return filter_positive(
        union_by_name(df for df in (changes.added, changes.displaced) if df is not None)
    )


class LatestProfiles(ClientSummary):
    """Each client's latest non-null income, debt, credit score and cards, with activity metrics.

    Every value is stored with its date, so neither a late-arriving row nor a null overwrites the latest value.
    Rows dated after ``as_of`` are treated as misdated and excluded.
    """

    def __init__(self, spark: SparkSession, base_path: str, as_of: datetime) -> None:
        latest_values = {
            name: Measure(
                F.max,
                F.when(F.col(name).isNotNull(), F.struct("date", *MERGED_ORDER, name)),
            )
            for name in PROFILE_COLUMNS
        }
        activity = {
            "last_date": Measure(F.max, F.col("date")),
            "row_count": Measure(F.sum, F.lit(1).cast("bigint")),
            "total_value": Measure(F.sum, F.col("amount")),
        }
        super().__init__(
            spark,
            join_path(base_path, "client_profiles"),
            latest_values | activity,
            F.col("date") <= timestamp_ntz_lit(as_of),
        )

    def read(self) -> DataFrame:
        """Return one profile per client."""
        return self.entries().withColumns(
            {name: F.col(name)[name] for name in PROFILE_COLUMNS}
        )


class ProfileHistory:
    """SCD Type 2 history of each client's income, debt, credit score and cards, with a validity period per version.

    Rows dated after ``as_of`` are treated as misdated and excluded.
    """

    def __init__(self, spark: SparkSession, base_path: str, as_of: datetime) -> None:
        self._table = KeyedTable(
            spark, join_path(base_path, "profile_history"), ["client_id", "valid_from"]
        )
        self._as_of = as_of

    def _counted(self, payments_df: DataFrame) -> DataFrame:
        valid_df = filter_as_of(payments_df.dropna(subset="client_id"), self._as_of)
        return valid_df.select("client_id", "date", *MERGED_ORDER, *PROFILE_COLUMNS)

    def next_batch(self) -> int:
        """Return the id of the next ledger batch to apply."""
        return self._table.next_batch()

    def update(self, ledger: IndexedLedger, batch_id: int) -> None:
        """Rebuild each affected client's history from their earliest changed date onward.

        The version in effect just before that date seeds the rebuild, so earlier payments aren't read again.
        """
        changed_df = self._counted(_get_changed_payments(ledger.changes(batch_id)))
        if not batch_id:
            self._table.upsert(
                batch_id, build_profile_versions(changed_df, MERGED_ORDER)
            )
            return
        affected_df = checkpointed(
            changed_df.groupBy("client_id").agg(F.min("date").alias("since"))
        )
        since = F.col("since")
        first_month = affected_df.agg(F.min(month_index(since))).first()[0]
        recent_df = self._counted(
            ledger.cleaned_in(lambda month: month >= F.lit(first_month), batch_id)
        )
        payments_df = join_lookup(recent_df, affected_df, ["client_id"]).filter(
            F.col("date") >= since
        )

        existing_df = join_lookup(
            self._table.read(near=affected_df.select("client_id")),
            affected_df,
            ["client_id"],
        )
        stale_df = checkpointed(
            existing_df.filter(F.coalesce("valid_to", since) >= since)
        )
        seed_df = stale_df.filter(F.col("valid_from") < since).withColumnRenamed(
            "valid_from", "date"
        )
        rebuilt_df = build_profile_versions(
            union_by_name([payments_df, seed_df]), MERGED_ORDER
        )
        self._table.upsert(
            batch_id, rebuilt_df, cleared=stale_df.select(*self._table.keys)
        )

    def read(self) -> DataFrame:
        """Return one row per client and version. The current version has a null ``valid_to``."""
        return self._table.read()


class MonthlyTrend:
    """The monthly trend. Each batch recomputes the months it affects, since distinct client counts aren't additive."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._table = KeyedTable(
            spark, join_path(base_path, "monthly_trend"), ["year", "month"]
        )

    def next_batch(self) -> int:
        """Return the id of the next ledger batch to apply."""
        return self._table.next_batch()

    def update(self, ledger: IndexedLedger, batch_id: int) -> None:
        """Upsert the months affected by a batch. Other months are neither read nor written."""
        stale_months_df = None
        if batch_id:
            changes = ledger.changes(batch_id)
            months_df = (
                _get_changed_payments(changes)
                .select(month_index(F.col("date")))
                .dropna()
                .distinct()
            )
            # Safe to collect: there is at most one row per calendar month.
            affected_months = [index for (index,) in months_df.collect()]
            payments_df = ledger.cleaned_in(
                lambda month: month.isin(affected_months), batch_id
            )
            if changes.displaced is not None:
                displaced_df = filter_positive(changes.displaced).dropna(subset="date")
                stale_months_df = displaced_df.select(
                    F.year("date").alias("year"), F.month("date").alias("month")
                ).distinct()
        else:
            payments_df = ledger.cleaned(batch_id)
        is_feed = F.col("origin") == FEED
        status = (
            F.when(F.bool_and(is_feed), "new")
            .when(F.bool_or(is_feed), "restated")
            .otherwise("unchanged")
        )
        self._table.upsert(
            batch_id,
            compute_monthly_totals(payments_df, status=status),
            cleared=stale_months_df,
        )

    def read(self) -> DataFrame:
        """Return one row per month; ``status`` gives the effect of deliveries: new, restated or unchanged."""
        return self._table.read()


class HealthScores:
    """The health score of every cleaned payment, with the maximum income used to normalize it.

    While that maximum is unchanged, a batch only appends its own rows. When it changes, every score is
    recomputed, and ``first_score`` and ``first_tier`` retain the values from when the row was first written.
    """

    _INPUTS = (
        *MERGED_ORDER,
        "client_id",
        "credit_score",
        "yearly_income",
        "total_debt",
    )

    def __init__(
        self, spark: SparkSession, base_path: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self._table = BatchTable(spark, join_path(base_path, "health_scores"))
        self._policy = policy

    def _scored(self, df: DataFrame, max_income: float | None) -> DataFrame:
        input_df = df.withColumn("highest_income", double_lit(max_income))
        scored_df = with_health_score(input_df, self._policy, F.col("highest_income"))
        return scored_df.select(
            *dict.fromkeys((*input_df.columns, "financial_health_score", "health_tier"))
        )

    def next_batch(self) -> int:
        """Return the id of the next ledger batch to apply."""
        return self._table.next_batch()

    def update(self, ledger: IndexedLedger, batch_id: int) -> None:
        """Score the rows of one batch, and rescore the existing rows if they are affected."""
        changes = ledger.changes(batch_id)
        new_df = filter_positive(changes.added).select(*self._INPUTS)
        existing_df = self._table.read(batch_id - 1) if batch_id else None
        previous = existing_df.select("highest_income").first() if batch_id else None
        if previous is not None and changes.displaced is None:
            max_income = new_df.agg(
                F.greatest(F.max("yearly_income"), double_lit(previous.highest_income))
            ).first()[0]
        else:
            max_income = highest_income(ledger.cleaned(batch_id)).first()[0]
        new_scores_df = self._scored(new_df, max_income).withColumns(
            {
                "first_score": F.col("financial_health_score"),
                "first_tier": F.col("health_tier"),
            }
        )
        if previous is None or (
            previous.highest_income == max_income and changes.displaced is None
        ):
            self._table.write(batch_id, new_scores_df)
            return
        if changes.displaced is not None:
            existing_df = existing_df.join(
                changes.displaced, list(MERGED_ORDER), "left_anti"
            )
        self._table.write(
            batch_id,
            self._scored(existing_df, max_income).unionByName(new_scores_df),
            snapshot=True,
        )

    def read(self) -> DataFrame:
        """Return one row per cleaned payment."""
        return self._table.read()
