"""Client profiles as a slowly changing dimension (SCD Type 2): one row per version, with its validity period.

Pooled accounts can cause heavy skew, so no window spans all of a client's payments. One window covers the timestamps
within a client's day, and another covers the client's daily aggregates to carry state across day boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.sources.workspace import checkpointed

PROFILE_COLUMNS = ("yearly_income", "total_debt", "credit_score", "num_credit_cards")

_CLIENT_DAY_KEYS = ["client_id", "day"]


def _latest_non_null_aggs(sort_key: Column) -> list[Column]:
    return [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in PROFILE_COLUMNS
    ]


def _detect_profile_changes(observations_df: DataFrame) -> DataFrame:
    """Return each client's first observation and every later profile change, with the forward-filled ``profile``."""
    prior_days_window = (
        Window.partitionBy("client_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_profile = F.struct(
        *(
            F.last(name, ignorenulls=True).over(prior_days_window).alias(name)
            for name in PROFILE_COLUMNS
        )
    )
    daily_df = observations_df.groupBy(_CLIENT_DAY_KEYS).agg(
        *_latest_non_null_aggs(F.col("date"))
    )
    day_start_df = daily_df.select(
        *_CLIENT_DAY_KEYS,
        F.when(F.count("day").over(prior_days_window) > 0, prior_profile).alias(
            "morning"
        ),
    )

    intraday_window = Window.partitionBy(_CLIENT_DAY_KEYS).orderBy("date")
    day_start_profile = F.col("morning")
    filled_cols = (
        F.coalesce(
            F.last(name, ignorenulls=True).over(intraday_window),
            day_start_profile[name],
        ).alias(name)
        for name in PROFILE_COLUMNS
    )
    return (
        observations_df.join(day_start_df, _CLIENT_DAY_KEYS)
        .withColumn("profile", F.struct(*filled_cols))
        .withColumn(
            "before",
            F.coalesce(F.lag("profile").over(intraday_window), day_start_profile),
        )
        .filter(~F.col("profile").eqNullSafe(F.col("before")))
        .select(*_CLIENT_DAY_KEYS, "date", "profile")
    )


def build_profile_versions(payments: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Build ``(client_id, valid_from, valid_to, *PROFILE_COLUMNS)`` from payments with a non-null client and date.

    Each attribute takes its latest non-null value, with ties going to the last row by ``order_cols``. A version
    starts at a client's first payment and at every change, and ``valid_to`` is the start of the next version.
    """
    observations_df = payments.groupBy("client_id", "date").agg(
        *_latest_non_null_aggs(F.struct(*order_cols))
    )
    changes_df = checkpointed(
        _detect_profile_changes(
            observations_df.withColumn("day", F.col("date").cast("date"))
        )
    )

    next_change = F.lead("first").over(Window.partitionBy("client_id").orderBy("day"))
    daily_df = (
        changes_df.groupBy(_CLIENT_DAY_KEYS)
        .agg(F.min("date").alias("first"))
        .select(*_CLIENT_DAY_KEYS, next_change.alias("next_change"))
    )
    valid_to = F.coalesce(
        F.lead("date").over(Window.partitionBy(_CLIENT_DAY_KEYS).orderBy("date")),
        "next_change",
    )
    validity_cols = (F.col("date").alias("valid_from"), valid_to.alias("valid_to"))
    return changes_df.join(daily_df, _CLIENT_DAY_KEYS).select(
        "client_id", *validity_cols, "profile.*"
    )
