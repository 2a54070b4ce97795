"""Outlier detection: payments above the portfolio-wide or per-client upper fence (Q3 + 1.5 * IQR)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, LARGE_PAYMENT, NORMAL_PAYMENT, Policy
from cardpulse.functions.numeric import double_lit
from cardpulse.operators.features import highest_income, with_features
from cardpulse.operators.quantiles import (
    OUTER_QUARTILES,
    collect_quantiles,
    compute_exact_quantiles,
    compute_quantiles_of_smallest,
    rank_values,
    with_small_group_quantiles,
)
from cardpulse.operators.reshape import create_literal_df
from cardpulse.operators.skew import find_hot_keys, split_by_keys
from cardpulse.schema import ROW_SEQ, quoted
from cardpulse.sources.workspace import staged

# In small samples an amount often equals its fence exactly. This tolerance prevents floating-point
# error in the fence from flagging it as an outlier.
FENCE_MARGIN = 0.000_001

_PASSES_SCHEMA = "round_no int, rows_in bigint, q1 double, q3 double, upper_fence double, rows_removed bigint"


def upper_fence(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the upper IQR fence as an expression over the ``q1`` and ``q3`` columns."""
    return F.col("q3") + (F.col("q3") - F.col("q1")) * policy.fence_multiplier


def compute_iqr_fence(cleaned: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row with the count, exact quartiles, IQR and upper fence of ``amount``."""
    return compute_exact_quantiles(cleaned, "amount", OUTER_QUARTILES).select(
        F.col("n").alias("row_count"),
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        upper_fence(policy).alias("upper_fence"),
    )


def collect_fence(cleaned: DataFrame, policy: Policy = DEFAULT_POLICY) -> float | None:
    """Collect the upper fence of a cached or materialised DataFrame to the driver; ``None`` if it is empty."""
    quartiles = collect_quantiles(cleaned, "amount", OUTER_QUARTILES)
    return (
        quartiles["q3"] + (quartiles["q3"] - quartiles["q1"]) * policy.fence_multiplier
        if quartiles
        else None
    )


def collect_reference_stats(
    cleaned: DataFrame, policy: Policy = DEFAULT_POLICY
) -> tuple[Column, Column]:
    """Return the maximum income and upper fence of a cached or materialised DataFrame as literals for ``enrich``."""
    return double_lit(highest_income(cleaned).first()[0]), double_lit(
        collect_fence(cleaned, policy)
    )


def with_anomaly_label(
    df: DataFrame, policy: Policy = DEFAULT_POLICY, fence: Column | None = None
) -> DataFrame:
    """Add ``txn_anomaly`` by comparing each amount with ``fence``, which defaults to the upper fence of ``df``."""
    if fence is None:
        fence = compute_iqr_fence(df, policy).select("upper_fence").scalar()
    return df.withColumn(
        "txn_anomaly",
        F.when(F.col("amount") > fence, LARGE_PAYMENT).otherwise(NORMAL_PAYMENT),
    )


def enrich(
    cleaned: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    max_income: Column | None = None,
    fence: Column | None = None,
) -> DataFrame:
    """Build the detail table: the input columns, the seventeen features, the anomaly label and the stress flag."""
    flag_cols = ("txn_anomaly", "financial_stress_flag")
    enriched_df = with_features(
        with_anomaly_label(cleaned, policy, fence), policy, max_income
    )
    return enriched_df.select(
        *(quoted(name) for name in enriched_df.columns if name not in flag_cols),
        *flag_cols,
    )


def client_amount_outliers(
    cleaned: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the payments above their client's upper fence, along with that fence and the client's row count.

    Most clients' quartiles come from a window function. Hot keys, which have too many rows for one
    task, use the distributed quantile search and a broadcast join, so their rows are not shuffled.
    """
    client_key = ["client_id"]
    payments_df = cleaned.filter(F.col("client_id").isNotNull()).select(
        ROW_SEQ, "client_id", "amount"
    )
    hot_df, non_hot_df = split_by_keys(
        payments_df, find_hot_keys(payments_df, client_key)
    )
    hot_quartiles_df = compute_exact_quantiles(
        hot_df, "amount", OUTER_QUARTILES, client_key, few_groups=True
    )
    with_quartiles_df = hot_df.join(
        F.broadcast(hot_quartiles_df), client_key
    ).unionByName(
        with_small_group_quantiles(non_hot_df, "amount", OUTER_QUARTILES, client_key)
    )
    return with_quartiles_df.select(
        *payments_df.columns,
        upper_fence(policy).alias("client_fence"),
        F.col("n").alias("client_rows"),
    ).filter(F.col("amount") > F.col("client_fence") + FENCE_MARGIN)


def compute_iterative_iqr_fence(
    cleaned: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Remove outliers and recompute the upper fence until no outliers remain. Return one row per iteration.

    The remaining amounts are always the smallest, so they are ranked and staged in sorted order once.
    Each iteration then reads only the row groups that contain its quartiles and its fence.
    """
    iterations = []
    with staged(
        rank_values(cleaned, "amount").orderBy("value"), "amount-ranks"
    ) as ranks_df:
        remaining_count = removed_count = ranks_df.agg(F.max("up_to")).first()[0]
        while removed_count:
            quartiles_df = compute_quantiles_of_smallest(
                ranks_df, remaining_count, OUTER_QUARTILES
            )
            stats = quartiles_df.withColumn("upper_fence", upper_fence(policy)).first()
            smallest_outlier = (
                ranks_df.filter(F.col("value") > stats.upper_fence + FENCE_MARGIN)
                .orderBy("value")
                .first()
            )
            removed_count = (
                max(remaining_count - smallest_outlier.below, 0)
                if smallest_outlier
                else 0
            )
            iterations.append(
                dict(
                    stats.asDict(),
                    round_no=len(iterations) + 1,
                    rows_in=remaining_count,
                    rows_removed=removed_count,
                )
            )
            remaining_count -= removed_count
    return create_literal_df(cleaned.sparkSession, iterations, _PASSES_SCHEMA)
