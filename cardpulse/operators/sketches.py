"""Approximate aggregates using fixed-size sketches, for tables where exact computation is too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions.aggregates import row_count
from cardpulse.functions.dates import month_index, month_label
from cardpulse.operators.anomalies import upper_fence
from cardpulse.operators.dashboard import ALL
from cardpulse.operators.quantiles import OUTER_QUARTILES, QUARTILES
from cardpulse.operators.reshape import (
    explode_records,
    create_literal_df,
    unpivot_non_null,
)
from cardpulse.operators.skew import limit_fan_in
from cardpulse.schema import alias_columns
from cardpulse.session import cached

ID_COLUMNS = ("client_id", "transaction_id", "merchant_id")
PROFILED_COLUMNS = ("amount", "yearly_income", "total_debt", "credit_score")

_FENCE_SCHEMA = (
    "row_count bigint, q1 double, q3 double, upper_fence double, large_rows bigint"
)


def _approx_quantile_aggs(
    col_name: str, probabilities: Mapping[str, float], rank_error: float
) -> dict[str, Column]:
    """Build quantile aggregates that share one sketch. It targets half of ``rank_error`` because merging adds error."""
    sketch = F.percentile_approx(
        F.col(col_name).cast("double"),
        list(probabilities.values()),
        math.ceil(2 / rank_error),
    )
    return {label: sketch[index] for index, label in enumerate(probabilities)}


def approx_iqr_fence(
    cleaned: DataFrame, rank_error: float = 0.001, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with approximate amount quartiles, the upper IQR fence and the exact count of payments above it.

    Sketch results depend on merge order, so the fence is collected first and the payments are then
    counted against that same value.
    """
    quartiles = _approx_quantile_aggs("amount", OUTER_QUARTILES, rank_error)
    with cached(cleaned.select("amount")) as amounts:
        stats = (
            limit_fan_in(amounts)
            .agg(row_count().alias("row_count"), *alias_columns(quartiles))
            .withColumn("upper_fence", upper_fence(policy))
            .first()
        )
        outlier_count = amounts.filter(F.col("amount") > stats.upper_fence).count()
    return create_literal_df(
        cleaned.sparkSession,
        [{**stats.asDict(), "large_rows": outlier_count}],
        _FENCE_SCHEMA,
    )


def approx_city_quartiles(
    df: DataFrame,
    col_names: Sequence[str] = PROFILED_COLUMNS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact non-null count and approximate quartiles for each city and column."""

    def profile_column(col_name: str) -> Column:
        quartiles = alias_columns(
            _approx_quantile_aggs(col_name, QUARTILES, rank_error)
        )
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count(col_name).alias("n"),
            *quartiles,
        )

    grouped = limit_fan_in(df.dropna(subset="merchant_city")).groupBy("merchant_city")
    profiles = grouped.agg(F.array(*map(profile_column, col_names)).alias("profiles"))
    return profiles.select("merchant_city", F.inline("profiles")).filter(F.col("n") > 0)


def approx_unique_clients(cleaned: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct clients per city and month, per city, per month and overall.

    Payments are scanned once to build a HyperLogLog sketch per city and month, and the rollup levels are
    unions of those sketches. The default 2 ** 14 registers give a standard error of 0.8%.
    """
    city_month_sketches = (
        cleaned.dropna(subset=["merchant_city", "date"])
        .groupBy("merchant_city", month_index(F.col("date")).alias("month_index"))
        .agg(
            row_count().alias("row_count"),
            F.hll_sketch_agg("client_id", precision).alias("sketch"),
        )
    )
    estimates = city_month_sketches.cube("merchant_city", "month_index").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_clients"),
    )
    has_city = F.col("merchant_city").isNotNull()
    has_month = F.col("month_index").isNotNull()
    level = (
        F.when(has_city & has_month, "city_month")
        .when(has_city, "city")
        .when(has_month, "month")
        .otherwise("total")
    )
    return estimates.select(
        level.alias("level"),
        F.coalesce("merchant_city", F.lit(ALL)).alias("merchant_city"),
        F.coalesce(month_label(F.col("month_index")), F.lit(ALL)).alias("month_label"),
        "row_count",
        "unique_clients",
    )


def find_frequent_values(
    df: DataFrame, col_names: Sequence[str] = ID_COLUMNS, min_support: float = 0.002
) -> DataFrame:
    """Find the values in each column with a relative frequency of at least ``min_support``, such as pooled accounts.

    A Misra-Gries sketch yields at most ``2 / min_support`` candidates per column, with no false negatives.
    A second pass counts only those candidates, so the billions of rare IDs are never shuffled.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in col_names))
    sketches = limit_fan_in(string_df).freqItems(list(col_names), min_support / 2)
    candidates = explode_records(
        sketches,
        (
            {"column_name": name, "values": F.col(sketch)}
            for name, sketch in zip(col_names, sketches.columns)
        ),
    ).select("column_name", F.explode("values").alias("value"))
    return (
        unpivot_non_null(string_df, {name: F.col(name) for name in col_names})
        .join(F.broadcast(candidates), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .agg(row_count().alias("estimated_rows"))
        .filter(
            F.col("estimated_rows") / df.select(row_count()).scalar() >= min_support
        )
    )
