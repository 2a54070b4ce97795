"""Pre-aggregated dashboard tables, needed because distinct counts are not additive across filters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import row_count
from cardpulse.functions.numeric import percent
from cardpulse.schema import alias_columns
from cardpulse.session import get_target_parallelism
from cardpulse.sources.workspace import checkpointed

ALL = "ALL"
CUBE_DIMENSIONS = ("year", "merchant_city", "income_segment", "health_tier")

# Target rows aggregated per task after the explode, at about 200 bytes per group.
_FANNED_ROWS_PER_TASK = 500_000


def build_dashboard_cube(
    features_df: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate dashboard metrics for every combination of dimensions, with exact distinct client counts.

    ``cube`` with distinct counts would shuffle each row once per grouping set and distinct count. Instead, rows
    are pre-aggregated by client and dimensions, then repartitioned by client, so exploding them into grouping
    sets and counting distinct clients needs no further large shuffle.

    Spark would size that stage by shuffle bytes, ignoring the explode that follows. The pre-aggregated rows are
    therefore checkpointed and counted eagerly, and the partition count scales with their number.
    """
    partial_aggs = {
        "row_count": row_count(),
        "total_value": F.sum("amount"),
        "stressed_rows": F.count_if("financial_stress_flag"),
        "score_sum": F.sum("financial_health_score"),
        "score_rows": F.count("financial_health_score"),
        "capacity_sum": F.sum("savings_capacity"),
        "capacity_rows": F.count("savings_capacity"),
    }
    grouping_sets = [
        keys
        for size in range(len(dimensions) + 1)
        for keys in combinations(dimensions, size)
    ]
    grouping_flags = {
        name: F.col("subset").isin(
            [index for index, keys in enumerate(grouping_sets) if name in keys]
        )
        for name in dimensions
    }
    totals_df = checkpointed(
        features_df.groupBy("client_id", *dimensions).agg(*alias_columns(partial_aggs))
    )
    num_partitions = max(
        get_target_parallelism(features_df.sparkSession),
        math.ceil(totals_df.count() * len(grouping_sets) / _FANNED_ROWS_PER_TASK),
    )
    exploded_df = totals_df.repartition(num_partitions, "client_id").withColumn(
        "subset", F.explode(F.lit(list(range(len(grouping_sets)))))
    )
    for name, is_grouped in grouping_flags.items():
        exploded_df = exploded_df.filter(~is_grouped | F.col(name).isNotNull())
    per_client_df = (
        exploded_df.withColumns(
            {
                name: F.when(is_grouped, F.col(name))
                for name, is_grouped in grouping_flags.items()
            }
        )
        .groupBy("client_id", "subset", *dimensions)
        .agg(*(F.sum(name).alias(name) for name in partial_aggs))
    )
    final_aggs = {
        "row_count": F.sum("row_count"),
        "total_value": F.sum("total_value"),
        "unique_clients": F.count("client_id"),
        "stressed_clients": F.count_if(
            F.col("client_id").isNotNull() & (F.col("stressed_rows") > 0)
        ),
        "avg_health_score": F.try_divide(F.sum("score_sum"), F.sum("score_rows")),
        "avg_savings_capacity": F.try_divide(
            F.sum("capacity_sum"), F.sum("capacity_rows")
        ),
    }
    return (
        per_client_df.groupBy("subset", *dimensions)
        .agg(*alias_columns(final_aggs))
        .select(
            F.get(
                F.lit([",".join(keys) or "none" for keys in grouping_sets]), "subset"
            ).alias("grouped_by"),
            *(
                F.coalesce(F.col(name).cast("string"), F.lit(ALL)).alias(name)
                for name in dimensions
            ),
            *final_aggs,
        )
    )


def compute_city_monthly_trend(cleaned_df: DataFrame) -> DataFrame:
    """Compute monthly totals per city, with share of the month, previous month's value and year-to-date value."""
    monthly_df = (
        cleaned_df.dropna(subset=["merchant_city", "date"])
        .groupBy(
            "merchant_city",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
        )
        .agg(
            F.count("transaction_id").alias("transactions"),
            F.count_distinct("client_id").alias("unique_clients"),
            F.sum("amount").alias("total_value"),
        )
    )
    value_sum = F.sum("total_value")
    prev_month_window = (
        Window.partitionBy("merchant_city")
        .orderBy(F.col("year") * 12 + F.col("month"))
        .rangeBetween(-1, -1)
    )
    return monthly_df.withColumns(
        {
            "share_pct": percent(
                F.col("total_value"),
                value_sum.over(Window.partitionBy("year", "month")),
            ),
            "previous_value": value_sum.over(prev_month_window),
            "year_to_date_value": value_sum.over(
                Window.partitionBy("merchant_city", "year").orderBy("month")
            ),
        }
    )
