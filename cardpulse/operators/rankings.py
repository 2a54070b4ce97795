"""City and client rankings. Ties are broken by ascending key, and only aggregates are sorted, never payment rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import exact_mean, first_non_null, row_count
from cardpulse.operators.alerts import stressed_rows
from cardpulse.schema import alias_columns


def get_top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``. Each task emits at most ``k`` rows per group."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def rank_groups(df: DataFrame, key: str, measures: Mapping[str, Column]) -> DataFrame:
    """Rank groups by each measure in descending order, returning ``(measure, key, value, baseline, position)``.

    The baseline is the unweighted mean of the group values, not a mean over the input rows.
    """
    groups = df.dropna(subset=key).groupBy(key).agg(*alias_columns(measures))
    ordered_window = Window.partitionBy("measure").orderBy(
        F.desc_nulls_last("value"), key
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.unpivot(key, list(measures), "measure", "value").select(
        "measure",
        key,
        "value",
        F.avg("value").over(full_window).alias("baseline"),
        F.row_number().over(ordered_window).alias("position"),
    )


def rank_cities_by_mean(
    df: DataFrame, col_names: Sequence[str] = ("credit_score", "yearly_income")
) -> DataFrame:
    """Rank cities by the mean of each column, with the average across cities as the baseline."""
    ranked = rank_groups(df, "merchant_city", {name: F.avg(name) for name in col_names})
    return ranked.withColumnRenamed("value", "city_mean")


def rank_cities_by_savings(featured: DataFrame) -> DataFrame:
    """Rank cities by mean savings capacity over their payments, with the average across cities as the baseline."""
    ranked = rank_groups(
        featured, "merchant_city", {"capacity": exact_mean("savings_capacity")}
    )
    return ranked.select(
        "merchant_city",
        F.col("value").alias("avg_savings_capacity"),
        "baseline",
        "position",
    )


def rank_cities_by_stress(flagged: DataFrame) -> DataFrame:
    """Rank cities by stressed client count. As in the alerts, each client is assigned to their first non-null city."""
    client_cities = (
        stressed_rows(flagged)
        .groupBy("client_id")
        .agg(first_non_null("merchant_city").alias("city"))
    )
    ranked = rank_groups(client_cities, "city", {"clients": row_count()})
    return ranked.select("city", F.col("value").alias("stressed_clients"), "position")


def get_top_savers_per_city(featured: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` clients per city by mean savings capacity, as prospects for savings products."""
    client_savings = (
        featured.dropna(subset=["merchant_city", "client_id", "savings_capacity"])
        .groupBy("merchant_city", "client_id")
        .agg(
            exact_mean("savings_capacity").alias("avg_savings_capacity"),
            row_count().alias("row_count"),
        )
    )
    top_savers = get_top_k_per_group(
        client_savings,
        "merchant_city",
        [F.desc("avg_savings_capacity"), "client_id"],
        k,
    )
    return top_savers.select(
        "merchant_city", "position", "client_id", "avg_savings_capacity", "row_count"
    )
