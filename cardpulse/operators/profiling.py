"""Data profiling for a raw extract: size, data types, summary statistics, distributions and most frequent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from cardpulse.config import DIGITAL_METHOD
from cardpulse.functions.aggregates import percent_of_rows, row_count, total
from cardpulse.functions.dates import epoch_seconds, month_index, month_label
from cardpulse.functions.display import format_decimal
from cardpulse.functions.finance import payment_method
from cardpulse.functions.numeric import is_finite, percent
from cardpulse.operators.cleaning import PAYMENT_KEY
from cardpulse.operators.quality import count_duplicates, null_cells
from cardpulse.operators.quantiles import QUARTILES, compute_exact_quantiles
from cardpulse.operators.rankings import get_top_k_per_group
from cardpulse.operators.reshape import (
    unpivot_to_numbered_rows,
    explode_records,
    unpivot_non_null,
    combine_aggregates,
)
from cardpulse.schema import ROW_SEQ, column, get_payment_columns

CATEGORY_COLUMNS = ("gender", "use_chip")
LOCATION_COLUMNS = ("merchant_city", "merchant_state")

# Number of histogram bins for each charted column.
HISTOGRAM_BINS = {
    "yearly_income": 30,
    "credit_score": 30,
    "amount": 30,
    "current_age": 20,
    "total_debt": 30,
}


def _count_and_date_range_aggs() -> list[Column]:
    return [
        row_count().alias("row_count"),
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
    ]


def build_overview(raw_df: DataFrame) -> DataFrame:
    """Return one row with the date range and counts of rows, columns, clients, duplicate ids and duplicate rows."""
    stats_df = raw_df.agg(
        *_count_and_date_range_aggs(),
        F.count_distinct("client_id").alias("unique_clients"),
    )
    column_count = F.lit(len(get_payment_columns(raw_df))).alias("column_count")
    return combine_aggregates(
        stats_df.select(
            "row_count", column_count, "first_date", "last_date", "unique_clients"
        ),
        count_duplicates(raw_df, PAYMENT_KEY).toDF("duplicate_ids"),
        count_duplicates(raw_df).toDF("duplicate_rows"),
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return the name, position, data type and null count of every payment column."""
    col_names = get_payment_columns(raw_df)
    dtypes = dict(raw_df.dtypes)
    null_counts_df = raw_df.agg(
        *((row_count() - F.count(column(name))).alias(name) for name in col_names)
    )
    return explode_records(
        null_counts_df,
        (
            {
                "column_name": name,
                "position": position,
                "data_type": dtypes[name],
                "null_count": column(name),
            }
            for position, name in enumerate(col_names, start=1)
        ),
    )


def preview(raw_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in source order.

    The cutoff is computed from ``row_seq`` alone, so other columns are read only from the matching row groups.
    """
    max_row_seq = (
        raw_df.select(ROW_SEQ).orderBy(ROW_SEQ).limit(n).agg(F.max(ROW_SEQ)).scalar()
    )
    return raw_df.filter(F.col(ROW_SEQ) <= max_row_seq).orderBy(ROW_SEQ).limit(n)


def _numeric_column_exprs(raw_df: DataFrame, with_ids: bool) -> dict[str, Column]:
    """Map each numeric or timestamp column name to an expression that converts it to double."""
    numeric_exprs = {}
    for name in get_payment_columns(raw_df):
        data_type = raw_df.schema[name].dataType
        if isinstance(data_type, TimestampNTZType):
            numeric_exprs[name] = epoch_seconds(column(name))
        elif isinstance(data_type, NumericType) and (
            with_ids or not name.endswith("_id")
        ):
            numeric_exprs[name] = column(name).cast("double")
    return numeric_exprs


def describe(raw_df: DataFrame, with_ids: bool = False) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Timestamps use epoch seconds and have a null standard deviation. Id columns are excluded unless ``with_ids`` is set.
    """
    numeric_exprs = _numeric_column_exprs(raw_df, with_ids)
    dtypes = dict(raw_df.dtypes)

    def build_stats_struct(name: str, value: Column) -> Column:
        stddev = (
            F.lit(None) if dtypes[name] == "timestamp_ntz" else F.stddev_samp(value)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            stddev.cast("double").alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summary_df = raw_df.agg(
        F.array(*(build_stats_struct(*item) for item in numeric_exprs.items())).alias(
            "all"
        )
    ).select(F.inline("all"))
    quartiles_df = compute_exact_quantiles(
        unpivot_non_null(raw_df, numeric_exprs),
        "value",
        QUARTILES,
        ["column_name"],
        few_groups=True,
    )
    return summary_df.join(
        F.broadcast(quartiles_df.drop("n")), "column_name", "left"
    ).select("column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value")


def build_full_profile(raw_df: DataFrame) -> DataFrame:
    """Return each payment column's type, non-null and null counts, and any ``describe`` statistics, including for ids."""
    non_null_count = (raw_df.agg(row_count()).scalar() - F.col("null_count")).alias("n")
    profile_df = profile_columns(raw_df).select(
        "column_name", "data_type", non_null_count, "null_count"
    )
    return profile_df.join(
        F.broadcast(describe(raw_df, with_ids=True).drop("n")), "column_name", "left"
    )


def compute_value_range(df: DataFrame, col_name: str) -> DataFrame:
    """Return one row with a column's min, max and mean, with the mean rounded to one decimal place."""
    return df.agg(
        F.min(col_name).alias("min_value"),
        F.max(col_name).alias("max_value"),
        F.bround(F.avg(col_name), 1).alias("mean"),
    )


def compute_distribution(df: DataFrame, col_name: str) -> DataFrame:
    """Return the row count ``n`` for each non-null value of a column, in ascending order of value."""
    return (
        df.dropna(subset=col_name)
        .groupBy(col_name)
        .agg(row_count().alias("n"))
        .orderBy(col_name)
    )


def compute_frequencies(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, n)`` for each non-null value of each column, most frequent first."""
    return _sort_by_frequency(_count_values(df, col_names))


def _count_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    values_df = unpivot_non_null(
        df, {name: column(name).cast("string") for name in col_names}
    )
    return values_df.groupBy("column_name", "value").agg(row_count().alias("n"))


def _sort_by_frequency(counts_df: DataFrame) -> DataFrame:
    return counts_df.orderBy("column_name", F.desc("n"), "value")


def compute_category_shares(
    df: DataFrame, col_names: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each value's row count and percentage of the column's non-null rows, most frequent first."""
    counts_df = _count_values(df, col_names)
    totals_df = counts_df.groupBy("column_name").agg(F.sum("n").alias("known"))
    share = F.bround(percent(F.col("n"), F.col("known")), 1).alias("share_pct")
    return _sort_by_frequency(
        counts_df.join(F.broadcast(totals_df), "column_name").select(
            *counts_df.columns, share
        )
    )


def get_top_values(
    df: DataFrame, col_names: Sequence[str] = LOCATION_COLUMNS, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values of each column, breaking ties by lowest value."""
    top_k_df = get_top_k_per_group(
        _count_values(df, col_names), "column_name", [F.desc("n"), "value"], k
    )
    return top_k_df.select("column_name", "position", "value", "n")


def compute_modes(
    df: DataFrame, col_names: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Return one row with each column's mode (``top_<name>``) and distinct count (``distinct_<name>``)."""
    aggs = []
    for name in col_names:
        matches_column = F.col("column_name") == name
        aggs.append(
            F.min_by(
                "value", F.when(matches_column, F.struct(-F.col("n"), "value"))
            ).alias(f"top_{name}")
        )
        aggs.append(F.count_if(matches_column).alias(f"distinct_{name}"))
    return _count_values(df, col_names).agg(*aggs)


def compute_histograms(
    df: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, and the mean of each column's finite values.

    Bins include their lower edge, and the last also includes its upper edge. A constant column gets a range of width 1.
    """
    values_df = unpivot_non_null(
        df, {name: column(name).cast("double") for name in bins}
    ).filter(is_finite(F.col("value")))
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    bin_count = F.col("bins")
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bins_by_name = F.create_map(
        *(F.lit(item) for pair in bins.items() for item in pair)
    )
    column_stats_df = values_df.groupBy("column_name").agg(
        (F.min(value) - padding).alias("start"),
        (F.max(value) + padding).alias("end"),
        F.avg(value).alias("mean"),
        F.element_at(bins_by_name, F.col("column_name")).alias("bins"),
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bin_count, end).otherwise(
            start + index * ((end - start) / bin_count)
        )

    # Floating-point division can put a boundary value in an adjacent bin, so correct the index against the bin edges.
    estimated_bin = F.col("guess")
    corrected_bin = (
        F.when(value < get_bin_edge(estimated_bin), estimated_bin - 1)
        .when(
            (estimated_bin < bin_count - 1)
            & (value >= get_bin_edge(estimated_bin + 1)),
            estimated_bin + 1,
        )
        .otherwise(estimated_bin)
    )
    all_bins_df = (
        values_df.join(F.broadcast(column_stats_df), "column_name")
        .withColumn(
            "guess",
            F.least(
                F.floor(F.try_divide(value - start, end - start) * bin_count),
                bin_count - 1,
            ),
        )
        .groupBy(*column_stats_df.columns, corrected_bin.cast("int").alias("bin"))
        .agg(row_count().alias("n"))
        .groupBy(*column_stats_df.columns)
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), bin_count - 1)))
    )
    return all_bins_df.select(
        "column_name",
        "bin",
        get_bin_edge(F.col("bin")).alias("lo"),
        get_bin_edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("n"),
        "mean",
    )


def compute_monthly_volume(raw_df: DataFrame) -> DataFrame:
    """Return the payment count and unrounded total and mean amount per calendar month, in chronological order."""
    return (
        raw_df.dropna(subset="date")
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            month_label(month_index(F.min("date"))).alias("month_label"),
            F.count("transaction_id").alias("txn_count"),
            total("amount").alias("total_value"),
            F.avg("amount").alias("avg_value"),
        )
        .orderBy("year", "month")
    )


def compute_avg_amount_by_method(raw_df: DataFrame) -> DataFrame:
    """Return the payment count and mean amount per payment method (chip or swipe)."""
    return (
        raw_df.withColumn("payment_method", payment_method(F.col("use_chip")))
        .dropna(subset="payment_method")
        .groupBy("payment_method")
        .agg(row_count().alias("n"), F.avg("amount").alias("avg_amount"))
    )


def summarize_extract(raw_df: DataFrame) -> DataFrame:
    """Summarize an extract as eighteen formatted ``(position, metric, value)`` rows."""
    averages = {
        "Avg Yearly Income": F.avg("yearly_income"),
        "Avg Credit Score": F.avg("credit_score"),
        "Avg Transaction Amount": F.avg("amount"),
        "Avg Total Debt": F.avg("total_debt"),
        "Avg Num Credit Cards": F.avg("num_credit_cards"),
        "Digital Payment %": percent_of_rows(
            payment_method(F.col("use_chip")) == DIGITAL_METHOD
        ),
        "Male %": percent_of_rows(F.col("gender") == "Male"),
        "Female %": percent_of_rows(F.col("gender") == "Female"),
    }
    totals_df = raw_df.agg(
        *_count_and_date_range_aggs(),
        total(null_cells(get_payment_columns(raw_df))).alias("null_cells"),
        *(average.alias(metric) for metric, average in averages.items()),
    )
    return unpivot_to_numbered_rows(
        combine_aggregates(
            totals_df,
            compute_modes(raw_df, ("client_id", *LOCATION_COLUMNS)),
            count_duplicates(raw_df),
        ),
        "metric",
        {
            "Total Transactions": F.col("row_count"),
            "Unique Clients": F.col("distinct_client_id"),
            "Unique Cities": F.col("distinct_merchant_city"),
            "Unique States": F.col("distinct_merchant_state"),
            "Date Range Start": F.col("first_date"),
            "Date Range End": F.col("last_date"),
            **{metric: format_decimal(column(metric), 2) for metric in averages},
            "Null Values": F.col("null_cells"),
            "Duplicate Rows": F.col("duplicates"),
            "Top City": F.col("top_merchant_city"),
            "Top State": F.col("top_merchant_state"),
        },
    )


def find_spelling_variants(
    df: DataFrame, col_names: Sequence[str] = (*LOCATION_COLUMNS, *CATEGORY_COLUMNS)
) -> DataFrame:
    """Find values that differ from a more frequent value only in case, leading or trailing spaces, or Unicode form.

    Reports compare strings exactly, so a variant splits a city into separate groups or leaves a payment method unmatched.
    """
    variant_window = Window.partitionBy(
        "column_name", F.collate(F.trim("value"), "UNICODE_CI")
    ).orderBy(F.desc("n"), "value")
    canonical_cols = {
        "usual_value": F.first("value").over(variant_window),
        "usual_n": F.first("n").over(variant_window),
    }
    return (
        _count_values(df, col_names)
        .withColumns(canonical_cols)
        .filter(F.col("value") != F.col("usual_value"))
    )
