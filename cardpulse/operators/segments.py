"""Report tables aggregated by city, by month and by each band type.

Rows with a null grouping key are excluded. Means are computed over rows and rounded to 2 decimal places. Distinct
client counts are exact; Spark partitions them by (key, client), so a dominant city or band doesn't cause skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Bands, Policy
from cardpulse.functions.numeric import band_index, round_half_even
from cardpulse.schema import alias_columns

# Distinct client counts keyed by (band column, band label).
BandClientCounts = Mapping[tuple[str, str], int]

_BITS_PER_WORD = 63


def _clients() -> Column:
    return F.count_distinct("client_id")


def count_clients_per_band(
    featured: DataFrame, policy: Policy = DEFAULT_POLICY
) -> BandClientCounts:
    """Count distinct clients for all bands in a single shuffle, using a per-client bitmask with one bit per band.

    Pass the result as ``client_counts`` to band reports on the same data so they don't each shuffle by client.
    """
    bands_by_column = {
        "income_segment": policy.income_segments,
        "credit_category": policy.credit_categories,
        "age_group": policy.age_groups,
        "health_tier": policy.health_tiers,
        "savings_segment": policy.savings_segments,
    }
    band_keys = dict.fromkeys(
        (key, label) for key, bands in bands_by_column.items() for label in bands.labels
    )
    bits_by_word, count_aggs = defaultdict(list), []
    for index, (key, label) in enumerate(band_keys):
        word_col, bit_index = f"_word_{index // _BITS_PER_WORD}", index % _BITS_PER_WORD
        bits_by_word[word_col].append(
            F.shiftleft(F.col(key).eqNullSafe(label).cast("bigint"), bit_index)
        )
        count_aggs.append(F.count_if(F.bit_get(word_col, F.lit(bit_index)) == 1))
    bitmask_aggs = {
        word_col: F.bit_or(sum(bits)) for word_col, bits in bits_by_word.items()
    }
    client_bitmasks = (
        featured.dropna(subset="client_id")
        .groupBy("client_id")
        .agg(*alias_columns(bitmask_aggs))
    )
    return dict(zip(band_keys, client_bitmasks.agg(*count_aggs).first()))


def _band_client_count(key: str, client_counts: BandClientCounts | None) -> Column:
    if client_counts is None:
        return _clients()
    count_exprs = (
        F.when(F.col(key) == label, count)
        for (name, label), count in client_counts.items()
        if name == key
    )
    return F.coalesce(*count_exprs, F.lit(0)).cast("bigint")


def _rounded_mean(col_name: str) -> Column:
    return round_half_even(F.avg(col_name), 2)


def _volume_aggs() -> dict[str, Column]:
    return {
        "transactions": F.count("transaction_id"),
        "total_value": round_half_even(F.sum("amount"), 2),
    }


def _build_grouped_report(
    rows: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    # Drop the null group after aggregating. Filtering first would make Spark inline the band's source expression
    # once per band boundary, and the generated code would be too large for the JIT compiler.
    groups = rows.groupBy(*keys).agg(
        F.count(keys[0]).alias("_keyed_rows"), *alias_columns(measures)
    )
    return groups.filter(F.col("_keyed_rows") > 0).drop("_keyed_rows")


def _build_band_report(
    featured: DataFrame, key: str, bands: Bands, **measures: Column
) -> DataFrame:
    return _build_grouped_report(featured, [key], **measures).orderBy(
        band_index(F.col(key), bands)
    )


def city_performance(featured: DataFrame) -> DataFrame:
    """Aggregate volume, value and client health per merchant city, sorted by descending total value."""
    return _build_grouped_report(
        featured,
        ["merchant_city"],
        **_volume_aggs(),
        avg_txn_value=_rounded_mean("amount"),
        avg_health_score=_rounded_mean("financial_health_score"),
        avg_income=_rounded_mean("yearly_income"),
        avg_credit_score=_rounded_mean("credit_score"),
        unique_clients=_clients(),
    ).orderBy(F.desc("total_value"), "merchant_city")


def compute_monthly_totals(cleaned: DataFrame, **extra_measures: Column) -> DataFrame:
    """Aggregate volume, value, active clients and any extra measures per calendar month. The result is unsorted."""
    return _build_grouped_report(
        cleaned.withColumns({"year": F.year("date"), "month": F.month("date")}),
        ["year", "month"],
        **_volume_aggs(),
        avg_value=_rounded_mean("amount"),
        unique_clients=_clients(),
        **extra_measures,
    )


def monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Return monthly volume, value and active clients in chronological order. Months without payments are omitted."""
    return compute_monthly_totals(cleaned).orderBy("year", "month")


def income_segments(
    featured: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    client_counts: BandClientCounts | None = None,
) -> DataFrame:
    """Report the client count and mean health score, savings capacity, spending and credit score per income band."""
    return _build_band_report(
        featured,
        "income_segment",
        policy.income_segments,
        clients=_band_client_count("income_segment", client_counts),
        avg_health_score=_rounded_mean("financial_health_score"),
        avg_savings_cap=_rounded_mean("savings_capacity"),
        avg_txn_value=_rounded_mean("amount"),
        avg_credit_score=_rounded_mean("credit_score"),
    )


def credit_analysis(
    featured: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    client_counts: BandClientCounts | None = None,
) -> DataFrame:
    """Report the client count and mean income, debt, savings capacity and spending per credit band."""
    return _build_band_report(
        featured,
        "credit_category",
        policy.credit_categories,
        count=_band_client_count("credit_category", client_counts),
        avg_income=_rounded_mean("yearly_income"),
        avg_debt=_rounded_mean("total_debt"),
        avg_savings_cap=_rounded_mean("savings_capacity"),
        avg_txn_value=_rounded_mean("amount"),
    )


def age_group_analysis(
    featured: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    client_counts: BandClientCounts | None = None,
) -> DataFrame:
    """Report the client count and mean spending, income, health score and savings capacity per age band."""
    return _build_band_report(
        featured,
        "age_group",
        policy.age_groups,
        clients=_band_client_count("age_group", client_counts),
        avg_txn_value=_rounded_mean("amount"),
        avg_income=_rounded_mean("yearly_income"),
        avg_health_score=_rounded_mean("financial_health_score"),
        avg_savings_cap=_rounded_mean("savings_capacity"),
    )


def health_distribution(
    featured: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    client_counts: BandClientCounts | None = None,
) -> DataFrame:
    """Report the client count and mean income, credit score, debt and savings capacity per health tier."""
    return _build_band_report(
        featured,
        "health_tier",
        policy.health_tiers,
        count=_band_client_count("health_tier", client_counts),
        avg_income=_rounded_mean("yearly_income"),
        avg_credit=_rounded_mean("credit_score"),
        avg_debt=_rounded_mean("total_debt"),
        avg_savings_cap=_rounded_mean("savings_capacity"),
    )


def savings_segments(
    featured: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    client_counts: BandClientCounts | None = None,
) -> DataFrame:
    """Report the client count and mean income, health score and spending per savings band. Clients can span bands."""
    return _build_band_report(
        featured,
        "savings_segment",
        policy.savings_segments,
        count=_band_client_count("savings_segment", client_counts),
        avg_income=_rounded_mean("yearly_income"),
        avg_health=_rounded_mean("financial_health_score"),
        avg_txn=_rounded_mean("amount"),
    )
