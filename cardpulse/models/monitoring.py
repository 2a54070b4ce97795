"""Model monitoring: feature drift detection and backtesting of client risk labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, INDICATORS, Policy
from cardpulse.functions.aggregates import percent_of_rows, row_count
from cardpulse.functions.dates import month_index, month_label, timestamp_ntz_lit
from cardpulse.functions.numeric import band_index, is_finite, percent, round_half_even
from cardpulse.operators.cleaning import PAYMENT_KEY, filter_as_of
from cardpulse.operators.quantiles import compute_exact_quantiles
from cardpulse.operators.reshape import unpivot_non_null, union_by_name
from cardpulse.operators.skew import join_null_safe

# Conventional thresholds for the population stability index (PSI).
DRIFT_WARNING_THRESHOLD = 0.1
DRIFT_RETRAIN_THRESHOLD = 0.25

_DECILES = {f"decile_{decile}": decile / 10 for decile in range(1, 10)}
# Additive smoothing keeps the PSI finite when a bin is empty.
_PSEUDOCOUNT = 0.5


def _stability_index(expected: Column, actual: Column) -> Column:
    """Compute the population stability index from two arrays of bin proportions."""
    terms = F.zip_with(expected, actual, lambda e, a: (a - e) * F.log(a / e))
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def compute_feature_drift(
    train_df: DataFrame, feed_df: DataFrame, features: Sequence[str] = INDICATORS
) -> DataFrame:
    """Measure drift from the training data per feature and delivery month, using finite values only.

    Values are binned by the exact deciles of the training data, and ``psi`` compares the bin proportions.
    """
    feature_exprs = {name: F.col(name).cast("double") for name in features}
    feed_with_month_df = feed_df.withColumn(
        "month_index", month_index(F.col("delivery_date"))
    )
    baseline_df = unpivot_non_null(train_df, feature_exprs).filter(
        is_finite(F.col("value"))
    )
    current_df = unpivot_non_null(
        feed_with_month_df, feature_exprs, keep=["month_index"]
    ).filter(is_finite(F.col("value")))
    # Round the bin edges so floating-point error from interpolation cannot shift a frequent value to another bin.
    bin_edges_df = compute_exact_quantiles(
        baseline_df, "value", _DECILES, ["column_name"], few_groups=True
    ).select(
        "column_name",
        *(round_half_even(F.col(name), 6).alias(name) for name in _DECILES),
    )
    bin_index = sum((F.col("value") > F.col(name)).cast("int") for name in _DECILES)
    bins = range(len(_DECILES) + 1)

    def compute_bin_proportion(index: int) -> Column:
        rows_in_bin = F.sum(F.when(F.col("bin") == index, F.col("rows")).otherwise(0))
        return (rows_in_bin + _PSEUDOCOUNT) / (F.sum("rows") + _PSEUDOCOUNT * len(bins))

    histograms_df = (
        union_by_name([baseline_df, current_df])
        .join(F.broadcast(bin_edges_df), "column_name")
        .groupBy("column_name", "month_index", bin_index.alias("bin"))
        .agg(row_count().alias("rows"))
        .groupBy("column_name", "month_index")
        .agg(
            F.sum("rows").alias("n"),
            F.array(*map(compute_bin_proportion, bins)).alias("shares"),
        )
    )
    baseline_first_window = Window.partitionBy("column_name").orderBy(
        F.asc_nulls_first("month_index")
    )
    psi = F.col("psi")
    drift_status = (
        F.when(psi < DRIFT_WARNING_THRESHOLD, "stable")
        .when(psi < DRIFT_RETRAIN_THRESHOLD, "watch")
        .otherwise("retrain")
    )
    return (
        histograms_df.withColumn(
            "expected", F.first("shares").over(baseline_first_window)
        )
        .dropna(subset="month_index")
        .select(
            F.col("column_name").alias("feature"),
            month_label(F.col("month_index")).alias("month_label"),
            "n",
            _stability_index(F.col("expected"), F.col("shares")).alias("psi"),
        )
        .withColumn("verdict", drift_status)
    )


def get_payments_since(
    feed_df: DataFrame, existing_df: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the cleaned feed payments dated in ``(since, until]`` whose ids are not in ``existing_df``.

    Resent, misdated and late-arriving pre-report payments are excluded: they do not indicate activity after the report.
    """
    in_period_df = filter_as_of(feed_df, until).filter(
        F.col("date") > timestamp_ntz_lit(since)
    )
    return join_null_safe(
        in_period_df,
        existing_df.select(*PAYMENT_KEY).distinct(),
        PAYMENT_KEY,
        "left_anti",
    )


def backtest_risk_labels(
    clients_df: DataFrame, new_payments_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """For each risk label, count the clients with no later payment and the active clients with a stressed payment.

    ``clients_df`` comes from ``client_risk``; ``new_payments_df`` from ``get_payments_since``, with the stress flag.
    """
    activity_df = new_payments_df.groupBy("client_id").agg(
        F.bool_or("financial_stress_flag").alias("stressed")
    )
    is_inactive = F.col("stressed").isNull()
    return (
        clients_df.join(activity_df, "client_id", "left")
        .groupBy("churn_risk_label")
        .agg(
            row_count().alias("clients"),
            F.count_if(is_inactive).alias("silent_clients"),
            percent_of_rows(is_inactive).alias("silent_pct"),
            F.count_if("stressed").alias("stressed_clients"),
            percent(F.count_if("stressed"), F.count("stressed")).alias("stressed_pct"),
        )
        .orderBy(band_index(F.col("churn_risk_label"), policy.risk_labels))
    )
