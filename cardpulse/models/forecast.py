"""Forecast next-month financial stress with a random forest trained on earlier months and tested on later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import ModelSettings
from cardpulse.functions.aggregates import latest_value, percent_of_rows, row_count
from cardpulse.functions.dates import month_index, month_label, timestamp_ntz_lit
from cardpulse.models.forest import accuracy_metrics, fit_and_score
from cardpulse.operators.cleaning import filter_as_of
from cardpulse.operators.clients import group_by_client_month
from cardpulse.operators.reshape import combine_aggregates

# Probabilities are binned to bound the number of points on the ROC curve. Values in the same bin count as ties.
_ROC_STEPS = 100_000


def build_client_month_outcomes(
    scored: DataFrame, as_of: datetime, settings: ModelSettings
) -> DataFrame:
    """Return the latest features and the current and next-month stress flags per client and month, up to ``as_of``.

    ``stressed_next`` is null if the client made no payment in the following month.
    """
    months = group_by_client_month(filter_as_of(scored, as_of)).agg(
        F.bool_or("financial_stress_flag").alias("stressed_now"),
        latest_value(F.struct(*settings.features)).alias("latest"),
    )
    client_window = Window.partitionBy("client_id").orderBy("month_index")
    has_next_month = (
        F.lead("month_index").over(client_window) == F.col("month_index") + 1
    )
    stressed_next = F.when(has_next_month, F.lead("stressed_now").over(client_window))
    return months.select(
        "client_id",
        "month_index",
        "latest.*",
        "stressed_now",
        stressed_next.alias("stressed_next"),
    )


def forecast_stress(
    months: DataFrame, test_start: datetime, settings: ModelSettings
) -> DataFrame:
    """Forecast ``stressed_next`` from the month of ``test_start`` onwards, training only on earlier months."""
    is_train = F.col("month_index") < month_index(timestamp_ntz_lit(test_start))
    examples = (
        months.filter(is_train)
        .withColumn("label", F.col("stressed_next").cast("int"))
        .dropna(subset="label")
    )
    return fit_and_score(examples, months.filter(~is_train), settings).select(
        "client_id",
        month_label(F.col("month_index")).alias("month_label"),
        "stressed_now",
        "stressed_next",
        "probability",
    )


def roc_area(scored: DataFrame) -> DataFrame:
    """Return the area under the ROC curve (AUC) as a single row; null unless both classes are present."""
    bins = scored.groupBy(F.rint(F.col("probability") * _ROC_STEPS).alias("step")).agg(
        F.count_if(F.col("label") == 1).cast("double").alias("positives"),
        F.count_if(F.col("label") == 0).cast("double").alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    return bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
            "roc_area"
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row of metrics for forecasts with known outcomes, including the accuracy of a no-change baseline."""
    labelled_df = forecasts.dropna(subset=["stressed_next", "probability"])
    labelled_df = labelled_df.withColumn("label", F.col("stressed_next").cast("int"))
    baseline_accuracy = percent_of_rows(F.col("stressed_now") == F.col("stressed_next"))
    metrics = labelled_df.agg(
        row_count().alias("client_months"),
        *accuracy_metrics(),
        F.bround(baseline_accuracy, 1).alias("no_change_pct"),
    )
    return combine_aggregates(metrics, roc_area(labelled_df))
