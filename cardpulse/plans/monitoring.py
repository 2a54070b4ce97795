"""Monitoring job: evaluates a completed report's risk model against subsequent deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cardpulse.models.monitoring import (
    compute_feature_drift,
    get_payments_since,
    backtest_risk_labels,
)
from cardpulse.models.risk import RiskModel
from cardpulse.operators.cleaning import clean
from cardpulse.plans.daily_report import (
    CLIENT_RISK_TABLE,
    DETAIL_TABLE,
    MODEL_FOLDER,
    read_report,
    read_report_time,
)
from cardpulse.schema import FEED_SEQ
from cardpulse.sources.filesystem import join_path
from cardpulse.sources.tables import write_tables


def run_monitoring(
    report_folder: str, feed_df: DataFrame, output_folder: str, as_of: datetime
) -> dict[str, DataFrame]:
    """Write the model's ``calibration``, the ``feature_drift`` of the feed and the ``backtest`` of the risk labels.

    The backtest uses payments that are not in the report and are dated between its run time and ``as_of``.
    """
    spark = feed_df.sparkSession
    report = read_report(spark, report_folder)
    model = RiskModel.load(spark, join_path(report_folder, MODEL_FOLDER))
    scored_feed_df = model.with_indicators(clean(feed_df, [FEED_SEQ]))
    new_payments_df = get_payments_since(
        scored_feed_df,
        report[DETAIL_TABLE],
        read_report_time(spark, report_folder),
        as_of,
    )
    tables = {
        "calibration": model.calibration(report[DETAIL_TABLE]),
        "feature_drift": compute_feature_drift(
            report[DETAIL_TABLE], scored_feed_df, model.policy.model.features
        ),
        "backtest": backtest_risk_labels(
            report[CLIENT_RISK_TABLE], new_payments_df, model.policy
        ),
    }
    return write_tables(tables, output_folder)
