"""Tests for risk model calibration, drift and backtesting against independently computed results."""

import math
from collections import defaultdict
from datetime import date, datetime
from statistics import mean

import pytest

from cardpulse.config import DEFAULT_POLICY, RISK_LABELS
from cardpulse.models.examples import with_split
from cardpulse.models.forest import build_calibration_table
from cardpulse.models.monitoring import compute_feature_drift
from cardpulse.models.risk import RiskModel
from cardpulse.operators.features import with_stress_flag
from cardpulse.queries import monitoring, risk
from cardpulse.queries.inputs import (
    FEED_END,
    REPORT_TIME,
    cleaned_feed,
    cleaned_payments,
    load_raw_payments,
)
from cardpulse.schema import FEED_COLUMNS
from tests.compare import assert_same_rows
from tests.samples import (
    STRESSED_PROFILE,
    make_feed_row,
    make_df,
    make_payment,
    write_data_folder,
)


def test_calibration_uses_only_held_out_rows(spark, awkward_dir):
    forest = RiskModel.train(cleaned_payments(spark, awkward_dir)).forest
    examples_df = with_split(
        risk.churn_training_set(spark, awkward_dir), DEFAULT_POLICY.model
    )
    rows_by_band = defaultdict(list)
    for row in forest.with_probability(examples_df.filter("split = 'test'")).collect():
        rows_by_band[min(math.floor(row.probability * 10), 9) * 10].append(row)

    expected, cumulative_labels = [], []
    total_positives = sum(row.label for rows in rows_by_band.values() for row in rows)
    for lower_bound, rows in sorted(rows_by_band.items(), reverse=True):
        labels = [row.label for row in rows]
        cumulative_labels += labels
        recall = sum(cumulative_labels) / total_positives
        rates = (
            mean(row.probability for row in rows),
            mean(labels),
            mean(cumulative_labels),
            recall,
        )
        expected.append(
            (lower_bound, len(rows), sum(labels), *(100.0 * rate for rate in rates))
        )
    calibration_df = monitoring.churn_calibration(spark, awkward_dir)
    assert_same_rows(calibration_df.columns, calibration_df.collect(), expected)


def test_probability_one_is_in_top_band_and_recall_is_null_without_positives(spark):
    scored_df = spark.createDataFrame(
        [(1.0, 0), (0.9, 0)], "probability double, label int"
    )
    assert build_calibration_table(scored_df).collect() == [(90, 2, 0, 95, 0, 0, None)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_backtest_reports_feed_outcomes_for_all_scored_clients(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stress_by_client = defaultdict(bool)
    outcomes = defaultdict(list)
    known_ids = {
        row.transaction_id for row in load_raw_payments(spark, data_dir).collect()
    }
    for row in with_stress_flag(cleaned_feed(spark, data_dir)).collect():
        if (
            row.transaction_id not in known_ids
            and row.date
            and REPORT_TIME < row.date <= FEED_END
        ):
            stress_by_client[row.client_id] |= row.financial_stress_flag
    for row in risk.churn_risk_label(spark, data_dir).collect():
        outcomes[row.churn_risk_label].append(stress_by_client.get(row.client_id))

    expected = []
    for label in filter(outcomes.get, RISK_LABELS.labels):
        n_clients = len(outcomes[label])
        n_inactive = outcomes[label].count(None)
        n_stressed = outcomes[label].count(True)
        stressed_pct = (
            100 * n_stressed / (n_clients - n_inactive)
            if n_clients > n_inactive
            else None
        )
        expected.append(
            (
                label,
                n_clients,
                n_inactive,
                100 * n_inactive / n_clients,
                n_stressed,
                stressed_pct,
            )
        )
    backtest_df = monitoring.churn_backtest(spark, data_dir)
    assert_same_rows(backtest_df.columns, backtest_df.collect(), expected, ordered=True)


def test_duplicate_late_and_misdated_payments_do_not_count_as_activity(spark, tmp_path):
    february = datetime(2026, 2, 1)
    client_overrides = {
        "Resent": {"transaction_id": "T0", "date": february},
        "Late": {"date": REPORT_TIME},
        "Misdated": {"date": datetime(2036, 2, 1)},
        "Undated": {"date": None},
        "Active": {"date": FEED_END},
        "Stressed": {"date": february, **STRESSED_PROFILE},
    }
    extract = [
        make_payment(seq, client_id=client_id)
        for seq, client_id in enumerate([*client_overrides, "Absent", "Gone"])
    ]
    feed = [
        make_feed_row(seq, client_id=client_id, **overrides)
        for seq, (client_id, overrides) in enumerate(client_overrides.items())
    ]
    backtest_df = monitoring.churn_backtest(
        spark, write_data_folder(tmp_path, extract, feed, [])
    )
    assert backtest_df.collect() == [("Low Risk", 8, 6, 75, 1, 50)]


def test_drift_verdict_escalates_with_distribution_shift(spark):
    scores = [*range(500, 700), None]
    extract = [
        make_payment(seq, credit_score=score) for seq, score in enumerate(scores)
    ]
    feed = [
        make_feed_row(
            seq,
            delivery_date=date(2026, month, 2),
            credit_score=score and score + shift,
        )
        for month, shift in ((1, 0), (2, 14), (3, 100))
        for seq, score in enumerate(scores)
    ]
    drift_df = compute_feature_drift(
        make_df(spark, extract), make_df(spark, feed, FEED_COLUMNS), ["credit_score"]
    )
    rows = drift_df.orderBy("month_label").collect()
    assert [(row.month_label, row.n, row.verdict) for row in rows] == [
        ("2026-01", 200, "stable"),
        ("2026-02", 200, "watch"),
        ("2026-03", 200, "retrain"),
    ]
    assert [row.psi for row in rows[:2]] == [
        0,
        pytest.approx(14 / 205 * math.log(34.5 / 6.5)),
    ]
