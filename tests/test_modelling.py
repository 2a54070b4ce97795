"""Tests for cross-validation, stress forecasting and client clustering against brute-force calculations."""

import math
import time
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.config import INDICATORS, ModelSettings
from cardpulse.models import validation
from cardpulse.operators.portfolio import Portfolio
from cardpulse.plans import modelling
from cardpulse.queries import risk
from cardpulse.queries.inputs import REPORT_TIME, cleaned_payments
from cardpulse.queries.shared_sql import FEATURED_SQL
from tests.compare import assert_matches_sql, connect
from tests.samples import STRESSED_PROFILE, make_df, make_payment

CLIENT_EXAMPLES_SQL = f"""
SELECT client_id, examples.* FROM ({risk.CHURN_TRAINING_SET_SQL}) AS examples JOIN card_transactions USING (row_seq)
WHERE client_id IS NOT NULL"""

CLIENT_MONTHS_SQL = f"""
WITH {FEATURED_SQL},
months AS (
    SELECT client_id, date_trunc('month', date) AS first_day, bool_or(financial_stress_flag) AS stressed
    FROM featured WHERE client_id IS NOT NULL AND date <= TIMESTAMP '{REPORT_TIME}' GROUP BY ALL)
SELECT this.client_id, strftime(this.first_day, '%Y-%m') AS month_label,
    this.stressed AS stressed_now, following.stressed AS stressed_next
FROM months AS this LEFT JOIN months AS following
    ON following.client_id = this.client_id AND following.first_day = this.first_day + INTERVAL 1 MONTH
WHERE this.first_day >= DATE '2025-07-01'"""


def pairwise_roc_auc(rows):
    positives = np.array([row.probability for row in rows if row.stressed_next])
    negatives = np.array(
        [row.probability for row in rows if row.stressed_next is False]
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_folds_are_grouped_by_client_and_model_generalizes_to_unseen_clients(
    spark, medium_dir
):
    scores_df = risk.churn_client_cross_validation(spark, medium_dir)
    sql = f"SELECT row_seq, client_id, label FROM ({CLIENT_EXAMPLES_SQL})"
    assert_matches_sql(
        scores_df.select("row_seq", "client_id", "label"), sql, medium_dir
    )
    rows = scores_df.collect()
    client_folds = {(row.client_id, row.fold) for row in rows}
    fold_sizes = Counter(fold for _, fold in client_folds)
    assert len(client_folds) == len(dict(client_folds)) and sorted(fold_sizes) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert all(
        abs(size - len(client_folds) / 5) <= 1 + 2 * math.sqrt(len(client_folds))
        for size in fold_sizes.values()
    )
    assert np.mean([(row.probability > 0.5) == row.label for row in rows]) >= 0.97
    assert np.mean([row.probability for row in rows if row.label]) > 0.6


def test_held_out_clients_do_not_leak_into_training(spark, tmp_path):
    unstressed_rows = [make_payment(seq, client_id=f"C{seq}") for seq in range(60)]
    stressed_rows = [
        make_payment(seq, client_id="S", **STRESSED_PROFILE) for seq in range(60, 120)
    ]
    tables = modelling.run_cross_validation(
        Portfolio(make_df(spark, unstressed_rows + stressed_rows)), str(tmp_path)
    )
    assert {
        row.probability for row in tables["scores"].filter("client_id = 'S'").collect()
    } == {0}
    folds = tables["fold_accuracy"].collect()
    assert (
        sum(fold.row_count for fold in folds),
        sum(fold.false_neg for fold in folds),
    ) == (120, 60)


def test_folds_train_sequentially_when_each_saturates_the_cluster(spark, monkeypatch):
    active_fits, concurrency_counts = [], []

    def fake_fit_and_score(train_df, test_df, settings):
        active_fits.append(train_df)
        time.sleep(0.3)
        concurrency_counts.append(len(active_fits))
        active_fits.pop()
        return test_df.withColumn("probability", F.lit(0.0))

    monkeypatch.setattr("cardpulse.models.examples._ROWS_PER_PARTITION", 1)
    monkeypatch.setattr(validation, "fit_and_score", fake_fit_and_score)
    examples_df = spark.range(10_000).selectExpr(
        "id AS row_seq", "id AS client_id", "0 AS label", "id % 5 AS fold"
    )
    assert validation.score_out_of_fold(examples_df, ModelSettings()).count() == 10_000
    assert concurrency_counts == [1] * validation.FOLDS


def test_cross_validation_returns_null_scores_for_single_client(spark, tmp_path):
    tables = modelling.run_cross_validation(
        Portfolio(make_df(spark, [make_payment(1), make_payment(2)])), str(tmp_path)
    )
    assert [row.probability for row in tables["scores"].collect()] == [None, None]
    assert tables["fold_accuracy"].first().accuracy_pct is None


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_forecast_covers_every_client_month_in_test_period(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecasts_df = risk.next_month_stress_forecast(spark, data_dir)
    assert_matches_sql(forecasts_df.drop("probability"), CLIENT_MONTHS_SQL, data_dir)
    assert all(0 <= row.probability <= 1 for row in forecasts_df.collect())


def test_forecast_achieves_and_reports_high_holdout_roc_auc(
    spark, medium_dir, tmp_path
):
    cleaned_df = cleaned_payments(spark, medium_dir)
    tables = modelling.run_stress_forecast(
        Portfolio(cleaned_df), str(tmp_path), REPORT_TIME, risk.FORECAST_TEST_FROM
    )
    roc_auc = pairwise_roc_auc(tables["forecasts"].collect())
    assert roc_auc >= 0.9
    assert tables["quality"].first().roc_area == pytest.approx(roc_auc, abs=0.001)


@pytest.mark.parametrize(("first_month", "probability"), [(1, 0), (7, None)])
def test_held_out_months_do_not_leak_into_forecast_training(
    spark, tmp_path, first_month, probability
):
    months = range(first_month, 13)
    rows = [
        make_payment(
            month,
            date=datetime(2025, month, 1),
            **(STRESSED_PROFILE if month > 7 else {}),
        )
        for month in months
    ]
    portfolio = Portfolio(make_df(spark, rows))
    tables = modelling.run_stress_forecast(
        portfolio, str(tmp_path), REPORT_TIME, datetime(2025, 7, 1)
    )
    assert [row.probability for row in tables["forecasts"].collect()] == [
        probability
    ] * 6


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_clusters_converge_and_explain_sufficient_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    client_features = defaultdict(list)
    with connect(data_dir) as connection:
        for client_id, *values in (
            connection.sql(CLIENT_EXAMPLES_SQL)
            .select("client_id", *INDICATORS)
            .fetchall()
        ):
            client_features[client_id].append(values)
    rows = risk.client_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (client_id, len(values)) for client_id, values in client_features.items()
    )

    points = np.array([np.mean(client_features[row.client_id], axis=0) for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.7 * (points**2).sum()


def test_centroids_use_original_units_with_fewer_clients_than_clusters(spark, tmp_path):
    rows = [
        make_payment(1, client_id="A"),
        make_payment(2, client_id="B"),
        make_payment(3, client_id="C", yearly_income=900_000.0),
    ]
    centroids = modelling.run_clustering(
        Portfolio(make_df(spark, rows)), str(tmp_path)
    )["centres"].collect()
    actual = sorted(
        (row.clients, row.yearly_income, row.credit_score) for row in centroids
    )
    assert actual == [(1, 900_000, 700), (2, 600_000, 700)]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert risk.client_clusters(spark, empty_dir).isEmpty()
    assert risk.churn_client_cross_validation(spark, empty_dir).isEmpty()
