"""Queries for churn risk, stress forecasting and client clustering. Each query trains any model it needs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardpulse.config import DEFAULT_POLICY
from cardpulse.models.examples import build_training_set, with_split
from cardpulse.models.risk import (
    RiskModel,
    client_risk,
    aggregate_by_client,
    risk_overview,
    with_risk_label,
)
from cardpulse.plans import modelling
from cardpulse.queries.inputs import (
    REPORT_TIME,
    cleaned_feed,
    cleaned_payments,
    load_portfolio,
)
from cardpulse.queries.shared_sql import FEATURED_SQL
from cardpulse.schema import FEED_SEQ, ROW_SEQ
from cardpulse.sources.workspace import make_output_path

# Hold out the last six months of the extract as the forecast's test set.
FORECAST_TEST_FROM = datetime(2025, 7, 1)


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven model features and the label for cleaned payments, excluding incomplete rows."""
    return build_training_set(
        load_portfolio(spark, data_dir).scored(), DEFAULT_POLICY.model
    )


CHURN_TRAINING_SET_SQL = f"""
WITH {FEATURED_SQL}
SELECT * FROM (
    SELECT row_seq, credit_score, debt_to_income, yearly_income, savings_capacity, num_credit_cards, current_age,
        financial_health_score, financial_stress_flag::INT AS label
    FROM featured)
WHERE isfinite(COLUMNS(*)::DOUBLE)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the model's input rows to a deterministic 80/20 train/test split."""
    return with_split(churn_training_set(spark, data_dir), DEFAULT_POLICY.model).select(
        ROW_SEQ, "label", "split"
    )


TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_seq, label, if(('0x' || left(md5('42:' || row_seq), 8))::BIGINT / 16 ** 8 < 0.2, 'test', 'train') AS split
FROM ({CHURN_TRAINING_SET_SQL})"""


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train the risk model on the extract, save it to a new directory and return the path."""
    model_path = make_output_path(spark, "model")
    RiskModel.train(cleaned_payments(spark, data_dir)).save(spark, model_path)
    return model_path


def churn_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the random forest risk model, and return its feature importances."""
    model = RiskModel.train(cleaned_payments(spark, data_dir))
    model.save(spark, make_output_path(spark, "model"))
    return model.forest.importances(spark)


def churn_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk model on the test set against a majority-class baseline."""
    cleaned_df = cleaned_payments(spark, data_dir)
    return RiskModel.train(cleaned_df).accuracy(cleaned_df)


def _train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = cleaned_payments(spark, data_dir)
    return RiskModel.train(cleaned_df).score(cleaned_df)


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability for every cleaned payment, including those with missing features."""
    scored_df = _train_and_score(spark, data_dir)
    return scored_df.select(
        ROW_SEQ, "client_id", "financial_stress_flag", "churn_probability"
    )


def churn_model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the extract with a saved and reloaded model. The result matches ``churn_scoring``."""
    scored_df = RiskModel.load(spark, train_and_save_model(spark, data_dir)).score(
        cleaned_payments(spark, data_dir)
    )
    return scored_df.select(
        ROW_SEQ, "client_id", "financial_stress_flag", "churn_probability"
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned feed using only the saved artifacts of a model trained on the extract."""
    model = RiskModel.load(spark, train_and_save_model(spark, data_dir))
    scored_df = model.score(cleaned_feed(spark, data_dir))
    return scored_df.select(
        FEED_SEQ,
        "client_id",
        "financial_health_score",
        "financial_stress_flag",
        "churn_probability",
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the model, then publish each client's probability and label, highest risk first."""
    return modelling.run_churn_prediction(
        load_portfolio(spark, data_dir), make_output_path(spark, "churn")
    )["clients"]


def churn_client_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's attributes, mean health score and mean churn probability without writing any output."""
    return aggregate_by_client(_train_and_score(spark, data_dir))


def churn_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's churn probability and risk label for outreach, highest risk first."""
    clients_df = client_risk(_train_and_score(spark, data_dir))
    return clients_df.select("client_id", "churn_probability", "churn_risk_label")


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client counts per risk label, along with the mean and maximum churn probability."""
    return risk_overview(with_risk_label(churn_client_rollup(spark, data_dir)))


def churn_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical-risk and high-risk clients."""
    return churn_overview(spark, data_dir).select("critical_risk", "high_risk")


def churn_client_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for payments with complete features, using five folds grouped by client."""
    return modelling.run_cross_validation(
        load_portfolio(spark, data_dir), make_output_path(spark, "validation")
    )["scores"]


def next_month_stress_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    test_from: datetime = FORECAST_TEST_FROM,
) -> DataFrame:
    """Return the predicted next-month stress probability and observed outcome per client and test month."""
    tables = modelling.run_stress_forecast(
        load_portfolio(spark, data_dir),
        make_output_path(spark, "forecast"),
        as_of,
        test_from,
    )
    return tables["forecasts"]


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client to one of four k-means clusters fitted on the seven indicators."""
    tables = modelling.run_clustering(
        load_portfolio(spark, data_dir), make_output_path(spark, "clusters")
    )
    return tables["clients"].select("client_id", "row_count", "cluster")
