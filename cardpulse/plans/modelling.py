"""Modelling jobs: each writes its output to a folder and returns the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cardpulse.models import clusters, forecast, validation
from cardpulse.models.examples import select_model_inputs
from cardpulse.models.risk import (
    RiskModel,
    aggregate_by_client,
    risk_overview,
    sort_by_risk_desc,
    with_risk_label,
)
from cardpulse.operators.features import highest_income
from cardpulse.operators.portfolio import Portfolio
from cardpulse.session import cached, run_concurrently
from cardpulse.sources.filesystem import join_path
from cardpulse.sources.tables import write_table


def run_churn_prediction(portfolio: Portfolio, folder: str) -> dict[str, DataFrame]:
    """Train, evaluate and save the risk model, and publish ``clients``, ``accuracy`` and ``risk_overview``.

    Row order is not preserved across files, so clients are sorted by descending probability after being read back.
    """
    spark = portfolio.raw.sparkSession
    policy = portfolio.policy
    client_cols = ["client_id", "merchant_city", "current_age"]
    with cached(
        select_model_inputs(portfolio.cleaned, policy.model, client_cols)
    ) as payments_df:
        model = RiskModel.fit(
            payments_df, highest_income(payments_df).first()[0], policy
        )
        clients_df, accuracy_df, _ = run_concurrently(
            spark,
            lambda: write_table(
                with_risk_label(aggregate_by_client(model.score(payments_df)), policy),
                folder,
                "clients",
            ),
            lambda: write_table(model.accuracy(payments_df), folder, "accuracy"),
            lambda: model.save(spark, join_path(folder, "model")),
        )
    overview_df = write_table(risk_overview(clients_df), folder, "risk_overview")
    return {
        "clients": sort_by_risk_desc(clients_df),
        "accuracy": accuracy_df,
        "risk_overview": overview_df,
    }


def run_cross_validation(portfolio: Portfolio, folder: str) -> dict[str, DataFrame]:
    """Compute out-of-fold random forest scores for every client, and publish ``scores`` and ``fold_accuracy``."""
    settings = portfolio.policy.model
    with cached(validation.assign_folds(portfolio.scored(), settings)) as examples_df:
        scores_df = write_table(
            validation.score_out_of_fold(examples_df, settings), folder, "scores"
        )
    return {
        "scores": scores_df,
        "fold_accuracy": write_table(
            validation.fold_accuracy(scores_df), folder, "fold_accuracy"
        ),
    }


def run_stress_forecast(
    portfolio: Portfolio, folder: str, as_of: datetime, test_start: datetime
) -> dict[str, DataFrame]:
    """Forecast next-month financial stress from ``test_start`` onwards, and publish ``forecasts`` and ``quality``."""
    settings = portfolio.policy.model
    with cached(
        forecast.build_client_month_outcomes(portfolio.scored(), as_of, settings)
    ) as outcomes_df:
        forecasts_df = write_table(
            forecast.forecast_stress(outcomes_df, test_start, settings),
            folder,
            "forecasts",
        )
    return {
        "forecasts": forecasts_df,
        "quality": write_table(
            forecast.evaluate_forecasts(forecasts_df), folder, "quality"
        ),
    }


def run_clustering(portfolio: Portfolio, folder: str) -> dict[str, DataFrame]:
    """Cluster the clients, and publish the assignments as ``clients`` and the centroids as ``centres``."""
    settings = portfolio.policy.model
    with cached(
        clusters.aggregate_client_features(portfolio.scored(), settings)
    ) as features_df:
        clients_df = write_table(
            clusters.with_clusters(features_df, settings), folder, "clients"
        )
    centres_df = clusters.cluster_centres(clients_df, settings.features)
    return {
        "clients": clients_df,
        "centres": write_table(centres_df, folder, "centres"),
    }
