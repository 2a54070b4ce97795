"""Churn risk model: a random forest that identifies payments made under financial stress.

By default the label is the same row's stress flag, which is derived from three of the features. Accuracy
therefore measures fit, not predictive power; see ``cardpulse.models.forecast`` for next-month predictions.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, RISK_LABELS, Policy
from cardpulse.functions.aggregates import first_non_null, row_count, rounded_exact_mean
from cardpulse.functions.numeric import band_label, double_lit, round_half_even
from cardpulse.models.examples import (
    TEST,
    TRAIN,
    select_model_inputs,
    build_training_set,
    with_split,
)
from cardpulse.models.forest import (
    ForestModel,
    accuracy_metrics,
    build_calibration_table,
)
from cardpulse.operators.features import highest_income, with_indicators
from cardpulse.session import cached
from cardpulse.sources import filesystem

_FOREST_DIR = "forest"
# Written last and inside the forest directory, so it only ever exists alongside the matching forest.
_RULES_FILE = "scoring_rules.json"
# Models saved with another format version interpret their features differently and must not be loaded.
_FORMAT_VERSION = 2


@dataclass(frozen=True)
class RiskModel:
    """A fitted forest and its feature engineering parameters: the policy and the training portfolio's maximum income."""

    forest: ForestModel
    highest_income: float | None
    policy: Policy

    @classmethod
    def train(cls, cleaned_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> RiskModel:
        """Fit on the complete rows of the training split. Raises ``EmptyTrainingSetError`` if there are none."""
        with cached(select_model_inputs(cleaned_df, policy.model)) as inputs_df:
            return cls.fit(inputs_df, highest_income(inputs_df).first()[0], policy)

    @classmethod
    def fit(
        cls,
        inputs_df: DataFrame,
        max_income: float | None,
        policy: Policy = DEFAULT_POLICY,
    ) -> RiskModel:
        """Fit like ``train``, using cached ``select_model_inputs`` output and a precomputed maximum income."""
        train_df = (
            _split_examples(inputs_df, policy, max_income)
            .filter(F.col("split") == TRAIN)
            .drop("split")
        )
        return cls(ForestModel.fit(train_df, policy.model), max_income, policy)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RiskModel:
        """Load a saved model. Raises ``FileNotFoundError`` if it is missing, incomplete, withdrawn or incompatible."""
        rules_path = filesystem.join_path(model_dir, _FOREST_DIR, _RULES_FILE)
        rules = (
            json.loads(filesystem.read_text(spark, rules_path))
            if filesystem.exists(spark, rules_path)
            else {}
        )
        if rules.get("format") != _FORMAT_VERSION:
            raise FileNotFoundError(f"No saved risk model in {model_dir}")
        policy = DEFAULT_POLICY.overridden(rules["policy"])
        model = (
            RandomForestClassificationModel.read()
            .session(spark)
            .load(filesystem.join_path(model_dir, _FOREST_DIR))
        )
        return cls(
            ForestModel(model, policy.model.features), rules["highest_income"], policy
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, overwriting any existing model."""
        self.forest.model.write().session(spark).overwrite().save(
            filesystem.join_path(model_dir, _FOREST_DIR)
        )
        rules = {
            "format": _FORMAT_VERSION,
            "highest_income": self.highest_income,
            "policy": asdict(self.policy),
        }
        filesystem.write_text(
            spark,
            filesystem.join_path(model_dir, _FOREST_DIR, _RULES_FILE),
            json.dumps(rules, indent=2),
        )

    @staticmethod
    def withdraw(spark: SparkSession, model_dir: str) -> None:
        """Write a tombstone to ``model_dir`` so that any previously saved model can no longer be loaded."""
        filesystem.write_text(
            spark,
            filesystem.join_path(model_dir, _FOREST_DIR, _RULES_FILE),
            json.dumps({"withdrawn": True}),
        )

    def with_indicators(self, payments_df: DataFrame) -> DataFrame:
        """Add the features using the training-time parameters, even for incomes above the training maximum."""
        return with_indicators(
            payments_df, self.policy, double_lit(self.highest_income)
        )

    def with_churn_probability(self, features_df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` (0 to 100, one decimal place) to rows that already have the features."""
        output_col = "churn_probability"
        return self.forest.with_probability(features_df, output_col).withColumn(
            output_col, round_half_even(F.col(output_col) * 100, 1)
        )

    def score(self, payments_df: DataFrame) -> DataFrame:
        """Add the features and ``churn_probability``. Scoring is stateless, so it also works on streaming DataFrames."""
        return self.with_churn_probability(self.with_indicators(payments_df))

    def accuracy(self, cleaned_df: DataFrame) -> DataFrame:
        """Return one row of split sizes and test-split metrics for the table the model was trained on."""
        is_test = F.col("split") == TEST
        scored_df = self.forest.with_probability(
            _split_examples(cleaned_df, self.policy, self.highest_income)
        )
        return scored_df.withColumn(
            "probability", F.when(is_test, F.col("probability"))
        ).agg(
            row_count().alias("total_rows"),
            F.count_if(F.col("label") == 1).alias("stressed_rows"),
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            *accuracy_metrics(),
        )

    def calibration(self, cleaned_df: DataFrame) -> DataFrame:
        """Return test-split calibration, in 10-percentage-point bins, for the table the model was trained on."""
        test_df = _split_examples(cleaned_df, self.policy, self.highest_income).filter(
            F.col("split") == TEST
        )
        return build_calibration_table(self.forest.with_probability(test_df))


def _split_examples(
    cleaned_df: DataFrame, policy: Policy, max_income: float | None
) -> DataFrame:
    return with_split(
        build_training_set(
            with_indicators(cleaned_df, policy, double_lit(max_income)), policy.model
        ),
        policy.model,
    )


def aggregate_by_client(scored_df: DataFrame) -> DataFrame:
    """Return each client's first non-null attributes, mean health score and mean churn probability."""
    return (
        scored_df.dropna(subset="client_id")
        .groupBy("client_id")
        .agg(
            first_non_null("merchant_city").alias("city"),
            first_non_null("current_age").alias("age"),
            first_non_null("yearly_income").alias("yearly_income"),
            first_non_null("credit_score").alias("credit_score"),
            rounded_exact_mean("financial_health_score").alias("health_score"),
            rounded_exact_mean("churn_probability").alias("churn_probability"),
        )
    )


def with_risk_label(
    clients_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``churn_risk_label`` by mapping each client's churn probability to a risk band."""
    return clients_df.withColumn(
        "churn_risk_label", band_label(F.col("churn_probability"), policy.risk_labels)
    )


def sort_by_risk_desc(clients_df: DataFrame) -> DataFrame:
    """Sort clients by descending churn probability."""
    return clients_df.orderBy(F.desc("churn_probability"), "client_id")


def client_risk(scored_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the published table of client aggregates and risk labels, sorted by descending churn probability."""
    return sort_by_risk_desc(with_risk_label(aggregate_by_client(scored_df), policy))


def risk_overview(clients_df: DataFrame) -> DataFrame:
    """Return one row with the total and per-label client counts and the mean and maximum churn probability."""
    risk_label = F.col("churn_risk_label")
    return clients_df.agg(
        row_count().alias("clients"),
        *(
            F.count_if(risk_label == name).alias(name.lower().replace(" ", "_"))
            for name in RISK_LABELS.labels
        ),
        rounded_exact_mean("churn_probability").alias("avg_probability"),
        F.max("churn_probability").alias("max_probability"),
    )
