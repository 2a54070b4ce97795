"""Random forest classifier over named numeric columns, and its evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.config import ModelSettings
from cardpulse.functions.aggregates import row_count
from cardpulse.functions.numeric import finite_or_zero, double_lit, percent
from cardpulse.models.examples import (
    EmptyTrainingSetError,
    repartition_deterministically,
)
from cardpulse.operators.reshape import create_literal_df
from cardpulse.schema import alias_columns

_VECTOR_COL = "_feature_vector"
_CLASS_PROBABILITIES_COL = "_class_probabilities"

# Declare both classes so the model stays binary even when the training data contains only one of them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.array(*(finite_or_zero(F.col(name)) for name in features))
    ).alias(_VECTOR_COL)


@dataclass(frozen=True)
class ForestModel:
    """A fitted binary classifier and its feature columns."""

    model: RandomForestClassificationModel
    features: Sequence[str]

    @classmethod
    def fit(cls, train_df: DataFrame, settings: ModelSettings) -> ForestModel:
        """Fit on all rows to predict ``label``. ``train_df`` is read twice, so it should be cached or materialised."""
        num_rows = train_df.count()
        if not num_rows:
            raise EmptyTrainingSetError(
                f"The training set is empty: no training row has all of {', '.join(settings.features)}"
            )
        classifier = RandomForestClassifier(
            featuresCol=_VECTOR_COL,
            probabilityCol=_CLASS_PROBABILITIES_COL,
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
        )
        label = (
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        # MLlib scans its input three times, so materialise just the assembled feature vector and the label.
        fitted_model = classifier.fit(
            repartition_deterministically(
                train_df,
                train_df.columns,
                num_rows,
                [_assemble_features(settings.features), label],
            )
        )
        # Copying drops the training summary, which would serialise the whole session into every scoring task.
        return cls(
            fitted_model.copy().setRawPredictionCol("").setPredictionCol(""),
            settings.features,
        )

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the positive-class probability (0 to 1). Null and infinite features are treated as 0."""
        scored_df = self.model.transform(
            df.select("*", _assemble_features(self.features))
        )
        probability = vector_to_array(F.col(_CLASS_PROBABILITIES_COL))[1]
        return scored_df.withColumn(output_col, probability).drop(
            _VECTOR_COL, _CLASS_PROBABILITIES_COL
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return impurity-based feature importances, along with the tree count and maximum tree depth."""
        trees = self.model.trees
        forest_stats = {
            "trees": len(trees),
            "max_depth": max(tree.depth for tree in trees),
        }
        importances = self.model.featureImportances.toArray().tolist()
        records = [
            {"feature": name, "importance": value, **forest_stats}
            for name, value in zip(self.features, importances)
        ]
        return create_literal_df(
            spark,
            records,
            "feature string, importance double, trees int, max_depth int",
        )


def fit_and_score(
    train_df: DataFrame, test_df: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Fit a forest on ``train_df`` and add ``probability`` to ``test_df`` (null if the training set is empty)."""
    try:
        return ForestModel.fit(train_df, settings).with_probability(test_df)
    except EmptyTrainingSetError:
        return test_df.withColumn("probability", double_lit(None))


def accuracy_metrics() -> list[Column]:
    """Return aggregate expressions for the confusion matrix, accuracy and majority-class baseline accuracy.

    The metrics are computed from ``label`` and ``probability``. Unscored rows are ignored.
    """
    actual = F.col("label") == 1
    predicted = F.col("probability") > 0.5
    confusion_matrix = {
        "true_pos": F.count_if(predicted & actual),
        "false_pos": F.count_if(predicted & ~actual),
        "false_neg": F.count_if(~predicted & actual),
        "true_neg": F.count_if(~predicted & ~actual),
    }
    scored_count = F.count("probability")
    positive_count = confusion_matrix["true_pos"] + confusion_matrix["false_neg"]

    def percent_of_scored(count: Column) -> Column:
        return F.bround(percent(count, scored_count), 1)

    return [
        *alias_columns(confusion_matrix),
        percent_of_scored(
            confusion_matrix["true_pos"] + confusion_matrix["true_neg"]
        ).alias("accuracy_pct"),
        percent_of_scored(
            F.greatest(positive_count, scored_count - positive_count)
        ).alias("majority_pct"),
    ]


def build_calibration_table(scored_df: DataFrame) -> DataFrame:
    """Return the predicted and observed positive rates for each 10-percentage-point ``probability`` bin.

    Precision and recall use each bin's lower bound as the decision threshold, to support threshold selection.
    """
    grouped_by_bin = scored_df.groupBy(
        (F.least(F.floor(F.col("probability") * 10), F.lit(9)) * 10)
        .cast("int")
        .alias("from_pct")
    )
    bin_stats_df = grouped_by_bin.agg(
        row_count().alias("row_count"),
        F.count_if(F.col("label") == 1).alias("positives"),
        (F.avg("probability") * 100).alias("predicted_pct"),
    )
    cumulative_window = Window.orderBy(F.desc("from_pct"))
    all_bins_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("positives").over(cumulative_window)
    return bin_stats_df.withColumns(
        {
            "observed_pct": percent(F.col("positives"), F.col("row_count")),
            "precision_pct": percent(
                true_positives, F.sum("row_count").over(cumulative_window)
            ),
            "recall_pct": percent(
                true_positives, F.sum("positives").over(all_bins_window)
            ),
        }
    )
