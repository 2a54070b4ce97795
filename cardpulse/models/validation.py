"""K-fold cross-validation grouped by client.

Splitting by payment leaks data: most clients end up with near-identical rows in both the training and
test sets. Assigning each client to a single fold measures how the risk model generalises to unseen clients.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import ModelSettings
from cardpulse.functions.aggregates import row_count
from cardpulse.functions.numeric import deterministic_uniform
from cardpulse.models.examples import get_partition_count, build_training_set
from cardpulse.models.forest import accuracy_metrics, fit_and_score
from cardpulse.operators.reshape import union_by_name
from cardpulse.schema import ROW_SEQ
from cardpulse.session import get_target_parallelism, run_concurrently

FOLDS = 5


def assign_folds(
    scored_df: DataFrame, settings: ModelSettings, folds: int = FOLDS
) -> DataFrame:
    """Build the training set, drop null client ids and deterministically assign each client to one ``fold``."""
    examples_df = build_training_set(scored_df, settings, ["client_id"]).dropna(
        subset="client_id"
    )
    return examples_df.withColumn(
        "fold",
        F.floor(deterministic_uniform(F.col("client_id"), settings.seed) * folds).cast(
            "int"
        ),
    )


def score_out_of_fold(
    examples_df: DataFrame, settings: ModelSettings, folds: int = FOLDS
) -> DataFrame:
    """Score each fold with a forest fitted on the other folds. ``examples_df`` should be cached.

    During training, a forest caches one weight per row and tree. Concurrency is therefore limited to what is
    needed to saturate the cores; any more would only spill the cached weights to disk.
    """
    spark = examples_df.sparkSession
    max_concurrency = math.ceil(
        get_target_parallelism(spark)
        / get_partition_count(examples_df.count() * (folds - 1) // folds)
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        return fit_and_score(
            examples_df.filter(~is_held_out), examples_df.filter(is_held_out), settings
        )

    scored_dfs = run_concurrently(
        spark,
        *(partial(score_fold, fold) for fold in range(folds)),
        at_once=max_concurrency,
    )
    return union_by_name(scored_dfs).select(
        ROW_SEQ, "client_id", "label", "fold", "probability"
    )


def fold_accuracy(scores: DataFrame) -> DataFrame:
    """Return the row count, confusion matrix and accuracy of each fold."""
    return scores.groupBy("fold").agg(
        row_count().alias("row_count"), *accuracy_metrics()
    )
