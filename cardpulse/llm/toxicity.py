"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicon is learned from the labels, so it adapts to the corpus and its languages. Training features use
out-of-fold lexicons; otherwise target leakage would make the trees rely too heavily on the lexicon. One fold is held
out from tree training and used for calibration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.frames import unique_column_name, sanitize_text, with_struct_fields
from cardpulse.llm.labels import MAX_EXAMPLES, sample_training_examples
from cardpulse.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    lexicon_terms,
)
from cardpulse.llm.words import text_udf
from cardpulse.session import cached
from cardpulse.sources.filesystem import join_path
from cardpulse.sources.tables import read_table, write_table

FOLDS = 5
_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 5_000
_MAX_TERM_LENGTH = 40

# Isotonic regression maps whole ranges to one value. Blending in the raw score at this weight preserves the ranking.
_TIE_BREAK = 0.01

_SAVED_SCHEMA = "terms array<string>, weights array<double>, base_rate double"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters and training limits for the toxicity model.

    Training uses at most ``max_examples`` labelled documents. The lexicon keeps the top ``lexicon_size`` terms by
    evidence, among those whose odds of toxicity are at least ``min_odds_ratio`` times the baseline. Evidence is a
    log-likelihood ratio; a term needs ``min_evidence`` to be included and reaches full weight at ``sure_evidence``.
    ``known_words`` must be lowercase and get full weight without any evidence.
    """

    max_examples: int = MAX_EXAMPLES
    lexicon_size: int = 5_000
    min_odds_ratio: float = 10.0
    min_evidence: float = 5.0
    sure_evidence: float = 12.0
    known_words: Sequence[str] = ()
    trees: int = 20
    max_depth: int = 3
    step_size: float = 0.2


def _log_likelihood_ratio(
    n_toxic: Column, n_clean: Column, base_rate: Column
) -> Column:
    """Return the log-likelihood ratio of a term's labels under its own toxicity rate versus the base rate."""

    def class_contribution(count: Column, expected_rate: Column) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((n_toxic + n_clean) * expected_rate))
        ).otherwise(0.0)

    return class_contribution(n_toxic, base_rate) + class_contribution(
        n_clean, 1 - base_rate
    )


def _build_lexicons(
    examples: DataFrame, base_rate: float, settings: ToxicitySettings
) -> list[Lexicon]:
    """Build an out-of-fold lexicon for each fold, followed by one from all examples."""
    extract_terms = text_udf(lexicon_terms, pa.list_(pa.string()))
    terms = examples.select(
        "fold", "label", F.explode(extract_terms("text")).alias("term")
    )

    def count_out_of_fold(fold: int, label: int) -> Column:
        return F.count_if((F.col("fold") != fold) & (F.col("label") == label))

    fold_counts = (
        F.struct(
            count_out_of_fold(fold, 1).alias("toxic"),
            count_out_of_fold(fold, 0).alias("clean"),
        )
        for fold in range(FOLDS + 1)
    )
    counts = (
        terms.filter(F.length("term") <= _MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(F.array(*fold_counts).alias("tallies"))
    )
    n_toxic = F.col("tally.toxic")
    n_clean = F.col("tally.clean")
    rank = F.row_number().over(
        Window.partitionBy("fold").orderBy(F.desc("evidence"), "term")
    )
    top_terms = (
        counts.select("term", F.posexplode("tallies").alias("fold", "tally"))
        .filter(
            n_toxic * (1 - base_rate) >= n_clean * base_rate * settings.min_odds_ratio
        )
        .withColumn(
            "evidence", _log_likelihood_ratio(n_toxic, n_clean, F.lit(base_rate))
        )
        .filter(F.col("evidence") >= settings.min_evidence)
        .select("fold", "term", "evidence", rank.alias("place"))
        .filter(F.col("place") <= settings.lexicon_size)
    )
    lexicons = [
        Lexicon(list(settings.known_words), [1.0] * len(settings.known_words))
        for _ in range(FOLDS + 1)
    ]
    for fold, term, evidence, _ in sorted(top_terms.collect()):
        lexicons[fold].terms.append(term)
        lexicons[fold].weights.append(min(evidence / settings.sure_evidence, 1.0) ** 2)
    return lexicons


def _extract_features(
    texts: pa.Array, folds: pa.Array, lexicons: Sequence[Lexicon]
) -> pa.Array:
    features = np.empty((len(texts), len(FEATURES)))
    folds = folds.to_numpy()
    for fold in np.unique(folds):
        features[folds == fold] = extract_dense_features(
            texts.filter(folds == fold), lexicons[fold]
        )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), len(FEATURES)).cast(
        pa.list_(pa.float64())
    )


def _feature_vector(fold: Column, lexicons: Sequence[Lexicon]) -> Column:
    return array_to_vector(
        text_udf(partial(_extract_features, lexicons=lexicons), pa.list_(pa.float64()))(
            sanitize_text(), fold
        )
    )


def _fit_stages(features_df: DataFrame, settings: ToxicitySettings) -> PipelineModel:
    """Fit the GBT classifier, then an isotonic calibrator with anchor points at (0, 0) and (1, 1)."""
    is_holdout = F.col("fold") == _CALIBRATION_FOLD
    train_df = (
        features_df
        if features_df.filter(~is_holdout).isEmpty()
        else features_df.filter(~is_holdout)
    )
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        minInstancesPerNode=3,
        maxBins=128,
        seed=0,
    )
    gbt_model = classifier.fit(train_df).setRawPredictionCol("").setPredictionCol("")
    predictions = gbt_model.transform(features_df.filter(is_holdout)).select(
        vector_to_array("probability")[1], "label"
    )
    anchors = features_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), "id"
    )
    return PipelineModel(
        [
            gbt_model,
            IsotonicRegression().fit(
                predictions.union(anchors).toDF("features", "label")
            ),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, GBT classifier and calibrator. If ``stages`` is None, every text scores ``base_rate``."""

    lexicon: Lexicon
    stages: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train a model to predict the binary column ``label`` from text alone.

        Null and conflicting labels are ignored, and rows are deduplicated. If only one class is present, the model
        always predicts that class; with no examples it predicts 0.
        """
        sample = sample_training_examples(docs, labels, label, settings.max_examples)
        with cached(
            sample.withColumn("fold", F.pmod(F.xxhash64("family"), FOLDS))
        ) as examples:
            count, base_rate = examples.agg(
                F.count("label"), F.coalesce(F.avg("label"), F.lit(0.0))
            ).first()
            if not 0 < base_rate < 1:
                return cls(Lexicon([], []), None, base_rate)
            lexicons = _build_lexicons(examples, base_rate, settings)
            features_df = examples.withColumn(
                "features", _feature_vector(F.col("fold"), lexicons)
            ).drop("text")
            # Deterministic partitioning and row order make training reproducible.
            repartitioned_df = features_df.repartitionById(
                math.ceil(count / _EXAMPLES_PER_TASK), F.hash("family")
            )
            with cached(
                repartitioned_df.sortWithinPartitions("family", "label")
            ) as sorted_df:
                return cls(lexicons[-1], _fit_stages(sorted_df, settings), base_rate)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the calibrated probability that a document is toxic, without a shuffle.

        Null or empty text is scored as an all-zero feature vector. Identical texts get the same score regardless of
        ID. An existing ``score`` column is overwritten. Empty input returns an empty DataFrame.
        """
        if self.stages is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        temp_cols = [
            unique_column_name(docs, name)
            for name in ("features", "classes", "raw", "calibrated")
        ]
        features_col, probability_col, raw_col, calibrated_col = temp_cols
        gbt_model, calibrator = (stage.copy() for stage in self.stages.stages)
        features_df = with_struct_fields(
            docs,
            F.struct(_feature_vector(F.lit(0), [self.lexicon]).alias(features_col)),
        )
        predictions = (
            gbt_model.setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
            .transform(features_df)
        )
        predictions = predictions.withColumn(
            raw_col, vector_to_array(F.col(probability_col))[1]
        )
        scored = (
            calibrator.setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
            .transform(predictions)
        )
        return scored.withColumn(
            "score",
            (1 - _TIE_BREAK) * F.col(calibrated_col) + _TIE_BREAK * F.col(raw_col),
        ).drop(*temp_cols)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        if self.stages is not None:
            self.stages.save(join_path(folder, "stages"))
        write_table(
            spark.createDataFrame([(*self.lexicon, self.base_rate)], _SAVED_SCHEMA),
            folder,
            "lexicon",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        terms, weights, base_rate = read_table(
            spark, folder, "lexicon", _SAVED_SCHEMA
        ).first()
        stages = (
            PipelineModel.load(join_path(folder, "stages"))
            if 0 < base_rate < 1
            else None
        )
        return cls(Lexicon(terms, weights), stages, base_rate)
