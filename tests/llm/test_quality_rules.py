"""Quality signals are exact, and calibrated thresholds bound the false rejection rate. The low-quality texts are synthetic."""

import math
import random
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from cardpulse.llm import queries
from cardpulse.llm.quality_rules import (
    CalibrationGuarantee,
    apply_rules,
    calibrate_rules,
    with_signals,
)
from cardpulse.llm.risk_control import max_allowed_failures
from tests.llm import brute_force
from tests.llm.corpora import (
    LABELS_SCHEMA,
    index_by_id,
    make_document,
    make_df,
    make_documents,
    generate_text,
    read_rows,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_report_matches_brute_force(spark, corpus_dir):
    actual = index_by_id(queries.quality_rules(spark, corpus_dir), *SIGNALS, "kept")
    signals = {doc_id: values[:-1] for doc_id, values in actual.items()}
    assert signals == brute_force.quality_signals(read_rows(corpus_dir))
    assert not any(base_failed and kept for *_, base_failed, kept in actual.values())


def test_signals_match_brute_force_on_highly_repetitive_texts(spark):
    docs = make_documents(
        generate_text(seed, seed % 60, vocabulary=2 + seed % 3).replace("de ", "de\n")
        for seed in range(300)
    )
    assert index_by_id(
        with_signals(make_df(spark, docs)), *SIGNALS
    ) == brute_force.quality_signals(docs)


def test_calibrated_rules_reject_low_quality_and_keep_high_quality_documents(
    spark, medium_dir
):
    kept_by_id = index_by_id(
        queries.quality_rules(spark, medium_dir).filter("NOT base_failed"), "kept"
    )
    rejected_labels = [
        label["quality"]
        for label in read_rows(medium_dir, "labels")
        if kept_by_id.get(label["doc_id"]) is False
    ]
    assert rejected_labels.count(0) >= 10 and rejected_labels.count(1) <= 3


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials, risk=Fraction(1, 20)):
        terms = (
            math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
            for k in range(trials // 20 + 1)
        )
        return sum(tail <= Fraction(1, 100) for tail in accumulate(terms)) - 1

    trials_df = spark.createDataFrame(
        [(n,) for n in (0, 1, 89, 90, 130, 1_000, 2_500, 4_000_000)], "n long"
    )
    actual = dict(
        trials_df.select(
            "n", max_allowed_failures(F.col("n"), 0.05, F.lit(0.01))
        ).collect()
    )
    assert abs(actual.pop(4_000_000) - (200_000 - 2.3263 * math.sqrt(190_000))) < 3
    assert actual == {n: compute_exact_bound(n) for n in actual}


def make_overlapping_strata(first_id, stratum_sizes):
    """Generate documents and labels where symbol count is a noisy predictor of quality, with a per-language baseline."""
    docs = []
    labels = []
    rng = random.Random(first_id)
    for (lang, baseline), size in zip(
        {"prose": 5, None: 60, "rare": 5}.items(), stratum_sizes
    ):
        for _ in range(size):
            doc_id = first_id + len(docs)
            is_high_quality = rng.random() < 0.5
            symbols = "#" * max(
                0, round(rng.gauss(baseline + (0 if is_high_quality else 15), 8))
            )
            docs.append(
                make_document(doc_id, generate_text(doc_id, 40) + symbols, lang)
            )
            labels.append({"doc_id": doc_id, "quality": int(is_high_quality)})
    return docs, labels


def test_guarantee_holds_per_stratum_on_holdout_documents(spark):
    docs, labels = make_overlapping_strata(0, (3_000, 3_000, 60))
    calibration_df = calibrate_rules(
        make_df(spark, docs),
        make_df(spark, labels, LABELS_SCHEMA),
        guarantee=CalibrationGuarantee(0.05),
    )
    holdout_docs, holdout_labels = make_overlapping_strata(10**6, (3_000, 3_000, 300))
    predictions_df = apply_rules(make_df(spark, holdout_docs), calibration_df).join(
        make_df(spark, holdout_labels, LABELS_SCHEMA), "doc_id"
    )
    rate_rows = (
        predictions_df.groupBy("lang", "quality")
        .agg(F.avg((~F.col("kept")).cast("int")))
        .collect()
    )
    rejection_rates = {(lang, quality): rate for lang, quality, rate in rate_rows}
    for lang in ("prose", None):
        assert 0 < rejection_rates[lang, 1] <= 0.05 and rejection_rates[lang, 0] > 0.25
    assert rejection_rates["rare", 1] == rejection_rates["rare", 0] == 0
    assert all(row.good_rejected <= row.tolerated for row in calibration_df.collect())
