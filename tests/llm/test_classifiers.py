"""Tests for the toxicity and quality classifiers on held-out rows. The toxic and low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardpulse.llm import queries
from cardpulse.llm.labels import clean_labels, sample_training_examples
from cardpulse.llm.quality_classifier import QualityClassifier
from cardpulse.llm.toxicity import ToxicityModel
from cardpulse.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.llm.corpora import (
    LABELS_SCHEMA,
    index_by_id,
    make_df,
    make_documents,
    generate_text,
    read_rows,
    write_corpus,
)

REPORTS = [(queries.toxicity, "toxic"), (queries.quality_classifier, "quality")]


def generate_toxic_text(seed):
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["snollygoster", "ninnyhammer", "fopdoodle"]),
        )
    return " ".join(words)


@pytest.mark.parametrize(("report", "label"), REPORTS)
def test_held_out_accuracy_without_label_leakage(
    spark, medium_dir, tmp_path, report, label
):
    results = index_by_id(report(spark, medium_dir), "held_out", "predicted", "score")
    labels = read_rows(medium_dir, "labels")
    outcomes = [
        (row[label], results[row["doc_id"]][1])
        for row in labels
        if results[row["doc_id"]][0]
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    predicted == value
                    for actual, predicted in outcomes
                    if actual == value
                ]
            )
            >= 0.8
        )
    assert np.mean([actual == predicted for actual, predicted in outcomes]) >= 0.95

    flipped_labels = [
        row | {label: 1 - row[label]} if results[row["doc_id"]][0] else row
        for row in labels
    ]
    docs_without_metadata = [
        doc | {"lang": None, "source": None} for doc in read_rows(medium_dir)
    ]
    relabelled_dir = write_corpus(tmp_path, docs_without_metadata[::-1], flipped_labels)
    assert index_by_id(report(spark, relabelled_dir), "score") == pytest.approx(
        {doc_id: row[2] for doc_id, row in results.items()}
    )


@pytest.mark.parametrize(("report", "label"), REPORTS)
def test_scores_all_edge_case_documents(spark, odd_corpus, report, label):
    results = index_by_id(report(spark, odd_corpus), "score", "predicted")
    assert set(results) == {doc["doc_id"] for doc in read_rows(odd_corpus)}
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for score, predicted in results.values()
    )


def test_toxicity_model_detects_obfuscated_terms_and_round_trips(spark, tmp_path):
    docs = make_documents(
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 60)
        for seed in range(400)
    )
    labels = [{"doc_id": seed, "toxic": int(seed % 5 == 0)} for seed in range(400)]
    model = ToxicityModel.fit(
        make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA)
    )
    obfuscated_text = f"{generate_text(-2, 50)} F0PD00DLE! n1nnyh@mmer snollygooooster"
    test_df = make_df(
        spark,
        make_documents(
            [generate_toxic_text(-1), obfuscated_text, generate_text(-3, 60), None]
        ),
    )
    scores = index_by_id(model.score(test_df), "score")
    assert min(scores[0], scores[1]) > 0.9 and max(scores[2], scores[3]) < 0.1
    model.save(spark, str(tmp_path))
    assert (
        index_by_id(ToxicityModel.load(spark, str(tmp_path)).score(test_df), "score")
        == scores
    )


def test_toxicity_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU utter f0pdoodle!! a b c d e f fopdoodle", "you", "fopdoodles, a", ""]
    )
    lexicon = Lexicon(["fopdoodle", "utter", "fopdo "], [1, 0.5, 1])
    zero_features = dict.fromkeys(FEATURES, 0)
    assert [
        dict(zip(FEATURES, row)) for row in extract_dense_features(texts, lexicon)
    ] == [
        pytest.approx(
            dict(zip(FEATURES, (0.2, 2, 0.25, 0.2, 0.25, 0.1, 0.15, 0.1, 0.2, 0.1)))
        ),
        zero_features | {"second_person_density": 1},
        zero_features
        | {"sure_term_density": 0.5, "sure_term_peak": 1, "term_density": 0.5},
        zero_features,
    ]


def test_quality_model_is_sparse_scores_full_text_and_round_trips(spark, tmp_path):
    def generate_noisy_text(seed, num_words=60):
        return generate_text(seed, num_words).replace(" ", " ### ")

    docs = make_documents(
        generate_noisy_text(seed) if seed % 4 == 0 else generate_text(seed, 60)
        for seed in range(400)
    )
    labels = [{"doc_id": seed, "quality": int(seed % 4 > 0)} for seed in range(400)]
    model = QualityClassifier.fit(
        make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA)
    )
    test_df = make_df(
        spark,
        make_documents(
            [
                generate_text(-1, 60),
                generate_noisy_text(-2),
                generate_text(-3, 5_000) + generate_noisy_text(-4, 50_000),
            ]
        ),
    )
    scores = index_by_id(model.score(test_df), "score")
    assert scores[0] > 0.9 and max(scores[1], scores[2]) < 0.1
    assert 0 < np.count_nonzero(model.weights) < 5_000
    model.save(spark, str(tmp_path))
    assert (
        index_by_id(
            QualityClassifier.load(spark, str(tmp_path)).score(test_df), "score"
        )
        == scores
    )


def test_scores_with_empty_or_single_class_training_data(spark):
    docs_df = make_df(spark, make_documents(["some text"]))
    empty_labels_df = make_df(spark, [], LABELS_SCHEMA)
    assert index_by_id(
        QualityClassifier.fit(docs_df, empty_labels_df).score(docs_df), "score"
    ) == {0: 0.5}
    assert index_by_id(
        ToxicityModel.fit(docs_df, empty_labels_df).score(docs_df), "score"
    ) == {0: 0.0}
    toxic_labels_df = make_df(spark, [{"doc_id": 0, "toxic": 1}], LABELS_SCHEMA)
    assert index_by_id(
        ToxicityModel.fit(docs_df, toxic_labels_df).score(docs_df), "score"
    ) == {0: 1.0}


def test_drops_invalid_and_conflicting_labels(spark):
    raw_labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 7), (None, 1)]
    labels_df = make_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in raw_labels],
        LABELS_SCHEMA,
    )
    assert index_by_id(clean_labels(labels_df, "toxic"), "label") == {1: 1, 3: 0}


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_df(
        spark, make_documents(generate_text(min(seed, 49), 30) for seed in range(100))
    )
    labels_df = make_df(
        spark,
        [{"doc_id": doc_id, "toxic": 0} for doc_id in range(-500, 100)],
        LABELS_SCHEMA,
    )
    assert sample_training_examples(docs_df, labels_df, "toxic", 100).count() == 50
    assert 0 < sample_training_examples(docs_df, labels_df, "toxic", 10).count() <= 10
