"""Tests for risk model accuracy, reproducibility, persistence and the derived client tables."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, INDICATORS, RISK_LABELS, ModelSettings
from cardpulse.models.examples import (
    EmptyTrainingSetError,
    repartition_deterministically,
    build_training_set,
    with_split,
)
from cardpulse.models.forest import ForestModel
from cardpulse.models.risk import RiskModel
from cardpulse.operators.cleaning import clean
from cardpulse.operators.features import with_indicators
from cardpulse.plans.modelling import run_churn_prediction
from cardpulse.queries import live, risk
from cardpulse.queries.inputs import cleaned_payments, load_portfolio, load_feed
from cardpulse.queries.shared_sql import (
    CLEANED_FEED_SQL,
    CLEANED_SQL,
    sql_with_features,
)
from cardpulse.sources.workspace import checkpointed
from tests.compare import assert_matches_sql, assert_same_frames
from tests.samples import STRESSED_PROFILE, make_df, make_payment


def label_of(probability):
    return RISK_LABELS.labels[
        (probability > 20) + (probability > 50) + (probability > 75)
    ]


def group_by_client(rows):
    clients = defaultdict(list)
    for row in rows:
        if row.client_id is not None:
            clients[row.client_id].append(row)
    return clients


@pytest.fixture(scope="module")
def cleaned(spark, medium_dir):
    return cleaned_payments(spark, medium_dir)


@pytest.fixture(scope="module")
def model(cleaned):
    return RiskModel.train(cleaned)


@pytest.fixture(scope="module")
def scored(model, cleaned):
    return model.score(cleaned).orderBy("row_seq").collect()


@pytest.fixture(scope="module")
def clients(spark, medium_dir):
    return risk.churn_prediction(spark, medium_dir)


def test_split_holds_out_20_percent_overall_per_label_and_in_first_half(
    spark, medium_dir
):
    rows = risk.train_test_split(spark, medium_dir).orderBy("row_seq").collect()
    for subset in (
        rows,
        rows[: len(rows) // 2],
        *([row for row in rows if row.label == label] for label in (0, 1)),
    ):
        assert abs(
            sum(row.split == "test" for row in subset) - 0.2 * len(subset)
        ) <= 1 + 2 * math.sqrt(len(subset))


def test_split_by_client_has_no_train_test_overlap(cleaned):
    settings = DEFAULT_POLICY.overridden({"model": {"split_key": "client_id"}}).model
    examples = build_training_set(with_indicators(cleaned), settings)
    client_splits = (
        with_split(examples, settings).select("client_id", "split").distinct()
    )
    assert client_splits.count() == client_splits.select("client_id").distinct().count()


def test_forest_has_expected_hyperparameters_and_feature_importances(spark, medium_dir):
    rows = risk.churn_model_fit(spark, medium_dir).collect()
    importance = {row.feature: row.importance for row in rows}
    assert tuple(importance) == INDICATORS
    assert {(row.trees, row.max_depth) for row in rows} == {(100, 5)}
    assert (
        sum(importance.values()) == pytest.approx(1) and min(importance.values()) >= 0
    )
    assert importance["num_credit_cards"] + importance["current_age"] < 0.15


def test_holdout_metrics_match_manual_counts_and_beat_majority_baseline(
    spark, medium_dir, model, cleaned
):
    metrics = risk.churn_model_accuracy(spark, medium_dir).first()
    examples = with_split(
        risk.churn_training_set(spark, medium_dir), DEFAULT_POLICY.model
    )
    rows = model.forest.with_probability(examples).collect()
    outcomes = Counter(
        (row.probability > 0.5, row.label) for row in rows if row.split == "test"
    )
    assert metrics[:4] == (
        len(rows),
        sum(row.label for row in rows),
        len(rows) - outcomes.total(),
        outcomes.total(),
    )
    assert metrics[4:8] == (
        outcomes[True, 1],
        outcomes[True, 0],
        outcomes[False, 1],
        outcomes[False, 0],
    )
    assert metrics.accuracy_pct >= 97 > metrics.majority_pct


def test_holdout_rows_do_not_leak_into_training(spark, model, cleaned, medium_dir):
    holdout_keys = (
        risk.train_test_split(spark, medium_dir)
        .filter("split = 'test'")
        .select("row_seq")
    )
    train_df = cleaned.join(holdout_keys, "row_seq", "left_anti")
    assert (
        RiskModel.train(train_df).forest.model.featureImportances
        == model.forest.model.featureImportances
    )


def test_scores_cover_all_rows_and_separate_stressed_from_unstressed(scored, cleaned):
    assert len(scored) == cleaned.count()
    assert all(
        0 <= row.churn_probability == round(row.churn_probability, 1) <= 100
        for row in scored
    )
    assert (
        mean(row.churn_probability for row in scored if row.financial_stress_flag) > 60
    )
    assert (
        mean(row.churn_probability for row in scored if not row.financial_stress_flag)
        < 10
    )


def test_null_and_infinite_features_are_imputed_as_zero_for_scoring_only(spark, model):
    df = spark.createDataFrame(
        [(value,) * 7 for value in (0.0, None, math.inf, -math.inf)], list(INDICATORS)
    )
    scored = model.with_churn_probability(df).collect()
    assert len({row.churn_probability for row in scored}) == 1
    assert [row.credit_score for row in scored] == [0, None, math.inf, -math.inf]


def test_training_is_deterministic_regardless_of_partitioning(
    spark, medium_dir, model, cleaned, settings
):
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    for query in (risk.churn_scoring, risk.churn_model_persist):
        actual = query(spark, medium_dir)
        assert_same_frames(actual, model.score(cleaned).select(*actual.columns))


def test_loaded_model_reproduces_feed_scores_using_saved_income_scale(
    spark, medium_dir, model
):
    actual = risk.saved_model_scoring(spark, medium_dir)
    assert_same_frames(
        actual,
        model.score(clean(load_feed(spark, medium_dir), ["feed_seq"])).select(
            *actual.columns
        ),
    )
    features_sql = sql_with_features(
        "cleaned_feed", "(SELECT max(yearly_income) FROM cleaned)"
    )
    sql = f"WITH {CLEANED_SQL}, {CLEANED_FEED_SQL} SELECT {', '.join(actual.columns[:-1])} FROM ({features_sql})"
    assert_matches_sql(actual.drop("churn_probability"), sql, medium_dir)


def test_save_overwrites_existing_model_and_policy(spark, model, cleaned, tmp_path):
    model_overrides = {"trees": 3, "features": ["credit_score", "amount"]}
    policy = DEFAULT_POLICY.overridden({"debt_weight": 10, "model": model_overrides})
    model.save(spark, str(tmp_path))
    RiskModel.train(cleaned, policy).save(spark, str(tmp_path))
    loaded = RiskModel.load(spark, str(tmp_path))
    assert (loaded.policy, loaded.forest.model.getNumTrees, loaded.highest_income) == (
        policy,
        3,
        model.highest_income,
    )


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved risk model"):
        RiskModel.load(spark, str(tmp_path))


def test_train_raises_when_no_row_has_complete_features(spark):
    with pytest.raises(EmptyTrainingSetError, match="training set is empty"):
        RiskModel.train(
            make_df(spark, [make_payment(seq, current_age=None) for seq in range(20)])
        )


@pytest.mark.parametrize(("changes", "probability"), [({}, 0), (STRESSED_PROFILE, 100)])
def test_single_class_training_set_produces_constant_model(spark, changes, probability):
    df = make_df(
        spark, [make_payment(seq, amount=seq + 1.0, **changes) for seq in range(40)]
    )
    model = RiskModel.train(df)
    assert {row.churn_probability for row in model.score(df).collect()} == {probability}
    assert {row[1:] for row in model.forest.importances(spark).collect()} == {
        (0, 100, 0)
    }


def test_duplicate_examples_are_weighted_by_count(spark):
    examples = spark.range(200_000).select(
        F.lit(1).alias("x"), (F.col("id") < 2).cast("int").alias("label")
    )
    forest = ForestModel.fit(
        examples.withColumn("y", F.monotonically_increasing_id() % 50),
        ModelSettings(("x", "y")),
    )
    scored = forest.with_probability(
        spark.range(50).select(F.lit(1).alias("x"), F.col("id").alias("y"))
    )
    assert 0 < max(row.probability for row in scored.collect()) < 0.1


def test_fit_checkpoints_only_vectors_and_labels_preserving_partitioning_and_order(
    spark, monkeypatch
):
    examples = spark.range(500).selectExpr(
        "id", "md5(string(id)) AS client_id", "id % 7 AS x", "id % 2 AS label"
    )
    full_df = repartition_deterministically(examples, examples.columns, 500).select(
        "*", F.spark_partition_id().alias("part")
    )
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append(checkpointed(df))
        return checkpoints[-1]

    monkeypatch.setattr("cardpulse.models.examples.checkpointed", checkpoint_spy)
    ForestModel.fit(examples, ModelSettings(("x",)))
    assert [len(df.columns) for df in checkpoints] == [2]
    actual = checkpoints[0].select("*", F.spark_partition_id()).collect()
    expected = [([row.x], row.label, row.part) for row in full_df.collect()]
    assert [
        (list(vector), label, partition_id) for vector, label, partition_id in actual
    ] == expected


def test_scoring_works_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("id")).collect()
    df = make_df(session, [make_payment(seq) for seq in range(20)])
    assert len(RiskModel.train(df).score(df).collect()) == 20


def test_client_table_matches_manual_rollup(clients, scored):
    expected = group_by_client(scored)
    rows = clients.collect()
    assert sorted(row.client_id for row in rows) == sorted(expected)
    assert rows == sorted(rows, key=lambda row: (-row.churn_probability, row.client_id))
    for row in rows:
        payments = expected[row.client_id]
        non_null = {
            name: [p[name] for p in payments if p[name] is not None]
            for name in payments[0].asDict()
        }
        attributes = ("merchant_city", "current_age", "yearly_income", "credit_score")
        first_values = [next(iter(non_null[name]), None) for name in attributes]
        scores = non_null["financial_health_score"]
        assert list(row[1:5]) == first_values
        assert row.health_score == (
            pytest.approx(mean(scores), abs=0.005001) if scores else None
        )
        assert row.churn_probability == pytest.approx(
            mean(non_null["churn_probability"]), abs=0.005001
        )
        assert row.churn_risk_label == label_of(row.churn_probability)


@pytest.mark.parametrize("query", [risk.churn_client_rollup, risk.churn_risk_label])
def test_client_views_match_published_table(spark, medium_dir, clients, query):
    view = query(spark, medium_dir)
    assert_same_frames(view, clients.select(*view.columns))


def test_overview_summarises_client_table(spark, medium_dir, clients):
    probabilities = [row.churn_probability for row in clients.collect()]
    labels = Counter(map(label_of, probabilities))
    overview = risk.churn_overview(spark, medium_dir).first()
    assert overview[:5] == (
        len(probabilities),
        *(labels[name] for name in RISK_LABELS.labels),
    )
    assert overview[5:] == (
        pytest.approx(mean(probabilities), abs=0.005001),
        max(probabilities),
    )
    assert risk.churn_risk_counts(spark, medium_dir).collect() == [
        (labels["Critical Risk"], labels["High Risk"])
    ]


def test_churn_job_saves_model_that_reproduces_reported_metrics(
    spark, awkward_dir, tmp_path
):
    cleaned = cleaned_payments(spark, awkward_dir)
    tables = run_churn_prediction(load_portfolio(spark, awkward_dir), str(tmp_path))
    assert_same_frames(
        tables["accuracy"],
        RiskModel.load(spark, str(tmp_path / "model")).accuracy(cleaned),
    )
    assert tables["accuracy"].first().accuracy_pct >= 97
    assert (
        tables["risk_overview"].first().clients
        == cleaned.select("client_id").dropna().distinct().count()
    )


def test_stream_scoring_matches_batch_scoring(spark, awkward_dir):
    expected = group_by_client(risk.saved_model_scoring(spark, awkward_dir).collect())
    rows = live.stream_churn_scoring(spark, awkward_dir).collect()
    assert sorted(row.client_id for row in rows) == sorted(expected)
    for row in rows:
        payments = expected[row.client_id]
        assert (row.row_count, row.stressed_rows) == (
            len(payments),
            sum(p.financial_stress_flag for p in payments),
        )
        assert row.churn_probability == pytest.approx(
            mean(p.churn_probability for p in payments), abs=0.005001
        )
        assert row.churn_risk_label == label_of(row.churn_probability)
