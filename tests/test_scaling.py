"""Tests that query plans scale: no Python UDFs, no Cartesian products, pruned scans and balanced shuffles."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import profile_history, skew
from cardpulse.operators.anomalies import client_amount_outliers
from cardpulse.operators.cleaning import removed_rows
from cardpulse.queries import (
    anomalies,
    cleaning,
    dashboard,
    deliveries,
    estimates,
    monitoring,
    profiling,
    reports,
    risk,
)
from cardpulse.queries.inputs import get_extract_path, load_portfolio
from cardpulse.session import cached, get_shuffle_settings
from cardpulse.sources import workspace
from cardpulse.sources.filesystem import total_bytes
from cardpulse.sources.tables import write_tables
from tests.samples import STRESSED_PROFILE, make_df, make_payment

NUM_ROWS = 60_000
NUM_PARTITIONS = 16


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Skewed data: a third of the rows share a transaction ID; another third share a client, city, month and amount."""
    data_dir = tmp_path_factory.mktemp("skewed")
    row_id = F.col("id")
    template = make_df(spark, [make_payment(0, **STRESSED_PROFILE)])
    df = spark.range(NUM_ROWS, numPartitions=4).select(
        "id", template.select(F.struct("*")).scalar().alias("row")
    )

    def make_skewed_column(hot_value, default):
        return F.when(row_id % 3 == 1, hot_value).otherwise(default)

    extract = df.select("id", "row.*").withColumns(
        {
            "row_seq": row_id,
            "transaction_id": F.when(row_id % 3 == 0, "PENDING").otherwise(
                row_id.cast("string")
            ),
            "client_id": make_skewed_column(
                "POOLED", F.floor(row_id / 9).cast("string")
            ),
            "merchant_city": make_skewed_column(
                "Capital", (row_id % 50).cast("string")
            ),
            "date": F.col("date")
            + F.make_dt_interval(make_skewed_column(0, row_id % 900).cast("int")),
            "amount": make_skewed_column(499.0, row_id / 100),
        }
    )
    extract.drop("id").write.parquet(str(data_dir / "card_transactions.parquet"))
    feed = extract.withColumnRenamed("row_seq", "feed_seq").withColumn(
        "delivery_date", F.col("date").cast("date")
    )
    feed.drop("id").write.parquet(str(data_dir / "transaction_feed.parquet"))
    return str(data_dir)


def collect_plan_nodes(df):
    """Execute a DataFrame and return its physical plan nodes, including those of subqueries."""

    def walk_plan(node):
        yield node
        for children in (node.children(), node.subqueries()):
            for index in range(children.size()):
                yield from walk_plan(children.apply(index))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk_plan(execution.executedPlan()))


def rows_per_partition(exchange):
    return [
        len(partition) for partition in exchange.execute().toJavaRDD().glom().collect()
    ]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_transactions,
        cleaning.quality_report,
        cleaning.duplicate_id_conflicts,
        anomalies.txn_anomaly,
        anomalies.client_amount_outliers,
        anomalies.at_risk_alerts,
        anomalies.stress_spells,
        anomalies.overspending_alerts,
        anomalies.stress_scenarios,
        estimates.approx_unique_clients,
        estimates.approx_frequent_values,
        reports.kpi_values,
        reports.city_performance,
        reports.income_segments,
        profiling.dataset_overview,
        profiling.describe_columns,
        profiling.histograms,
        dashboard.dashboard_cube,
        dashboard.top_savers_per_city,
        dashboard.client_profiles,
        dashboard.health_tier_migration,
        dashboard.retention_cohorts,
        deliveries.alert_changes,
        monitoring.feature_drift,
        risk.churn_client_rollup,
    ],
    ids=lambda query: query.__name__,
)
def test_hot_keys_do_not_skew_shuffle_partitions(spark, skewed_dir, settings, query):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        }
    )
    for node in collect_plan_nodes(query(spark, skewed_dir)):
        assert not re.search("Python|Pandas|Cartesian|NestedLoop", node.nodeName())
        if node.nodeName() == "Exchange":
            assert (
                max(rows_per_partition(node), default=0) < 2 * NUM_ROWS / NUM_PARTITIONS
            ), node.simpleString(10)


@pytest.mark.parametrize("operator", [removed_rows, client_amount_outliers])
def test_hot_key_rows_are_not_shuffled(spark, skewed_dir, settings, operator):
    settings({"spark.sql.adaptive.enabled": "false"})
    nodes = collect_plan_nodes(
        operator(spark.read.parquet(f"{skewed_dir}/card_transactions.parquet"))
    )
    assert (
        max(
            sum(rows_per_partition(node))
            for node in nodes
            if node.nodeName() == "Exchange"
        )
        <= NUM_ROWS * 2 / 3 + 4
    )


def test_report_uses_single_scan_with_column_pruning(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        r"ReadSchema: struct<(.*?)>",
        plan_text(reports.income_segments(spark, small_dir)),
    )
    assert [re.findall(r"(\w+):", scan) for scan in scans] == [
        [
            "row_seq",
            "transaction_id",
            "client_id",
            "amount",
            "yearly_income",
            "total_debt",
            "credit_score",
        ]
    ]


def test_enrichment_uses_one_scan_and_one_shuffle_with_precomputed_stats(
    spark, small_dir
):
    plan = plan_text(load_portfolio(spark, small_dir).enriched())
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_hot_client_does_not_skew_profile_history_partitions(
    spark, skewed_dir, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        }
    )
    monkeypatch.setattr(profile_history, "checkpointed", lambda df: df)
    overrides = {
        "date": F.col("date") + F.make_dt_interval(mins="row_seq"),
        "credit_score": F.col("row_seq") % 7,
    }
    payments = spark.read.parquet(
        f"{skewed_dir}/card_transactions.parquet"
    ).withColumns(overrides)
    for node in collect_plan_nodes(
        profile_history.build_profile_versions(payments, ["row_seq"])
    ):
        if node.nodeName() == "Exchange":
            assert max(rows_per_partition(node)) < 2 * NUM_ROWS / NUM_PARTITIONS


def test_cube_partition_count_scales_with_client_count(
    spark, skewed_dir, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        }
    )
    monkeypatch.setattr(
        "cardpulse.operators.dashboard._FANNED_ROWS_PER_TASK", 3_200, raising=False
    )
    monkeypatch.setattr(
        "cardpulse.operators.dashboard.checkpointed", lambda df: df, raising=False
    )
    nodes = collect_plan_nodes(dashboard.dashboard_cube(spark, skewed_dir))
    max_rows = {
        node.simpleString(10): max(rows_per_partition(node))
        for node in nodes
        if node.nodeName() == "Exchange"
    }
    (client_shuffle_max,) = (
        count
        for name, count in max_rows.items()
        if re.search(r"\(client_id#\d+, \d+\)", name)
    )
    assert client_shuffle_max * 16 < 2 * 3_200
    assert max(max_rows.values()) < 2 * NUM_ROWS / NUM_PARTITIONS


def test_cube_aggregation_partition_count_scales_with_input_size(
    spark, skewed_dir, settings, monkeypatch
):
    partition_counts = []

    def checkpoint_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return workspace.checkpointed(df)

    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"})
    bytes_per_task = total_bytes(spark, get_extract_path(skewed_dir)) // 40
    monkeypatch.setattr(
        "cardpulse.session._INPUT_BYTES_PER_SMALL_TASK", bytes_per_task, raising=False
    )
    monkeypatch.setattr("cardpulse.operators.dashboard.checkpointed", checkpoint_spy)
    dashboard.dashboard_cube(spark, skewed_dir)
    assert partition_counts == [40]
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_quantile_search_scans_payments_once(spark, small_dir, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = plan_text(anomalies.iqr_fence(spark, small_dir))
    assert plan.count("FileScan") == 1 and "percentile" not in plan


def test_find_hot_keys_applies_frequency_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_SHARE", 0.3)
    df = spark.range(10_000).select(
        F.when(F.col("id") >= 4_000, F.col("id") % 3).alias("key")
    )
    assert skew.find_hot_keys(df, ["key"]).collect() == [(None,)]


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    assert skew.fits_broadcast(spark.range(100))
    assert not skew.fits_broadcast(spark.range(1).select(F.repeat(F.lit("x"), 20_000)))


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(skew.FILTER_WORDS, 0), (128, 1_000), (1, 19_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_strangers
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    df = spark.range(20_000).select(
        "id", F.nullif("id", F.lit(0)).cast("string").alias("key")
    )
    matched_ids = {
        row.id
        for row in skew.bloom_semi_join(df, df.where("id < 1000"), ["key"]).collect()
    }
    assert (
        matched_ids >= set(range(1_000)) and len(matched_ids) <= 1_000 + most_strangers
    )


def test_small_cached_result_is_coalesced(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    with cached(spark.range(100).groupBy(F.col("id") % 50).count()) as counts:
        assert (
            counts.count() == 50 and counts.select("count").rdd.getNumPartitions() == 1
        )


def test_shuffle_partitions_scale_with_input_unless_configured(spark, settings):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configs = [
        get_shuffle_settings(spark, input_bytes)
        for input_bytes in (2**20, 2**40, 100 * 2**40)
    ]
    assert configs == [{}, {conf_key: "16384"}, {conf_key: "200000"}]
    settings({conf_key: "50"})
    assert get_shuffle_settings(spark, 2**40) == {}


def test_csv_export_uses_multiple_tasks_per_core(spark, many_files, tmp_path):
    exported_df = write_tables({"copy": many_files}, str(tmp_path), "csv")["copy"]
    assert sorted(row.amount for row in exported_df.collect()) == list(range(10_000))
    assert len(exported_df.inputFiles()) > 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "of another job").mkdir()
    with workspace.staged(spark.range(5), "numbers") as staged_df:
        assert staged_df.count() == 5 and all(
            str(tmp_path) in path for path in staged_df.inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]
