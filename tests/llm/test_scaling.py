"""Scalability and fault tolerance tests for the corpus operators."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardpulse.llm import queries
from cardpulse.llm.frames import salted_join
from tests.test_lost_executor import start_losing_data
from tests.test_scaling import collect_plan_nodes, plan_text, rows_per_partition

__all__ = ["start_losing_data"]


@pytest.mark.parametrize(
    ("report", "python_steps"),
    [
        (queries.secret_scan, 1),
        (queries.license_scan, 0),
        (queries.decontamination, 1),
        (queries.quality_rules, 0),
    ],
)
def test_report_scans_once_without_shuffle_even_when_filtered(
    spark, small_dir, report, python_steps
):
    result_df = report(spark, small_dir)
    plan = plan_text(result_df.filter(F.col(result_df.columns[1]) > 0))
    assert (plan.count("FileScan"), plan.count("EvalPython")) == (1, python_steps)
    assert not re.search(r"\bExchange", plan)


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(10).selectExpr("id AS key", "id * 2 AS value"),
        "key",
        "id",
        "left",
    )
    assert dict(joined_df.groupBy("value").count().collect()) == {
        2: 10_001,
        8: 1,
        14: 1,
        None: 19_997,
    }
    exchanges = [
        node for node in collect_plan_nodes(joined_df) if node.nodeName() == "Exchange"
    ]
    assert max(max(rows_per_partition(exchange)) for exchange in exchanges) < 2_500


def test_pipeline_recovers_from_losing_all_executor_data_between_steps(
    spark, small_dir, start_losing_data
):
    expected = sorted(corpus_pipeline.run(spark, small_dir).collect())
    start_losing_data()
    assert sorted(corpus_pipeline.run(spark, small_dir).collect()) == expected
