"""Tests that job results are unchanged when the executor loses its shuffle output and cache between actions."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from cardpulse.config import DEFAULT_POLICY
from cardpulse.plans.daily_report import read_report_metrics, run_daily_report
from cardpulse.queries.inputs import REPORT_TIME, restored_csv_folder
from tests.compare import assert_same_frames

SMALL_FOREST_POLICY = DEFAULT_POLICY.overridden({"model": {"trees": 10}})


@pytest.fixture
def start_losing_data(spark, monkeypatch):
    """Return a function that enables simulated executor loss.

    Once it is called, every collect, checkpoint and save first drops all shuffle output and cached partitions.
    The function returns a list that accumulates the dropped partitions.
    """
    spark_context = spark.sparkContext._jsc.sc()
    lost_partitions = []
    spark_env = spark_context.env()

    def iter_cached_blocks():
        for rdd_info in spark_context.getRDDStorageInfo():
            for partition_id in range(rdd_info.numPartitions()):
                block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(
                    rdd_info.id(), partition_id
                )
                if spark_env.blockManager().getStatus(block_id).isDefined():
                    yield block_id

    def inject_executor_loss(action):
        def wrapper(*args, **kwargs):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for block_id in iter_cached_blocks():
                spark_env.blockManager().removeBlock(block_id, True)
                lost_partitions.append(block_id)
            return action(*args, **kwargs)

        return wrapper

    def patch_actions():
        for cls, method_name in (
            (DataFrame, "collect"),
            (DataFrame, "checkpoint"),
            (DataFrameWriter, "save"),
        ):
            monkeypatch.setattr(
                cls, method_name, inject_executor_loss(getattr(cls, method_name))
            )
        return lost_partitions

    return patch_actions


def test_daily_report_from_csv_recovers_from_executor_loss(
    spark, awkward_dir, tmp_path, start_losing_data, monkeypatch
):
    baseline_dir = str(tmp_path / "calm")
    recovered_dir = str(tmp_path / "troubled")
    with restored_csv_folder(spark, awkward_dir) as csv_dir:
        expected = run_daily_report(
            spark, csv_dir, baseline_dir, REPORT_TIME, policy=SMALL_FOREST_POLICY
        )
        monkeypatch.setattr("cardpulse.session.MAX_CONCURRENT_ACTIONS", 1)
        lost_partitions = start_losing_data()
        report = run_daily_report(
            spark, csv_dir, recovered_dir, REPORT_TIME, policy=SMALL_FOREST_POLICY
        )

    assert lost_partitions
    assert read_report_metrics(spark, recovered_dir) == read_report_metrics(
        spark, baseline_dir
    )
    for name, expected_df in expected.items():
        assert_same_frames(report[name], expected_df)
