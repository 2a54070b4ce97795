"""Tests for filtering Parquet rows by location without a shuffle and counting clients for all bands at once."""

import pytest

from cardpulse.config import DEFAULT_POLICY
from cardpulse.operators import places, segments, skew
from cardpulse.operators.cleaning import clean
from cardpulse.operators.portfolio import Portfolio
from cardpulse.plans import daily_report
from cardpulse.queries.inputs import REPORT_TIME, load_raw_payments
from cardpulse.sources.tables import write_partitioned, write_table
from tests.compare import assert_same_frames


def test_filter_by_row_location_spans_files_row_groups_and_bitmaps(
    spark, tmp_path, monkeypatch
):
    stored_df = write_table(
        spark.range(150_000, numPartitions=2),
        str(tmp_path),
        "ids",
        **{"parquet.block.size": "50000"},
    )
    locations_df = places.with_row_location(stored_df).filter("id % 7 = 0")
    assert sorted(
        row.id
        for row in places.filter_by_row_location(stored_df, locations_df).collect()
    ) == list(range(0, 150_000, 7))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    assert places.filter_by_row_location(stored_df, locations_df) is None


def test_detail_table_from_parquet_extract_is_written_without_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_partitioned(df, *args)

    monkeypatch.setattr(daily_report, "write_partitioned", capture_plan_and_write)
    raw_df = load_raw_payments(spark, awkward_dir)
    policy = DEFAULT_POLICY.overridden({"model": {"trees": 3}})
    write_table(
        raw_df.union(raw_df).repartition(spark.sparkContext.defaultParallelism),
        str(tmp_path),
        "twice",
    )
    report = daily_report.run_daily_report(
        spark,
        str(tmp_path / "twice"),
        str(tmp_path / "report"),
        REPORT_TIME,
        "parquet",
        policy=policy,
    )
    assert ["hashpartitioning(transaction_id" in plan for plan in plans] == [False]
    assert_same_frames(
        report[daily_report.DETAIL_TABLE].select(*raw_df.columns), clean(raw_df)
    )


def test_precomputed_client_counts_match_per_report_counts(spark, awkward_dir):
    one_year_bands = {
        "edges": list(range(71)),
        "labels": [f"aged {age}" for age in range(1, 71)],
    }
    policy = DEFAULT_POLICY.overridden({"age_groups": one_year_bands})
    features_df = (
        Portfolio(load_raw_payments(spark, awkward_dir), policy)
        .featured()
        .localCheckpoint()
    )
    client_counts = segments.count_clients_per_band(features_df, policy)
    for build_report in (
        segments.income_segments,
        segments.credit_analysis,
        segments.age_group_analysis,
        segments.health_distribution,
        segments.savings_segments,
    ):
        assert_same_frames(
            build_report(features_df, policy, client_counts),
            build_report(features_df, policy),
        )
