"""Tests that incremental loads match a full rebuild when deliveries are split, reordered, replayed or interrupted."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardpulse.incremental.batches import AggregateTable, BatchTable, KeyedTable
from cardpulse.incremental.ledger import IndexedLedger
from cardpulse.incremental.views import (
    HealthScores,
    LatestProfiles,
    MonthlyTrend,
    ProfileHistory,
)
from cardpulse.operators import skew
from cardpulse.operators.cleaning import EXTRACT, FEED, MERGED_ORDER, with_origin
from cardpulse.operators.features import with_health_score
from cardpulse.plans.deliveries import PaymentStore
from cardpulse.queries import deliveries
from cardpulse.queries.inputs import FEED_END, load_raw_payments, load_feed
from cardpulse.schema import FEED_COLUMNS
from cardpulse.sources.feed import split_by_delivery_period
from tests.compare import assert_matches_sql, assert_same_frames
from tests.samples import make_feed_row, make_df, make_payment
from tests.test_scaling import collect_plan_nodes, rows_per_partition


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture
def views(spark, tmp_path):
    store_dir = str(tmp_path)
    profiles = LatestProfiles(spark, store_dir, FEED_END)
    history = ProfileHistory(spark, store_dir, FEED_END)
    return (
        profiles,
        MonthlyTrend(spark, store_dir),
        HealthScores(spark, store_dir),
        history,
    )


@pytest.fixture
def store(spark, tmp_path, views):
    return PaymentStore(spark, str(tmp_path), views)


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_BROADCAST_BYTES": 0, "FILTER_WORDS": 1}],
    ids=["small", "as if huge"],
)
def test_overlapping_out_of_order_deliveries_match_full_rebuild(
    spark, awkward_dir, store, views, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(skew, name, limit)
    feed_df = load_feed(spark, awkward_dir)
    store.apply_delivery(feed_df.filter("feed_seq > 7000"))
    store.apply_extract(load_raw_payments(spark, awkward_dir))
    store.apply_delivery(feed_df.filter("feed_seq < 9000"))

    profiles, trend, scores, history = views
    assert_matches_sql(store.payments(), deliveries.FEED_MERGE_SQL, awkward_dir)
    assert_matches_sql(profiles.read(), deliveries.LATEST_PROFILES_SQL, awkward_dir)
    assert_matches_sql(
        trend.read(), deliveries.REFRESHED_MONTHLY_TREND_SQL, awkward_dir
    )
    assert_matches_sql(history.read(), deliveries.PROFILE_HISTORY_SQL, awkward_dir)
    columns = ("origin", "seq", "financial_health_score", "health_tier")
    assert_same_frames(
        scores.read().select(*columns),
        with_health_score(store.payments()).select(*columns),
    )


def test_late_arriving_original_retracts_client_month_and_max_income(
    spark, store, views
):
    store.apply_extract(make_df(spark, [make_payment(1)]))
    duplicate = make_feed_row(
        20,
        transaction_id="X",
        client_id="Gone",
        date=datetime(2026, 2, 1),
        yearly_income=9e6,
    )
    store.apply_delivery(make_df(spark, [duplicate], FEED_COLUMNS))
    assert [view.read().count() for view in views] == [2, 2, 2, 2]
    store.apply_delivery(
        make_df(
            spark, [make_feed_row(10, transaction_id="X", amount=0.0)], FEED_COLUMNS
        )
    )
    assert [view.read().count() for view in views] == [1, 1, 1, 1]
    assert views[2].read().first().highest_income == 600_000


def test_delivery_writes_only_changed_rows(spark, store, tmp_path):
    monthly_payments = [
        make_payment(seq, client_id=f"C{seq}", date=datetime(2024, seq, 1))
        for seq in range(1, 13)
    ]
    store.apply_extract(make_df(spark, monthly_payments))
    mtimes_before = get_parquet_mtimes(tmp_path)
    late_row = make_feed_row(1, client_id="C3", date=datetime(2024, 3, 9))
    duplicate = make_feed_row(2, transaction_id="T5")
    delivery_df = make_df(spark, [late_row, duplicate], FEED_COLUMNS)
    store.apply_delivery(delivery_df)
    store.apply_delivery(delivery_df)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    for table in ("payments", "client_profiles", "monthly_trend", "health_scores"):
        assert [
            BatchTable(spark, f"{tmp_path}/{table}").batch(batch_id).count()
            for batch_id in range(3)
        ] == [12, 1, 0]


def test_merge_does_not_shuffle_stored_ids(spark, tmp_path, settings, monkeypatch):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.shuffle.partitions": "23"})
    ledger = IndexedLedger(
        spark, str(tmp_path / "rows"), str(tmp_path / "the ids"), MERGED_ORDER
    )
    for batch_id in range(2):
        ledger.merge(
            batch_id,
            with_origin(
                make_df(
                    spark, [make_payment(2 * seq + batch_id) for seq in range(500)]
                ),
                EXTRACT,
            ),
        )
    written_dfs = []
    monkeypatch.setattr(
        BatchTable, "write", lambda table, batch_id, df: written_dfs.append(df)
    )
    delivery = [
        make_feed_row(1),
        make_feed_row(2, transaction_id="T6"),
        make_feed_row(3, transaction_id="T7"),
    ]
    ledger.merge(2, with_origin(make_df(spark, delivery, FEED_COLUMNS), FEED))

    exchanges = [
        node
        for node in collect_plan_nodes(written_dfs[0])
        if node.nodeName() == "Exchange"
    ]
    assert max(sum(rows_per_partition(node)) for node in exchanges) == len(delivery)
    assert [row.transaction_id for row in written_dfs[0].collect()] == ["F1"]
    assert spark.catalog.listTables() == []


def test_monthly_trend_scans_only_affected_months(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    store = PaymentStore(spark, str(tmp_path), [MonthlyTrend(spark, str(tmp_path))])
    written_dfs = []
    store.apply_extract(
        make_df(
            spark,
            [make_payment(seq, date=datetime(2024, seq, 1)) for seq in range(1, 13)],
        )
    )
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, batch_id, df, cleared: written_dfs.append(df),
    )
    store.apply_delivery(
        make_df(spark, [make_feed_row(1, date=datetime(2024, 3, 9))], FEED_COLUMNS)
    )

    (scan,) = (
        node
        for node in collect_plan_nodes(written_dfs[0])
        if re.match("Scan", node.nodeName())
    )
    assert scan.metrics().apply("numFiles").value() == 2


def test_compaction_preserves_results_and_supersedes_old_batches(
    spark, awkward_dir, tmp_path
):
    feed_df = load_feed(spark, awkward_dir)
    trend = MonthlyTrend(spark, str(tmp_path))
    store = PaymentStore(spark, str(tmp_path), [trend])
    store.apply_delivery(feed_df.filter("feed_seq > 7000"))
    store.apply_extract(load_raw_payments(spark, awkward_dir))
    uncompacted_df = store.payments()
    store.compact()
    store.compact()
    assert_same_frames(store.payments(), uncompacted_df)

    store.apply_delivery(feed_df.filter("feed_seq < 9000"))
    assert_matches_sql(store.payments(), deliveries.FEED_MERGE_SQL, awkward_dir)
    assert_matches_sql(
        trend.read(), deliveries.REFRESHED_MONTHLY_TREND_SQL, awkward_dir
    )
    assert {
        re.search("batch=([^/]*)", path)[1] for path in store.payments().inputFiles()
    } == {"1-compacted", "2"}


def test_late_arriving_payments_split_and_merge_profile_versions(spark, tmp_path):
    def january(day):
        return datetime(2025, 1, day)

    def collect_versions():
        return (
            history.read()
            .orderBy("valid_from")
            .select("valid_from", "valid_to", "credit_score")
            .collect()
        )

    history = ProfileHistory(spark, str(tmp_path), FEED_END)
    store = PaymentStore(spark, str(tmp_path), [history])
    scores = {2: None, 4: 600, 8: 600, 9: None, 12: 700}
    store.apply_extract(
        make_df(
            spark,
            [
                make_payment(day, date=january(day), credit_score=score)
                for day, score in scores.items()
            ],
        )
    )
    assert collect_versions() == [
        (january(2), january(4), None),
        (january(4), january(12), 600),
        (january(12), None, 700),
    ]

    late_rows = [
        make_feed_row(1, date=january(6), credit_score=650),
        make_feed_row(2, date=january(12), credit_score=600),
    ]
    store.apply_delivery(make_df(spark, late_rows, FEED_COLUMNS))
    assert collect_versions() == [
        (january(2), january(4), None),
        (january(4), january(6), 600),
        (january(6), january(8), 650),
        (january(8), None, 600),
    ]


def test_stale_view_catches_up_after_interrupted_run(spark, store, views, tmp_path):
    store.apply_extract(make_df(spark, [make_payment(1)]))
    PaymentStore(spark, str(tmp_path)).apply_delivery(
        make_df(spark, [make_feed_row(1)], FEED_COLUMNS)
    )
    store.apply_delivery(
        make_df(spark, [make_feed_row(1), make_feed_row(2)], FEED_COLUMNS)
    )
    assert views[0].read().select("row_count", "total_value").collect() == [(3, 300)]


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(0, spark.range(2))
    spark.range(100, 200).write.parquet(f"{tmp_path}/batch=1")
    assert (table.next_batch(), table.read().count()) == (1, 2)
    table.write(1, spark.range(2, 3))
    assert sorted(
        row.id for row in BatchTable(spark, str(tmp_path)).read().collect()
    ) == [0, 1, 2]


def test_out_of_sequence_batch_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="expects batch 0, not 5"):
        BatchTable(spark, str(tmp_path)).write(5, spark.range(1))


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=3)
    expected = {}
    for batch_id in range(8):
        updates_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS v"
        )
        table.upsert(
            batch_id, updates_df, cleared=spark.range(batch_id - 1, batch_id + 1)
        )
        expected.pop(batch_id - 1, None)
        expected |= {batch_id: batch_id, batch_id + 1: batch_id}
        assert dict(table.read().collect()) == expected
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=6",
        "batch=7",
    }


def test_aggregate_table_sums_values_since_key_was_last_cleared(spark, tmp_path):
    table, expected = (
        AggregateTable(spark, str(tmp_path), ["id"], {"v": F.sum}, snapshot_every=3),
        {},
    )
    for batch_id in range(8):
        cleared_key = batch_id * 3 % 5
        updates_df = spark.range(batch_id % 3, 4).selectExpr(
            "id", f"{batch_id + 1} AS v"
        )
        table.upsert(
            batch_id,
            table.combined(updates_df),
            cleared=spark.range(cleared_key, cleared_key + 1),
        )
        expected.pop(cleared_key, None)
        expected |= {
            key: expected.get(key, 0) + batch_id + 1 for key in range(batch_id % 3, 4)
        }
        assert dict(table.read().collect()) == expected


@pytest.mark.parametrize("periods", [1, 3, 25])
def test_split_by_delivery_period_preserves_row_count(spark, awkward_dir, periods):
    feed_df = load_feed(spark, awkward_dir)
    assert (
        sum(
            period_df.count()
            for period_df in split_by_delivery_period(feed_df, periods)
        )
        == feed_df.count()
    )
