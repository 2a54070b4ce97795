"""Tests that streaming results are independent of micro-batch boundaries, arrival order and mid-batch failures."""

import os
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardpulse.incremental.batches import BatchTable
from cardpulse.queries import anomalies, csv, live
from cardpulse.queries.inputs import load_archived_lines
from cardpulse.schema import FEED_COLUMNS
from cardpulse.sources.csv_files import restore_csv_files
from cardpulse.streaming.alerts import LargePayments, StressAlerts
from cardpulse.streaming.cleaning import CleanFeed, QualityCounts
from cardpulse.streaming.ingest import CsvIngest
from cardpulse.streaming.volume import CityDailyVolume
from tests.compare import assert_matches_sql
from tests.samples import (
    STRESSED_PROFILE,
    make_arrow_table,
    edge_case_feed,
    make_feed_row,
)


def write_delivery(inbox, rows):
    """Write a delivery to the inbox with the latest modification time, so it is processed after existing files."""
    file_index = len(list(inbox.iterdir()))
    staging_path = inbox / ".landing"
    pq.write_table(make_arrow_table(rows, FEED_COLUMNS), staging_path)
    os.utime(staging_path, (time.time() + file_index,) * 2)
    staging_path.rename(inbox / f"{file_index}.parquet")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def backwards_inbox(inbox):
    """The edge-case feed in four out-of-order deliveries: half the rows in descending sequence order, then the rest."""
    rows = edge_case_feed()
    descending_rows = sorted(rows[::2], key=lambda row: -row["feed_seq"])
    for delivery in (
        descending_rows[:1],
        descending_rows[1:400],
        descending_rows[400:],
        rows[1::2],
    ):
        write_delivery(inbox, delivery)
    return str(inbox)


def run_with_crash_and_restart(make_job, inbox, monkeypatch, files_per_batch=1):
    """Crash after the first table write of batch 2, before the checkpoint commit, then resume with a new job."""
    original_write = BatchTable.write

    def write_and_crash(table, batch_id, *args, **kwargs):
        original_write(table, batch_id, *args, **kwargs)
        if batch_id == 2:
            raise OSError("Simulated outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Simulated outage"
    ):
        patch.setattr(BatchTable, "write", write_and_crash)
        make_job().start(inbox, files_per_batch=files_per_batch).awaitTermination()
    make_job().start(inbox, files_per_batch=files_per_batch).awaitTermination()
    return make_job()


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (CleanFeed, live.CLEAN_FEED_SQL),
        (QualityCounts, live.FEED_QUALITY_COUNTS_SQL),
        (StressAlerts, live.FEED_STRESS_ALERTS_SQL),
        (CityDailyVolume, live.CITY_DAILY_VOLUME_SQL),
    ],
    ids=["clean", "quality", "stress", "volume"],
)
def test_out_of_order_feed_with_crash(
    spark, awkward_dir, backwards_inbox, tmp_path, monkeypatch, job_type, sql
):
    job = run_with_crash_and_restart(
        lambda: job_type(spark, str(tmp_path / "job")), backwards_inbox, monkeypatch
    )
    assert_matches_sql(job.read(), sql, awkward_dir)


def test_large_payment_alerts_once_across_batches_and_restarts(
    spark, awkward_dir, backwards_inbox, inbox, tmp_path
):
    job = LargePayments(
        spark,
        str(tmp_path / "job"),
        anomalies.iqr_fence(spark, awkward_dir).first().upper_fence,
    )
    job.start(backwards_inbox, files_per_batch=2).awaitTermination()
    write_delivery(inbox, edge_case_feed())
    job.start(backwards_inbox).awaitTermination()
    assert_matches_sql(job.read(), live.LARGE_FEED_PAYMENTS_SQL, awkward_dir)


def test_no_large_payment_alerts_when_fence_is_none(spark, backwards_inbox, tmp_path):
    job = LargePayments(spark, str(tmp_path / "job"), None)
    job.start(backwards_inbox).awaitTermination()
    assert job.read().isEmpty()


def test_csv_files_are_ingested_exactly_once_despite_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    restore_csv_files(load_archived_lines(spark, awkward_dir), str(tmp_path / "files"))
    job = run_with_crash_and_restart(
        lambda: CsvIngest(spark, str(tmp_path / "job")),
        str(tmp_path / "files"),
        monkeypatch,
        3,
    )
    assert_matches_sql(job.read(), csv.FILE_RECEIPTS_SQL, awkward_dir)
    assert_matches_sql(
        job.payments.read().drop("line_no"), csv.CSV_INGEST_SQL, awkward_dir
    )
    rejects = job.quarantine.read().select(
        "file_name", "line_text", "reason", "bad_column"
    )
    assert_matches_sql(
        rejects, f"SELECT * EXCLUDE (line_no) FROM ({csv.CSV_REJECTS_SQL})", awkward_dir
    )


def test_running_job_emits_updates_and_retracts_stress_alert(spark, inbox, tmp_path):
    job = StressAlerts(spark, str(tmp_path / "job"))
    query = job.start(str(inbox), interval="100 milliseconds", state_partitions=2)

    def process_and_get_alerts(row):
        write_delivery(inbox, [row])
        query.processAllAvailable()
        return job.read().select("stressed_rows", "still_stressed").collect()

    try:
        assert process_and_get_alerts(make_feed_row(5, **STRESSED_PROFILE)) == [
            (1, True)
        ]
        assert process_and_get_alerts(make_feed_row(6)) == [(1, False)]
        assert (
            process_and_get_alerts(make_feed_row(4, transaction_id="F5", amount=None))
            == []
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "job_type",
    [CleanFeed, QualityCounts, CityDailyVolume, partial(LargePayments, fence=1.0)],
)
def test_duplicates_are_partially_aggregated_before_state_store(
    spark, inbox, tmp_path, job_type
):
    write_delivery(inbox, [make_feed_row(1)] * 20_000)
    job = job_type(spark, str(tmp_path / "job"))
    query = job.start(str(inbox), state_partitions=2)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StreamingDeduplicate" not in plan and "partial_min" in plan
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 2
    assert job.read().count() == 1
