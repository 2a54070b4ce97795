"""Tests for cleaning invariants and the data quality audit."""

import math

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import profiling, quality, skew
from cardpulse.operators.anomalies import enrich
from cardpulse.operators.cleaning import (
    clean,
    clean_stored,
    get_max_after_cleaning,
    removed_rows,
)
from cardpulse.queries.inputs import REPORT_TIME, load_raw_payments
from cardpulse.sources.tables import write_table
from tests.compare import assert_same_frames
from tests.samples import make_df, make_payment


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return load_raw_payments(spark, awkward_dir)


def test_clean_is_idempotent(raw):
    assert_same_frames(clean(clean(raw)), clean(raw))


def test_clean_is_independent_of_row_order(raw):
    assert_same_frames(
        clean(raw.repartition(7).sortWithinPartitions(F.desc("row_seq"))), clean(raw)
    )


def test_every_row_is_either_kept_or_removed(raw):
    assert_same_frames(
        clean(raw).select("row_seq").union(removed_rows(raw).select("row_seq")),
        raw.select("row_seq"),
    )


def test_flagged_row_totals_match_quality_counts(raw):
    flags = ("invalid_credit_score", "future_date", "null_cells")
    sums = (
        quality.get_flagged_rows(raw, REPORT_TIME)
        .agg(*(F.sum(F.col(name).cast("int")) for name in flags))
        .first()
    )
    counts = quality.compute_quality_counts(raw, REPORT_TIME).first()
    assert tuple(sums) == (
        counts.invalid_credit_scores,
        counts.future_dates,
        counts.null_cells,
    )


def test_valid_extract_reports_only_null_check_and_totals(spark):
    report = quality.build_quality_report(
        make_df(spark, [make_payment(1)]), REPORT_TIME
    )
    assert report.collect() == [
        ("null_cells", "CLEAN", 0),
        ("rows_removed", "TOTAL", 0),
        ("rows_remaining", "TOTAL", 1),
    ]


@pytest.mark.parametrize("candidates", [1, 3, 4, 100])
def test_max_after_cleaning_ignores_removed_rows(spark, candidates):
    incomes = [
        ("A", 1),
        ("A", 9),
        (None, 5),
        (None, 8),
        ("B", None),
        ("B", 7),
        ("C", 4),
    ]
    rows = [
        make_payment(seq, transaction_id=key, yearly_income=income)
        for seq, (key, income) in enumerate(incomes)
    ]
    rows.append(make_payment(99, amount=0.0, yearly_income=99.0))
    assert (
        get_max_after_cleaning(make_df(spark, rows), "yearly_income", candidates) == 5
    )


def test_error_lists_missing_required_columns(raw):
    with pytest.raises(
        ValueError, match="lacks required columns: gender, credit_score"
    ):
        clean(raw.drop("credit_score", "gender"))
    with pytest.raises(ValueError, match="row_seq"):
        clean(raw.drop("row_seq"))


def test_extra_columns_are_preserved_and_checked(spark):
    name = "branch.code `x`"
    extra_col = F.when(F.col("row_seq") == 1, F.lit("NaN").cast("float")).otherwise(
        F.lit(2.5).cast("float")
    )
    cleaned_df = clean(
        make_df(spark, [make_payment(1), make_payment(2)]).withColumn(name, extra_col)
    )
    assert {row.row_seq: row[name] for row in enrich(cleaned_df).collect()} == {
        1: None,
        2: 2.5,
    }
    assert (
        quality.get_flagged_rows(cleaned_df, REPORT_TIME).first().null_columns == name
    )
    assert profiling.profile_columns(cleaned_df).collect()[-1] == (name, 22, "float", 1)
    assert quality.count_duplicates(cleaned_df).first().duplicates == 0


def test_duplicates_must_match_in_every_column(spark):
    texts = [
        ("ab", None),
        (None, "ab"),
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        (None, None),
    ]
    distinct = [
        make_payment(seq, transaction_id="T", home_address=a, narration=b)
        for seq, (a, b) in enumerate(texts)
    ]
    duplicates = [
        make_payment(seq, transaction_id=None, amount=zero)
        for seq, zero in ((10, 0.0), (11, -0.0), (12, 0.0))
    ]
    assert (
        quality.count_duplicates(make_df(spark, distinct + duplicates))
        .first()
        .duplicates
        == 2
    )


def test_composite_dedup_key_keeps_clients_sharing_a_transaction_id(spark):
    df = make_df(
        spark,
        [
            make_payment(seq, transaction_id="T", client_id=client)
            for seq, client in enumerate("ABA")
        ],
    )
    assert sorted(
        row.row_seq for row in clean(df, keys=("transaction_id", "client_id")).collect()
    ) == [0, 1]


def test_discarded_amount_excludes_first_row_per_id(spark):
    amounts = [
        ("A", math.inf),
        ("A", 5.0),
        ("B", 1e15),
        ("B", 0.05),
        ("B", -3.0),
        ("C", 1.0),
        ("C", None),
        ("D", 2.0),
    ]
    df = make_df(
        spark,
        [
            make_payment(seq, transaction_id=key, amount=amount)
            for seq, (key, amount) in enumerate(amounts)
        ],
    )
    discarded_df = quality.find_duplicate_id_conflicts(df).select(
        "transaction_id", "discarded_amount"
    )
    assert dict(discarded_df.collect()) == {"A": 5, "B": 0.05, "C": 0}


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_shuffled"), [(skew.MAX_BROADCAST_BYTES, False), (0, True)]
)
def test_clean_stored_shuffles_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, broadcast_bytes, is_shuffled
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    ids = [None, *map(str, range(40))]
    amounts = [5.0, 7.5, None, math.nan, -1.0, 9.0, 0.0]
    rows = [
        make_payment(
            seq or None,
            transaction_id=ids[seq % 41],
            amount=amounts[seq % 7],
            total_debt=math.nan,
        )
        for seq in range(100)
    ]
    duplicated_df = make_df(spark, rows * 2).repartition(
        spark.sparkContext.defaultParallelism
    )
    cleaned_df = clean_stored(write_table(duplicated_df, str(tmp_path), "twice"))
    assert (
        "hashpartitioning(transaction_id"
        in cleaned_df._jdf.queryExecution().executedPlan().toString()
    ) == is_shuffled
    assert_same_frames(cleaned_df, clean(duplicated_df))
