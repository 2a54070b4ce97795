"""Tests for CSV records with line breaks inside quoted fields. The malformed lines are synthetic."""

import csv
import random
from contextlib import contextmanager

import pytest

from cardpulse.operators import skew
from cardpulse.sources import csv_multiline, workspace
from cardpulse.sources.csv_records import EXPORT_FORMAT, CsvFormat
from cardpulse.sources.tables import write_table
from tests.samples import (
    EDGE_CASE_TEXTS,
    HEADER,
    format_csv_line,
    make_df,
    make_payment,
    record,
)
from tests.test_csv import load, load_lines

MULTI_LINE_FORMAT = CsvFormat(null_markers=("",), multi_line=True)


@pytest.fixture(autouse=True)
def tiny_splits(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "6000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_records_spanning_splits_match_python_csv_reader(spark, tmp_path):
    rng = random.Random(4)

    def make_random_text():
        return "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\n", "\r\n", "a", " ", record()],
                k=rng.randrange(1, 7),
            )
        )

    expected = []
    for name in ("a.csv", "b.csv"):
        texts = [(make_random_text(), make_random_text()) for _ in range(300)] + [
            ("across several splits\n" * 900, "\n")
        ]
        rng.shuffle(texts)
        lines = [
            f"{format_csv_line([first])},{record()},{format_csv_line([last])}"
            for first, last in texts
        ]
        (tmp_path / name).write_text(
            "\r\n".join([f"occupation,{HEADER},narration", *lines]), newline=""
        )
        with (tmp_path / name).open(newline="") as file:
            reader, start_line_no = csv.DictReader(file, strict=True), 2
            for fields in reader:
                expected.append(
                    (name, start_line_no, fields["occupation"], fields["narration"])
                )
                start_line_no = reader.line_num + 1

    payments, rejects = load(spark, tmp_path, MULTI_LINE_FORMAT)
    assert [
        (row.file_name, row.line_no, row.occupation, row.narration) for row in payments
    ] == expected
    assert (len(expected), rejects) == (602, [])


def test_stray_quote_rejects_one_line_and_unclosed_quote_rejects_through_next_quote(
    spark, tmp_path
):
    bad_lines = [record(3, gender='"unclosed'), record(4), record(5, gender='"quoted"')]
    lines = [
        HEADER,
        record(1, gender='5" tall'),
        record(2),
        *bad_lines,
        record(6, gender='"two\nlines"'),
    ]
    payments, rejects = load_lines(spark, tmp_path, lines, MULTI_LINE_FORMAT)
    assert [(row.line_no, row.transaction_id) for row in payments] == [
        (3, "T2"),
        (7, "T6"),
    ]
    assert [(row.line_no, row.line_text, row.reason) for row in rejects] == [
        (2, lines[1], "quoting"),
        *((line_no, line, "quoting") for line_no, line in enumerate(bad_lines, 4)),
    ]


def test_unclosed_quote_quarantines_each_line_until_end_of_file(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    bad_lines = [record(gender='"unclosed'), *map(record, range(10_000))]
    (tmp_path / "following.csv").write_text(f"{HEADER}\n{record(7)}")
    payments, rejects = load_lines(
        spark, tmp_path, [HEADER, *bad_lines], MULTI_LINE_FORMAT
    )
    assert [row.transaction_id for row in payments] == ["T7"]
    assert [(row.line_no, row.line_text) for row in rejects] == list(
        enumerate(bad_lines, 2)
    )
    assert {row.reason for row in rejects} == {"quoting"}


def test_single_line_record_text_is_staged_once(spark, tmp_path, monkeypatch):
    staged_counts = []

    @contextmanager
    def stage_and_count(df, purpose, **options):
        with workspace.staged(df, purpose, **options) as staged_df:
            if "line_text" in staged_df.columns:
                staged_counts.append(
                    staged_df.filter("line_text LIKE '%one line%'").count()
                )
            yield staged_df

    monkeypatch.setattr(csv_multiline, "staged", stage_and_count)
    lines = [
        HEADER,
        record(0, gender='"two\nlines"'),
        *(record(seq, gender='"one line"') for seq in range(1, 201)),
    ]
    payments, rejects = load_lines(spark, tmp_path, lines, MULTI_LINE_FORMAT)
    assert ([row.gender for row in payments], rejects) == (
        ["two\nlines"] + ["one line"] * 200,
        [],
    )
    assert sum(staged_counts) == 200


def test_filter_false_positives_are_loaded_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    texts = ["one line" if seq % 10 else "two\nlines" for seq in range(200)]
    lines = [
        HEADER,
        *(record(seq, gender=f'"{text}"') for seq, text in enumerate(texts)),
    ]
    payments, rejects = load_lines(spark, tmp_path, lines, MULTI_LINE_FORMAT)
    assert ([row.gender for row in payments], rejects) == (texts, [])


def test_export_with_long_multiline_records_reloads_as_extract(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "x\n" * 15_000]
    df = make_df(
        spark,
        [
            make_payment(seq, narration=text, amount=1.5e7 + seq)
            for seq, text in enumerate(texts)
        ],
    )
    write_table(df, str(tmp_path), "export", "csv")
    payments, rejects = load(spark, tmp_path / "export", EXPORT_FORMAT)
    expected = [(row.amount, row.date, row.narration) for row in df.collect()]
    assert (
        sorted((row.amount, row.date, row.narration) for row in payments),
        rejects,
    ) == (expected, [])
