"""Tests for parsing messy CSV extracts and exporting CSV losslessly. The malformed lines are synthetic."""

import csv
import gzip
from datetime import datetime

import pytest

from cardpulse.operators import skew
from cardpulse.queries.csv import csv_rejects, csv_scan
from cardpulse.queries.inputs import load_archived_lines
from cardpulse.sources.csv_files import (
    read_csv_extract,
    restore_csv_files,
    compute_split_offsets,
)
from cardpulse.sources.csv_records import DEFAULT_FORMAT, NULL_MARKERS, CsvFormat
from cardpulse.sources.tables import write_table
from tests.compare import assert_same_frames
from tests.samples import (
    EDGE_CASE_TEXTS,
    HEADER,
    format_csv_line,
    make_df,
    make_line_rows,
    make_payment,
    record,
    write_data_folder,
)


def load(spark, path, csv_format=DEFAULT_FORMAT):
    with read_csv_extract(spark, str(path), csv_format) as extract:
        return (
            extract.payments.orderBy("row_seq").collect(),
            extract.rejects.orderBy("file_name", "line_no").collect(),
        )


def load_lines(spark, folder, lines, csv_format=DEFAULT_FORMAT):
    (folder / "extract.csv").write_text("\n".join(lines), encoding="utf-8", newline="")
    return load(spark, folder, csv_format)


def test_malformed_lines_are_rejected_with_first_matching_reason(spark, tmp_path):
    cases = {
        record(gender='"unclosed'): ("quoting", None),
        record(gender='in"side'): ("quoting", None),
        record(gender='"closed"early'): ("quoting", None),
        record(gender=' "spaced"'): ("quoting", None),
        record(gender='"a""'): ("quoting", None),
        record(gender='x"', amount="x") + ",wide": ("quoting", None),
        record(amount="x") + ",": ("field_count", None),
        HEADER: ("value", "date"),
        record(credit_score="x", amount="Rs 480"): ("value", "amount"),
        **{
            record(amount=text): ("value", "amount")
            for text in ("1e3", "+1", "1.", ".5", " 1", "1 ", "Infinity", "१२")
        },
        **{
            record(current_age=text): ("value", "current_age")
            for text in ("30.0", "2147483648", "-", "3_0")
        },
        **{
            record(date=text): ("value", "date")
            for text in (
                "2023-02-29",
                "2024-1-5",
                "2024",
                "0000-01-01",
                "2024-01-05T10:00:00",
                "2024-01-05 10:00",
                "2024-01-05 24:00:00",
                "2024-01-05 23:59:60",
                "2024-01-05 10:00:00.5",
            )
        },
    }
    payments, rejects = load_lines(spark, tmp_path, [HEADER, *cases])
    assert payments == []
    assert {row.line_text: (row.reason, row.bad_column) for row in rejects} == cases
    assert [row.line_no for row in rejects] == list(range(2, len(cases) + 2))


def test_parses_valid_values(spark, tmp_path):
    lines = [
        record(date="2024-02-29", amount="-007.50", current_age="-2147483648"),
        record(
            date='"2024-03-10 02:30:00"', amount='"12"', current_age="000000000000030"
        ),
        "T9,C9",
    ]
    payments, _ = load_lines(spark, tmp_path, ["", "  ", HEADER, *lines])
    assert [
        (row.line_no, row.date, row.amount, row.current_age) for row in payments
    ] == [
        (4, datetime(2024, 2, 29), -7.5, -(2**31)),
        (5, datetime(2024, 3, 10, 2, 30), 12.0, 30),
        (6, None, None, None),
    ]


def test_lenient_mode_parses_alternative_date_and_number_formats(spark, tmp_path):
    lines = [
        record(date="2024-03-10T02:30:00.5", amount="1.5E7", current_age="30.0"),
        record(current_age="30.5"),
        record(amount="NAN"),
        record(date="2023-02-29"),
    ]
    payments, rejects = load_lines(
        spark, tmp_path, [HEADER, *lines], CsvFormat(lenient=True)
    )
    assert [(row.date, row.amount, row.current_age) for row in payments] == [
        (datetime(2024, 3, 10, 2, 30, 0, 500_000), 15_000_000, 30)
    ]
    assert [row.bad_column for row in rejects] == ["current_age", "amount", "date"]


def test_null_markers_match_exactly_whether_quoted_or_not(spark, tmp_path):
    markers = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]
    lines = [record(gender=marker, amount=marker) for marker in markers] + [
        record(gender=" NA"),
        record(gender="Na"),
    ]
    payments, _ = load_lines(spark, tmp_path, [HEADER, *lines])
    assert [(row.gender, row.amount) for row in payments] == [(None, None)] * len(
        markers
    ) + [(" NA", 100), ("Na", 100)]


@pytest.mark.parametrize("quote_all", [False, True])
def test_text_is_not_truncated_or_trimmed(spark, tmp_path, quote_all):
    texts = [
        text
        for text in EDGE_CASE_TEXTS
        if "\n" not in text and text not in NULL_MARKERS
    ] + ['"' * 50_000]
    lines = [
        f"{format_csv_line([text], quote_all)},{record()},{format_csv_line([text], quote_all)}"
        for text in texts
    ]
    payments, _ = load_lines(
        spark, tmp_path, [f"occupation,{HEADER},narration", *lines]
    )
    assert [(row.occupation, row.narration) for row in payments] == list(
        zip(texts, texts)
    )


def test_reads_crlf_bom_and_gzip_files(spark, tmp_path):
    (tmp_path / "a b+c%.csv").write_bytes(f"﻿{HEADER}\r\n{record(1)}\r\n".encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{record(2)}".encode())
    )
    payments, rejects = load(spark, tmp_path)
    assert [
        (row.file_name, row.transaction_id, row.num_credit_cards) for row in payments
    ] == [
        ("a b+c%.csv", "T1", 2),
        ("b.csv.gz", "T2", 2),
    ]
    assert rejects == []


def test_reads_extra_columns_and_custom_date_pattern(spark, tmp_path):
    lines = [
        f"{HEADER},branch.code",
        record(date="31/01/2024") + ",007",
        record(date="31/02/2024") + ",008",
    ]
    csv_format = CsvFormat(carried=("branch.code",), date_pattern="dd/MM/yyyy")
    payments, rejects = load_lines(spark, tmp_path, lines, csv_format)
    assert [(row.date, row["branch.code"]) for row in payments] == [
        (datetime(2024, 1, 31), "007")
    ]
    assert [row.bad_column for row in rejects] == ["date"]


def test_extra_columns_are_cast_to_declared_types(spark, tmp_path):
    lines = [
        f"{HEADER},card.no",
        f"{record()},5000000000",
        f"{record()},NA",
        f"{record()},lost",
    ]
    payments, rejects = load_lines(
        spark, tmp_path, lines, CsvFormat(carried=None, types={"card.no": "bigint"})
    )
    assert [row["card.no"] for row in payments] == [5_000_000_000, None]
    assert [row.bad_column for row in rejects] == ["card.no"]


def test_extra_column_types_are_inferred_from_all_accepted_rows(spark, tmp_path):
    expected_types = {
        ("0", "-9223372036854775808"): "bigint",
        ("NA", "7"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", "-0.50"): "double",
        ("", "null"): "double",
        **{("1", text): "string" for text in ("00410", "-01", " 1", "1e3", "1.")},
    }
    extra_header = ",".join(f"extra_{i}" for i in range(len(expected_types)))
    lines = [f"{record()},{','.join(values)}" for values in zip(*expected_types)] + [
        record(amount="x") + ",text"
    ]
    (tmp_path / "a.csv").write_text("\n".join([f"{HEADER},{extra_header}", *lines]))
    with read_csv_extract(
        spark, str(tmp_path), CsvFormat(carried=None, infer_types=True)
    ) as extract:
        assert [data_type for _, data_type in extract.payments.dtypes[16:]] == list(
            expected_types.values()
        )
        assert extract.payments.orderBy("row_seq").collect()[1][16:22] == (
            -(2**63),
            7,
            2.0**63,
            -0.5,
            None,
            "00410",
        )


@pytest.mark.parametrize("types", [{"amount": "int"}, {"birth_year": "year"}])
def test_invalid_type_declarations_are_rejected(types):
    with pytest.raises(ValueError, match="further columns can be int, bigint"):
        CsvFormat(types=types)


def test_extra_columns_are_discovered_from_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"zone,{HEADER},\nNorth,{record(1)},unnamed")
    (tmp_path / "b.csv").write_text(f'{HEADER},"the ""other"" one"\n{record(2)},x')
    (tmp_path / "c.csv").write_text("transaction_id,from_an_unusable_file")
    payments, _ = load(spark, tmp_path, CsvFormat(carried=None))
    assert payments[0].__fields__[16:] == ["zone", 'the "other" one']
    assert [row[16:] for row in payments] == [("North", None), (None, "x")]


@pytest.mark.parametrize(
    ("further", "complaint"),
    [
        ("Amount,reason", "without them: amount, reason"),
        (",".join(map(str, range(500))), "more than 500"),
    ],
    ids=["taken", "too many"],
)
def test_conflicting_or_too_many_extra_columns_are_rejected(
    spark, tmp_path, further, complaint
):
    with pytest.raises(ValueError, match=complaint):
        load_lines(spark, tmp_path, [f"{HEADER},{further}"], CsvFormat(carried=None))


@pytest.mark.parametrize("broadcast_limit", [skew.MAX_BROADCAST_BYTES, 0])
def test_preserves_file_order_and_line_numbers_across_splits(
    spark, tmp_path, settings, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    sizes = {"a.csv": 300, "b.csv": 2_000, "c.csv": 3}
    for name, size in sizes.items():
        (tmp_path / name).write_text(
            "\n".join([" " * 30_000, HEADER, *map(record, range(3, size + 3))])
        )
    payments, rejects = load(spark, tmp_path)
    expected = [
        (name, line_no, f"T{line_no}")
        for name, size in sizes.items()
        for line_no in range(3, size + 3)
    ]
    assert [
        (row.file_name, row.line_no, row.transaction_id) for row in payments
    ] == expected
    assert rejects == []


def test_offsets_for_one_million_splits_fit_broadcast_limit(spark):
    path = f"concat('s3a://bucket/{'folder/' * 10}extract-', id div 3, '.csv') AS file_path"
    splits = spark.range(1_000_000).selectExpr(
        path, "id % 3 AS _split_start", "9L AS lines", "id AS last_line_id"
    )
    assert skew.fits_broadcast(compute_split_offsets(splits))


@pytest.mark.parametrize(
    ("broadcast_limit", "joins"), [(skew.MAX_BROADCAST_BYTES, 1), (0, 0)]
)
def test_reading_extract_does_not_shuffle_rows(
    spark, tmp_path, monkeypatch, broadcast_limit, joins
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{record()}")
    with read_csv_extract(spark, str(tmp_path)) as extract:
        plan = extract.payments._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan"),
        plan.count("Join"),
        plan.count("hashpartitioning"),
    ) == (1, joins, 0)


def test_every_line_is_accounted_for_regardless_of_file_name(spark, tmp_path):
    preambles = {
        "marked.csv": ["\ufeff" + HEADER],
        "x._COPYING_": ["\ufeff", HEADER],
        ".hidden": [
            "",
            "\ufeff\ufeff" + format_csv_line(HEADER.split(","), quote_all=True),
        ],
        **{
            name: [HEADER]
            for name in (
                "",
                "__HIVE_DEFAULT_PARTITION__",
                "_SUCCESS",
                "a.gz",
                "two\nlines~",
                "[a]{b}",
            )
        },
    }
    body = [record(1), record(amount="Rs 480"), " ", record(2)]
    lines = [
        line
        for name, preamble in preambles.items()
        for line in make_line_rows(name, preamble + body)
    ]
    data_dir = write_data_folder(tmp_path, [], [], lines)
    for query, offsets in ((csv_scan, (1, 4)), (csv_rejects, (2,))):
        expected = [
            (name, len(preamble) + offset)
            for name, preamble in preambles.items()
            for offset in offsets
        ]
        assert sorted(
            query(spark, data_dir).select("file_name", "line_no").collect()
        ) == sorted(expected)


def test_multipart_file_reads_same_as_single_file(spark, awkward_dir, tmp_path):
    def restore_and_load(name, lines_per_part):
        restore_csv_files(
            load_archived_lines(spark, awkward_dir),
            str(tmp_path / name),
            lines_per_part,
        )
        payments, rejects = load(spark, tmp_path / name)
        return payments, [(row.file_name, *row[2:]) for row in rejects]

    assert restore_and_load("cut", 90) == restore_and_load("whole", 10**6)
    assert len(list((tmp_path / "cut").rglob("part-*"))) > 50


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load(spark, tmp_path / "nowhere")


def test_export_round_trips_through_spark_and_python_csv(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\uffff", "", None]
    overrides = {"amount": 0.1 + 0.2, "date": datetime(2024, 3, 10, 2, 30, 0, 123_456)}
    df = make_df(
        spark,
        [
            make_payment(seq, narration=text, gender=text, **overrides)
            for seq, text in enumerate(texts)
        ],
    )
    (tmp_path / "unrelated.txt").write_text("kept")
    write_table(df.repartition(5), str(tmp_path), "payments", "csv")
    assert_same_frames(
        write_table(df.repartition(3), str(tmp_path), "payments", "csv"), df
    )

    exported = {}
    for path in (tmp_path / "payments").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file, strict=True)
            assert reader.fieldnames == df.columns
            exported |= {int(row["row_seq"]): row["narration"] for row in reader}
    assert exported == {seq: text or "" for seq, text in enumerate(texts)}
    assert (tmp_path / "unrelated.txt").read_text() == "kept"
