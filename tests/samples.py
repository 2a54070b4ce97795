"""Sample payments and CSV text for the tests. All data is synthetic, including the deliberately corrupted lines."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cardpulse.schema import PASSTHROUGH_COLUMNS, FEED_COLUMNS, REQUIRED_COLUMNS, to_ddl

EXTRACT_COLUMNS = {"row_seq": "bigint", **REQUIRED_COLUMNS, **PASSTHROUGH_COLUMNS}
LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
HEADER = ",".join(REQUIRED_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_PAYMENT_DEFAULTS = {
    "client_id": "C1",
    "date": datetime(2024, 1, 15, 12),
    "amount": 100.0,
    "use_chip": "Yes",
    "merchant_city": "Alpha",
    "merchant_state": "North",
    "current_age": 30,
    "gender": "Female",
    "yearly_income": 600_000.0,
    "total_debt": 60_000.0,
    "credit_score": 700,
    "num_credit_cards": 2,
    "card_id": 1,
    "merchant_id": 1,
    "merchant_category": "Fuel",
    "merchant_postcode": "00410",
    "birth_year": 1994,
    "occupation": "Teacher",
    "home_address": "1, Main Road",
    "narration": "Paid",
}

STRESSED_PROFILE = {
    "yearly_income": 300_000.0,
    "total_debt": 200_000.0,
    "credit_score": 500,
}

EDGE_CASE_TEXTS = (
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "  outer spaces  ",
    " ",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\nleading break",
    "trailing break\n",
    "trailing return\r",
    "#hash",
    "NA",
    "null",
    "007",
    "भुगतान 支付 😀",
    "é",
    "line separator\u0085",
    'long, "text" ' * 2_000,
)


def make_payment(row_seq, **overrides):
    """Build an extract row from the defaults and overrides, deriving its transaction id from ``row_seq``."""
    return {
        "row_seq": row_seq,
        "transaction_id": f"T{row_seq}",
        **_PAYMENT_DEFAULTS,
        **overrides,
    }


def make_feed_row(feed_seq, **overrides):
    """Build a feed row from the defaults and overrides, deriving its transaction id from ``feed_seq``."""
    delivery = {"feed_seq": feed_seq, "delivery_date": date(2026, 1, 2)}
    return {
        **delivery,
        "transaction_id": f"F{feed_seq}",
        **_PAYMENT_DEFAULTS,
        **overrides,
    }


def make_arrow_table(rows, columns):
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(spark, rows, columns=EXTRACT_COLUMNS):
    """Create a DataFrame from rows with the given column types."""
    return spark.createDataFrame(make_arrow_table(rows, columns), to_ddl(columns))


def write_data_folder(data_dir, extract_rows, feed_rows, line_rows):
    """Write the three input tables to ``data_dir`` as Parquet and return its path."""
    tables = {
        "card_transactions": make_arrow_table(extract_rows, EXTRACT_COLUMNS),
        "transaction_feed": make_arrow_table(feed_rows, FEED_COLUMNS),
        "transaction_csv_lines": make_arrow_table(line_rows, LINE_COLUMNS),
    }
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        rows_per_file = math.ceil(len(table) / 3)
        for part in range(3):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def worked_example():
    """Return twelve rows, each a boundary case for a rule, whose expected results are hard-coded in the tests."""
    column_names = list(EXTRACT_COLUMNS)
    rows = [
        (
            1,
            "T1",
            "U1",
            "2024-01-06",
            1000,
            "Yes",
            None,
            "North",
            25,
            "Male",
            300_000,
            150_000,
            580,
            2,
        ),
        (
            2,
            "T1",
            "U9",
            "2024-01-07",
            9999,
            "No",
            "Beta",
            "North",
            40,
            "Female",
            900_000,
            0,
            800,
            3,
        ),
        (
            3,
            "T2",
            "U1",
            "2024-01-08",
            2000,
            "No",
            "Alpha",
            "North",
            25,
            "Male",
            300_000,
            150_000,
            580,
            2,
        ),
        (
            4,
            "T3",
            "U2",
            "2024-02-01",
            0,
            "Yes",
            "Beta",
            "North",
            18,
            "Female",
            1_200_000,
            0,
            740,
            1,
        ),
        (
            5,
            "T3",
            "U2",
            "2024-02-02",
            500,
            "Yes",
            "Beta",
            "North",
            18,
            "Female",
            1_200_000,
            0,
            740,
            1,
        ),
        (
            6,
            "T4",
            "U2",
            "2024-02-29",
            3000,
            "Yes",
            "Beta",
            "North",
            18,
            "Female",
            1_200_000,
            0,
            740,
            1,
        ),
        (
            7,
            "T5",
            "U3",
            "2024-03-31",
            50000,
            "yes",
            "Gamma",
            "South",
            65,
            "Other",
            240_000,
            480_000,
            300,
            5,
        ),
        (
            8,
            "T6",
            "U4",
            "2030-01-01",
            1500,
            "No",
            "Gamma",
            "South",
            66,
            "Male",
            1_200_000,
            0,
            950,
            4,
        ),
        (
            9,
            "T7",
            "U5",
            "2024-04-01",
            2500,
            "Yes",
            "Alpha",
            "North",
            35,
            "Female",
            360_000,
            144_000,
            669,
            3,
        ),
        (
            10,
            "T8",
            "U6",
            "2024-04-02",
            None,
            "Yes",
            "Alpha",
            "North",
            45,
            "Male",
            600_000,
            60_000,
            700,
            2,
        ),
        (
            11,
            "T9",
            "U6",
            "2024-04-03",
            1200,
            None,
            "Alpha",
            "North",
            45,
            "Male",
            None,
            60_000,
            700,
            2,
        ),
        (
            12,
            "T10",
            "U7",
            "2024-04-04",
            800,
            "No",
            "Beta",
            "North",
            55,
            "Female",
            0,
            10_000,
            600,
            1,
        ),
    ]
    return [
        make_payment(
            **dict(zip(column_names, row), date=datetime.fromisoformat(row[3]))
        )
        for row in reversed(rows)
    ]


def _edge_case_values(rng, start_date, n_days):
    """Generate a payment with frequent null or extreme values. About a third share one client and a fifth share one id."""

    def sample_value(typical, *edge_cases):
        return rng.choice((None, *edge_cases)) if rng.random() < 0.12 else typical

    timestamp = start_date + timedelta(
        days=rng.randrange(n_days),
        seconds=rng.choice((0, 28_800, rng.randrange(86_400))),
    )
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    return {
        "transaction_id": (
            "PENDING"
            if rng.random() < 0.2
            else sample_value(f"T{rng.randrange(20_000)}", "", "t1", "T1 ")
        ),
        "client_id": (
            "POOLED"
            if rng.random() < 0.34
            else sample_value(f"C{rng.randrange(150)}", "", "c1", "😀", "￮")
        ),
        "date": sample_value(
            timestamp,
            dst_gap_timestamp,
            datetime(2026, 1, 1, 8),
            datetime(2035, 12, 31, 23, 59, 59, 999_999),
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
        ),
        "amount": sample_value(
            round(rng.lognormvariate(7, 1), 2),
            math.nan,
            0.0,
            -0.0,
            -25.5,
            0.01,
            500.0,
            1.5e7,
        ),
        "use_chip": sample_value(rng.choice(("Yes", "Yes", "No")), "yes", "No ", ""),
        "merchant_city": sample_value(
            f"City {rng.randrange(14)}", "", "ALL", "city 1", "City 1 ", "é", "é"
        ),
        "merchant_state": sample_value(f"State {rng.randrange(4)}", "", "STATE 1"),
        "current_age": sample_value(rng.randrange(19, 71), 0, 18, 25, 65, 100, 101),
        "gender": sample_value(
            rng.choice(("Male", "Female", "Other")), "male", "Female "
        ),
        "yearly_income": sample_value(
            rng.randrange(150, 900) * 1000.0,
            math.nan,
            0.0,
            -1.0,
            -0.5,
            -9999.0,
            300_000.0,
            400_000.0,
            9_999_999.0,
            1.05e7,
        ),
        "total_debt": sample_value(
            rng.randrange(1_200_000) / 4,
            math.nan,
            0.0,
            -1500.0,
            120_000.0,
            120_015.0,
            4.2e6,
        ),
        "credit_score": sample_value(
            rng.randrange(420, 901), -1, 0, 299, 300, 580, 670, 740, 901, 999
        ),
        "num_credit_cards": sample_value(rng.randrange(6), 14, -1),
        "card_id": sample_value(rng.randrange(10**11)),
        "merchant_id": sample_value(rng.randrange(400), 7),
        "merchant_category": sample_value("Fuel", "Home, Garden"),
        "merchant_postcode": sample_value(f"{rng.randrange(999):05d}"),
        "birth_year": sample_value(rng.randrange(1950, 2005)),
        "occupation": sample_value("Teacher", "NA"),
        "home_address": sample_value("1, Main Road"),
        "narration": sample_value("Paid", *EDGE_CASE_TEXTS),
    }


def edge_case_extract(size=6_000):
    """Generate an unordered extract with hot keys, duplicate records, NaN, nulls and boundary values."""
    rng = random.Random(1)
    rows = [_edge_case_values(rng, datetime(2024, 10, 1), 450) for _ in range(size)]
    rows += rng.choices(rows, k=size // 20)
    return [
        {"row_seq": seq, **row}
        for seq, row in zip(rng.sample(range(-size, 10 * size), len(rows)), rows)
    ]


def edge_case_feed(size=1_500):
    """Generate a feed whose delivery dates are independent of ``feed_seq``, so rows often arrive out of order."""
    rng = random.Random(2)
    rows = [
        {
            "feed_seq": seq,
            "delivery_date": date(2026, 1, 2) + timedelta(days=rng.randrange(20)),
            **_edge_case_values(rng, datetime(2025, 11, 1), 160),
        }
        for seq in rng.sample(range(10 * size), size)
    ]
    rows += [*rng.choices(rows, k=size // 10), make_feed_row(-1, yearly_income=2e7)]
    rng.shuffle(rows)
    return rows


def format_csv_line(values, quote_all=False):
    """Serialize one record with Python's CSV writer, without the line terminator."""
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def record(row_seq=1, **overrides):
    """Build a CSV line matching ``HEADER``. Overrides are inserted verbatim, without quoting."""
    row = make_payment(row_seq, **overrides)
    return ",".join(str(row[name]) for name in REQUIRED_COLUMNS)


def make_line_rows(file_name, lines):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def edge_case_lines():
    """Generate line rows for CSV files with unusual names, varying headers, line number gaps and malformed records."""
    rng = random.Random(3)
    column_names = [*REQUIRED_COLUMNS, *PASSTHROUGH_COLUMNS]
    headers = {
        "plain.csv": column_names,
        "_reversed +50%.csv": column_names[::-1],
        "sub/folder=é:*.csv": [*column_names[:13], "unknown", "narration", "narration"],
        "007": column_names[:13],
        "": column_names,
        "no_score.csv": [name for name in column_names if name != "credit_score"],
        "amount_twice.csv": [*column_names, "amount"],
    }
    corruptions = (
        lambda line: "",
        lambda line: "   ",
        lambda line: "\t",
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line + ",",
        lambda line: line + '"',
        lambda line: line.replace(",", ", ", 4),
        lambda line: line.replace(".", ".e"),
        lambda line: line.replace("-", "/"),
    )
    line_rows = []
    for index, (file_name, header) in enumerate(headers.items()):
        file_lines = ["  "] * (index % 2) + [
            format_csv_line(header, quote_all=index == 1)
        ]
        for _ in range(400 if index < 5 else 10):
            row = _edge_case_values(rng, datetime(2024, 10, 1), 450)
            line = format_csv_line(
                [row.get(name, "x") for name in header], quote_all=index == 1
            ).replace("\n", " ")
            file_lines.append(
                rng.choice(corruptions)(line) if rng.random() < 0.1 else line
            )
        file_lines.insert(7, format_csv_line(header))
        line_rows += [
            {**line_row, "line_no": line_row["line_no"] * (index + 1)}
            for line_row in make_line_rows(file_name, file_lines)
        ]
    line_rows += make_line_rows(
        "broken_header.csv", ['"' + HEADER, record()]
    ) + make_line_rows("header_only.csv", [HEADER])
    line_rows += make_line_rows(
        "headless.csv", [record(), HEADER, record()]
    ) + make_line_rows("blank.csv", ["", " "])
    rng.shuffle(line_rows)
    return line_rows
