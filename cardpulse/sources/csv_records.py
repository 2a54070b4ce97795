"""Parse CSV lines into typed payments, with a reject reason for every line that fails to load.

Spark's CSV reader binds a schema by position, applies one header to all files and silently repairs
malformed quoting. An extract's columns vary from file to file, so lines are split and validated
with column expressions instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.numeric import nan_to_null
from cardpulse.operators.cleaning import deduplicate
from cardpulse.operators.skew import join_lookup, fits_broadcast
from cardpulse.schema import (
    PASSTHROUGH_COLUMNS,
    REQUIRED_COLUMNS,
    ROW_SEQ,
    column,
    alias_columns,
)
from cardpulse.sources.workspace import checkpointed

# Field values that are read as null, whether or not they are quoted.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

MAX_COLUMNS = 500

# Metadata columns describing a line's location and parse result.
LINE_COLUMNS = {
    "file_name": "string",
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
    "reason": "string",
    "bad_column": "string",
}

_BLANK = "blank"

# Spreadsheets prepend a BOM to a file's first line. It is never part of the header, however the lines are read.
_BYTE_ORDER_MARK = "\ufeff"

# RFC 4180. All repetition is possessive to avoid backtracking and stack growth on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = r'[^",]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_OPEN_RECORD_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_FIELD_CONTENT_PATTERN = (
    rf',"?((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?'
)

# The valid format for each type. A cast alone would also accept "1e3", "Infinity" or "2024".
_TYPE_PATTERNS = {
    "int": r"\A-?\d++\z",
    "bigint": r"\A-?\d++\z",
    "double": r"\A-?\d++(?:\.\d++)?\z",
    "timestamp_ntz": r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z",
}


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for a CSV extract.

    ``carried`` lists the passthrough columns to keep as strings; ``None`` keeps every column in the headers.
    ``types`` lists passthrough columns to keep with an explicit type instead, such as ``{"birth_year": "int"}``.
    ``infer_types`` casts the other passthrough columns to the narrowest type that fits all their accepted values.
    ``date_pattern`` is a Spark datetime pattern; by default, dates are yyyy-MM-dd with an optional HH:mm:ss.
    ``lenient`` also accepts formats written by other tools: ``1.5E7``, ``30.0`` as an integer, any ISO timestamp.
    ``multi_line`` allows line breaks in quoted fields. An unclosed quote then invalidates the following lines too.
    """

    carried: tuple[str, ...] | None = tuple(PASSTHROUGH_COLUMNS)
    null_markers: tuple[str, ...] = NULL_MARKERS
    date_pattern: str | None = None
    lenient: bool = False
    multi_line: bool = False
    types: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = False

    def __post_init__(self) -> None:
        for name, data_type in self.types.items():
            if name in REQUIRED_COLUMNS or data_type not in _TYPE_PATTERNS:
                raise ValueError(
                    f"{name} can't be {data_type}; further columns can be {', '.join(_TYPE_PATTERNS)}"
                )


DEFAULT_FORMAT = CsvFormat()

# The format of this library's own CSV exports.
EXPORT_FORMAT = CsvFormat(null_markers=("",), lenient=True, multi_line=True)


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and byte order marks."""
    return line.rlike(rf"\A[ {_BYTE_ORDER_MARK}]*+\z")


def is_valid_record(text: Column) -> Column:
    """Check whether the text is a single record with valid quoting."""
    return text.rlike(_RECORD_PATTERN)


def ends_in_open_quote(text: Column) -> Column:
    """Check whether the text is a record prefix that ends inside a quoted field."""
    return text.rlike(_OPEN_RECORD_PATTERN)


def _split_fields(line: Column) -> Column:
    """Split a record into fields, leaving inner quotes escaped. Return null if the quoting is malformed."""
    return F.when(
        is_valid_record(line),
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(_FIELD_CONTENT_PATTERN), 1
        ),
    )


def _unescape_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('""'), F.lit('"'))


def _cast_field(text: Column, data_type: str, csv_format: CsvFormat) -> Column:
    """Cast a field to ``data_type``, returning null if it can't be parsed."""
    if data_type == "timestamp_ntz" and csv_format.date_pattern:
        # from_csv is the only Spark function that parses a pattern without a time zone and returns null on failure.
        options = {"timestampNTZFormat": csv_format.date_pattern, "sep": "\t"}
        return F.from_csv(text, "moment timestamp_ntz", options)["moment"]
    if not csv_format.lenient:
        return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))
    if data_type in ("int", "bigint"):
        return F.regexp_replace(text, r"\.0*\z", "").try_cast(data_type)
    return (
        nan_to_null(text.try_cast(data_type))
        if data_type == "double"
        else text.try_cast(data_type)
    )


def _with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns in a separate plan step so they are evaluated only once.

    Spark doesn't inline a generator's output into downstream filters. The lambda excludes the step from whole-stage
    code generation, which would put all its expressions into one method that is too large for the JIT compiler.
    """
    always_true = F.exists(F.array(F.lit(True)), lambda flag: flag)
    packed = df.withColumn(
        "_packed", F.when(always_true, F.array(F.struct(*alias_columns(columns))))
    )
    return packed.select(*df.columns, F.inline_outer("_packed"))


def _find_valid_headers(
    lines: DataFrame, file_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return ``(file_col, names)`` for each file whose first non-blank line has every required column exactly once.

    A valid header must contain the id column name. Replacing all other lines with null lets a
    hash aggregate find each file's first line without sorting any text.
    """
    line = F.col("line_text")
    *group_cols, position_col = order_by
    candidates = (
        lines.filter(~is_blank(line))
        .groupBy(
            file_col,
            *group_cols,
            F.when(line.contains("transaction_id"), line).alias("header"),
        )
        .agg(F.min(position_col).alias(position_col))
    )
    names = F.transform(
        _split_fields(F.ltrim("header", F.lit(_BYTE_ORDER_MARK))), _unescape_quotes
    )
    required = F.sort_array(
        F.filter("names", lambda name: name.isin(*REQUIRED_COLUMNS))
    )
    headers = deduplicate(candidates, [file_col], order_by).select(
        file_col, names.alias("names")
    )
    return headers.filter(required == F.lit(sorted(REQUIRED_COLUMNS)))


def _collect_column_names(headers: DataFrame) -> list[str]:
    """Collect the distinct column names across all headers, ordered by their leftmost position."""
    positions = headers.select(F.posexplode("names").alias("place", "name")).filter(
        F.col("name") != ""
    )
    names = (
        positions.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} columns; list the ones to carry"
        )
    return [row.name for row in names]


def _column_types(headers: DataFrame, csv_format: CsvFormat) -> dict[str, str]:
    """Return the names and types of the columns to load."""
    selected_names = (
        _collect_column_names(headers)
        if csv_format.carried is None
        else csv_format.carried
    )
    passthrough_types = {
        name: "string" for name in selected_names if name not in REQUIRED_COLUMNS
    }
    types = {**REQUIRED_COLUMNS, **passthrough_types, **csv_format.types}
    name_counts = Counter(name.lower() for name in (*types, *LINE_COLUMNS, ROW_SEQ))
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"These names are taken, so list the columns to carry without them: {', '.join(duplicates)}"
        )
    return types


def _with_header_layouts(
    lines: DataFrame, headers: DataFrame, file_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add the column count of each line's header (``_width``) and the positions of ``columns`` in it (``_places``).

    Many files share only a few distinct headers. When the per-file layouts are too large to broadcast,
    they are looked up in two joins that need only two hashes per file.
    """
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layout_cols = [F.size("names").alias("_width"), positions.alias("_places")]
    if fits_broadcast(layouts := headers.select(file_col, *layout_cols)):
        return lines.join(F.broadcast(layouts), file_col, "left")
    file_key = F.xxhash64(file_col).alias("_file")
    header_key = F.xxhash64("names").alias("_header")
    keyed = join_lookup(
        lines.select("*", file_key), headers.select(file_key, header_key), ["_file"]
    )
    return join_lookup(
        keyed, headers.select(header_key, *layout_cols).distinct(), ["_header"]
    )


def parse_lines(
    lines: DataFrame,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    file_col: str = "file_name",
    order_by: Sequence[str] = ("line_no",),
    is_fragment: Column | bool = False,
) -> DataFrame:
    """Parse ``line_text`` and add ``reason``, ``bad_column`` and the typed columns.

    A line is accepted if its reason is null. Otherwise the reason is the first match among
    ``blank``, ``header`` (the file's header is invalid), ``quoting``, ``field_count`` and ``value``.
    Header lines always fail, since "date" doesn't parse as a date. Malformed record fragments fail with ``quoting``.
    """
    headers = checkpointed(_find_valid_headers(lines, file_col, order_by))
    types = _column_types(headers, csv_format)

    def extract_field(index: int) -> Column:
        text = F.get("_fields", F.get("_places", index))
        return F.when(~text.isin(*csv_format.null_markers), _unescape_quotes(text))

    tokenized = _with_header_layouts(lines, headers, file_col, types).withColumn(
        "_fields", _split_fields(F.col("line_text"))
    )
    field_exprs = {
        f"_text_{index}": extract_field(index) for index in range(len(types))
    }
    extracted = _with_columns_computed_once(
        tokenized, {**field_exprs, "_size": F.array_size("_fields")}
    )
    raw_cols = dict(zip(types, map(F.col, field_exprs)))
    typed_cols = {
        name: _cast_field(raw_cols[name], dtype, csv_format)
        for name, dtype in types.items()
        if dtype != "string"
    }
    bad_column = F.coalesce(
        *(
            F.when(column(name).isNull() & raw_cols[name].isNotNull(), name)
            for name in typed_cols
        )
    )
    reason = (
        F.when(is_blank(F.col("line_text")), _BLANK)
        .when(F.col("_width").isNull(), "header")
        .when(F.col("_size").isNull() | is_fragment, "quoting")
        .when(F.col("_size") > F.col("_width"), "field_count")
        .when(bad_column.isNotNull(), "value")
    )
    return (
        _with_columns_computed_once(extracted, typed_cols)
        .withColumn("reason", reason)
        .select(
            *lines.columns,
            "reason",
            F.when(F.col("reason") == "value", bad_column).alias("bad_column"),
            *(
                column(name) if name in typed_cols else text.alias(name)
                for name, text in raw_cols.items()
            ),
        )
    )


def filter_failed_lines(parsed: DataFrame) -> DataFrame:
    """Return the non-blank lines that failed to parse. The first one in each file is its header."""
    return parsed.filter(F.col("reason") != _BLANK).select(
        *(name for name in LINE_COLUMNS if name in parsed.columns)
    )


def drop_headers(failed_lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Drop headers from the ``filter_failed_lines`` output. The input is scanned twice, so materialize it first."""
    headers = failed_lines.groupBy(file_col).agg(F.min("line_no").alias("line_no"))
    return failed_lines.join(headers, [file_col, "line_no"], "left_anti").select(
        *failed_lines.columns
    )


def rejected_lines(
    lines: DataFrame, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the rejected data lines of a ``(file_name, line_no, line_text)`` table with their reasons."""
    return drop_headers(
        checkpointed(
            filter_failed_lines(parse_lines(lines, replace(csv_format, carried=())))
        )
    )
