"""Read CSV extracts in file order, and restore CSV files from a table of lines."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import row_count
from cardpulse.operators.cleaning import deduplicate
from cardpulse.operators.skew import fits_broadcast
from cardpulse.schema import ROW_SEQ, column
from cardpulse.sources import filesystem
from cardpulse.sources.csv_multiline import IS_FRAGMENT, whole_records
from cardpulse.sources.csv_records import (
    DEFAULT_FORMAT,
    LINE_COLUMNS,
    CsvFormat,
    filter_failed_lines,
    is_blank,
    parse_lines,
    drop_headers,
)
from cardpulse.sources.csv_types import with_inferred_types
from cardpulse.sources.workspace import checkpointed, staged

# Split on line feeds only, so a carriage return inside a quoted field doesn't split a record.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# Chunk sizes range from a few megabytes of text to about one input split.
_MIN_CHUNK_LINES = 10_000
_MAX_CHUNK_LINES = 500_000

# Appended to the file_name partition value, because Spark hides or renames directories with certain suffixes.
_FILE_NAME_TERMINATOR = "~"
_CHUNK_PATH_PATTERN = rf"\A(.*/file_name=([^/]*){_FILE_NAME_TERMINATOR})/volume=(-?\d+)/continued=(true|false)/[^/]*\z"


@dataclass(frozen=True)
class CsvExtract:
    """The parsed contents of a set of CSV files.

    ``payments`` has ``row_seq`` (ordered by file name, then line), ``file_name``, ``line_no`` and the
    typed columns. ``rejects`` has the location, text and reject reason of every data line that failed to load.
    """

    payments: DataFrame
    rejects: DataFrame


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file path and input split start."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.col("value").alias("line_text"),
    )


def _strip_trailing_cr(text: Column) -> Column:
    stripped = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    return F.when(text.endswith("\r"), stripped).otherwise(text)


def _decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _source_file_name() -> Column:
    """Return a line's source file name. For a chunk of a restored file, this is the original file's name."""
    path = F.col("file_path")
    restored_name = _decode_path(F.regexp_extract(path, _CHUNK_PATH_PATTERN, 2))
    is_chunk = path.contains("/continued=") & path.rlike(_CHUNK_PATH_PATTERN)
    return _decode_path(
        F.when(is_chunk, restored_name).otherwise(F.substring_index(path, "/", -1))
    ).alias("file_name")


def _split_key() -> Column:
    return F.xxhash64("file_path", "_split_start").alias("_split")


def compute_split_offsets(splits: DataFrame) -> DataFrame:
    """Compute offsets that map line ids to line numbers, given ``(file_path, _split_start, lines, last_line_id)``.

    The window covers only one row per input split, as many as the scan has tasks. Returns three numbers per split.
    """

    def offset(window: WindowSpec) -> Column:
        return F.sum(F.col("lines") - F.col("repeated_headers")).over(window) - F.col(
            "last_line_id"
        )

    folder, chunk_index, continued = (
        F.regexp_extract("file_path", _CHUNK_PATH_PATTERN, group) for group in (1, 3, 4)
    )
    split_metadata = splits.select(
        "*",
        _source_file_name(),
        F.when(folder != "", folder).otherwise(F.col("file_path")).alias("file"),
        chunk_index.try_cast("bigint").alias("volume"),
        ((continued == "true") & (F.col("_split_start") == 0))
        .cast("int")
        .alias("repeated_headers"),
    )
    return split_metadata.select(
        _split_key(),
        offset(Window.orderBy("file_name", "file", "volume", "_split_start")).alias(
            "_extract_offset"
        ),
        offset(Window.partitionBy("file").orderBy("volume", "_split_start")).alias(
            "_file_offset"
        ),
    )


def _with_split_offsets(parsed_lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields the parsed lines joined to their split offsets.

    For up to two million splits, the offsets are broadcast to avoid shuffling the lines. Beyond that a shuffle join
    is used, and its result is staged so that the shuffle runs only once.
    """
    split_aggs = (row_count().alias("lines"), F.max("_line_id").alias("last_line_id"))
    offsets = checkpointed(
        compute_split_offsets(
            parsed_lines.groupBy("file_path", "_split_start").agg(*split_aggs)
        )
    )
    keyed = parsed_lines.select("*", _split_key())
    if fits_broadcast(offsets):
        return nullcontext(keyed.join(F.broadcast(offsets), "_split"))
    return staged(keyed.join(offsets, "_split"), "numbered-lines")


def _parse_records(records: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse CSV records, keeping the raw text only for those that fail."""
    trimmed = records.withColumn("line_text", _strip_trailing_cr(F.col("line_text")))
    is_fragment = F.col(IS_FRAGMENT) if csv_format.multi_line else F.lit(False)
    parsed = parse_lines(
        trimmed, csv_format, "file_path", ("_split_start", "_line_id"), is_fragment
    )
    return parsed.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    ).drop(IS_FRAGMENT)


@contextmanager
def parsed_extract(
    lines: DataFrame, csv_format: CsvFormat = DEFAULT_FORMAT
) -> Iterator[CsvExtract]:
    """Parse the ``with_file_metadata`` output for whole files once. The result is valid until the context exits."""
    lines_with_id = lines.withColumn("_line_id", F.monotonically_increasing_id())
    line_id = F.col("_line_id")
    with (
        (
            whole_records(lines_with_id)
            if csv_format.multi_line
            else nullcontext(lines_with_id)
        ) as records,
        staged(
            _parse_records(records, csv_format), "parsed-lines", compression="zstd"
        ) as parsed,
        _with_split_offsets(parsed) as lines_with_offsets,
    ):
        position_cols = {
            ROW_SEQ: line_id + F.col("_extract_offset"),
            "line_no": line_id + F.col("_file_offset"),
        }
        numbered = lines_with_offsets.withColumns(
            position_cols | {"file_name": _source_file_name()}
        )
        data_cols = (
            column(name)
            for name in parsed.columns
            if name not in (*lines_with_id.columns, *LINE_COLUMNS)
        )
        payments = numbered.filter(F.col("reason").isNull()).select(
            ROW_SEQ, "file_name", "line_no", *data_cols
        )
        yield CsvExtract(
            with_inferred_types(payments) if csv_format.infer_types else payments,
            drop_headers(filter_failed_lines(numbered), "file_path"),
        )


@contextmanager
def read_csv_extract(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> Iterator[CsvExtract]:
    """Read a CSV file, directory or glob. Each file has its own header."""
    filesystem.require_path(spark, path)
    with parsed_extract(
        with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(path)), csv_format
    ) as extract:
        yield extract


def _choose_chunk_size(lines: DataFrame) -> int:
    """Choose a chunk size that gives each core several chunks, regardless of skew in file sizes."""
    target_size = lines.count() // (
        4 * lines.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(target_size, _MIN_CHUNK_LINES), _MAX_CHUNK_LINES)


def restore_csv_files(
    lines: DataFrame,
    path: str,
    lines_per_chunk: int | None = None,
    lot: Column | None = None,
) -> None:
    """Write a table of ``(file_name, line_no, line_text)`` as CSV files in a new directory.

    Each file is written by a single task, so large files are split into chunks that each repeat the header. Chunks
    are stored under ``file_name=<name>~/``, and the reader recovers the original file name, order and line numbers.
    If given, ``lot`` must be derived from ``file_name`` and partitions the files into ``lot=<value>/`` directories.
    """
    chunk_index = F.floor(
        F.col("line_no") / (lines_per_chunk or _choose_chunk_size(lines))
    )
    chunked = lines.select(
        "file_name", chunk_index.alias("volume"), "line_no", "line_text"
    )
    first_lines = deduplicate(
        chunked.filter(~is_blank(F.col("line_text"))),
        ["file_name", "volume"],
        ["line_no"],
    )
    header = F.first(F.struct("volume", "line_no", "line_text")).over(
        Window.partitionBy("file_name").orderBy("volume")
    )
    repeated_headers = (
        first_lines.withColumn("header", header)
        .filter(F.col("volume") > F.col("header.volume"))
        .select("file_name", "volume", "header.line_no", "header.line_text")
    )
    chunk_window = Window.partitionBy("file_name", "volume").orderBy("line_no")
    partition_cols = ({} if lot is None else {"lot": lot}) | {
        "file_name": F.concat("file_name", F.lit(_FILE_NAME_TERMINATOR))
    }
    (
        chunked.withColumn("is_repeat", F.lit(False))
        .unionByName(repeated_headers.withColumn("is_repeat", F.lit(True)))
        .withColumn("continued", F.first("is_repeat").over(chunk_window))
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, "volume", "continued", "line_no")
        .drop("line_no", "is_repeat")
        .write.partitionBy(*partition_cols, "volume", "continued")
        .option("maxRecordsPerFile", 0)
        .text(path, lineSep="\r\n")
    )
