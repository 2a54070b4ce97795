"""Reassemble CSV records with line breaks in quoted fields, without reading each file in a single task.

Whether a line starts inside a quoted field depends on all preceding lines, which is why Spark's
``multiLine`` reader can't split a file. However, a line's effect on the quote state depends only on the
line itself: it preserves the state, toggles it, or resets it to a fixed value. The state is therefore the
parity of the toggles since the last reset, which can be computed with running aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.operators.skew import join_lookup, bloom_semi_join, bloom_anti_join
from cardpulse.sources.csv_records import ends_in_open_quote, is_valid_record
from cardpulse.sources.workspace import checkpointed, staged

# Flags the lines of a record whose closing quote is missing or misplaced.
IS_FRAGMENT = "_is_fragment"

_SPLIT_KEYS = ["file_path", "_split_start"]
_LINE_KEYS = [*_SPLIT_KEYS, "_line_id"]
_LINE_INDEX_SENTINEL = 2**62


def _with_running_aggregates(
    lines: DataFrame,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    sort_order: Callable[[str], Column] = F.asc,
    default: int = 0,
    **values: Column,
) -> DataFrame:
    """Add an aggregate of each value over the file's preceding lines in ``sort_order``, or ``default`` if none.

    One window runs over the lines of a split and another over the splits of a file; ``merge`` combines their results.
    """

    def aggregate_preceding(
        value: Column, partition_by: list[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(sort_order(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(aggregate(value).over(window), F.lit(default))

    split_cols = {name: f"{name}_at_split" for name in values}
    splits = (
        lines.groupBy(_SPLIT_KEYS)
        .agg(
            *(
                aggregate(value).alias(split_cols[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                name: aggregate_preceding(F.col(name), ["file_path"], "_split_start")
                for name in split_cols.values()
            }
        )
    )
    running = {
        name: merge(
            F.col(split_cols[name]), aggregate_preceding(value, _SPLIT_KEYS, "_line_id")
        )
        for name, value in values.items()
    }
    return (
        join_lookup(lines, checkpointed(splits), _SPLIT_KEYS)
        .withColumns(running)
        .drop(*split_cols.values())
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``_index`` (position in the file), ``_ends_open`` and ``_record_start`` (the record's first line index)."""
    toggles = F.col("_flips")
    resets = F.col("_settles")
    index = F.col("_index")
    with_counts = _with_running_aggregates(
        lines, F.sum, F.try_add, _index=F.lit(1), _flipped=toggles.cast("int")
    )
    with_resets = _with_running_aggregates(
        with_counts, F.max, F.greatest, _forgotten=F.when(resets, F.col("_flipped"))
    )
    starts_in_quote = (F.col("_flipped") - F.col("_forgotten")) % 2 == 1
    with_state = with_resets.withColumn(
        "_ends_open", (starts_in_quote & ~resets) != toggles
    )
    return _with_running_aggregates(
        with_state,
        F.max,
        F.greatest,
        _record_start=F.when(~F.col("_ends_open"), index + 1),
    )


def _locate_partial_lines(lines: DataFrame) -> DataFrame:
    """Return the positions of lines that hold only part of a record, without reading the text column."""
    is_complete = (F.col("_index") == F.col("_record_start")) & ~F.col("_ends_open")
    return (
        _with_record_starts(lines)
        .filter(~is_complete)
        .select(*_LINE_KEYS, "_index", "_record_start", "_ends_open")
    )


def _mark_fragments(partial_lines: DataFrame) -> DataFrame:
    """Flag every line of a multiline record whose last line doesn't close its quote correctly.

    A record's last line is encoded as ``2 * index + is_closed``, so the minimum over the following lines
    identifies the nearest record end and carries its status in the lowest bit.
    """
    is_closed = is_valid_record(F.concat(F.lit('"'), F.rtrim("line_text", F.lit("\r"))))
    end_marker = F.when(
        ~F.col("_ends_open"), 2 * F.col("_index") + is_closed.cast("int")
    )
    with_next_end = _with_running_aggregates(
        partial_lines,
        F.min,
        F.least,
        F.desc,
        _LINE_INDEX_SENTINEL,
        _later_verdict=end_marker,
    )
    return with_next_end.withColumn(
        IS_FRAGMENT, F.coalesce(end_marker, F.col("_later_verdict")) % 2 == 0
    )


def _merge_multiline_records(partial_lines: DataFrame) -> DataFrame:
    """Merge each valid record's text into its first line and blank the remaining lines. Fragments are not merged."""
    first_line = F.when(F.col(IS_FRAGMENT), F.col("_index")).otherwise(
        F.col("_record_start")
    )
    records = partial_lines.groupBy("file_path", IS_FRAGMENT, first_line).agg(
        F.sort_array(
            F.collect_list(F.struct("_split_start", "_line_id", "line_text"))
        ).alias("lines")
    )

    def rewrite_line(line: Column, index: Column) -> Column:
        return line.withField(
            "line_text",
            F.when(index == 0, F.array_join("lines.line_text", "\n")).otherwise(""),
        )

    return records.select(
        "file_path", IS_FRAGMENT, F.inline(F.transform("lines", rewrite_line))
    )


@contextmanager
def whole_records(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the input lines with each record merged into its first line, preserving line numbers.

    The input columns are ``file_path``, ``_split_start``, ``_line_id`` and ``line_text``. The result adds
    ``IS_FRAGMENT`` and is valid until the context exits. A record may span any number of lines; the lines of
    a malformed record are never collected into one row.

    The text is staged once. Only the lines of multiline records, plus a few Bloom filter false positives,
    are shuffled with their text.
    """
    text = F.col("line_text")
    open_if_unquoted = ends_in_open_quote(text)
    open_if_quoted = ends_in_open_quote(F.concat(F.lit('"'), text))
    flagged = lines.withColumn("_flips", open_if_unquoted).withColumn(
        "_settles", F.col("_flips") == open_if_quoted
    )
    is_partial = F.col("_index").isNotNull()
    with (
        staged(flagged, "raw-lines", compression="zstd") as raw_lines,
        staged(_locate_partial_lines(raw_lines), "part-places") as positions,
        staged(
            bloom_semi_join(raw_lines, positions, _LINE_KEYS).join(
                positions, _LINE_KEYS, "left"
            ),
            "placed-lines",
        ) as candidates,
        staged(
            _merge_multiline_records(_mark_fragments(candidates.filter(is_partial))),
            "records",
        ) as records,
    ):
        unmatched = bloom_anti_join(raw_lines, positions, _LINE_KEYS).select(
            *lines.columns
        )
        single_lines = unmatched.unionByName(
            candidates.filter(~is_partial).select(*lines.columns)
        )
        yield single_lines.withColumn(IS_FRAGMENT, F.lit(False)).unionByName(records)
