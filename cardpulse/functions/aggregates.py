"""Aggregate expressions. Each has a fixed-size buffer, so Spark partially aggregates before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.numeric import to_hundredths, percent
from cardpulse.schema import ROW_SEQ


def row_count() -> Column:
    """Return the number of rows."""
    return F.count(F.lit(1))


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent_of_rows(condition: Column) -> Column:
    """Return the percentage of rows that match a condition, treating null as false."""
    return percent(F.count_if(condition), row_count())


def first_non_null(col_name: str) -> Column:
    """Return the column's non-null value with the lowest ``row_seq``."""
    return F.min_by(col_name, F.when(F.col(col_name).isNotNull(), F.col(ROW_SEQ)))


def latest_value(value: Column | str) -> Column:
    """Return the value from the latest row, ordered by date and then ``row_seq``."""
    return F.max_by(value, F.struct("date", ROW_SEQ))


def latest_non_null(col_name: str) -> Column:
    """Return the column's latest non-null value, ordered by date and then ``row_seq``."""
    return F.max_by(
        col_name, F.when(F.col(col_name).isNotNull(), F.struct("date", ROW_SEQ))
    )


def exact_mean(col_name: str) -> Column:
    """Average a two-decimal column without floating-point summation error, so equal means compare equal."""
    return F.try_divide(
        F.sum(to_hundredths(F.col(col_name))), F.count(col_name) * 100.0
    )


def rounded_exact_mean(col_name: str) -> Column:
    """Average a two-decimal column and round to 2 decimal places. The result is independent of partitioning."""
    return F.rint(F.avg(to_hundredths(F.col(col_name)))) / 100.0
