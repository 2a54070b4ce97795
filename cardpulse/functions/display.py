"""Number formatting for reports. All functions round half to even and preserve nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_thousands(value: Column, decimals: int = 0) -> Column:
    """Format with thousands separators: ``1,234,567``."""
    return F.format_number(F.bround(value, decimals), decimals)


def format_decimal(value: Column, decimals: int) -> Column:
    """Format with a fixed number of decimal places and no thousands separators: ``1234.50``."""
    return F.replace(format_thousands(value, decimals), F.lit(","))


def rupees(value: Column) -> Column:
    """Format as whole rupees: ``Rs 1,234``."""
    return F.concat(F.lit("Rs "), format_thousands(value))


def percentage(value: Column) -> Column:
    """Format with one decimal place and a percent sign: ``12.5%``."""
    return F.concat(format_decimal(value, 1), F.lit("%"))


def format_score(value: Column) -> Column:
    """Format as a score out of 100: ``61.0 / 100``."""
    return F.concat(format_decimal(value, 1), F.lit(" / 100"))
