"""Rounding, clipping, binning and deterministic pseudo-random numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.config import Bands


def double_lit(value: float | None) -> Column:
    """Create a double literal, or a typed null if the value is None."""
    return F.lit(value).cast("double")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even as NumPy does: scale, round to the nearest integer and scale back.

    Spark's ``round`` and ``bround`` use a double's decimal string representation and can differ in the last
    digit. Rounded values are compared against thresholds, so that difference can change a label.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def round_sum(value: Column, decimals: int) -> Column:
    """Round like ``round_half_even``, first removing floating-point summation error so exact ties are detected."""
    scale = 10.0**decimals
    return F.rint(round_half_even(value * scale, 5)) / scale


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to whole hundredths, so sums are independent of summation order."""
    return F.rint(value * 100.0)


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = F.when(value <= low, low)
    return (clipped if high is None else clipped.when(value > high, high)).otherwise(
        value
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN, the result of undefined arithmetic, with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Null input returns null."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinities with 0."""
    return F.when(is_finite(value), value.cast("double")).otherwise(0.0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def band_label(value: Column, bands: Bands) -> Column:
    """Return the label of the band containing the value, or null if it is out of range."""
    label_expr = F.when(value <= bands.edges[0], None)
    for upper_edge, label in zip(bands.edges[1:], bands.labels):
        label_expr = label_expr.when(value <= upper_edge, label)
    return label_expr


def band_index(label: Column, bands: Bands) -> Column:
    """Return the 1-based position of a band label, for use as a sort key."""
    return F.array_position(F.lit(list(bands.labels)), label)


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed value in [0, 1).

    ``rand`` depends on partitioning and may change on task retry. MD5 makes the result
    reproducible in other SQL engines.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(16**8)
