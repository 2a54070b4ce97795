"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse import config
from cardpulse.functions import dates, display, finance, numeric


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on the given rows, preserving input order."""

    def evaluate_expression(expression, types, rows):
        columns = [f"c{index}" for index in range(len(types.split()))]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, types.split())
        )
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(expression(*map(F.col, columns))).collect()]

    return evaluate_expression


def test_round_half_even_matches_numpy_on_three_decimal_values(evaluate):
    values = np.arange(-5_000, 20_000) / 1000
    assert (
        evaluate(lambda x: numeric.round_half_even(x, 2), "double", values.tolist())
        == np.round(values, 2).tolist()
    )


def test_round_sum_rounds_half_to_even_despite_floating_point_error(evaluate):
    ties = [0.1 + 0.2 + 0.005, 1.015, 0.125]
    assert evaluate(lambda x: numeric.round_sum(x, 2), "double", ties) == [
        0.3,
        1.02,
        0.12,
    ]


@pytest.mark.parametrize(
    "bands",
    [
        config.AGE_GROUPS,
        config.INCOME_SEGMENTS,
        config.CREDIT_CATEGORIES,
        config.HEALTH_TIERS,
        config.SAVINGS_SEGMENTS,
        config.RISK_LABELS,
    ],
)
def test_bands_exclude_lower_bound_and_include_upper_bound(evaluate, bands):
    on_edges = [float(edge) for edge in bands.edges]
    above_edges = [math.nextafter(edge, math.inf) for edge in on_edges]
    labels = evaluate(
        lambda x: numeric.band_label(x, bands),
        "double",
        [*on_edges, *above_edges, None, math.nan, -math.inf],
    )
    assert labels == [None, *bands.labels, *bands.labels, None, None, None, None]


def test_clip_preserves_null_and_normalizes_negative_zero(evaluate):
    clipped = evaluate(
        lambda x: numeric.clip(x, 0.0, 1.0), "double", [None, -0.0, -3.0, 0.5, math.inf]
    )
    assert list(map(repr, clipped)) == ["None", "0.0", "0.0", "0.5", "1.0"]


def test_debt_to_income_handles_zero_and_null_income(evaluate):
    rows = [
        (5.0, 0.0),
        (-5.0, 0.0),
        (0.0, 0.0),
        (None, 0.0),
        (5.0, None),
        (1.0, 3.0),
        (math.inf, math.inf),
    ]
    ratios = evaluate(finance.debt_to_income, "double double", rows)
    assert ratios == [math.inf, -math.inf, None, None, None, 0.3333, None]


def test_income_norm_is_null_when_log_ratio_is_undefined(evaluate):
    rows = [
        (99.0, 99.0),
        (0.0, 99.0),
        (-1.0, 99.0),
        (-5.0, 99.0),
        (0.0, 0.0),
        (5.0, None),
    ]
    assert evaluate(finance.income_norm, "double double", rows) == [
        1.0,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_credit_norm_does_not_overflow_on_min_int(evaluate):
    assert evaluate(finance.credit_norm, "int", [-(2**31)]) == [(-(2**31) - 300) / 600]


def test_is_stressed_uses_strict_thresholds_and_is_false_for_null(evaluate):
    rows = [
        (0.4001, 669, 399_999.0),
        (0.4, 669, 1.0),
        (0.5, 670, 1.0),
        (0.5, 669, 400_000.0),
        (None, 1, 1.0),
    ]
    assert evaluate(finance.is_stressed, "double int double", rows) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_payment_method_requires_exact_match(evaluate):
    methods = evaluate(
        finance.payment_method, "string", ["Yes", "No", "yes", "No ", "", None]
    )
    assert methods == ["Chip/Digital", "Swipe/Manual", None, None, None, None]


def test_calendar_names_are_english_and_propagate_null(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 12, 31, 23, 59, 59),
        None,
    ]
    assert evaluate(dates.month_name, "timestamp_ntz", timestamps) == [
        "March",
        "December",
        None,
    ]
    assert evaluate(dates.weekday_name, "timestamp_ntz", timestamps) == [
        "Sunday",
        "Tuesday",
        None,
    ]
    labels = evaluate(
        lambda x: dates.month_label(dates.month_index(x)), "timestamp_ntz", timestamps
    )
    assert labels == ["2024-03", "2024-12", None]


def test_epoch_seconds_ignores_dst_gap(evaluate):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert evaluate(dates.epoch_seconds, "timestamp_ntz", [timestamp]) == [
        (timestamp - datetime(1970, 1, 1)).total_seconds()
    ]


def test_display_formatting_rounds_half_to_even_regardless_of_locale(evaluate):
    amounts = [1_234_566.5, 1_234_567.5, None]
    assert evaluate(display.rupees, "double", amounts) == [
        "Rs 1,234,566",
        "Rs 1,234,568",
        None,
    ]
    assert evaluate(display.percentage, "double", [12.25, 12.35, 100.0]) == [
        "12.2%",
        "12.4%",
        "100.0%",
    ]
    assert evaluate(
        lambda x: display.format_decimal(x, 2), "double", [12_345_678.9, -0.001]
    ) == ["12345678.90", "0.00"]


def test_deterministic_samples_are_uniform_and_uncorrelated_across_seeds(evaluate):
    keys = list(range(0, 500_000, 100))
    sample_a, sample_b = (
        np.array(
            evaluate(lambda x: numeric.deterministic_uniform(x, seed), "bigint", keys)
        )
        for seed in (1, 2)
    )
    assert np.abs(np.histogram(sample_a, bins=5, range=(0, 1))[0] - 1000).max() < 120
    assert abs(np.corrcoef(sample_a, sample_b)[0, 1]) < 0.05
