"""Tests that sketch estimates stay within their documented error bounds of the exact, brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.operators import sketches
from cardpulse.queries import estimates
from cardpulse.queries.inputs import cleaned_payments, load_raw_payments


@pytest.fixture(params=["medium_dir", "awkward_dir", "worked_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, values, probability):
    values, last_index = np.sort(values), len(values) - 1
    min_rank = math.floor((probability - 0.001) * last_index)
    max_rank = math.ceil((probability + 0.001) * last_index)
    assert values[min_rank] <= estimate <= values[max_rank]


def assert_fence_matches_amounts(fence, amounts):
    assert_within_rank_error(fence.q1, amounts, 0.25)
    assert_within_rank_error(fence.q3, amounts, 0.75)
    assert fence.upper_fence == fence.q3 + 1.5 * (fence.q3 - fence.q1)
    assert (fence.row_count, fence.large_rows) == (
        len(amounts),
        (amounts > fence.upper_fence).sum(),
    )


def test_approx_iqr_fence_is_within_rank_error(spark, data_dir):
    amounts = (
        cleaned_payments(spark, data_dir)
        .select("amount")
        .toArrow()["amount"]
        .to_numpy()
    )
    assert_fence_matches_amounts(
        estimates.approx_iqr_fence(spark, data_dir).first(), amounts
    )


def test_approx_iqr_fence_merges_sketches_with_different_distributions(spark):
    df = spark.range(0, 600_000, numPartitions=48).select(
        F.exp(F.col("id") / 1e5 + F.randn(1)).alias("amount")
    )
    assert_fence_matches_amounts(
        sketches.approx_iqr_fence(df).first(), df.toArrow()["amount"].to_numpy()
    )


def test_approx_city_quartiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in load_raw_payments(spark, data_dir).collect():
        for name in sketches.PROFILED_COLUMNS:
            if row.merchant_city is not None and row[name] is not None:
                groups[row.merchant_city, name].append(row[name])
    actual = estimates.approx_city_quartiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        for estimate, probability in zip(row[3:], (0.25, 0.5, 0.75)):
            assert_within_rank_error(estimate, groups[row[:2]], probability)


def test_approx_unique_clients_is_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in (
        cleaned_payments(spark, data_dir)
        .dropna(subset=["merchant_city", "date"])
        .collect()
    ):
        city = row.merchant_city
        month = f"{row.date:%Y-%m}"
        keys = (
            ("city_month", city, month),
            ("city", city, "ALL"),
            ("month", "ALL", month),
            ("total", "ALL", "ALL"),
        )
        for key in keys:
            groups[key].append(row.client_id)
    actual = estimates.approx_unique_clients(spark, data_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, len(clients)) for key, clients in groups.items()
    )
    for row in actual:
        exact = len(set(groups[row[:3]]) - {None})
        assert abs(row.unique_clients - exact) <= max(2, 0.05 * exact)


def test_find_frequent_values_includes_value_exactly_at_threshold(spark):
    position = F.col("id") % 1000
    unique_value = F.col("id").cast("string")
    value = (
        F.when(position < 2, "at the share")
        .when(position == 2, "half the share")
        .otherwise(unique_value)
    )
    df = spark.range(0, 200_000, numPartitions=16).select(value.alias("key"))
    assert sketches.find_frequent_values(df, ["key"]).collect() == [
        ("key", "at the share", 400)
    ]


def test_estimates_handle_empty_input(spark, empty_dir):
    assert estimates.approx_iqr_fence(spark, empty_dir).collect() == [
        (0, None, None, None, 0)
    ]
    assert estimates.approx_city_quartiles(spark, empty_dir).isEmpty()
    assert estimates.approx_unique_clients(spark, empty_dir).isEmpty()
