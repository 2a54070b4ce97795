"""Tests for exact quantiles and histograms against NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardpulse.operators.profiling import compute_histograms
from cardpulse.operators.quantiles import (
    collect_quantiles,
    compute_exact_quantiles,
    rank_values,
    with_small_group_quantiles,
)

PROBABILITIES = {
    "lowest": 0,
    "p01": 0.01,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "highest": 1,
}

_rng = np.random.default_rng(7)
SAMPLES = {
    "single": np.array([3.0]),
    "four": np.array([1.0, 2, 4, 10]),
    "constant": np.full(50, 2.5),
    "money": np.round(_rng.lognormal(7, 1, 3_000), 2),
    "one value on a third": np.concatenate(
        [np.full(1_000, 499.0), _rng.uniform(0, 1_000, 2_000)]
    ),
    "both signs and zeros": np.concatenate([_rng.normal(0, 1, 999), [0.0, -0.0] * 20]),
    "neighbouring doubles": 1 + _rng.permutation(2_000) * np.finfo(float).eps,
    "all magnitudes": _rng.choice([-1, 1], 1_500)
    * 10.0 ** _rng.uniform(-323, 300, 1_500),
    "timestamps": 1.7e9 + _rng.uniform(0, 3_600, 2_002),
    "bin edges": np.linspace(-0.3, 2.7, 31).round(1),
}


@pytest.fixture(scope="module")
def values(spark):
    samples_pdf = pd.concat(
        pd.DataFrame({"sample": name, "x": sample}) for name, sample in SAMPLES.items()
    )
    return spark.createDataFrame(samples_pdf).repartition(5)


def expected(name):
    return (
        name,
        len(SAMPLES[name]),
        *np.quantile(SAMPLES[name], list(PROBABILITIES.values())),
    )


@pytest.mark.parametrize("few_groups", [True, False])
def test_distributed_quantiles_match_numpy_exactly(values, few_groups):
    with_nulls_df = values.union(values.withColumn("x", F.lit(None)))
    actual = compute_exact_quantiles(
        with_nulls_df, "x", PROBABILITIES, ["sample"], few_groups
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(map(expected, SAMPLES))


def test_window_quantiles_match_numpy_exactly(values):
    actual = (
        with_small_group_quantiles(values, "x", PROBABILITIES, ["sample"])
        .drop("x")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(map(expected, SAMPLES))


def test_ranks_match_cumulative_counts(values):
    distinct_values, counts = np.unique(
        np.concatenate(list(SAMPLES.values())), return_counts=True
    )
    ranks = sorted(map(tuple, rank_values(values, "x").collect()))
    assert ranks == list(
        zip(distinct_values, counts.cumsum() - counts, counts.cumsum())
    )


@pytest.mark.parametrize("name", [*SAMPLES, "absent"])
def test_collected_quantiles_match_numpy(values, name):
    probabilities = {"low": 0, "q1": 0.25, "odd": 0.377, "q3": 0.75, "high": 1}
    expected_quantiles = (
        np.quantile(SAMPLES[name], list(probabilities.values()))
        if name in SAMPLES
        else []
    )
    actual = collect_quantiles(
        values.where(F.col("sample") == name), "x", probabilities
    )
    assert actual == dict(zip(probabilities, expected_quantiles))


def test_quantiles_treat_infinities_as_min_and_max(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [np.inf, 1, 2, -np.inf, 3]}))
    assert compute_exact_quantiles(
        df, "x", {"low": 0, "q1": 0.25, "high": 1}
    ).first() == (5, -np.inf, 1, np.inf)
    assert collect_quantiles(df, "x", {"low": 0, "q1": 0.25, "high": 1}) == {
        "low": -np.inf,
        "q1": 1,
        "high": np.inf,
    }


@pytest.mark.parametrize(
    "name",
    ["single", "constant", "money", "both signs and zeros", "timestamps", "bin edges"],
)
def test_histograms_match_numpy_and_skip_infinities(spark, name):
    df = spark.createDataFrame(pd.DataFrame({"x": [*SAMPLES[name], np.inf, -np.inf]}))
    bins = compute_histograms(df, {"x": 30}).orderBy("bin").collect()
    counts, edges = np.histogram(SAMPLES[name], 30)
    assert [(row.lo, row.hi, row.n) for row in bins] == list(
        zip(edges, edges[1:], counts)
    )
