"""Select cutoffs with a bounded false rejection rate using Learn then Test (Angelopoulos et al., 2021).

A cutoff rejects rows whose ``grade``, an integer in a bounded range, exceeds it. Rows are aggregated by grade
before any window function runs, so groups can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_candidate_cutoffs(graded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group of ``(grade, is_good)`` rows, return a ``cutoff`` midway between each pair of adjacent grades.

    Each candidate includes the ``good_rejected`` and ``bad_rejected`` counts above it, and the group's ``n_good``.
    """
    counts = graded.groupBy(*keys, "grade").agg(
        F.count_if(F.col("is_good")).alias("good"),
        F.count_if(~F.col("is_good")).alias("bad"),
    )
    grade_window = Window.partitionBy(*keys).orderBy(F.desc("grade"))
    preceding_window = grade_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = grade_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        *keys,
        F.floor((F.col("grade") + F.lag("grade").over(grade_window)) / 2).alias(
            "cutoff"
        ),
        F.sum("good").over(preceding_window).alias("good_rejected"),
        F.sum("bad").over(preceding_window).alias("bad_rejected"),
        F.sum("good").over(full_window).alias("n_good"),
    ).filter(F.col("cutoff").isNotNull())


def select_best_cutoffs(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each group's cutoff with the fewest errors, if it beats rejecting nothing. Ties go to the highest."""
    gain = F.col("bad_rejected") - F.col("good_rejected")
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(gain.desc(), F.desc("cutoff"))
    )
    return (
        candidates.filter(gain > 0)
        .withColumn("place", rank)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def max_allowed_failures(trials: Column, risk: float, alpha: Column) -> Column:
    """Return the maximum failures in ``trials`` that still rule out a failure rate above ``risk``.

    This is the largest k with P[Binomial(trials, risk) <= k] <= ``alpha``, or -1 if there is none. The significance
    level ``alpha`` must be below 0.5. The tail is summed exactly, term by term; terms are updated in log space
    because the first ones underflow.
    """

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + F.exp(acc["log_term"])
        log_next = (
            acc["log_term"]
            + F.log((trials - k) / (k + 1))
            + math.log(risk / (1 - risk))
        )
        max_failures = F.when(tail <= alpha, k).otherwise(acc["most"])
        return F.struct(
            tail.alias("tail"), log_next.alias("log_term"), max_failures.alias("most")
        )

    sentinel = F.lit(-1).cast("bigint").alias("most")
    initial = F.struct(
        F.lit(0.0).alias("tail"),
        (trials * math.log1p(-risk)).alias("log_term"),
        sentinel,
    )
    return F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), F.floor(trials * risk)), initial, add_term
    )["most"]
