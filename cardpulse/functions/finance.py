"""Row-level financial indicators for payments. Null inputs return null unless stated otherwise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, PAYMENT_METHODS, Policy
from cardpulse.functions.numeric import (
    clip,
    nan_to_null,
    null_to_false,
    round_half_even,
)


def debt_to_income(debt: Column, income: Column) -> Column:
    """Divide debt by yearly income, rounded to 4 decimal places. Debt with zero income is infinite; 0/0 is null."""
    return nan_to_null(
        F.when(income == 0, debt * math.inf).otherwise(
            round_half_even(F.try_divide(debt, income), 4)
        )
    )


def credit_norm(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Min-max scale a credit score to [0, 1]. Out-of-range scores are not clipped."""
    return (score.cast("double") - policy.lowest_credit_score) / (
        policy.highest_credit_score - policy.lowest_credit_score
    )


def debt_norm(debt_ratio: Column) -> Column:
    """Normalise the debt ratio from 1 (no debt) to 0 (debt at or above yearly income)."""
    return 1 - clip(debt_ratio, 0.0, 1.0)


def income_norm(income: Column, highest_income: Column) -> Column:
    """Log-scale income so that the portfolio's highest income maps to 1."""
    return nan_to_null(F.try_divide(F.log1p(income), F.log1p(highest_income)))


def health_score(
    credit: Column, debt: Column, income: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Return the weighted sum of the three normalised components, rounded to 2 decimal places."""
    return round_half_even(
        credit * policy.credit_weight
        + debt * policy.debt_weight
        + income * policy.income_weight,
        2,
    )


def monthly_income(yearly_income: Column) -> Column:
    """Convert yearly income to monthly income."""
    return yearly_income / 12


def monthly_repayment(debt: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Estimate the monthly debt repayment using the policy's repayment rate."""
    return debt * policy.monthly_repayment_rate


def savings_capacity(income: Column, spending: Column, repayment: Column) -> Column:
    """Return monthly income minus spending and repayment, rounded to 2 decimal places and floored at 0."""
    return clip(nan_to_null(round_half_even(income - spending - repayment, 2)), 0.0)


def is_stressed(
    debt_ratio: Column, score: Column, income: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Flag rows that combine a high debt ratio, low credit score and low income. False if any input is null."""
    return null_to_false(
        (debt_ratio > policy.stress_debt_ratio_above)
        & (score < policy.stress_credit_score_below)
        & (income < policy.stress_income_below)
    )


def payment_method(use_chip: Column) -> Column:
    """Map ``use_chip`` to its payment method label, or null if there is no exact match."""
    label_map = F.create_map(
        *(F.lit(text) for pair in PAYMENT_METHODS.items() for text in pair)
    )
    return F.try_element_at(label_map, use_chip)
