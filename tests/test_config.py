"""Tests for overriding and validating the business rules."""

import json
from dataclasses import asdict

import pytest

from cardpulse.config import DEFAULT_POLICY, Bands
from cardpulse.operators.anomalies import enrich
from tests.samples import make_df, make_payment


def test_policy_round_trips_through_json():
    policy = DEFAULT_POLICY.overridden(
        {
            "debt_weight": 40,
            "model": {"trees": 7},
            "health_tiers": {"edges": [0, 1, 2, 3, 4]},
        }
    )
    assert (policy.debt_weight, policy.model.trees, policy.model.max_depth) == (
        40,
        7,
        5,
    )
    assert DEFAULT_POLICY.overridden(json.loads(json.dumps(asdict(policy)))) == policy


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"model": {"tress": 7}}, "Unknown settings: tress"),
        ({"age_groups": {"edges": [1, 2]}}, "6 labels need 7 edges"),
        ({"health_tiers": {"labels": ["a", "b", "c", "d"]}}, "only their edges"),
    ],
)
def test_invalid_overrides_are_rejected(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        DEFAULT_POLICY.overridden(changes)


def test_band_edges_must_be_strictly_increasing():
    with pytest.raises(ValueError, match="must rise"):
        Bands((0, 5, 5), ("low", "high"))


def test_enrich_applies_policy_overrides(spark):
    policy = DEFAULT_POLICY.overridden(
        {
            "credit_weight": 0,
            "debt_weight": 50,
            "income_weight": 0,
            "monthly_repayment_rate": 0.5,
            "fence_multiplier": 0,
            "stress_debt_ratio_above": 0.05,
            "stress_credit_score_below": 800,
            "stress_income_below": 1e6,
            "age_groups": {"edges": [0, 200], "labels": ["any"]},
        }
    )
    row = (
        enrich(make_df(spark, [make_payment(1), make_payment(2, amount=200.0)]), policy)
        .filter("row_seq = 2")
        .first()
    )
    assert (row.financial_health_score, row.savings_capacity, row.age_group) == (
        45.0,
        19_800.0,
        "any",
    )
    assert (row.financial_stress_flag, row.txn_anomaly) == (True, "Unusually Large")
