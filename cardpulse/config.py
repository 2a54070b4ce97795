"""Business rule configuration: band edges, score weights, alert thresholds and model settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from itertools import pairwise
from typing import Any


@dataclass(frozen=True)
class Bands:
    """Labelled ``(lower, upper]`` intervals between consecutive edges."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                f"{len(self.labels)} labels need {len(self.labels) + 1} edges, not {len(self.edges)}"
            )
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"Band edges must rise: {self.edges}")


# Bands used in published reports. Amounts are in rupees; L is a lakh (100,000) and K is a thousand.
AGE_GROUPS = Bands(
    (18, 25, 35, 45, 55, 65, 100), ("18-25", "26-35", "36-45", "46-55", "56-65", "65+")
)
INCOME_SEGMENTS = Bands(
    (0, 300_000, 600_000, 1_000_000, 1_500_000, 9_999_999),
    (
        "Low (<3L)",
        "Lower-Mid (3-6L)",
        "Mid (6-10L)",
        "Upper-Mid (10-15L)",
        "High (>15L)",
    ),
)
CREDIT_CATEGORIES = Bands(
    (300, 580, 670, 740, 800, 901), ("Poor", "Fair", "Good", "Very Good", "Excellent")
)
HEALTH_TIERS = Bands(
    (0, 40, 60, 75, 101), ("At Risk", "Needs Attention", "Stable", "Healthy")
)
SAVINGS_SEGMENTS = Bands(
    (0, 5_000, 15_000, 30_000, 9_999_999),
    ("Low (<5K/mo)", "Medium (5-15K)", "High (15-30K)", "Premium (>30K)"),
)
RISK_LABELS = Bands(
    (-1, 20, 50, 75, 101), ("Low Risk", "Medium Risk", "High Risk", "Critical Risk")
)

# Labels displayed and counted in reports.
PAYMENT_METHODS = {"Yes": "Chip/Digital", "No": "Swipe/Manual"}
DIGITAL_METHOD = PAYMENT_METHODS["Yes"]
AT_RISK_TIER = HEALTH_TIERS.labels[0]
HEALTHY_TIER = HEALTH_TIERS.labels[-1]
LARGE_PAYMENT = "Unusually Large"
NORMAL_PAYMENT = "Normal"

# The seven financial indicators used as model features.
INDICATORS = (
    "credit_score",
    "debt_to_income",
    "yearly_income",
    "savings_capacity",
    "num_credit_cards",
    "current_age",
    "financial_health_score",
)


@dataclass(frozen=True)
class ModelSettings:
    """Features, target, hyperparameters and train/test split for the random forest risk model."""

    features: tuple[str, ...] = INDICATORS
    target: str = "financial_stress_flag"
    trees: int = 100
    max_depth: int = 5
    max_bins: int = 64
    seed: int = 42
    test_fraction: float = 0.2
    split_key: str = "row_seq"


@dataclass(frozen=True)
class Policy:
    """All configurable business rules. Operators accept a policy and default to ``DEFAULT_POLICY``."""

    lowest_credit_score: int = 300
    highest_credit_score: int = 900
    high_credit_from: int = 740

    credit_weight: float = 50
    debt_weight: float = 30
    income_weight: float = 20

    monthly_repayment_rate: float = 0.02
    fence_multiplier: float = 1.5

    stress_debt_ratio_above: float = 0.4
    stress_credit_score_below: int = 670
    stress_income_below: float = 400_000

    age_groups: Bands = AGE_GROUPS
    income_segments: Bands = INCOME_SEGMENTS
    credit_categories: Bands = CREDIT_CATEGORIES
    health_tiers: Bands = HEALTH_TIERS
    savings_segments: Bands = SAVINGS_SEGMENTS
    risk_labels: Bands = RISK_LABELS

    model: ModelSettings = ModelSettings()

    def __post_init__(self) -> None:
        if (
            self.health_tiers.labels != HEALTH_TIERS.labels
            or self.risk_labels.labels != RISK_LABELS.labels
        ):
            raise ValueError(
                "Reports count health tiers and risk labels by name; only their edges can change"
            )

    def overridden(self, overrides: Mapping[str, Any]) -> Policy:
        """Return a copy with nested overrides applied, such as ``{"model": {"trees": 50}}``."""
        return _apply_overrides(self, overrides)


def _apply_overrides(setting: Any, override: Any) -> Any:
    if not is_dataclass(setting):
        return tuple(override) if isinstance(override, list) else override
    unknown_keys = set(override) - {field.name for field in fields(setting)}
    if unknown_keys:
        raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
    return replace(
        setting,
        **{
            name: _apply_overrides(getattr(setting, name), value)
            for name, value in override.items()
        },
    )


DEFAULT_POLICY = Policy()
