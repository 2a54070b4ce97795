"""What-if analysis: how the early-warning list would grow with lower incomes, higher debts or lower credit scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions import finance
from cardpulse.functions.aggregates import (
    latest_non_null,
    percent_of_rows,
    row_count,
    total,
)
from cardpulse.operators.reshape import explode_records

_PROFILE_COLUMNS = ("yearly_income", "total_debt", "credit_score")


@dataclass(frozen=True)
class Scenario:
    """Income, debt and credit score adjustments applied uniformly to all clients."""

    name: str
    income_factor: float = 1.0
    debt_factor: float = 1.0
    credit_points: float = 0.0

    def debt(self) -> Column:
        """Return a client's debt under this scenario."""
        return F.col("total_debt") * self.debt_factor

    def is_stressed(self, policy: Policy) -> Column:
        """Check whether a client meets the stress rule under this scenario."""
        income = F.col("yearly_income") * self.income_factor
        score = F.col("credit_score").cast("double") + self.credit_points
        return finance.is_stressed(
            finance.debt_to_income(self.debt(), income), score, income, policy
        )


BASELINE_SCENARIO = Scenario("Today")
SCENARIOS = (
    BASELINE_SCENARIO,
    Scenario("Income down 10%", income_factor=0.9),
    Scenario("Debt up 25%", debt_factor=1.25),
    Scenario("Credit down 50 points", credit_points=-50),
    Scenario("Downturn", income_factor=0.8, debt_factor=1.25, credit_points=-50),
)


def evaluate_stress_scenarios(
    cleaned: DataFrame,
    scenarios: Sequence[Scenario] = SCENARIOS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each scenario's stressed client count, newly stressed count (versus the baseline) and debt at risk.

    Each client is counted once, using their latest non-null income, debt and credit score, or excluded if any is missing.
    """
    client_profiles = (
        cleaned.dropna(subset=["client_id", "date"])
        .groupBy("client_id")
        .agg(*(latest_non_null(name).alias(name) for name in _PROFILE_COLUMNS))
        .dropna(subset=_PROFILE_COLUMNS)
        .withColumn("stressed_today", BASELINE_SCENARIO.is_stressed(policy))
    )
    outcomes = (
        {
            "scenario": scenario.name,
            "stressed": scenario.is_stressed(policy),
            "debt": scenario.debt(),
        }
        for scenario in scenarios
    )
    is_stressed = F.col("stressed")
    return (
        explode_records(client_profiles, outcomes, keep=["stressed_today"])
        .groupBy("scenario")
        .agg(
            row_count().alias("clients"),
            F.count_if(is_stressed).alias("stressed_clients"),
            percent_of_rows(is_stressed).alias("stressed_pct"),
            F.count_if(is_stressed & ~F.col("stressed_today")).alias("newly_stressed"),
            total(F.when(is_stressed, F.col("debt"))).alias("debt_at_risk"),
        )
    )
