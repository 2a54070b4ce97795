"""Feature engineering for cleaned payments: calendar, segment, health, savings and stress columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions import dates, finance
from cardpulse.functions.numeric import band_label, null_to_false
from cardpulse.schema import quoted

INDICATOR_INPUTS = ("amount", "credit_score", "yearly_income", "total_debt")
SCORE_COMPONENTS = ("credit_norm", "dti_norm", "income_norm")
CALENDAR_COLUMNS = (
    "year",
    "month",
    "month_name",
    "quarter",
    "day_of_week",
    "is_weekend",
)

# Listed in the column order of the detail table.
FEATURE_COLUMNS = (
    *CALENDAR_COLUMNS,
    "age_group",
    "income_segment",
    "credit_category",
    "debt_to_income",
    "financial_health_score",
    "health_tier",
    "monthly_income",
    "monthly_debt_emi",
    "savings_capacity",
    "savings_segment",
    "payment_method",
)


def highest_income(cleaned_df: DataFrame) -> DataFrame:
    """Return one row with the portfolio's maximum income, used to normalize income in every health score."""
    return cleaned_df.agg(F.max("yearly_income").alias("highest_income"))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``date``. ``is_weekend`` is false when the date is null."""
    date = F.col("date")
    return df.withColumns(
        {
            "year": F.year(date),
            "month": F.month(date),
            "month_name": dates.month_name(date),
            "quarter": F.quarter(date),
            "day_of_week": dates.weekday_name(date),
            "is_weekend": null_to_false(dates.is_weekend(date)),
        }
    )


def with_segments(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the age group, income segment, credit category and payment method."""
    return df.withColumns(
        {
            "age_group": band_label(F.col("current_age"), policy.age_groups),
            "income_segment": band_label(
                F.col("yearly_income"), policy.income_segments
            ),
            "credit_category": band_label(
                F.col("credit_score"), policy.credit_categories
            ),
            "payment_method": finance.payment_method(F.col("use_chip")),
        }
    )


def with_debt_ratio(df: DataFrame) -> DataFrame:
    """Add ``debt_to_income``."""
    return df.withColumn(
        "debt_to_income",
        finance.debt_to_income(F.col("total_debt"), F.col("yearly_income")),
    )


def with_health_score(
    df: DataFrame, policy: Policy = DEFAULT_POLICY, top_income: Column | None = None
) -> DataFrame:
    """Add the debt ratio, the three score components, the health score and its tier.

    ``top_income`` normalizes the income component and defaults to the maximum income in ``df``. Pass the
    portfolio-wide maximum when scoring a subset, or the scores won't be comparable.
    """
    if top_income is None:
        top_income = highest_income(df).scalar()
    components = {
        "credit_norm": finance.credit_norm(F.col("credit_score"), policy),
        "dti_norm": finance.debt_norm(F.col("debt_to_income")),
        "income_norm": finance.income_norm(F.col("yearly_income"), top_income),
    }
    return (
        with_debt_ratio(df)
        .withColumns(components)
        .withColumn(
            "financial_health_score",
            finance.health_score(*map(F.col, SCORE_COMPONENTS), policy),
        )
        .withColumn(
            "health_tier",
            band_label(F.col("financial_health_score"), policy.health_tiers),
        )
    )


def with_cashflow(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the monthly income and the monthly debt instalment."""
    return df.withColumns(
        {
            "monthly_income": finance.monthly_income(F.col("yearly_income")),
            "monthly_debt_emi": finance.monthly_repayment(F.col("total_debt"), policy),
        }
    )


def with_savings_capacity(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the cash flow columns, the savings capacity (net of this row's payment only) and its segment."""
    capacity = finance.savings_capacity(
        F.col("monthly_income"), F.col("amount"), F.col("monthly_debt_emi")
    )
    return (
        with_cashflow(df, policy)
        .withColumn("savings_capacity", capacity)
        .withColumn(
            "savings_segment",
            band_label(F.col("savings_capacity"), policy.savings_segments),
        )
    )


def with_stress_flag(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the debt ratio and ``financial_stress_flag``."""
    is_stressed = finance.is_stressed(
        F.col("debt_to_income"), F.col("credit_score"), F.col("yearly_income"), policy
    )
    return with_debt_ratio(df).withColumn("financial_stress_flag", is_stressed)


def with_indicators(
    df: DataFrame, policy: Policy = DEFAULT_POLICY, top_income: Column | None = None
) -> DataFrame:
    """Add the health score, savings capacity and stress flag, along with their supporting columns."""
    return with_stress_flag(
        with_savings_capacity(with_health_score(df, policy, top_income), policy), policy
    )


def with_features(
    df: DataFrame, policy: Policy = DEFAULT_POLICY, top_income: Column | None = None
) -> DataFrame:
    """Add all seventeen features and the stress flag. Spark prunes the columns that a report doesn't read."""
    derived_cols = (*FEATURE_COLUMNS, "financial_stress_flag")
    features_df = with_calendar(
        with_segments(with_indicators(df, policy, top_income), policy)
    )
    return features_df.select(
        *(quoted(name) for name in df.columns if name not in derived_cols),
        *derived_cols,
    )
