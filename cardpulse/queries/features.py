"""Feature queries over cleaned payments, by feature group and as a single detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import features
from cardpulse.queries.inputs import cleaned_payments, load_portfolio
from cardpulse.queries.shared_sql import ENRICHED_SQL, FEATURED_SQL, PAYMENT_COLUMNS_SQL
from cardpulse.schema import ROW_SEQ
from cardpulse.sources.tables import write_table
from cardpulse.sources.workspace import make_output_path


def _per_payment_sql(columns: str) -> str:
    return f"WITH {FEATURED_SQL} SELECT row_seq, {columns} FROM featured"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar columns and weekend flag for each payment."""
    return features.with_calendar(cleaned_payments(spark, data_dir)).select(
        ROW_SEQ, "date", *features.CALENDAR_COLUMNS
    )


CALENDAR_FEATURES_SQL = _per_payment_sql(
    "date, year, month, month_name, quarter, day_of_week, is_weekend"
)


def _select_segment_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return features.with_segments(cleaned_payments(spark, data_dir)).select(
        ROW_SEQ, *columns
    )


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age group, income segment, credit category and payment method for each payment."""
    return _select_segment_columns(
        spark,
        data_dir,
        "age_group",
        "income_segment",
        "credit_category",
        "payment_method",
    )


SEGMENT_LABELS_SQL = _per_payment_sql(
    "age_group, income_segment, credit_category, payment_method"
)


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's age and age group for each payment."""
    return _select_segment_columns(spark, data_dir, "current_age", "age_group")


AGE_GROUP_SQL = _per_payment_sql("current_age, age_group")


def income_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's yearly income and income segment for each payment."""
    return _select_segment_columns(spark, data_dir, "yearly_income", "income_segment")


INCOME_SEGMENT_SQL = _per_payment_sql("yearly_income, income_segment")


def credit_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's credit score and credit category for each payment."""
    return _select_segment_columns(spark, data_dir, "credit_score", "credit_category")


CREDIT_CATEGORY_SQL = _per_payment_sql("credit_score, credit_category")


def payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ``use_chip`` value and the payment method it maps to."""
    return _select_segment_columns(spark, data_dir, "use_chip", "payment_method")


PAYMENT_METHOD_SQL = _per_payment_sql("use_chip, payment_method")


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total debt, yearly income and the debt-to-income ratio for each payment."""
    features_df = features.with_debt_ratio(cleaned_payments(spark, data_dir))
    return features_df.select(ROW_SEQ, "total_debt", "yearly_income", "debt_to_income")


DEBT_TO_INCOME_SQL = _per_payment_sql("total_debt, yearly_income, debt_to_income")


def _scored(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_portfolio(spark, data_dir).scored().select(ROW_SEQ, *columns)


def financial_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health score, its credit, debt and income components, and the health tier for each payment."""
    output_columns = (
        "debt_to_income",
        *features.SCORE_COMPONENTS,
        "financial_health_score",
        "health_tier",
    )
    return _scored(spark, data_dir, *output_columns)


FINANCIAL_HEALTH_SCORE_SQL = _per_payment_sql(
    "debt_to_income, credit_norm, dti_norm, income_norm, financial_health_score, health_tier"
)


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three unweighted health score components for each payment."""
    return _scored(spark, data_dir, *features.SCORE_COMPONENTS)


SCORE_COMPONENTS_SQL = _per_payment_sql("credit_norm, dti_norm, income_norm")


def health_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client ID, health score and health tier for each payment."""
    return _scored(
        spark, data_dir, "client_id", "financial_health_score", "health_tier"
    )


HEALTH_TIER_SQL = _per_payment_sql("client_id, financial_health_score, health_tier")


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client ID, monthly income and monthly debt instalment for each payment."""
    features_df = features.with_cashflow(cleaned_payments(spark, data_dir))
    return features_df.select(
        ROW_SEQ, "client_id", "monthly_income", "monthly_debt_emi"
    )


MONTHLY_CASHFLOW_SQL = _per_payment_sql("client_id, monthly_income, monthly_debt_emi")


def savings_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cash flow, savings capacity net of the payment amount, and savings segment."""
    features_df = features.with_savings_capacity(cleaned_payments(spark, data_dir))
    return features_df.select(
        ROW_SEQ,
        "monthly_income",
        "monthly_debt_emi",
        "savings_capacity",
        "savings_segment",
    )


SAVINGS_CAPACITY_SQL = _per_payment_sql(
    "monthly_income, monthly_debt_emi, savings_capacity, savings_segment"
)


def savings_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client ID, savings capacity and savings segment for each payment."""
    features_df = features.with_savings_capacity(cleaned_payments(spark, data_dir))
    return features_df.select(
        ROW_SEQ, "client_id", "savings_capacity", "savings_segment"
    )


SAVINGS_SEGMENT_SQL = _per_payment_sql("client_id, savings_capacity, savings_segment")


def financial_stress_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments where the client has a combination of high debt, a low credit score and low income."""
    features_df = features.with_stress_flag(cleaned_payments(spark, data_dir))
    return features_df.select(
        ROW_SEQ, "client_id", "debt_to_income", "financial_stress_flag"
    )


FINANCIAL_STRESS_FLAG_SQL = _per_payment_sql(
    "client_id, debt_to_income, financial_stress_flag"
)


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail table with all seventeen features and both flags, and read it back."""
    return write_table(
        load_portfolio(spark, data_dir).enriched(),
        make_output_path(spark, "detail"),
        "payments",
    )


ENRICHED_TRANSACTIONS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT row_seq, {PAYMENT_COLUMNS_SQL},
    year, month, month_name, quarter, day_of_week, is_weekend, age_group, income_segment, credit_category,
    debt_to_income, financial_health_score, health_tier, monthly_income, monthly_debt_emi, savings_capacity,
    savings_segment, payment_method, txn_anomaly, financial_stress_flag
FROM enriched"""
