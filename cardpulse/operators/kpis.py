"""Portfolio KPIs as numeric values, formatted strings and a text digest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import (
    AT_RISK_TIER,
    DEFAULT_POLICY,
    DIGITAL_METHOD,
    HEALTHY_TIER,
    LARGE_PAYMENT,
    Policy,
)
from cardpulse.functions.aggregates import first_non_null, row_count, total
from cardpulse.functions.display import (
    format_thousands,
    format_score,
    percentage,
    rupees,
)
from cardpulse.functions.numeric import to_hundredths, percent
from cardpulse.operators.reshape import unpivot_to_numbered_rows, combine_aggregates

# Maps each digest label to the corresponding KPI summary label.
_DIGEST_LABELS = {
    "Total Clients": "Unique Clients",
    "Total Transactions": "Total Transactions",
    "Total Transaction Value": "Total Transaction Value (Rs)",
    "Average Financial Health Score": "Avg Financial Health Score",
    "Healthy Clients": "Healthy Clients %",
    "Early Warning Clients": "Early Warning Clients",
    "Average Monthly Savings Capacity": "Avg Monthly Savings Capacity",
    "Digital Payment Adoption": "Digital Payment Adoption %",
    "Report Generated": "Report Generated",
}


def compute_client_mean(df: DataFrame, col_name: str) -> DataFrame:
    """Return one row with the mean of each client's first non-null value, so high-volume clients count only once."""
    clients_df = (
        df.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(first_non_null(col_name).alias(col_name))
    )
    return clients_df.agg(
        F.count(col_name).alias("clients"), F.avg(col_name).alias("mean")
    )


def compute_kpi_values(
    features_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the KPIs as one numeric row. Percentages and means are over rows; only income is averaged over clients.

    A single pass aggregates by client and by merchant location using grouping sets. Totals are rolled up from the
    per-client aggregates, and distinct counts come from the grouping keys.
    """
    pct_conditions = {
        "healthy_pct": F.col("health_tier") == HEALTHY_TIER,
        "at_risk_pct": F.col("health_tier") == AT_RISK_TIER,
        "digital_pct": F.col("payment_method") == DIGITAL_METHOD,
        "high_credit_pct": F.col("credit_score") >= policy.high_credit_from,
    }
    mean_sources = {
        "avg_health_score": "financial_health_score",
        "avg_savings_capacity": "savings_capacity",
    }
    location_cols = ["merchant_city", "merchant_state"]
    grouped_df = features_df.groupingSets(
        [["client_id"], location_cols], "client_id", *location_cols
    ).agg(
        (F.grouping("client_id") == 0).alias("by_client"),
        row_count().alias("rows"),
        F.sum("amount").alias("value"),
        first_non_null("yearly_income").alias("income"),
        F.bool_or("financial_stress_flag").alias("stressed"),
        *(
            F.count_if(condition).alias(f"{name}_rows")
            for name, condition in pct_conditions.items()
        ),
        *(
            F.count(source).alias(f"{name}_rows")
            for name, source in mean_sources.items()
        ),
        *(
            F.sum(to_hundredths(F.col(source))).alias(f"{name}_hundredths")
            for name, source in mean_sources.items()
        ),
    )

    def total_expr(name: str) -> Column:
        return total(F.when(F.col("by_client"), F.col(name)))

    def pct_expr(name: str) -> Column:
        return percent(total_expr(f"{name}_rows"), total_expr("rows")).alias(name)

    def mean_expr(name: str) -> Column:
        return F.try_divide(
            total_expr(f"{name}_hundredths"), total_expr(f"{name}_rows") * 100.0
        ).alias(name)

    has_client_id = F.col("client_id").isNotNull()
    return grouped_df.agg(
        total_expr("rows").alias("total_transactions"),
        total_expr("value").alias("total_value"),
        F.try_divide(total_expr("value"), total_expr("rows")).alias("avg_value"),
        F.count("client_id").alias("unique_clients"),
        F.avg(F.when(has_client_id, F.col("income"))).alias("avg_client_income"),
        mean_expr("avg_health_score"),
        pct_expr("healthy_pct"),
        pct_expr("at_risk_pct"),
        F.count_if(has_client_id & F.col("stressed")).alias("early_warning_clients"),
        mean_expr("avg_savings_capacity"),
        pct_expr("digital_pct"),
        pct_expr("high_credit_pct"),
        F.count_distinct("merchant_city").alias("cities"),
        F.count_distinct("merchant_state").alias("states"),
    )


def _format_kpis(as_of: datetime) -> dict[str, Column]:
    """Map published KPI labels to formatted values. The "Clients %" and "Users %" KPIs are percentages of rows."""
    return {
        "Total Transactions": format_thousands(F.col("total_transactions")),
        "Total Transaction Value (Rs)": rupees(F.col("total_value")),
        "Avg Transaction Value (Rs)": rupees(F.col("avg_value")),
        "Unique Clients": format_thousands(F.col("unique_clients")),
        "Avg Yearly Income (Rs)": rupees(F.col("avg_client_income")),
        "Avg Financial Health Score": format_score(F.col("avg_health_score")),
        "Healthy Clients %": percentage(F.col("healthy_pct")),
        "Early Warning Clients": format_thousands(F.col("early_warning_clients")),
        "Avg Monthly Savings Capacity": rupees(F.col("avg_savings_capacity")),
        "Digital Payment Adoption %": percentage(F.col("digital_pct")),
        "High Credit Score Users %": percentage(F.col("high_credit_pct")),
        "Cities Covered": F.col("cities"),
        "States Covered": F.col("states"),
        "Report Generated": F.lit(f"{as_of:%Y-%m-%d %H:%M}"),
    }


def kpi_summary(values: DataFrame, as_of: datetime) -> DataFrame:
    """Unpivot the output of ``compute_kpi_values`` into fourteen formatted ``(position, kpi, value)`` rows."""
    return unpivot_to_numbered_rows(values, "kpi", _format_kpis(as_of))


def kpi_digest(values: DataFrame, as_of: datetime) -> DataFrame:
    """Format the output of ``compute_kpi_values`` as a nine-line digest, used to write the executive summary."""
    formatted_kpis = {
        kpi: F.ifnull(value, F.lit("N/A")) for kpi, value in _format_kpis(as_of).items()
    }
    lines = (
        F.concat(F.lit(f"- {label}: "), formatted_kpis[kpi])
        for label, kpi in _DIGEST_LABELS.items()
    )
    return values.select(F.concat_ws("\n", *lines).alias("digest"))


def compute_run_metrics(raw_df: DataFrame, enriched_df: DataFrame) -> DataFrame:
    """Return one row with the row counts that monitoring tracks across runs."""
    return combine_aggregates(
        raw_df.agg(row_count().alias("loaded_rows")),
        enriched_df.agg(
            row_count().alias("clean_rows"),
            F.count_if(F.col("health_tier") == HEALTHY_TIER).alias("healthy_rows"),
            F.count_if(F.col("health_tier") == AT_RISK_TIER).alias("at_risk_rows"),
            F.count_if(F.col("txn_anomaly") == LARGE_PAYMENT).alias("large_rows"),
            F.count_if("financial_stress_flag").alias("stressed_rows"),
        ),
    )
