"""Client-level views. Each pre-aggregates, so a hot key like a pooled account is only a few rows at the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, DIGITAL_METHOD, LARGE_PAYMENT, Policy
from cardpulse.functions import finance
from cardpulse.functions.aggregates import latest_non_null, row_count
from cardpulse.functions.dates import month_index, month_label
from cardpulse.functions.numeric import clip, nan_to_null, percent, round_sum
from cardpulse.operators.reshape import explode_records
from cardpulse.schema import ROW_SEQ, alias_columns


def group_by_client_month(df: DataFrame) -> GroupedData:
    """Group by client and ``month_index``, excluding rows with a null client id or date."""
    valid_df = df.dropna(subset=["client_id", "date"])
    return valid_df.groupBy(
        "client_id", month_index(F.col("date")).alias("month_index")
    )


def client_profiles(enriched_df: DataFrame) -> DataFrame:
    """Build one profile per client: activity, spending, most frequent city, health, savings capacity and flag counts."""
    agg_exprs = {
        "row_count": row_count(),
        "total_value": F.sum("amount"),
        "digital_rows": F.count_if(
            finance.payment_method(F.col("use_chip")) == DIGITAL_METHOD
        ),
        "score_sum": F.sum("financial_health_score"),
        "score_rows": F.count("financial_health_score"),
        "capacity_sum": F.sum("savings_capacity"),
        "capacity_rows": F.count("savings_capacity"),
        "large_rows": F.count_if(F.col("txn_anomaly") == LARGE_PAYMENT),
        "stressed_rows": F.count_if("financial_stress_flag"),
        "first_date": F.min("date"),
        "last_date": F.max("date"),
    }
    client_city_df = (
        enriched_df.dropna(subset="client_id")
        .groupBy("client_id", "merchant_city")
        .agg(*alias_columns(agg_exprs))
    )
    city_sort_key = F.when(
        F.col("merchant_city").isNotNull(),
        F.struct(-F.col("row_count"), "merchant_city"),
    )
    return client_city_df.groupBy("client_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total_value").alias("total_value"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("merchant_city", city_sort_key).alias("top_city"),
        percent(F.sum("digital_rows"), F.sum("row_count")).alias("digital_pct"),
        F.try_divide(F.sum("score_sum"), F.sum("score_rows")).alias("avg_health_score"),
        F.try_divide(F.sum("capacity_sum"), F.sum("capacity_rows")).alias(
            "avg_savings_capacity"
        ),
        F.sum("large_rows").alias("large_rows"),
        F.sum("stressed_rows").alias("stressed_rows"),
    )


def compute_client_tier_shares(
    scored_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each health tier's share of payments and of clients, assigning clients to their last non-null tier."""
    tier_labels = dict(enumerate(policy.health_tiers.labels))
    tier_index = (
        F.array_position(F.lit(list(tier_labels.values())), F.col("health_tier")) - 1
    )
    client_tiers_df = (
        scored_df.dropna(subset="client_id")
        .withColumn("tier", tier_index)
        .groupBy("client_id")
        .agg(
            F.count("tier").alias("rows"),
            F.max_by("tier", F.when(F.col("tier").isNotNull(), F.col(ROW_SEQ))).alias(
                "last_tier"
            ),
            *(
                F.count_if(F.col("tier") == index).alias(f"rows_{index}")
                for index in tier_labels
            ),
        )
    )
    totals_df = client_tiers_df.agg(
        F.sum("rows").alias("rows"),
        F.count("last_tier").alias("clients"),
        *(F.sum(f"rows_{index}").alias(f"rows_{index}") for index in tier_labels),
        *(
            F.count_if(F.col("last_tier") == index).alias(f"clients_{index}")
            for index in tier_labels
        ),
    )
    records = (
        {
            "health_tier": label,
            "row_count": F.col(f"rows_{index}"),
            "row_pct": percent(F.col(f"rows_{index}"), F.col("rows")),
            "clients": F.col(f"clients_{index}"),
            "client_pct": percent(F.col(f"clients_{index}"), F.col("clients")),
        }
        for index, label in tier_labels.items()
    )
    return explode_records(totals_df, records).filter(F.col("row_count") > 0)


def compute_health_tier_migration(scored_df: DataFrame) -> DataFrame:
    """Count clients per tier transition between consecutive months, including those whose tier is unchanged."""
    monthly_df = (
        group_by_client_month(scored_df)
        .agg(latest_non_null("health_tier").alias("to_tier"))
        .dropna(subset="to_tier")
    )
    client_window = Window.partitionBy("client_id").orderBy("month_index")
    is_consecutive_month = (
        F.lag("month_index").over(client_window) == F.col("month_index") - 1
    )
    transitions_df = (
        monthly_df.withColumn(
            "from_tier",
            F.when(is_consecutive_month, F.lag("to_tier").over(client_window)),
        )
        .dropna(subset="from_tier")
        .groupBy("month_index", "from_tier", "to_tier")
        .agg(row_count().alias("clients"))
    )
    from_tier_total = F.sum("clients").over(
        Window.partitionBy("month_index", "from_tier")
    )
    return transitions_df.select(
        month_label(F.col("month_index")).alias("month_label"),
        "from_tier",
        "to_tier",
        "clients",
        percent(F.col("clients"), from_tier_total).alias("share_pct"),
    )


def compute_client_monthly_savings(
    cleaned_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each client's monthly savings capacity from that month's total spending and latest income and debt."""
    monthly_df = group_by_client_month(cleaned_df).agg(
        row_count().alias("row_count"),
        F.sum("amount").alias("spent"),
        latest_non_null("yearly_income").alias("yearly_income"),
        latest_non_null("total_debt").alias("total_debt"),
    )
    monthly_income = finance.monthly_income(F.col("yearly_income"))
    surplus = (
        monthly_income
        - F.col("spent")
        - finance.monthly_repayment(F.col("total_debt"), policy)
    )
    return monthly_df.select(
        "client_id",
        month_label(F.col("month_index")).alias("month_label"),
        "row_count",
        round_sum(F.col("spent"), 2).alias("spending"),
        "yearly_income",
        "total_debt",
        clip(nan_to_null(round_sum(surplus, 2)), 0.0).alias("savings_capacity"),
    )


def build_retention_cohorts(cleaned_df: DataFrame) -> DataFrame:
    """Compute monthly retention and spending per cohort, where a client's cohort is the month of their first payment."""
    monthly_df = group_by_client_month(cleaned_df).agg(F.sum("amount").alias("spent"))
    cohort_activity_df = (
        monthly_df.withColumn(
            "cohort", F.min("month_index").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort", "month_index")
        .agg(row_count().alias("active_clients"), F.sum("spent").alias("total_value"))
        .withColumn(
            "cohort_clients", F.max("active_clients").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity_df.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        (F.col("month_index") - F.col("cohort")).alias("months_later"),
        "cohort_clients",
        "active_clients",
        percent(F.col("active_clients"), F.col("cohort_clients")).alias("retained_pct"),
        "total_value",
    )
