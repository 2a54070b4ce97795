"""Queries for persisted tables built from the extract and incrementally updated from the feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.incremental.views import (
    HealthScores,
    LatestProfiles,
    LedgerView,
    MonthlyTrend,
    ProfileHistory,
)
from cardpulse.operators import alerts
from cardpulse.operators.cleaning import EXTRACT, clean_extract_and_feed
from cardpulse.operators.features import with_stress_flag
from cardpulse.operators.profile_history import PROFILE_COLUMNS
from cardpulse.plans.deliveries import PaymentStore, run_backfill
from cardpulse.queries.inputs import FEED_END, load_raw_payments, load_feed
from cardpulse.queries.reports import MONTH_MEASURES_SQL
from cardpulse.queries.shared_sql import (
    FEED_SQL,
    MERGED_SQL,
    RAW_SQL,
    sql_with_features,
)
from cardpulse.schema import PASSTHROUGH_COLUMNS, ROW_SEQ
from cardpulse.sources.feed import split_by_delivery_period
from cardpulse.sources.workspace import make_output_path

_NUM_RUNS = 2


def _update_store(
    store: PaymentStore,
    spark: SparkSession,
    data_dir: str,
    drop_columns: Sequence[str] = (),
    repeat_last: bool = False,
) -> None:
    """Store the extract and apply the feed. ``repeat_last`` replays the last batch to simulate a scheduler retry."""
    store.apply_extract(load_raw_payments(spark, data_dir).drop(*drop_columns))
    deliveries = split_by_delivery_period(
        load_feed(spark, data_dir).drop(*drop_columns), _NUM_RUNS
    )
    for delivery in deliveries + deliveries[-1:] if repeat_last else deliveries:
        store.apply_delivery(delivery)


def _refresh_and_read_view(
    view: LedgerView, spark: SparkSession, data_dir: str, repeat_last: bool = False
) -> DataFrame:
    store = PaymentStore(spark, make_output_path(spark, "store"), [view])
    _update_store(store, spark, data_dir, tuple(PASSTHROUGH_COLUMNS), repeat_last)
    return view.read()


def feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the persisted table of cleaned payments and return it."""
    store = PaymentStore(spark, make_output_path(spark, "store"))
    _update_store(store, spark, data_dir, repeat_last=True)
    return store.payments()


FEED_MERGE_SQL = f"WITH {MERGED_SQL} SELECT * FROM merged"


def client_profile_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_END
) -> DataFrame:
    """Upsert each client's latest known income, debt and credit score from all deliveries, and return the table."""
    return _refresh_and_read_view(
        LatestProfiles(spark, make_output_path(spark, "profiles"), as_of),
        spark,
        data_dir,
        repeat_last=True,
    )


LATEST_PROFILES_SQL = f"""
WITH {MERGED_SQL}
SELECT client_id,
    arg_max(yearly_income, (date, origin, seq)) AS yearly_income,
    arg_max(total_debt, (date, origin, seq)) AS total_debt,
    arg_max(credit_score, (date, origin, seq)) AS credit_score,
    arg_max(num_credit_cards, (date, origin, seq)) AS num_credit_cards,
    max(date) AS last_date, count(*) AS row_count, sum(amount) AS total_value
FROM merged WHERE client_id IS NOT NULL AND date <= TIMESTAMP '{FEED_END}' GROUP BY client_id"""


def client_profile_history(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_END
) -> DataFrame:
    """Return the SCD Type 2 history of each client's income, debt, credit score and card count after all deliveries."""
    return _refresh_and_read_view(
        ProfileHistory(spark, make_output_path(spark, "history"), as_of),
        spark,
        data_dir,
        repeat_last=True,
    )


PROFILE_HISTORY_SQL = f"""
WITH {MERGED_SQL},
profiles AS (
    SELECT client_id, date AS valid_from,
        {", ".join(f"last({name} IGNORE NULLS) OVER so_far AS {name}" for name in PROFILE_COLUMNS)}
    FROM merged WHERE client_id IS NOT NULL AND date <= TIMESTAMP '{FEED_END}'
    WINDOW so_far AS (PARTITION BY client_id ORDER BY date, origin, seq)
    QUALIFY lead(date) OVER so_far IS DISTINCT FROM date),
versions AS (
    SELECT * FROM profiles WINDOW in_time AS (PARTITION BY client_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
        OR {" OR ".join(f"lag({name}) OVER in_time IS DISTINCT FROM {name}" for name in PROFILE_COLUMNS)})
SELECT client_id, valid_from, lead(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from) AS valid_to,
    {", ".join(PROFILE_COLUMNS)}
FROM versions"""


def daily_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time metrics for each daily run from the extract and the deliveries received by that date."""
    return run_backfill(
        load_raw_payments(spark, data_dir),
        load_feed(spark, data_dir),
        make_output_path(spark, "backfill"),
    )


DAILY_RUN_METRICS_SQL = f"""
WITH {RAW_SQL}, {FEED_SQL},
arrivals AS (
    SELECT DATE '0001-01-01' AS arrived, 0 AS origin, row_seq AS seq, * FROM raw
    UNION ALL BY NAME SELECT delivery_date AS arrived, 1 AS origin, feed_seq AS seq, * FROM feed),
firsts AS (
    SELECT run_date, count(*) OVER (PARTITION BY run_date) AS loaded_rows,
        client_id, date, amount, use_chip, current_age, yearly_income, total_debt, credit_score
    FROM (SELECT DISTINCT delivery_date AS run_date FROM feed) JOIN arrivals ON arrived <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, transaction_id ORDER BY origin, seq) = 1),
mornings AS (
    SELECT run_date, max(loaded_rows) AS loaded_rows, max(yearly_income) FILTER (amount > 0) AS top_income,
        quantile_cont(amount, 0.25) FILTER (amount > 0) AS q1, quantile_cont(amount, 0.75) FILTER (amount > 0) AS q3,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM firsts GROUP BY run_date),
cleaned AS (SELECT firsts.*, top_income FROM firsts JOIN mornings USING (run_date) WHERE amount > 0),
featured AS ({sql_with_features("cleaned", "top_income")})
SELECT run_date, mornings.loaded_rows, count(amount) AS clean_rows,
    count(*) FILTER (date > run_date + INTERVAL 8 HOUR) AS future_dates, coalesce(sum(amount), 0) AS total_value,
    count(DISTINCT client_id) AS unique_clients, avg(financial_health_score) AS avg_health_score,
    count(*) FILTER (health_tier = 'Healthy') AS healthy_rows,
    count(*) FILTER (health_tier = 'At Risk') AS at_risk_rows,
    upper_fence, count(*) FILTER (amount > upper_fence + 1e-6) AS large_rows,
    count(*) FILTER (financial_stress_flag) AS stressed_rows,
    count(DISTINCT client_id) FILTER (financial_stress_flag) AS early_warning_clients
FROM mornings LEFT JOIN featured USING (run_date) GROUP BY run_date, mornings.loaded_rows, upper_fence"""


def monthly_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the persisted monthly trend with all deliveries, flagging months restated by late-arriving payments."""
    return _refresh_and_read_view(
        MonthlyTrend(spark, make_output_path(spark, "trend")), spark, data_dir
    )


REFRESHED_MONTHLY_TREND_SQL = f"""
WITH {MERGED_SQL}
SELECT year(date)::INT AS year, month(date)::INT AS month, {MONTH_MEASURES_SQL},
    CASE WHEN min(origin) = 'feed' THEN 'new' WHEN max(origin) = 'feed' THEN 'restated' ELSE 'unchanged' END AS status
FROM merged WHERE date IS NOT NULL GROUP BY year(date), month(date)"""


def health_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the extract's persisted health scores before and after deliveries raise the maximum income."""
    scores_df = _refresh_and_read_view(
        HealthScores(spark, make_output_path(spark, "scores")), spark, data_dir
    )
    return scores_df.filter(F.col("origin") == EXTRACT).select(
        F.col("seq").alias(ROW_SEQ),
        "client_id",
        F.col("first_score").alias("old_score"),
        F.col("financial_health_score").alias("new_score"),
        F.col("first_tier").alias("old_tier"),
        F.col("health_tier").alias("new_tier"),
        (~F.col("first_tier").eqNullSafe(F.col("health_tier"))).alias("tier_changed"),
    )


HEALTH_RESCORE_SQL = f"""
WITH {MERGED_SQL},
from_extract AS (SELECT * FROM merged WHERE origin = 'extract'),
earlier AS ({sql_with_features("from_extract")}),
later AS ({sql_with_features("from_extract", "(SELECT max(yearly_income) FROM merged)")})
SELECT seq AS row_seq, earlier.client_id,
    earlier.financial_health_score AS old_score, later.financial_health_score AS new_score,
    earlier.health_tier AS old_tier, later.health_tier AS new_tier, old_tier IS DISTINCT FROM new_tier AS tier_changed
FROM earlier JOIN later USING (seq)"""


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each client's stress alert after all deliveries: new, ongoing, recovered or silent (no feed rows)."""
    merged_df = clean_extract_and_feed(
        load_raw_payments(spark, data_dir), load_feed(spark, data_dir)
    )
    return alerts.alert_changes(with_stress_flag(merged_df))


ALERT_CHANGES_SQL = f"""
WITH {MERGED_SQL}, featured AS ({sql_with_features("merged")})
SELECT client_id,
    count(*) FILTER (origin = 'extract' AND financial_stress_flag) AS extract_stressed_rows,
    count(*) FILTER (origin = 'feed') AS feed_rows,
    count(*) FILTER (origin = 'feed' AND financial_stress_flag) AS feed_stressed_rows,
    CASE WHEN extract_stressed_rows = 0 THEN 'new' WHEN feed_stressed_rows > 0 THEN 'ongoing'
         WHEN feed_rows > 0 THEN 'recovered' ELSE 'silent' END AS status
FROM featured WHERE client_id IS NOT NULL GROUP BY client_id HAVING bool_or(financial_stress_flag)"""
