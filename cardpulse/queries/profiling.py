"""Profiling queries for the raw extract. No cleaning is applied, so duplicate and invalid rows are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import profiling, quality, rankings
from cardpulse.plans.exploration import SUMMARY_TABLE, run_exploration
from cardpulse.queries.inputs import get_extract_path, load_raw_payments
from cardpulse.queries.shared_sql import NULL_CELLS_SQL, RAW_SQL, sql_rounded
from cardpulse.sources.workspace import make_output_path

_DUPLICATE_ROWS_SQL = (
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM raw))"
)


def _frequencies_sql(columns: str) -> str:
    return f"""frequencies AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT {columns} FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY ALL)"""


def _most_frequent_sql(name: str) -> str:
    return f"(SELECT {name} FROM raw WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the date range and counts of rows, columns, clients, duplicate IDs and duplicate rows."""
    return profiling.build_overview(load_raw_payments(spark, data_dir))


DATASET_OVERVIEW_SQL = f"""
WITH {RAW_SQL}
SELECT count(*) AS row_count, (SELECT count(*) - 1 FROM (DESCRIBE card_transactions))::INT AS column_count,
    min(date)::DATE AS first_date, max(date)::DATE AS last_date, count(DISTINCT client_id) AS unique_clients,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM raw)) AS duplicate_ids,
    {_DUPLICATE_ROWS_SQL} AS duplicate_rows
FROM raw"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that duplicate an earlier row across all payment columns."""
    return quality.count_duplicates(load_raw_payments(spark, data_dir)).toDF(
        "duplicate_rows"
    )


DUPLICATE_ROW_COUNT_SQL = (
    f"WITH {RAW_SQL} SELECT {_DUPLICATE_ROWS_SQL} AS duplicate_rows FROM raw"
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column."""
    return profiling.profile_columns(load_raw_payments(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
WITH {RAW_SQL},
described AS (
    SELECT column_name, column_type, (row_number() OVER ())::INT AS position
    FROM (DESCRIBE card_transactions) WHERE column_name <> 'row_seq'),
known AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT column_name, position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM raw) - n AS null_count
FROM described JOIN known USING (column_name)"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the extract in source order."""
    return profiling.preview(load_raw_payments(spark, data_dir))


PREVIEW_ROWS_SQL = f"WITH {RAW_SQL} SELECT * FROM raw ORDER BY row_seq LIMIT 5"


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the numeric and date columns."""
    return profiling.describe(load_raw_payments(spark, data_dir))


DESCRIBE_COLUMNS_SQL = f"WITH {RAW_SQL} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, if('{name}' = 'date', NULL, stddev_samp(x)) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {"epoch(date)" if name == "date" else name}::DOUBLE AS x FROM raw)"""
    for name in "date amount current_age yearly_income total_debt credit_score num_credit_cards birth_year".split()
)


def age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean age."""
    return profiling.compute_value_range(
        load_raw_payments(spark, data_dir), "current_age"
    ).toDF("min_age", "max_age", "avg_age")


AGE_RANGE_SQL = f"""
SELECT min(current_age) AS min_age, max(current_age) AS max_age,
    {sql_rounded("avg(current_age * 1e1)", 0)} / 10 AS avg_age
FROM card_transactions"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct raw value of ``gender`` and ``use_chip``."""
    return profiling.compute_frequencies(
        load_raw_payments(spark, data_dir), profiling.CATEGORY_COLUMNS
    )


VALUE_COUNTS_SQL = f"""
WITH {RAW_SQL}, {_frequencies_sql("gender, use_chip")} SELECT * FROM frequencies ORDER BY column_name, n DESC, value"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage share of each ``gender`` and ``use_chip`` value."""
    return profiling.compute_category_shares(load_raw_payments(spark, data_dir))


CATEGORY_SHARE_SQL = f"""
WITH {RAW_SQL}, {_frequencies_sql("gender, use_chip")}
SELECT *, {sql_rounded("1000 * n / sum(n) OVER (PARTITION BY column_name)", 0)} / 10 AS share_pct
FROM frequencies ORDER BY column_name, n DESC, value"""


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities and top ten states by payment count."""
    return profiling.get_top_values(load_raw_payments(spark, data_dir))


TOP_LOCATIONS_SQL = f"""
WITH {RAW_SQL}, {_frequencies_sql("merchant_city, merchant_state")}
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INT AS position, value, n
FROM frequencies QUALIFY position <= 10"""


def modal_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city and state, with distinct city and state counts."""
    return profiling.compute_modes(load_raw_payments(spark, data_dir)).toDF(
        "top_city", "cities", "top_state", "states"
    )


MODAL_LOCATION_SQL = f"""
WITH {RAW_SQL}
SELECT {_most_frequent_sql("merchant_city")} AS top_city, count(DISTINCT merchant_city) AS cities,
    {_most_frequent_sql("merchant_state")} AS top_state, count(DISTINCT merchant_state) AS states
FROM raw"""


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of income, credit score, amount, age and debt, with each column's mean."""
    return profiling.compute_histograms(load_raw_payments(spark, data_dir))


HISTOGRAMS_SQL = f"""
WITH {RAW_SQL},
measured AS (
    SELECT * FROM (
        UNPIVOT (SELECT yearly_income, credit_score, amount, current_age, total_debt FROM raw)
        ON COLUMNS(*)::DOUBLE INTO NAME column_name VALUE x)
    WHERE isfinite(x)),
ranges AS (
    SELECT column_name, if(column_name = 'current_age', 20, 30) AS bins, avg(x) AS mean,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM measured GROUP BY column_name),
edges AS (
    SELECT *, low + bin * ((high - low) / bins) AS lo,
        if(bin = bins - 1, high, low + (bin + 1) * ((high - low) / bins)) AS hi
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges))
SELECT column_name, bin, lo, hi, count(*) FILTER (x >= lo AND (x < hi OR bin = bins - 1)) AS n, mean
FROM edges JOIN measured USING (column_name) GROUP BY column_name, bin, lo, hi, mean"""


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and value by month."""
    return profiling.compute_monthly_volume(load_raw_payments(spark, data_dir))


MONTHLY_VOLUME_SQL = f"""
WITH {RAW_SQL}
SELECT year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%Y-%m') AS month_label,
    count(transaction_id) AS txn_count, coalesce(sum(amount), 0) AS total_value, avg(amount) AS avg_value
FROM raw WHERE date IS NOT NULL GROUP BY ALL ORDER BY year, month"""


def city_credit_income_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean credit score and by mean income in one pass, with the mean across cities as a baseline."""
    return rankings.rank_cities_by_mean(load_raw_payments(spark, data_dir))


def city_credit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean credit score, with the mean across cities as a baseline."""
    return rankings.rank_cities_by_mean(
        load_raw_payments(spark, data_dir), ["credit_score"]
    )


def city_income_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean income, with the mean across cities as a baseline."""
    return rankings.rank_cities_by_mean(
        load_raw_payments(spark, data_dir), ["yearly_income"]
    )


def _city_means_sql(measure: str) -> str:
    return f"""
SELECT '{measure}' AS measure, merchant_city, avg({measure}) AS city_mean, avg(city_mean) OVER () AS baseline,
    (row_number() OVER (ORDER BY city_mean DESC NULLS LAST, merchant_city))::INT AS position
FROM raw WHERE merchant_city IS NOT NULL GROUP BY merchant_city"""


CITY_CREDIT_RANKING_SQL = f"WITH {RAW_SQL} {_city_means_sql('credit_score')}"
CITY_INCOME_RANKING_SQL = f"WITH {RAW_SQL} {_city_means_sql('yearly_income')}"
CITY_CREDIT_INCOME_RANKING_SQL = (
    f"{CITY_CREDIT_RANKING_SQL} UNION ALL {_city_means_sql('yearly_income')}"
)


def card_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by the number of credit cards the client holds."""
    return profiling.compute_distribution(
        load_raw_payments(spark, data_dir), "num_credit_cards"
    )


CARD_COUNT_DISTRIBUTION_SQL = """
SELECT num_credit_cards, count(*) AS n FROM card_transactions WHERE num_credit_cards IS NOT NULL
GROUP BY ALL ORDER BY num_credit_cards"""


def payment_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and mean amount per payment method (chip or swipe)."""
    return profiling.compute_avg_amount_by_method(load_raw_payments(spark, data_dir))


PAYMENT_AVG_AMOUNT_SQL = f"""
WITH {RAW_SQL}
SELECT if(use_chip = 'Yes', 'Chip/Digital', 'Swipe/Manual') AS payment_method, count(*) AS n, avg(amount) AS avg_amount
FROM raw WHERE use_chip IN ('Yes', 'No') GROUP BY ALL"""


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's 18 summary metrics without writing any output."""
    return profiling.summarize_extract(load_raw_payments(spark, data_dir))


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract's statistics, chart tables and summary CSV, then read back and return the summary."""
    return run_exploration(
        spark,
        get_extract_path(data_dir),
        make_output_path(spark, "exploration"),
        "parquet",
    )[SUMMARY_TABLE]


def _format_mean_sql(expr: str) -> str:
    return f"printf('%.2f', {sql_rounded(f'avg(({expr}) * 1e2)', 0)} / 100)"


EXTRACT_SUMMARY_SQL = f"""
WITH {RAW_SQL},
figures AS (
    SELECT [count(*)::VARCHAR, count(DISTINCT client_id)::VARCHAR, count(DISTINCT merchant_city)::VARCHAR,
        count(DISTINCT merchant_state)::VARCHAR, min(date)::DATE::VARCHAR, max(date)::DATE::VARCHAR,
        {_format_mean_sql("yearly_income")}, {_format_mean_sql("credit_score")}, {_format_mean_sql("amount")},
        {_format_mean_sql("total_debt")}, {_format_mean_sql("num_credit_cards")},
        {_format_mean_sql("if(use_chip = 'Yes', 100, 0)")}, {_format_mean_sql("if(gender = 'Male', 100, 0)")},
        {_format_mean_sql("if(gender = 'Female', 100, 0)")},
        coalesce(sum({NULL_CELLS_SQL}), 0)::VARCHAR, ({_DUPLICATE_ROWS_SQL})::VARCHAR,
        {_most_frequent_sql("merchant_city")}, {_most_frequent_sql("merchant_state")}] AS shown
    FROM raw)
SELECT unnest(range(1, 19))::INT AS position,
    unnest(['Total Transactions', 'Unique Clients', 'Unique Cities', 'Unique States', 'Date Range Start',
            'Date Range End', 'Avg Yearly Income', 'Avg Credit Score', 'Avg Transaction Amount', 'Avg Total Debt',
            'Avg Num Credit Cards', 'Digital Payment %', 'Male %', 'Female %', 'Null Values', 'Duplicate Rows',
            'Top City', 'Top State']) AS metric,
    unnest(shown) AS value
FROM figures ORDER BY position"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of city, state, gender and chip use values to their most frequent spelling."""
    return profiling.find_spelling_variants(load_raw_payments(spark, data_dir))


SPELLING_VARIANTS_SQL = """
SELECT column_name, value, count(*) AS n, first(value) OVER alike AS usual_value, first(count(*)) OVER alike AS usual_n
FROM (
    UNPIVOT (SELECT merchant_city, merchant_state, gender, use_chip FROM card_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
WINDOW alike AS (PARTITION BY column_name, lower(nfc_normalize(trim(value, ' '))) ORDER BY count(*) DESC, value)
QUALIFY value <> usual_value"""
