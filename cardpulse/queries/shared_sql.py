"""DuckDB SQL fragments shared by the query definitions."""

from __future__ import annotations


def sql_rounded(expr: str, decimals: int) -> str:
    """Build SQL that rounds a double by scaling it, rounding half to even and scaling back."""
    scaled = f"(({expr}) * 1e{decimals})"
    return f"(if(abs({scaled} - trunc({scaled})) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 1e{decimals})"


def sql_deduplicate(table: str, order_by: str) -> str:
    """Build SQL that deduplicates on ``transaction_id``, keeping the first row by ``order_by``."""
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by}) = 1"


def sql_with_features(table: str, top_income: str | None = None) -> str:
    """Build SQL that adds the score components, the 17 features and the stress flag to a cleaned table."""
    top_income = top_income or f"(SELECT max(yearly_income) FROM {table})"
    return f"""
    SELECT *,
        year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
        quarter(date)::INT AS quarter, dayname(date) AS day_of_week, coalesce(isodow(date) >= 6, false) AS is_weekend,
        CASE WHEN current_age > 100 THEN NULL WHEN current_age > 65 THEN '65+' WHEN current_age > 55 THEN '56-65'
             WHEN current_age > 45 THEN '46-55' WHEN current_age > 35 THEN '36-45' WHEN current_age > 25 THEN '26-35'
             WHEN current_age > 18 THEN '18-25' END AS age_group,
        CASE WHEN yearly_income > 9999999 THEN NULL WHEN yearly_income > 1500000 THEN 'High (>15L)'
             WHEN yearly_income > 1000000 THEN 'Upper-Mid (10-15L)' WHEN yearly_income > 600000 THEN 'Mid (6-10L)'
             WHEN yearly_income > 300000 THEN 'Lower-Mid (3-6L)' WHEN yearly_income > 0 THEN 'Low (<3L)'
        END AS income_segment,
        CASE WHEN credit_score > 901 THEN NULL WHEN credit_score > 800 THEN 'Excellent'
             WHEN credit_score > 740 THEN 'Very Good' WHEN credit_score > 670 THEN 'Good'
             WHEN credit_score > 580 THEN 'Fair' WHEN credit_score > 300 THEN 'Poor' END AS credit_category,
        CASE WHEN financial_health_score > 101 THEN NULL WHEN financial_health_score > 75 THEN 'Healthy'
             WHEN financial_health_score > 60 THEN 'Stable' WHEN financial_health_score > 40 THEN 'Needs Attention'
             WHEN financial_health_score > 0 THEN 'At Risk' END AS health_tier,
        CASE WHEN savings_capacity > 9999999 THEN NULL WHEN savings_capacity > 30000 THEN 'Premium (>30K)'
             WHEN savings_capacity > 15000 THEN 'High (15-30K)' WHEN savings_capacity > 5000 THEN 'Medium (5-15K)'
             WHEN savings_capacity > 0 THEN 'Low (<5K/mo)' END AS savings_segment,
        CASE use_chip WHEN 'Yes' THEN 'Chip/Digital' WHEN 'No' THEN 'Swipe/Manual' END AS payment_method,
        coalesce(debt_to_income > 4e-1 AND credit_score < 670 AND yearly_income < 400000, false)
            AS financial_stress_flag
    FROM (
        SELECT * EXCLUDE (left_over),
            {sql_rounded("credit_norm * 50 + dti_norm * 30 + income_norm * 20", 2)} AS financial_health_score,
            if(left_over <= 0, 0, left_over) AS savings_capacity
        FROM (
            SELECT *,
                CASE WHEN yearly_income <> 0 THEN {sql_rounded("total_debt / yearly_income", 4)}
                     WHEN yearly_income = 0 AND total_debt <> 0 THEN sign(total_debt) * 'inf'::DOUBLE
                END AS debt_to_income,
                (credit_score::DOUBLE - 300) / 600 AS credit_norm,
                1 - CASE WHEN debt_to_income < 0 THEN 0 WHEN debt_to_income > 1 THEN 1 ELSE debt_to_income END
                    AS dti_norm,
                CASE WHEN yearly_income > -1 AND {top_income} > -1 AND {top_income} <> 0
                     THEN ln(1 + yearly_income) / ln(1 + {top_income}) END AS income_norm,
                yearly_income / 12 AS monthly_income,
                total_debt * 2e-2 AS monthly_debt_emi,
                {sql_rounded("monthly_income - amount - monthly_debt_emi", 2)} AS left_over
            FROM {table}
        )
    )"""


_NAN_AS_NULL = """* REPLACE (
    nullif(amount, 'nan'::DOUBLE) AS amount, nullif(yearly_income, 'nan'::DOUBLE) AS yearly_income,
    nullif(total_debt, 'nan'::DOUBLE) AS total_debt)"""

PAYMENT_COLUMNS_SQL = """transaction_id, client_id, date, amount, use_chip, merchant_city, merchant_state,
    current_age, gender, yearly_income, total_debt, credit_score, num_credit_cards, card_id, merchant_id,
    merchant_category, merchant_postcode, birth_year, occupation, home_address, narration"""
_PAYMENT_COLUMNS = [name.strip() for name in PAYMENT_COLUMNS_SQL.split(",")]
NULL_CELLS_SQL = " + ".join(f"({name} IS NULL)::INT" for name in _PAYMENT_COLUMNS)
_NULL_COLUMN_NAME_EXPRS = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _PAYMENT_COLUMNS
)
NULL_COLUMNS_SQL = f"concat_ws(',', {_NULL_COLUMN_NAME_EXPRS})"

# Each constant below is a list of CTEs for use in a WITH clause.
RAW_SQL = f"raw AS (SELECT {_NAN_AS_NULL} FROM card_transactions)"
CLEANED_SQL = f"""{RAW_SQL},
firsts AS ({sql_deduplicate("raw", "row_seq")}),
cleaned AS (SELECT * FROM firsts WHERE amount > 0)"""
FEATURED_SQL = f"""{CLEANED_SQL},
featured AS ({sql_with_features("cleaned")})"""
FENCE_SQL = """fence AS (
    SELECT count(*) AS row_count, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
           q3 - q1 AS iqr, q3 + 1.5 * iqr AS upper_fence
    FROM cleaned)"""
ENRICHED_SQL = f"""{FEATURED_SQL},
{FENCE_SQL},
enriched AS (
    SELECT *, if(amount > (SELECT upper_fence FROM fence), 'Unusually Large', 'Normal') AS txn_anomaly FROM featured)"""

FEED_SQL = f"feed AS (SELECT {_NAN_AS_NULL} FROM transaction_feed)"
CLEANED_FEED_SQL = f"""{FEED_SQL},
cleaned_feed AS (SELECT * FROM ({sql_deduplicate("feed", "feed_seq")}) WHERE amount > 0)"""
MERGED_SQL = f"""{RAW_SQL},
{FEED_SQL},
both_sources AS (
    SELECT 'extract' AS origin, row_seq AS seq, {PAYMENT_COLUMNS_SQL} FROM raw
    UNION ALL SELECT 'feed', feed_seq, {PAYMENT_COLUMNS_SQL} FROM feed),
merged AS (SELECT * FROM ({sql_deduplicate("both_sources", "origin, seq")}) WHERE amount > 0)"""
