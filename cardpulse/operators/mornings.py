"""Backfill point-in-time metrics for all past daily runs in one pass over the payments instead of one per run.

Runs are numbered as steps. A row survives deduplication for one contiguous range of steps: from its arrival until a
row with the same id and an earlier sort order arrives. Rows are aggregated per step range, and only those aggregates
are exploded to individual steps. There is one run per delivery day, so the number of days bounds every per-run array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import AT_RISK_TIER, DEFAULT_POLICY, HEALTHY_TIER, Policy
from cardpulse.functions.aggregates import row_count, total
from cardpulse.functions.dates import delivery_time
from cardpulse.functions.numeric import to_hundredths
from cardpulse.operators.anomalies import FENCE_MARGIN, upper_fence
from cardpulse.operators.cleaning import (
    EXTRACT,
    FEED,
    MERGED_ORDER,
    PAYMENT_KEY,
    deduplicate,
    filter_positive,
    with_origin,
)
from cardpulse.operators.features import (
    INDICATOR_INPUTS,
    with_health_score,
    with_stress_flag,
)
from cardpulse.operators.quantiles import OUTER_QUARTILES, compute_quantiles_by_step
from cardpulse.operators.reshape import explode_records, union_by_name
from cardpulse.session import run_concurrently
from cardpulse.sources.workspace import checkpointed, staged

_STEP_RANGE_COLUMNS = ("first_step", "last_step")


def _build_run_steps(feed_df: DataFrame) -> DataFrame:
    """Return ``(step, run_date, delivered_rows)`` per delivery day, where ``delivered_rows`` is cumulative."""
    date_window = Window.orderBy("run_date")
    daily_counts_df = feed_df.groupBy(F.col("delivery_date").alias("run_date")).agg(
        row_count().alias("rows")
    )
    step = F.row_number().over(date_window) - 1
    cumulative_rows = F.sum("rows").over(date_window)
    return daily_counts_df.select(
        step.alias("step"), "run_date", cumulative_rows.alias("delivered_rows")
    )


def _build_cleaned_step_ranges(
    extract_df: DataFrame, feed_df: DataFrame, runs_df: DataFrame, last_step: int
) -> DataFrame:
    """Return rows that pass cleaning in any run, with their step range. An id's window has at most one row per run."""
    steps_df = F.broadcast(
        runs_df.select(
            F.col("run_date").alias("delivery_date"), F.col("step").alias("first_step")
        )
    )
    merged_df = with_origin(
        extract_df.withColumn("first_step", F.lit(0)), EXTRACT
    ).unionByName(
        with_origin(feed_df.join(steps_df, "delivery_date"), FEED),
        allowMissingColumns=True,
    )
    sort_key = F.struct(*MERGED_ORDER)
    arrival_window = Window.partitionBy(*PAYMENT_KEY).orderBy("first_step")
    versions_df = (
        deduplicate(merged_df, [*PAYMENT_KEY, "first_step"], MERGED_ORDER)
        .withColumn("is_leader", sort_key == F.min(sort_key).over(arrival_window))
        .filter(F.col("is_leader") & (F.col("first_step") <= last_step))
        .withColumn(
            "last_step",
            F.lead("first_step", default=last_step + 1).over(arrival_window) - 1,
        )
    )
    return filter_positive(versions_df).select(
        *_STEP_RANGE_COLUMNS, "client_id", "date", *INDICATOR_INPUTS
    )


def _explode_steps(df: DataFrame) -> DataFrame:
    return df.withColumn("step", F.explode(F.sequence(*_STEP_RANGE_COLUMNS))).drop(
        *_STEP_RANGE_COLUMNS
    )


def _compute_step_totals(flagged_df: DataFrame) -> DataFrame:
    return _explode_steps(
        flagged_df.groupBy(*_STEP_RANGE_COLUMNS).agg(
            row_count().alias("clean_rows"),
            F.sum("amount").alias("total_value"),
            F.count_if("financial_stress_flag").alias("stressed_rows"),
            F.max("yearly_income").alias("top_income"),
        )
    )


def _compute_step_health_scores(
    df: DataFrame, totals_df: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate health scores by step, scoring each row once per distinct maximum income, the only input that varies."""
    step_incomes_df = totals_df.groupBy("step").agg(
        F.max("top_income").alias("top_income")
    )
    top_incomes = step_incomes_df.agg(F.collect_set("top_income")).scalar()
    exploded_df = df.withColumn("scales", top_incomes).withColumn(
        "top_income", F.explode("scales")
    )
    score_totals_df = (
        with_health_score(exploded_df, policy, F.col("top_income"))
        .groupBy(*_STEP_RANGE_COLUMNS, "top_income")
        .agg(
            F.count("financial_health_score").alias("scored_rows"),
            F.sum(to_hundredths(F.col("financial_health_score"))).alias(
                "score_hundredths"
            ),
            F.count_if(F.col("health_tier") == HEALTHY_TIER).alias("healthy_rows"),
            F.count_if(F.col("health_tier") == AT_RISK_TIER).alias("at_risk_rows"),
        )
    )
    return _explode_steps(score_totals_df).join(
        F.broadcast(step_incomes_df), ["step", "top_income"], "left_semi"
    )


def _count_rows_above_threshold(
    df: DataFrame, col_name: str, thresholds_df: DataFrame, output_col: str
) -> DataFrame:
    """Count the values above each step's ``limit``. Rows are pre-aggregated by the highest threshold they exceed."""
    value = F.col(col_name)
    sorted_thresholds = thresholds_df.agg(F.sort_array(F.collect_set("limit"))).scalar()
    candidates_df = df.withColumn("ladder", sorted_thresholds).filter(
        value > F.get("ladder", 0)
    )
    max_exceeded = F.array_max(
        F.filter("ladder", lambda threshold: value > threshold)
    ).alias("exceeded")
    counts_df = candidates_df.groupBy(*_STEP_RANGE_COLUMNS, max_exceeded).agg(
        row_count().alias(output_col)
    )
    joined_df = _explode_steps(counts_df).join(F.broadcast(thresholds_df), "step")
    return joined_df.filter(F.col("exceeded") >= F.col("limit")).select(
        "step", output_col
    )


def _clients(flagged_df: DataFrame, last_step: int) -> DataFrame:
    """Count distinct clients by tracking when each client's running count of rows, or stressed rows, moves from or to 0."""
    deltas = {
        "unique_clients": F.lit(1),
        "early_warning_clients": F.col("financial_stress_flag").cast("int"),
    }
    start_event = {"at": F.col("first_step"), **deltas}
    end_event = {
        "at": F.col("last_step") + 1,
        **{name: -delta for name, delta in deltas.items()},
    }
    events_df = explode_records(
        flagged_df.dropna(subset="client_id"),
        (start_event, end_event),
        keep=["client_id"],
    )

    def sum_deltas(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in deltas))

    def transition_expr(name: str) -> Column:
        running_count = F.sum(name).over(Window.partitionBy("client_id").orderBy("at"))
        return (
            (running_count > 0).cast("int") - (running_count > F.col(name)).cast("int")
        ).alias(name)

    transitions_df = sum_deltas(
        events_df.filter(F.col("at") <= last_step), ["client_id", "at"]
    ).select("at", *map(transition_expr, deltas))
    return _explode_steps(
        sum_deltas(transitions_df, ["at"]).withColumns(
            {"first_step": F.col("at"), "last_step": F.lit(last_step)}
        )
    )


@contextmanager
def morning_figures(
    extract_df: DataFrame, feed_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Iterator[DataFrame]:
    """Yield point-in-time run metrics with one row per delivery day, valid only inside the ``with`` block.

    Each run uses its own maximum income and exact quartiles, so later deliveries never change its metrics.
    """
    runs_df = checkpointed(_build_run_steps(feed_df))
    last_step = runs_df.count() - 1
    with staged(
        _build_cleaned_step_ranges(extract_df, feed_df, runs_df, last_step),
        "cleaned-spans",
    ) as cleaned_df:
        flagged_df = with_stress_flag(cleaned_df, policy)
        quartiles_df = compute_quantiles_by_step(cleaned_df, "amount", OUTER_QUARTILES)
        totals_df, fences_df, extract_count = run_concurrently(
            cleaned_df.sparkSession,
            partial(checkpointed, _compute_step_totals(flagged_df)),
            partial(
                checkpointed,
                quartiles_df.select("step", upper_fence(policy).alias("upper_fence")),
            ),
            extract_df.count,
        )
        run_times_df = runs_df.select(
            "step", delivery_time(F.col("run_date")).alias("limit")
        )
        amount_thresholds_df = fences_df.select(
            "step", (F.col("upper_fence") + FENCE_MARGIN).alias("limit")
        )
        partial_dfs = [
            *(
                runs_df,
                totals_df,
                fences_df,
                _compute_step_health_scores(cleaned_df, totals_df, policy),
                _clients(flagged_df, last_step),
            ),
            _count_rows_above_threshold(
                cleaned_df, "date", run_times_df, "future_dates"
            ),
            _count_rows_above_threshold(
                cleaned_df, "amount", amount_thresholds_df, "large_rows"
            ),
        ]

        def sum_columns(*col_names: str) -> list[Column]:
            return [total(name).alias(name) for name in col_names]

        metrics_df = (
            union_by_name(partial_dfs)
            .groupBy("step")
            .agg(
                F.max("run_date").alias("run_date"),
                (F.max("delivered_rows") + extract_count).alias("loaded_rows"),
                *sum_columns(
                    "clean_rows", "future_dates", "total_value", "unique_clients"
                ),
                F.try_divide(
                    F.sum("score_hundredths"), F.sum("scored_rows") * 100.0
                ).alias("avg_health_score"),
                *sum_columns("healthy_rows", "at_risk_rows"),
                F.max("upper_fence").alias("upper_fence"),
                *sum_columns("large_rows", "stressed_rows", "early_warning_clients"),
            )
        )
        yield metrics_df.drop("step")
