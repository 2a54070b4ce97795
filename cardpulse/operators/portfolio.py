"""Pipeline stages that turn a raw extract into inputs for reports and models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions.numeric import double_lit
from cardpulse.operators.anomalies import (
    enrich,
    with_anomaly_label,
    collect_reference_stats,
)
from cardpulse.operators.cleaning import clean, get_max_after_cleaning
from cardpulse.operators.features import (
    INDICATOR_INPUTS,
    with_features,
    with_indicators,
)
from cardpulse.session import cached
from cardpulse.sources.workspace import checkpointed


class Portfolio:
    """Chains cleaning and feature derivation over raw payments with ``row_seq``.

    Stages are lazy, except for the portfolio-wide reference statistics. When only the maximum income is needed,
    it is computed from the raw rows to avoid a shuffle.
    """

    def __init__(self, raw_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> None:
        self.raw = raw_df
        self.policy = policy
        self.cleaned = clean(raw_df)

    @cached_property
    def top_income(self) -> Column:
        """The maximum income after cleaning, used to normalize income in the health score."""
        return double_lit(get_max_after_cleaning(self.raw, "yearly_income"))

    def scored(self) -> DataFrame:
        """Return the cleaned payments with health score, savings capacity, stress flag and their supporting columns."""
        return with_indicators(self.cleaned, self.policy, self.top_income)

    def featured(self) -> DataFrame:
        """Return the cleaned payments with all seventeen features and the stress flag."""
        return with_features(self.cleaned, self.policy, self.top_income)

    def enriched(self) -> DataFrame:
        """Return the detail table with the features, anomaly label and stress flag.

        The maximum income and outlier fence come from one pass over two columns, so full rows are shuffled only once.
        """
        with cached(self.cleaned.select("amount", "yearly_income")) as stats_input_df:
            return enrich(
                self.cleaned,
                self.policy,
                *collect_reference_stats(stats_input_df, self.policy),
            )

    def labelled(self, *col_names: str) -> DataFrame:
        """Return the given columns with the indicators and anomaly label, checkpointing so cleaning runs only once."""
        checkpointed_df = checkpointed(
            self.cleaned.select(*dict.fromkeys((*col_names, *INDICATOR_INPUTS)))
        )
        top_income, fence = collect_reference_stats(checkpointed_df, self.policy)
        return with_anomaly_label(
            with_indicators(checkpointed_df, self.policy, top_income),
            self.policy,
            fence,
        )
