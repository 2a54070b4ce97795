"""Helpers for reshaping aggregates into reports and unpivoting columns into rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.schema import alias_columns


def explode_records(
    df: DataFrame, records: Iterable[Mapping[str, Any]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per record. Record values can be columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records. Unlike ``createDataFrame``, this starts no Python worker."""
    parsed_records = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))


def unpivot_to_numbered_rows(
    df: DataFrame, label_col: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Unpivot a single-row aggregate into ``(position, <label_col>, value)`` rows, casting the values to strings."""
    return explode_records(
        df,
        (
            {"position": position, label_col: name, "value": value.cast("string")}
            for position, (name, value) in enumerate(metrics.items(), start=1)
        ),
    )


def unpivot_non_null(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null values into ``(*keep, column_name, value)`` rows, so all columns are processed in one pass."""
    return df.unpivot(list(keep), alias_columns(values), "column_name", "value").filter(
        F.col("value").isNotNull()
    )


def combine_aggregates(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row. Spark runs them as parallel subqueries."""
    subqueries = {
        f"_part_{index}": df.select(F.struct("*")).scalar()
        for index, df in enumerate(other_dfs)
    }
    return first_df.withColumns(subqueries).select(
        *first_df.columns, *(f"{name}.*" for name in subqueries)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
