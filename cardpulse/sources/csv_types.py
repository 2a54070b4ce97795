"""Type inference for the passthrough columns of a CSV extract, based on all of their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.schema import REQUIRED_COLUMNS, column, get_payment_columns

# Ordered from narrowest to widest.
_CANDIDATE_TYPES = ("bigint", "double", "string")
_ALL_NULL_COLUMN_TYPE = "double"

# Zero-padded values are codes, such as postcodes, and would lose their leading zeros in a numeric cast.
_NUMBER_PATTERN = r"\A-?(?!0\d)\d++(?:\.\d++)?\z"


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first type in ``_CANDIDATE_TYPES`` that fits the value, or null for null input."""
    is_integer = ~text.contains(".") & text.try_cast("bigint").isNotNull()
    return F.when(text.rlike(_NUMBER_PATTERN), F.when(is_integer, 0).otherwise(1)).when(
        text.isNotNull(), 2
    )


def with_inferred_types(payments: DataFrame) -> DataFrame:
    """Cast each passthrough string column to the narrowest type that fits all its untrimmed values.

    Inference scans the data once.
    """
    types = dict(payments.dtypes)
    names = [
        name
        for name in get_payment_columns(payments)
        if name not in REQUIRED_COLUMNS and types[name] == "string"
    ]
    if not names:
        return payments
    type_indices = payments.agg(
        *(F.max(_narrowest_type_index(column(name))) for name in names)
    ).first()
    inferred = (
        _ALL_NULL_COLUMN_TYPE if index is None else _CANDIDATE_TYPES[index]
        for index in type_indices
    )
    return payments.withColumns(
        {name: column(name).cast(data_type) for name, data_type in zip(names, inferred)}
    )
