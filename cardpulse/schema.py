"""The payments table schema and the validation applied to every source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row order is stored explicitly: it determines which duplicate is kept and what a client's "first" value is.
ROW_SEQ = "row_seq"
FEED_SEQ = "feed_seq"

REQUIRED_COLUMNS = {
    "transaction_id": "string",
    "client_id": "string",
    "date": "timestamp_ntz",
    "amount": "double",
    "use_chip": "string",
    "merchant_city": "string",
    "merchant_state": "string",
    "current_age": "int",
    "gender": "string",
    "yearly_income": "double",
    "total_debt": "double",
    "credit_score": "int",
    "num_credit_cards": "int",
}

# Not required by any report, but passed through and included in null and duplicate counts.
PASSTHROUGH_COLUMNS = {
    "card_id": "bigint",
    "merchant_id": "bigint",
    "merchant_category": "string",
    "merchant_postcode": "string",
    "birth_year": "int",
    "occupation": "string",
    "home_address": "string",
    "narration": "string",
}

FEED_COLUMNS = {
    FEED_SEQ: "bigint",
    "delivery_date": "date",
    **REQUIRED_COLUMNS,
    **PASSTHROUGH_COLUMNS,
}

_METADATA_COLUMNS = (ROW_SEQ, FEED_SEQ, "delivery_date", "file_name", "line_no")


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping special characters."""
    return F.col(quoted(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def get_payment_columns(df: DataFrame) -> list[str]:
    """Return the payment column names, excluding ingestion metadata."""
    return [name for name in df.columns if name not in _METADATA_COLUMNS]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"The payments table lacks required columns: {', '.join(missing)}"
        )


def conform(df: DataFrame) -> DataFrame:
    """Validate required columns and replace NaN with null, because Spark sorts NaN above every number."""
    require_columns(df, REQUIRED_COLUMNS)
    return df.withColumns(
        {
            name: F.nanvl(column(name), F.lit(None).cast(data_type))
            for name, data_type in df.dtypes
            if data_type in ("float", "double")
        }
    )
