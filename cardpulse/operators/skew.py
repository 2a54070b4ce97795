"""Keeping any one task small: for keys such as a pooled account, for broadcasts and for final merges."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cardpulse.functions.aggregates import row_count, total
from cardpulse.schema import column

# A key is hot when it has more rows than both limits allow. Fewer than 1 / HOT_SHARE keys can pass
# the second one, which bounds the list of hot keys whatever the size of the table.
HOT_KEY_MIN_ROWS = 1_000
HOT_SHARE = 0.000_01

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_FAN_IN = 10_000

# A Bloom filter of this many 64-bit words holds 40 million keys at about 6% false matches.
FILTER_WORDS = 2**22

_WORD_BYTES = 8


def limit_fan_in(rows: DataFrame) -> DataFrame:
    """Let each task read several splits of a huge table, ahead of a sketch or a top-k.

    One task merges the results of all the others, so their number must not grow with the table.
    """
    return rows.coalesce(MAX_FAN_IN)


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on equally named keys, with null matching null as it does in a grouping."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys too frequent for one task to take, marked for broadcast."""
    sizes = rows.groupBy(*keys).agg(row_count().alias("_size"))
    limit = sizes.select(
        F.greatest(F.sum("_size") * HOT_SHARE, F.lit(HOT_KEY_MIN_ROWS))
    ).scalar()
    return F.broadcast(sizes.filter(F.col("_size") > limit).drop("_size"))


def split_by_keys(rows: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is listed, and all the others."""
    return join_null_safe(rows, listed, listed.columns, "left_semi"), join_null_safe(
        rows, listed, listed.columns, "left_anti"
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """About what a value takes in a row: one word, and its content if that has no fixed size."""
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (BinaryType, StringType)):
        return F.lit(_WORD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _WORD_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether rows are small enough to send to every executor. This runs their plan."""
    return (
        rows.agg(
            total(sum(map(_estimate_field_bytes, rows.schema), _WORD_BYTES))
        ).first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark rows for broadcast if their measured size allows it; otherwise their joins shuffle."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def bloom_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Thin out a large table ahead of a join: keep every row whose key is in ``others``, and few of the rest.

    Each key of ``others`` sets three bits in one word of a Bloom filter. That is broadcast with at most
    ``FILTER_WORDS`` rows however many keys there are; more keys only let more rows through.
    """
    return _bloom_filter_join(rows, others, keys, "left_semi")


def bloom_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Exactly the rows that ``possibly_among`` drops."""
    return _bloom_filter_join(rows, others, keys, "left_anti")


def _bloom_filter_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    digest = F.xxhash64(*keys)

    def bit(offset: int) -> Column:
        place = F.shiftright(digest, offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)

    word = F.pmod(digest, FILTER_WORDS)
    bits = bit(40).bitwiseOR(bit(46)).bitwiseOR(bit(52))
    words = others.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    matches = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bits) == bits)
    return rows.join(F.broadcast(words), matches, how)


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a stored lookup table that has one row per key.

    A small lookup is broadcast. Of a large one only the hot keys are, and the other rows are shuffled.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), keys, "left")
    hot = find_hot_keys(rows, keys)
    hot_rows, other_rows = split_by_keys(rows, hot)
    hot_lookup, other_lookup = split_by_keys(lookup, hot)
    in_place = join_null_safe(hot_rows, F.broadcast(hot_lookup), keys, "left")
    return in_place.unionByName(join_null_safe(other_rows, other_lookup, keys, "left"))
