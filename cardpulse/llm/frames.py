"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import session_settings
from cardpulse.sources.filesystem import temporary_folder
from cardpulse.sources.tables import write_table
from cardpulse.sources.workspace import get_shared_folder

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def extract_words(text: Column) -> Column:
    """Split text into an array of words, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would otherwise evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each n-gram of ``width`` words. ``words`` should be bound by ``let``."""
    ngram_count = F.greatest(F.size(words) - (width - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, ngram_count) for offset in range(width))
    )
    return F.transform(ngrams, lambda ngram: F.xxhash64(ngram))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for n in itertools.count()
        if (name := f"_{prefix.lower()}_{n}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing columns of the same name.

    The struct passes through a generator, so that downstream filters and projections can't make Spark recompute it.
    """
    temp_col = unique_column_name(df, "result")
    return _flatten_struct(
        df.select("*", F.explode_outer(F.array(struct_col)).alias(temp_col)), temp_col
    )


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(column)[field] for field in df.schema[column].dataType.names}
    ).drop(column)


def row_key(*columns: str) -> Column:
    """Build a row key from the id and a hash of the text and ``columns``, since ids may be duplicated or null."""
    return F.struct(
        F.col("doc_id").alias("id"),
        F.xxhash64(sanitize_text(), *columns).alias("content"),
    )


def join_results(df: DataFrame, join_key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per ``key``, replacing columns of the same name."""
    key_col = unique_column_name(df, "key")
    result_col = unique_column_name(df, "result")
    packed_df = results_df.select(
        F.col("key").alias(key_col),
        F.struct(*results_df.drop("key").columns).alias(result_col),
    )
    return _flatten_struct(
        df.withColumn(key_col, join_key).join(packed_df, key_col, "left").drop(key_col),
        result_col,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``df``, salting it to spread hot keys across all tasks.

    A lookup row is replicated only for the salts that occur with its key, so rare keys cost at most one copy per row.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    )
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables in the shared folder until the context exits.

    The tables survive executor loss. Their shuffle files are no longer needed, so they are freed after each write.
    """
    step_counter = itertools.count()
    with temporary_folder(spark, get_shared_folder(spark), label) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
                return write_table(df, temp_dir, f"step-{next(step_counter)}")

        yield materialize
