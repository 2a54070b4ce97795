"""Label cleaning, training set sampling and holdout splits for labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import let, sanitize_text, window_hashes, extract_words
from cardpulse.operators.skew import limit_fan_in

MAX_EXAMPLES = 20_000


def is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` per document, dropping null ids, values other than 0 and 1, and conflicts."""
    parsed = labels.select("doc_id", F.col(column).try_cast("double").alias("label"))
    valid = parsed.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    averaged = valid.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return averaged.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, column: str, max_examples: int
) -> DataFrame:
    """Return ``(family, label, text)`` for at most ``max_examples`` labelled documents, sampled by id hash.

    ``family`` is the MinHash of a text's five-word shingles, which near duplicates usually share. Examples are
    deduplicated by family and label, so that repeated texts are not overweighted in training.
    """
    matched_labels = clean_labels(labels, column).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        limit_fan_in(matched_labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hashes = let(extract_words(F.col("text")), lambda words: window_hashes(words, 5))
    min_hash = F.coalesce(F.array_min(hashes), F.xxhash64("text")).alias("family")
    return (
        examples.select(min_hash, "label", "text")
        .groupBy("family", "label")
        .agg(F.max("text").alias("text"))
    )
