"""Exact token counts for a byte-level BPE tokenizer, without encoding the documents.

Such a tokenizer first splits a text into pre-tokens, roughly words, and never merges across them. So each distinct
pre-token of the corpus is encoded once, and a document's count is a sum over its pre-token frequencies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cardpulse.functions.aggregates import total
from cardpulse.llm.frames import join_results, row_key, scratch_tables, sanitize_text
from cardpulse.llm.pre_tokens import split_pre_tokens
from cardpulse.llm.words import slice_texts
from cardpulse.sources.workspace import checkpointed

COMMON_PRE_TOKENS = 250_000

_FREQUENCY_TYPE = pa.struct([("pre_token", pa.string()), ("n", pa.int64())])

# Longer pre-tokens are joined on their SHA-256 digest, which caps join keys at 64 bytes.
_MAX_KEY_BYTES = 63


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, which always encode as a single token. Raise if the tokenizer is unsupported."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    depends_on_context = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_byte_level or depends_on_context:
        raise ValueError(
            "Only a byte-level tokenizer without normaliser, prefix space or dropout can be counted"
        )
    return [token["content"] for token in added_tokens]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit output batch size, since pre-tokens use more memory than their source texts."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )


def _count_pre_tokens_per_slice(
    batches: Iterator[pa.RecordBatch], added_tokens: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct pre-tokens and their counts for each slice of texts."""
    for batch in _slice_batches(batches):
        _, encoded = split_pre_tokens(batch["text"], added_tokens)
        counts = np.bincount(encoded.indices.to_numpy())
        yield pa.record_batch(
            [encoded.dictionary.cast(pa.string()), counts], _FREQUENCY_TYPE.names
        )


def _count_pre_tokens_per_row(
    batches: Iterator[pa.RecordBatch], added_tokens: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches containing each row's key and a list of its distinct pre-tokens with their counts."""
    for batch in _slice_batches(batches):
        row_indices, encoded = split_pre_tokens(batch["text"], added_tokens)
        packed_keys, counts = np.unique(
            row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        entry_rows, codes = np.divmod(packed_keys, 2**32)
        entries = pa.StructArray.from_arrays(
            [encoded.dictionary.cast(pa.string()).take(codes), counts],
            type=_FREQUENCY_TYPE,
        )
        offsets = pa.array(
            np.searchsorted(entry_rows, np.arange(len(batch) + 1)), pa.int32()
        )
        yield pa.record_batch(
            {"key": batch["key"], "runs": pa.ListArray.from_arrays(offsets, entries)}
        )


def _vocabulary_key(pre_token: Column) -> Column:
    return (
        F.when(F.octet_length(pre_token) > _MAX_KEY_BYTES, F.sha2(pre_token, 256))
        .otherwise(pre_token)
        .alias("entry")
    )


def _build_vocabulary(
    texts: DataFrame, added_tokens: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Return one ``entry`` per distinct pre-token in the corpus, with ``occurrences`` and token count (``pieces``)."""
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("bigint")
    def count_bpe_tokens(pre_tokens: pa.Array) -> pa.Array:
        encode = partial(broadcast_tokenizer.value.encode, add_special_tokens=False)
        return pa.array(
            [len(encode(pre_token)) for pre_token in pre_tokens.to_pylist()], pa.int64()
        )

    slice_counts = texts.mapInArrow(
        partial(_count_pre_tokens_per_slice, added_tokens=added_tokens),
        from_arrow_type(_FREQUENCY_TYPE),
    )
    counts = slice_counts.groupBy("pre_token").agg(F.sum("n").alias("occurrences"))
    return counts.select(
        _vocabulary_key(F.col("pre_token")),
        "occurrences",
        count_bpe_tokens("pre_token").alias("pieces"),
    )


def _get_most_frequent_entries(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` entries strictly more frequent than the rest, using a histogram to find the cutoff."""
    frequency_bucket = F.floor(F.log2("occurrences") * 4)
    remaining, min_bucket = limit, float("inf")
    for bucket, num_entries in sorted(
        vocabulary.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if num_entries > remaining:
            break
        remaining = remaining - num_entries
        min_bucket = bucket
    return vocabulary.where(frequency_bucket >= min_bucket)


def _sum_token_counts(
    frequencies: DataFrame, vocabulary: DataFrame, common_entries: int
) -> DataFrame:
    """Join ``(key, entry, n, opens_row)`` to the vocabulary and sum the token counts per key.

    Frequent entries are broadcast-joined and pre-aggregated to one subtotal per document before any shuffle. Only rare
    entries need a shuffle join, which avoids key skew. Subtotals pass through that join with a placeholder join key.
    """
    token_count = F.col("n") * F.col("pieces")
    pre_aggregated = (
        frequencies.join(
            F.broadcast(_get_most_frequent_entries(vocabulary, common_entries)),
            "entry",
            "left",
        )
        .groupBy("key", F.when(F.col("pieces").isNull(), F.col("entry")).alias("entry"))
        .agg(
            F.sum(token_count).alias("subtotal"),
            F.sum("n").alias("n"),
            F.count_if("opens_row").alias("rows"),
        )
        .withColumn("entry", F.coalesce("entry", F.hash("key").cast("string")))
    )
    totals = (
        pre_aggregated.join(vocabulary, "entry", "left")
        .groupBy("key")
        .agg(
            total(F.coalesce("subtotal", token_count)).alias("pieces"),
            F.sum("rows").alias("rows"),
        )
    )
    return totals.select("key", F.expr("pieces div rows").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common_entries: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text, using the ``tokenizers`` file at ``tokenizer_path``.

    No BOS, EOS or padding tokens are added and nothing is truncated. A special token inside a text counts as one
    token. At most ``common_entries`` keys of up to 64 bytes are broadcast; this does not affect the counts. The
    tokenizer file is read only on the driver.

    Both counts are 0 for null or empty text. Each row is counted from its own text, even with duplicate or null IDs.
    Existing columns with the same names are overwritten. Empty input returns an empty DataFrame.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = _get_added_tokens(tokenizer)

    keyed_docs = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    schema = StructType([keyed_docs.schema["key"]]).add(
        "runs", from_arrow_type(pa.list_(_FREQUENCY_TYPE))
    )
    pre_token_counts = keyed_docs.mapInArrow(
        partial(_count_pre_tokens_per_row, added_tokens=added_tokens), schema
    )
    exploded = pre_token_counts.select(
        "key", F.posexplode_outer("runs").alias("place", "run")
    )
    is_first_entry = F.coalesce("place", F.lit(0)) == 0
    frequencies = exploded.select(
        "key",
        _vocabulary_key(F.col("run.pre_token")),
        "run.n",
        is_first_entry.alias("opens_row"),
    )

    with scratch_tables(docs.sparkSession, "token-counts") as materialise:
        vocabulary = materialise(
            _build_vocabulary(keyed_docs.select("text"), added_tokens, tokenizer)
        )
        counts = checkpointed(
            _sum_token_counts(frequencies, vocabulary, common_entries)
        )
    return join_results(
        docs.withColumn("n_bytes", F.octet_length(sanitize_text()).cast("bigint")),
        row_key(),
        counts,
    )
