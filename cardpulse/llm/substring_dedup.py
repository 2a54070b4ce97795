"""Substring deduplication: remove passages that already occur in an earlier document."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from cardpulse.llm.shards import SHARD_BYTES, NgramEntries, Shards, hash_to_bucket
from cardpulse.llm.words import (
    WORD_SPANS_TYPE,
    TokenizedTexts,
    merge_spans,
    lookup_indices,
    rolling_hashes,
    split_words,
)

_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", WORD_SPANS_TYPE),
        ("kept_text", pa.string()),
    ]
)


class _Windows(NamedTuple):
    """A shard's word windows, each with its start position, document id and index into ``distinct``."""

    words: TokenizedTexts
    starts: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    distinct: NgramEntries


def _hash_windows(shard: pa.Table, width: int, buckets: int) -> _Windows:
    """Hash every window in a shard. Each distinct window's value is its minimum ``doc_id`` within the shard."""
    ids = pc.struct_field(shard["row"], "doc_id")
    words = split_words(pc.struct_field(shard["row"], "text"))
    starts = words.window_starts(width)
    starts = starts[ids.is_valid().to_numpy()[words.owners[starts]]]
    doc_ids = ids.fill_null(0).to_numpy()[words.owners[starts]]
    keys, bucket_hashes = (
        rolling_hashes(hashes, starts, starts + width) for hashes in words.hashes()
    )

    distinct, key_indices = np.unique(keys.view(np.int64), return_inverse=True)
    min_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    bucket_ids = np.empty(len(distinct), np.int32)
    np.minimum.at(min_doc_ids, key_indices, doc_ids)
    bucket_ids[key_indices] = hash_to_bucket(bucket_hashes, buckets)
    return _Windows(
        words,
        starts,
        doc_ids,
        key_indices,
        NgramEntries(bucket_ids, distinct, min_doc_ids),
    )


def _remove_duplicate_spans(
    shard: pa.Table, cross_shard_duplicates: NgramEntries, width: int, buckets: int
) -> pa.Table:
    """Merge windows that also occur under a smaller ``doc_id``, in any shard, into spans and remove them."""
    words, starts, doc_ids, key_indices, distinct = _hash_windows(shard, width, buckets)
    is_cross_shard_duplicate = (
        lookup_indices(distinct.keys, cross_shard_duplicates.keys) >= 0
    )
    duplicate_starts = starts[
        is_cross_shard_duplicate[key_indices] | (distinct.values[key_indices] < doc_ids)
    ]
    bounds = np.searchsorted(duplicate_starts, words.bounds)

    results = []
    for text_index, n_words in enumerate(words.counts):
        local_starts = (
            duplicate_starts[bounds[text_index] : bounds[text_index + 1]]
            - words.bounds[text_index]
        )
        spans = merge_spans(local_starts, local_starts + width)
        n_removed = sum(end - start for start, end in spans)
        results.append(
            (
                n_words,
                n_removed,
                spans,
                words.without(text_index, spans) if spans else None,
            )
        )
    return pa.table({"row": shard["row"], "result": pa.array(results, _RESULT_TYPE)})


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, so a
    passage is kept in the first document that contains it, even if it repeats there. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (maximal spans, in word positions) and ``kept_text``, which preserves whitespace.

    Each window has two Rabin-Karp hashes: one selects its bucket, and the other is its 64-bit key in that bucket.
    The bucket count scales with the corpus, so fewer than one window in 10**10 has a hash collision, even at 100 TB.

    Null, empty or short text has no windows and is unchanged; long text is not truncated. Rows with the same id are
    not deduplicated against each other, and rows with a null id neither lose words nor cause removals. Output columns
    overwrite existing columns of the same name. Empty input returns an empty DataFrame.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    typed = docs.withColumns(
        {"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")}
    )
    rows = typed.drop(*_RESULT_TYPE.names).select(F.struct("*").alias("row"))
    shards = Shards.deal(
        rows, F.col("row.text"), F.struct("row.doc_id", "row.text"), shard_bytes
    )
    hash_windows = partial(_hash_windows, width=width, buckets=shards.buckets)

    min_doc_ids = shards.tally(
        lambda shard: hash_windows(shard).distinct, "bigint", F.min
    )
    deduplicated = shards.revisit(
        min_doc_ids.where(F.col("overall") < F.col("value")),
        partial(_remove_duplicate_spans, width=width, buckets=shards.buckets),
        StructType()
        .add("row", rows.schema["row"].dataType)
        .add("result", from_arrow_type(_RESULT_TYPE)),
    )
    return deduplicated.select("row.*", "result.*").withColumn(
        "kept_text", F.coalesce("kept_text", "text")
    )
