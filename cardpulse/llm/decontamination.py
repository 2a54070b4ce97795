"""Find and remove test set passages in training documents.

Test items are split into blocks of bounded size, and each block is indexed as a suffix automaton. With one block,
documents are scanned map-side without a shuffle. With more, a Bloom filter first selects the candidate documents that
may contain an n-gram of any item, and only those are scanned against each automaton in turn. The corpus is therefore
read at most twice, regardless of the size of the test sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cardpulse.llm.frames import (
    join_results,
    row_key,
    scratch_tables,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from cardpulse.llm.sieve import MAX_BLOOM_FILTER_BYTES, WindowBloomFilter
from cardpulse.llm.suffix_automaton import SuffixAutomaton
from cardpulse.llm.words import (
    WORD_SPANS_TYPE,
    TokenizedTexts,
    build_byte_classes,
    merge_spans,
    lookup_indices,
    split_words,
    text_udf,
)
from cardpulse.sources.workspace import checkpointed

# Words are runs of ASCII letters, digits and non-ASCII characters, so punctuation can't prevent a match.
_ALPHANUMERIC = build_byte_classes(rb"[0-9a-z\x80-\xFF]")

_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("hit_spans", WORD_SPANS_TYPE),
        ("item_ids", pa.list_(pa.string())),
        ("kept_text", pa.string()),
    ]
)

# The columns that pass match results from one automaton's scan to another.
_MATCH_COLUMNS = ("hit_spans", "item_ids")


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: a match needs ``min_words`` words, or fewer if it covers ``item_coverage`` of a short item.

    ``block_bytes`` limits the item text per automaton, which uses about 100 times that memory in each Python worker.
    ``sieve_bytes`` is the size of the Bloom filter used with multiple blocks, which stays selective for item text of up
    to twice that size. Neither setting affects the results.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    block_bytes: int = 2 * 2**20
    sieve_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "A match needs at least one word, and the coverage must be above 0 and at most 1"
            )
        if not 0 < self.sieve_bytes <= MAX_BLOOM_FILTER_BYTES:
            raise ValueError(
                f"The sieve must have from 1 to {MAX_BLOOM_FILTER_BYTES} bytes"
            )


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield blocks of at most ``block_bytes``, or of a single oversized item. Empty input yields one empty block."""
    block, size = [], 0
    for item in (
        items_df.select(F.col("item_id").cast("string"), sanitize_text())
        .toDF("item_id", "text")
        .toLocalIterator()
    ):
        item_size = len(item.text.encode()) + len(item.item_id or "") + 1
        if block and size + item_size > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item_size
    yield block


def _tokenize_items(
    block: list[Row], limits: MatchLimits
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized items of a block and the n-gram width of each."""
    words = split_words(
        pa.array([item.text for item in block], pa.large_string()),
        _ALPHANUMERIC,
        lower=True,
    )
    return words, np.minimum(
        limits.min_words, np.ceil(limits.item_coverage * words.counts)
    ).astype(np.int64)


def _index(block: list[Row], limits: MatchLimits) -> tuple:
    """Return a block's ids, vocabulary, minimum n-gram width and automaton as plain values any worker can unpickle."""
    words, widths = _tokenize_items(block, limits)
    sequences = [
        words.codes[start:end].tolist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    automaton = SuffixAutomaton.build(sequences, widths.tolist())
    min_width = widths.min(where=widths > 0, initial=limits.min_words)
    return [item.item_id for item in block], words.distinct, min_width, tuple(automaton)


def _iter_candidate_spans(
    words: TokenizedTexts, in_vocabulary: np.ndarray, min_width: int
) -> Iterator[tuple[int, int]]:
    """Yield the in-vocabulary spans long enough to match. Unknown words and text boundaries reset the automaton."""
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(np.diff(in_vocabulary)) + 1, words.bounds])
    )
    candidates = np.flatnonzero(np.diff(boundaries) >= min_width)
    candidates = candidates[in_vocabulary[boundaries[candidates]]]
    return zip(boundaries[candidates].tolist(), boundaries[candidates + 1].tolist())


def _scan_texts(
    texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array, index: Broadcast
) -> pa.Array:
    """Scan texts with one automaton and merge its matches with those from earlier scans."""
    item_ids, vocabulary, min_width, automaton_fields = index.value
    automaton = SuffixAutomaton(*automaton_fields)
    words = split_words(texts, _ALPHANUMERIC, lower=True)
    token_ids = lookup_indices(words.distinct, vocabulary)[words.codes]

    spans = [
        [(span["start"], span["end"]) for span in prior or ()]
        for prior in prior_spans.to_pylist()
    ]
    matches = [set() for _ in spans]
    for start, stop in _iter_candidate_spans(words, token_ids >= 0, min_width):
        text_idx = words.owners[start]
        offset = start - int(words.bounds[text_idx])
        for end, width, state in automaton.windows_in(token_ids[start:stop].tolist()):
            spans[text_idx].append((offset + end - width, offset + end))
            matches[text_idx].add((state, width))

    results = []
    for text_idx, (n_words, prior) in enumerate(
        zip(words.counts, prior_ids.to_pylist())
    ):
        merged = merge_spans(*np.array(spans[text_idx], np.int64).reshape(-1, 2).T)
        matched_ids = {
            item_ids[item]
            for state, width in matches[text_idx]
            for item in automaton.marks[state][width]
        }
        ids = sorted(matched_ids.union(prior or ()) - {None})
        n_hit = sum(end - start for start, end in merged)
        results.append(
            (
                n_words,
                n_hit,
                merged,
                ids,
                words.without(text_idx, merged) if merged else None,
            )
        )
    return pa.array(results, _RESULT_TYPE)


def _empty_match_columns() -> dict[str, Column]:
    return {
        name: F.array().cast(from_arrow_type(_RESULT_TYPE.field(name).type))
        for name in _MATCH_COLUMNS
    }


def _scan_documents(
    docs_df: DataFrame, index: Broadcast, has_findings: bool = False
) -> DataFrame:
    prior_matches = _MATCH_COLUMNS if has_findings else _empty_match_columns().values()
    return with_struct_fields(
        docs_df,
        text_udf(partial(_scan_texts, index=index), _RESULT_TYPE)(
            sanitize_text(), *prior_matches
        ),
    )


def _scan_blocks_sequentially(
    docs_df: DataFrame, items_df: DataFrame, limits: MatchLimits
) -> DataFrame:
    """Scan documents against each block. Matches are materialized, so only one automaton is broadcast at a time."""
    sc = docs_df.sparkSession.sparkContext
    blocks = _iter_item_blocks(items_df, limits.block_bytes)
    with scratch_tables(docs_df.sparkSession, "decontamination") as materialize:
        staged_df = materialize(docs_df)
        final_block = next(blocks)
        match_dfs = []
        keyed_df = staged_df.select(row_key().alias("key"), "text")
        for block in blocks:
            index = sc.broadcast(_index(block, limits))
            match_dfs.append(
                materialize(
                    _scan_documents(keyed_df, index)
                    .where(F.col("n_hit") > 0)
                    .select("key", *_MATCH_COLUMNS)
                )
            )
            index.destroy()
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in _MATCH_COLUMNS
        )
        matches_df = (
            reduce(DataFrame.union, match_dfs).distinct().groupBy("key").agg(*agg_exprs)
        )
        index = sc.broadcast(_index(final_block, limits))
        return checkpointed(
            _scan_documents(
                join_results(staged_df, row_key(), matches_df), index, has_findings=True
            )
        )


def _count_words_if_clean(texts: pa.Array, sieve: Broadcast) -> pa.Array:
    """Return the word count of each text that the Bloom filter rules out, and null for possible matches."""
    words = split_words(texts, _ALPHANUMERIC, lower=True)
    return pa.array(
        words.counts,
        pa.int64(),
        mask=WindowBloomFilter(*sieve.value).lets_through(words),
    )


def _prefilter_and_scan(
    docs_df: DataFrame, items_df: DataFrame, limits: MatchLimits
) -> DataFrame:
    """Match documents against multiple item blocks, scanning only those that pass the Bloom filter."""
    bloom_filter = WindowBloomFilter.empty(limits.sieve_bytes)
    for block in _iter_item_blocks(items_df, limits.block_bytes):
        bloom_filter.add(*_tokenize_items(block, limits))
    broadcast_filter = docs_df.sparkSession.sparkContext.broadcast(tuple(bloom_filter))
    count_col = unique_column_name(docs_df, "clean_words")
    count_if_clean = text_udf(
        partial(_count_words_if_clean, sieve=broadcast_filter), pa.int64()
    )
    flagged_df = with_struct_fields(
        docs_df, F.struct(count_if_clean(sanitize_text()).alias(count_col))
    )

    no_match_cols = {
        "n_words": F.col(count_col),
        "n_hit": F.lit(0),
        **_empty_match_columns(),
        "kept_text": F.lit(None),
    }
    clean_df = (
        flagged_df.where(F.col(count_col).isNotNull())
        .withColumns(no_match_cols)
        .drop(count_col)
    )
    return clean_df.unionByName(
        _scan_blocks_sequentially(
            flagged_df.where(F.col(count_col).isNull()).drop(count_col),
            items_df,
            limits,
        )
    )


def find_contamination(
    docs_df: DataFrame, items_df: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Flag the words of each document that are part of a long enough match with a row of ``items_df`` (item_id, text).

    Both sides are lowercased (A-Z only) and split on non-alphanumeric ASCII characters. Adds ``n_words``, ``n_hit``,
    the maximal ``hit_spans`` as word offsets, the matched ``item_ids`` as sorted strings, and ``kept_text``,
    the text with those spans removed.

    On either side, null or empty text has no words and long text is never truncated. Items with the same id are listed
    once, and an item with a null id can match but isn't listed. Each row is matched on its own text, even if its id is
    null or duplicated. Result columns replace input columns of the same name. An empty ``items_df`` produces no
    matches, and an empty ``docs_df`` produces no rows.
    """
    first_block, *extra_blocks = islice(
        _iter_item_blocks(items_df, limits.block_bytes), 2
    )
    if extra_blocks:
        scanned_df = _prefilter_and_scan(docs_df, items_df, limits)
    else:
        index = docs_df.sparkSession.sparkContext.broadcast(_index(first_block, limits))
        scanned_df = _scan_documents(docs_df, index)
    return scanned_df.withColumn("kept_text", F.coalesce("kept_text", "text"))
