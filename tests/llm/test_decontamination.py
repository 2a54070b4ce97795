"""Tests that the suffix automaton finds the same benchmark passages as a brute-force n-gram scan."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardpulse.llm import queries
from cardpulse.llm.decontamination import MatchLimits, find_contamination
from cardpulse.llm.sieve import WindowBloomFilter
from cardpulse.llm.suffix_automaton import SuffixAutomaton
from cardpulse.llm.words import split_words
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    index_by_id,
    make_document,
    make_df,
    make_documents,
    generate_text,
    read_rows,
)
from tests.test_scaling import plan_text


def test_report_matches_brute_force(spark, corpus_dir):
    report_df = queries.decontamination(spark, corpus_dir)
    actual = index_by_id(
        report_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
    assert actual == brute_force.decontamination(
        read_rows(corpus_dir), read_rows(corpus_dir, "benchmark")
    )
    assert any(contaminated for *_, contaminated in actual.values())


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=12), st.integers(1, 6)),
        max_size=6,
    ),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_automaton_finds_all_matching_ngrams(items, tokens):
    automaton = SuffixAutomaton.build(
        [sequence for sequence, _ in items], [width for _, width in items]
    )
    matches = automaton.windows_in(tokens)
    actual = {
        (end, item)
        for end, width, state in matches
        for item in automaton.marks[state][width]
    }
    assert actual == {
        (start + width, item)
        for item, (sequence, width) in enumerate(items)
        for start, ngram in enumerate(brute_force.ngrams(tokens, width))
        if ngram in brute_force.ngrams(sequence, width)
    }


@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 6)), max_size=6),
    st.lists(st.text("abcd", max_size=12), max_size=6),
)
def test_bloom_filter_has_no_false_negatives_and_is_exact_when_large(items, texts):
    def tokenize_chars(strings):
        return split_words(
            pa.array([" ".join(string) for string in strings], pa.string())
        )

    ngrams = {
        item[i : i + width]
        for item, width in items
        for i in range(len(item) - width + 1)
    }
    has_match = np.array(
        [any(ngram in text for ngram in ngrams) for text in texts], bool
    )
    small_filter = WindowBloomFilter.empty(3)
    large_filter = WindowBloomFilter.empty(2**16)
    for bloom_filter in (small_filter, large_filter):
        bloom_filter.add(
            tokenize_chars(item for item, _ in items),
            np.array([width for _, width in items], np.int64),
        )
    assert small_filter.lets_through(tokenize_chars(texts))[has_match].all()
    assert np.array_equal(large_filter.lets_through(tokenize_chars(texts)), has_match)


def test_multiple_blocks_match_single_block_with_one_scan(spark, corpus_dir):
    docs_df, items_df = (
        queries.read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    item_bytes = sum(
        len(item["text"] or "") for item in read_rows(corpus_dir, "benchmark")
    )
    multi_block_df = find_contamination(
        docs_df, items_df, MatchLimits(block_bytes=item_bytes // 3, sieve_bytes=2**20)
    )
    single_block_df = find_contamination(docs_df, items_df)
    assert plan_text(multi_block_df).count("FileScan") == 1
    assert multi_block_df.dtypes == single_block_df.dtypes
    assert sorted(map(repr, multi_block_df.collect())) == sorted(
        map(repr, single_block_df.collect())
    )


@pytest.mark.parametrize(
    ("block_bytes", "sieve_bytes"), [(10**6, 2**16), (300, 2**16), (300, 1)]
)
def test_coverage_limits_match_brute_force_across_block_sizes(
    spark, block_bytes, sieve_bytes
):
    docs = make_documents(
        generate_text(seed, seed % 50, vocabulary=5) for seed in range(100)
    )
    items = [
        {
            "item_id": seed % 25,
            "text": generate_text(-seed, 4 + seed % 12, vocabulary=5),
        }
        for seed in range(30)
    ]
    limits = MatchLimits(
        min_words=5, item_coverage=0.5, block_bytes=block_bytes, sieve_bytes=sieve_bytes
    )
    rows = find_contamination(
        make_df(spark, docs + docs[:10]),
        make_df(spark, items, BENCHMARK_SCHEMA),
        limits,
    ).collect()
    expected = brute_force.decontamination(
        docs, items, lambda length: min(5, math.ceil(length / 2))
    )
    assert len(rows) == 110
    for row in rows:
        digest = brute_force.sha256(",".join(row.item_ids))
        assert (row.n_words, row.n_hit, len(row.item_ids), digest) == expected[
            row.doc_id
        ][:4]


def test_removes_matched_spans_from_original_text_per_row(spark):
    docs = [
        make_document(None, "Él dit: WHAT is, this? Fin."),
        make_document(None, "what is that"),
        make_document(1, None),
    ]
    result_df = find_contamination(
        make_df(spark, docs),
        make_df(spark, [{"item_id": 3, "text": "What is this"}], BENCHMARK_SCHEMA),
    )
    assert result_df.select("hit_spans", "item_ids", "kept_text").collect() == [
        ([(2, 5)], ["3"], "Él dit: ? Fin."),
        ([], [], "what is that"),
        ([], [], None),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_df(spark, make_documents(["some text"])),
        make_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert index_by_id(result_df, "n_words", "n_hit", "kept_text") == {
        0: (2, 0, "some text")
    }
