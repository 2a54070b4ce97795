"""Substring deduplication removes a repeated passage from all but the first document that contains it."""

import pytest

from cardpulse.llm import queries
from cardpulse.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_id,
    make_document,
    make_df,
    make_documents,
    generate_text,
    read_rows,
)


def test_report_matches_brute_force(spark, corpus_dir):
    actual = index_by_id(
        queries.substring_dedup(spark, corpus_dir),
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    assert actual == brute_force.substring_dedup(read_rows(corpus_dir))


@pytest.mark.parametrize("width", [1, 4, 7])
def test_highly_repetitive_texts_across_many_small_shards(spark, width):
    docs = make_documents(
        generate_text(seed, seed % 40, vocabulary=3) for seed in range(150)
    )
    result_df = remove_repeated_passages(make_df(spark, docs), width, shard_bytes=300)
    actual = index_by_id(result_df, "n_words", "n_removed", "kept_text")
    digests = {
        doc_id: (*counts, brute_force.sha256(" ".join(text.split())))
        for doc_id, (*counts, text) in actual.items()
    }
    assert digests == brute_force.substring_dedup(docs, width)


def test_merges_windows_into_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = make_documents(["a b c d", "x y z", "Start\ta b c d x y z\nmiddle  b c d."])
    actual = index_by_id(
        remove_repeated_passages(make_df(spark, docs), width=3),
        "removed_spans",
        "kept_text",
    )
    assert actual == {
        0: ([], "a b c d"),
        1: ([], "x y z"),
        2: ([(1, 8)], "Start\t\nmiddle  b c d."),
    }


def test_rows_with_equal_or_null_ids_are_not_deduplicated_against_each_other(spark):
    docs = [make_document(doc_id, "a b c") for doc_id in (None, None, 1, 1, 2)]
    result_df = remove_repeated_passages(
        make_df(spark, [*docs, make_document(3, None)]), width=3
    ).sort("doc_id")
    assert [(row.doc_id, row.kept_text) for row in result_df.collect()] == [
        *[(None, "a b c")] * 2,
        *[(1, "a b c")] * 2,
        (2, ""),
        (3, None),
    ]


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = queries.substring_dedup(spark, small_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("- Exchange"),
    ) == (1, 1, 3)
