"""Source mixing meets its per-source targets, samples documents without bias, and is deterministic."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardpulse.llm import queries
from cardpulse.llm.mixing import plan_mix, explode_copies
from tests.llm import brute_force
from tests.llm.corpora import index_by_id, make_document, make_df, read_rows


def assert_meets_targets(plan_df, docs, weights=(5, 2, 1)):
    expected = brute_force.mix_targets(docs, weights)
    rows_by_source = defaultdict(list)
    word_counts = {
        doc["doc_id"]: len(brute_force.split_words(doc["text"])) for doc in docs
    }
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(docs)
    for source, rows in rows_by_source.items():
        source_size, target = expected[source]
        sampling_rate = target / max(source_size, 1)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        for row in rows:
            assert (row.size, row.source_size, row.target) == (
                word_counts[row.doc_id],
                source_size,
                pytest.approx(target),
            )
            assert row.taken in (
                math.floor(sampling_rate) * row.size,
                math.ceil(sampling_rate) * row.size,
            )


def test_report_meets_brute_force_targets(spark, corpus_dir):
    assert_meets_targets(queries.source_mix(spark, corpus_dir), read_rows(corpus_dir))


def test_deep_tree_sampling_of_skewed_source_is_unbiased_and_independent_of_partitioning(
    spark,
):
    docs = [
        make_document(
            i, "word " * (1, 40)[i % 2], source="hot" if i % 10 > 1 else "rare"
        )
        for i in range(5_000)
    ]
    plan_df = plan_mix(make_df(spark, docs), (1, 1), fan_in=6)
    assert_meets_targets(plan_df, docs, (1, 1))
    sampling_rates = dict(
        plan_df.filter("source = 'hot'").groupBy("size").agg(F.avg("copies")).collect()
    )
    assert sampling_rates == {
        1: pytest.approx(0.625, abs=0.04),
        40: pytest.approx(0.625, abs=0.01),
    }
    assert index_by_id(plan_df, "copies") == index_by_id(
        plan_mix(make_df(spark, docs[::-1]).repartition(3), (1, 1), fan_in=6), "copies"
    )
    assert index_by_id(plan_df, "copies") != index_by_id(
        plan_mix(make_df(spark, docs), (1, 1), seed=1), "copies"
    )


def test_many_sources_keep_their_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    docs = [
        make_document(i, "word " * (1 + i % 7 * i % 90), source=f"host{i % 700}")
        for i in range(1_000)
    ]
    assert_meets_targets(plan_mix(make_df(spark, docs), (5, 2, 1)), docs)


def test_redistributes_excess_and_excludes_sources_without_weight(spark):
    source_sizes = {"a": 5, "b": 20, None: 75, "unlisted": 50}
    docs = [
        make_document(i, "word " * size, source=source)
        for i, (source, size) in enumerate(source_sizes.items())
    ]
    plan_df = plan_mix(make_df(spark, docs), {"a": 8, "b": 1, None: 1})
    assert index_by_id(plan_df, "target", "copies") == {
        0: (15.0, 3),
        1: (60.0, 3),
        2: (75.0, 1),
        3: (0.0, 0),
    }
    copies = sorted(explode_copies(plan_df).select("doc_id", "copy").collect())
    assert copies == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (2, 0)]


def test_samples_duplicate_rows_together_and_null_ids_separately(spark):
    docs = [
        *[make_document(1, "a b")] * 2,
        *(make_document(None, f"c d e {i}") for i in range(9)),
        make_document(2, None),
    ]
    rows = plan_mix(make_df(spark, docs), (1,), share=0.5).collect()
    assert (len(rows), sum(row.taken for row in rows)) == (12, 20)
    assert len({row.copies for row in rows if row.doc_id == 1}) == 1
