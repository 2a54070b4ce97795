"""The Jaccard similarity join finds every matching pair regardless of shard, block and tile sizes."""

import random

import numpy as np
import pytest

from cardpulse.llm import jaccard_join, queries
from cardpulse.llm.components import connected_components
from cardpulse.llm.frames import scratch_tables
from cardpulse.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from cardpulse.llm.tiles import SparseBlock, count_overlaps
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_id,
    make_document,
    make_near_duplicate,
    make_df,
    make_documents,
    generate_text,
    read_rows,
)

COLUMNS = ("n_shingles", "component_id", "n_links")


def test_report_matches_brute_force(spark, corpus_dir):
    assert index_by_id(
        queries.jaccard_join(spark, corpus_dir), *COLUMNS
    ) == brute_force.jaccard_join(read_rows(corpus_dir))


def test_large_groups_chains_and_boilerplate_across_many_small_blocks(spark):
    base = generate_text("base", 120)
    long_base = generate_text("close", 400)
    boilerplate = generate_text("boilerplate", 90)
    chain = [generate_text("chain", 80)]
    for seed in range(40):
        chain.append(make_near_duplicate(chain[-1], seed))
    texts = [
        *[base] * 60,
        *(make_near_duplicate(base, seed, 1 + seed % 4) for seed in range(120)),
        *(f"{boilerplate} {generate_text(seed, seed % 30)}" for seed in range(90)),
        *(make_near_duplicate(long_base, seed, 1 + seed % 9) for seed in range(60)),
        *chain,
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_similarity_groups(
        make_df(spark, make_documents(texts)), block_rows=8, shard_bytes=5_000
    )
    assert index_by_id(groups_df, *COLUMNS) == brute_force.jaccard_join(
        make_documents(texts)
    )


def test_large_groups_of_exact_templated_and_near_duplicates_skip_tiling(
    spark, monkeypatch
):
    exact = generate_text("exact", 50)
    template = generate_text("template", 50)
    long_base = generate_text("close", 400)
    texts = [
        text
        for seed in range(3_000)
        for text in (
            exact,
            f"{template} page{seed}",
            make_near_duplicate(long_base, seed, 3),
        )
    ]
    original_tile_rows = jaccard_join._tile_rows
    tile_row_counts = []

    def tile_rows_spy(*args):
        tile_row_counts.append(original_tile_rows(*args).count())
        return original_tile_rows(*args)

    monkeypatch.setattr(jaccard_join, "_tile_rows", tile_rows_spy)
    actual = index_by_id(
        find_similarity_groups(make_df(spark, make_documents(texts)), block_rows=50),
        "component_id",
        "n_links",
    )
    assert actual == {doc_id: (doc_id % 3, 2_999) for doc_id in range(len(texts))}
    assert tile_row_counts == [0]


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 35), (3, 100)])
def test_custom_shingle_widths_and_thresholds_with_many_ties(spark, width, percent):
    docs = make_documents(
        generate_text(seed, seed % 14, vocabulary=9) for seed in range(200)
    )
    groups_df = find_similarity_groups(
        make_df(spark, docs), width, percent / 100, block_rows=16
    )
    assert index_by_id(groups_df, *COLUMNS) == brute_force.jaccard_join(
        docs, width, percent
    )


def test_dedup_keeps_one_row_per_group_and_all_rows_with_null_id_or_no_words(spark):
    text = generate_text(1, 100)
    docs = [
        *(make_document(doc_id, text) for doc_id in (5, 5, 7, None, None)),
        *(
            make_document(9, make_near_duplicate(text, 1)),
            make_document(11, "a"),
            make_document(11, "b"),
            make_document(12, "b"),
        ),
        *(make_document(20, None), make_document(21, None), make_document(22, "")),
    ]
    deduplicated = (
        drop_near_duplicates(make_df(spark, docs))
        .sort("doc_id")
        .select("doc_id", "text")
        .collect()
    )
    assert deduplicated == [
        (None, text),
        (None, text),
        (5, text),
        (11, "b"),
        (20, None),
        (21, None),
        (22, ""),
    ]


def test_tile_overlap_counts_match_dense_matrix_product():
    rng, width = np.random.default_rng(0), 9_000
    density = rng.choice([0.002, 0.05, 0.6], width)
    left, right = (rng.random((height, width)) < density for height in (500, 400))
    actual = count_overlaps(
        SparseBlock(len(left), *np.nonzero(left)),
        SparseBlock(len(right), *np.nonzero(right)),
        width,
    )
    assert np.array_equal(actual, left.astype(float) @ right.T.astype(float))


def test_connected_components_of_long_shuffled_path_and_star_centered_on_max_id(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_100)),
        (7, 7),
        (None, 3),
        (5_000, 5_000),
    ]
    with scratch_tables(spark, "components") as store:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, parent long"), store
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1_001, 1_100), 2_000], 1_000
    )
