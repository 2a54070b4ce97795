"""The pipeline applies its stages in sequence. The credential used here is fake."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    make_document,
    make_near_duplicate,
    generate_text,
    read_rows,
    write_corpus,
)


def run_and_read_stages(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return [
        pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def sorted_doc_ids(docs):
    return sorted(doc["doc_id"] for doc in docs)


def test_small_corpus_produces_expected_output_at_each_stage(spark, tmp_path):
    clean_text = generate_text("clean", 100)
    benchmark_text = generate_text("item", 20)
    texts = [clean_text, "too short", clean_text, make_near_duplicate(clean_text, 1)]
    texts += [
        f"{generate_text(4, 50)} {benchmark_text}",
        f"{benchmark_text} end",
        f"{generate_text(6, 49)} token=madeup99",
    ]
    docs = [
        *(make_document(i, text, source="b") for i, text in enumerate(texts)),
        make_document(7, generate_text(7, 10), source="a"),
    ]
    data_dir = write_corpus(
        tmp_path, docs, items=[{"item_id": 1, "text": benchmark_text}]
    )
    filtered, deduplicated, decontaminated, masked, mixed = run_and_read_stages(
        spark, data_dir, tmp_path / "out"
    )

    assert (
        sorted_doc_ids(filtered),
        sorted_doc_ids(deduplicated),
        sorted_doc_ids(decontaminated),
    ) == ([0, 2, 3, 4, 5, 6, 7], [0, 4, 5, 6, 7], [0, 4, 6, 7])
    expected_texts = {
        0: clean_text,
        4: f"{generate_text(4, 50)} ",
        6: f"{generate_text(6, 49)} token=[SECRET]",
        7: generate_text(7, 10),
    }
    assert {doc["doc_id"]: doc["text"] for doc in masked} == expected_texts
    assert all(doc["n_chars"] == len(doc["text"]) for doc in masked)
    assert sorted(doc["copy"] for doc in mixed if doc["source"] == "a") == [0, 1, 2]


def test_each_stage_matches_brute_force_on_its_input(spark, medium_dir, tmp_path):
    filtered, deduplicated, decontaminated, masked, mixed = run_and_read_stages(
        spark, medium_dir, tmp_path
    )
    benchmark_items = read_rows(medium_dir, "benchmark")

    assert len(filtered) > 800 and not any(
        failed for *_, failed in brute_force.quality_signals(filtered).values()
    )
    assert sorted_doc_ids(deduplicated) == sorted(
        {component for _, component, _ in brute_force.jaccard_join(filtered).values()}
    )
    hits = brute_force.decontamination(deduplicated, benchmark_items)
    assert all(
        doc in decontaminated for doc in deduplicated if not hits[doc["doc_id"]][-1]
    )
    assert not any(
        hit
        for *_, hit in brute_force.decontamination(
            decontaminated, benchmark_items
        ).values()
    )
    assert sorted_doc_ids(masked) == sorted_doc_ids(decontaminated)
    assert {counts[:3] for counts in brute_force.secret_scan(masked).values()} == {
        (0, 0, 0)
    }

    words_by_source = Counter()
    max_doc_words = max(len(brute_force.split_words(doc["text"])) for doc in masked)
    for doc in mixed:
        words_by_source[doc["source"]] += len(brute_force.split_words(doc["text"]))
    for source, (_, target) in brute_force.mix_targets(masked).items():
        assert abs(words_by_source[source] - target) <= max_doc_words / 2
