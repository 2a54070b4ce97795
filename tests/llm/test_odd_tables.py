"""Every report and pipeline stage handles empty tables, duplicate and null ids, and column name collisions."""

import pytest

import corpus_pipeline
from cardpulse.llm import queries
from cardpulse.llm.decontamination import MatchLimits, find_contamination
from cardpulse.llm.licenses import find_licenses
from cardpulse.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    make_document,
    make_df,
    make_documents,
    edge_case_benchmark_items,
    generate_text,
    write_corpus,
)

REPORTS = [
    queries.substring_dedup,
    queries.secret_scan,
    queries.toxicity,
    queries.license_scan,
    queries.jaccard_join,
    queries.quality_classifier,
    queries.source_mix,
    queries.decontamination,
    queries.quality_rules,
    queries.token_counts,
]

CONFLICTING_COLUMN_NAMES = (
    "n_words kept_text row result shard key value label toxic quality score SIZE features probability prediction "
    "family fold copies target taken secrets masked_text licenses sentence_ids hit_spans item_ids n_hit kept stratum "
    "n_tokens component_id doc place _result_0 _key_0 _place_0 _stratum_0 a.b"
).split()

DIRTY_DOCUMENTS = [
    *make_documents(generate_text(seed, 30) for seed in range(30)),
    *(
        make_document(0, generate_text(0, 30)),
        make_document(1, generate_text("other", 30)),
        make_document(30, None, None, None),
        make_document(31, ""),
    ),
    *(
        make_document(None, generate_text("no id", 30)),
        dict.fromkeys(make_document(0, "")),
        make_document(32, generate_text("long", 30_000)),
    ),
]


@pytest.fixture(scope="module")
def unruly_corpus(tmp_path_factory):
    labels = [
        {"doc_id": doc["doc_id"], "quality": i % 2, "toxic": i % 3 % 2}
        for i, doc in enumerate(DIRTY_DOCUMENTS)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("unruly"),
        DIRTY_DOCUMENTS,
        labels,
        edge_case_benchmark_items(),
        CONFLICTING_COLUMN_NAMES,
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-documents"), [])


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_row_per_document_and_none_for_empty_table(
    spark, unruly_corpus, empty_corpus, report
):
    result_df = report(spark, unruly_corpus)
    empty_df = report(spark, empty_corpus)
    rows = result_df.collect()
    doc_ids = [doc["doc_id"] for doc in DIRTY_DOCUMENTS]
    expected = set(doc_ids) - {None} if report is queries.jaccard_join else doc_ids
    assert sorted((row.doc_id for row in rows), key=str) == sorted(expected, key=str)
    for row in rows:
        values = {
            name: value
            for name, value in row.asDict().items()
            if name not in ("doc_id", "source")
        }
        assert not any(value is None or value == name for name, value in values.items())
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (remove_repeated_passages, {"n_words", "kept_text"}),
        (find_licenses, {"licenses", "sentence_ids"}),
    ],
)
def test_operator_overwrites_only_its_output_columns(
    spark, unruly_corpus, operator, replaced
):
    row = operator(queries.read_corpus_table(spark, unruly_corpus)).first()
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != name} == replaced


def test_splitting_benchmark_into_blocks_does_not_change_results(
    spark, unruly_corpus, empty_corpus
):
    texts = (generate_text(0, 30), None, generate_text("no id", 30))
    benchmark_df = make_df(
        spark,
        [{"item_id": i, "text": text} for i, text in enumerate(texts)],
        BENCHMARK_SCHEMA,
    ).coalesce(1)
    docs_df = queries.read_corpus_table(spark, unruly_corpus)
    limits = MatchLimits(block_bytes=1, sieve_bytes=2**16)
    multi_block_df = find_contamination(docs_df, benchmark_df, limits)
    single_block_df = find_contamination(docs_df, benchmark_df)
    rows = multi_block_df.collect()
    assert multi_block_df.dtypes == single_block_df.dtypes
    assert sorted(map(repr, rows)) == sorted(map(repr, single_block_df.collect()))
    assert sorted(str(row.doc_id) for row in rows if row.n_hit) == ["0", "0", "None"]
    assert (
        find_contamination(
            queries.read_corpus_table(spark, empty_corpus), benchmark_df, limits
        ).collect()
        == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_and_passthrough_columns(
    spark, unruly_corpus, empty_corpus, name, stage
):
    docs_df = queries.read_corpus_table(spark, unruly_corpus)
    result_df = stage(spark, docs_df, unruly_corpus)
    rows = result_df.collect()
    assert result_df.drop("copy").dtypes == docs_df.dtypes
    assert all(
        row[column] == column for row in rows for column in CONFLICTING_COLUMN_NAMES
    )
    dropped_counts = {
        "quality_rules": 3,
        "jaccard_join": 2,
        "decontamination": 0,
        "secret_scan": 0,
        "source_mix": 3,
    }
    assert len(rows) == len(DIRTY_DOCUMENTS) - dropped_counts[name]
    assert (
        stage(
            spark, queries.read_corpus_table(spark, empty_corpus), empty_corpus
        ).collect()
        == []
    )
