"""Data directory fixtures for the corpus tests."""

import os

import hypothesis
import pytest

from tests.llm import corpora

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None, max_examples=300
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    return corpora.write_corpus(
        data_dir,
        corpora.edge_case_documents(),
        corpora.edge_case_labels(),
        corpora.edge_case_benchmark_items(),
    )


@pytest.fixture(params=["medium_dir", "odd_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of the tokenizer files"
    )
