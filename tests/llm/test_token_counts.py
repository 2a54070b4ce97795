"""Token counts equal the lengths of the tokenizer's own encodings."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardpulse.llm import queries
from cardpulse.llm.pre_tokens import split_pre_tokens
from cardpulse.llm.token_counts import count_tokens
from tests.llm.corpora import (
    index_by_id,
    make_document,
    make_df,
    make_documents,
    read_rows,
)


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, queries.TOKENIZER_FILE)


def expected_token_counts(tokenizer_path, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc["doc_id"]: len(
            tokenizer.encode(doc["text"] or "", add_special_tokens=False)
        )
        for doc in docs
    }


def test_report_matches_tokenizer(spark, corpus_dir, path):
    docs = read_rows(corpus_dir)
    token_counts = expected_token_counts(path, docs)
    byte_counts = {doc["doc_id"]: len((doc["text"] or "").encode()) for doc in docs}
    actual = index_by_id(
        queries.token_counts(spark, corpus_dir), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (byte_counts[doc_id], n_tokens, n_tokens > 1024)
        for doc_id, n_tokens in token_counts.items()
    }


@pytest.mark.parametrize("common_entries", [0, 40, 10**6])
def test_counts_match_tokenizer_on_random_fragments_for_any_broadcast_size(
    spark, path, common_entries
):
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u180e\u200b'1½٣."]
    fragments += ["  ", "'s", "'ll", "'T", "re", "word", "é", "e\u0301"]
    fragments += ["漢", "\U0001f600", "<|endoftext|>", "<|", "-" * 70]
    docs = make_documents(
        "".join(random.Random(seed).choices(fragments, k=seed % 60))
        for seed in range(600)
    )
    assert index_by_id(
        count_tokens(make_df(spark, docs), path, common_entries), "n_tokens"
    ) == expected_token_counts(path, docs)


def test_counts_match_tokenizer_across_unicode_scripts_and_versions(spark, path):
    code_points = [
        code
        for code in (*range(0x3400), *range(0x3400, 0x32000, 7))
        if not 0xD800 <= code < 0xE000
    ]
    fragments = [f"{chr(code)}'s  {chr(code)}\n\n" for code in code_points]
    docs = make_documents(
        "".join(fragments[i : i + 4]) for i in range(0, len(fragments), 4)
    )
    assert index_by_id(
        count_tokens(make_df(spark, docs), path), "n_tokens"
    ) == expected_token_counts(path, docs)


def test_counts_tokens_per_row_with_duplicate_or_null_ids(spark, path):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a b c"),
        (None, "a"),
        (None, "a"),
        (None, None),
        (None, ""),
    ]
    actual = count_tokens(
        make_df(spark, [make_document(*row) for row in rows]), path, common_entries=1
    ).collect()
    assert len(actual) == len(rows) and all(
        row.n_tokens == len((row.text or "").split()) for row in actual
    )


def test_rejects_unsupported_pre_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_df(spark, []), os.path.join(tokenizer_dir, "word_bpe_49k.json")
        )


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"'stdlrev \n1.é\xa0"]) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_batch_split_matches_byte_level_pre_tokenizer(texts):
    text_indices, pre_tokens = split_pre_tokens(pa.array(texts, pa.string()), [])
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    expected = [
        (i, text[slice(*span)].encode())
        for i, text in enumerate(texts)
        for _, span in pre_tokenize(text)
    ]
    assert list(zip(text_indices, pre_tokens.to_pylist())) == expected
