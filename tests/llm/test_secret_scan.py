"""Secrets are detected, validated and masked. All credentials here are fake and grant no access."""

import base64
import hashlib
import random
import zlib

from cardpulse.llm import checksums, queries
from cardpulse.llm.secret_scan import find_secrets
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_id,
    make_df,
    make_documents,
    read_rows,
    write_corpus,
)

COLUMNS = ("n_assign", "n_access", "n_hex", "base_sha256")


def encode_base_n(number, alphabet):
    return (
        encode_base_n(number // len(alphabet), alphabet)
        + alphabet[number % len(alphabet)]
        if number
        else ""
    )


def make_crc32_token(prefix):
    body = "MadeUpForTheTest" + "X" * 14
    return (
        prefix
        + body
        + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62).rjust(6, "0")
    )


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(42) + b"made up for the test".ljust(32)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum, "big"), checksums.BASE58)


def make_armoured_block(label, checksum_fn=None):
    payload = b"made up for the test " * 4
    checksum_line = (
        ""
        if checksum_fn is None
        else "="
        + base64.b64encode(checksum_fn(payload).to_bytes(3, "big")).decode()
        + "\n"
    )
    return f"-----BEGIN {label}-----\nComment: none\n\n{base64.encodebytes(payload).decode()}{checksum_line}-----END {label}-----"


def test_report_matches_brute_force(spark, corpus_dir):
    assert index_by_id(
        queries.secret_scan(spark, corpus_dir), *COLUMNS
    ) == brute_force.secret_scan(read_rows(corpus_dir))


def test_keyword_prefilter_has_no_false_negatives_on_dense_random_fragments(
    spark, tmp_path
):
    fragments = [
        "token",
        "secre",
        "PassWd",
        "api_key",
        "apiKey",
        "\u017fecret",
        "to\u212aen",
        "AKIA",
        "akia",
        "B7" * 4,
    ]
    fragments += ["=", ":", " ", '"', "'", "abc", "0a1b2c3d4e5f", "0a1b2c3d4e5"]
    fragments += ["é", "\U0001f511", "İ", "\n", "\x01" * 24]
    docs = make_documents(
        "".join(random.Random(seed).choices(fragments, k=150)) for seed in range(400)
    )
    actual = index_by_id(
        queries.secret_scan(spark, write_corpus(tmp_path, docs)), *COLUMNS
    )
    assert actual == brute_force.secret_scan(docs)
    assert all(sum(counts[kind] for counts in actual.values()) for kind in range(3))


def test_long_hex_run_is_detected_as_one_secret(spark):
    actual = index_by_id(
        find_secrets(
            make_df(spark, make_documents(["a" * 5_000_000, "a" * 23, "é" + "a" * 24]))
        ),
        "secrets",
    )
    assert actual == {0: [("hex", 0, 5_000_000, 0)], 1: [], 2: [("hex", 1, 25, 1)]}


def test_verifiable_formats_are_reported_only_when_valid(spark):
    jwt_header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    cases = {
        make_crc32_token("ghp_"): ["github"],
        make_crc32_token("ghp_").replace("Made", "Mode"): [],
        make_crc32_token("npm_"): ["npm"],
        make_wallet_key(): ["wallet"],
        make_wallet_key()[:-2] + "zz": [],
        f"{jwt_header}.e30.MadeUpSignatureMadeUp": ["jwt"],
        "eyJunk.e30.MadeUpSignatureMadeUp": [],
        make_armoured_block("RSA PRIVATE KEY"): ["private_key"],
        make_armoured_block("PUBLIC KEY"): [],
        make_armoured_block("PGP PRIVATE KEY BLOCK", checksums.crc24): ["private_key"],
        make_armoured_block("PGP PRIVATE KEY BLOCK", len): [],
        "-----BEGIN PRIVATE KEY-----\nyour kéy here\n-----END PRIVATE KEY-----": [],
    }
    actual = index_by_id(
        find_secrets(make_df(spark, make_documents(f"é {text} é" for text in cases))),
        "secrets.kind",
    )
    assert actual == dict(enumerate(cases.values()))


def test_checksums_match_published_test_vectors():
    assert checksums.crc24(b"123456789") == 0x21CF02
    assert checksums.is_bech32("A12UEL5L") and checksums.is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not checksums.is_bech32("A12UEL5M")


def test_masking_keeps_key_name_merges_overlaps_and_leaves_no_secrets(spark):
    docs_df = make_df(
        spark,
        make_documents(
            [
                f'\U0001f511 token = "{"0f" * 20}" and {make_crc32_token("gho_")}.',
                "plain",
                "",
                None,
            ]
        ),
    )
    masked_df = find_secrets(docs_df).selectExpr("doc_id", "masked_text AS text")
    assert index_by_id(find_secrets(masked_df), "text", "secrets") == {
        0: ('\U0001f511 token = "[SECRET]" and [SECRET].', []),
        1: ("plain", []),
        2: ("", []),
        3: (None, []),
    }
