"""DuckDB reference queries for the exact corpus reports, over the ``documents`` and ``benchmark`` views."""

from __future__ import annotations

import string

from cardpulse.llm.frames import WORD_PATTERN

_LOWERCASE_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_sql(
    table: str, id_col: str, text_expr: str = "text", pattern: str = WORD_PATTERN
) -> str:
    """Build a query with one row per word, its 1-based position ``place`` and its text's ``n_words``."""
    return f"""
    SELECT {id_col}, text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT {id_col}, row_number() OVER () AS text_no, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table})"""


def _windows_sql(words_table: str, width: int) -> str:
    """Build a query with one row per n-gram (``phrase``) of ``width`` words; a shorter text yields a single n-gram."""
    return f"""
    SELECT *, least(n_words, {width}) AS width, string_agg(word, ' ') OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase
    FROM {words_table} QUALIFY place + width - 1 <= n_words"""


SUBSTRING_DEDUP_SQL = f"""
WITH words AS MATERIALIZED ({_words_sql("documents", "doc_id")}),
repeats AS (
    SELECT * FROM ({_windows_sql("words", 13)}) WHERE width = 13
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, coalesce(len(regexp_extract_all(text, '{WORD_PATTERN}')), 0) AS n_words,
    n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(kept_words, '')) AS kept_sha256
FROM documents LEFT JOIN kept USING (doc_id)"""

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE words AS ({_words_sql("documents", "doc_id", _LOWERCASE_SQL)}),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, phrase FROM ({_windows_sql("words", 5)})),
sizes AS (SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT pairs.doc_id, partner
    FROM (SELECT a.doc_id, b.doc_id AS partner, count(*) AS common FROM shingles AS a JOIN shingles AS b USING (phrase)
          WHERE a.doc_id <> b.doc_id GROUP BY ALL) AS pairs
    JOIN sizes AS own USING (doc_id) JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * common >= 80 * (own.n_shingles + other.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner)
SELECT doc_id, n_shingles, (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes"""

DECONTAMINATION_SQL = f"""
WITH words AS MATERIALIZED ({_words_sql("documents", "doc_id", _LOWERCASE_SQL, _ALPHANUMERIC_WORD_PATTERN)}),
item_words AS ({_words_sql("benchmark", "item_id", _LOWERCASE_SQL, _ALPHANUMERIC_WORD_PATTERN)}),
item_windows AS MATERIALIZED ({_windows_sql("item_words", 10)}),
ahead AS (
    SELECT doc_id, place, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width, next_words
    FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
              AS next_words FROM words)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(ahead.place, ahead.place + ahead.width)) AS hit
    FROM ahead JOIN item_windows
    ON phrase = array_to_string(next_words[:ahead.width], ' ') AND item_windows.width = ahead.width)
SELECT doc_id, (SELECT count(*) FROM words WHERE words.doc_id = documents.doc_id) AS n_words,
    count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN hits USING (doc_id) GROUP BY documents.doc_id"""
