"""Detect licences by sentence matching (after German, Manabe and Inoue, 2010), using only DataFrame functions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import let, sanitize_text, with_struct_fields
from cardpulse.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT_PATTERN,
    LicenseRule,
)

# Notices are often wrapped and commented out, so a single line break is not a boundary. Nor is a version's "v.".
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*\n"

# Patterns and their replacements, applied in this order to a lowercased sentence.
_NORMALISATION = (
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"licenc", "licens"),
    (r"\b(?:version |v ?)(?=\d)", ""),
)


def _has_license_keyword(text: Column) -> Column:
    return F.exists(F.lit(LICENSE_KEYWORDS), lambda keyword: text.contains(keyword))


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the patterns a normalised sentence matches, ordered by position. A dual licence gives two."""

    def add_word_boundaries(pattern: str) -> str:
        return rf"(?U)\b(?:{pattern})\b"

    positions = (
        F.struct(
            F.regexp_instr(sentence, F.lit(add_word_boundaries(pattern))).alias(
                "place"
            ),
            F.lit(name).alias("name"),
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    )

    def classify(matched_ids: Column) -> Column:
        is_unknown = (F.size(matched_ids) == 0) & sentence.rlike(
            add_word_boundaries(UNKNOWN_GRANT_PATTERN)
        )
        negation_case = F.when(
            sentence.rlike(add_word_boundaries(NEGATION_PATTERN)), F.lit(["denial"])
        )
        return negation_case.when(is_unknown, F.lit(["unknown_grant"])).otherwise(
            matched_ids
        )

    return let(
        F.sort_array(F.filter(F.array(*positions), lambda match: match["place"] > 0))[
            "name"
        ],
        classify,
    )


def _extract_sentence_ids(text: Column) -> Column:
    """Return the sentence ids found in a lowercased text. Sentences unrelated to licensing produce none."""
    candidates = F.filter(
        F.split(F.when(_has_license_keyword(text), text).otherwise(""), _SENTENCE_END),
        _has_license_keyword,
    )
    return F.flatten(
        F.transform(F.transform(candidates, _normalise_sentence), _match_sentence_ids)
    )


def _build_rule_pattern(rule: LicenseRule) -> str:
    """Convert a rule to a regex over sentence ids. ``...`` stops if the licence restarts, so matching stays linear."""
    parts, previous = [], ""
    for token in rule.sequence.split():
        if token == "...":
            parts.append(rf"(?:(?!{previous})[^\[])*?")
        else:
            previous = f"<{re.escape(token.rstrip('?'))}>"
            parts.append(f"(?:{previous})" + "?" * token.endswith("?"))
    return "".join(parts)


def _match_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the sentence ids, encoded as ``<a><b>``, replacing each match with ``[licence]``."""
    sequence = F.concat(F.lit("<"), F.concat_ws("><", sentence_ids), F.lit(">"))
    for rule in rules:
        sequence = F.regexp_replace(
            sequence, _build_rule_pattern(rule), f"[{rule.license}]"
        )
    licenses = F.array_distinct(
        F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"), 1)
    )
    return F.when(F.size(sentence_ids) > 0, licenses).otherwise(sentence_ids)


def find_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add each text's ``sentence_ids``, the distinct ``licenses`` they match, in order, and ``license_category``.

    The category is that of the most restrictive licence found, or "none" if there is none. "All rights reserved" just
    before a grant is part of that grant, and a full licence text counts only as that licence, even if it mentions
    others. A grant that matches no known licence is reported as "Unknown". No shuffle is needed.

    A null or empty text has no sentences and no licences; long texts are not truncated. Rows are scanned independently,
    even with null or duplicate ids. Results overwrite columns of the same name. Empty input gives empty output.
    """
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    max_rank = F.array_max(F.transform("licenses", lambda name: rank_map[name]))

    with_sentence_ids = with_struct_fields(
        docs,
        F.struct(
            let(F.lower(sanitize_text()), _extract_sentence_ids).alias("sentence_ids")
        ),
    )
    with_licenses = with_struct_fields(
        with_sentence_ids,
        F.struct(_match_licenses(F.col("sentence_ids"), rules).alias("licenses")),
    )
    return with_licenses.withColumn(
        "license_category",
        F.coalesce(F.get(F.lit(list(CATEGORIES)), max_rank), F.lit("none")),
    )
