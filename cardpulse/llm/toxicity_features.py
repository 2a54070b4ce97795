"""Dense feature extraction for toxicity classification."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardpulse.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    build_byte_classes,
    lookup_indices,
    split_words,
)

FEATURES = (
    "sure_term_density",
    "sure_term_peak",
    "term_density",
    "sure_word_density",
    "word_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Second-person pronouns in English, German, French and Spanish, excluding any that are articles in one of them.
SECOND_PERSON = (
    "you your yours yourself yourselves you're youre u ur dich dir dein deine deinen deiner euch euer "
    "tu toi ton tes vous votre vos tú usted ustedes vosotros tus contigo"
).split()

# A stem is a word prefix that matches inflected forms. It is padded with a character that never occurs in a word.
STEM_LETTERS = 5
_STEM_PADDING = " "

CONTEXT_WORDS = 5
PEAK_WINDOW_WORDS = 100

# Symbols that can substitute for letters are not treated as delimiters.
_WORD_BYTES = build_byte_classes(rb'[^\x00-\x20,;:()\[\]{}<>|/"]')
_EDGE_PUNCTUATION = string.punctuation + "«»“”„‘’…¡¿–—"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[013457@$!*]+\pL",
        r"^\pL([._-]\pL){3,}$",
        *(3 * c for c in string.ascii_lowercase),
    ]
)


class Lexicon(NamedTuple):
    """Words and stems that indicate toxicity. Weights range from 0 to 1, with 1 for high-confidence terms."""

    terms: list[str]
    weights: list[float]


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _normalise_words(raw_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate ("1d10t", "iiidiot"). Return the words and an obfuscation mask."""
    trimmed = pc.utf8_lower(pc.utf8_trim(raw_words, _EDGE_PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    obfuscated = trimmed.filter(is_obfuscated).to_pylist()
    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in obfuscated
    ]
    return pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    ), _to_numpy_mask(is_obfuscated)


def _stem_words(normalised: pa.Array) -> pa.Array:
    return pc.utf8_rpad(
        pc.utf8_slice_codeunits(normalised, 0, STEM_LETTERS),
        STEM_LETTERS + 1,
        _STEM_PADDING,
    )


def lexicon_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct normalised words, each followed by its stem, so a stem counts once per word form."""
    words = split_words(texts, _WORD_BYTES)
    encoded = _normalise_words(words.distinct.cast(pa.string()))[0].dictionary_encode()
    forms = encoded.dictionary
    codes = encoded.indices.to_numpy()[words.codes]
    packed_keys = np.sort(
        (words.owners << 32 | codes)[_to_numpy_mask(pc.not_equal(forms, ""))[codes]]
    )
    text_indices, form_codes = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) != 0], 2**32
    )
    terms = pa.concat_arrays([forms, _stem_words(forms)]).take(
        (form_codes[:, None] + [0, len(forms)]).ravel()
    )
    return pa.ListArray.from_arrays(
        pa.array(
            2 * np.searchsorted(text_indices, np.arange(len(texts) + 1)), pa.int32()
        ),
        terms,
    )


def _count_nearby_words(
    words: TokenizedTexts, mask: np.ndarray, centres: np.ndarray, radius: int
) -> np.ndarray:
    """Count the words selected by ``mask`` within ``radius`` words of each centre, in the same text."""
    prefix_sums = sizes_to_offsets(mask)
    text_indices = words.owners[centres]
    starts = np.maximum(centres - radius, words.bounds[text_indices])
    return (
        prefix_sums[np.minimum(centres + radius + 1, words.bounds[text_indices + 1])]
        - prefix_sums[starts]
    )


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with all zeros for a text without words.

    A word matches a lexicon term exactly or by its stem. All features are per-word rates except the peak: the maximum
    number of high-confidence matches in a window of about ``PEAK_WINDOW_WORDS``, which is not diluted by surrounding
    clean text. Proximity measures the matches near a second-person pronoun.
    """
    words = split_words(texts, _WORD_BYTES)
    raw_words = words.distinct.cast(pa.string())
    normalised, is_obfuscated = _normalise_words(raw_words)
    terms = pa.array(lexicon.terms, pa.string())
    weights = np.append(lexicon.weights, 0.0)
    word_weights, stem_weights = (
        weights[lookup_indices(forms, terms)][words.codes]
        for forms in (normalised, _stem_words(normalised))
    )
    is_second_person = (lookup_indices(normalised, pa.array(SECOND_PERSON)) >= 0)[
        words.codes
    ]
    is_all_caps = _to_numpy_mask(
        pc.and_(pc.utf8_is_upper(raw_words), pc.greater(pc.utf8_length(normalised), 1))
    )
    punctuation_counts = pc.add(
        pc.count_substring(raw_words, "!"), pc.count_substring(raw_words, "?")
    ).to_numpy()

    term_weights = np.maximum(word_weights, stem_weights)
    matches = np.flatnonzero(term_weights)
    confident_matches = np.flatnonzero(term_weights == 1)
    proximity_weights = np.zeros(len(term_weights))
    peak = np.zeros(len(texts))
    pronoun_counts = (
        _count_nearby_words(words, is_second_person, matches, CONTEXT_WORDS)
        - is_second_person[matches]
    )
    proximity_weights[matches] = term_weights[matches] * (pronoun_counts > 0)
    np.maximum.at(
        peak,
        words.owners[confident_matches],
        _count_nearby_words(
            words, term_weights == 1, confident_matches, PEAK_WINDOW_WORDS // 2
        ),
    )

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values, len(texts)) / np.maximum(
            words.counts, 1
        )

    features = {
        "sure_term_density": mean_per_text(term_weights == 1),
        "sure_term_peak": peak,
        "term_density": mean_per_text(term_weights),
        "sure_word_density": mean_per_text(word_weights == 1),
        "word_density": mean_per_text(word_weights),
        "second_person_density": mean_per_text(is_second_person),
        "second_person_proximity": mean_per_text(proximity_weights),
        "capitals_rate": mean_per_text(is_all_caps[words.codes]),
        "punctuation_rate": mean_per_text(punctuation_counts[words.codes]),
        "obfuscation_rate": mean_per_text(is_obfuscated[words.codes]),
    }
    return np.column_stack([features[name] for name in FEATURES])
