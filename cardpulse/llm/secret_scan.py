"""Find and mask credentials using a keyword automaton, regexes anchored at its hits, and per-format validation."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.checksums import (
    BASE58,
    BECH32,
    has_crc32_suffix,
    is_armoured_key,
    is_base58check,
    is_bech32,
    is_web_token,
)
from cardpulse.llm.frames import sanitize_text, with_struct_fields
from cardpulse.llm.words import build_byte_classes, merge_spans, text_udf

MASK = "[SECRET]"

# Hex strings have no keyword, so the automaton also scans a view that maps hex digits to byte 1 and all else to 0.
# The view is shifted by one byte, so the 0 before a run aligns with the run's start and each run matches once.
_HEX_DIGITS = build_byte_classes(rb"[0-9a-f]")
_HEX_RUN = "\x00" + "\x01" * 24


class Detector(NamedTuple):
    """Detection rule for one kind of secret. ``pattern`` is tried only where one of the lowercase ``keywords`` starts.

    The secret is the ``value`` capture group if present, otherwise the whole match. ``accepts`` validates it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[str], bool]


# Secrets identified only by a pattern and a minimum length.
GENERIC_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Detector("access", ("akia",), r"AKIA[A-Z0-9]+", lambda value: len(value) >= 20),
    Detector("hex", (_HEX_RUN,), r"[0-9a-f]+", lambda value: len(value) >= 24),
)

# Published formats with a verifiable checksum or structure.
VERIFIED_DETECTORS = (
    Detector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        has_crc32_suffix,
    ),
    Detector("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", has_crc32_suffix),
    Detector(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"\b[xyzt]prv[{BASE58}]{{107}}\b",
        is_base58check,
    ),
    Detector(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        is_bech32,
    ),
    Detector("nostr", ("nsec1",), rf"\bnsec1[{BECH32}]{{58}}\b", is_bech32),
    Detector("jwt", ("eyj",), r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]{16,}", is_web_token),
    Detector(
        "private_key",
        ("-----begin ",),
        r"(?s)-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:(?!-----).)*-----END \1-----",
        is_armoured_key,
    ),
)

_SECRET_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_start", pa.int64()),
    ]
)
_RESULT_TYPE = pa.struct(
    [("secrets", pa.list_(_SECRET_TYPE)), ("masked_text", pa.string())]
)


class _Scanner:
    """Runs detectors using a single Aho-Corasick automaton over all their keywords."""

    def __init__(self, detectors: Sequence[Detector]) -> None:
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._keywords = ahocorasick.Automaton()
        for keyword in {
            keyword for detector in detectors for keyword in detector.keywords
        }:
            detector_indices = [
                index
                for index, detector in enumerate(detectors)
                if keyword in detector.keywords
            ]
            self._keywords.add_word(keyword, (len(keyword), detector_indices))
        self._keywords.make_automaton()

    def _hits(self, text: str) -> list[tuple[int, int]]:
        """Return (start offset, detector index) for each keyword hit. Both views keep one character per code point."""
        ascii_bytes = text.encode("ascii", "replace")
        return sorted(
            (last_pos + 1 - length, index)
            for view in (
                ascii_bytes.lower(),
                b"\x00" + ascii_bytes.translate(_HEX_DIGITS),
            )
            for last_pos, (length, detector_indices) in self._keywords.iter(
                view.decode()
            )
            for index in detector_indices
        )

    def secrets(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return the validated matches. A rejected match still blocks overlapping matches of the same kind."""
        findings = []
        next_start = [0] * len(self._detectors)
        for start, index in self._hits(text):
            if start >= next_start[index] and (
                match := self._patterns[index].match(text, start)
            ):
                next_start[index] = match.end()
                detector = self._detectors[index]
                value_group = match.re.groupindex.get("value", 0)
                if detector.accepts(match[value_group]):
                    findings.append(
                        (detector.kind, start, match.end(), match.start(value_group))
                    )
        return findings


def _mask_secrets(
    text: str, secrets: list[tuple[str, int, int, int]], mask: str
) -> str:
    _, _, ends, starts = zip(*secrets)
    bounds = [
        0,
        *(
            offset
            for span in merge_spans(np.array(starts), np.array(ends))
            for offset in span
        ),
        len(text),
    ]
    return mask.join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _scan_texts(texts: pa.Array, detectors: Sequence[Detector], mask: str) -> pa.Array:
    scanner = _Scanner(detectors)
    results = ((text, scanner.secrets(text)) for text in texts.to_pylist())
    return pa.array(
        [
            (secrets, _mask_secrets(text, secrets, mask) if secrets else None)
            for text, secrets in results
        ],
        _RESULT_TYPE,
    )


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = GENERIC_DETECTORS + VERIFIED_DETECTORS,
    mask: str = MASK,
) -> DataFrame:
    """Add the ``secrets`` found in each text, and ``masked_text``, with their values replaced by ``mask``.

    Each secret is ``(kind, start, end, value_start)``, with offsets in code points and an exclusive end; the value
    excludes the key name in an assignment. Matches of one kind are leftmost and non-overlapping, but different kinds
    may overlap. They are sorted by start offset, then by detector order. Requires no shuffle.

    Null or empty text has no secrets and is unchanged; long text is not truncated. Each row is scanned independently,
    even if its id is null or duplicated. Output columns overwrite existing columns of the same name. Empty input
    returns an empty DataFrame.
    """
    if not detectors:
        raise ValueError("At least one detector is needed")
    scan_udf = text_udf(
        partial(_scan_texts, detectors=tuple(detectors), mask=mask), _RESULT_TYPE
    )
    return with_struct_fields(docs, scan_udf(sanitize_text())).withColumn(
        "masked_text", F.coalesce("masked_text", "text")
    )
