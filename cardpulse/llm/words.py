"""The words of a batch of texts as NumPy arrays, for work inside a task."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# The arrays made from a slice of texts take some twenty times its size.
SLICE_BYTES = 2 * 2**20

# Word positions within a text; the end is exclusive.
WORD_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# The base of the rolling hash. It is odd, and so has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def build_byte_classes(*patterns: bytes) -> bytes:
    """A table that gives each byte the number of the first pattern it matches, from 1, or 0 for a separator."""
    return bytes(
        next(
            (
                number
                for number, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_SPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive parts of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class TokenizedTexts:
    """All words of some texts in reading order.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``. Word ``j`` is ``distinct[codes[j]]`` and stands in text
    ``owners[j]``, at the bytes ``starts[j]:ends[j]`` of that text.
    """

    texts: list[bytes]
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Two rows with an independent 64-bit hash of every word."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.distinct.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(self.codes, axis=1)

    def window_starts(self, width: int) -> np.ndarray:
        """The words that open a run of ``width`` words within one text."""
        last_owners = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(last_owners)] == last_owners)

    def without(self, text: int, spans: list[tuple[int, int]]) -> str:
        """One text with ordered, disjoint spans of its words cut out. The separators around each span stay."""
        first, kept, at = self.bounds[text], [], 0
        for start, end in spans:
            kept.append(self.texts[text][at : self.starts[first + start]])
            at = self.ends[first + end - 1]
        return b"".join([*kept, self.texts[text][at:]]).decode(errors="replace")


def dictionary_encode_words(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.DictionaryArray:
    """The pieces of ``data`` between consecutive 64-bit offsets, as codes for the distinct ones."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


def split_words(
    texts: pa.Array | pa.ChunkedArray, classes: bytes = NON_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts into maximal runs of one class of bytes. ``lower`` folds A-Z first; a null text has no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b"".join(encoded).lower() if lower else b"".join(encoded)
    text_bounds = sizes_to_offsets([len(text) for text in encoded])
    kinds = np.frombuffer(data.translate(classes), np.uint8)

    is_edge = np.ones(len(data) + 1, bool)
    is_edge[1:-1] = kinds[1:] != kinds[:-1]
    is_edge[text_bounds] = True
    edges = np.flatnonzero(is_edge)
    runs = np.flatnonzero(kinds[edges[:-1]])
    starts, ends = edges[runs], edges[runs + 1]

    coded = dictionary_encode_words(
        np.frombuffer(data, np.uint8)[kinds != 0], sizes_to_offsets(ends - starts)
    )
    bounds = np.searchsorted(starts, text_bounds)
    owners = np.repeat(np.arange(len(encoded)), np.diff(bounds))
    shifts = text_bounds[owners]
    return TokenizedTexts(
        encoded,
        bounds,
        owners,
        starts - shifts,
        ends - shifts,
        coded.indices.to_numpy(),
        coded.dictionary,
    )


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The Rabin-Karp hash of each run of words ``starts[i]:ends[i]``: a polynomial in their hashes, modulo 2**64.

    It is the difference of two running sums, so a run costs the same whatever its length.
    """
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod(),
        out=sums[1:],
    )
    return (sums[ends] - sums[starts]) * np.full(
        len(word_hashes), _HASH_BASE_INVERSE, np.uint64
    ).cumprod()[starts]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The maximal spans that overlapping or touching spans form, in order."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gaps = starts[1:] > reach[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            reach[np.append(gaps, True)].tolist(),
        )
    )


def lookup_indices(
    values: np.ndarray | pa.Array, known: np.ndarray | pa.Array
) -> np.ndarray:
    """Where each value stands in ``known``, or -1."""
    return pc.index_in(values, value_set=pa.array(known)).fill_null(-1).to_numpy()


def slice_texts(texts: pa.Array | pa.ChunkedArray) -> list[slice]:
    """Cut a batch into slices of whole texts that exceed ``SLICE_BYTES`` by one text at most."""
    filled = (
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // SLICE_BYTES
    )
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return list(map(slice, cuts, cuts[1:]))


def text_udf(
    compute: Callable[..., pa.Array], result_type: pa.DataType
) -> Callable[..., Column]:
    """An Arrow UDF of a text and any further columns, which ``compute`` gets in slices of bounded size."""

    def sliced(*columns):
        return pa.concat_arrays(
            [
                compute(*(column[part] for column in columns))
                for part in slice_texts(columns[0])
            ]
        )

    return F.arrow_udf(sliced, from_arrow_type(result_type))
