"""A Bloom filter over word windows, used to rule out texts that cannot contain any of them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardpulse.llm.shards import hash_to_bucket
from cardpulse.llm.words import TokenizedTexts, rolling_hashes

MAX_BLOOM_FILTER_BYTES = 2**28

_NUM_PROBES = 12
# Multiplying by this odd constant remixes the high bits of a hash, which select the next probe position.
_PROBE_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class WindowBloomFilter(NamedTuple):
    """The filter's ``bits`` and the ``widths`` of its windows. Adding windows can only make more texts match."""

    bits: np.ndarray
    widths: set[int]

    @classmethod
    def empty(cls, n_bytes: int) -> WindowBloomFilter:
        """Create an empty fixed-size Bloom filter that matches no text."""
        return cls(np.zeros(n_bytes, np.uint8), set())

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = hash_to_bucket(hashes, 8 * len(self.bits))
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)

    def add(self, words: TokenizedTexts, widths: np.ndarray) -> None:
        """Insert every window of the given texts, using windows of ``widths[i]`` words for text ``i``."""
        word_hashes = words.hashes()[0]
        for width in set(widths.tolist()) - {0}:
            self.widths.add(width)
            starts = words.window_starts(width)
            starts = starts[widths[words.owners[starts]] == width]
            hashes = rolling_hashes(word_hashes, starts, starts + width)
            for _ in range(_NUM_PROBES):
                np.bitwise_or.at(self.bits, *self._probe(hashes))
                hashes = hashes * _PROBE_MULTIPLIER

    def lets_through(self, words: TokenizedTexts) -> np.ndarray:
        """Return whether each text might contain an inserted window. There are no false negatives."""
        word_hashes = words.hashes()[0]
        might_contain = np.zeros(len(words.texts), bool)
        for width in self.widths:
            starts = words.window_starts(width)
            hashes = rolling_hashes(word_hashes, starts, starts + width)
            for _ in range(_NUM_PROBES):
                byte_indices, masks = self._probe(hashes)
                is_set = self.bits[byte_indices] & masks != 0
                starts = starts[is_set]
                hashes = hashes[is_set] * _PROBE_MULTIPLIER
            might_contain[words.owners[starts]] = True
        return might_contain
