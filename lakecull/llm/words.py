"""Tokenize a batch of UTF-8 texts, and hash words and word n-grams without creating a Python object for each."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lakecull.llm.arrays import (
    sliding_uint64,
    mix,
    lengths_to_offsets,
    modular_powers,
    concat_ranges,
)

# Spark regex that matches one word. Consistent with the tokenization of ``WordSpans.of`` and ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """The byte range of each word in ``data``. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], lower: bool = False) -> WordSpans:
        """Split texts on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
        data = b" ".join(texts).lower() if lower else b" ".join(texts)
        codes = np.frombuffer(data, np.uint8)
        in_word = np.zeros(len(codes) + 2, bool)
        in_word[1:-1] = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix(
            chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        pos = 8 * concat_ranges(1, tail_counts)
        tail = chunks[self.starts[word_idx] + pos] & _LOW_BYTE_MASKS.take(
            lengths[word_idx] - pos, mode="clip"
        )
        hashes[long_words] += np.add.reduceat(
            mix(mix(tail) + pos.view(np.uint64)), lengths_to_offsets(tail_counts)[:-1]
        )
        return mix(hashes)

    def windows(
        self, ngram_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash of every word n-gram and the number of n-grams per text.

        With ``keep_short``, a text with at least one word but fewer than ``ngram_size`` yields a single n-gram.
        """
        word_counts = self.counts
        ngram_counts = np.maximum(
            word_counts - ngram_size + 1, keep_short & (word_counts > 0)
        )
        starts = concat_ranges(self.offsets[:-1], ngram_counts)
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes() * modular_powers(len(self.starts)), out=prefix_sums[1:])
        sums = (
            prefix_sums[
                starts + np.repeat(np.minimum(word_counts, ngram_size), ngram_counts)
            ]
            - prefix_sums[starts]
        )
        return mix(sums * modular_powers(len(self.starts), -1)[starts]), ngram_counts
