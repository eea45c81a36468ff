"""Tokenize text using a ``tokenizers`` definition, caching the token ids of repeated words."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from lakecull.llm.arrays import (
    groups,
    lengths_to_offsets,
    concat_ranges,
    assign_hash_partitions,
)
from lakecull.llm.tasks import get_stage_cache
from lakecull.llm.words import WordSpans

ID_TYPE = np.dtype("<u4")
# Bytes of text to tokenize per slice.
SLICE_BYTES = 1024**2

# Each encoder's cache uses about 70 MB.
_REMEMBERED_CHUNKS = 2 * 1024**2
_REMEMBERED_IDS = 9 * 1024**2
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_MARKS = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_BREAKS, _STOPS = b" \n", b".,;:!?"
_OTHER, _BREAK, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if code in _BREAKS else _STOP if code in _STOPS else _OTHER
    for code in range(256)
)
# A word that is a single token in most vocabularies.
_SEPARATOR = b" ~"
# Detects tokenizers whose ids for a word depend on adjacent words or on its position in the text.
_PROBE_TEXT = "It's 12 o'clock, e.g. at example.com.\nNew  line:\n\n\tand of the Été  (x)! Why?; \n  end ".encode()


def read_tokenizer(file: str) -> str:
    """Read a ``tokenizers`` JSON definition. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(encoding="utf-8")


def get_vocab_size(definition: str) -> int:
    """Return the tokenizer's highest token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


class Encoder:
    """Encodes texts without truncation or special tokens. Special token strings in the input are treated as plain text.

    Most tokenizers split on whitespace and punctuation before applying merges. For those, words are cached by 64-bit
    hash and tokenized only on a cache miss, which is several times faster and produces the same ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._divider_ids = self._encode([_SEPARATOR])[0]
        self._forget()
        has_pre_tokenizer = self._tokenizer.pre_tokenizer is not None
        self.by_word = has_pre_tokenizer and np.array_equal(
            self._encode_by_word([_PROBE_TEXT])[0], self._encode([_PROBE_TEXT])[0]
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        ids, offsets = (
            self._encode_by_word(texts) if self.by_word else self._encode(texts)
        )
        return np.split(ids, offsets[1:-1])

    def _encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        batches = batched((text.decode(errors="replace") for text in texts), 16)
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_encode``, but join words with a separator to amortize the tokenizer's per-call overhead."""
        if len(self._divider_ids) == 1:
            ids, _ = self._encode(
                [_SEPARATOR.join([*batch, b""]) for batch in batched(words, 256)]
            )
            separators = np.flatnonzero(ids == self._divider_ids)
            if len(separators) == len(words):
                return np.delete(ids, separators), np.append(
                    0, separators - np.arange(len(separators))
                )
        return self._encode(words)

    def _encode_by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _REMEMBERED_IDS * ID_TYPE.itemsize:
            self._forget()
        chunks = _split_chunks(texts)
        hashes = chunks.hashes()
        entries = self._slots[assign_hash_partitions(hashes, len(self._slots))]

        # A text's first chunk and punctuation chunks may not start a word, and its last chunk may not end one.
        is_word = np.isin(
            np.frombuffer(chunks.data, np.uint8)[chunks.starts], list(_BREAKS)
        )
        is_word[chunks.offsets[chunks.offsets > 0] - 1] = False
        is_cache_miss = entries["hash"] != hashes
        for mask, encode in ((is_word, self._encode_words), (~is_word, self._encode)):
            miss_indices = np.flatnonzero(is_cache_miss & mask)
            order, group_starts, counts = groups(hashes[miss_indices])
            unique_misses = miss_indices[order[group_starts]]
            spans = zip(
                chunks.starts[unique_misses].tolist(),
                chunks.ends[unique_misses].tolist(),
            )
            new_entries = self._remember(
                hashes[unique_misses],
                *encode([chunks.data[start:end] for start, end in spans]),
            )
            entries[miss_indices[order]] = new_entries.repeat(counts)

        positions = concat_ranges(entries["start"].astype(np.int64), entries["length"])
        return (
            np.frombuffer(self._ids, ID_TYPE).take(positions),
            lengths_to_offsets(entries["length"])[chunks.offsets],
        )

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        starts = len(self._ids) // ID_TYPE.itemsize + offsets[:-1]
        entries = np.rec.fromarrays(
            [hashes, starts, np.diff(offsets)], self._slots.dtype
        )
        self._slots[assign_hash_partitions(hashes, len(self._slots))] = entries
        self._ids += ids.tobytes()
        return entries

    def _forget(self) -> None:
        self._slots = np.zeros(
            _REMEMBERED_CHUNKS,
            [("hash", np.uint64), ("start", np.uint32), ("length", np.uint32)],
        )
        self._ids = bytearray()


def get_cached_encoder(definition: str) -> Encoder:
    """Return the worker's cached encoder for this stage. Tokenizer parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if definition not in (cache := get_stage_cache()):
        cache[definition] = Encoder(definition)
    return cache[definition]


def _split_chunks(texts: Sequence[bytes]) -> WordSpans:
    """Split where a space or newline follows a visible character, or where punctuation follows an ASCII letter."""
    data = b"".join([b"  ", *texts])
    codes = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    positions = np.flatnonzero(classes[2:] != _OTHER) + 2
    prev_codes = codes[positions - 1]
    is_visible = (prev_codes > 0x20) & (
        (prev_codes < 0x80) | ~np.isin(codes[positions - 2], _WIDE_SPACE_MARKS)
    )
    is_letter = ((prev_codes | 0x20) >= ord("a")) & ((prev_codes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    text_offsets = lengths_to_offsets(list(map(len, texts))) + 2
    is_boundary[
        positions[np.where(classes[positions] == _BREAK, is_visible, is_letter)]
    ] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordSpans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, text_offsets)
    )
