"""An open-addressing hash table in NumPy that assigns one slot to each distinct n-gram in a batch."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

from lakecull.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges

_EMPTY_SLOT = -1
# Insert batch size. Most n-grams repeat, so batching lets the table start small enough to fit in the CPU cache.
_INSERTED_AT_ONCE = 32 * 1024


class NgramTable:
    """Interns the n-grams at the given byte ranges of ``data``. Every range must be non-empty.

    Slots are found by linear probing from an n-gram's xxhash64. A slot only matches if the bytes are equal too, so a
    hash collision costs an extra probe but never merges two n-grams.

    Attributes:
        slot_ids: the slot of each occurrence.
        counts: the number of occurrences per slot.
        buckets: for each occupied slot, the CRC-32 of its n-gram modulo the number of buckets.
    """

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int):
        self._data = data
        self._words = sliding_uint64(data)
        self._starts = starts
        self._lengths = ends - starts
        self._hashes = np.empty(len(starts), np.uint64)
        self.slot_ids = np.empty(len(starts), np.int64)
        # An occupied slot stores its n-gram's hash and the index of a representative occurrence.
        self._keys = np.zeros(1, np.uint64)
        self._holders = np.full(1, _EMPTY_SLOT)
        for batch_start in range(0, len(starts), _INSERTED_AT_ONCE):
            occurrences = np.arange(
                batch_start, min(batch_start + _INSERTED_AT_ONCE, len(starts))
            )
            self._hashes[occurrences] = np.fromiter(
                map(xxh64_intdigest, self._bytes_of(occurrences)), np.uint64
            )
            self._make_room(batch_start, len(occurrences))
            self._insert(occurrences)

        occupied = np.flatnonzero(self._holders != _EMPTY_SLOT)
        self.counts = np.bincount(self.slot_ids, minlength=len(self._holders))
        self.buckets = np.zeros(len(self._holders), np.int64)
        self.buckets[occupied] = (
            np.fromiter(map(crc32, self._bytes_of(self._holders[occupied])), np.int64)
            % buckets
        )

    def _bytes_of(self, occurrences: np.ndarray) -> Iterator[bytes]:
        starts = self._starts[occurrences]
        return map(
            self._data.__getitem__,
            map(slice, starts.tolist(), (starts + self._lengths[occurrences]).tolist()),
        )

    def _make_room(self, n_inserted: int, n_incoming: int) -> None:
        """Grow and rehash as needed to keep the load factor at most 0.5, even if every incoming n-gram is new."""
        old_entries = self._holders
        occupied_entries = old_entries[old_entries != _EMPTY_SLOT]
        if (min_capacity := 2 * (len(occupied_entries) + n_incoming)) > len(
            old_entries
        ):
            capacity = 1 << min_capacity.bit_length()
            self._keys, self._holders = np.zeros(capacity, np.uint64), np.full(
                capacity, _EMPTY_SLOT
            )
            representatives = old_entries[self.slot_ids[:n_inserted]]
            self._insert(occupied_entries)
            self.slot_ids[:n_inserted] = self.slot_ids[representatives]

    def _insert(self, pending: np.ndarray) -> None:
        """Insert occurrences by vectorized linear probing. If several reach the same empty slot, one claims it."""
        slot_mask = len(self._holders) - 1
        keys = self._hashes[pending]
        slots = (keys & slot_mask).astype(np.int64)
        while len(pending):
            is_empty = self._holders[slots] == _EMPTY_SLOT
            claimed_slots = slots[is_empty]
            self._holders[claimed_slots] = pending[is_empty]
            self._keys[claimed_slots] = self._hashes[self._holders[claimed_slots]]

            representatives = self._holders[slots]
            is_match = (self._keys[slots] == keys) & (
                self._lengths[representatives] == self._lengths[pending]
            )
            is_match[is_match] = self._same_bytes(
                pending[is_match], representatives[is_match]
            )
            self.slot_ids[pending[is_match]] = slots[is_match]
            pending = pending[~is_match]
            keys = keys[~is_match]
            slots = (slots[~is_match] + 1) & slot_mask

    def _same_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of equal-length occurrences, eight bytes at a time."""
        lengths = self._lengths[left]
        chunk_counts = (lengths + 7) // 8
        byte_offsets = 8 * concat_ranges(0, chunk_counts)
        pair_offsets = lengths_to_offsets(chunk_counts)
        left_chunks, right_chunks = (
            self._words[self._starts[side].repeat(chunk_counts) + byte_offsets]
            for side in (left, right)
        )
        differences = left_chunks ^ right_chunks
        # A pair's last chunk can extend past the end of the n-gram, so shift out the excess bytes.
        differences[pair_offsets[1:] - 1] <<= (8 * (-lengths % 8)).astype(np.uint64)
        return np.bitwise_or.reduceat(differences, pair_offsets[:-1]) == 0
