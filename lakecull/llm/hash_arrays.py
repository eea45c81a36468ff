"""Read-only maps from 64-bit hashes to small tuples, stored as sorted arrays that workers memory-map.

A map is built in shards, each small enough for one task. Hashes are sorted within a shard, so a bucket directory
implies their leading bits and only 32 more bits are stored. Values are dictionary-encoded as indices into a list of
distinct tuples. An entry therefore takes six or seven bytes, with a false positive rate of about 1 in 200 million
regardless of map size. An exact map stores all 64 bits.

The arrays of many shards are then concatenated into one file, so a batch of keys can be looked up across all of them at
once. The number of lookup steps grows with the number of files, which is roughly one per billion keys.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

from lakecull.llm.arrays import (
    groups,
    hash_rows,
    mix,
    narrowed,
    lengths_to_offsets,
    assign_hash_partitions,
    stable_argsort,
)
from lakecull.llm.shared_files import exists, memory_map, publishing
from lakecull.sources.files import join_path

_KEYS_PER_BUCKET = 8
# Well below the operating system's per-process limit on memory mappings.
_MAX_MAPPED_FILES = 16_384
# Keys per lookup batch, and hashes per scan window. A window covers nearly any bucket; a batch fits in the CPU cache.
_KEYS_AT_ONCE, _STRETCH = 8192, 16
_FILE_SECTIONS = ("directory", "hashes", "codes", "tuples")


@dataclass(frozen=True)
class HashArrays:
    """A map stored in a folder, with ``fields`` non-negative integers per key. Shards split the key range evenly.

    A file is written even for an empty key range, so reading a missing file raises ``FileNotFoundError``.
    """

    folder: str
    shards: int
    fields: int
    exact: bool = False
    shards_per_file: int = 1024

    @property
    def files(self) -> int:
        return math.ceil(self.shards / self.shards_per_file)

    def location(self, file: int) -> str:
        return join_path(self.folder, f"part-{file:05d}.arrays")

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return one row of values per key, with zeros for missing keys."""
        shard_ids = narrowed(assign_hash_partitions(keys, self.shards))
        value_chunks = [np.zeros((1, self.fields), np.uint8)]
        # Sort keys by shard so that each batch touches far fewer memory pages.
        order = np.argsort(shard_ids, kind="stable")
        value_indices = np.zeros(len(keys), np.int64)
        offset = 1
        shard_ids = shard_ids.take(order).astype(np.int64)
        first_shard_ids = range(0, self.shards, self.shards_per_file)
        for file, (start, stop) in enumerate(
            pairwise([*np.searchsorted(shard_ids, first_shard_ids), len(keys)])
        ):
            for batch_start in range(start, stop, _KEYS_AT_ONCE):
                mapped_file = _open(self.location(file), self.fields)
                key_indices = order[
                    batch_start : min(batch_start + _KEYS_AT_ONCE, stop)
                ]
                for hit_indices, values in mapped_file.find(
                    shard_ids[batch_start : batch_start + len(key_indices)]
                    - first_shard_ids[file],
                    mix(keys.take(key_indices)),
                ):
                    value_indices[key_indices.take(hit_indices)] = np.arange(
                        offset, offset := offset + len(values)
                    )
                    value_chunks.append(values)
        return np.concatenate(value_chunks).take(value_indices, axis=0).astype(np.int64)


@dataclass(frozen=True)
class ShardWriter:
    """Writes the shards of the map ``of`` to a staging folder and merges them into files. Every step is idempotent."""

    of: HashArrays
    folder: str

    def write(
        self, shard_id: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write all distinct keys of one shard. A shard that is never written is treated as empty."""
        _write(
            self._location(shard_id),
            {name: [array] for name, array in self._arrays(keys, values).items()},
        )

    def join(self, file: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge staged shards into one map file. Return each shard's distinct value rows and their key counts."""
        empty_array = np.zeros(0, np.uint64)
        shards_per_file = self.of.shards_per_file
        empty_shard = self._arrays(empty_array, [empty_array] * self.of.fields)
        locations = map(
            self._location,
            range(self.of.shards)[
                file * shards_per_file : (file + 1) * shards_per_file
            ],
        )
        shards = [
            _read(location) if exists(location) else empty_shard
            for location in locations
        ]
        sections = {name: [shard[name] for shard in shards] for name in _FILE_SECTIONS}
        sizes = {
            f"{name} sizes": [np.array(list(map(len, chunks)))]
            for name, chunks in sections.items()
        }
        # Pad the hashes, because a lookup reads a full scan window from any start offset.
        sections["hashes"].append(np.zeros(_STRETCH, empty_shard["hashes"].dtype))
        _write(self.of.location(file), sections | sizes)
        return [
            (
                shard["tuples"].reshape(-1, self.of.fields).astype(np.int64),
                np.bincount(shard["codes"]),
            )
            for shard in shards
        ]

    def _arrays(
        self, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> dict[str, np.ndarray]:
        value_order, group_starts, group_sizes = groups(hash_rows(values))
        tuples = np.column_stack(
            [column[value_order[group_starts]] for column in values]
        )
        codes = np.empty(len(keys), np.int64)
        codes[value_order] = np.repeat(np.arange(len(group_starts)), group_sizes)

        hashes = mix(keys)
        num_buckets = len(keys) // _KEYS_PER_BUCKET + 1
        order = stable_argsort(hashes)
        bucket_sizes = np.bincount(
            assign_hash_partitions(hashes, num_buckets), minlength=num_buckets
        )
        return {
            "directory": narrowed(lengths_to_offsets(bucket_sizes)),
            "hashes": hashes[order].astype(np.uint64 if self.of.exact else np.uint32),
            "codes": narrowed(codes[order]),
            "tuples": narrowed(tuples.ravel()),
        }

    def _location(self, shard_id: int) -> str:
        return join_path(self.folder, f"shard-{shard_id:07d}.arrays")


class _MappedFile:
    def __init__(self, arrays: Mapping[str, np.ndarray], fields: int):
        self._directory = arrays["directory"]
        self._codes = arrays["codes"]
        hashes = arrays["hashes"]
        self._tuples = arrays["tuples"].reshape(-1, fields)
        self._hash_type = hashes.dtype
        self._buckets = arrays["directory sizes"].astype(np.uint64) - 1
        self._first_bucket = lengths_to_offsets(arrays["directory sizes"])
        self._first_entry = lengths_to_offsets(arrays["codes sizes"])
        self._first_tuple = lengths_to_offsets(arrays["tuples sizes"]) // fields
        # Sliding window view: element i holds the window of hashes starting at entry i.
        window_dtype = f"V{hashes.itemsize * _STRETCH}"
        self._stretches = np.ndarray(
            len(self._codes) + 1, window_dtype, hashes, strides=(hashes.itemsize,)
        )

    def find(
        self, shards: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and values of the hashes found in their shards, scanning buckets one window at a time."""
        buckets = self._first_bucket.take(shards) + assign_hash_partitions(
            hashes, self._buckets.take(shards)
        )
        entry_offsets, tuple_offsets = self._first_entry.take(
            shards
        ), self._first_tuple.take(shards)
        starts, stops = entry_offsets + self._directory.take(
            buckets
        ), entry_offsets + self._directory[1:].take(buckets)
        key_indices, hashes = np.arange(len(hashes)), hashes.astype(self._hash_type)
        while len(key_indices):
            matches = np.flatnonzero(
                self._stretches[starts].view(self._hash_type) == hashes.repeat(_STRETCH)
            )
            hit_indices = matches // _STRETCH
            entries = starts.take(hit_indices) + (matches & (_STRETCH - 1))
            if not (in_bucket := entries < stops.take(hit_indices)).all():
                hit_indices = hit_indices[in_bucket]
                entries = entries[in_bucket]
            yield key_indices.take(hit_indices), self._tuples.take(
                tuple_offsets.take(hit_indices) + self._codes.take(entries), axis=0
            )
            remaining = np.flatnonzero((starts := starts + _STRETCH) < stops)
            key_indices, tuple_offsets, hashes, starts, stops = (
                array.take(remaining)
                for array in (key_indices, tuple_offsets, hashes, starts, stops)
            )


@lru_cache(_MAX_MAPPED_FILES)
def _open(location: str, fields: int) -> _MappedFile:
    return _MappedFile(_read(location), fields)


def _write(location: str, parts: Mapping[str, Sequence[np.ndarray]]) -> None:
    """Write each array in chunks, aligned to 8 bytes, followed by a JSON index footer and the footer's length."""
    metadata = {}
    with publishing(location) as stream:
        for name, chunks in parts.items():
            dtype = np.result_type(*{chunk.dtype for chunk in chunks})
            metadata[name] = dtype.str, sum(map(len, chunks)), stream.tell()
            for chunk in chunks:
                stream.write(chunk.astype(dtype).tobytes())
            stream.write(bytes(-stream.tell() % 8))
        footer = json.dumps(metadata).encode()
        stream.write(footer + len(footer).to_bytes(8))


def _read(location: str) -> dict[str, np.ndarray]:
    buffer = memory_map(location)
    metadata = json.loads(bytes(buffer[-8 - int.from_bytes(buffer[-8:]) : -8]))
    return {
        name: np.frombuffer(buffer, *array_spec)
        for name, array_spec in metadata.items()
    }
