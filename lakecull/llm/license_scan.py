"""Detect license notices in documents.

Templates are grouped by length. For each group, a document is split into sliding windows with 50% overlap, so any
notice of that length fits entirely within one window. MinHash LSH retrieves candidate templates for each window, and
exact shingle comparison verifies them. The number of bands is derived from a lower bound on the Jaccard similarity
between a template and a window that contains it.
"""

from __future__ import annotations

import math
import re
from collections import OrderedDict, defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakecull.llm.arrays import (
    hash_rows,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    assign_hash_partitions,
)
from lakecull.llm.license_templates import (
    CATEGORIES,
    QUALIFIERS,
    PROPRIETARY_LICENSE_ID,
    LicenseTemplate,
    common_licenses,
)
from lakecull.llm.tasks import add_text_columns
from lakecull.llm.words import WordSpans

# Limit the broadcast index to about 100 MB.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_BYTES = 8 * 1024**2

_ROWS_PER_BAND = 2
# Maximum ratio of notice length to template length, allowing for filled-in names and dates.
_MAX_SPAN_RATIO = 1.25
_PREFILTER_SLOTS = 2**22
# A template names its own license within this many leading words. Later text may refer to other licenses.
_TITLE_WORDS = 24
# "All rights reserved" within this many words of a license grant is treated as part of its copyright line.
_MAX_COPYRIGHT_DISTANCE = 60
# Normalize a version number to a single token, ignoring a trailing ".0".
_POINT_ZERO = re.compile(rb"\.(?<=\d\.)0\b")
_POINT = re.compile(rb"\.(?<=\d\.)(?=\d)")
# UTF-8 encodings of Latin-1 symbols (such as the copyright sign) and typographic quotes and dashes.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_QUALIFIERS = {word.encode() for word in QUALIFIERS}

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "containment": pa.float64(),
        **_SPAN_FIELDS,
    }
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "licenses": pa.list_(pa.string()),
        "category": pa.string(),
        "notices": pa.list_(_NOTICE_TYPE),
    }
)


class Notice(NamedTuple):
    """A template match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    license: str
    category: str
    containment: float
    start: int
    end: int


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
    width: int = 3,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Scan each row's full ``text`` and add its ``notices``, their ``licenses``, and the most restrictive ``category``.

    Templates default to ``common_licenses``. A template matches a span of similar length that contains at least a
    ``threshold`` fraction of its distinct ``width``-word shingles, ignoring punctuation and ASCII case. The matched
    shingles must include the license's version and qualifiers. LSH misses such a span with probability at most
    ``false_negative_rate``. Does not shuffle.

    All occurrences are reported. Overlapping matches are ranked by matched minus missing shingles, so a full license
    text takes precedence over similar licenses and those it mentions. Ties are broken by shortest span, then earliest
    position, then license name. "All rights reserved" near a license grant is treated as part of its copyright line
    and is not reported.

    Texts without notices, including null and empty texts, get empty lists and a null category. Duplicate rows are
    preserved, and existing columns with the same names are overwritten.
    """
    templates = common_licenses() if templates is None else templates
    broadcast_index = documents_df.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, threshold, width, false_negative_rate)
    )
    return add_text_columns(
        documents_df,
        lambda texts: _summarize(broadcast_index.value.notices(texts)),
        _FINDINGS_SCHEMA,
    )


def compute_num_bands(similarity: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within ``false_negative_rate`` at the given Jaccard similarity."""
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


class TemplateIndex:
    """MinHash LSH index over all license templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        threshold: float,
        width: int,
        false_negative_rate: float,
    ):
        self._texts = [
            _normalize_text(template.text.encode()) for template in templates
        ]
        if (
            len(templates) > MAX_TEMPLATES
            or sum(map(len, self._texts)) > MAX_TEMPLATE_BYTES
        ):
            raise ValueError("there are too many templates for one scan")
        if any(
            len(text.split()) < width or t.category not in CATEGORIES
            for text, t in zip(self._texts, templates)
        ):
            raise ValueError(
                f"a template needs at least {width} words and one of the categories {CATEGORIES}"
            )
        if not (0 < threshold <= 1 and 0 < false_negative_rate < 1):
            raise ValueError(
                "the threshold and the probability of a miss must lie between 0 and 1"
            )
        self._templates = list(templates)
        self._threshold = threshold
        self._width = width

        hashes, counts = WordSpans.of(self._texts).windows(width)
        by_stride = defaultdict(dict)
        for template_id, (offset, count) in enumerate(
            zip(lengths_to_offsets(counts), counts)
        ):
            by_stride[2 ** math.ceil(math.log2(count * _MAX_SPAN_RATIO))][
                template_id
            ] = np.unique(hashes[offset : offset + count])
        self._groups = [
            _BandIndex(stride, shingle_sets, threshold, false_negative_rate)
            for stride, shingle_sets in by_stride.items()
        ]
        # Prefilter: each slot is a bitmask of the template groups with a shingle that hashes to that slot.
        self._screen = np.zeros(
            _PREFILTER_SLOTS, np.min_scalar_type(2 ** len(by_stride) - 1)
        )
        for bit, shingle_sets in enumerate(by_stride.values()):
            self._screen[
                assign_hash_partitions(
                    np.concatenate(list(shingle_sets.values())), _PREFILTER_SLOTS
                )
            ] |= (1 << bit)

    def notices(self, texts: Sequence[bytes]) -> list[list[Notice]]:
        """Return the notices found in each UTF-8 text, ordered by position."""
        words = WordSpans.of([_normalize_text(text) for text in texts])
        matches = defaultdict(set)
        for text_idx, start, stop, template_id in self._retrieve(
            *words.windows(self._width)
        ):
            first_word = words.offsets[text_idx] + start
            last_word = words.offsets[text_idx] + stop + self._width - 2
            matches[text_idx].update(
                self._verify(
                    template_id,
                    words.data[words.starts[first_word] : words.ends[last_word]],
                    start,
                )
            )
        return [
            (
                _suppress_overlapping_matches(matches[text_idx])
                if text_idx in matches
                else []
            )
            for text_idx in range(len(texts))
        ]

    def _retrieve(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_idx, start, stop, template_id)`` for each shingle window and template that share a band."""
        offsets = lengths_to_offsets(counts)
        group_masks = self._screen[assign_hash_partitions(hashes, _PREFILTER_SLOTS)]
        hits = np.flatnonzero(group_masks)
        for bit, group in enumerate(self._groups):
            group_hits = hits[group_masks[hits] >> bit & 1 > 0]
            text_indices = np.searchsorted(offsets, group_hits, "right") - 1
            starts, lengths = find_runs(text_indices)
            for start, length in np.column_stack([starts, lengths])[
                lengths >= group.least_shared
            ]:
                text_start, text_end = offsets[
                    text_indices[start] : text_indices[start] + 2
                ]
                for candidate in group.retrieve(
                    hashes[text_start:text_end],
                    group_hits[start : start + length] - text_start,
                ):
                    yield text_indices[start], *candidate

    def _verify(
        self, template_id: int, window: bytes, start: int
    ) -> Iterator[tuple[int, Notice]]:
        """Yield ``(score, notice)`` for each span in the window that matches the template."""
        (license_id, category, _), shingles = self._templates[template_id], list(
            self._shingles(self._texts[template_id])
        )
        shingle_set = set(shingles)
        max_span = math.ceil(len(shingles) * _MAX_SPAN_RATIO)
        hits = [
            (pos, shingle)
            for pos, shingle in enumerate(self._shingles(window), start)
            if shingle in shingle_set
        ]
        keywords = {
            word
            for word in _normalize_text(license_id.encode()).split()
            if word[:1].isdigit()
        } | _QUALIFIERS
        title = self._texts[template_id].split()[:_TITLE_WORDS]
        required_sets = [
            {shingle for shingle in shingle_set if word in shingle}
            for word in keywords.intersection(title)
        ]

        # Scan backwards, tracking each shingle's next position within max_span, ordered farthest first.
        next_positions: OrderedDict[tuple[bytes, ...], int] = OrderedDict()
        for pos, shingle in reversed(hits):
            next_positions[shingle] = pos
            next_positions.move_to_end(shingle)
            while (last_pos := next(iter(next_positions.values()))) >= pos + max_span:
                next_positions.popitem(last=False)
            containment = len(next_positions) / len(shingle_set)
            if containment >= self._threshold and not any(
                map(next_positions.keys().isdisjoint, required_sets)
            ):
                yield 2 * len(next_positions) - len(shingle_set), Notice(
                    license_id, category, containment, pos, last_pos + self._width
                )

    def _shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        words = text.split()
        return zip(*(words[offset:] for offset in range(self._width)))


class _BandIndex:
    """LSH index from band key to template ID, for templates searched in windows of ``2 * stride`` shingles."""

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[int, np.ndarray],
        threshold: float,
        false_negative_rate: float,
    ):
        min_size = min(map(len, shingle_sets.values()))
        self._stride = stride
        self.least_shared = max(1, math.floor(threshold * min_size))
        min_similarity = (
            threshold * min_size / (2 * stride + (1 - threshold) * min_size)
        )
        self._seeds = mix(
            np.arange(
                compute_num_bands(min_similarity, false_negative_rate) * _ROWS_PER_BAND
            )
        )
        keys = np.concatenate(
            [self._keys(shingles) for shingles in shingle_sets.values()]
        )
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._numbers = np.repeat(list(shingle_sets), len(keys) // len(shingle_sets))[
            order
        ]

    def retrieve(
        self, hashes: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, template_id)`` for each shingle window of a text and template that share a band.

        ``hits`` holds the positions of the shingles that passed the prefilter. Windows with too few hits would fail
        verification, so they are skipped before hashing.
        """
        starts = np.arange(0, max(len(hashes) - self._stride, 1), self._stride)
        stops = np.minimum(starts + 2 * self._stride, len(hashes))
        has_enough_hits = (
            np.searchsorted(hits, stops) - np.searchsorted(hits, starts)
            >= self.least_shared
        )
        for start, stop in zip(
            starts[has_enough_hits].tolist(), stops[has_enough_hits].tolist()
        ):
            keys = self._keys(hashes[start:stop])
            low, high = (
                np.searchsorted(self._sorted_keys, keys, side)
                for side in ("left", "right")
            )
            for template_id in sorted(
                set(self._numbers[concat_ranges(low, high - low)].tolist())
            ):
                yield start, stop, template_id

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = [
            mix(shingles[i : i + 64, None] ^ self._seeds).min(axis=0)
            for i in range(0, len(shingles), 64)
        ]
        return hash_rows(np.min(min_hashes, axis=0).reshape(_ROWS_PER_BAND, -1))


def _normalize_text(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace punctuation with spaces, keeping version numbers as single tokens."""
    if b"\xc2" in text or b"\xe2" in text:
        text = _MULTIBYTE_PUNCTUATION.sub(b" ", text)
    return _POINT.sub(b"p", _POINT_ZERO.sub(b"", text)).translate(_NORMALIZATION_TABLE)


def _suppress_overlapping_matches(
    matches: Collection[tuple[int, Notice]],
) -> list[Notice]:
    """Apply non-maximum suppression and return the remaining notices, ordered by position.

    A match is dropped if higher-ranked matches cover at least half of it, or if it overlaps a selected match for the
    same license. Proprietary notices near a license grant are dropped as copyright lines.
    """
    covered, selected = (
        np.zeros(max((notice.end for _, notice in matches), default=0), bool),
        [],
    )
    for *_, notice in sorted(
        (-score, n.end - n.start, n.start, n) for score, n in matches
    ):
        if 2 * np.count_nonzero(span_mask := covered[notice.start : notice.end]) < len(
            span_mask
        ):
            is_continuation = span_mask.any() and any(
                _spans_overlap(notice, n)
                for n in selected
                if n.license == notice.license
            )
            span_mask[:] = True
            selected += [] if is_continuation else [notice]
    proprietary_notices = {
        notice for notice in selected if notice.license == PROPRIETARY_LICENSE_ID
    }
    for notice in proprietary_notices:
        covered[notice.start : notice.end] = False
    copyright_lines = {
        n
        for n in proprietary_notices
        if covered[
            max(n.start - _MAX_COPYRIGHT_DISTANCE, 0) : n.end + _MAX_COPYRIGHT_DISTANCE
        ].any()
    }
    return sorted(set(selected) - copyright_lines, key=lambda notice: notice.start)


def _spans_overlap(left: Notice, right: Notice) -> bool:
    return left.start < right.end and right.start < left.end


def _summarize(
    notices_per_text: Sequence[Sequence[Notice]],
) -> tuple[list, list, Sequence]:
    licenses = [
        sorted({notice.license for notice in notices}) for notices in notices_per_text
    ]
    categories = [
        max((n.category for n in notices), key=CATEGORIES.index, default=None)
        for notices in notices_per_text
    ]
    return licenses, categories, notices_per_text
