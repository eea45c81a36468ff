"""Deduplicate passages across documents using Aho-Corasick automata.

1. Hash and count every fixed-width window of words. Keep the first occurrence of each window that appears in at least
   two documents.
2. Merge adjacent windows that always co-occur into a passage. Each repeated window belongs to exactly one passage and
   never occurs outside it, so matching the passages finds every window exactly once.
3. Shard the passages by their first document and compile each shard into a word-level automaton.
4. Stream each document through the candidate shards identified in step 1. The automata compare the actual words, so a
   hash collision cannot remove text. Hot shards are replicated across tasks.

Words are split on ASCII whitespace and compared without normalization. Null text has no words. Rows with a null
``doc_id`` are excluded from matching, and rows with the same ``doc_id`` are not deduplicated against each other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, repeat
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.llm.arrays import (
    groups,
    hash_rows,
    mix,
    lengths_to_offsets,
    modular_powers,
    concat_ranges,
)
from lakecull.llm.bundles import BUNDLE_SCHEMA, Records, Sharding
from lakecull.llm.tables import (
    select_texts_with_id,
    materialize_with_cleanup,
    compute_shard_count,
    unnest_columns,
    nest_columns,
)
from lakecull.llm.tasks import map_groups, map_texts, text_udf
from lakecull.llm.words import WORD_PATTERN, WordSpans
from lakecull.operators.frozen import Materialized
from lakecull.operators.joins import semi_join
from lakecull.operators.lookup import lookup

# About a million windows.
TEXT_BYTES_PER_SHARD = 7 * 1024**2
# An automaton takes about 50 bytes per word.
WORDS_PER_AUTOMATON = 250_000
DOCUMENTS_PER_TASK = 2048

# Record states: a window seen in one document so far, a window seen in multiple documents, and a link from a document
# to the earlier document that represents one of its windows.
_ALONE, _RECURRING, _FOLLOWS = range(3)

_WINDOW_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "start", "pattern", "follows")}
    | {"final": pa.bool_()}
)
_OCCURRENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "first_doc_id": pa.int64()}
)
_OCCURRENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "occurrences": pa.list_(_OCCURRENCE_TYPE),
    }
)
_TRIMMED_SCHEMA = pa.schema(
    {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def find_repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Return all occurrences of passages of at least ``width`` words shared by two or more documents.

    Each row has the ``doc_id``, the zero-based word range from ``start`` to ``end`` (exclusive), and the
    ``first_doc_id`` containing the passage. Occurrences may overlap. Other input columns are ignored.
    """
    return (
        _find_occurrences(select_texts_with_id(documents), width)
        .select("doc_id", F.inline("occurrences"))
        .distinct()
    )


def remove_repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Remove words covered by any ``width``-word window that also appears in a document with a lower ``doc_id``.

    Windows are matched against the original input. Each word is removed with its trailing whitespace, and the rest of
    ``text`` is unchanged; null stays null. ``n_words`` and ``n_removed`` hold the original and removed word counts and
    overwrite columns of the same names. Repeats within a single document and duplicate rows are preserved.
    """
    occurrences_df = _find_occurrences(select_texts_with_id(documents), width)
    duplicate_spans = F.filter(
        "occurrences", lambda x: x["first_doc_id"] < F.col("doc_id")
    )
    spans = (
        occurrences_df.withColumn("spans", duplicate_spans)
        .where("size(spans) > 0")
        .groupBy("doc_id", "text_hash")
    )
    spans = spans.agg(
        *(
            F.flatten(F.collect_list(f"spans.{bound}")).alias(f"{bound}s")
            for bound in ("start", "end")
        )
    )

    text = F.col("row.text").cast("string")
    nested_df = nest_columns(
        documents, doc_id=F.col("doc_id").cast("bigint")
    ).withColumn("text_hash", F.xxhash64(text))
    trimmed = text_udf(documents.sparkSession, _remove_word_ranges, _TRIMMED_SCHEMA)(
        text, "starts", "ends"
    )
    return unnest_columns(
        lookup(
            nested_df, materialize_with_cleanup(spans), ["doc_id", "text_hash"]
        ).withColumn("trimmed", trimmed),
        text=F.coalesce(F.col("trimmed.text").cast("string"), text),
        n_words=F.col("trimmed.n_words"),
        n_removed=F.col("trimmed.n_removed"),
    )


def _find_occurrences(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``occurrences`` that each automaton finds in each text."""
    if width < 1:
        raise ValueError("the width must be at least 1")
    sharding = Sharding(
        compute_shard_count(texts, TEXT_BYTES_PER_SHARD), itemgetter(0), _merge_windows
    )

    def hash_windows(
        batch: Sequence[bytes], ids: pa.Array
    ) -> tuple[list[int], list[bytes]]:
        hashes, counts = WordSpans.of(batch).windows(width)
        doc_ids = ids.to_numpy().repeat(counts).view(np.uint64)
        starts = concat_ranges(0, counts).view(np.uint64)
        return sharding.bundles(
            [hashes, doc_ids, starts, *np.zeros((2, len(hashes)), np.uint64)]
        )

    # Sort for determinism: a retried task must form the same batches to emit the same records.
    bundles = map_texts(
        texts.sortWithinPartitions("doc_id", "text"),
        hash_windows,
        BUNDLE_SCHEMA,
        "doc_id",
    )
    windows = materialize_with_cleanup(
        sharding.reduce(bundles, _find_repeated_windows, _WINDOW_SCHEMA)
    ).rows
    passages = _extract_passages(texts, windows.where("follows IS NULL"), width)

    num_shards = math.ceil((passages.measures["words"] or 1) / WORDS_PER_AUTOMATON)
    routes = _route_to_shards(
        windows.where("follows IS NOT NULL"),
        passages,
        num_shards,
        hops=len(sharding.strides),
    )
    replica_count = F.ceil(F.count("*") / DOCUMENTS_PER_TASK).alias("copies")
    replicas = materialize_with_cleanup(
        routes.rows.groupBy("shard").agg(replica_count), total=F.sum("copies")
    )
    tasks = lookup(routes.rows, replicas, "shard").selectExpr(
        "doc_id",
        f"shard + {num_shards} * pmod(xxhash64(doc_id, shard), copies) AS task",
    )
    patterns = lookup(
        passages.rows.selectExpr("*", f"{_shard_expr('doc_id', num_shards)}"),
        replicas,
        "shard",
    ).selectExpr(
        f"explode(sequence(shard, {num_shards} * copies - 1, {num_shards})) AS task",
        "true AS is_passage",
        "doc_id",
        "text",
    )
    routed_texts = _join_texts(texts, tasks, "task").selectExpr(
        "explode(items) AS task", "false", "doc_id", "text"
    )
    rows = patterns.union(routed_texts).selectExpr(
        "task", "is_passage", "doc_id", "xxhash64(text)", "binary(text)"
    )
    return map_groups(
        rows,
        partial(_match, width),
        _OCCURRENCES_SCHEMA,
        F.desc("is_passage"),
        groups=replicas.measures["total"],
    )


def _shard_expr(first_doc_col: str, num_shards: int) -> str:
    return f"pmod(xxhash64({first_doc_col}), {num_shards}) AS shard"


def _join_texts(texts: DataFrame, rows: DataFrame, item: str) -> DataFrame:
    """Collect ``item`` into an ``items`` list per ``doc_id`` and join it to the texts, dropping unmatched texts."""
    items_by_doc = materialize_with_cleanup(
        rows.groupBy("doc_id").agg(F.collect_list(F.expr(item)).alias("items"))
    )
    return lookup(
        semi_join(texts, "doc_id", items_by_doc.rows.select("doc_id")),
        items_by_doc,
        "doc_id",
    )


def _extract_passages(texts: DataFrame, windows: DataFrame, width: int) -> Materialized:
    """Return the ``text`` of each passage and the ``doc_id`` of its first occurrence."""
    run_id = F.expr(
        "start - row_number() OVER (PARTITION BY doc_id, pattern ORDER BY start)"
    )
    spans = windows.withColumn("run", run_id).groupBy("doc_id", "pattern", "run")
    spans = spans.agg(
        F.expr("int(min(start) + 1) AS first"),
        F.expr(f"int(count(*) + {width - 1}) AS length"),
    )
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
    source_docs = _join_texts(texts, spans, "struct(first, length)").select(
        "doc_id", "items", words
    )
    valid_spans = source_docs.select("doc_id", "words", F.inline("items")).where(
        "first + length - 1 <= size(words)"
    )
    passages = valid_spans.selectExpr(
        "doc_id", "length", "array_join(slice(words, first, length), ' ') AS text"
    )
    return materialize_with_cleanup(passages, words=F.sum("length"))


def _route_to_shards(
    links: DataFrame, passages: Materialized, num_shards: int, hops: int
) -> Materialized:
    """Map each ``doc_id`` to every ``shard`` that contains one of its passages.

    If a document's window was merged into another document's during partial aggregation, it inherits that one's shards.
    """
    source_routes = passages.rows.selectExpr(
        "doc_id", _shard_expr("doc_id", num_shards)
    )
    routes = materialize_with_cleanup(
        links.where("final")
        .selectExpr("doc_id", _shard_expr("follows", num_shards))
        .union(source_routes)
        .distinct()
    )
    for _ in range(hops):
        inherited = lookup(
            links.where("NOT final").select("doc_id", "follows"),
            routes,
            {"follows": "doc_id"},
            "inner",
        )
        routes = materialize_with_cleanup(
            routes.rows.union(inherited.select("doc_id", "shard")).distinct()
        )
    return routes


def _hash_occurrences(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each occurrence so that shifting all of a window's occurrences by one word scales their sum by a constant."""
    return (mix(ids) | 1) * modular_powers(int(starts.max(initial=0)) + 1)[starts]


def _merge_windows(records: Records) -> Records:
    """Keep each window's first occurrence, sum the other occurrence hashes, and link later documents to the first.

    A record is (window hash, document id, start, hash sum, state). In ``_FOLLOWS`` records, the hash sum field holds
    the id of the linked document instead.
    """
    order, starts, lengths = groups(records[0])
    is_repeated = (lengths > 1) & (records[4][order[starts]] != _FOLLOWS)
    merged = [column[order[starts]] for column in records]
    sizes = lengths[is_repeated]
    indices = order[concat_ranges(starts[is_repeated], sizes)]
    indices = indices[
        np.lexsort(
            (
                records[2][indices],
                records[1][indices].view(np.int64),
                records[0][indices],
            )
        )
    ]
    _, ids, positions, hash_sums, states = (column[indices] for column in records)

    group_starts = lengths_to_offsets(sizes)[:-1]
    occurrence_hashes = _hash_occurrences(ids, positions)
    first_doc_ids = ids[group_starts].repeat(sizes)
    is_later_doc = ids != first_doc_ids
    merged[1][is_repeated], merged[2][is_repeated] = (
        ids[group_starts],
        positions[group_starts],
    )
    merged[3][is_repeated] = (
        np.add.reduceat(hash_sums + occurrence_hashes, group_starts)
        - occurrence_hashes[group_starts]
    )
    merged[4][is_repeated] = np.maximum.reduceat(
        np.where(is_later_doc, _RECURRING, states), group_starts
    )

    keys, unique_indices = np.unique(
        hash_rows([ids[is_later_doc], first_doc_ids[is_later_doc]]), return_index=True
    )
    links = (
        keys,
        ids[is_later_doc][unique_indices],
        0,
        first_doc_ids[is_later_doc][unique_indices],
        _FOLLOWS,
    )
    insert_indices = merged[0].searchsorted(keys)
    return [
        np.insert(column, insert_indices, values)
        for column, values in zip(merged, links)
    ]


def _find_repeated_windows(_shard: int, records: Records) -> tuple:
    """Return the first occurrence of each repeated window and the ``follows`` links between documents.

    Windows share a ``pattern`` if their occurrences have the same documents and offsets relative to the first. A link
    is ``final`` if it points to the first document in the whole corpus that contains the window.
    """
    is_partial_link = records[4] == _FOLLOWS
    merged = _merge_windows([column[~is_partial_link] for column in records])
    keep_mask = merged[4] != _ALONE
    _, ids, starts, hash_sums, states = (
        np.concatenate([new[keep_mask], old[is_partial_link]])
        for new, old in zip(merged, records)
    )
    patterns = (hash_sums + _hash_occurrences(ids, starts)) * modular_powers(
        int(starts.max(initial=0)) + 1, -1
    )[starts]
    follows = pa.array(hash_sums.view(np.int64), mask=states != _FOLLOWS)
    return (
        ids.view(np.int64),
        starts.view(np.int64),
        patterns.view(np.int64),
        follows,
        np.arange(len(ids)) < keep_mask.sum(),
    )


def _match(
    width: int, rows: Iterable[tuple[bool, int, int, bytes | None]]
) -> Iterator[tuple]:
    """Build a word-level automaton from the passage rows, which must come first, and match the documents against it."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    symbols = defaultdict(count(1).__next__)
    for is_passage, doc_id, text_hash, text in rows:
        words = (text or b"").split()
        if is_passage:
            passage = tuple(map(symbols.__getitem__, words))
            entry = len(passage), doc_id
            automaton.add_word(passage, min(entry, automaton.get(passage, entry)))
        elif len(automaton):
            if automaton.kind != ahocorasick.AHOCORASICK:
                automaton.make_automaton()
            if occurrences := list(
                _search_automaton(
                    automaton, tuple(map(symbols.get, words, repeat(0))), width
                )
            ):
                yield doc_id, text_hash, occurrences


def _search_automaton(
    automaton: ahocorasick.Automaton, symbols: tuple[int, ...], width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield matches, scanning only segments of at least ``width`` words between out-of-vocabulary words (symbol 0)."""
    boundaries = np.flatnonzero(np.array((0, *symbols, 0)) == 0)
    for segment in np.flatnonzero(np.diff(boundaries) > width):
        start, next_start = boundaries[segment : segment + 2].tolist()
        for end_index, (length, first_doc_id) in automaton.iter(
            symbols[start : next_start - 1]
        ):
            yield start + end_index + 1 - length, start + end_index + 1, first_doc_id


def _remove_word_ranges(
    texts: Sequence[bytes], starts: pa.Array, ends: pa.Array
) -> tuple[list, np.ndarray, np.ndarray]:
    """Remove the given word ranges. Return the trimmed texts (null if unchanged) and original and removed word counts."""
    words = WordSpans.of(texts)

    def count_boundaries(positions: pa.Array) -> np.ndarray:
        base_offsets = words.offsets[:-1].repeat(
            positions.value_lengths().fill_null(0).to_numpy()
        )
        return np.bincount(
            base_offsets + positions.flatten().to_numpy(),
            minlength=len(words.starts) + 1,
        )

    is_removed = (count_boundaries(starts) - count_boundaries(ends)).cumsum() > 0
    removed_counts = np.diff(lengths_to_offsets(is_removed)[words.offsets])
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    trimmed = [None] * len(texts)
    for i in np.flatnonzero(removed_counts):
        word_slice, text = slice(*words.offsets[i : i + 2]), np.frombuffer(
            texts[i], np.uint8
        )
        lengths = np.diff(
            words.starts[word_slice][1:] - text_starts[i], prepend=0, append=len(text)
        )
        trimmed[i] = text[(~is_removed[word_slice]).repeat(lengths)].tobytes()
    return trimmed, words.counts, removed_counts
