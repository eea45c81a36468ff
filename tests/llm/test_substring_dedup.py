"""Tests for substring deduplication against a brute-force index of all word windows."""

import hashlib
import random
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest

from lakecull.llm import queries, substring_dedup
from lakecull.llm.bundles import Sharding
from lakecull.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    apply_random_edits,
    random_words,
    table,
    split_words,
)


def find_duplicate_spans(rows, width):
    window_index = defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text)
        for start in range(len(words) - width + 1):
            window_index[tuple(words[start : start + width])].append((doc_id, start))
    return [
        occurrences
        for occurrences in window_index.values()
        if min(occurrences)[0] < max(occurrences)[0]
    ]


def kept_words(rows, width):
    removed = set()
    for occurrences in find_duplicate_spans(rows, width):
        first_doc_id = min(occurrences)[0]
        removed.update(
            (doc_id, start + offset)
            for doc_id, start in occurrences
            if doc_id > first_doc_id
            for offset in range(width)
        )
    return {
        doc_id: [
            word
            for i, word in enumerate(split_words(text))
            if (doc_id, i) not in removed
        ]
        for doc_id, text in rows
    }


@pytest.fixture(scope="module")
def rows():
    """Generate edited copies, spliced texts and periodic texts, with one passage shared by a third of the documents."""
    rng = random.Random(0)
    documents = [random_words(rng, rng.randrange(60), 3) for _ in range(30)]
    passage = random_words(rng, 25)
    for i in range(150):
        left = rng.choice(documents)
        right = rng.choice(documents)
        spliced = [
            *left[rng.randrange(20) :],
            *random_words(rng, rng.randrange(1, 15)),
            *right[:30],
        ]
        documents.append(
            apply_random_edits(
                rng, [*spliced[:80], *(passage if i % 3 == 0 else ())], rng.randrange(3)
            )
        )
    documents += [
        ["la"] * 5,
        ["la"] * 6,
        ["la"] * 20_000,
        ["tick", "tock"] * 40,
        ["tock", "tick"] * 9,
        ["LA"] * 9,
    ]
    texts = [*map(" ".join, documents), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("sharded", [False, True])
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, shuffling_spark, rows, sharded, monkeypatch
):
    if sharded:
        monkeypatch.setattr(substring_dedup, "WORDS_PER_AUTOMATON", 100)
        monkeypatch.setattr(substring_dedup, "DOCUMENTS_PER_TASK", 20)
        monkeypatch.setattr(substring_dedup, "Sharding", partial(Sharding, fan_out=3))
    deduplicated = remove_repeated_passages(
        table(shuffling_spark if sharded else spark, rows), width=6
    ).collect()
    assert {row.doc_id: split_words(row.text) for row in deduplicated} == kept_words(
        rows, 6
    )
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text))
        for row in deduplicated
    )


def test_reports_each_occurrence_of_duplicate_window_once(spark, rows):
    passages = find_repeated_passages(table(spark, rows), width=6).collect()
    windows = [
        (row.doc_id, start, row.first_doc_id)
        for row in passages
        for start in range(row.start, row.end - 5)
    ]
    duplicate_groups = (
        (occurrences, min(occurrences)[0])
        for occurrences in find_duplicate_spans(rows, 6)
    )
    assert_same_rows(
        windows,
        [
            (*occurrence, first_doc_id)
            for occurrences, first_doc_id in duplicate_groups
            for occurrence in occurrences
        ],
    )


def test_preserves_remaining_text_and_other_columns(spark):
    cases = [
        (1, "a b c\n", "a b c\n"),
        (1, "a b c\n", "a b c\n"),
        (2, " Keep\n\nthis a\tb  c and\tthis. ", " Keep\n\nthis and\tthis. "),
        (2, "same id, other words", "same id, other words"),
        (3, " a b c ", ""),
        (4, "x y z x y z", "x y z x y z"),
        (5, None, None),
        (None, "a b c", "a b c"),
    ]
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(table(spark, cases)), width=3
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_produces_empty_output(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()


def test_query_returns_hash_of_deduplicated_text(spark, data_dirs):
    documents = pq.read_table(f"{data_dirs['small']}/documents.parquet")
    rows = list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
    retained_words = kept_words(rows, 50)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            count,
            count - len(retained_words[doc_id]),
            hashlib.sha256(" ".join(retained_words[doc_id]).encode()).hexdigest(),
        )
        for doc_id, count in word_counts.items()
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.deduplicated_passages(spark, data_dirs["small"]), expected)
