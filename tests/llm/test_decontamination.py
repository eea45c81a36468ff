"""Test benchmark decontamination against a brute-force comparison of all document-item pairs."""

import random
from fractions import Fraction

import pytest
import regex

from lakecull.llm import decontamination, queries
from lakecull.llm.decontamination import decontaminate, find_contamination
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    apply_random_edits,
    random_words,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text, widths=(1, 2, 3, 4, 5)):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[i : i + n])
        for n in widths
        for i in range(max(len(words) - n + 1, bool(words)))
    }


def test_finds_exactly_the_pairs_meeting_overlap_threshold(either_spark):
    rng = random.Random(0)
    item_words = [
        random_words(rng, length)
        for length in (5, 6, 9, 14, 20, 21, 36, 37, 68, 150, 400)
    ]
    items = [
        *enumerate(
            [
                *map(" ".join, item_words),
                " ".join(item_words[3]),
                "too short an item",
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "too short an item",
        " ".join(item_words[0]),
        "!! ".join(item_words[4]).upper(),
    ]
    texts += [
        "This is too short an item, really",
        "one, too short an",
        "it ends on too short an item",
    ]
    texts.append(" ".join([*random_words(rng, 40_000), *item_words[1]]))
    for words in item_words * 12:
        edited_words = apply_random_edits(
            rng,
            words[rng.randrange(len(words) // 4 + 1) :],
            rng.randrange(len(words) // 30 + 2),
        )
        texts.append(
            " ".join(
                [
                    *random_words(rng, rng.randrange(200)),
                    *edited_words,
                    *random_words(rng, rng.randrange(9)),
                ]
            )
        )

    item_shingle_sets = [(item_id, shingles(text, [5])) for item_id, text in items]
    overlaps = [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in item_shingle_sets
        if item_shingles & doc_shingles
    ]
    expected = [row for row in overlaps if row[-1] >= 0.8]
    assert 30 < len(expected) < len(overlaps) - 30 and any(
        row[-1] == 0.8 for row in expected
    )
    matches_df = find_contamination(
        table(either_spark, enumerate(texts)), table(either_spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(matches_df, expected)


def test_decontaminate_preserves_edge_case_rows_and_extra_columns(spark):
    item_text = "one two three four five six"
    documents_df = with_conflicting_columns(
        table(
            spark,
            [
                (1, item_text),
                (1, item_text),
                (None, item_text),
                (2, None),
                (3, "clean"),
                (3, "clean"),
            ],
        )
    )
    items_df = with_conflicting_columns(
        table(spark, [(7, item_text), (7, item_text), (None, "clean")], ITEM_SCHEMA)
    )
    assert_same_rows(find_contamination(documents_df, items_df), [(1, 7, 2, 2, 1.0)])
    clean_df = decontaminate(documents_df, items_df)
    assert clean_df.schema.simpleString() == documents_df.schema.simpleString()
    assert_same_rows(clean_df.select("doc_id"), [(None,), (2,), (3,), (3,)])
    assert_conflicting_columns_preserved(clean_df.collect())


@pytest.mark.parametrize(("documents", "items"), [(0, 1), (1, 0)])
def test_empty_input_returns_no_matches(spark, documents, items):
    rows = [(1, "one two three four five")]
    assert find_contamination(
        table(spark, rows * documents), table(spark, rows * items, ITEM_SCHEMA)
    ).isEmpty()


def test_query_finds_items_shorter_than_shingle_width(spark, tmp_path):
    texts = [
        "What is the capital? Paris!",
        "the capital is what",
        "Paris",
        "what is the capital of France",
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(7, "what is the capital"), (8, "paris")], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    matches_df = queries.find_benchmark_contamination(spark, str(tmp_path))
    assert_same_rows(
        matches_df.select("doc_id", "item_id"), [(0, 7), (0, 8), (2, 8), (3, 7)]
    )
    assert_matches_sql(matches_df, queries.BENCHMARK_CONTAMINATION_SQL, str(tmp_path))


def test_prunes_most_shingles_before_join_even_with_short_items(spark):
    rng = random.Random(1)
    items_df = table(
        spark, [(n, " ".join(random_words(rng, 6))) for n in range(500)], ITEM_SCHEMA
    )
    threshold = Fraction(4, 5)
    sketches = decontamination._build_item_sketches(
        decontamination._prepare_items(items_df, 5, threshold), 5, threshold
    )
    documents_df = table(
        spark, [(n, " ".join(random_words(rng, 1000))) for n in range(100)]
    )
    assert (
        decontamination._build_document_sketches(documents_df, sketches).count
        < 0.003 * 100_000
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_dirs):
    matches_df = queries.find_benchmark_contamination(spark, data_dirs["supplied"])
    assert_matches_sql(
        matches_df, queries.BENCHMARK_CONTAMINATION_SQL, data_dirs["supplied"]
    )
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian",
        matches_df._jdf.queryExecution().executedPlan().toString(),
    )
