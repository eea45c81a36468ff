"""Test the filter audit against a brute-force run of every filter permutation."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lakecull.llm import queries
from lakecull.llm.filter_audit import TableLevelFilter, audit_filters, word_count_below
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    random_words,
    table,
    split_words,
)

DOCUMENTS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int, toxic int"


def failed_filters(doc_id, text, documents):
    text, words = text or "", split_words(text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in documents
        if (other_text or "") == text and None not in (other_id, doc_id)
    ]
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(other_id < doc_id for other_id in same_text_ids),
    }
    return {filter_name for filter_name, fails in checks.items() if fails}


def brute_force(documents, labels, filter_names):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated_docs = [
        (doc_id, lang or "", failed_filters(doc_id, text, documents))
        for doc_id, text, lang in documents
    ]
    rows, shapley = [], Counter()
    for group in {group for _, group, _ in evaluated_docs}:
        group_docs = [
            (doc_id, failed & set(filter_names))
            for doc_id, doc_group, failed in evaluated_docs
            if doc_group == group
        ]
        for order in map("".join, permutations(filter_names)):
            remaining = group_docs
            for step, filter_name in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [row for row in remaining if filter_name not in row[1]]
                failure_sets = [
                    failed for _, failed in group_docs if filter_name in failed
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({filter_name}),
                )
                removed_per_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (quality_ids, toxic_ids)
                )
                rows.append((group, order, step, *counts, *removed_per_label))
                shapley[group, filter_name] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def test_query_matches_sql(spark, data_dirs):
    data_dir = data_dirs["supplied"]
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir), queries.FILTER_STEPS_SQL, data_dir
    )


def test_query_handles_edge_case_rows_and_threshold_boundaries(either_spark, tmp_path):
    rng = random.Random(1)
    distinct_words = [f"w{n}" for n in range(100)]
    word_lists = (
        distinct_words,
        distinct_words[:99],
        distinct_words[:80] + ["w0"] * 20,
        distinct_words[:79] + ["w0"] * 21,
        random_words(rng, 300_000),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, word_lists),
        "A" + "😀" * 9,
        "A" + "😀" * 8,
        "A|A A|A",
        " ".join(distinct_words) + "#",
    ]
    documents = [
        (n, text, rng.choice(["en", "de", "", None]))
        for n, text in enumerate(texts * 3)
    ]
    documents += [
        *documents[:12],
        (None, "one", "en"),
        (None, "unnumbered", "fr"),
        (500, "unnumbered", "fr"),
    ]
    labels = [
        (rng.choice([None, *range(70)]), *rng.choices([0, 1, None], k=2))
        for _ in range(90)
    ]
    with_conflicting_columns(table(either_spark, documents, DOCUMENTS)).write.parquet(
        str(tmp_path / "documents")
    )
    with_conflicting_columns(table(either_spark, labels, LABELS)).write.parquet(
        str(tmp_path / "labels")
    )
    assert_same_rows(
        queries.filter_interactions(either_spark, str(tmp_path)),
        brute_force(documents, labels, "ABCDE"),
    )


def test_many_groups_do_not_hit_recursive_cte_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "1000")
    documents = [(n, f"text {n % 7}", str(n % 250)) for n in range(300)]
    documents_df = table(session, documents, DOCUMENTS).withColumnRenamed(
        "lang", "mask"
    )
    result_df = audit_filters(
        documents_df,
        table(session, [], LABELS),
        {"A": word_count_below(100), "E": TableLevelFilter.COPY},
        "mask",
    )
    assert_same_rows(result_df, brute_force(documents, [], "AE"))


def test_empty_input_returns_no_rows(spark):
    assert audit_filters(
        table(spark, [], DOCUMENTS),
        table(spark, [], LABELS),
        {"A": word_count_below(1)},
    ).isEmpty()


@pytest.mark.parametrize("names", [[], ["long"], "ABCDEFGH"])
def test_rejects_invalid_filter_count_or_names(spark, names):
    with pytest.raises(ValueError):
        audit_filters(
            table(spark, [], DOCUMENTS),
            table(spark, [], LABELS),
            dict.fromkeys(names, F.lit(True)),
        )
