"""Test key sets, semi and anti joins, updates and deletes on small tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakecull import SchemaError, UnreadableKeyError
from lakecull.operators import frames, joins, keys, mutations
from tests.comparing import assert_same_rows, values

small_keys = st.one_of(st.none(), st.integers(0, 4))


def column(spark, *items, sql_type="bigint"):
    return frames.create_literal_df(
        spark, [(item,) for item in items], {"key": sql_type}
    )


@settings(max_examples=12, deadline=None, database=None)
@given(
    links=st.lists(st.tuples(small_keys, small_keys)),
    left=st.lists(small_keys),
    right=st.lists(small_keys),
)
def test_delete_splits_rows_and_never_matches_null_keys(spark, links, left, right):
    df = frames.create_literal_df(spark, links, {"a": "bigint", "b": "bigint"})
    deletion = mutations.delete_any_of(
        df, [("a", column(spark, *left)), ("b", column(spark, *right))]
    )
    expected_removed = [
        (a, b) for a, b in links if a in set(left) - {None} or b in set(right) - {None}
    ]
    assert_same_rows(deletion.removed, expected_removed)
    assert_same_rows(
        deletion.survivors, [link for link in links if link not in expected_removed]
    )


def test_semi_and_anti_join_preserve_duplicate_rows_and_ignore_duplicate_keys(
    either_spark,
):
    df = column(either_spark, 1, 1, 2, 2, None)
    keys_df = column(either_spark, 1, 1, None)
    assert values(joins.semi_join(df, "key", keys_df)) == [1, 1]
    assert values(joins.anti_join(df, "key", keys_df)) == [2, 2, None]


def test_union_deduplicates_nulls_and_descending_sort_puts_nulls_first(spark):
    union_df = keys.union_keys(column(spark, 1, None, None), column(spark, 1, 2))
    assert [
        row.key for row in keys.sort_keys(union_df, "key", descending=True).collect()
    ] == [None, 2, 1]


def test_update_takes_all_values_from_lowest_in_scope_match(either_spark):
    target_df = either_spark.createDataFrame(
        [(key, 0, 5) for key in [*"AAZ", None]], "n string, id int, v int"
    )
    source_df = either_spark.createDataFrame(
        [
            ("A", 7, 70, True),
            ("A", 3, None, True),
            ("A", 1, 10, False),
            ("A", None, 0, True),
            (None, 2, 20, True),
        ],
        "n string, id bigint, v bigint, in_scope boolean",
    )
    updated_df = mutations.update_from(
        target_df, source_df, "n", {"id": "id", "v": "v"}, "id", F.col("in_scope")
    )
    assert updated_df.dtypes == target_df.dtypes
    assert_same_rows(
        updated_df, [("A", 3, None), ("A", 3, None), ("Z", 0, 5), (None, 0, 5)]
    )


def test_update_flag_sets_but_never_clears_flag(spark):
    df = spark.createDataFrame(
        [(1, False), (1, None), (2, True), (3, None)], "key bigint, Flag boolean"
    )
    flagged_df = mutations.update_flag(df, "flag", "KEY", column(spark, 1))
    assert flagged_df.columns == ["key", "Flag"]
    assert_same_rows(flagged_df, [(1, True), (1, True), (2, True), (3, None)])


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    schema = {"key": "string", "flag": "boolean", "size": "bigint"}
    defaults = {"key": "?", "flag": False}
    staging_df = frames.create_staging_table(spark, schema)
    assert staging_df.isEmpty() and dict(staging_df.dtypes) == schema
    for _ in range(2):
        staging_df = frames.insert_select(
            staging_df, column(spark, "007", None, sql_type="string"), ["key"], defaults
        )
    assert_same_rows(staging_df, [("007", False, None), (None, False, None)] * 2)
    with pytest.raises(SchemaError, match="other"):
        frames.insert_select(staging_df, column(spark, 1), ["other"])


def test_strict_mode_validates_only_selected_files(spark):
    tables = {
        "files": spark.createDataFrame(
            [(5, " 09"), (6, "abc"), (7, None)], "id bigint, content_key string"
        ),
        "entries": spark.range(5, 8),
        "contents": spark.range(9, 11),
    }

    def delete_files(*file_ids):
        key_columns = (
            {"files": "id", "entries": "id"},
            ("files", "content_key"),
            ("contents", "id"),
        )
        return mutations.delete_attachments(
            tables, column(spark, *file_ids), *key_columns, strict=True
        )

    remaining_ids = {
        name: values(deletion.survivors)
        for name, deletion in delete_files(5, 7).items()
    }
    assert remaining_ids == {"files": [6], "entries": [6], "contents": [10]}
    with pytest.raises(UnreadableKeyError, match="abc"):
        delete_files(6)


def test_counts_surviving_references_per_candidate(either_spark):
    counts_df = keys.count_surviving_references(
        column(either_spark, 1, 2, 2, None), column(either_spark, 2, 2, 3, None)
    )
    assert_same_rows(counts_df, [(1, 0), (2, 2)])
