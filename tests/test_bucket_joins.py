"""Tests for joins between two bucketed tables."""

import pytest

from lakecull import SchemaError
from lakecull.sources.buckets import write_bucketed
from tests.comparing import assert_same_rows

# Key 1 is hot in both tables and 2 only in the parent table. Of the other hot child keys, only 4 has a parent.
CHILD_KEY = (
    "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN 3 WHEN 2 THEN 4 ELSE nullif(id % 499, 0) END"
)
PARENT_KEY = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE nullif(id % 200, 0) * 2 END"


def write_bucketed_table(
    spark, output_dir, key_expr: str, key_type: str = "bigint", num_buckets: int = 8
):
    df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        f"cast({key_expr} AS {key_type}) AS key", "id"
    )
    return write_bucketed({"t": df}, str(output_dir), buckets=num_buckets)["t"]


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


@pytest.fixture(scope="module")
def children(shuffling_spark, tmp_path_factory):
    return write_bucketed_table(
        shuffling_spark, tmp_path_factory.mktemp("children"), CHILD_KEY
    )


@pytest.mark.parametrize(
    ("key_type", "buckets", "most_shuffles"),
    [("bigint", 8, 0), ("bigint", 16, 1), ("int", 4, 2)],
)
def test_semi_and_anti_joins_match_python_reference(
    children, shuffling_spark, tmp_path, key_type, buckets, most_shuffles
):
    parents = write_bucketed_table(
        shuffling_spark, tmp_path, PARENT_KEY, key_type, buckets
    )
    assert set(children.hot) == {1, 3, 4} and set(parents.hot) == {1, 2}
    parent_keys = {row.key for row in parents.rows.collect()} - {None}
    child_rows = children.rows.collect()
    for joined, is_member in (
        (children.semi_join(parents), True),
        (children.anti_join(parents), False),
    ):
        assert min(most_shuffles, 1) <= count_shuffles(joined.rows) <= most_shuffles
        assert_same_rows(
            joined.rows,
            [row for row in child_rows if (row.key in parent_keys) == is_member],
        )


def test_self_join_and_empty_table_joins(children):
    empty_table = children.transform(lambda df: df.where("id < 0"))
    assert_same_rows(
        children.anti_join(children).rows, children.rows.where("key IS NULL")
    )
    assert (
        children.semi_join(empty_table).rows.isEmpty()
        and empty_table.anti_join(children).rows.isEmpty()
    )


def test_rejects_join_between_string_and_numeric_keys(
    children, shuffling_spark, tmp_path
):
    with pytest.raises(SchemaError, match="text"):
        children.semi_join(
            write_bucketed_table(shuffling_spark, tmp_path, PARENT_KEY, "string")
        )
