"""Test the lookup join shared by all operators: results, join strategy selection and skew handling."""

import pytest
from pyspark.sql import functions as F

from lakecull.operators.frozen import get_broadcast_threshold, freeze
from lakecull.operators.joins import anti_join, semi_join
from lakecull.operators.keys import number_rows
from lakecull.operators.lookup import find_hot_keys, lookup
from lakecull.operators.matching import MatchCondition, with_first_match
from tests.comparing import assert_same_rows

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with broadcast joins and AQE coalescing disabled, so shuffle partition sizes can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def skewed_rows(session):
    """Return a DataFrame in which a third of the rows are duplicates with key 7 and another third have a null key."""
    return session.range(0, NUM_ROWS, numPartitions=48).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS parent"
    )


def physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salting_preserves_result_and_distributes_hot_and_null_keys(uncoalesced, how):
    df = skewed_rows(uncoalesced)
    lookup_df = uncoalesced.range(1, NUM_ROWS, 2).selectExpr(
        "id AS parent", "-id AS extra"
    )
    salted_df = lookup(df, freeze(lookup_df), "parent", how)
    unsalted_df = df.join(lookup_df, "parent", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        largest_partition_fraction(salted_df) < 0.15
        and largest_partition_fraction(unsalted_df) > 0.33
    )


def test_inner_join_distributes_hot_key_on_lookup_side(uncoalesced):
    df = uncoalesced.range(NUM_ROWS).toDF("parent")
    lookup_df = skewed_rows(uncoalesced)
    joined_df = lookup(df, freeze(lookup_df), "parent", "inner")
    assert_same_rows(joined_df, df.join(lookup_df, "parent"))
    assert largest_partition_fraction(joined_df) < 0.25


def test_hot_key_detection_uses_full_composite_key(uncoalesced, capsys):
    def join_on_composite_key(df):
        lookup_side = freeze(df.distinct().selectExpr("bigint(kind) AS kind", "parent"))
        return lookup(df, lookup_side, ["kind", "parent"], "semi")

    skewed_df = join_on_composite_key(
        skewed_rows(uncoalesced).selectExpr("1 AS kind", "parent")
    )
    assert (
        skewed_df.count() == 2 * NUM_ROWS // 3
        and largest_partition_fraction(skewed_df) < 0.15
    )
    uniform_df = join_on_composite_key(
        uncoalesced.range(NUM_ROWS).selectExpr("1 AS kind", "id AS parent")
    )
    assert uniform_df.count() == NUM_ROWS and "explode" not in physical_plan(
        uniform_df, capsys
    )


def test_int_and_bigint_join_keys_match(either_spark):
    df = skewed_rows(either_spark).selectExpr("int(parent) AS parent")
    assert (
        lookup(df, freeze(either_spark.range(7, 8)), {"parent": "id"}, "semi").count()
        == NUM_ROWS // 3 + 1
    )


def test_find_hot_keys_returns_only_frequent_keys(spark):
    assert find_hot_keys(skewed_rows(spark), F.col("parent"), min_rows=24) == [7]


def test_lookup_side_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64KB")
    assert get_broadcast_threshold(session) == 65_536
    narrow = freeze(session.range(100))
    compressible = freeze(
        session.range(100).withColumn("note", F.repeat(F.lit("x"), 1000))
    )
    assert (narrow.count, narrow.broadcastable, compressible.broadcastable) == (
        100,
        True,
        False,
    )
    assert "BroadcastHashJoin" in physical_plan(
        lookup(session.range(10**9), narrow, "id"), capsys
    )
    assert "BroadcastHashJoin" not in physical_plan(
        lookup(session.range(NUM_ROWS), compressible, "id"), capsys
    )


@pytest.mark.parametrize(
    ("stride", "strategy"), [(3, "BroadcastHashJoin"), (100, "ShuffledHashJoin")]
)
def test_oversized_key_set_is_broadcast_if_dense_enough_to_pack(
    spark, capsys, stride, strategy
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64KB")
    boundary_df = session.sql(f"VALUES ({2**63 - 1}), ({-(2**63)}) AS t(id)")
    df = (
        session.range(-40_000, 40_000)
        .union(boundary_df)
        .union(session.sql("SELECT NULL"))
    )
    keys = freeze(
        session.range(-10_000 * stride, 10_000 * stride, stride)
        .union(boundary_df)
        .toDF("key")
    )
    assert not keys.broadcastable
    for join, how in ((semi_join, "semi"), (anti_join, "anti")):
        assert strategy in physical_plan(join(df, "id", keys), capsys)
        assert_same_rows(join(df, "id", keys), df.join(keys.rows.toDF("id"), "id", how))


@pytest.mark.parametrize("row_id", ["id", None])
def test_first_match_returns_lowest_rule_number_for_every_strategy(
    either_spark, row_id
):
    df = (
        either_spark.range(60)
        .selectExpr("id DIV 2 AS id")
        .selectExpr("id", "nullif(id % 5, 0) AS a", "id % 7 AS b")
    )
    low_keys, high_keys = (
        freeze(either_spark.range(*bounds).toDF("key")) for bounds in ((0, 3), (2, 6))
    )
    conditions = {
        4: MatchCondition("a", low_keys, "id > 10"),
        6: MatchCondition("b", low_keys),
        9: MatchCondition("b", high_keys),
    }
    expected = (
        "CASE WHEN a < 3 AND id > 10 THEN 4 WHEN b < 3 THEN 6 WHEN b < 6 THEN 9 END"
    )
    assert_same_rows(
        with_first_match(df, conditions, "rule", row_id), df.selectExpr("*", expected)
    )


def test_multiple_large_key_sets_shuffle_full_rows_once(shuffling_spark, capsys):
    df = shuffling_spark.range(100).selectExpr(
        "id", *(f"id + {i} AS ref_{i}" for i in range(5))
    )
    keys = freeze(shuffling_spark.range(10).toDF("key"))
    result_df = with_first_match(
        df, {i: MatchCondition(f"ref_{i}", keys) for i in range(5)}, "rule", row_id="id"
    )
    assert physical_plan(result_df, capsys).count("Join ") == 1


@pytest.mark.parametrize("row_id", ["parent", None])
def test_first_match_distributes_profiled_hot_keys(uncoalesced, row_id):
    df = skewed_rows(uncoalesced).selectExpr("*", "-parent AS other")
    keys = freeze(uncoalesced.range(9).toDF("key"))
    result_df = with_first_match(
        df,
        {1: MatchCondition("other", keys), 2: MatchCondition("parent", keys)},
        "rule",
        row_id,
    )
    assert (
        result_df.where("rule = 2").count() == NUM_ROWS // 3 + 3
        and largest_partition_fraction(result_df) < 0.2
    )


def test_row_numbers_are_consecutive_across_range_partitions(uncoalesced):
    numbered_df = number_rows(
        uncoalesced.range(0, 15_000, 3).repartition(5), [F.desc("id")], "position"
    )
    assert_same_rows(
        numbered_df, [(15_000 - 3 * position, position) for position in range(1, 5001)]
    )
    assert len(numbered_df.inputFiles()) == 24
