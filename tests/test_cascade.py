"""Tests for the generic cascade purge operator, using a standalone forum schema."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from lakecull import (
    Hop,
    KeySet,
    Mode,
    Plan,
    PlanError,
    Reference,
    Rule,
    cascade_purge,
    impact_report,
    write_snapshot,
)
from lakecull.operators.dependencies import plan_delete_batches
from lakecull.operators.orphans import new_orphans
from lakecull.plans.cascading import build_cascade_plan
from lakecull.sources.snapshot import read_snapshot
from tests.comparing import assert_same_rows, values

PAYLOAD = (
    "map('k', array(id)) AS `a map`",
    "named_struct('x', id, 'y', NULL::string) AS `a.struct`",
    "(id / 4)::decimal(9, 2) AS amount",
    "X'00FF' AS data",
)

PLAN = Plan(
    {
        "user": KeySet(Hop("Users", "id", where="id = 1"), fixed=True),
        "post": KeySet(Hop("posts", "id", via="author", among="user")),
    },
    (
        Rule("POSTS", "author", "user"),
        Rule("likes", "post", "post"),
        Rule("likes", "fan", "user"),
    ),
)

REFERENCES = (
    Reference("posts", "author", "users"),
    Reference("likes", "post", "posts"),
    Reference("likes", "fan", "Users"),
)


@pytest.fixture
def forum(either_spark):
    return {
        "users": either_spark.range(1, 4),
        "Posts": either_spark.sql(
            "VALUES (10, 1), (11, 2), (12, NULL) AS t(id, author)"
        ).selectExpr("*", *PAYLOAD),
        "likes": either_spark.sql(
            "VALUES (10, 1), (10, 2), (10, 2), (11, 1), (11, 2), (NULL, 3) AS t(post, fan)"
        ),
    }


def counts(purge):
    return [
        row.rows_affected for row in impact_report(purge).orderBy("rule_no").collect()
    ]


def test_deleted_row_is_attributed_to_first_matching_rule(forum):
    purge = cascade_purge(forum, PLAN)
    assert_same_rows(
        purge.removed("likes"),
        [(10, 1, 2, "post"), *[(10, 2, 2, "post")] * 2, (11, 1, 3, "fan")],
    )
    assert_same_rows(purge.survivors("likes"), [(11, 2), (None, 3)])


def test_sequential_lookups_exclude_rows_deleted_by_earlier_rules(forum):
    assert counts(cascade_purge(forum, PLAN, Mode.SEQUENTIAL)) == [1, 0, 2]


@pytest.mark.parametrize("mode", Mode)
def test_union_of_published_retained_and_deleted_rows_equals_input(
    forum, tmp_path, mode
):
    purge = cascade_purge(forum, PLAN, mode)
    published = purge.publish(str(tmp_path), recorded=None)
    for table in ("Posts", "likes"):
        retained_df, deleted_df = read_snapshot(purge.spark, str(tmp_path))[
            table
        ], published.removed(table)
        assert all("/changes/" in path for path in deleted_df.inputFiles())
        assert_same_rows(deleted_df, purge.removed(table))
        assert_same_rows(
            retained_df.union(deleted_df.drop("_rule_no", "_rule_name")), forum[table]
        )


def test_snapshot_records_only_ids_of_deleted_rows_by_default(forum, tmp_path):
    cascade_purge(forum, PLAN).publish(str(tmp_path))
    (file,) = (tmp_path / "changes" / "posts").rglob("*.parquet")
    assert_same_rows(pq.ParquetFile(file).read().to_pylist(), [(10, *[None] * 5)])


def test_snapshot_can_replace_deleted_binary_values_with_their_length(forum, tmp_path):
    published = cascade_purge(forum, PLAN).publish(str(tmp_path), sized=["DATA"])
    (file,) = (tmp_path / "changes" / "posts").rglob("*.parquet")
    assert_same_rows(pq.ParquetFile(file).read().to_pylist(), [(10, *[None] * 4, b"2")])
    assert [row.data for row in published.survivors("posts").collect()] == [
        b"\x00\xff"
    ] * 2


def test_preserves_columns_with_arbitrary_types_and_names(forum, tmp_path):
    written_df = write_snapshot(
        cascade_purge(forum, PLAN).changed_tables(), str(tmp_path / "out")
    )["posts"]
    assert written_df.dtypes == forum["Posts"].dtypes
    assert (
        written_df.orderBy("id").collect()
        == forum["Posts"].where("id > 10").orderBy("id").collect()
    )


def test_explicit_keys_override_key_set_and_retained_tables_are_unchanged(forum):
    purge = cascade_purge(
        forum, PLAN, keys={"user": forum["users"].where("id = 2")}, retain=["Likes"]
    )
    assert values(purge.next_state()["posts"]) == [10, 12]
    assert_same_rows(purge.next_state()["likes"], forum["likes"])


def test_later_rules_see_cleared_column_as_null_but_deleted_rows_keep_original_values(
    forum,
):
    rules = [
        Rule("likes", "fan", "user", clears="fan"),
        Rule("likes", "fan", "user"),
        Rule("likes", "post", "post"),
    ]
    purge = cascade_purge(forum, PLAN.with_rules(rules))
    assert counts(purge) == [2, 0, 3]
    assert_same_rows(purge.survivors("likes"), [(11, None), (11, 2), (None, 3)])
    assert values(purge.removed("likes"), "fan") == [1, 2, 2]


def test_guard_blocks_deletion_of_keys_referenced_by_retained_rows(forum):
    plan = PLAN.with_rules([Rule("likes", "fan", "user"), Rule("posts", "id", "post")])
    assert_same_rows(
        new_orphans(cascade_purge(forum, plan), REFERENCES), [("likes", "post", 10, 10)]
    )
    guarded = cascade_purge(forum, plan.with_guards(post=REFERENCES[1:2]))
    assert counts(guarded) == [2, 0]
    assert_same_rows(guarded.keys.held_back(), [("post", 10, "likes.post")])


@pytest.mark.parametrize("mode", Mode)
def test_plan_built_from_foreign_keys_deletes_children_first(forum, mode):
    plan = build_cascade_plan(REFERENCES, {"users": "user"}).with_key_sets(
        user=PLAN.key_sets["user"]
    )
    assert [f"{rule.table}.{rule.column}" for rule in plan.rules] == [
        "likes.post",
        "posts.author",
        "likes.fan",
    ]
    assert counts(cascade_purge(forum, plan, mode)) == [3, 1, 1]


def test_delete_batches_include_parent_table_without_declared_row_id(forum):
    purge_with_users = cascade_purge(
        forum, PLAN.with_rules([*PLAN.rules, Rule("users", "id", "user")])
    )
    assert_same_rows(
        plan_delete_batches(purge_with_users, REFERENCES),
        [("posts", 10, 1), ("users", 1, 2)],
    )
    assert plan_delete_batches(
        cascade_purge(forum, PLAN, retain=["posts"]), REFERENCES
    ).isEmpty()


def test_rejects_cyclic_foreign_keys():
    with pytest.raises(PlanError, match="users -> posts -> users"):
        build_cascade_plan(
            [REFERENCES[0], Reference("users", "pinned_post", "posts")],
            {"users": "user"},
        )


@pytest.mark.parametrize(
    ("plan", "complaint"),
    [
        (PLAN.with_rules([]), "no rules"),
        (PLAN.with_rules([Rule("shares", "post", "post")]), "unknown table shares"),
        (PLAN.with_rules([Rule("likes", "user", "user")]), "unknown column likes.user"),
        (PLAN.with_rules([Rule("likes", "fan", "fans")]), "unknown key set fans"),
        (
            PLAN.with_rules([Rule("likes", "fan", "user", where="stars > 3")]),
            "does not fit",
        ),
        (
            PLAN.with_key_sets(
                user=KeySet(Hop("posts", "author", via="id", among="post"))
            ),
            "depend on each other",
        ),
        (
            PLAN.with_key_sets(post=KeySet(Hop("posts", "id", via="author"))),
            "both via and among",
        ),
        (replace(PLAN, key_sets={**PLAN.key_sets, "user": KeySet()}), "no source"),
    ],
)
def test_rejects_invalid_plan_before_reading_data(spark, plan, complaint):
    def make_unreadable_df(*columns):
        return spark.range(1).selectExpr(
            *(f"raise_error('read')::bigint AS {name}" for name in columns)
        )

    tables = {
        "users": make_unreadable_df("id"),
        "posts": make_unreadable_df("id", "author"),
        "likes": make_unreadable_df("post", "fan"),
    }
    with pytest.raises(PlanError, match=complaint):
        cascade_purge(tables, plan)
