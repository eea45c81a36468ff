"""Test that reference checks avoid shuffling all links, even when the combined deleted ids are too big to broadcast."""

import re

import pytest

from lakecull.operators.cascade import cascade_purge
from lakecull.operators.dependencies import evaluate_restricted_purge
from lakecull.operators.orphans import new_orphans
from lakecull.plans.model import Plan, Reference, Rule
from tests.comparing import assert_same_rows
from tests.test_physical_plans import capture_plans

REFERENCES = [Reference("child", "a_id", "a"), Reference("child", "b_id", "b")]
ORPHANS = [("child", "a_id", 1, -64), ("child", "b_id", 2, 128)]


def make_sparse_id_purge(session):
    """Build a purge that deletes 40 ids from each parent table. The ids are too sparse to pack."""
    parents = session.range(-1, 49).selectExpr("id * 64 AS id")
    children = session.sql(
        "VALUES (1L, -64L, NULL), (1L, -64L, NULL), (2L, 5L, 128L), (3L, 2560L, 2560L)"
    )
    tables = {"a": parents, "b": parents, "child": children.toDF("id", "a_id", "b_id")}
    plan = Plan({}, (Rule("a", "id", "listed"), Rule("b", "id", "listed")))
    return cascade_purge(tables, plan, keys={"listed": parents.where("id < 39 * 64")})


def assert_found_without_shuffling_links(spark, threshold, job, expected):
    def run_and_check(session):
        result_df = job(make_sparse_id_purge(session))
        assert_same_rows(result_df, expected)
        return result_df

    plans = capture_plans(spark, threshold, run_and_check).values()
    assert not any(
        re.search(r"hashpartitioning\(next_id.*_salt", plan) for plan in plans
    )


def test_restricted_purge_matches_referenced_ids_per_table(spark):
    def find_blocked_rows(purge):
        return (
            evaluate_restricted_purge(purge, REFERENCES)
            .where("NOT deletable")
            .select("table_name", "row_id")
        )

    assert_found_without_shuffling_links(
        spark, "1k", find_blocked_rows, [("a", -64), ("b", 128)]
    )


@pytest.mark.parametrize(("threshold", "written"), [("1k", False), ("100", True)])
def test_finds_new_orphans_before_and_after_publish(
    spark, tmp_path, threshold, written
):
    def find_orphans(purge):
        return new_orphans(
            purge.publish(str(tmp_path / "out")) if written else purge, REFERENCES
        )

    assert_found_without_shuffling_links(spark, threshold, find_orphans, ORPHANS)
