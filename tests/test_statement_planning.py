"""Test that planning purge statements avoids unnecessary scans and shuffles."""

import re

from pyspark.sql import functions as F

from lakecull.jobs.live_database import plan_statements
from lakecull.operators import propagation
from lakecull.operators.cascade import cascade_purge
from lakecull.operators.dependencies import RemovalGraph
from lakecull.operators.frozen import freeze
from lakecull.operators.lookup import lookup
from lakecull.operators.references import ReferenceGraph
from lakecull.plans.model import Plan, Reference, Rule
from lakecull.sources.tables import Tables
from tests.comparing import assert_same_rows
from tests.test_physical_plans import capture_plans

PARENT_REFERENCE = Reference("child", "parent_id", "parent")


def make_parent_child_tables(session):
    children = session.sql(
        "VALUES (10L, 1L), (10L, 1L), (11L, 1L), (12L, 2L), (13L, 3L), (14L, NULL)"
    )
    return Tables.of(
        {"parent": session.range(1, 4), "child": children.toDF("id", "parent_id")}
    )


def test_links_are_computed_once_even_when_shuffled(shuffling_spark):
    graph = ReferenceGraph([PARENT_REFERENCE])
    row_counter = shuffling_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    links = graph.links(make_parent_child_tables(shuffling_spark))
    nodes = freeze(
        graph.nodes(
            {
                "parent": shuffling_spark.range(1, 4),
                "child": shuffling_spark.range(10, 12),
            }
        )
    )
    removal_graph = RemovalGraph(
        graph, nodes, links.mapInArrow(count_rows, links.schema)
    )
    assert_same_rows(
        removal_graph.links([PARENT_REFERENCE]).select("row_id", "next_id"),
        [(10, 1), (10, 1), (11, 1)],
    )
    assert row_counter.value == 5


def test_propagation_joins_values_only_to_outgoing_links_of_their_table(
    spark, monkeypatch
):
    graph = ReferenceGraph([PARENT_REFERENCE], ["bystander"])
    joined_tables = set()

    def lookup_spy(df, lookup_side, *args):
        joined_tables.update(
            name for (name,) in lookup_side.rows.select(graph.table_name()).collect()
        )
        return lookup(df, lookup_side, *args)

    monkeypatch.setattr(propagation, "lookup", lookup_spy)
    seeds = graph.nodes(
        {"child": spark.range(10, 11), "bystander": spark.range(12, 13)}
    ).withColumn("value", F.lit(1))
    reached = propagation.propagate(
        graph,
        lambda only: graph.links(make_parent_child_tables(spark), only),
        freeze(seeds),
        False,
    )
    expected = [("child", 10, 1), ("bystander", 12, 1), ("parent", 1, 2)]
    assert_same_rows(reached.select(graph.table_name(), "row_id", "value"), expected)
    assert joined_tables == {"child"}


def test_batches_ids_without_partitioning_on_statement_text(spark):
    def plan_and_check(session):
        plan = Plan(
            {},
            (Rule("child", "parent_id", "listed"), Rule("parent", "id", "listed")),
            {"child": "id"},
        )
        purge = cascade_purge(
            make_parent_child_tables(session),
            plan,
            keys={"listed": session.range(1, 3)},
        )
        statements = plan_statements(
            purge, [PARENT_REFERENCE], [PARENT_REFERENCE], batch_size=3
        )
        expected = [
            (
                0,
                "child",
                False,
                "UPDATE child SET parent_id = NULL WHERE id IN (12, 11)",
            ),
            (0, "child", False, "UPDATE child SET parent_id = NULL WHERE id IN (10)"),
            (1, "child", True, "DELETE FROM child WHERE id IN (12, 11)"),
            (1, "child", True, "DELETE FROM child WHERE id IN (10)"),
            (1, "parent", True, "DELETE FROM parent WHERE id IN (2, 1)"),
        ]
        assert_same_rows(statements.drop("batch_id"), expected)
        return statements

    plans = capture_plans(spark, "10m", plan_and_check).values()
    assert not any(
        re.search(r"partitioning\([^)]*(prefix|table_name)", plan) for plan in plans
    )
