"""Tests for choosing which references to set to NULL to break cycles, checked against a brute-force search."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecull import Plan, PlanError, Reference, Rule, cascade_purge
from lakecull.operators.dependencies import plan_delete_batches, plan_cycle_cuts
from lakecull.plans.cuts import find_min_cost_cut, compute_table_steps
from lakecull.plans.registry import REFERENCES, VENDOR_SERVICE_REFERENCE
from lakecull.queries import integrity
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.registries import trashed_group, make_upload_rows, vendor


def find_cyclic_references(references) -> list[Reference]:
    """Return the references left after recursively pruning self-references and edges of source or sink tables."""
    child_tables = {ref.table for ref in references}
    parent_tables = {ref.parent for ref in references}
    remaining = [
        ref
        for ref in references
        if ref.table in parent_tables
        and ref.parent in child_tables
        and ref.table != ref.parent
    ]
    return (
        remaining
        if len(remaining) == len(references)
        else find_cyclic_references(remaining)
    )


def brute_force_min_cut(costs) -> list[Reference]:
    edges = sorted(
        find_cyclic_references(costs), key=lambda ref: (ref.table, ref.column)
    )
    subsets = (
        list(cut) for size in range(len(edges) + 1) for cut in combinations(edges, size)
    )
    valid_cuts = (
        cut
        for cut in subsets
        if not find_cyclic_references([ref for ref in edges if ref not in cut])
    )
    return min(valid_cuts, key=lambda cut: sum(map(costs.get, cut)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("abcde"), st.sampled_from("abcde"), st.integers(0, 2)
        ),
        max_size=10,
    )
)
def test_cut_minimizes_cost_and_breaks_ties_by_size_then_name(edges):
    costs = {
        Reference(table, f"c{i}", parent): cost
        for i, (table, parent, cost) in enumerate(edges)
    }
    cut = find_min_cost_cut(costs)
    assert cut == brute_force_min_cut(costs)
    steps = compute_table_steps(costs, cut)
    for table, step in steps.items():
        child_steps = [
            steps[ref.table]
            for ref in costs
            if ref.parent == table != ref.table and ref not in cut
        ]
        assert step == 1 + max(child_steps, default=0)


def test_min_cost_cut_scales_to_many_long_cycles():
    costs = {
        Reference(f"{k}_{n}", "next", f"{k}_{(n + 1) % 30}"): 1 + (n != k)
        for k in range(8)
        for n in range(30)
    }
    assert [ref.table for ref in find_min_cost_cut(costs)] == [
        f"{k}_{k}" for k in range(8)
    ]


def test_non_nullable_reference_is_never_cut():
    a_to_b = Reference("a", "b_id", "b")
    b_to_a = Reference("b", "a_id", "a")
    assert find_min_cost_cut({a_to_b: 1, b_to_a: 9}, not_null=[a_to_b]) == [b_to_a]
    with pytest.raises(PlanError):
        find_min_cost_cut({a_to_b: 1, b_to_a: 9}, not_null=[a_to_b, b_to_a])


def test_vendor_service_reference_is_cut_automatically(request_over):
    request = request_over(
        key_list=make_upload_rows("A"),
        clientownedvendor=[vendor(1, "A", vendorgroup_id=2, monitorservice_id=5)],
        clientownedvendorgroup=[trashed_group(2, vendorownercollection_id=9)],
        vendorowner=[{"id": 8, "vendorownercollection_id": 9}],
        monitoredsubject2=[
            {"id": n, "vendor_id": 1, "vendorowner_id": 8} for n in (3, 4)
        ],
        monitorservice2=[{"id": n + 2, "monitorsubject_id": n} for n in (3, 4)],
    )
    cuts_df = plan_cycle_cuts(request.purge(), REFERENCES).where("is_cut")
    assert_same_rows(
        cuts_df,
        [
            (
                VENDOR_SERVICE_REFERENCE.table,
                VENDOR_SERVICE_REFERENCE.column,
                1,
                True,
                5,
                3,
            )
        ],
    )


def test_infers_delete_order_with_two_cycles_and_two_self_references(either_spark):
    sql_by_table = {
        "team": "VALUES (1, 10, 20), (2, NULL, NULL) AS t(id, lead, site)",
        "person": "VALUES (10, 1, NULL, 11), (11, 1, 10, NULL), (12, 2, 11, NULL) AS t(id, team, boss, mentor)",
        "site": "VALUES (20, 1), (21, 1) AS t(id, owner)",
    }
    cycle_specs = [
        "team lead person",
        "team site site",
        "person team team",
        "site owner team",
    ]
    references = [
        Reference(*spec.split())
        for spec in [*cycle_specs, "person boss person", "person mentor person"]
    ]
    plan = Plan({}, tuple(Rule(table, "id", "all") for table in sql_by_table))
    tables = {table: either_spark.sql(sql) for table, sql in sql_by_table.items()}
    batches_df = plan_delete_batches(
        cascade_purge(tables, plan, keys={"all": either_spark.range(99)}), references
    )
    assert_same_rows(
        batches_df.drop("table_name"),
        [(12, 1), (11, 2), (10, 3), (20, 1), (21, 1), (2, 2), (1, 4)],
    )


def test_min_cost_delete_order_violates_exactly_one_registry_reference(
    spark, data_dirs, tangled_rows
):
    actual_rows = integrity.min_cost_delete_waves(spark, data_dirs["tangled"]).collect()
    waves = {(table, row_id): wave for table, row_id, wave in actual_rows if wave}
    deleted_nodes = brute_force.removed_nodes(tangled_rows) & set(
        brute_force.row_counts(tangled_rows)
    )
    assert {row[:2] for row in actual_rows} == deleted_nodes

    def deletes_children_first(reference):
        edges = brute_force.links(tangled_rows, [reference])
        return all(
            waves[child] < waves[parent]
            for child, parent in edges
            if child in waves and parent in waves
        )

    assert sum(not deletes_children_first(reference) for reference in REFERENCES) == 1
