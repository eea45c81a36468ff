"""Tests for graph, diff and fuzzy-match operators on inputs that the registry data does not cover."""

import itertools
import random

import pytest

from lakecull import Reference, SchemaError
from lakecull.operators import propagation
from lakecull.operators.components import connected_components
from lakecull.operators.dependencies import compute_cascade_closure, plan_delete_batches
from lakecull.operators.diff import diff_snapshots, diff_table
from lakecull.operators.near_matches import find_one_edit_pairs
from lakecull.operators.profiles import containment, profile_table
from lakecull.plans.registry import REFERENCES
from tests import brute_force
from tests.comparing import assert_same_rows


def test_cascade_closure_of_chain_converges_in_logarithmic_iterations(
    spark, monkeypatch
):
    freeze_calls = []
    original_freeze = propagation.freeze
    monkeypatch.setattr(
        propagation,
        "freeze",
        lambda *args, **metrics: freeze_calls.append(1)
        or original_freeze(*args, **metrics),
    )
    tables = {"replies": spark.range(4000).selectExpr("id", "id - 1 AS answers")}
    closure_df = compute_cascade_closure(
        tables,
        [Reference("replies", "answers", "replies")],
        {"replies": spark.range(1)},
    )
    assert_same_rows(closure_df, [("replies", depth, depth) for depth in range(4000)])
    assert len(freeze_calls) < 30


def test_cascade_closure_returns_min_depth_for_cyclic_rows_with_two_parents(spark):
    tables = {
        "people": spark.range(12).selectExpr(
            "id", "id - 1 AS mentor", "pmod(id - 3, 12) AS manager"
        )
    }
    references = [
        Reference("people", column, "people") for column in ("mentor", "manager")
    ]
    closure_df = compute_cascade_closure(tables, references, {"people": spark.range(1)})
    assert_same_rows(
        closure_df,
        [("people", person_id, sum(divmod(person_id, 3))) for person_id in range(12)],
    )


def test_plan_delete_batches_rejects_uncut_table_cycle(tangled):
    with pytest.raises(ValueError, match="monitorservice_id"):
        plan_delete_batches(tangled.purge(), REFERENCES, cut=())


def test_connected_components_handles_long_paths_in_any_node_order(spark):
    shuffled_nodes = random.Random(0).sample(range(1500), 1500)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(2000, 3500)),
        (4000, 4000),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).rows
    assert_same_rows(
        roots_df,
        [
            *((node, 0) for node in range(1, 1500)),
            *((node, 2000) for node in range(2001, 3500)),
        ],
    )


def test_finds_all_pairs_at_edit_distance_one(either_spark):
    strings = [
        "".join(characters)
        for length in range(4)
        for characters in itertools.product("aéè😀", repeat=length)
    ]
    strings += ["0" * 300, "0" * 301, "0" * 150 + "1" + "0" * 150]
    df = either_spark.createDataFrame(
        [(text,) for text in [*strings, "a", None]], "text string"
    )
    expected = [
        pair
        for pair in itertools.product(strings, strings)
        if brute_force.classify_edit(*pair)
    ]
    assert_same_rows(find_one_edit_pairs(df, df), expected)


def test_matches_long_repetitive_strings_without_truncation(spark):
    strings = [
        "é" * 100_000,
        "é" * 100_001,
        "é" * 50_000 + "b" + "é" * 49_999,
        "ab" * 50_000,
    ]
    df = spark.createDataFrame(zip(strings), "text string")
    index_pairs = [
        tuple(map(strings.index, pair))
        for pair in find_one_edit_pairs(df, df).collect()
    ]
    assert sorted(index_pairs) == [(0, 1), (0, 2), (1, 0), (2, 0)]


def test_diff_compares_all_columns_and_ignores_duplicates_and_map_order(spark):
    schema = "id bigint, note string, labels map<string, int>, tags array<string>"
    long_text = "x" * 100
    unchanged_row = (1, None, {"a": 1, "b": None}, [None])
    old_df = spark.createDataFrame(
        [
            unchanged_row,
            unchanged_row,
            (2, long_text, {}, []),
            (3, "", None, None),
            (4, "", {}, []),
        ],
        schema,
    )
    new_rows = [
        (1, None, {"b": None, "a": 1}, [None]),
        (2, long_text + ".", {}, None),
        (3, None, {}, None),
        (5, "", {}, []),
    ]
    changes_df = diff_snapshots(
        {"t": old_df}, {"t": spark.createDataFrame(new_rows, schema)}
    ).drop("table_name")
    expected = [
        (2, "updated", "note,tags"),
        (3, "updated", "labels,note"),
        (4, "deleted", None),
        (5, "inserted", None),
    ]
    assert_same_rows(changes_df, expected)
    with pytest.raises(SchemaError, match="tags"):
        diff_table(old_df, old_df.drop("tags"), "id")


def test_profile_distinguishes_null_from_empty_in_nested_values(spark):
    rows = [
        (1, None),
        (1, (None,)),
        (1, ({},)),
        (1, ({},)),
        (2, ({"a": 1},)),
        (2, ({"a": 1},)),
        (None, None),
    ]
    profile_df = profile_table(
        spark.createDataFrame(rows, "id int, nested struct<labels: map<string, int>>"),
        "id",
    )
    assert_same_rows(profile_df, [(7, 1, 2, 2, 1)])


def test_containment_selects_best_parent_for_each_column_of_wide_table(spark):
    wide_df = spark.range(4).selectExpr(
        "id", *(f"id + {offset} AS c{offset}" for offset in range(70))
    )
    references = [Reference("wide", f"c{offset}", "wide") for offset in range(70)]
    best_matches_df = containment(
        {"wide": wide_df, "high": spark.range(70, 80)}, references, ["wide", "high"]
    ).where("is_best")
    expected = [(f"c{offset}", "wide", 4 - offset) for offset in range(4)]
    expected += [(f"c{offset}", "high", offset - 66) for offset in range(67, 70)]
    assert_same_rows(
        best_matches_df.select("column_name", "parent_table", "contained_values"),
        expected,
    )
