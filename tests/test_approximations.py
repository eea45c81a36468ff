"""Tests that estimates, sketches and filters stay within their documented error bounds."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakecull import Hop, KeySet, Plan, Rule, open_tables
from lakecull.operators.estimation import estimate_impact
from lakecull.operators.key_filter import KeyFilter
from lakecull.plans.registry import DATA_TABLES, ID_REFERENCES, VENDOR
from lakecull.queries import integrity, maintenance, purges
from tests import brute_force
from tests.comparing import assert_same_rows, mark_slow
from tests.registries import read_registry


@pytest.fixture(scope="module", params=["tangled", *mark_slow("supplied", "empty")])
def registry(request, data_dirs):
    return data_dirs[request.param], read_registry(data_dirs[request.param])


def fanouts(tables) -> dict[tuple[str, str], Counter]:
    return {
        (ref.table, ref.column): Counter(
            row[ref.column] for row in tables[ref.table] if row[ref.column] is not None
        )
        for ref in ID_REFERENCES
    }


def test_estimates_are_close_to_exact_delete_counts(spark, registry):
    data_dir, tables = registry
    retained = brute_force.survivors(tables)
    estimates = purges.estimate_impact(spark, data_dir).collect()
    assert [row.table_name for row in estimates] == list(DATA_TABLES)
    for table, rows_before, estimate in estimates:
        rows_deleted = len(tables[table]) - len(retained[table])
        assert rows_before == len(tables[table])
        assert estimate == pytest.approx(rows_deleted, rel=0.1)


def test_estimates_handle_duplicates_and_sparse_deletes_regardless_of_file_splits(
    spark, shuffling_spark, tmp_path
):
    df = spark.range(0, 300_000, numPartitions=6)
    df.selectExpr("if(id % 3 = 0, 0, id) AS id").write.parquet(str(tmp_path / "copies"))
    df.write.parquet(str(tmp_path / "rare"))
    rules = (Rule("copies", "id", "low"), Rule("rare", "id", "low"))
    plan = Plan({"low": KeySet(Hop("rare", "id", where="id < 30"))}, rules)
    resplit_session = shuffling_spark.newSession()
    resplit_session.conf.set("spark.sql.files.minPartitionNum", "1")
    resplit_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    first, second = (
        estimate_impact(open_tables(session, str(tmp_path)), plan, plan.tables)
        for session in (spark, resplit_session)
    )
    assert_same_rows(first, second)
    assert [row.estimated_deleted for row in first.collect()] == [
        pytest.approx(100_020, rel=0.05),
        30,
    ]


def test_row_matching_multiple_rules_is_counted_once(either_spark, tmp_path):
    rng = random.Random(0)
    schema = "id bigint, owner bigint, code string, parent bigint, twin bigint"
    ids = [*[None] * 30, *range(60)]
    codes = [None, *"abcdefghij"]
    rows = [
        (row_id, rng.choice(ids), rng.choice(codes), *rng.choices(ids, k=2))
        for row_id in range(120)
    ]
    rows += [*rng.choices(rows, k=60), (None,) * 5]
    for name, table_rows in {
        "items": rows,
        "roots": rows[:3],
        "untouched": rows[:7],
        "empty": [],
    }.items():
        either_spark.createDataFrame(table_rows, schema).write.parquet(
            str(tmp_path / name)
        )
    key_sets = {
        "root": KeySet(Hop("roots", "id")),
        "code": KeySet(Hop("roots", "code")),
        "none": KeySet(Hop("untouched", "id", where="false")),
        "item": KeySet(
            (
                Hop("items", "id", via="owner", among="root"),
                Hop("items", "id", via="code", among="code"),
            )
        ),
    }
    rules = (
        Rule("items", "owner", "root"),
        Rule("items", "owner", "none"),
        Rule("items", "code", "code", where="id % 2 = 0"),
        Rule("items", "parent", "item"),
        Rule("items", "twin", "item"),
        Rule("empty", "id", "item"),
        Rule("empty", "owner", "root"),
    )
    root_codes = {row[2] for row in rows[:3]} - {None}
    item_ids = {
        row_id
        for row_id, owner, code, *_ in rows
        if owner in range(3) or code in root_codes
    }
    match_counts = [
        (owner in range(3))
        + (code in root_codes and row_id % 2 == 0)
        + (parent in item_ids)
        + (twin in item_ids)
        for row_id, owner, code, parent, twin in rows
    ]
    expected = [
        ("items", len(rows), sum(map(bool, match_counts))),
        ("roots", 3, 0),
        ("untouched", 7, 0),
        ("empty", 0, 0),
    ]
    tables = open_tables(either_spark, str(tmp_path))
    assert max(match_counts) > 1
    assert_same_rows(
        estimate_impact(tables, Plan(key_sets, rules), [name for name, *_ in expected]),
        expected,
    )


def test_fanout_percentiles_are_within_one_percent_rank_error(spark, registry):
    data_dir, tables = registry
    exact_fanouts = fanouts(tables)
    profile = integrity.approx_reference_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in profile) == sorted(exact_fanouts)
    for row in profile:
        counts = sorted(exact_fanouts[row[:2]].values())
        assert (row.referring_rows, row.approx_parents) == (sum(counts), len(counts))
        for quantile, actual in ((0.5, row.fanout_p50), (0.99, row.fanout_p99)):
            target_rank, tolerance = quantile * len(counts), len(counts) / 100 + 1
            acceptable = [
                count
                for rank, count in enumerate(counts, start=1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert actual in (acceptable or [None])


def test_reports_all_hot_parent_keys_and_no_infrequent_keys(spark, registry):
    data_dir, tables = registry
    exact_fanouts = fanouts(tables)
    reported = integrity.hot_parent_keys(spark, data_dir).collect()
    totals = {ref: counts.total() for ref, counts in exact_fanouts.items()}
    hot_keys = {
        (*ref, key)
        for ref, counts in exact_fanouts.items()
        for key, count in counts.items()
        if count >= totals[ref] / 100
    }
    assert hot_keys <= {row[:3] for row in reported}
    for row in reported:
        count, total = exact_fanouts[row[:2]][row.parent_id], totals[row[:2]]
        assert row.referring_rows == total
        assert count >= total / 200 >= abs(row.approx_rows - count)


def test_suppression_filter_matches_every_purged_vendor_number(spark, registry):
    data_dir, tables = registry
    hits_by_id = dict(maintenance.build_purged_key_filter(spark, data_dir).collect())
    purged = brute_force.column(brute_force.targets(tables), "vendornumber")
    number_hits = {
        (row["vendornumber"], hits_by_id.pop(row["id"])) for row in tables[VENDOR]
    }
    flagged = {number for number, is_hit in number_hits if is_hit}
    assert not hits_by_id and len(number_hits) == len(dict(number_hits))
    assert purged <= flagged and None not in flagged
    assert len(flagged - purged) <= (len(number_hits) - len(purged)) / 100 + 3


def test_saved_filter_is_compact_with_low_false_positive_rate(either_spark, tmp_path):
    numbers = either_spark.range(200_000).selectExpr(
        "id", "format_string('%010d', id) AS number"
    )
    KeyFilter.build(numbers.where("id < 50000").select("number")).save(str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 3 * 50_000
    )
    screened = KeyFilter.load(either_spark, str(tmp_path)).screen(
        numbers, "number", "hit"
    )
    hits = dict(screened.groupBy(F.col("id") < 50_000).agg(F.count_if("hit")).collect())
    assert hits[True] == 50_000 and hits[False] < 0.004 * 150_000
