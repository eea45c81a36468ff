"""Test the scans and shuffles in the physical plans of an end-to-end purge."""

import re
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from lakecull import Gates, VendorPurge
from lakecull.plans.registry import (
    DATA_TABLES,
    MONITOR_CHILD,
    MONITOR_DETAIL,
    OWNED_RECORD,
    VENDOR,
    VENDOR_CHILD,
)
from lakecull.queries import integrity, purges, stages
from lakecull.queries.defaults import default_request


def capture_plans(spark, broadcast_threshold: str, job) -> dict[str, str]:
    """Run a job in a new session and return the physical plan of each Parquet write (keyed by path) and each collect."""
    session = spark.newSession()
    plans = {}
    counter = count()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df_class = type(session.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_and_write(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    def record_and_collect(df):
        plans[f"collected/rows/{next(counter)}"] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(df_class, "collect", record_and_collect)
        job(session).collect()
    return plans


def capture_purge_plans(
    spark, broadcast_threshold: str, data_dir: str, destination
) -> dict[str, str]:
    def run_purge(session):
        run = VendorPurge(default_request(session, data_dir), str(destination))
        run.publish(Gates(allow_new_orphans=True))
        return run.totals()

    return capture_plans(spark, broadcast_threshold, run_purge)


def count_scans(plans, table: str) -> int:
    return sum(plan.count(f"/{table}.parquet]") for plan in plans.values())


@pytest.fixture(scope="module")
def broadcasting(spark, data_dirs, tmp_path_factory):
    return capture_purge_plans(
        spark, "10m", data_dirs["tangled"], tmp_path_factory.mktemp("out")
    )


@pytest.fixture(scope="module")
def shuffling(spark, data_dirs, tmp_path_factory):
    return capture_purge_plans(
        spark, "-1", data_dirs["tangled"], tmp_path_factory.mktemp("out")
    )


def table_rewrite_plans(plans) -> dict[str, str]:
    return {
        path.split("/")[-2]: plan
        for path, plan in plans.items()
        if path.split("/")[-3] == "tables"
    }


def test_tenant_and_time_filters_are_pushed_down_to_vendor_scan(broadcasting):
    lookup_plans = "\n".join(
        plan
        for plan in broadcasting.values()
        if plan not in table_rewrite_plans(broadcasting).values()
    )
    (scan,) = (
        line for line in lookup_plans.splitlines() if f"/{VENDOR}.parquet" in line
    )
    assert all(
        predicate in scan
        for predicate in (
            "EqualTo(client_id,1509)",
            "GreaterThan(createtime",
            "LessThan(createtime",
        )
    )


def test_with_small_key_sets_no_table_is_shuffled(broadcasting):
    assert sorted(table_rewrite_plans(broadcasting)) == sorted(DATA_TABLES)
    assert not any(
        "Exchange hashpartitioning" in plan
        for plan in table_rewrite_plans(broadcasting).values()
    )


def test_with_large_key_sets_largest_table_uses_one_shuffled_hash_join_without_sort(
    shuffling,
):
    plan = table_rewrite_plans(shuffling)[MONITOR_DETAIL]
    assert (
        plan.count("ShuffledHashJoin") == 1
        and "Sort" not in plan
        and "Broadcast" not in plan
    )


def test_with_large_key_sets_no_table_is_joined_twice(shuffling):
    assert {
        table
        for table, plan in table_rewrite_plans(shuffling).items()
        if plan.count("Join ") > 1
    } == set()


@pytest.mark.parametrize("run", ["broadcasting", "shuffling"])
def test_purge_reads_payload_columns_only_for_rewrites_and_avoids_cross_joins_and_udfs(
    request, run
):
    plans = request.getfixturevalue(run)
    payload_plans = {
        path: plan
        for path, plan in plans.items()
        if re.search("ReadSchema: .*(detail|chunk_bytes):", plan)
    }
    assert len(payload_plans) == len(table_rewrite_plans(payload_plans)) == 5
    assert not any(
        re.search("Cartesian|NestedLoop|Python", plan) for plan in plans.values()
    )


def test_largest_table_is_scanned_twice_with_broadcast_and_four_times_with_shuffle(
    broadcasting, shuffling
):
    assert (
        count_scans(broadcasting, MONITOR_DETAIL),
        count_scans(shuffling, MONITOR_DETAIL),
    ) == (2, 4)


def test_stage_report_does_not_rescan_source_tables(spark, data_dirs):
    plans = capture_plans(
        spark,
        "10m",
        lambda session: stages.purge_vendors(session, data_dirs["tangled"]),
    )
    assert [
        count_scans(plans, table)
        for table in (MONITOR_CHILD, VENDOR_CHILD, OWNED_RECORD)
    ] == [1, 1, 1]


def test_attachment_purge_measures_deleted_content_and_rewrites_in_one_scan(
    spark, data_dirs
):
    plans = capture_plans(
        spark,
        "10m",
        lambda session: stages.purge_attachments(session, data_dirs["tangled"]),
    )
    assert count_scans(plans, "stream_content") == 1


def test_find_orphans_scans_once_for_ids_and_twice_for_references(spark, data_dirs):
    plans = capture_plans(
        spark,
        "10m",
        lambda session: integrity.find_orphans(session, data_dirs["tangled"]),
    )
    assert count_scans(plans, MONITOR_DETAIL) == 3


@pytest.mark.parametrize(("threshold", "passes"), [("10m", 1), ("-1", 2)])
def test_estimate_reads_fewer_rows_than_dry_run(
    spark, data_dirs, tangled_rows, threshold, passes
):
    estimate, dry_run = (
        capture_plans(
            spark,
            threshold,
            lambda session, query=query: query(session, data_dirs["tangled"]),
        )
        for query in (purges.estimate_impact, purges.impact_report)
    )
    rows_read = [
        sum(count_scans(plans, name) * len(rows) for name, rows in tangled_rows.items())
        for plans in (estimate, dry_run)
    ]
    assert (
        count_scans(estimate, MONITOR_DETAIL) == passes
        and rows_read[0] < 0.7 * rows_read[1]
    )
