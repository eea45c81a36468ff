"""Tests that Z-order clustering preserves all rows and enables data skipping for scoped reads."""

from collections import defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakecull import Request, SchemaError
from lakecull.jobs.scope_layout import (
    cluster_vendors,
    measure_scope_reads,
    scope_to_spans,
)
from lakecull.operators.z_order import compute_block_boundaries
from lakecull.plans.registry import VENDOR
from lakecull.queries import layouts
from lakecull.queries.defaults import default_request
from lakecull.sources.clustered import ClusteredTable, ValueRange, cluster_table
from tests.comparing import assert_matches_sql, assert_same_rows, values


def count_scanned_rows(df) -> int:
    """Execute a filter-only query and return the output row count of its scan node."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@given(st.lists(st.integers(0, 2**20)).map(sorted), st.integers(1, 20))
def test_block_boundaries_maximize_block_count_without_empty_blocks(
    positions, num_blocks
):
    boundaries = compute_block_boundaries(positions, num_blocks)
    nonempty_blocks = {
        sum(boundary <= position for boundary in boundaries) for position in positions
    }
    assert nonempty_blocks == set(range(min(num_blocks, len(set(positions))))) and len(
        boundaries
    ) == max(len(nonempty_blocks) - 1, 0)


@pytest.mark.parametrize("folder", ["supplied", "large", "tangled", "empty"])
def test_scoped_reads_match_sql_and_skip_most_rows_of_large_tables(
    spark, data_dirs, folder
):
    result_df = layouts.cluster_for_scopes(spark, data_dirs[folder])
    assert_matches_sql(
        result_df.drop("rows_read"), layouts.SCOPE_MATCHES_SQL, data_dirs[folder]
    )
    total_rows = pq.read_metadata(f"{data_dirs[folder]}/{VENDOR}.parquet").num_rows
    excess_rows_read = defaultdict(list)
    for row in result_df.collect():
        assert row.rows_matched <= row.rows_read <= total_rows
        excess_rows_read[row.scope_type].append(row.rows_read - row.rows_matched)
    assert (
        total_rows < 1000 or max(map(mean, excess_rows_read.values())) <= total_rows / 4
    )


def test_clustered_request_finds_same_targets_and_scans_fewer_rows(
    spark, data_dirs, tmp_path
):
    baseline = default_request(spark, data_dirs["supplied"])
    cluster_vendors(baseline.source[VENDOR], str(tmp_path))
    table = ClusteredTable(spark, str(tmp_path))
    clustered = Request(
        baseline.source.updated({VENDOR: table.rows}), baseline.numbers, baseline.scope
    )
    assert_same_rows(table.rows, baseline.source[VENDOR])
    assert_same_rows(clustered.targets.rows, baseline.targets.rows)
    # Compare only excess rows: a quarter of all vendors are in scope and must be read in any layout.
    excess_rows_read = [
        count_scanned_rows(req.vendors_in_scope()) - req.vendors_in_scope().count()
        for req in (clustered, baseline)
    ]
    assert excess_rows_read[0] < 0.3 * excess_rows_read[1]

    scoped_df = table.read(scope_to_spans(baseline.scope))
    metrics_df = measure_scope_reads(table, baseline.scope).where(
        "scope_type = 'purge'"
    )
    assert_same_rows(scoped_df, baseline.vendors_in_scope())
    assert [count_scanned_rows(scoped_df)] == values(metrics_df, "rows_read")
    assert len(scoped_df.inputFiles()) < 0.5 * len(table.rows.inputFiles()) <= 32


def test_skewed_clustering_key_is_split_across_blocks(spark, tmp_path):
    key_exprs = (
        "if(id % 3 = 0, 'hot', nullif(string(id % 50), '1')) AS Name",
        "if(id % 3 = 0, 0, id / 7) AS `a.b`",
    )
    df = spark.range(0, 9000, numPartitions=16).selectExpr(
        "id", *key_exprs, "map('n', id) AS payload"
    )
    table = cluster_table("t", df, ["name", "a.b"], 16, str(tmp_path))
    assert (
        sum(block_sizes := values(table.blocks, "row_count")) == 9000
        and max(block_sizes) < 1500
    )
    actual_df = table.read(
        {"name": ValueRange("2", "3", "[)"), "a.b": ValueRange(1, 100, "(]")}
    )
    assert_same_rows(
        actual_df, df.where("name >= '2' AND name < '3' AND `a.b` > 1 AND `a.b` <= 100")
    )
    assert table.read({"name": ValueRange.only("unknown")}).isEmpty()
    with pytest.raises(SchemaError, match="not clustered by"):
        table.read({"id": ValueRange.only(1)})
