"""Test exact queries that are hard to express in SQL against pure-Python reference implementations."""

import pytest

from lakecull.queries import integrity, purges, request_audits, stages
from tests import brute_force
from tests.comparing import assert_same_rows, mark_slow
from tests.registries import make_skewed_registry, read_registry, write_registry

REFERENCE_IMPLEMENTATIONS = {
    purges.purge_manifest: (
        brute_force.manifest,
        "table_name:string,row_id:bigint,row_count:bigint,first_target_id:bigint,target_count:bigint",
    ),
    stages.validate_key_csv: (
        brute_force.record_statuses,
        "file_name:string,record_no:bigint,status:string,parsed_number:string",
    ),
    request_audits.key_typo_candidates: (
        brute_force.typo_candidates,
        "listed_number:string,vendor_id:bigint,vendornumber:string,edit_type:string",
    ),
    request_audits.purge_components: (
        brute_force.purge_components,
        "vendor_id:bigint,component_id:bigint,component_size:bigint,component_targets:bigint",
    ),
    integrity.reference_cycles: (
        brute_force.reference_cycles,
        "vendor_id:bigint,cycle_id:bigint,cycle_length:bigint",
    ),
    integrity.cascade_closure: (
        brute_force.cascade_closure,
        "table_name:string,row_id:bigint,depth:int",
    ),
    integrity.restricted_purge: (
        brute_force.restricted_purge,
        "table_name:string,row_id:bigint,deletable:boolean,hold_depth:int",
    ),
    integrity.delete_waves: (
        brute_force.delete_waves,
        "table_name:string,row_id:bigint,wave_no:int",
    ),
    integrity.sweep_orphans: (
        brute_force.sweep_orphans,
        "table_name:string,row_id:bigint,row_count:bigint,round_no:int",
    ),
}


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
@pytest.mark.parametrize(
    "setting",
    ["tangled", "chained", "shuffled", *mark_slow("small", "packed", "empty")],
)
def test_query_matches_reference_implementation(query, setting, settings, run_ahead):
    (reference_impl, expected_schema), (_, data_dir) = (
        REFERENCE_IMPLEMENTATIONS[query],
        settings[setting],
    )
    result = run_ahead(query, setting)
    assert result.schema.simpleString() == f"struct<{expected_schema}>"
    assert_same_rows(result, reference_impl(read_registry(data_dir)))


def test_manifest_counts_each_target_once_across_shared_records(spark, tmp_path):
    tables = make_skewed_registry(seed=6)
    assert_same_rows(
        purges.purge_manifest(spark, write_registry(tmp_path, tables)),
        brute_force.manifest(tables),
    )
