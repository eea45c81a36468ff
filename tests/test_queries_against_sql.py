"""Check that every query expressible in SQL returns the same columns, types and rows as its DuckDB reference SQL."""

import pytest

from lakecull.queries import (
    building_blocks,
    integrity,
    layouts,
    maintenance,
    privacy,
    purges,
    request_audits,
    stages,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    purges.impact_report: purges.ROWS_PER_RULE_SQL,
    purges.check_expectations: purges.EXPECTATION_RESULTS_SQL,
    purges.new_orphans_gate: purges.NEW_ORPHANS_SQL,
    purges.guarded_purge: purges.GUARDED_TOTALS_SQL,
    purges.reference_safe_purge: purges.RESTRICTED_TOTALS_SQL,
    purges.multi_request_purge: purges.ROWS_PER_REQUEST_SQL,
    purges.tenant_offboarding: purges.OFFBOARDING_TOTALS_SQL,
    purges.cascade_purge: purges.LOW_BALANCE_COUNTS_SQL,
    purges.purge_order_window: purges.ORDER_WINDOW_TOTALS_SQL,
    purges.extract_rehearsal_copy: purges.REHEARSAL_TOTALS_SQL,
    layouts.adopted_store_purge: layouts.POST_PURGE_TOTALS_SQL,
    layouts.bucketed_purge: layouts.POST_PURGE_TOTALS_SQL,
    layouts.bucketed_membership: layouts.DETAILS_OF_PURGED_ITEMS_SQL,
    layouts.bucketed_orphans: layouts.DETAILS_WITHOUT_ITEM_SQL,
    layouts.store_change_feed: layouts.CHANGES_PER_VERSION_SQL,
    privacy.find_surviving_content: privacy.RETAINED_CONTENT_SQL,
    stages.resolve_targets: stages.WORKLIST_SQL,
    stages.refresh_worklist: stages.REFRESHED_WORKLIST_SQL,
    stages.collect_key_sets: stages.KEY_SETS_SQL,
    stages.purge_records: stages.REMOVED_RECORDS_SQL,
    stages.purge_services: stages.SERVICE_CHANGES_SQL,
    stages.purge_attachments: stages.REMOVED_FILES_SQL,
    stages.purge_subjects: stages.REMOVED_SUBJECTS_SQL,
    stages.purge_vendors: stages.REMOVED_VENDORS_SQL,
    stages.purge_groups: stages.REMOVED_GROUPS_SQL,
    stages.purge_owner_links: stages.REMOVED_OWNER_LINKS_SQL,
    stages.purge_owners: stages.OWNER_CHANGES_SQL,
    stages.purge_roles: stages.REMOVED_ROLES_SQL,
    request_audits.reconcile_key_list: request_audits.LOOKUP_OUTCOMES_SQL,
    request_audits.missed_scope_vendors: request_audits.MISSED_VENDORS_SQL,
    request_audits.key_format_mismatches: request_audits.FORMAT_MISMATCHES_SQL,
    request_audits.import_bursts: request_audits.BURST_DAYS_SQL,
    request_audits.window_sensitivity: request_audits.TARGETS_PER_MARGIN_SQL,
    request_audits.target_footprint: request_audits.TARGET_FOOTPRINTS_SQL,
    request_audits.order_delete_keys: request_audits.DELETE_BATCHES_SQL,
    request_audits.guard_shared: request_audits.SHARED_CANDIDATES_SQL,
    request_audits.cross_tenant_exposure: request_audits.EXPOSED_TENANTS_SQL,
    request_audits.group_outcomes: request_audits.GROUP_OUTCOMES_SQL,
    request_audits.master_vendor_connections: request_audits.MASTER_CONNECTIONS_SQL,
    request_audits.retained_report: request_audits.RETAINED_VALUES_SQL,
    request_audits.residual_mentions: request_audits.MENTIONS_SQL,
    request_audits.export_target_dossiers: request_audits.VENDOR_EXPORTS_SQL,
    integrity.validate_source_tables: integrity.TABLE_PROFILES_SQL,
    integrity.cast_stream_keys: integrity.STREAM_KEY_STATUS_SQL,
    integrity.find_orphans: integrity.ORPHAN_COUNTS_SQL,
    integrity.discover_references: integrity.CONTAINMENT_SQL,
    maintenance.incremental_purge_ledger: maintenance.LEDGER_SQL,
    maintenance.tombstone_purge: maintenance.SOFT_DELETED_ROWS_SQL,
    maintenance.restore_from_archive: maintenance.ARCHIVE_TOTALS_SQL,
    maintenance.trashed_group_retention: maintenance.EXPIRED_GROUPS_SQL,
    maintenance.collect_unreferenced: maintenance.UNREFERENCED_ROWS_SQL,
    maintenance.merge_duplicate_vendors: maintenance.MERGED_VENDORS_SQL,
    maintenance.redact_retained_rows: maintenance.ERASED_VALUES_SQL,
    maintenance.purge_master_vendors: maintenance.REMOVED_MASTER_VENDORS_SQL,
    building_blocks.scan_table: building_blocks.ALL_GROUPS_SQL,
    building_blocks.create_staging: building_blocks.BLANK_WORKLIST_SQL,
    building_blocks.fill_defaults: building_blocks.WIDENED_GROUPS_SQL,
    building_blocks.insert_select: building_blocks.STAGED_ADDRESSES_SQL,
    building_blocks.write_snapshot: building_blocks.UNFLAGGED_GROUPS_SQL,
    building_blocks.project_rename: building_blocks.CAPTURED_IDS_SQL,
    building_blocks.filter_tenant: building_blocks.TENANT_GROUPS_SQL,
    building_blocks.filter_open_window: building_blocks.WINDOW_GROUPS_SQL,
    building_blocks.filter_flag: building_blocks.TRASHED_GROUPS_SQL,
    building_blocks.filter_not_null: building_blocks.OWNED_GROUPS_SQL,
    building_blocks.filter_scope: building_blocks.TRASHED_GROUPS_IN_SCOPE_SQL,
    building_blocks.timestamp_bound: building_blocks.WINDOW_POSITIONS_SQL,
    building_blocks.cast_key: building_blocks.STREAM_KEYS_SQL,
    building_blocks.lookup_join: building_blocks.LISTED_VENDORS_SQL,
    building_blocks.semi_join: building_blocks.TARGET_SUBJECTS_SQL,
    building_blocks.anti_join: building_blocks.OTHER_SUBJECTS_SQL,
    building_blocks.semi_join_flagged: building_blocks.FLAGGED_GROUPS_SQL,
    building_blocks.follow_path: building_blocks.OWNER_SERVICES_SQL,
    building_blocks.semi_join_cast: building_blocks.RESPONSE_CHUNKS_SQL,
    building_blocks.distinct_keys: building_blocks.USED_COLLECTIONS_SQL,
    building_blocks.union_keys: building_blocks.HELD_SERVICES_SQL,
    building_blocks.order_keys: building_blocks.ORDERED_INTERMEDIATES_SQL,
    building_blocks.update_from: building_blocks.UNFLAGGED_WORKLIST_SQL,
    building_blocks.update_flag: building_blocks.VENDOR_FLAGS_SQL,
    building_blocks.detach_services: building_blocks.DETACHED_VENDORS_SQL,
    building_blocks.update_set_null: building_blocks.DETACHED_GROUPS_SQL,
    building_blocks.delete_by_keys: building_blocks.REMAINING_SERVICES_SQL,
    building_blocks.delete_flagged: building_blocks.REMAINING_SUBJECTS_SQL,
    building_blocks.delete_via_path: building_blocks.REMAINING_REASONS_SQL,
    building_blocks.delete_any_of: building_blocks.REMAINING_LINKS_SQL,
    building_blocks.delete_owned: building_blocks.REMAINING_RECORDS_SQL,
    building_blocks.delete_attachments: building_blocks.REMAINING_ATTACHMENTS_SQL,
}


def make_case(query, setting):
    """Build a test case. Large-input paths are always tested for purges and stages, otherwise only in the full run."""
    is_purge = query.__module__ in (purges.__name__, stages.__name__)
    always_run = setting in ("supplied", "tangled") or (
        setting == "shuffled" and is_purge
    )
    return pytest.param(
        query,
        setting,
        id=f"{setting}-{query.__name__}",
        marks=() if always_run else pytest.mark.slow,
    )


SCENARIOS = ("supplied", "tangled", "packed", "shuffled", "empty")


@pytest.mark.parametrize(
    ("query", "setting"),
    [make_case(query, name) for name in SCENARIOS for query in REFERENCE_SQL],
)
def test_query_matches_reference_sql(query, setting, settings, run_ahead):
    _, data_dir = settings[setting]
    assert_matches_sql(run_ahead(query, setting), REFERENCE_SQL[query], data_dir)
