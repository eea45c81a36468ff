"""Storage layouts that reduce the amount of data a purge writes, shuffles or scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.jobs.request import Request
from lakecull.jobs.scope_layout import cluster_vendors, measure_scope_reads
from lakecull.jobs.store_purge import StorePurge
from lakecull.jobs.vendor_purge import Gates
from lakecull.operators.bucket_purge import purge_buckets
from lakecull.operators.cascade import cascade_purge
from lakecull.operators.change_feed import extend_feed
from lakecull.operators.file_rewrites import purge_files
from lakecull.operators.frames import union_all
from lakecull.operators.summaries import summarize_by_table
from lakecull.plans.registry import (
    DATA_TABLES,
    KEY_LIST,
    MONITOR_CHILD,
    MONITOR_DETAIL,
    VENDOR,
    open_registry,
)
from lakecull.plans.vendor import VENDOR_PLAN
from lakecull.queries import shared_sql as sql
from lakecull.queries.defaults import (
    ERRONEOUS_IMPORT_SCOPE,
    default_request,
    new_snapshot_path,
)
from lakecull.sources.buckets import write_bucketed
from lakecull.sources.folders import adopt_tables
from lakecull.workspace import new_scratch_path


def adopted_store_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the existing files as a store's first version, run a file-level purge, and return the totals."""
    store_path = adopt_tables(
        spark, data_dir, new_scratch_path(spark, "store"), DATA_TABLES
    ).folder
    purge_job = StorePurge(
        store_path,
        open_registry(spark, data_dir)[KEY_LIST],
        ERRONEOUS_IMPORT_SCOPE,
        new_snapshot_path(spark),
    )
    purge_job.publish(Gates(allow_new_orphans=True))
    return purge_job.totals()


def bucketed_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the tables by id, purge them without shuffling their rows, and return per-table totals."""
    source = open_registry(spark, data_dir)
    bucketed_path = new_snapshot_path(spark)
    purged_path = new_snapshot_path(spark)
    bucketed_tables = write_bucketed(source.only(*DATA_TABLES), bucketed_path)
    request = Request(
        open_registry(spark, bucketed_path), source[KEY_LIST], ERRONEOUS_IMPORT_SCOPE
    )
    purge_buckets(bucketed_tables, request.purge(), purged_path)
    return summarize_by_table(request.source, open_registry(spark, purged_path))


POST_PURGE_TOTALS_SQL = f"WITH {sql.PURGE} {sql.TABLE_TOTALS}"


def bucketed_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket detail rows by item id and flag whether each row's item is purged. One item id is a hot key."""
    request = default_request(spark, data_dir)
    bucket_columns = {MONITOR_DETAIL: "monitoritem_id"}
    bucketed_tables = write_bucketed(
        request.source.only(MONITOR_DETAIL), new_snapshot_path(spark), bucket_columns
    )
    details = bucketed_tables[MONITOR_DETAIL]
    item_keys = request.keys["service_child"]
    details_by_flag = {
        True: details.semi_join(item_keys),
        False: details.anti_join(item_keys),
    }
    return union_all(
        subset.rows.select(
            "id", "kind", "monitoritem_id", F.lit(is_purged).alias("item_is_purged")
        )
        for is_purged, subset in details_by_flag.items()
    )


DETAILS_OF_PURGED_ITEMS_SQL = f"""
WITH {sql.SERVICE_CHILDREN}
SELECT id, kind, monitoritem_id, {sql.among("monitoritem_id", "service_children")} AS item_is_purged FROM monitor_detail
"""


def bucketed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detail rows that reference a missing item by anti-joining two tables bucketed on the join key."""
    bucket_columns = {MONITOR_DETAIL: "monitoritem_id", MONITOR_CHILD: "id"}
    bucketed_tables = write_bucketed(
        open_registry(spark, data_dir).only(*bucket_columns),
        new_snapshot_path(spark),
        bucket_columns,
    )
    unmatched_df = (
        bucketed_tables[MONITOR_DETAIL].anti_join(bucketed_tables[MONITOR_CHILD]).rows
    )
    return unmatched_df.where("monitoritem_id IS NOT NULL").select(
        "id", "kind", "monitoritem_id"
    )


DETAILS_WITHOUT_ITEM_SQL = f"""
SELECT id, kind, monitoritem_id FROM monitor_detail
WHERE monitoritem_id IS NOT NULL AND NOT {sql.among("monitoritem_id", "monitor_child")}
"""


def store_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detach the targets in one store version, purge them in the next, and return the change feed for both."""
    request = default_request(spark, data_dir)
    version = adopt_tables(
        spark, data_dir, new_scratch_path(spark, "store"), DATA_TABLES
    )
    key_set_names = sorted({rule.keys for rule in VENDOR_PLAN.rules})
    key_sets = dict(zip(key_set_names, request.keys.fetch(*key_set_names)))
    for plan in (
        VENDOR_PLAN.with_rules(rule for rule in VENDOR_PLAN.rules if rule.clears),
        VENDOR_PLAN,
    ):
        version = purge_files(
            version, cascade_purge(version.tables, plan, keys=key_sets)
        )
    feed = extend_feed(spark, version.folder, new_scratch_path(spark, "feed"))
    return feed.withColumn("row_id", F.col("row_id").cast("bigint"))


CHANGES_PER_VERSION_SQL = f"""
WITH {sql.PURGE}
SELECT 'clientownedvendor' AS table_name, id AS row_id, 1::BIGINT AS rows_deleted, 1::BIGINT AS rows_inserted,
    2::BIGINT AS version
FROM targets WHERE monitorservice_id IS NOT NULL
UNION ALL SELECT table_name, row_id, count(*), 0, 3 FROM judged WHERE rule_name IS NOT NULL GROUP BY table_name, row_id
"""


def cluster_for_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendors in Z-order and report rows matched and scanned per tenant, per month and for the purge."""
    return measure_scope_reads(
        cluster_vendors(
            open_registry(spark, data_dir)[VENDOR], new_snapshot_path(spark)
        ),
        ERRONEOUS_IMPORT_SCOPE,
    )


# Omits the scanned row count, which depends on the physical layout.
SCOPE_MATCHES_SQL = f"""
WITH scoped(scope_type, scope_value, id) AS (
    SELECT 'tenant', client_id::VARCHAR, id FROM clientownedvendor
    UNION ALL SELECT 'month', strftime(createtime, '%Y-%m'), id FROM clientownedvendor
    UNION ALL SELECT 'purge', '1509', id FROM clientownedvendor WHERE {sql.IN_SCOPE}
    UNION ALL SELECT 'purge', '1509', NULL)
SELECT scope_type, scope_value, count(id) AS rows_matched, coalesce(sum(id), 0)::DECIMAL(38, 0) AS matched_id_sum
FROM scoped WHERE scope_value IS NOT NULL GROUP BY scope_type, scope_value
"""
