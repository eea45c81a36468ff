"""Reports on the data volume a request affects and the key sets it resolves."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.functions.columns import explode_distinct
from lakecull.functions.text import cast_key
from lakecull.jobs.request import Request
from lakecull.operators.frames import sum_by
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import semi_join
from lakecull.operators.keys import KEY, number_rows, union_keys
from lakecull.operators.lookup import lookup
from lakecull.plans.registry import (
    CONTENT,
    DETAIL_PARENT_COLUMNS,
    FILE,
    MONITOR_CHILD,
    MONITOR_DETAIL,
    VENDOR_CHILD,
)
from lakecull.plans.vendor import FLAGGED_TARGETS
from lakecull.sources.tables import Tables

_SERVICE_ID_COLUMN = "monitorservice_id"


def collect_key_sets(request: Request) -> Tables:
    """Return the ``collection``, ``service`` and ``intermediate`` key sets as tables with a single ``key_id`` column.

    The service set also includes one null if a target in a flagged group has no service.
    """
    collections, services, intermediates = request.keys.fetch(
        "collection", "service", "intermediate"
    )
    key_sets = {
        "collection": collections.rows,
        "service": union_keys(
            services.rows, request.tables[FLAGGED_TARGETS].select(_SERVICE_ID_COLUMN)
        ),
        "intermediate": intermediates.rows,
    }
    return request.source.updated(
        {name: partial(keys.toDF, "key_id") for name, keys in key_sets.items()}
    ).only(*key_sets)


def plan_delete_batches(request: Request, batch_size: int = 1000) -> DataFrame:
    """Split the purged intermediate record ids, in descending order, into batches for deletion from a database."""
    keys = request.keys["intermediate"].rows.withColumnRenamed(KEY, "imrid")
    numbered = number_rows(keys, [F.desc("imrid")], "key_position")
    return numbered.withColumn(
        "batch_no", F.expr(f"(key_position - 1) DIV {batch_size:d} + 1")
    )


def target_footprint(request: Request) -> DataFrame:
    """Count the rows, files and bytes that depend on each target, directly or through its service.

    Metrics are aggregated once per service and then joined to every target that shares the service.
    """
    targets = request.targets.rows.selectExpr("covid AS vendor_id", _SERVICE_ID_COLUMN)
    service_totals, children = run_concurrently(
        request.spark,
        lambda: freeze(
            _compute_service_footprint(
                request.source, targets.select(_SERVICE_ID_COLUMN)
            )
        ),
        lambda: semi_join(
            request.source[VENDOR_CHILD], "clientownedvendor_id", request.target_ids()
        ),
    )
    children = children.selectExpr(
        "clientownedvendor_id AS vendor_id", "id", "1 AS vendor_children"
    ).distinct()
    return sum_by(
        ["vendor_id"],
        children.drop("id"),
        lookup(targets, service_totals, _SERVICE_ID_COLUMN).drop(_SERVICE_ID_COLUMN),
    )


def _compute_service_footprint(tables: Tables, services: DataFrame) -> DataFrame:
    all_children, all_details, all_files, chunks = tables.fetch(
        MONITOR_CHILD, MONITOR_DETAIL, FILE, CONTENT
    )
    children = freeze(
        semi_join(all_children, _SERVICE_ID_COLUMN, services)
        .select("id", _SERVICE_ID_COLUMN)
        .distinct()
    )

    detail_parents = all_details.select(
        "id", "response_id", explode_distinct(*DETAIL_PARENT_COLUMNS).alias("parent")
    )
    details = freeze(
        lookup(detail_parents, children, {"parent": "id"}, "inner")
        .drop("parent")
        .distinct()
    ).rows

    responses = freeze(
        details.select("response_id", _SERVICE_ID_COLUMN).dropna().distinct()
    )
    keyed_files = all_files.select("id", cast_key("streamid").alias("streamid"))
    files = freeze(lookup(keyed_files, responses, {"id": "response_id"}, "inner")).rows

    referenced_chunks = semi_join(chunks, "streamid", files.select("streamid"))
    stream_sizes = freeze(
        sum_by(
            ["streamid"],
            referenced_chunks.selectExpr(
                "streamid", "length(chunk_bytes) AS content_bytes"
            ),
        )
    )
    return sum_by(
        [_SERVICE_ID_COLUMN],
        children.rows.selectExpr(_SERVICE_ID_COLUMN, "1 AS service_children"),
        details.selectExpr(_SERVICE_ID_COLUMN, "1 AS service_details"),
        files.selectExpr(_SERVICE_ID_COLUMN, "1 AS file_count"),
        lookup(
            files.select("streamid", _SERVICE_ID_COLUMN).distinct(),
            stream_sizes,
            "streamid",
            "inner",
        ).drop("streamid"),
    )
