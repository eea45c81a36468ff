"""Bulk vendor purges: batched requests and tenant offboarding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.jobs.request import Scope, as_targets, resolve_targets_per_scope
from lakecull.jobs.worklist import GROUP_DELETE_FLAG
from lakecull.operators.cascade import Purge, cascade_purge
from lakecull.operators.filters import filter_flag, filter_tenant
from lakecull.operators.frames import create_literal_df, sum_by
from lakecull.operators.keys import KEY
from lakecull.operators.tracing import PurgeLineage
from lakecull.plans.registry import DATA_TABLES, GROUP, VENDOR
from lakecull.plans.vendor import TARGETS, VENDOR_PLAN
from lakecull.sources.tables import ChangeSet, Tables


def offboard_tenant(tables: Tables, tenant: int) -> Purge:
    """Purge all of a tenant's vendors and groups, regardless of number, age or state, cascading to dependent rows."""
    vendors, groups = (
        filter_tenant(df, "client_id", tenant) for df in tables.fetch(VENDOR, GROUP)
    )
    with_targets = tables.updated({TARGETS: lambda: as_targets(vendors)})
    return cascade_purge(with_targets, VENDOR_PLAN, keys={"group": groups.select("id")})


def trace_requests(
    tables: Tables, vendor_numbers: DataFrame, scopes: Sequence[Scope]
) -> PurgeLineage:
    """Build the purge lineage of one key list across scopes in a single pass, tagged with a 1-based ``request_no``."""
    targets = resolve_targets_per_scope(tables, vendor_numbers, scopes).rows
    flagged_targets = filter_flag(targets, GROUP_DELETE_FLAG)
    seed_sources = {
        "target": (targets, "covid"),
        "mailing": (targets, "mailingaddress_id"),
        "designated": (targets, "designatedaddress_id"),
        "group": (flagged_targets, "covgid"),
        "target_service": (flagged_targets, "monitorservice_id"),
    }
    seeds = {
        name: df.selectExpr(f"{column} AS {KEY}", "request_no")
        for name, (df, column) in seed_sources.items()
    }
    return PurgeLineage(tables, VENDOR_PLAN, seeds)


def purge_requests(
    tables: Tables, vendor_numbers: DataFrame, scopes: Sequence[Scope]
) -> ChangeSet:
    """Purge one key list across several scopes in a single pass. A row is deleted if any request would delete it.

    Requests are numbered from 1 and each is evaluated against the original input. Per ``request_no`` and
    ``table_name``, the report gives ``rows_matched`` and ``rows_deleted``, the subset that no earlier request matches.
    """
    lineage = trace_requests(tables, vendor_numbers, scopes)
    first_request = "min(request_no) OVER (PARTITION BY row_id, table_name)"
    counts = lineage.removals().selectExpr(
        "request_no",
        "table_name",
        "row_count AS rows_matched",
        f"if(request_no = {first_request}, row_count, 0) AS rows_deleted",
    )
    requests = create_literal_df(
        tables.spark, [(i + 1,) for i in range(len(scopes))], {"request_no": "int"}
    )
    request_table_pairs = requests.withColumn(
        "table_name", F.explode(F.lit(list(DATA_TABLES)))
    )
    report = sum_by(["request_no", "table_name"], request_table_pairs, counts)
    return ChangeSet(report, lineage.next_state().only(*DATA_TABLES))
