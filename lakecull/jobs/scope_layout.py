"""Cluster the vendor table for data skipping in purges by tenant, time or both, and measure the rows scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.functions.times import month_label, timestamp_literal
from lakecull.jobs.request import Scope
from lakecull.operators.frames import union_all
from lakecull.plans.registry import VENDOR
from lakecull.sources.clustered import ClusteredTable, ValueRange, cluster_table


def cluster_vendors(
    vendors_df: DataFrame, destination: str, num_blocks: int = 64
) -> ClusteredTable:
    """Write the vendor table Z-ordered by tenant and creation time."""
    return cluster_table(
        VENDOR, vendors_df, ("client_id", "createtime"), num_blocks, destination
    )


def scope_to_spans(scope: Scope) -> dict[str, ValueRange]:
    """Convert a purge scope to per-column value ranges for reading a clustered table."""
    time_range = ValueRange(
        timestamp_literal(scope.after), timestamp_literal(scope.before), "()"
    )
    return {"client_id": ValueRange.only(scope.tenant), "createtime": time_range}


def measure_scope_reads(vendors: ClusteredTable, scope: Scope) -> DataFrame:
    """Report the rows matched and rows scanned for each tenant, each month and the given purge scope."""
    checksum = F.expr("coalesce(sum(cast(id AS decimal(38, 0))), 0)")
    agg_exprs = F.count("*").alias("rows_matched"), checksum.alias("matched_id_sum")
    tenants_df = (
        vendors.rows.where("client_id IS NOT NULL").groupBy("client_id").agg(*agg_exprs)
    )
    month_start = F.trunc(F.col("createtime").cast("date"), "month").alias("month")
    months_df = (
        vendors.rows.where("createtime IS NOT NULL")
        .groupBy(month_start)
        .agg(*agg_exprs)
    )
    month_range = ValueRange(
        *(F.add_months("month", offset).cast("timestamp_ntz") for offset in (0, 1)),
        "[)",
    )
    scope_types = {
        "tenant": (
            tenants_df,
            {"client_id": ValueRange.only(F.col("client_id"))},
            F.col("client_id"),
        ),
        "month": (months_df, {"createtime": month_range}, month_label("month")),
        "purge": (
            vendors.read(scope_to_spans(scope)).agg(*agg_exprs),
            scope_to_spans(scope),
            F.lit(scope.tenant),
        ),
    }
    return union_all(
        vendors.with_rows_read(totals_df, ranges)
        .withColumns(
            {"scope_type": F.lit(scope_type), "scope_value": scope_value.cast("string")}
        )
        .select(
            "scope_type", "scope_value", "rows_matched", "matched_id_sum", "rows_read"
        )
        for scope_type, (totals_df, ranges, scope_value) in scope_types.items()
    )
