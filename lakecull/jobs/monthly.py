"""Purge a ``vendor_child`` table partitioned by month, rewriting only the partitions with deleted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.functions.times import month_label
from lakecull.jobs.request import Request
from lakecull.operators.frozen import freeze
from lakecull.operators.matching import MatchCondition, with_first_match
from lakecull.operators.mutations import delete_any_of
from lakecull.plans.registry import VENDOR_CHILD
from lakecull.sources.versions import ReplacePartitions, Version, open_version

MONTH_COLUMN = "created_month"


def append_by_month(df: DataFrame, folder: str) -> Version:
    """Append rows to the table in ``folder``, partitioned by the month of ``createtime``."""
    change = ReplacePartitions(df, MONTH_COLUMN, month_label("createtime"))
    return open_version(df.sparkSession, folder).commit({VENDOR_CHILD: change})


def purge_months(request: Request, folder: str) -> DataFrame:
    """Delete the child rows of targets and flagged groups, and report counts for every pre-purge partition.

    A scan of three narrow columns finds the affected partitions. Only those are read in full and rewritten; the
    new version reuses the other partitions' files, and the old version stays readable throughout.
    """
    version = open_version(request.spark, folder)
    key_filters = list(
        zip(
            ("clientownedvendor_id", "vendorgroup_id"),
            request.keys.fetch("target", "group"),
        )
    )
    conditions = {
        rule_no: MatchCondition(*key_filter)
        for rule_no, key_filter in enumerate(key_filters)
    }
    marked_df = with_first_match(
        version.tables[VENDOR_CHILD], conditions, "rule", row_id="id"
    )
    counts_df = marked_df.groupBy(month_label("createtime").alias(MONTH_COLUMN)).agg(
        F.count("*").alias("rows_before"), F.count("rule").alias("rows_deleted")
    )
    report_df = counts_df.selectExpr(
        "*", "rows_before - rows_deleted AS rows_after", "rows_deleted > 0 AS rewritten"
    )
    monthly_stats = freeze(report_df)
    affected_months = {
        row[MONTH_COLUMN] for row in monthly_stats.rows.where("rewritten").collect()
    }
    if affected_months:
        retained_df = delete_any_of(
            version.partitions(VENDOR_CHILD, affected_months), key_filters, row_id="id"
        ).survivors
        version.commit(
            {
                VENDOR_CHILD: ReplacePartitions(
                    retained_df,
                    MONTH_COLUMN,
                    month_label("createtime"),
                    affected_months,
                )
            }
        )
    return monthly_stats.rows
