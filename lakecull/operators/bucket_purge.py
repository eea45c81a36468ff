"""Purge a bucketed snapshot without shuffling full rows, regardless of key set size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.errors import PlanError
from lakecull.functions.columns import as_column
from lakecull.operators.cascade import Purge
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import freeze
from lakecull.operators.keys import KEY
from lakecull.operators.mutations import assign
from lakecull.operators.verdicts import RULE_NO
from lakecull.sources.buckets import BucketedTable, publish_bucketed
from lakecull.sources.snapshot import Snapshot


def purge_buckets(
    tables: Mapping[str, BucketedTable], purge: Purge, destination: str
) -> Mapping[str, BucketedTable]:
    """Apply a purge to bucketed tables and publish the result as a snapshot with the same bucketing."""
    snapshot = Snapshot.begin(purge.spark, destination, purge.tables.folders())
    return publish_bucketed(
        snapshot, tables, lambda name: purge_bucketed_table(tables[name], purge, name)
    )


def purge_bucketed_table(
    bucketed_table: BucketedTable, purge: Purge, table_name: str
) -> BucketedTable:
    """Purge one table using a single join against the rule results for each bucket column value.

    The bucket column must determine each row's outcome: either the rules test no other column, or it is the table's
    row id in the plan. In the latter case, the rule results come from a scan of only the key columns.
    """
    if not (rules := purge.rules_of(table_name)):
        return bucketed_table
    column = bucketed_table.column.lower()
    cleared_cols = {
        rule_no: rule.clears for rule_no, (rule, _) in rules.items() if rule.clears
    }
    if column in map(str.lower, cleared_cols.values()):
        raise PlanError(f"{table_name} is bucketed by {column}, which a rule clears")
    if all(
        rule.column.lower() == column and not rule.where for rule, _ in rules.values()
    ):
        matches = union_all(
            keys.rows.selectExpr(KEY, f"{rule_no} AS {RULE_NO}")
            for rule_no, (_, keys) in rules.items()
        )
    elif purge.plan.row_ids.get(table_name) == column:
        matches = purge.verdicts[table_name].affected.select(
            as_column(column).alias(KEY), RULE_NO
        )
    else:
        raise PlanError(
            f"{table_name} is bucketed by {column}, but rows that share it may fare differently"
        )

    flags = {
        f"_clears_{rule_no}": F.col(RULE_NO) == rule_no for rule_no in cleared_cols
    }
    flags["_removed"] = ~F.col(RULE_NO).isin(list(cleared_cols))
    flags_by_key = freeze(
        matches.groupBy(KEY).agg(
            *(F.bool_or(flag).alias(name) for name, flag in flags.items())
        )
    )

    def apply_flags(df: DataFrame) -> DataFrame:
        for rule_no, name in cleared_cols.items():
            df = assign(df, F.col(f"_clears_{rule_no}"), {name: F.lit(None)})
        return df.where("_removed IS NOT TRUE").drop(*flags)

    return bucketed_table.lookup(flags_by_key).transform(apply_flags)
