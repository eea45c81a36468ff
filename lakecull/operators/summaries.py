"""Summary reports for a purge. Each summary is one Spark query, however many tables and rules it covers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column, choice_at, quoted
from lakecull.operators.cascade import Purge
from lakecull.operators.frames import create_literal_df, union_all, sum_by
from lakecull.operators.verdicts import RULE_NO
from lakecull.sources.tables import Tables

NO_KIND = "none"


def select_with_table_name(table: str, df: DataFrame, *expressions: str) -> DataFrame:
    """Select a literal ``table_name`` column followed by the given SQL expressions."""
    return df.select(F.lit(table).alias("table_name"), *map(F.expr, expressions))


def _kind_expr(df: DataFrame, column: str) -> str:
    has_column = column.lower() in (name.lower() for name in df.columns)
    return f"{quoted(column)} AS kind" if has_column else f"'{NO_KIND}' AS kind"


def _row_id_expr(tables: Tables, table: str) -> str:
    return f"{quoted(tables.id_column(table))} AS row_id"


def count_and_checksum_exprs(
    tables: Tables, table: str, columns: Sequence[str] | None = None
) -> tuple[str, str]:
    """Return SQL expressions for a table's row count and a checksum summing ``columns`` (default: the id column)."""
    terms = (
        f"coalesce(try_cast({quoted(col)} AS decimal(38, 0)), 0)"
        for col in columns or [tables.id_column(table)]
    )
    checksum = f"sum({' + '.join(terms)})"
    return "count(*) AS rows_after", f"{checksum} AS surviving_id_sum"


def _value_for_rule(rule_no_column: str, values: list) -> Column:
    return choice_at(as_column(rule_no_column) - 1, values)


def impact_report(purge: Purge) -> DataFrame:
    """Build the dry-run report: ``rule_no``, ``table_name``, ``rule_name`` and ``rows_affected``, including zeros."""
    all_rules = create_literal_df(
        purge.spark, [(rule_no,) for rule_no in purge.rules], {"rule_no": "int"}
    )
    affected_df = union_all(
        results.affected.selectExpr(f"{RULE_NO} AS rule_no", "1 AS rows_affected")
        for results in purge.changed().values()
    )
    return sum_by(["rule_no"], all_rules, affected_df).select(
        "rule_no",
        _value_for_rule("rule_no", [rule.table for rule in purge.plan.rules]).alias(
            "table_name"
        ),
        _value_for_rule("rule_no", [rule.name for rule in purge.plan.rules]).alias(
            "rule_name"
        ),
        "rows_affected",
    )


def summarize_by_rule(purge: Purge) -> DataFrame:
    """Return ``rows_deleted`` by each rule and ``rows_left`` after it, with its ``rule_no`` and ``table_name``."""
    table_sizes = union_all(
        select_with_table_name(table, purge.tables[table], "count(*) AS size")
        for table in purge.plan.tables
    )
    is_delete_rule = _value_for_rule(
        "rule_no", [int(not rule.clears) for rule in purge.plan.rules]
    )
    counts = impact_report(purge).withColumn(
        "rows_deleted", F.col("rows_affected") * is_delete_rule
    )
    return counts.join(table_sizes, "table_name").selectExpr(
        "rule_no",
        "table_name",
        "rows_deleted",
        "size - sum(rows_deleted) OVER (PARTITION BY table_name ORDER BY rule_no) AS rows_left",
    )


def get_all_ids(tables: Tables) -> DataFrame:
    """Return the ``table_name`` and ``row_id`` of every row."""
    return union_all(
        select_with_table_name(name, df, _row_id_expr(tables, name))
        for name, df in tables.items()
    )


def summarize_removed_ids(purge: Purge) -> DataFrame:
    """Return the ``row_count`` for each ``table_name`` and removed ``row_id``."""
    removed_df = union_all(
        select_with_table_name(name, results.removed, _row_id_expr(purge.tables, name))
        for name, results in purge.changed().items()
    )
    return removed_df.groupBy("table_name", "row_id").agg(
        F.count("*").alias("row_count")
    )


def summarize_changed_ids(purge: Purge) -> DataFrame:
    """Like ``summarize_removed_ids``, with a ``change_type``: ``detached`` (column set to null) or ``deleted``."""
    change_type = _value_for_rule(
        RULE_NO, ["detached" if rule.clears else "deleted" for rule in purge.plan.rules]
    )
    affected_df = union_all(
        select_with_table_name(
            name, results.affected, _row_id_expr(purge.tables, name), RULE_NO
        )
        for name, results in purge.changed().items()
    )
    return affected_df.groupBy(
        "table_name", "row_id", change_type.alias("change_type")
    ).agg(F.count("*").alias("row_count"))


def summarize_by_stage(purge: Purge, kind_column: str = "kind") -> DataFrame:
    """Return ``rows_deleted`` per ``stage_no``, ``table_name`` and ``kind`` for a purge in sequential mode."""
    stage = _value_for_rule(
        RULE_NO, [int(rule.turns[0].stage) for rule in purge.plan.rules]
    )
    removed_df = union_all(
        select_with_table_name(
            name, results.removed, _kind_expr(purge.tables[name], kind_column), RULE_NO
        )
        for name, results in purge.changed().items()
    )
    return removed_df.groupBy(stage.alias("stage_no"), "table_name", "kind").agg(
        F.count("*").alias("rows_deleted")
    )


def summarize_by_table(before: Tables, after: Tables) -> DataFrame:
    """Return before, deleted and after row counts for each table in ``after``, with its id sum as a checksum."""
    names = list(after)
    before_stats = union_all(
        select_with_table_name(name, df, "count(*) AS rows_before")
        for name, df in zip(names, before.fetch(*names))
    )
    after_stats = union_all(
        select_with_table_name(
            name, after[name], *count_and_checksum_exprs(after, name)
        )
        for name in names
    )
    return sum_by(["table_name"], before_stats, after_stats).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
        "surviving_id_sum",
    )


def summarize_purge(
    purge: Purge,
    names: Sequence[str],
    checksum_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Like ``summarize_by_table``, but uses only retained and removed rows, so the input no longer needs to exist.

    For tables listed in ``checksum_columns``, the checksum sums those columns instead of the id column.
    """
    stats = []
    for name, results in zip(names, purge.verdicts.fetch(*names)):
        stats.append(
            select_with_table_name(
                name,
                results.survivors,
                *count_and_checksum_exprs(
                    purge.tables, name, (checksum_columns or {}).get(name)
                ),
            )
        )
        stats.append(
            select_with_table_name(name, results.removed, "count(*) AS rows_deleted")
        )
    return sum_by(
        ["table_name"], union_all(stats[::2]), union_all(stats[1::2])
    ).selectExpr(
        "table_name",
        "rows_after + rows_deleted AS rows_before",
        "rows_deleted",
        "rows_after",
        "surviving_id_sum",
    )


def summarize_by_kind(tables: Tables, kind_column: str = "kind") -> DataFrame:
    """Return ``rows_after`` and the sum of ids per ``table_name`` and ``kind``."""
    return union_all(
        df.groupBy(F.expr(_kind_expr(df, kind_column)))
        .agg(*map(F.expr, count_and_checksum_exprs(tables, name)))
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
