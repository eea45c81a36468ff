"""Apply a purge in place to the source database that the tables were exported from."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column, choice_at
from lakecull.operators.cascade import Purge
from lakecull.operators.dependencies import RemovalGraph, is_link_table
from lakecull.operators.frames import create_literal_df, union_all, sum_by
from lakecull.operators.frozen import freeze
from lakecull.operators.keys import KEY, number_rows
from lakecull.operators.verdicts import RULE_NO
from lakecull.plans.model import Reference
from lakecull.sources.database import (
    ConnectionFactory,
    create_batch_log,
    run_batches,
    build_statement_prefix,
    with_id_list,
)
from lakecull.sources.snapshot import Snapshot

_TOTALS_SCHEMA = {
    "table_name": "string",
    "rows_deleted": "bigint",
    "references_cleared": "bigint",
}

# (SQL statement prefix up to the id list, target table)
_Action = tuple[str, str]


def plan_statements(
    purge: Purge,
    references: Sequence[Reference],
    cut: Sequence[Reference] | None,
    batch_size: int = 1000,
    hold_referenced: bool = False,
) -> DataFrame:
    """Build a purge's SQL statements, with at most ``batch_size`` ids each. Order within a ``step`` does not matter.

    Step 0 deletes from link tables and nullifies foreign keys: those in ``cut``, those that form a cycle among deleted
    rows, and those the plan clears on retained rows. Each later step deletes one dependency level, children first.
    With ``hold_referenced``, rows that retained rows still depend on are kept to satisfy foreign key constraints.
    If ``cut`` is None, the references that require the fewest updates are chosen.
    """
    removal_graph = RemovalGraph.of(purge, references)
    if hold_referenced:
        removal_graph = removal_graph.without_held()
    cut = removal_graph.choose_cut() if cut is None else cut
    nullify_plan, delete_plan = _plan_ordered_actions(purge, removal_graph, cut)
    first_step_plans = [nullify_plan, *_plan_unordered_actions(purge, references)]
    actions = sorted(
        {action for plan in (*first_step_plans, delete_plan) for action in plan.actions}
    )
    # Only step 0 needs deduplication: the later steps list each row once and are already materialized.
    first_step_df = freeze(
        union_all(plan.numbered_as(actions) for plan in first_step_plans).distinct()
    ).rows
    all_steps_df = union_all([first_step_df, delete_plan.numbered_as(actions)])

    # Batch adjacent ids together so that each statement touches few index pages.
    ordered_df = number_rows(
        all_steps_df, [F.col("step"), F.col("action_no"), F.desc("id")], "position"
    )
    prefix, table = (choice_at("action_no", values) for values in zip(*actions))
    batches_df = ordered_df.groupBy(
        "step", "action_no", F.expr(f"position DIV {batch_size:d}")
    ).agg(
        F.concat_ws("-", F.lit(uuid4().hex), F.min("position").cast("string")).alias(
            "batch_id"
        ),
        with_id_list(prefix, F.sort_array(F.collect_list("id"), asc=False)).alias(
            "statement"
        ),
    )
    is_delete = prefix.startswith("DELETE").alias("deletes")
    return batches_df.select(
        "step", table.alias("table_name"), is_delete, "batch_id", "statement"
    )


class _ActionPlan(NamedTuple):
    """Rows of ``step``, ``action_no`` and ``id``. Indexing into ``actions`` avoids sorting SQL text with every id."""

    rows: DataFrame
    actions: Sequence[_Action]

    def numbered_as(self, all_actions: Sequence[_Action]) -> DataFrame:
        """Return the rows with ``action_no`` remapped to the action's index in ``all_actions``."""
        return self.rows.withColumn(
            "action_no",
            choice_at(
                "action_no", [all_actions.index(action) for action in self.actions]
            ),
        )


def _build_action_plan(
    df: DataFrame,
    step: int | Column,
    actions: Sequence[_Action],
    action_no: int | Column,
    id_column: str,
) -> _ActionPlan:
    return _ActionPlan(
        df.select(F.lit(step), F.lit(action_no), as_column(id_column)).toDF(
            "step", "action_no", "id"
        ),
        actions,
    )


def _plan_ordered_actions(
    purge: Purge, removal_graph: RemovalGraph, cut: Sequence[Reference]
) -> tuple[_ActionPlan, _ActionPlan]:
    """Plan the updates that break reference cycles, followed by deletes by id in dependency order."""
    graph = removal_graph.graph
    cycles = removal_graph.cycle_links(cut)
    id_column = purge.tables.id_column
    nullify_actions = [
        (
            build_statement_prefix(ref.table, id_column(ref.table), clears=ref.column),
            ref.table,
        )
        for ref in graph.references
    ]
    delete_actions = [
        (build_statement_prefix(table, id_column(table)), table)
        for table in graph.table_names
    ]
    delete_order_df = removal_graph.waves(cut, cycles, cycles_cut=True)
    return (
        _build_action_plan(
            union_all([removal_graph.links(cut), cycles.rows]),
            0,
            nullify_actions,
            F.col("reference_no"),
            "row_id",
        ),
        _build_action_plan(
            delete_order_df,
            F.col("wave_no"),
            delete_actions,
            F.col("table_no"),
            "row_id",
        ),
    )


def _plan_unordered_actions(
    purge: Purge, references: Sequence[Reference]
) -> Iterator[_ActionPlan]:
    """Plan actions with no prerequisites: nullify columns on retained rows and delete link rows by either foreign key."""
    for rule_no, rule in purge.rules.items():
        table_changes = purge.verdicts[rule.table]
        id_column = purge.tables.id_column(rule.table)
        if rule.clears:
            action = (
                build_statement_prefix(rule.table, id_column, clears=rule.clears),
                rule.table,
            )
            yield _build_action_plan(
                table_changes.cleared_by(rule_no), 0, [action], 0, id_column
            )
        elif is_link_table(purge, references, rule.table):
            action = (
                build_statement_prefix(rule.table, rule.column, where=rule.where),
                rule.table,
            )
            yield _build_action_plan(
                table_changes.removed.where(F.col(RULE_NO) == rule_no),
                0,
                [action],
                0,
                rule.column,
            )


def _compute_purge_digest(purge: Purge) -> str:
    """Compute a fingerprint of a purge from its rules and a checksum of each rule's keys."""
    purge.freeze_keys()
    checksum_sql = f"sum(cast(xxhash64({KEY}) AS decimal(38, 0))) AS checksum"
    checksums_df = union_all(
        purge.keys_of(rule_no).rows.selectExpr(f"{rule_no} AS rule_no", checksum_sql)
        for rule_no in purge.rules
    )
    rule_checksums = [
        (purge.rules[rule_no], checksum)
        for rule_no, checksum in sorted(checksums_df.collect())
    ]
    return hashlib.sha256(repr(rule_checksums).encode()).hexdigest()


def apply_purge_to_database(
    purge: Purge,
    references: Sequence[Reference],
    cut: Sequence[Reference] | None,
    connect: ConnectionFactory,
    folder: str,
    connections: int = 8,
    batch_size: int = 1000,
    hold_referenced: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Execute ``plan_statements`` step by step and report ``rows_deleted`` and ``references_cleared`` per table.

    The statements are saved to ``folder`` first. With ``resume``, the job reloads them, runs only the batches that
    the database has not yet committed, and reports totals for the whole run. Resuming with different rules or keys
    is rejected.
    """
    parameters = {"batch_size": batch_size, "hold_referenced": hold_referenced}
    snapshot = Snapshot.begin(
        purge.spark,
        folder,
        purge.tables.folders(),
        {**parameters, "purge": _compute_purge_digest(purge)},
        resume,
    )
    statements_df = snapshot.keep(
        "reports",
        "statements",
        partial(plan_statements, purge, references, cut, **parameters),
    ).rows

    create_batch_log(connect)
    count_dfs = [
        create_literal_df(
            purge.spark, [(table, 0, 0) for table in purge.plan.tables], _TOTALS_SCHEMA
        )
    ]
    for (step,) in sorted(statements_df.select("step").distinct().collect()):
        results_df = freeze(
            run_batches(
                statements_df.where(F.col("step") == step), connect, connections
            )
        ).rows
        step_counts_df = results_df.selectExpr(
            "table_name",
            "if(deletes, rows_affected, 0)",
            "if(deletes, 0, rows_affected)",
        )
        count_dfs.append(step_counts_df.toDF(*_TOTALS_SCHEMA))
    return sum_by(["table_name"], union_all(count_dfs))
