"""Validate a plan before any data is read."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from graphlib import CycleError, TopologicalSorter

from pyspark.errors import AnalysisException

from lakecull.errors import PlanError
from lakecull.plans.model import Plan
from lakecull.sources.tables import Tables


def validate_plan(
    plan: Plan, tables: Tables, provided_sets: Collection[str] = ()
) -> None:
    """Raise ``PlanError`` if any table, column, condition or key set that the rules depend on is invalid.

    ``provided_sets`` names the key sets that the caller supplies.
    """
    if not plan.rules:
        raise PlanError("the plan has no rules")
    usages = list(_iter_table_usages(plan, _get_required_key_sets(plan, provided_sets)))
    for table, _, _ in usages:
        if table not in tables:
            raise PlanError(f"unknown table {table}")
    tables.fetch(*(table for table, _, _ in usages))
    for table, columns, condition in usages:
        existing_columns = {column.lower() for column in tables[table].columns}
        for column in filter(None, columns):
            if column.lower() not in existing_columns:
                raise PlanError(f"unknown column {table}.{column}")
        if condition:
            try:
                tables[table].where(condition)
            except AnalysisException as error:
                raise PlanError(
                    f"condition {condition!r} does not fit table {table}"
                ) from error


def _get_required_key_sets(plan: Plan, provided_sets: Collection[str]) -> list[str]:
    dependencies: dict[str, list[str]] = {}
    pending = [rule.keys for rule in plan.rules]
    while pending:
        name = pending.pop()
        if name in dependencies or name in provided_sets:
            continue
        if name not in plan.key_sets:
            raise PlanError(f"unknown key set {name}")
        dependencies[name] = plan.prerequisites(name)
        pending += dependencies[name]
    try:
        TopologicalSorter(dependencies).prepare()
    except CycleError as error:
        raise PlanError(
            f"key sets depend on each other: {' -> '.join(error.args[1])}"
        ) from error
    return list(dependencies)


def _iter_table_usages(
    plan: Plan, set_names: Collection[str]
) -> Iterator[tuple[str, tuple[str | None, ...], str | None]]:
    """Yield ``(table, columns, condition)`` for each rule, and for each hop and guard of the named key sets."""
    for rule in plan.rules:
        yield rule.table, (rule.column, rule.clears), rule.where
    for name in set_names:
        key_set = plan.key_sets[name]
        if not key_set.hops and not key_set.includes:
            raise PlanError(
                f"key set {name} has no source, and no keys were given for it"
            )
        for hop in key_set.hops:
            if bool(hop.via) != bool(hop.among):
                raise PlanError(
                    f"a hop of key set {name} needs both via and among, or neither"
                )
            yield hop.table, (hop.yields, *hop.via), hop.where
        for guard in key_set.guards:
            yield guard.table, (guard.column,), None
