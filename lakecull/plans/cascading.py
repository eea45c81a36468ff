"""Generate a cascading delete plan from foreign keys."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from lakecull.errors import PlanError
from lakecull.plans.model import Hop, KeySet, Plan, Reference, Rule


def build_cascade_plan(
    references: Sequence[Reference],
    roots: Mapping[str, str],
    id_columns: Mapping[str, str] | None = None,
) -> Plan:
    """Build a plan that deletes all descendants of the root rows, children before parents.

    ``roots`` maps each root table to the name of the key set holding its ids; the root rows themselves are kept. A
    table's id column is ``id`` unless overridden in ``id_columns``. Cyclic references have no fixed depth and raise
    ``PlanError``; use ``compute_cascade_closure`` for those.
    """
    key_sets: dict[str, KeySet] = {}
    parent_tables = {reference.parent for reference in references}

    def iter_descendant_rules(path: tuple[str, ...], set_name: str) -> Iterator[Rule]:
        for reference in (ref for ref in references if ref.parent == path[-1]):
            table, column = reference.table, reference.column
            if table in path:
                raise PlanError(
                    f"references form a cycle: {' -> '.join([*path, table])}"
                )
            if table in parent_tables:
                child_set_name = f"{set_name}-{table}-{column}"
                key_sets[child_set_name] = KeySet(
                    Hop(
                        table,
                        (id_columns or {}).get(table, "id"),
                        via=column,
                        among=set_name,
                    )
                )
                yield from iter_descendant_rules((*path, table), child_set_name)
            yield Rule(table, column, set_name)

    rules = tuple(
        rule
        for table, set_name in roots.items()
        for rule in iter_descendant_rules((table.lower(),), set_name)
    )
    return Plan(key_sets, rules)
