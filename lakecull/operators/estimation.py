"""Count the rows a purge would delete with a single scan and a single join of each table.

The dry run reads a table once for every key set derived from it, and again to evaluate its rules. Here one scan does
both. Each row is exploded into one probe per non-null key column, and all probes are joined to all key sets at once.
Most rows are counted during the scan. Only their derived keys are materialized, along with the key columns of
unresolved rows: those that a second rule may also delete, and those that depend on a key set from their own table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecull.concurrency import LazyCache, for_each
from lakecull.functions.columns import as_column
from lakecull.operators.frames import create_literal_df, union_all
from lakecull.operators.frozen import (
    Materialized,
    freeze,
    row_size_expr,
    union_materialized,
)
from lakecull.operators.key_sets import KeySetResolver
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import lookup, mark_matches
from lakecull.plans.model import Plan
from lakecull.plans.validation import validate_plan
from lakecull.sources.tables import Tables


def estimate_impact(
    tables: Tables, plan: Plan, table_names: Sequence[str]
) -> DataFrame:
    """Return ``rows_before`` and ``estimated_deleted`` for each named table, for a purge in snapshot mode.

    Every row is scanned, so rare deletions and hot keys are fully counted, and a row matched by several rules counts
    once. Rules that clear a column are ignored, so the count is exact unless a later rule tests a cleared column.
    """
    validate_plan(plan, tables)
    sets_by_table = _assign_key_sets_to_tables(plan, table_names)

    def get_key_set(table: str, name: str) -> Materialized:
        return scans[table].key_set(name)

    def scan_table(table: str) -> _TableScan:
        requires_shuffle = not all(seed.broadcastable for seed in keys.fetch(*seeds))
        return _TableScan(
            tables, plan, keys, table, sets_by_table[table], requires_shuffle
        )

    seeds = {
        name for name in plan.needed_sets() if not plan.prerequisites(name)
    }.difference(*sets_by_table.values())
    keys = KeySetResolver(
        tables,
        plan,
        {
            name: partial(get_key_set, table, name)
            for table in table_names
            for name in sets_by_table[table]
        },
    )
    scans = LazyCache(
        tables.spark, {table: partial(scan_table, table) for table in table_names}
    )
    counts = for_each(
        tables.spark,
        table_names,
        lambda table: (table, scans[table].size, scans[table].lost()),
    )
    schema = {
        "table_name": "string",
        "rows_before": "bigint",
        "estimated_deleted": "bigint",
    }
    return create_literal_df(tables.spark, list(counts.values()), schema)


def _assign_key_sets_to_tables(
    plan: Plan, table_names: Sequence[str]
) -> dict[str, list[str]]:
    """Map each table to the key sets its scan builds, assigning none if that would create a dependency cycle."""
    dependencies = {name: plan.prerequisites(name) for name in plan.needed_sets()}
    sets_by_table = {}
    for table in table_names:
        output_sets = [
            name
            for name in plan.needed_sets()
            if {hop.table.lower() for hop in plan.key_sets[name].hops} == {table}
            and not plan.key_sets[name].guards
        ]
        rule_sets = [
            rule.keys
            for rule in plan.rules
            if rule.table == table and rule.keys not in output_sets
        ]
        input_sets = [
            *rule_sets,
            *(source for name in output_sets for source in plan.key_sets[name].sources),
        ]
        candidate_graph = {
            **dependencies,
            **dict.fromkeys(output_sets, [(table,)]),
            (table,): input_sets,
        }
        try:
            TopologicalSorter(candidate_graph).prepare()
            dependencies, sets_by_table[table] = candidate_graph, output_sets
        except CycleError:
            sets_by_table[table] = []
    return sets_by_table


class _MembershipTest(NamedTuple):
    """A test of whether a column's value is in any of the given key sets."""

    column: str
    sets: tuple[str, ...]


class _TableScan:
    """A scan of one table that builds the key sets named in ``output_sets``.

    ``requires_shuffle`` means that even the plan's seed key sets are too large to broadcast. The table is then sampled
    for hot keys eagerly, while its upstream scans are still running.
    """

    def __init__(
        self,
        tables: Tables,
        plan: Plan,
        keys: KeySetResolver,
        table: str,
        output_sets: Sequence[str],
        requires_shuffle: bool,
    ):
        self._plan = plan
        self._keys = keys
        self._profile = keys.profiles[table]
        hops = [(name, hop) for name in output_sets for hop in plan.key_sets[name].hops]
        self._hops = {f"key_{index}": named_hop for index, named_hop in enumerate(hops)}

        # Rules that differ only in their key sets share a value column, which is null unless their condition holds.
        rule_groups = defaultdict(list)
        for rule in plan.rules:
            if rule.table == table and not rule.clears:
                rule_groups[rule.column, rule.where, rule.keys in output_sets].append(
                    rule.keys
                )
        self._direct: dict[str, _MembershipTest] = {}
        self._waiting: dict[str, _MembershipTest] = {}
        columns = {
            key: F.when(F.expr(hop.where or "true"), hop.value())
            for key, (_, hop) in self._hops.items()
        }
        for index, ((column, condition, is_deferred), set_names) in enumerate(
            rule_groups.items()
        ):
            (self._waiting if is_deferred else self._direct)[f"value_{index}"] = (
                _MembershipTest(column, tuple(set_names))
            )
            columns[f"value_{index}"] = F.when(
                F.expr(condition or "true"), as_column(column)
            )
        self._values = [*self._direct, *self._waiting]

        hop_tests = (
            _MembershipTest(via, (hop.among,)) for _, hop in hops for via in hop.via
        )
        self._tests = {
            test: test_id
            for test_id, test in enumerate(
                dict.fromkeys([*self._direct.values(), *hop_tests])
            )
        }
        columns |= {
            f"probe_{test_id}": as_column(test.column)
            for test, test_id in self._tests.items()
        }
        projected_df = tables[table].select(
            *(value.alias(name) for name, value in columns.items())
        )
        if requires_shuffle and self._tests:
            self._profile.of(*(test.column for test in self._tests))()
        self._kept, self.size, self._certain = self._run(
            self._joined(self._probes(projected_df))
        )

    def key_set(self, name: str) -> Materialized:
        """Return a key set built by this scan, with size bounds based only on that set's keys."""
        df, metrics = self._kept.rows, self._kept.measures
        hop_keys = [
            Materialized(
                df.selectExpr(f"{key} AS {KEY}"),
                metrics[key],
                metrics[f"{key}_size"] or 0,
            )
            for key, (set_name, _) in self._hops.items()
            if set_name == name
        ]
        included_keys = self._keys.fetch(*self._plan.key_sets[name].includes)
        return _deduplicate_keys(
            union_materialized([*hop_keys, *included_keys]).where(f"{KEY} IS NOT NULL")
        )

    def lost(self) -> int:
        """Count rows to delete. Unresolved rows with equal values match the same rules, so any match counts them all."""
        if self._kept is None or not self._kept.measures["open"]:
            return self._certain
        df = self._kept.rows
        test_ids = range(len(self._tests) + len(self._waiting))
        matches = [df.where("reason IS NOT NULL").select(*self._values, "reason")]
        for test_id, (value_col, test) in enumerate(
            self._waiting.items(), start=len(self._tests)
        ):
            deferred_df = df.where(f"waits AND {value_col} IS NOT NULL").selectExpr(
                *self._values, f"{test_id} AS reason"
            )
            matches.append(
                lookup(
                    deferred_df,
                    self._union(test.sets),
                    {value_col: KEY},
                    "semi",
                    self._profile.of(test.column),
                )
            )
        row_count = F.expr(
            f"array_max(array({', '.join(f'count_if(reason = {i})' for i in test_ids)})) AS copies"
        )
        return self._certain + (
            union_all(matches)
            .groupBy(*self._values)
            .agg(row_count)
            .agg(F.sum("copies"))
            .first()[0]
            or 0
        )

    def _union(self, set_names: Sequence[str]) -> Materialized:
        key_sets = self._keys.fetch(*set_names)
        return (
            _deduplicate_keys(union_materialized(key_sets))
            if len(key_sets) > 1
            else key_sets[0]
        )

    def _probes(self, df: DataFrame) -> DataFrame:
        """Explode each row into one probe per ``test`` with a non-null column (at least one). ``leads`` flags the first."""
        test_id_exprs = [
            f"nvl2(probe_{test_id}, {test_id}, NULL)"
            for test_id in self._tests.values()
        ]
        first_test_sql = f"coalesce({', '.join([*test_id_exprs, '0'])})"
        test_ids_sql = (
            f"explode(array(if({first_test_sql} = 0, 0, NULL), {', '.join(test_id_exprs[1:])}))"
            if test_id_exprs[1:]
            else "0"
        )
        probes = df.selectExpr("*", f"{test_ids_sql} AS test").where("test IS NOT NULL")
        return probes.selectExpr(
            "*", f"test = {first_test_sql} AS leads", "false AS hit"
        )

    def _joined(self, probes: DataFrame) -> DataFrame:
        """Set ``hit`` where a probe passes its membership test. Only keys of different types need separate joins."""
        self._keys.fetch(*(name for test in self._tests for name in test.sets))
        lookup_keys = {
            set_names: self._union(set_names)
            for set_names in dict.fromkeys(test.sets for test in self._tests)
        }
        tags = {set_names: tag for tag, set_names in enumerate(lookup_keys)}
        tests_by_types = defaultdict(dict)
        for test, test_id in self._tests.items():
            key_types = (
                probes.schema[f"probe_{test_id}"].dataType,
                lookup_keys[test.sets].rows.schema[KEY].dataType,
            )
            tests_by_types[key_types][test_id] = test.sets
        for sets_by_test in tests_by_types.values():
            tagged_keys = [
                lookup_keys[set_names].select(KEY, f"{tags[set_names]} AS tag")
                for set_names in dict.fromkeys(sets_by_test.values())
            ]
            probes = probes.selectExpr(
                "*",
                f"{_case_by_test_expr((test_id, f'probe_{test_id}') for test_id in sets_by_test)} AS {KEY}",
                f"{_case_by_test_expr((test_id, tags[set_names]) for test_id, set_names in sets_by_test.items())} AS tag",
            )
            hot_keys = self._profile.of(
                *(
                    test.column
                    for test, test_id in self._tests.items()
                    if test_id in sets_by_test
                )
            )
            marked_df = mark_matches(
                probes,
                union_materialized(tagged_keys),
                [KEY, "tag"] if tagged_keys[1:] else KEY,
                "found",
                hot_keys,
            )
            probes = marked_df.selectExpr(
                f"* EXCEPT ({KEY}, tag, found, hit)", "hit OR found AS hit"
            )
        return probes

    def _run(self, probes: DataFrame) -> tuple[Materialized | None, int, int]:
        """Return any materialized rows, the table's row count, and the count of deleted rows with one non-null value."""
        match_conditions = (
            f"test = {self._tests[test]} AND {value_col} IS NOT NULL"
            for value_col, test in self._direct.items()
        )
        is_deleted = f"hit AND {_or_expr(match_conditions)}"
        has_multiple_values = (
            " + ".join(
                ["0", *(f"int({value_col} IS NOT NULL)" for value_col in self._values)]
            )
            + " > 1"
        )
        totals = F.expr("count_if(leads) AS size"), F.expr(
            f"count_if({is_deleted} AND NOT {has_multiple_values}) AS certain"
        )
        if not self._hops and not self._waiting and len(self._direct) < 2:
            return None, *probes.agg(*totals).first()

        key_exprs = []
        for key, (_, hop) in self._hops.items():
            hop_matches = _or_expr(
                f"hit AND test = {self._tests[via, (hop.among,)]}" for via in hop.via
            )
            key_exprs.append(
                f"if({hop_matches if hop.among else 'leads'}, {key}, NULL) AS {key}"
            )
        observation = Observation()
        is_unresolved = "reason IS NOT NULL OR waits"
        df = probes.observe(observation, *totals).selectExpr(
            *key_exprs,
            *self._values,
            f"if({is_deleted} AND {has_multiple_values}, test, NULL) AS reason",
            f"leads AND {_or_expr(f'{value_col} IS NOT NULL' for value_col in self._waiting)} AS waits",
        )
        metrics = {"open": F.count_if(F.expr(is_unresolved))}
        for key in self._hops:
            size_sql = (
                f"sum(nvl2({key}, {row_size_expr(StructType([df.schema[key]]))}, 0))"
            )
            metrics |= {key: F.count(key), f"{key}_size": F.expr(size_sql)}
        # Always keep the first probe. Spark would prune a scan with an always-false filter, losing the observed totals.
        keep_conditions = [
            is_unresolved,
            *(f"{key} IS NOT NULL" for key in self._hops),
            "monotonically_increasing_id() = 0",
        ]
        return (
            freeze(df.where(_or_expr(keep_conditions)), **metrics),
            observation.get["size"],
            observation.get["certain"],
        )


def _deduplicate_keys(keys: Materialized) -> Materialized:
    """Deduplicate keys. Broadcastable keys fit in one partition, so they are coalesced to avoid a shuffle."""
    return (
        replace(keys, rows=keys.rows.coalesce(1)) if keys.broadcastable else keys
    ).distinct()


def _or_expr(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def _case_by_test_expr(branches: Iterable[tuple[int, object]]) -> str:
    return f"CASE test {' '.join(f'WHEN {test_id} THEN {value}' for test_id, value in branches)} END"
