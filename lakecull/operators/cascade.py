"""The general purge operator: apply a plan to any set of related tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import LazyCache, for_each
from lakecull.functions.columns import choice_at, quoted
from lakecull.operators.frozen import Materialized, union_materialized
from lakecull.operators.key_sets import Checkpointer, KeySetResolver, keep_in_scratch
from lakecull.operators.keys import Keys, freeze_keys
from lakecull.operators.verdicts import RULE_NO, StoredRuleResults, RuleResults
from lakecull.plans.model import Mode, Plan
from lakecull.plans.validation import validate_plan
from lakecull.sources.snapshot import Snapshot
from lakecull.sources.tables import Tables

RULE_NAME = "_rule_name"

_AFTER_RULE = "-after-rule-"


class Purge:
    """A plan applied to tables. The input is not modified: surviving and removed rows are DataFrames derived from it.

    Rules are numbered from 1 in the order of ``plan.rules``. Key sets are resolved lazily.
    """

    def __init__(
        self,
        tables: Tables,
        plan: Plan,
        keys: KeySetResolver,
        keys_per_rule: Sequence[KeySetResolver] | None = None,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.plan = plan
        self.keys = keys
        self.rules = dict(enumerate(plan.rules, start=1))
        self._keys_per_rule = dict(
            zip(self.rules, keys_per_rule or [keys] * len(self.rules))
        )
        self.verdicts = LazyCache(
            self.spark, {table: partial(self.judge, table) for table in tables}
        )

    def keys_of(self, rule_no: int) -> Materialized:
        """Return the key set that a rule matches against."""
        return self._keys_per_rule[rule_no][self.rules[rule_no].keys]

    def rules_of(self, table: str) -> dict[int, tuple[Rule, Materialized]]:
        """Return a table's rules and their key sets, by rule number."""
        keys = for_each(
            self.spark,
            (rule_no for rule_no, rule in self.rules.items() if rule.table == table),
            self.keys_of,
        )
        return {rule_no: (self.rules[rule_no], keys[rule_no]) for rule_no in keys}

    def judge(self, table: str, df: DataFrame | None = None) -> RuleResults:
        """Evaluate a table's rules on the full table, or on ``df`` if given. ``df`` may have extra columns."""
        rules = self.rules_of(table)
        df = self.tables[table] if df is None else df
        return RuleResults(
            df, rules, self.plan.row_ids.get(table), self.keys.profiles[table]
        )

    def freeze_keys(self) -> None:
        """Eagerly materialize the key set of every rule."""
        for_each(self.spark, self.rules, self.keys_of)

    def changed(self) -> dict[str, RuleResults]:
        """Return the rule results for each table that has rules."""
        return dict(zip(self.plan.tables, self.verdicts.fetch(*self.plan.tables)))

    def survivors(self, table: str) -> DataFrame:
        """Return a table's rows after the purge."""
        return self.verdicts[table.lower()].survivors

    def removed(self, table: str) -> DataFrame:
        """Return the rows removed from a table, tagged with the matching rule in ``_rule_no`` and ``_rule_name``."""
        rule_names = ["", *(rule.name for rule in self.plan.rules)]
        return self.verdicts[table.lower()].removed.withColumn(
            RULE_NAME, choice_at(RULE_NO, rule_names)
        )

    def removed_keys(self) -> dict[str, DataFrame]:
        """Return the ids of the removed rows, by table."""
        return {
            name: results.removed.select(quoted(self.tables.id_column(name)))
            for name, results in self.changed().items()
        }

    def removes_whole_ids(self, table: str) -> bool:
        """Return whether rows that share an id are always removed or kept together. Not guaranteed for link tables."""
        id_column = self.tables.id_column(table).lower()
        delete_rules = [
            rule for rule in self.plan.rules if rule.table == table and not rule.clears
        ]
        matches_id_only = all(
            rule.column.lower() == id_column and not rule.where for rule in delete_rules
        )
        return matches_id_only or self.plan.row_ids.get(table) == id_column

    def next_state(self) -> Tables:
        """Return all tables with the purge applied."""
        return self.tables.updated(
            {table: partial(self.survivors, table) for table in self.plan.tables}
        )

    def changed_tables(self) -> Tables:
        """Return only the tables that have rules, with the purge applied."""
        return self.next_state().only(*self.plan.tables)

    def written_to(
        self,
        snapshot: Snapshot,
        table_names: Collection[str],
        recorded: Sequence[str] | None = (),
        sized: Sequence[str] = (),
    ) -> Purge:
        """Return a copy of this purge that lazily writes the given tables to a snapshot and reads them back from it.

        A single pass writes a table's surviving rows and, separately, the id and ``recorded`` columns of its affected
        rows (all columns if ``recorded`` is None). For the binary columns in ``sized``, the length is recorded as
        digits. Reports can then use the result without re-evaluating the rules.
        """

        def write_results(table: str) -> StoredRuleResults:
            requested = {
                name.lower()
                for name in (self.tables.id_column(table), *(recorded or ()), *sized)
            }
            columns = [
                name
                for name in self.tables[table].columns
                if recorded is None or name.lower() in requested
            ]
            surviving_df, affected_df = snapshot.write_judged(
                table,
                lambda: self.verdicts[table].outcomes(columns, sized),
                RULE_NO,
                columns,
            )
            delete_rule_nos = [
                rule_no for rule_no, rule in self.rules.items() if not rule.clears
            ]
            return StoredRuleResults(
                surviving_df,
                affected_df.where(F.col(RULE_NO).isin(delete_rule_nos)),
                affected_df,
            )

        purge = copy(self)
        to_write = set(table_names) & set(self.plan.tables)
        factories = {
            table: partial(
                write_results if table in to_write else self.verdicts.get, table
            )
            for table in self.tables
        }
        purge.verdicts = LazyCache(self.spark, factories)
        return purge

    def publish(
        self,
        destination: str,
        recorded: Sequence[str] | None = (),
        sized: Sequence[str] = (),
    ) -> Purge:
        """Publish the tables that have rules as a new snapshot and return a purge backed by it (see ``written_to``)."""
        snapshot = Snapshot.begin(self.spark, destination, self.tables.folders())
        purge = self.written_to(snapshot, self.plan.tables, recorded, sized)
        snapshot.publish(purge.changed_tables())
        return purge


def cascade_purge(
    tables: Mapping[str, DataFrame],
    plan: Plan,
    mode: Mode | str = Mode.SNAPSHOT,
    keys: Mapping[str, Keys] | None = None,
    retain: Sequence[str] = (),
    earlier: Mapping[str, Materialized] | None = None,
    keeper: Checkpointer = keep_in_scratch,
) -> Purge:
    """Apply a purge plan. In either mode, each table is rewritten once regardless of how many rules it has.

    Args:
        tables: input tables by case-insensitive name.
        plan: key sets and rules; an invalid plan is rejected before any data is read.
        mode: whether key sets are resolved against the input or the output of earlier stages.
        keys: caller-supplied key sets, which override any definition in the plan.
        retain: tables to leave unchanged.
        earlier: keys from a previous run, merged into the key sets of the same name.
        keeper: checkpointer used to materialize key sets.
    """
    tables, mode = Tables.of(tables), Mode(mode)
    plan = (plan if mode is Mode.SNAPSHOT else plan.staged()).retaining(*retain)
    overrides = {
        name: partial(freeze_keys, values) for name, values in (keys or {}).items()
    }
    validate_plan(plan, tables, overrides)
    resolver = KeySetResolver(tables, plan, overrides, earlier, keeper)
    if mode is Mode.SNAPSHOT:
        return Purge(tables, plan, resolver)

    fixed = {
        name: partial(resolver.__getitem__, name)
        for name in resolver
        if name in overrides or plan.key_sets[name].fixed
    }
    keys_per_rule: list[KeySetResolver] = []
    for _, stage_rules in groupby(plan.rules, key=lambda rule: rule.turns):
        rules_done = len(keys_per_rule)
        stage_input = Purge(
            tables, plan.with_rules(plan.rules[:rules_done]), resolver, keys_per_rule
        ).next_state()
        stage_resolver = KeySetResolver(
            stage_input,
            plan,
            fixed,
            earlier,
            partial(_checkpoint_key_set, keeper, rules_done),
            resolver.profiles,
        )
        keys_per_rule += [stage_resolver for _ in stage_rules]
    return Purge(tables, plan, resolver, keys_per_rule)


def _checkpoint_key_set(
    keeper: Checkpointer, rules_done: int, name: str, make: Callable[[], DataFrame]
) -> Materialized:
    """Checkpoint a key set under a stage-specific name, since a later stage may resolve it again."""
    return keeper(f"{name}{_AFTER_RULE}{rules_done}", make)


def group_by_set_name(
    checkpoints: Mapping[str, Materialized],
) -> dict[str, Materialized]:
    """Union the checkpoints of each key set. A set resolved in several stages may contain duplicate keys."""
    parts_by_set: dict[str, list[Materialized]] = {}
    for name, keys in checkpoints.items():
        parts_by_set.setdefault(name.partition(_AFTER_RULE)[0], []).append(keys)
    return {name: union_materialized(parts) for name, parts in parts_by_set.items()}
