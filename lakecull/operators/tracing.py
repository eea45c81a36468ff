"""Run a plan with labelled keys to trace lineage from seed keys to removed rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import LazyCache
from lakecull.functions.columns import choice_at
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import anti_join
from lakecull.operators.key_sets import VIA, get_hop_pairs
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import lookup
from lakecull.operators.matching import MatchCondition, build_probe_rows, tag_key_sets
from lakecull.plans.model import Plan
from lakecull.plans.validation import validate_plan
from lakecull.sources.tables import Tables


class PurgeLineage:
    """A snapshot-mode purge in which every key carries the labels of the seed keys it was derived from.

    ``seeds`` holds the plan's initial key sets, each with a ``key`` column and the same label columns. All labels are
    propagated together, so the number of table scans does not depend on the number of labels. Rows with the same id
    must be either all removed or all retained. Guards and set-null rules are not applied.
    """

    def __init__(self, tables: Tables, plan: Plan, seeds: Mapping[str, DataFrame]):
        self._tables, self._seeds = tables, seeds
        self._plan = plan.with_rules(rule for rule in plan.rules if not rule.clears)
        validate_plan(self._plan, tables, seeds)
        self._keys = LazyCache(
            tables.spark,
            {name: partial(self._look_up, name) for name in {*plan.key_sets, *seeds}},
        )
        self._key_sets, self._hits = self._match()

    def _look_up(self, name: str) -> Materialized:
        if name in self._seeds:
            return freeze(self._seeds[name].where(f"{KEY} IS NOT NULL").distinct())
        key_set = self._plan.key_sets[name]
        self._keys.fetch(*key_set.sources)
        key_dfs = [self._keys[included_name].rows for included_name in key_set.includes]
        for hop in key_set.hops:
            key_dfs.append(
                lookup(
                    get_hop_pairs(self._tables, hop),
                    self._keys[hop.among],
                    {VIA: KEY},
                    "inner",
                ).drop(VIA)
            )
        return freeze(union_all(key_dfs).distinct())

    def _match(self) -> tuple[Materialized, Materialized]:
        """Return all labelled keys, and each removed id with its matching keys and row count.

        Rows are counted before labels are joined, to avoid a many-to-many join on keys with many rows and labels.
        """
        rules = self._plan.rules
        rule_keys = self._keys.fetch(*(rule.keys for rule in rules))
        conditions = dict(
            enumerate(
                MatchCondition(rule.column, keys, rule.where)
                for rule, keys in zip(rules, rule_keys)
            )
        )
        set_numbers, key_sets = tag_key_sets(conditions)
        probes = union_all(
            build_probe_rows(
                self._tables[table],
                self._tables.id_column(table),
                {rule_no: conditions[rule_no] for rule_no in self._rule_numbers(table)},
                set_numbers,
            )
            for table in self._plan.tables
        )
        matched_df = lookup(
            probes, key_sets.select(KEY, "set_no").distinct(), [KEY, "set_no"], "semi"
        )
        return key_sets, freeze(
            matched_df.groupBy("row_id", KEY, "set_no", "number").count()
        )

    def _rule_numbers(self, table: str) -> list[int]:
        return [
            rule_no
            for rule_no, rule in enumerate(self._plan.rules)
            if rule.table == table
        ]

    def removals(self) -> DataFrame:
        """Return the removed ``row_count`` per ``table_name``, ``row_id`` and originating seed label."""
        label_columns = self._key_sets.rows.drop(KEY, "set_no").columns
        table_name = choice_at(
            "number", [rule.table for rule in self._plan.rules]
        ).alias("table_name")
        lineage_df = lookup(self._hits.rows, self._key_sets, [KEY, "set_no"], "inner")
        return lineage_df.groupBy(table_name, "row_id", *label_columns).agg(
            F.max("count").alias("row_count")
        )

    def next_state(self) -> Tables:
        """Return all tables, excluding the rows removed for any label."""

        def get_retained_rows(table: str) -> DataFrame:
            removed_ids = self._hits.where(
                F.col("number").isin(self._rule_numbers(table))
            ).select(f"row_id AS {KEY}")
            return anti_join(
                self._tables[table], self._tables.id_column(table), removed_ids
            )

        return self._tables.updated(
            {table: partial(get_retained_rows, table) for table in self._plan.tables}
        )
