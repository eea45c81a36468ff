"""Resolve a plan's key sets. Each is materialized on first use, and independent sets are resolved concurrently."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import LazyCache, run_concurrently
from lakecull.functions.columns import as_column, explode_distinct
from lakecull.operators.filters import filter_scope
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.keys import (
    KEY,
    count_surviving_references,
    explode_keys,
    union_keys,
)
from lakecull.operators.lookup import KeyProfile, lookup
from lakecull.operators.verdicts import RuleResults
from lakecull.plans.model import Hop, Plan
from lakecull.sources.tables import Tables

VIA = "_via"

# Materializes a key set, given its name and a function that computes it. A durable checkpointer may skip the function.
Checkpointer = Callable[[str, Callable[[], DataFrame]], Materialized]


def keep_in_scratch(name: str, make: Callable[[], DataFrame]) -> Materialized:
    """Checkpoint a key set in scratch storage, for keys that are not needed after the run."""
    return freeze(make())


def get_hop_pairs(tables: Tables, hop: Hop) -> DataFrame:
    """Return the output ``key`` of each row in a hop, paired with each of the row's join key values (``_via``)."""
    df = filter_scope(tables[hop.table], hop.where)
    return df.select(hop.value().alias(KEY), _via_column(hop)).where(
        f"{KEY} IS NOT NULL AND {VIA} IS NOT NULL"
    )


def _via_column(hop: Hop) -> Column:
    return (
        explode_distinct(*hop.via) if len(hop.via) > 1 else as_column(hop.via[0])
    ).alias(VIA)


def _hop_signature(hop: Hop) -> str:
    """Return a cache key shared by hops that match the same rows, regardless of their output column."""
    return repr(replace(hop, yields="", text_key=False))


def build_key_profiles(tables: Tables, plan: Plan) -> Mapping[str, KeyProfile]:
    """Build one lazy hot key profile per table, shared by all of the plan's joins on that table."""

    def build_profile(table: str) -> KeyProfile:
        return KeyProfile(
            tables[table],
            (
                name
                for name in plan.key_columns(table)
                if tables.has_column(table, name)
            ),
        )

    return LazyCache(
        tables.spark, {table: partial(build_profile, table) for table in tables}
    )


class KeySetResolver(LazyCache[Materialized]):
    """Resolve a plan's key sets against one snapshot of the tables.

    Sets in ``overrides`` are used as is. Sets in ``earlier`` are resolved and then unioned with their earlier keys.
    """

    def __init__(
        self,
        tables: Tables,
        plan: Plan,
        overrides: Mapping[str, Callable[[], Materialized]] | None = None,
        earlier: Mapping[str, Materialized] | None = None,
        keeper: Checkpointer = keep_in_scratch,
        profiles: Mapping[str, KeyProfile] | None = None,
    ):
        loaders = {
            name: partial(keeper, name, partial(self._keys, name))
            for name in plan.key_sets
        }
        super().__init__(tables.spark, {**loaders, **(overrides or {})})
        self.profiles = profiles or build_key_profiles(tables, plan)
        self._tables = tables
        self._plan = plan
        self._earlier = earlier or {}
        guarded_sets = [
            name for name, key_set in plan.key_sets.items() if key_set.guards
        ]
        self._unguarded = LazyCache(
            self.spark,
            {name: partial(self._freeze_candidates, name) for name in guarded_sets},
        )
        hop_groups = defaultdict(list)
        for hop in (
            hop
            for name in plan.needed_sets()
            for hop in plan.key_sets[name].hops
            if hop.among
        ):
            hop_groups[_hop_signature(hop)].append(hop)
        shared_loaders = {
            signature: partial(self._freeze_reached, hops)
            for signature, hops in hop_groups.items()
            if len(hops) > 1
        }
        self._reached = LazyCache(self.spark, shared_loaders)

    def held_back(self) -> DataFrame:
        """Return the keys excluded by guards as ``key_set``, ``key_id`` and ``guard`` (the guard column names)."""
        self.fetch(*self._unguarded)
        return union_all(
            candidates.rows.join(self[name].as_side, KEY, "anti").select(
                F.lit(name).alias("key_set"),
                F.col(KEY).alias("key_id"),
                F.lit(
                    ", ".join(
                        f"{guard.table}.{guard.column}"
                        for guard in self._plan.key_sets[name].guards
                    )
                ).alias("guard"),
            )
            for name, candidates in self._unguarded.items()
        )

    def _keys(self, name: str) -> DataFrame:
        load_tables = partial(
            self._tables.fetch, *(hop.table for hop in self._plan.key_sets[name].hops)
        )
        run_concurrently(
            self.spark,
            load_tables,
            partial(self.fetch, *self._plan.prerequisites(name)),
        )
        if name not in self._unguarded:
            return self._candidates(name)
        guards = self._plan.key_sets[name].guards
        surviving_refs = (
            explode_keys(
                self._survivors(table),
                *(guard.value() for guard in guards if guard.table == table),
            )
            for table in dict.fromkeys(guard.table for guard in guards)
        )
        return (
            count_surviving_references(self._unguarded[name], union_all(surviving_refs))
            .where("holders = 0")
            .select(KEY)
        )

    def _freeze_candidates(self, name: str) -> Materialized:
        return freeze(self._candidates(name))

    def _candidates(self, name: str) -> DataFrame:
        key_set = self._plan.key_sets[name]
        key_dfs = [self._follow(hop) for hop in key_set.hops] + [
            self[included].rows for included in key_set.includes
        ]
        if name in self._earlier:
            key_dfs.append(self._earlier[name].rows)
        return union_keys(*key_dfs)

    def _follow(self, hop: Hop) -> DataFrame:
        if hop.among is None:
            return explode_keys(
                filter_scope(self._tables[hop.table], hop.where), hop.value()
            )
        if _hop_signature(hop) in self._reached:
            matched_df = self._reached[_hop_signature(hop)].rows
            if hop.yields.lower() in matched_df.columns:
                return explode_keys(matched_df, hop.value())
        return self._among(get_hop_pairs(self._reachable(hop), hop), hop)

    def _reachable(self, hop: Hop) -> Tables:
        return self._tables.narrowed(hop.table, hop.via, self[hop.among])

    def _freeze_reached(self, hops: Sequence[Hop]) -> Materialized:
        """Run the semi join shared by these hops once, and materialize their output columns."""
        df = filter_scope(self._reachable(hops[0])[hops[0].table], hops[0].where)
        output_columns = (
            as_column(name).alias(name)
            for name in sorted({hop.yields.lower() for hop in hops})
        )
        return freeze(
            self._among(
                df.select(*output_columns, _via_column(hops[0])).where(
                    f"{VIA} IS NOT NULL"
                ),
                hops[0],
            )
        )

    def _among(self, df: DataFrame, hop: Hop) -> DataFrame:
        hot_key_provider = self.profiles[hop.table.lower()].of(*hop.via)
        return lookup(df, self[hop.among], {VIA: KEY}, "semi", hot_key_provider).drop(
            VIA
        )

    def _survivors(self, table: str) -> DataFrame:
        rules = [
            (rule, self[rule.keys])
            for rule in self._plan.rules
            if rule.table == table.lower()
        ]
        row_id = self._plan.row_ids.get(table)
        return RuleResults(
            self._tables[table], dict(enumerate(rules)), row_id, self.profiles[table]
        ).survivors
