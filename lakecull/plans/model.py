"""Data model for purge plans. Conditions are SQL strings, so a plan can be declared without a Spark session."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import Column

from lakecull.functions.columns import as_column, as_names
from lakecull.functions.text import cast_key


class Mode(str, Enum):
    """The table state that a rule's keys are resolved against."""

    SNAPSHOT = "snapshot"
    """Resolve keys against the original input, regardless of what other rules delete."""
    SEQUENTIAL = "sequential"
    """Resolve keys against the output of earlier stages, like statements run one by one on a database."""


@dataclass(frozen=True)
class Reference:
    """A foreign key column referencing a parent table. ``text_key`` means the ids are stored as strings."""

    table: str
    column: str
    parent: str
    text_key: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "table", self.table.lower())
        object.__setattr__(self, "parent", self.parent.lower())

    def value(self) -> Column:
        return cast_key(self.column) if self.text_key else as_column(self.column)


@dataclass(frozen=True)
class Hop:
    """A key lookup that selects ``yields`` from the rows of ``table`` matching ``where`` and the key set ``among``.

    A row matches the key set if any ``via`` column holds one of its keys. Without ``among``, only ``where`` applies.
    ``text_key`` means the selected values are numbers stored as strings.
    """

    table: str
    yields: str
    via: str | tuple[str, ...] = ()
    among: str | None = None
    where: str | None = None
    text_key: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "via", as_names(self.via))

    def value(self) -> Column:
        return cast_key(self.yields) if self.text_key else as_column(self.yields)


@dataclass(frozen=True)
class KeySet:
    """The union of the keys from ``hops`` and the key sets named in ``includes``.

    A ``fixed`` set is resolved against the original input in both modes. A key is excluded from the set while any row
    that survives the purge references it through one of the ``guards``.
    """

    hops: Hop | tuple[Hop, ...] = ()
    includes: tuple[str, ...] = ()
    fixed: bool = False
    guards: tuple[Reference, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "hops",
            (self.hops,) if isinstance(self.hops, Hop) else tuple(self.hops),
        )

    @property
    def sources(self) -> list[str]:
        """The names of the key sets that this one is derived from."""
        return [*self.includes, *(hop.among for hop in self.hops if hop.among)]


@dataclass(frozen=True)
class Turn:
    """One execution of a rule in a stage, optionally narrowed by a different key set or an extra condition.

    A ``late`` turn resolves its keys after the rest of its stage has run.
    """

    stage: int
    keys: str | None = None
    where: str | None = None
    late: bool = False


@dataclass(frozen=True)
class Rule:
    """Delete the rows of ``table`` that match ``where`` and whose ``column`` is in the key set ``keys``.

    If ``clears`` names a column, it is set to null and the rows are kept. ``name`` defaults to ``column``. A rule
    without ``turns`` runs as its own stage.
    """

    table: str
    column: str
    keys: str
    turns: Turn | tuple[Turn, ...] = ()
    name: str = ""
    where: str | None = None
    clears: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "table", self.table.lower())
        object.__setattr__(self, "name", self.name or self.column)
        object.__setattr__(
            self,
            "turns",
            (self.turns,) if isinstance(self.turns, Turn) else tuple(self.turns),
        )

    def during(self, turn: Turn) -> Rule:
        """Return a copy of this rule restricted to a single turn."""
        where = (
            " AND ".join(
                f"({condition})" for condition in (self.where, turn.where) if condition
            )
            or None
        )
        return replace(
            self,
            keys=turn.keys or self.keys,
            where=where,
            turns=Turn(turn.stage, late=turn.late),
        )


@dataclass(frozen=True)
class Plan:
    """Named key sets and an ordered list of rules. A row is attributed to the first rule that deletes it.

    ``row_ids`` maps a table to a column, if it has one, whose value is shared only by duplicate rows. It never changes
    the result, but avoids shuffles when key sets are too large to broadcast.
    """

    key_sets: Mapping[str, KeySet]
    rules: tuple[Rule, ...]
    row_ids: Mapping[str, str] = field(default_factory=dict)

    @property
    def tables(self) -> list[str]:
        """The tables that the rules modify."""
        return list(dict.fromkeys(rule.table for rule in self.rules))

    def with_key_sets(self, **key_sets: KeySet) -> Plan:
        """Return a copy of this plan with the given key sets added or replaced."""
        return replace(self, key_sets={**self.key_sets, **key_sets})

    def with_guards(self, **guards: tuple[Reference, ...]) -> Plan:
        """Return a copy of this plan with the given guards on the named key sets."""
        return self.with_key_sets(
            **{
                name: replace(self.key_sets[name], guards=refs)
                for name, refs in guards.items()
            }
        )

    def with_rules(self, rules: Iterable[Rule]) -> Plan:
        """Return a copy of this plan with its rules replaced."""
        return replace(self, rules=tuple(rules))

    def retaining(self, *tables: str) -> Plan:
        """Return a copy of this plan without the rules for the given tables."""
        retained_tables = {table.lower() for table in tables}
        return self.with_rules(
            rule for rule in self.rules if rule.table not in retained_tables
        )

    def staged(self, *stages: int) -> Plan:
        """Return a plan with one rule per turn in execution order, limited to ``stages`` if any are given."""
        staged_rules = [
            rule.during(turn)
            for position, rule in enumerate(self.rules, start=1)
            for turn in rule.turns or [Turn(position)]
            if not stages or turn.stage in stages
        ]
        return self.with_rules(
            sorted(
                staged_rules, key=lambda rule: (rule.turns[0].stage, rule.turns[0].late)
            )
        )

    def key_columns(self, table: str) -> list[str]:
        """Return the columns of ``table`` that may be used as join keys."""
        hops = [
            hop
            for key_set in self.key_sets.values()
            for hop in key_set.hops
            if hop.table.lower() == table
        ]
        rule_columns = [rule.column for rule in self.rules if rule.table == table]
        return [
            *filter(None, [self.row_ids.get(table)]),
            *rule_columns,
            *(column for hop in hops for column in hop.via),
        ]

    def needed_sets(self) -> list[str]:
        """Return the names of this plan's key sets that its rules depend on, directly or transitively."""
        required = []
        pending = [rule.keys for rule in self.rules]
        while pending:
            if (name := pending.pop()) in self.key_sets and name not in required:
                required.append(name)
                pending += self.prerequisites(name)
        return required

    def prerequisites(self, name: str) -> list[str]:
        """Return the key sets to resolve before ``name``: its sources and those used by rules on its guard tables."""
        key_set = self.key_sets[name]
        guard_tables = {guard.table.lower() for guard in key_set.guards}
        return [
            *key_set.sources,
            *(rule.keys for rule in self.rules if rule.table in guard_tables),
        ]
