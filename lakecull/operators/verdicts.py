"""Apply all rules for one table in a single pass over it."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import as_column, quoted
from lakecull.operators.frozen import Materialized
from lakecull.operators.lookup import KeyProfile
from lakecull.operators.matching import MatchCondition, with_first_match
from lakecull.operators.mutations import assign
from lakecull.plans.model import Rule

RULE_NO = "_rule_no"


class StoredRuleResults(NamedTuple):
    """``RuleResults`` read back from a table's written output."""

    survivors: DataFrame
    removed: DataFrame
    affected: DataFrame


class RuleResults:
    """The row-level results of applying numbered rules, each with its key set, to a table."""

    def __init__(
        self,
        rows: DataFrame,
        rules: Mapping[int, tuple[Rule, Materialized]],
        row_id: str | None,
        profile: KeyProfile,
    ):
        self._names, self._profile = rows.columns, profile
        self._columns = [quoted(name) for name in rows.columns]
        self._matches = {
            rule_no: MatchCondition(rule.column, keys, rule.where)
            for rule_no, (rule, keys) in rules.items()
        }
        self._cleared: dict[int, str] = {}
        rows = rows.withColumn(RULE_NO, F.expr("cast(NULL AS int)"))
        # Consecutive delete rules are evaluated together; a set-null rule changes the input to later rules.
        for set_null_rule_no, rule_numbers in groupby(
            rules, key=lambda rule_no: rule_no if rules[rule_no][0].clears else None
        ):
            rows = self._test(rows, list(rule_numbers), row_id)
            if set_null_rule_no is None:
                rows = rows.withColumn(RULE_NO, F.expr(f"coalesce({RULE_NO}, _match)"))
            else:
                rows = self._clear(
                    rows, set_null_rule_no, rules[set_null_rule_no][0].clears
                )
        self._rows = rows

    def _test(
        self, rows: DataFrame, rule_numbers: Sequence[int], row_id: str | None
    ) -> DataFrame:
        """Set ``_match`` to the first matching rule number, reusing results for repeated conditions to avoid a join."""
        reusable = {
            rule_no: prior_rule_no
            for rule_no in rule_numbers
            for prior_rule_no in self._cleared
            if self._repeats(rule_no, prior_rule_no)
        }
        new_conditions = {
            rule_no: self._matches[rule_no]
            for rule_no in rule_numbers
            if rule_no not in reusable
        }
        rows = with_first_match(rows, new_conditions, "_match", row_id, self._profile)
        for rule_no, prior_rule_no in reusable.items():
            rows = rows.withColumn(
                "_match",
                F.expr(
                    f"least(_match, nvl2(_cleared_by_{prior_rule_no}, {rule_no}, NULL))"
                ),
            )
        return rows

    def _repeats(self, rule_no: int, prior_rule_no: int) -> bool:
        current = self._matches[rule_no]
        prior = self._matches[prior_rule_no]
        is_unmodified = current.column.lower() not in map(
            str.lower, self._cleared.values()
        )
        return (
            is_unmodified
            and current.column == prior.column
            and current.keys is prior.keys
            and not (current.where or prior.where)
        )

    def _clear(self, rows: DataFrame, rule_no: int, column: str) -> DataFrame:
        self._cleared[rule_no] = column
        cleared_by = F.expr(f"CASE WHEN {RULE_NO} IS NULL THEN _match END")
        rows = rows.withColumns(
            {
                f"_cleared_by_{rule_no}": cleared_by,
                f"_before_{rule_no}": as_column(column),
            }
        )
        return assign(
            rows, F.expr(f"_cleared_by_{rule_no} IS NOT NULL"), {column: F.lit(None)}
        )

    @property
    def survivors(self) -> DataFrame:
        """The rows retained after all rules are applied."""
        return self._rows.where(f"{RULE_NO} IS NULL").selectExpr(*self._columns)

    def cleared_by(self, rule_no: int) -> DataFrame:
        """Return the retained rows in which the given rule set its column to null."""
        return self._rows.where(
            f"{RULE_NO} IS NULL AND _cleared_by_{rule_no} IS NOT NULL"
        ).selectExpr(*self._columns)

    @property
    def removed(self) -> DataFrame:
        """The removed rows with their original values, and the number of the rule that removed each in ``_rule_no``."""
        return (
            self._as_input()
            .where(f"{RULE_NO} IS NOT NULL")
            .selectExpr(*self._columns, RULE_NO)
        )

    @property
    def affected(self) -> DataFrame:
        """Like ``removed``, but with one row for each delete or set-null rule applied to an input row."""
        if not self._cleared:
            return self.removed
        rule_no_exprs = ", ".join(
            [*(f"_cleared_by_{rule_no}" for rule_no in self._cleared), RULE_NO]
        )
        exploded = self._as_input().selectExpr(
            *self._columns, f"explode(array({rule_no_exprs})) AS {RULE_NO}"
        )
        return exploded.where(f"{RULE_NO} IS NOT NULL")

    def outcomes(
        self,
        recorded_columns: Collection[str] | None = None,
        length_only_columns: Collection[str] = (),
    ) -> DataFrame:
        """Return ``survivors``, tagged with rule number 0, and ``affected`` rows in a single pass.

        Affected rows keep values only for ``recorded_columns``. In those rows, ``length_only_columns``, which must be
        binary, hold their length as decimal digits instead of their content.
        """
        rule_no_exprs = ", ".join(
            [
                *(f"_cleared_by_{rule_no}" for rule_no in self._cleared),
                f"coalesce({RULE_NO}, 0)",
            ]
        )
        rows = self._rows.withColumn(
            RULE_NO,
            F.expr(
                f"explode(array({rule_no_exprs}))" if self._cleared else rule_no_exprs
            ),
        )
        backup_columns = self._originals()

        def build_output_expr(name: str) -> str:
            original_expr = (
                backup_columns.get(name.lower(), quoted(name))
                if recorded_columns is None or name in recorded_columns
                else "NULL"
            )
            if name.lower() in map(str.lower, length_only_columns):
                original_expr = f"binary(string(length({original_expr})))"
            return (
                f"if({RULE_NO} = 0, {quoted(name)}, {original_expr}) AS {quoted(name)}"
            )

        return rows.where(f"{RULE_NO} IS NOT NULL").selectExpr(
            *map(build_output_expr, self._names), RULE_NO
        )

    def _originals(self) -> dict[str, str]:
        """Map each nullified column to the backup column that holds its original value."""
        return {
            column.lower(): f"_before_{rule_no}"
            for rule_no, column in reversed(self._cleared.items())
        }

    def _as_input(self) -> DataFrame:
        original_values = {
            column: F.col(backup_column)
            for column, backup_column in self._originals().items()
        }
        return (
            assign(self._rows, F.lit(True), original_values)
            if original_values
            else self._rows
        )
