"""Match the rows of one table against multiple key sets at once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.functions.columns import quoted
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze, union_materialized
from lakecull.operators.keys import KEY
from lakecull.operators.lookup import KeyProfile, lookup, mark_matches, needs_shuffle


@dataclass(frozen=True)
class MatchCondition:
    """Matches rows whose ``column`` is in ``keys`` and that satisfy the optional SQL predicate ``where``."""

    column: str
    keys: Materialized
    where: str | None = None


def with_first_match(
    df: DataFrame,
    matches: Mapping[int, MatchCondition],
    output_column: str,
    row_id: str | None = None,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Add a column with the lowest id of the match conditions that each row satisfies, or null if there are none.

    Small key sets are broadcast and need no shuffle. Multiple large sets would each shuffle the whole table, so they
    are first aggregated into one result per key using only key columns; the full rows are then shuffled once. This
    requires either ``row_id``, a column that is unique except for duplicate rows, or conditions on a single column.
    If provided, ``profile`` must cover that column and all match columns.
    """
    profile = profile or KeyProfile(
        df, filter(None, [row_id, *(match.column for match in matches.values())])
    )
    direct_matches = dict(matches)
    shuffle_matches = {
        match_id: match
        for match_id, match in matches.items()
        if needs_shuffle(df, match.keys, {match.column: KEY})
    }
    result_exprs = {}
    if len(shuffle_matches) > 1 and (
        combined := _combine_matches(df, shuffle_matches, row_id, profile)
    ):
        join_column, results_df = combined
        first_matches = freeze(
            results_df.groupBy(KEY).agg(F.min("number").alias("_verdict"))
        )
        df = lookup(df, first_matches, {join_column: KEY}, hot=profile.of(join_column))
        result_exprs["_verdict"] = "_verdict"
        direct_matches = {
            match_id: match
            for match_id, match in matches.items()
            if match_id not in shuffle_matches
        }
    for match_id, match in direct_matches.items():
        flag_column = f"_hit_{match_id}"
        df = mark_matches(
            df, match.keys, {match.column: KEY}, flag_column, profile.of(match.column)
        )
        result_exprs[flag_column] = (
            f"CASE WHEN {flag_column} AND ({match.where or 'true'}) THEN {match_id} END"
        )
    first_match_expr = f"least(int(NULL), {', '.join(result_exprs.values()) or 'NULL'})"
    return df.withColumn(output_column, F.expr(first_match_expr)).drop(*result_exprs)


def _combine_matches(
    df: DataFrame,
    matches: Mapping[int, MatchCondition],
    row_id: str | None,
    profile: KeyProfile,
) -> tuple[str, DataFrame] | None:
    """Return a join column that resolves all conditions and the match ids per value, or None if there is no such column."""
    columns = {match.column.lower() for match in matches.values()}
    if len(columns) == 1 and not any(match.where for match in matches.values()):
        tagged_dfs = (
            match.keys.rows.selectExpr(KEY, f"{match_id} AS number")
            for match_id, match in matches.items()
        )
        return columns.pop(), union_all(tagged_dfs)
    if row_id is None:
        return None
    set_ids, key_sets = tag_key_sets(matches)
    probe_df = build_probe_rows(df, row_id, matches, set_ids)
    hot_key_provider = profile.of(*(match.column for match in matches.values()))
    return row_id, lookup(
        probe_df, key_sets, [KEY, "set_no"], "semi", hot_key_provider
    ).selectExpr(f"row_id AS {KEY}", "number")


def tag_key_sets(
    matches: Mapping[int, MatchCondition],
) -> tuple[dict[int, int], Materialized]:
    """Return a mapping from match id to ``set_no``, and the union of the distinct key sets tagged with ``set_no``."""
    key_sets = list({id(match.keys): match.keys for match in matches.values()}.values())
    positions = {id(keys): set_id for set_id, keys in enumerate(key_sets)}
    tagged_keys = union_materialized(
        [
            keys.select("*", f"{set_id} AS set_no")
            for set_id, keys in enumerate(key_sets)
        ]
    )
    return {
        match_id: positions[id(match.keys)] for match_id, match in matches.items()
    }, tagged_keys


def build_probe_rows(
    df: DataFrame,
    row_id: str,
    matches: Mapping[int, MatchCondition],
    set_ids: Mapping[int, int],
) -> DataFrame:
    """Explode each row into one probe row (``row_id``, ``key``, ``set_no``, ``number``) per condition it could match."""
    struct_exprs = ", ".join(
        f"struct(CASE WHEN {match.where or 'true'} THEN {quoted(match.column)} END AS {KEY},"
        f" {set_ids[match_id]} AS set_no, {match_id} AS number)"
        for match_id, match in matches.items()
    )
    return df.selectExpr(
        f"{quoted(row_id)} AS row_id", f"inline(array({struct_exprs}))"
    ).where(f"{KEY} IS NOT NULL")
