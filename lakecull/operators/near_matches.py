"""Find pairs of strings at edit distance 1 without a cross join."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import semi_join
from lakecull.operators.keys import KEY, Keys, freeze_keys
from lakecull.operators.lookup import lookup

# Two deletion variants join on the deleted position; a variant and a full string join on one of these sentinel values.
_LONGER_SIDE_MARKERS = {"left": -1, "right": -2}


def find_one_edit_pairs(left: Keys, right: Keys) -> DataFrame:
    """Return distinct (``left_text``, ``right_text``) pairs that differ by one inserted, deleted or replaced code point.

    Such strings become equal after deleting a character from one of them, or from both at the same position. Joining
    on the hashes of these deletion variants yields each true pair once, plus any hash collisions, which an exact
    comparison then filters out. The cost is linear in the length of the strings.
    """
    spark = (left.rows if isinstance(left, Materialized) else left).sparkSession
    left, right = run_concurrently(
        spark, partial(freeze_keys, left), partial(freeze_keys, right)
    )
    left_variants, right_variants = run_concurrently(
        spark,
        partial(_hash_deletion_variants, left, right, "left"),
        partial(_hash_deletion_variants, right, left, "right"),
    )
    pairs_df = freeze(
        lookup(right_variants.rows, left_variants, ["form", "edit"], "inner").drop(
            "form", "edit"
        )
    ).rows
    for side, texts in (("left", left), ("right", right)):
        texts_by_hash = texts.select(
            f"xxhash64({KEY}) AS {side}_hash", f"{KEY} AS {side}_text"
        )
        pairs_df = lookup(pairs_df, texts_by_hash, f"{side}_hash", "inner")
    variant_exprs = (
        f"left({side}_text, {side}_gap - 1) || substr({side}_text, {side}_gap + 1)"
        for side in _LONGER_SIDE_MARKERS
    )
    return pairs_df.where(
        f"left_text <> right_text AND {' = '.join(variant_exprs)}"
    ).select("left_text", "right_text")


def _hash_deletion_variants(
    texts: Materialized, others: Materialized, side: str
) -> Materialized:
    """Return the hash (``form``) of each string with the character at ``gap`` deleted; gap 0 is the full string.

    A variant's hash is the XOR of its (character, position) hashes, so all variants of a string can be derived from
    two running XORs: one with the original positions, and one with the positions shifted left by one.
    """
    candidate_lengths_df = others.rows.selectExpr(
        f"explode(sequence(length({KEY}) - 1, length({KEY}) + 1))"
    )
    candidates_df = semi_join(
        texts.rows.withColumn("size", F.length(KEY)), "size", candidate_lengths_df
    )
    hashed_texts_df = candidates_df.selectExpr(
        f"xxhash64({KEY}) AS hash", KEY
    ).repartition("hash")
    chars_df = hashed_texts_df.selectExpr(
        "hash", f"posexplode_outer(regexp_extract_all({KEY}, '(?s).', 0)) AS (at, it)"
    )

    ordered_window = "PARTITION BY hash ORDER BY at"
    running_window = f"{ordered_window} ROWS UNBOUNDED PRECEDING"
    full_window = "PARTITION BY hash"
    char_hash = "if(it IS NULL, 0L, xxhash64(it, at))"
    shifted_char_hash = "xxhash64(it, at - 1)"
    prefix_hash = f"bit_xor({char_hash}) OVER ({running_window}) ^ {char_hash}"
    suffix_hash = f"bit_xor({shifted_char_hash}) OVER ({full_window}) ^ bit_xor({shifted_char_hash}) OVER ({running_window})"
    variant_hashes_df = chars_df.selectExpr(
        "hash",
        "at + 1 AS gap",
        f"{prefix_hash} ^ {suffix_hash} AS shortened",
        f"bit_xor({char_hash}) OVER ({full_window}) AS whole",
        # Deleting any character in a run of identical characters produces the same variant.
        f"NOT it <=> lag(it) OVER ({ordered_window}) AS starts_run",
    )
    (other_side_marker,) = (
        marker for name, marker in _LONGER_SIDE_MARKERS.items() if name != side
    )
    stack_expr = f"""stack(3, shortened, gap, gap, shortened, if(starts_run, {_LONGER_SIDE_MARKERS[side]}, NULL), gap,
        whole, if(coalesce(gap, 1) = 1, {other_side_marker}, NULL), 0) AS (form, edit, {side}_gap)"""
    return freeze(
        variant_hashes_df.selectExpr(f"hash AS {side}_hash", stack_expr).where(
            "edit IS NOT NULL"
        )
    )
