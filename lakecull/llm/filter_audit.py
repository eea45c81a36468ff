"""Measure the overlap between pipeline filters: what each would remove at each step, for every filter order.

The set of filters a document fails is independent of their order. The texts are therefore scanned once, each is reduced
to a failure bitmask, and documents with the same group (``part``) and mask are aggregated into one histogram cell. A
recursive CTE then builds every permutation over those cells, one filter at a time, at a cost that is independent of
corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.functions.columns import as_column
from lakecull.llm.words import WORD_PATTERN
from lakecull.operators.frames import union_all
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.lookup import lookup

# Seven filters give 5,040 permutations and at most 128 distinct masks per group.
MAX_FILTERS = 7


class TableLevelFilter(Enum):
    """A filter that cannot be evaluated on a single row in isolation."""

    COPY = "the same text has a smaller doc_id, whether or not that document is removed"


# Maps each filter's one-letter name to its failure condition.
Filters = Mapping[str, Column | TableLevelFilter]

# Each recursion level holds the prefixes of one length. ``applied`` is the bitmask of the filters in a prefix, and
# ``bit`` is the bit of the next filter.
_PREFIX_METRICS_SQL = """
WITH RECURSIVE prefixes(part, prefix, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
    SELECT part, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {parts}
    UNION ALL
    SELECT p.part, prefix || letter, applied | bit,
        aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = 0, c.documents, 0)),
        aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = bit, c.documents, 0)),
        aggregate(cells, 0L, (n, c) -> n + if(c.mask & bit > 0 AND c.mask & applied > 0, c.documents, 0)),
        aggregate(cells, 0L, (n, c) -> n + if(c.mask = bit, c.documents, 0)),
        aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = bit, c.good, 0)),
        aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = bit, c.toxic, 0))
    FROM (
        SELECT part, prefix, applied, letter, shiftleft(1, place) AS bit
        FROM prefixes LATERAL VIEW posexplode(split(:letters, '')) AS place, letter
    ) p JOIN {parts} of_part ON of_part.part = p.part
    WHERE applied & bit = 0
)
SELECT * EXCEPT (applied) FROM prefixes WHERE applied > 0
"""


def word_count_below(min_words: int) -> Column:
    """Flag a ``text`` with fewer than ``min_words`` words, split on ASCII whitespace.

    Like the other filters in this module, this treats null as the empty string.
    """
    return F.size(_words()) < min_words


def distinct_words_below(percent: int) -> Column:
    """Flag a ``text`` whose distinct word count (case-sensitive) is below the given percentage of its word count."""
    return 100 * F.size(F.array_distinct(_words())).cast("bigint") < percent * F.size(
        _words()
    ).cast("bigint")


def uppercase_above(percent: int) -> Column:
    """Flag a ``text`` in which the letters A-Z exceed the given percentage of its code points."""
    return 100 * F.regexp_count(_text_or_empty(), F.lit("[A-Z]")).cast(
        "bigint"
    ) > percent * F.length(_text_or_empty()).cast("bigint")


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Filters,
    part: str | Column = "lang",
) -> DataFrame:
    """Return filter metrics per document group (``part``), ``filter_order`` and ``step``, including zero counts.

    ``kept`` counts the group's documents remaining after the step, and ``removed`` those dropped by it. ``redundant``
    counts documents that fail the step's filter but were already removed, and ``unique_fails`` those that fail only
    that filter. ``good_lost`` and ``toxic_lost`` count removed documents for which any row in ``labels`` has
    ``quality`` or ``toxic`` equal to 1, respectively. ``shapley`` sums the filter's removals over all permutations;
    divide it by the number of permutations to get the filter's Shapley value.

    A null ``part`` or text is treated as the empty string, and a null condition passes. Repeated rows are each counted,
    and are only flagged as duplicates if their ids differ. A row with a null id has no label and is excluded from
    duplicate detection. Duplicates are detected by SHA-256. Empty input returns no rows; other columns are ignored.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or not all(
        len(name) == 1 and name.isascii() for name in filters
    ):
        raise ValueError(
            f"name between 1 and {MAX_FILTERS} filters, each by one letter"
        )
    prefix_metrics = freeze(
        _compute_prefix_metrics(
            _count_by_failure_mask(documents, labels, filters, part), "".join(filters)
        )
    )
    permutation_steps = prefix_metrics.rows.where(
        F.length("prefix") == len(filters)
    ).selectExpr(
        "part",
        "prefix AS filter_order",
        f"explode(sequence(1, {len(filters)})) AS step",
    )
    step_metrics = permutation_steps.withColumn(
        "prefix", F.left("filter_order", "step")
    ).join(prefix_metrics.as_side, ["part", "prefix"])
    return step_metrics.selectExpr(
        "* EXCEPT (prefix)",
        "sum(removed) OVER (PARTITION BY part, right(prefix, 1)) AS shapley",
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words() -> Column:
    return F.regexp_extract_all(_text_or_empty(), F.lit(WORD_PATTERN), 0)


def _count_by_failure_mask(
    documents: DataFrame, labels: DataFrame, filters: Filters, part: str | Column
) -> Materialized:
    """Return one row per ``part``, whose ``cells`` hold ``documents``, ``good`` and ``toxic`` counts per ``mask``."""
    doc_labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    masks, positive_labels = run_concurrently(
        documents.sparkSession,
        partial(_compute_failure_masks, documents, filters, part),
        partial(freeze, doc_labels.where("good OR toxic")),
    )
    count_exprs = (
        "count(*) AS documents",
        "count_if(good) AS good",
        "count_if(toxic) AS toxic",
    )
    mask_counts = (
        lookup(masks, positive_labels, "doc_id")
        .groupBy("part", "mask")
        .agg(*map(F.expr, count_exprs))
    )
    return freeze(
        mask_counts.groupBy("part").agg(
            F.expr("collect_list(struct(mask, documents, good, toxic)) AS cells")
        )
    )


def _compute_failure_masks(
    documents: DataFrame, filters: Filters, part: str | Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``mask``, with one bit set for every filter the row fails."""
    filter_bits = [
        (1 << index, condition) for index, condition in enumerate(filters.values())
    ]
    row_level_bits = (
        bit * condition.eqNullSafe(True).cast("int")
        for bit, condition in filter_bits
        if isinstance(condition, Column)
    )
    columns = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(as_column(part).cast("string"), F.lit("")).alias("part"),
        sum(row_level_bits, F.lit(0)).alias("mask"),
    ]
    if not (
        duplicate_bits := sum(
            bit for bit, condition in filter_bits if condition is TableLevelFilter.COPY
        )
    ):
        return documents.select(*columns)
    hashed_docs = freeze(
        documents.select(
            *columns, F.unhex(F.sha2(_text_or_empty(), 256)).alias("digest")
        )
    ).rows
    digest_groups = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    with_original_id = lookup(
        hashed_docs,
        freeze(digest_groups.where("original < last").drop("last")),
        "digest",
    )
    return with_original_id.selectExpr(
        "doc_id", "part", f"mask | if(doc_id > original, {duplicate_bits}, 0) AS mask"
    )


def _compute_prefix_metrics(mask_counts: Materialized, letters: str) -> DataFrame:
    """Compute metrics per permutation prefix, splitting groups across queries to fit Spark's recursion row limit."""
    spark = mask_counts.rows.sparkSession
    num_rows = mask_counts.count * sum(
        math.perm(len(letters), length) for length in range(len(letters) + 1)
    )
    num_batches = max(
        1,
        math.ceil(2 * num_rows / int(spark.conf.get("spark.sql.cteRecursionRowLimit"))),
    )
    batches = (
        mask_counts.rows.where(F.pmod(F.xxhash64("part"), F.lit(num_batches)) == index)
        for index in range(num_batches)
    )
    return union_all(
        spark.sql(_PREFIX_METRICS_SQL, {"letters": letters}, parts=batch)
        for batch in batches
    )
