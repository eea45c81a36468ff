"""Statistics about tables and the references between them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import for_each
from lakecull.functions.columns import as_column, choice_at
from lakecull.functions.fingerprints import fingerprint_columns
from lakecull.operators.bitmaps import pack
from lakecull.operators.frames import union_all, sum_by
from lakecull.operators.frozen import freeze
from lakecull.operators.joins import mark_members
from lakecull.operators.keys import KEY, explode_keys
from lakecull.operators.references import ReferenceGraph
from lakecull.plans.model import Reference
from lakecull.sources.tables import Tables

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Frequent-items sketch counters per potential hot key. Keeps the error below a tenth of the hot-key threshold.
_COUNTERS_PER_HOT_KEY = 40


def profile_table(df: DataFrame, key: str) -> DataFrame:
    """Return one row of key and duplicate statistics for a table.

    The columns are ``row_count``, ``null_keys``, ``distinct_keys``, ``surplus_copies`` and ``keys_with_variants``.
    Rows with a unique key are only counted. Rows with a duplicate or null key are shuffled and compared in full.
    """
    duplicate_keys = freeze(
        explode_keys(df, key).groupBy(KEY).count().where("count > 1").select(KEY)
    )
    should_compare = F.col("_repeated") | as_column(key).isNull()
    columns = [as_column(key), *fingerprint_columns(df, key).values()]
    column_names = [KEY, *(f"value_{i}" for i in range(1, len(columns)))]
    masked_df = mark_members(df, key, duplicate_keys, "_repeated").select(
        ~should_compare, *(F.when(should_compare, col) for col in columns)
    )
    variant_counts = (
        masked_df.toDF("alone", *column_names).groupBy("alone", *column_names).count()
    )
    key_stats = variant_counts.groupBy("alone", KEY).agg(
        F.sum("count").alias("size"), F.count("*").alias("variants")
    )
    return key_stats.selectExpr(
        "sum(size) AS row_count",
        f"sum(size) FILTER (WHERE {KEY} IS NULL AND NOT alone) AS null_keys",
        f"sum(if(alone, size, int({KEY} IS NOT NULL))) AS distinct_keys",
        "sum(size - variants) FILTER (WHERE NOT alone) AS surplus_copies",
        f"count_if({KEY} IS NOT NULL AND variants > 1) AS keys_with_variants",
    ).fillna(0)


def profile_tables(tables: Mapping[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Validate the schemas of all named tables, then run ``profile_table`` on each, keyed by its id column."""
    tables = Tables.of(tables)
    tables.fetch(*names)
    profiles = for_each(
        tables.spark,
        names,
        lambda name: profile_table(tables[name], tables.id_column(name)),
    )
    return union_all(
        profile.select(F.lit(name.lower()).alias("table_name"), "*")
        for name, profile in profiles.items()
    )


def profile_references(
    tables: Mapping[str, DataFrame], references: Sequence[Reference]
) -> DataFrame:
    """Return each reference's row count, distinct parent count, and approximate p50 and p99 fan-out per parent."""
    tables = Tables.of(tables)
    graph = ReferenceGraph(references)
    fanouts = (
        graph.links(tables)
        .groupBy("reference_no", "next_id")
        .agg(F.count("*").alias("fanout"))
    )
    profile = (
        fanouts.unionByName(
            graph.every_reference(tables.spark), allowMissingColumns=True
        )
        .groupBy("reference_no")
        .agg(
            F.coalesce(F.sum("fanout"), F.lit(0)).alias("referring_rows"),
            F.count("fanout").alias("approx_parents"),
            F.percentile_approx("fanout", [0.5, 0.99], _PERCENTILE_ACCURACY).alias(
                "percentiles"
            ),
        )
    )
    p50 = F.expr("percentiles[0] AS fanout_p50")
    p99 = F.expr("percentiles[1] AS fanout_p99")
    return profile.select(
        *graph.reference_names(), "referring_rows", "approx_parents", p50, p99
    )


def find_hot_parent_keys(
    tables: Mapping[str, DataFrame],
    references: Sequence[Reference],
    share: float = 0.01,
) -> DataFrame:
    """Find the parent keys that account for at least ``share`` of a reference's rows.

    Keys with less than half that share are never reported. A single scan builds a fixed-size frequent-items sketch
    per task and reference, and only the sketches are shuffled. They are merged in two stages so that no single task
    receives a sketch from every other task.
    """
    tables = Tables.of(tables)
    graph = ReferenceGraph(references)
    top_k = ceil(2 / share)
    num_counters = ceil(_COUNTERS_PER_HOT_KEY / share)
    num_merge_groups = ceil(tables.spark.sparkContext.defaultParallelism**0.5)
    partial_sketches = (
        graph.links(tables)
        .withColumn("merger", F.spark_partition_id() % num_merge_groups)
        .groupBy("reference_no", "merger")
        .agg(
            F.count("*").alias("links"),
            F.expr(f"approx_top_k_accumulate(next_id, {num_counters}) AS sketch"),
        )
    )
    sketches = partial_sketches.groupBy("reference_no").agg(
        F.sum("links").alias("referring_rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    top_keys = sketches.selectExpr(
        "reference_no",
        "referring_rows",
        f"inline(approx_top_k_estimate(sketch, {top_k}))",
    )
    return top_keys.where(
        F.col("count") >= F.col("referring_rows") * share * 0.75
    ).select(
        *graph.reference_names(),
        F.col("item").alias("parent_id"),
        "referring_rows",
        F.expr("count AS approx_rows"),
    )


def containment(
    tables: Mapping[str, DataFrame],
    columns: Sequence[Reference],
    parents: Sequence[str],
) -> DataFrame:
    """Compute the fraction of each column's distinct values found among each candidate parent table's ids.

    Declared parents are ignored. All column-table pairs share a single join on bitmap-packed values, where each
    bitmap word has at most one row per column and one per table.
    """
    tables = Tables.of(tables)
    graph = ReferenceGraph(columns, parents)
    id_bitmaps = pack(graph.all_nodes(tables, parents), "row_id", "table_no").groupBy(
        "_word"
    )
    id_bitmaps = id_bitmaps.agg(
        *(
            F.expr(f"bit_or(if(table_no = {i}, _bits, 0)) AS in_{i}")
            for i in map(graph.table_no, parents)
        )
    )
    parent_columns = id_bitmaps.columns[1:]
    joined_bitmaps = pack(graph.links(tables), "next_id", "reference_no").join(
        id_bitmaps, "_word", "left"
    )
    overlap_exprs = (
        f"bit_count(_bits & {column}) AS {column}" for column in parent_columns
    )
    counts = joined_bitmaps.selectExpr(
        "reference_no", "bit_count(_bits) AS distinct_values", *overlap_exprs
    )
    column_totals = sum_by(
        ["reference_no"], graph.every_reference(tables.spark), counts
    )
    return (
        column_totals.withColumn("found", F.array(*parent_columns))
        .selectExpr("*", "posexplode(found) AS (parent_no, contained_values)")
        .select(
            *graph.reference_names(),
            choice_at("parent_no", parents).alias("parent_table"),
            "distinct_values",
            "contained_values",
            F.try_divide("contained_values", "distinct_values").alias("containment"),
            F.expr(
                "contained_values > 0 AND contained_values = array_max(found) AS is_best"
            ),
        )
    )
