"""Detect benchmark items in documents with MinHash containment search, using only DataFrame functions.

A thirty-word item has near-zero Jaccard similarity with a long document that quotes it, so fixed-length sketches would
miss it. Instead, an item's sketch holds its smallest shingle hashes (bottom-k), and a document's sketch holds all of
its hashes that are small enough to appear in an item sketch. The fraction of an item's sketch found in a document
estimates containment, regardless of document length.

Items are partitioned by size, in powers of two. Each partition has its own maximum hash value and its own sketch
length, chosen so that any document that meets the threshold must overlap the sketch. A document is sketched only up to
the maximum hashes of the partitions whose items it is long enough to contain. Short items have high maximums, so a
Bloom filter built from the item sketches drops nearly all non-matching hashes before any join. Candidates are then
verified against the actual shingles.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.llm.bloom import BlockedBloomFilter
from lakecull.llm.tables import select_texts_with_id, unnest_columns, nest_columns
from lakecull.operators.frozen import Materialized, freeze
from lakecull.operators.joins import anti_join, semi_join
from lakecull.operators.lookup import lookup

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Sketch hashes beyond the one a match is guaranteed to share. They prune most false positives before verification.
_EXTRA_SKETCH_HASHES = 2


def find_contamination(
    documents: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the document-item pairs where the document contains at least ``threshold`` of the item's shingles.

    ``items`` has ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, and a shingle is
    ``width`` consecutive words. The result has ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    their ratio ``containment``. The search is exact: there are no false negatives.

    An item shorter than ``width`` words is treated as a single shingle, so an item of one common word matches most
    documents. Null texts, texts without words and rows with a null id never match. Rows with the same id produce one
    pair, with the highest containment. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    min_containment = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts_with_id(documents)
    prepared_items = _prepare_items(items, width, min_containment)
    unique_items = freeze(
        prepared_items.rows.select(
            "item", "words", "width", "size", "needed"
        ).distinct()
    )
    verified = freeze(
        _verify_candidates(
            texts,
            _candidates(
                texts, _build_item_sketches(unique_items, width, min_containment)
            ),
            unique_items,
        )
    )
    return (
        lookup(
            verified.rows,
            prepared_items.select("item", "item_id", "size"),
            "item",
            "inner",
        )
        .groupBy("doc_id", "item_id")
        .agg(F.expr("max(struct(shared / size AS containment, size, shared)) AS best"))
        .select("doc_id", "item_id", "best.size", "best.shared", "best.containment")
        .withColumnsRenamed({"size": "item_shingles", "shared": "shared_shingles"})
    )


def decontaminate(
    documents: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving all columns and any rows with a null ``doc_id``."""
    contaminated_ids = find_contamination(documents, items, width, threshold).select(
        "doc_id"
    )
    return unnest_columns(
        anti_join(
            nest_columns(documents, doc_id=F.col("doc_id").cast("bigint")),
            "doc_id",
            contaminated_ids,
        )
    )


def _words(text_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.col(text_col).cast("string")), _SEPARATOR_PATTERN), ""
    )


def _shingle_positions(words_col: str | Column, width: int | Column) -> Column:
    return F.when(
        F.size(words_col) >= width, F.sequence(F.lit(0), F.size(words_col) - width)
    )


def _hash_shingle(words_col: str, position: Column, width: int) -> Column:
    """Hash the shingle at ``position``. Out-of-range indices are skipped, so a short item hashes only its words."""
    return F.xxhash64(*(F.get(words_col, position + offset) for offset in range(width)))


def _shingles(words_col: str | Column, width: Column) -> Column:
    return F.transform(
        _shingle_positions(words_col, width),
        lambda pos: F.array_join(F.slice(words_col, pos + 1, width), " "),
    )


def _min_required_shingles(size_col: str, min_containment: Fraction) -> Column:
    """Return the number of shared shingles required for a match: ``ceil(size * min_containment)``."""
    return F.expr(
        f"({size_col} * {min_containment.numerator} + {min_containment.denominator - 1}) div {min_containment.denominator}"
    )


def _prepare_items(
    items: DataFrame, width: int, min_containment: Fraction
) -> Materialized:
    """Tokenize items and drop empty ones. Items with identical words share an ``item`` key and are searched once."""
    tokenized = (
        items.where("item_id IS NOT NULL")
        .select("item_id", _words("text").alias("words"))
        .distinct()
    )
    tokenized = tokenized.where("size(words) > 0").withColumn(
        "width", F.least(F.size("words"), F.lit(width))
    )
    with_size = tokenized.withColumn(
        "size",
        F.size(F.array_distinct(_shingles("words", F.col("width")))).cast("bigint"),
    )
    keyed = with_size.withColumns(
        {
            "item": F.unhex(F.md5(F.array_join("words", " "))),
            "needed": _min_required_shingles("size", min_containment),
        }
    )
    return freeze(keyed)


def _build_item_sketches(
    items: Materialized, width: int, min_containment: Fraction
) -> Materialized:
    """Return one row per ``item`` and sketch ``key``, with the minimum number of sketch ``hits`` a match must have."""
    hashes = F.transform(
        _shingle_positions("words", F.col("width")),
        lambda pos: _hash_shingle("words", pos, width),
    )
    sketch_length = (
        F.col("partition")
        - _min_required_shingles("partition", min_containment)
        + 1
        + _EXTRA_SKETCH_HASHES
    )
    partitioned = items.rows.withColumn(
        "partition", F.expr("shiftleft(1L, length(bin(size - 1)))")
    )
    sketches = partitioned.withColumn(
        "sketch",
        F.slice(F.array_sort(F.array_distinct(hashes)), 1, sketch_length.cast("int")),
    )
    min_hits_expr = "size(sketch) - (size - needed) AS hits"
    return freeze(
        sketches.selectExpr(
            "item",
            "width",
            "partition",
            "needed",
            min_hits_expr,
            "explode_outer(sketch) AS key",
        )
    )


def _build_document_sketches(
    texts: DataFrame, item_sketches: Materialized
) -> Materialized:
    """Return a (``doc_id``, ``key``) row for each shingle hash that may appear in an item sketch."""
    # The collected result is small: one row per power of two, plus one per length of items shorter than a shingle.
    partition_stats = (
        item_sketches.rows.groupBy("width", "partition")
        .agg(F.min("needed"), F.max("key"))
        .collect()
    )
    max_hashes_by_width, keys = defaultdict(list), []
    for width, _, min_shingles, max_hash in partition_stats:
        max_hashes_by_width[width].append(
            F.when(F.size("words") - width + 1 >= min_shingles, max_hash)
        )
    for width, max_hashes in max_hashes_by_width.items():
        key = _hash_shingle("words", F.col("at"), width)
        keys.append(F.when(key <= F.greatest(F.lit(None), *max_hashes), key))
    # Use explode_outer so the optimizer does not infer a filter that would tokenize every text twice.
    shingles = texts.select("doc_id", _words("text").alias("words")).select(
        "doc_id",
        "words",
        F.explode_outer(
            _shingle_positions("words", min(max_hashes_by_width, default=1))
        ).alias("at"),
    )
    doc_sketches = shingles.select(
        "doc_id", F.explode_outer(F.array(*keys).cast("array<bigint>")).alias("key")
    )
    return freeze(
        BlockedBloomFilter.of(item_sketches).possible_hits(
            doc_sketches.where("key IS NOT NULL")
        )
    )


def _candidates(texts: DataFrame, item_sketches: Materialized) -> Materialized:
    matches = lookup(
        _build_document_sketches(texts, item_sketches).rows,
        item_sketches.select("key", "item", "hits"),
        "key",
        "inner",
    )
    return freeze(
        matches.groupBy("doc_id", "item", "hits")
        .count()
        .where("count >= hits")
        .select("doc_id", "item")
    )


def _verify_candidates(
    texts: DataFrame, candidates: Materialized, items: Materialized
) -> DataFrame:
    """Return candidates with enough ``shared`` shingles. Each document is shingled once, not once per item."""
    grouped_candidates = lookup(candidates.rows, items, "item").groupBy("doc_id")
    items_by_doc = freeze(
        grouped_candidates.agg(
            F.collect_list(F.struct(*items.rows.columns)).alias("items")
        )
    )
    candidate_docs = lookup(
        semi_join(texts, "doc_id", items_by_doc.rows.select("doc_id")),
        items_by_doc,
        "doc_id",
    )

    shingled_items = F.transform(
        "items",
        lambda item: item.withField(
            "shingles", _shingles(item["words"], item["width"])
        ),
    )
    doc_shingles = F.flatten(
        F.array_compact(
            F.transform(
                F.array_distinct("items.width"), lambda width: _shingles("words", width)
            )
        )
    )
    missing_shingles = F.array_except(F.flatten("items.shingles"), doc_shingles)
    compared = candidate_docs.withColumns(
        {"items": shingled_items, "words": _words("text")}
    ).withColumn("lacking", missing_shingles)
    shared_count = F.expr(
        "size - array_size(array_intersect(lacking, shingles)) AS shared"
    )
    overlap_counts = compared.select(
        "doc_id", "lacking", F.inline_outer("items")
    ).select("doc_id", "item", "needed", shared_count)
    return (
        overlap_counts.groupBy("doc_id", "item", "needed")
        .agg(F.max("shared").alias("shared"))
        .where("shared >= needed")
    )
