"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, including extra columns with arbitrary names. Every stage processes texts without
truncation, provided memory can hold about 30 times the size of a single text, and returns no rows for empty input.

The stages run sequentially on the same executors, so those that use Python limit the session's Arrow batch size first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.functions.columns import quoted
from lakecull.llm.decontamination import decontaminate
from lakecull.llm.jaccard_join import drop_near_duplicates
from lakecull.llm.language_id import filter_by_language, train_language_identifier
from lakecull.llm.queries import pack_for_pretraining
from lakecull.llm.substring_dedup import remove_repeated_passages
from lakecull.llm.tables import materialize_with_cleanup, unnest_columns, nest_columns
from lakecull.llm.tasks import limit_arrow_batch_size
from lakecull.sources.folders import scan_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Documents with a null label are excluded from training
    but still classified. Duplicate rows get the same result, and ties between languages do not affect the output.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_identifier(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Rows that share an id are kept or dropped together. Rows with a null id, or with null or empty text, are never
    treated as duplicates and are always kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in a document with a lower id, and drop documents that lose all their words.

    Rows that share an id are not deduplicated against each other. Rows with a null id, or with null or empty text, are
    unchanged. ``n_chars`` is recomputed only for rows whose text changed.
    """
    limit_arrow_batch_size(spark)
    nested_df = nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduped_df = remove_repeated_passages(
        nested_df.withColumn("row", F.col("row").dropFields("text"))
    )
    retained_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    n_chars = F.expr("if(n_removed > 0, length(text), row.n_chars)")
    return unnest_columns(retained_df, text=F.col("text"), n_chars=n_chars).select(
        *map(quoted, docs.columns)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    The threshold is inclusive, and all rows that share a contaminated document's id are dropped. Rows with a null id,
    or with null or empty text, are kept. An empty benchmark drops nothing.
    """
    return decontaminate(docs, scan_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences.

    Every row is packed, even with a null or duplicate id; null or empty text yields only the end token. Ties between
    chunks are broken by a hash of the id. Extra columns are dropped.
    """
    limit_arrow_batch_size(spark)
    return pack_for_pretraining(docs)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = scan_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir)).rows
    return docs
