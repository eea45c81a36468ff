"""Select the documents that resemble a target corpus, by importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. Each bucket gets the log ratio of its probability in the
target corpus to that in the source corpus, and a document's weight is the mean log ratio of its n-grams. Adding Gumbel
noise to the weights and taking the top k scores samples without replacement, in proportion to exp(weight).

Log ratios, weights and scores are fixed-point integers (thousandths), so sums are order-independent. The noise is a
hash of the id, so a retried task samples the same documents. Texts are read twice and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecull.concurrency import run_concurrently
from lakecull.llm.arrays import lengths_to_offsets, concat_ranges
from lakecull.llm.interning import NgramTable
from lakecull.llm.tables import unnest_columns, nest_columns
from lakecull.llm.tasks import (
    map_batches,
    map_texts,
    make_record_batch,
    iter_text_slices,
)
from lakecull.llm.words import WordSpans
from lakecull.operators.frozen import freeze
from lakecull.operators.keys import number_rows
from lakecull.operators.lookup import lookup

# Caps the counts collected to the driver, and the log ratios sent to every task, at 8 MB.
MAX_BUCKETS = 1024**2

_UNITS_PER_NAT = 1000
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_COUNTS_SCHEMA = pa.schema({"bucket": pa.int32(), "features": pa.int64()})
_WEIGHTS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_words", "n_features", "weight"), pa.int64())
)


@dataclass(frozen=True)
class HashedNgramFeaturizer:
    """Hashes a text's space-joined n-grams of 1 to ``longest`` words into ``buckets`` buckets.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word, and between 1 and {MAX_BUCKETS} buckets"
            )

    def count(self, documents: DataFrame) -> np.ndarray:
        """Count the features per bucket across all texts. Each task pre-aggregates before the shuffle."""
        partial_counts = map_batches(
            documents.select(F.col("text").cast("string")),
            self._count_partition,
            _COUNTS_SCHEMA,
        )
        totals = partial_counts.groupBy("bucket").sum("features").toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts

    def intern(self, texts: Sequence[bytes]) -> Iterator[tuple[NgramTable, np.ndarray]]:
        """Yield the n-gram table and the number of n-grams per text, for each n from 1 to ``longest``."""
        normalized = [text.translate(_NORMALIZATION_TABLE) for text in texts]
        # Collapse whitespace so that every n-gram is a contiguous byte range.
        words = WordSpans.of(
            [b" ".join(text.split()) for text in normalized]
            if self.longest > 1
            else normalized
        )
        for last_word_offset in range(self.longest):
            counts = np.maximum(words.counts - last_word_offset, 0)
            first_words = concat_ranges(words.offsets[:-1], counts)
            yield NgramTable(
                words.data,
                words.starts[first_words],
                words.ends[first_words + last_word_offset],
                self.buckets,
            ), counts

    def _count_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(self.buckets, np.int64)
        for batch in batches:
            for (texts,) in iter_text_slices(batch["text"]):
                for table, _ in self.intern(texts):
                    np.add.at(totals, table.buckets, table.counts)
        nonempty_buckets = np.flatnonzero(totals)
        yield make_record_batch(
            _COUNTS_SCHEMA, nonempty_buckets, totals[nonempty_buckets]
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Holds each bucket's target-to-source log probability ratio in ``gains``, in thousandths of a nat."""

    features: HashedNgramFeaturizer
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        target: DataFrame,
        featurizer: HashedNgramFeaturizer = HashedNgramFeaturizer(),
    ) -> ImportanceModel:
        """Fit the log ratios on the untruncated ``text`` of both corpora, with add-one smoothing.

        A null text has no features, duplicate rows are all counted, and an empty corpus is uniform over the buckets.
        """
        counts = run_concurrently(
            documents.sparkSession,
            partial(featurizer.count, documents),
            partial(featurizer.count, target),
        )
        source_counts, target_counts = (corpus_counts + 1.0 for corpus_counts in counts)
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        return cls(
            featurizer,
            np.array(
                [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
            ),
        )

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean log ratio, rounded down).

        A text without words, such as a null or empty one, has weight 0. Other columns are ignored.
        """
        return map_texts(
            documents.selectExpr("bigint(doc_id) AS doc_id", "text"),
            self._weigh,
            _WEIGHTS_SCHEMA,
            "doc_id",
        )

    def _weigh(
        self, texts: Sequence[bytes], doc_ids: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        log_ratio_sums = np.zeros(len(texts), np.int64)
        counts_by_order = []
        for table, counts in self.features.intern(texts):
            prefix_sums = lengths_to_offsets(self.gains[table.buckets][table.slot_ids])
            log_ratio_sums += np.diff(prefix_sums[lengths_to_offsets(counts)])
            counts_by_order.append(counts)
        n_features = np.sum(counts_by_order, axis=0)
        return (
            doc_ids,
            counts_by_order[0],
            n_features,
            log_ratio_sums // np.maximum(n_features, 1),
        )


def sample_gumbel_top_k(
    weighted: DataFrame, share: float, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` and a 1-based ``rank``, which is null for rows that are not sampled.

    Rows with an id and at least ``min_words`` words are eligible. The top ``share`` of them by score, rounded down, is
    sampled, with ties going to the smaller id. A row without an id has a null score. Duplicate rows are sampled and
    ranked individually. Only rows at or above the cutoff score are sorted, and they are range-partitioned so that no
    single task processes them all.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    scored = freeze(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    ).rows
    is_eligible = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    # Safe to collect: the log ratios and noise are bounded, so there are at most about 120,000 distinct scores.
    histogram = sorted(
        scored.where(is_eligible).groupBy("score").count().collect(), reverse=True
    )
    sample_size = math.floor(
        Fraction(share).limit_denominator(10**9) * sum(count for _, count in histogram)
    )
    cumulative_histogram = zip(histogram, accumulate(count for _, count in histogram))
    cutoff_score = next(
        (
            score
            for (score, _), running_count in cumulative_histogram
            if running_count >= sample_size
        ),
        0,
    )

    is_candidate = is_eligible & (F.col("score") >= cutoff_score)
    sort_order = F.desc("score"), F.asc("doc_id"), F.desc("n_features")
    ranked = number_rows(scored.where(is_candidate), sort_order, "rank")
    candidates = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return candidates.unionByName(scored.where(~is_candidate), allowMissingColumns=True)


def resample(
    documents: DataFrame,
    target: DataFrame,
    share: float,
    featurizer: HashedNgramFeaturizer = HashedNgramFeaturizer(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled documents with all their columns plus ``rank``, replacing any column of that name.

    All rows that share a sampled id are returned, with the best rank among them.
    """
    ranks = sample_gumbel_top_k(
        ImportanceModel.fit(documents, target, featurizer).weigh(documents),
        share,
        min_words,
        seed,
    )
    best_ranks = freeze(
        ranks.where("rank IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("rank").alias("rank"))
    )
    sampled = lookup(
        nest_columns(documents, doc_id=F.col("doc_id").cast("bigint")),
        best_ranks,
        "doc_id",
        "inner",
    )
    return unnest_columns(sampled, rank=F.col("rank"))


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.ln(-F.ln(uniform)))
