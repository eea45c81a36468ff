"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without pruning. The counts of each order are sharded by a hash of the
whole n-gram, so frequent words and contexts do not become hot keys, and each shard emits the continuation counts and
context totals for the next lower order. Shards are stored as sorted hash arrays and merged into a few large files,
which scoring tasks memory-map.

Tokens are the words of a text, with A-Z lowercased, followed by an end token. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.errors import DestinationError
from lakecull.llm.arrays import groups, hash_rows, mix, lengths_to_offsets, concat_ranges, stable_argsort
from lakecull.llm.bundles import BUNDLE_SCHEMA, Records, Sharding
from lakecull.llm.hash_arrays import HashArrays, ShardWriter
from lakecull.llm.tables import materialize_with_cleanup, compute_shard_count
from lakecull.llm.tasks import add_text_columns, map_batches, map_texts, make_record_batch, rows_of
from lakecull.llm.words import WordSpans
from lakecull.sources.files import FileSystem, join_path
from lakecull.workspace import new_scratch_path

# About a million n-grams.
TEXT_BYTES_PER_SHARD = 7 * 1024**2

_MODEL_FILE = "model.json"
# Token ids: 0 is any out-of-vocabulary word, 1 is the begin token, and vocabulary ids start at 2.
_BEGIN_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNT_STATS_SCHEMA = pa.schema([(name, pa.int64()) for name in ("table", "keys", "total", "ones", "twos", "threes", "fours")])
_SCORES_SCHEMA = pa.schema(
    [("n_tokens", pa.int64()), ("n_known", pa.int64())]
    + [(name, pa.float64()) for name in ("base_score", "score", "perplexity")]
)


@dataclass(frozen=True)
class CountTable:
    """A stored table whose first field is a count, with its summary statistics.

    ``keys`` is the number of nonzero counts, ``total`` is their sum, and ``lowest`` holds the counts of counts for
    1, 2, 3 and 4.
    """

    arrays: HashArrays
    keys: int
    total: int
    lowest: Sequence[int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        if all(self.lowest):
            base_discount = self.lowest[0] / (self.lowest[0] + 2 * self.lowest[1])
            estimates = [n - (n + 1) * base_discount * self.lowest[n] / self.lowest[n - 1] for n in (1, 2, 3)]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array([0.0, *_DEFAULT_DISCOUNTS])


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to a trained model, holding only its file locations and summary statistics.

    ``vocabulary`` maps a word's hash to its count and id. ``grams`` has one table per order, starting at 1. The highest
    order holds raw counts. Lower orders hold an n-gram's continuation count, followed by its statistics as a context:
    the sum of its successors' counts and how many of those counts are 1, 2 and 3+.
    """

    vocabulary: CountTable
    grams: Sequence[CountTable]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load the model that ``train_kneser_ney`` saved in ``folder``."""
        files = FileSystem(spark, folder)
        if (metadata := files.read_record(join_path(folder, _MODEL_FILE))) is None:
            raise DestinationError(f"{folder} holds no finished model")
        tables = _tables(files.canonical(folder), metadata["order"], metadata["shards"])
        vocabulary, *ngram_tables = (CountTable(arrays, **stats) for arrays, stats in zip(tables, metadata["tallies"]))
        return cls(vocabulary, ngram_tables)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add score columns for each row's untruncated ``text``, without a shuffle.

        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. ``score`` is the
        text's log10 probability and ``base_score`` the same under add-one unigrams; ``perplexity`` is per token.
        These replace existing columns of the same names. A null text is scored as empty, and duplicate rows are each
        scored. The job fails if a model file is missing.
        """
        return add_text_columns(documents, self._score, _SCORES_SCHEMA)

    def _score(self, texts: Sequence[bytes]) -> Sequence[np.ndarray]:
        hashes, lengths = _hash_tokens(texts)
        unigram_counts, ids = _lookup_deduplicated(self.vocabulary.arrays, hashes).T
        padded, positions = _pad_token_ids(ids, lengths, len(self.grams))

        n_singletons, n_doubletons = self.grams[0].lowest[:2]
        contexts = np.array([[0, self.grams[0].total, n_singletons, n_doubletons, self.grams[0].keys - n_singletons - n_doubletons]])
        # Score every position but the first. The previous position's entry is the context for the next higher order.
        probabilities, keys = np.full(len(padded) - 1, 1 / (self.vocabulary.keys + 1)), np.zeros_like(padded)
        for table in self.grams:
            keys = mix(np.roll(keys, 1) + padded)
            entries = _lookup_deduplicated(table.arrays, keys) if table is self.grams[0] else table.arrays.get(keys)
            counts, totals, discounts = entries[1:, 0], contexts[:, 1], table.discounts
            mass = counts - discounts.take(counts, mode="clip") + (contexts[:, 2:] @ discounts[1:]) * probabilities
            np.divide(mass, totals, out=probabilities, where=totals > 0)
            contexts = entries[:-1]

        sum_per_text = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
        unigram_log_probs = np.log10((unigram_counts + 1) / (self.vocabulary.total + self.vocabulary.keys + 1))
        scores = sum_per_text(np.log10(probabilities[positions - 1]))
        return lengths, sum_per_text(np.sign(unigram_counts)), sum_per_text(unigram_log_probs), scores, 10 ** (-scores / lengths)


def train_kneser_ney(documents: DataFrame, order: int = 3, folder: str | None = None) -> KneserNeyModel:
    """Train a model on every untruncated ``text`` and save it to a new shared folder, by default in scratch space.

    A null text is treated as empty, and duplicate rows are all counted. A model trained on no rows has an empty
    vocabulary and assigns probability 1 to every text. If the stored counts are inconsistent, for example because the
    executors do not share the folder, ``DestinationError`` is raised and the model is left incomplete.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    folder = folder or new_scratch_path(spark, "language-model")
    files = FileSystem(spark, folder)
    if files.names(folder):
        raise DestinationError(f"{folder} is not empty")
    shards = compute_shard_count(documents, TEXT_BYTES_PER_SHARD)
    vocabulary, *ngram_tables = _tables(files.canonical(folder), order, shards)

    with _create_staging_shards(files, folder, [vocabulary]) as writers:
        word_sharding = Sharding(vocabulary.shards, itemgetter(0), partial(_sum_by_key, 1))
        word_counts = map_texts(documents, lambda texts: word_sharding.bundles(_add_unit_counts([_hash_tokens(texts)[0]])), BUNDLE_SCHEMA)
        materialize_with_cleanup(word_sharding.reduce(word_counts, partial(_write_vocabulary_shard, *writers), BUNDLE_SCHEMA))
        count_tables = _merge_shards(spark, writers)

    with _create_staging_shards(files, folder, ngram_tables) as writers:
        sharding_by_order = {n: Sharding(table.shards, partial(_hash_ngrams, n), partial(_sum_by_key, n)) for n, table in enumerate(ngram_tables, 1)}
        counts = map_texts(documents, lambda texts: sharding_by_order[order].bundles(_grams(vocabulary, order, texts)), BUNDLE_SCHEMA)
        for n in range(order, 0, -1):
            counts = sharding_by_order[n].reduce(counts, partial(_store_grams, n, writers[n - 1], sharding_by_order.get(n - 1)), BUNDLE_SCHEMA)
        materialize_with_cleanup(counts)
        count_tables += _merge_shards(spark, writers)

    if not _counts_are_consistent(*count_tables):
        raise DestinationError(f"{folder} lacks some counts: it is not shared, or the documents changed meanwhile")
    table_stats = [{name: value for name, value in asdict(table).items() if name != "arrays"} for table in count_tables]
    files.write_record(join_path(folder, _MODEL_FILE), {"order": order, "shards": shards, "tallies": table_stats})
    return KneserNeyModel.load(spark, folder)


def _tables(folder: str, order: int, shards: int) -> list[HashArrays]:
    """Return the vocabulary table and one n-gram table per order. Unigrams repeat often, so they need fewer shards.

    Only the vocabulary stores full hashes. An occasional n-gram false positive barely affects a score, but vocabulary
    membership must be exact.
    """
    unigram_shards = shards // 4 + 1
    return [HashArrays(join_path(folder, "words"), unigram_shards, 2, exact=True)] + [
        HashArrays(join_path(folder, f"{n}-grams"), shards if n > 1 else unigram_shards, 1 if n == order else 5)
        for n in range(1, order + 1)
    ]


@contextmanager
def _create_staging_shards(files: FileSystem, folder: str, tables: Sequence[HashArrays]) -> Iterator[list[ShardWriter]]:
    """Yield a shard writer for each table, backed by a staging folder that is deleted on exit."""
    with files.temporary_folder(files.canonical(folder), "shards-") as staging_folder:
        yield [ShardWriter(table, join_path(staging_folder, str(table_index))) for table_index, table in enumerate(tables)]


def _hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the number of tokens per text."""
    words = WordSpans.of(texts, lower=True)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


def _lookup_deduplicated(arrays: HashArrays, keys: np.ndarray) -> np.ndarray:
    """Return the entry for every key, looking up each distinct key only once."""
    sort_indices, starts, lengths = groups(keys)
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[sort_indices] = np.arange(len(starts)).repeat(lengths)
    return arrays.get(keys[sort_indices[starts]]).take(inverse_indices, axis=0)


def _pad_token_ids(ids: np.ndarray, lengths: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with a full context of begin tokens. Return the padded array and each id's position in it."""
    positions = concat_ranges(lengths_to_offsets(lengths + order - 1)[:-1] + order, lengths)
    padded = np.full(positions[-1] + 1, _BEGIN_ID, np.uint64)
    padded[positions] = ids
    return padded, positions


def _grams(vocabulary: HashArrays, order: int, texts: Sequence[bytes]) -> Records:
    hashes, lengths = _hash_tokens(texts)
    padded, positions = _pad_token_ids(_lookup_deduplicated(vocabulary, hashes)[:, 1], lengths, order)
    return _add_unit_counts([padded.take(positions - lag) for lag in reversed(range(order))])


def _add_unit_counts(keys: Records) -> Records:
    return [*keys, np.ones(len(keys[0]), np.uint64)]


def _hash_ngrams(order: int, records: Records) -> np.ndarray:
    return hash_rows(records[:order])


def _sum_by_key(width: int, records: Records, sort: bool = True) -> Records:
    """Group by the first ``width`` columns and sum the rest. ``sort`` orders the result by the first column."""
    sort_indices, starts, lengths = groups(records[0] if width == 1 else hash_rows(records[:width]))
    if sort and width > 1:
        group_order = stable_argsort(records[0].take(sort_indices.take(starts)))
        starts, lengths = starts.take(group_order), lengths.take(group_order)
    first_rows, duplicate_groups = sort_indices.take(starts), np.flatnonzero(lengths > 1)
    aggregated = [column.take(first_rows).astype(np.uint64, copy=False) for column in records]
    # Most n-grams occur once, so only sum the groups with more than one row.
    rows, offsets = sort_indices[concat_ranges(starts[duplicate_groups], lengths[duplicate_groups])], lengths_to_offsets(lengths[duplicate_groups])[:-1]
    for sums, column in zip(aggregated[width:], records[width:]):
        sums[duplicate_groups] = np.add.reduceat(column[rows].astype(np.uint64, copy=False), offsets)
    return aggregated


def _write_vocabulary_shard(vocabulary: ShardWriter, shard: int, records: Records) -> tuple[list[int], list[bytes]]:
    """Write a vocabulary shard. Frequent words get low ids, which greatly reduces the n-gram shuffle size."""
    hashes, counts = _sum_by_key(1, records)
    ids = np.empty(len(hashes), np.uint64)
    ids[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(ids)) * vocabulary.of.shards + shard + _FIRST_WORD_ID
    vocabulary.write(shard, hashes, [counts, ids])
    return [], []


def _store_grams(
    order: int, table: ShardWriter, lower: Sharding | None, shard: int, records: Records
) -> tuple[list[int], list[bytes]]:
    """Write an n-gram shard and emit the records for the next lower order.

    Each observed n-gram adds to the continuation count of its suffix and the context statistics of its prefix.
    """
    records = _sum_by_key(order, records, sort=False)
    table.write(shard, _hash_ngrams(order, records), records[order:])
    if lower is None:
        return [], []
    *ids, counts = (column[records[order] > 0] for column in records[: order + 1])
    del records
    zeros = np.zeros(len(counts), bool)
    suffixes = lower.bundles([*ids[1:], ~zeros, zeros, zeros, zeros, zeros])
    prefixes = lower.bundles([*ids[:-1], zeros, counts, counts == 1, counts == 2, counts > 2])
    return suffixes[0] + prefixes[0], suffixes[1] + prefixes[1]


def _counts_are_consistent(vocabulary: CountTable, *ngram_tables: CountTable) -> bool:
    """Check that the highest order sums to the token count, and each lower order n to the distinct (n+1)-gram count."""
    return [table.total for table in ngram_tables] == [*(table.keys for table in ngram_tables[1:]), vocabulary.total]


def _merge_shards(spark: SparkSession, drafts: Sequence[ShardWriter]) -> list[CountTable]:
    """Merge each table's staged shards into its final files, one task per file, and aggregate its count statistics."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((len(drafts), len(_COUNT_STATS_SCHEMA) - 1), np.int64)
        for (task_index,) in rows_of(batches):
            table_index, file_index = merge_tasks[task_index]
            for values, key_counts in drafts[table_index].join(file_index):
                counts = values[:, 0]
                stats[table_index] += key_counts @ (counts > 0), key_counts @ counts, *(key_counts @ (counts == n) for n in (1, 2, 3, 4))
        yield make_record_batch(_COUNT_STATS_SCHEMA, range(len(drafts)), *stats.T)

    merge_tasks = [(table_index, file_index) for table_index, writer in enumerate(drafts) for file_index in range(writer.of.files)]
    partial_sums = map_batches(spark.range(0, len(merge_tasks), numPartitions=len(merge_tasks)), merge_partition, _COUNT_STATS_SCHEMA)
    totals = partial_sums.groupBy("table").agg(*map(F.sum, _COUNT_STATS_SCHEMA.names[1:])).collect()
    return [CountTable(drafts[table_index].of, n_keys, total, counts_of_counts) for table_index, n_keys, total, *counts_of_counts in sorted(totals)]
