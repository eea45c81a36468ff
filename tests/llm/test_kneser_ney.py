"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pytest

from lakecull import DestinationError
from lakecull.llm import kneser_ney, queries
from lakecull.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    ascii_lower,
    table,
    split_words,
)

BEGIN, END = object(), object()


class ReferenceModel:
    def __init__(self, texts, order):
        self.order, self.tokens = order, Counter(
            ngram[-1] for text in texts for ngram in self.grams(text, 1)
        )
        counts, self.levels = (
            Counter(ngram for text in texts for ngram in self.grams(text, order)),
            [],
        )
        for _ in range(order):
            counts_by_context = defaultdict(Counter)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.levels.insert(
                0, (counts_by_context, self.discounts(Counter(counts.values())))
            )
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def grams(text, order):
        padded = [*[BEGIN] * (order - 1), *split_words(ascii_lower(text)), END]
        return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]

    @staticmethod
    def discounts(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        (counts_by_context, discounts), lower_order_prob = self.levels[
            len(ngram) - 1
        ], self.probability(ngram[1:])
        if not (counts := counts_by_context.get(ngram[:-1])):
            return lower_order_prob
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[ngram[-1]]
            - discounts[min(counts[ngram[-1]], 3)]
            + discount_mass * lower_order_prob
        ) / counts.total()

    def scores(self, text):
        ngrams = self.grams(text, self.order)
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order, tmp_path):
    train_texts = [
        *zipf_texts(0, 300),
        *zipf_texts(0, 20),
        *EDGE_CASE_TEXTS,
        "</s> <s>",
        "la " * 30_000,
    ]
    eval_texts = [
        *zipf_texts(1, 15),
        *train_texts[:5],
        *EDGE_CASE_TEXTS,
        "é É",
        "never seen before",
        "la " * 30_000,
        "one",
        "one",
    ]
    train_kneser_ney(
        table(spark, ((None, text) for text in train_texts)), order, str(tmp_path)
    )
    reference = ReferenceModel(train_texts, order)
    assert reference.levels[-1][1] != [0, 0.5, 1, 1.5]

    scored = (
        KneserNeyModel.load(spark, str(tmp_path))
        .score(with_conflicting_columns(table(spark, enumerate(eval_texts))))
        .collect()
    )
    assert [row[-5:] for row in scored] == [
        pytest.approx(reference.scores(text)) for text in eval_texts
    ]
    assert_conflicting_columns_preserved(scored)
    with pytest.raises(DestinationError, match="not empty"):
        train_kneser_ney(table(spark, []), order, str(tmp_path))


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(zipf_texts(0, 100), 3)
    for context in ((BEGIN, BEGIN), ("w1", "w1"), ("unknown", "w2"), ("w1", "unknown")):
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "unknown"]
        ) == pytest.approx(1)


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_kneser_ney(table(spark, []))
    assert model.score(table(spark, [])).isEmpty()
    scored_df = model.score(
        table(spark, [(1, "a b", "old")], "doc_id bigint, text string, score string")
    )
    assert scored_df.collect() == [(1, "a b", 0.0, 3, 0, 0.0, 1.0)]


def test_missing_shard_fails_training_and_leaves_no_loadable_model(
    spark, tmp_path, monkeypatch
):
    original_store = kneser_ney._store_grams
    unshared_dir = str(tmp_path / "unshared")
    model_dir = str(tmp_path / "model")

    def redirect_first_shard(order, arrays, lower, shard, records):
        return original_store(
            order,
            replace(arrays, folder=unshared_dir) if shard == 0 else arrays,
            lower,
            shard,
            records,
        )

    monkeypatch.setattr(kneser_ney, "_store_grams", redirect_first_shard)
    with pytest.raises(DestinationError, match="lacks some counts"):
        train_kneser_ney(table(spark, enumerate(zipf_texts(0, 100))), 2, model_dir)
    with pytest.raises(DestinationError, match="no finished model"):
        KneserNeyModel.load(spark, model_dir)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dirs):
    scored = queries.language_model_scores(spark, data_dirs["supplied"]).toPandas()
    held_out = scored[scored.held_out]
    assert set(scored.train_tokens) == {scored[~scored.held_out].n_tokens.sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_query_trains_on_six_folds_and_scores_all_seven(spark, tmp_path):
    documents = list(enumerate([*zipf_texts(2, 150), *EDGE_CASE_TEXTS]))
    table(spark, documents).write.parquet(str(tmp_path / "documents"))
    held_out = [crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in documents]
    reference = ReferenceModel(
        [text for doc_id, text in documents if not held_out[doc_id]], 3
    )
    actual = sorted(queries.language_model_scores(spark, str(tmp_path)).collect())
    assert [row.held_out for row in actual] == held_out and {
        row[4] for row in actual
    } == {reference.tokens.total()}
    assert [row[2:4] + row[5:] for row in actual] == [
        pytest.approx(reference.scores(text)) for _, text in documents
    ]
