"""Tests for language identification on held-out texts, and for its kernel against a set-based n-gram reference."""

import random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from lakecull import DestinationError
from lakecull.llm import queries
from lakecull.llm.language_id import (
    LandmarkKernel,
    LanguageIdentifier,
    _balanced_sample,
    filter_by_language,
    compute_ngram_spectrum,
    train_language_identifier,
)
from tests.comparing import values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    table,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "mi", "to"],
    "ak": ["ki", "mo", "ta"],
    "el": ["λα", "πο", "σι"],
}


def random_sentence(rng, lang, num_words=12):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (None, random_sentence(rng, lang), lang)
        for lang in ["ka"] * 400 + ["ak"] * 40 + ["el"] * 10
    ]
    edge_cases = [
        (1, None, "ka"),
        (2, "123", "digits"),
        (3, "kami", None),
        *rows[:1] * 200,
    ]
    return train_language_identifier(
        with_conflicting_columns(table(spark, rows + edge_cases, LABELLED_SCHEMA)),
        max_rows=120,
        landmarks=30,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["The cat", "the hat, the hat", "Über été", "x"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams[:2]] for a in ngrams
    ]
    spectra = [compute_ngram_spectrum(text.encode(), 3) for text in texts]
    assert LandmarkKernel(spectra[:2])(spectra) == pytest.approx(np.array(expected))


def test_predicts_language_of_unseen_texts_and_und_for_texts_without_letters(
    spark, identifier
):
    rng = random.Random(1)
    cases = [
        (random_sentence(rng, lang, num_words), lang)
        for lang in SYLLABLES
        for num_words in (3, 10, 30, 30_000)
    ]
    cases += [(" " * 100_000 + random_sentence(rng, "el").upper(), "el"), cases[0]]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 😀")]
    rows = [(None, text, "wrong") for text, _ in cases]
    predicted = identifier.predict(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    ).collect()
    assert [row.lang_pred for row in predicted] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.2 < row.score <= 1
        for row in predicted
    )
    assert predicted[0].score == identifier.classify([cases[0][0].encode()])[1][0]
    assert_conflicting_columns_preserved(predicted)


def test_saved_model_round_trips_and_cannot_be_overwritten(identifier, tmp_path):
    texts = [
        b"",
        *(random_sentence(random.Random(3), lang).encode() for lang in SYLLABLES),
    ]
    identifier.save(model_path := str(tmp_path / "models" / "languages.npz"))
    assert LanguageIdentifier.load(model_path).classify(texts) == identifier.classify(
        texts
    )
    with pytest.raises(DestinationError, match="exists"):
        identifier.save(model_path)


def test_filter_drops_unknown_and_unwanted_languages(spark, identifier):
    rng = random.Random(2)
    texts = [
        random_sentence(rng, "ka"),
        random_sentence(rng, "el"),
        "这是另一种完全不同的文字，没有学过",
        None,
    ]
    documents_df = with_conflicting_columns(table(spark, enumerate(texts)))
    assert values(filter_by_language(documents_df, identifier)) == [0, 1]
    assert (
        filter_by_language(documents_df, identifier, wanted=["el"]).collect()
        == documents_df.collect()[1:2]
    )


def test_sample_is_bounded_and_keeps_rare_languages(spark):
    df = spark.range(20_000).selectExpr(
        "concat('text ', id) AS text", "if(id < 30, 'rare', 'usual') AS lang"
    )
    counts = dict(
        _balanced_sample(df, max_rows=200)[0].groupBy("lang").count().collect()
    )
    assert counts["rare"] == 30 and 50 < counts["usual"] <= 170


@pytest.mark.parametrize("flood", ["string(NULL)", "string(id)", "'λα'"])
def test_learns_language_dominated_by_null_numeric_or_duplicate_texts(spark, flood):
    rng = random.Random(4)
    clean_df = table(
        spark,
        [
            (i, random_sentence(rng, lang), lang)
            for i, lang in enumerate([*SYLLABLES] * 60)
        ],
        LABELLED_SCHEMA,
    )
    noisy_df = clean_df.union(spark.range(500_000).selectExpr("id", flood, "'el'"))
    assert (
        filter_by_language(
            clean_df, train_language_identifier(noisy_df, max_rows=120, landmarks=30)
        ).count()
        == 180
    )


def test_many_spurious_labels_do_not_fail_training_or_drop_documents(spark):
    rng = random.Random(5)
    rows = [
        (i, random_sentence(rng, lang), lang if i >= 300 else f"x{i}")
        for i, lang in enumerate([*SYLLABLES] * 700)
    ]
    documents_df = table(spark, rows, LABELLED_SCHEMA)
    identifier = train_language_identifier(documents_df)
    assert len(identifier.languages) == 256 and set(SYLLABLES) < set(
        identifier.languages
    )
    assert (
        filter_by_language(documents_df.where("doc_id >= 300"), identifier).count()
        == 1800
    )


def test_scores_match_kernel_ridge_regression_and_ties_break_alphabetically(spark):
    rng = random.Random(6)
    languages = sorted(SYLLABLES)
    train_rows = [(None, random_sentence(rng, lang, 4), lang) for lang in languages * 5]
    eval_texts = [random_sentence(rng, lang) for lang in languages * 3]

    def compute_kernel(texts):
        padded = [
            f" {text} " for text in (*texts, *(text for _, text, _ in train_rows))
        ]
        ngrams = [
            {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}
            for text in padded
        ]
        input_ngrams = ngrams[: len(texts)]
        train_ngrams = ngrams[len(texts) :]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in input_ngrams
            ]
        )

    targets = [
        [lang == language for language in languages] for _, _, lang in train_rows
    ]
    estimates = compute_kernel(eval_texts) @ np.linalg.solve(
        compute_kernel([text for _, text, _ in train_rows]) + 0.01 * np.eye(15), targets
    )
    labels, scores = train_language_identifier(
        table(spark, train_rows, LABELLED_SCHEMA)
    ).classify([text.encode() for text in eval_texts])
    assert labels == languages * 3 and scores == pytest.approx(
        estimates.max(axis=1).clip(0, 1), abs=1e-4
    )

    tied_model = train_language_identifier(
        table(spark, [(1, "kami", "zz"), (2, "kami", "aa")], LABELLED_SCHEMA)
    )
    assert tied_model.classify([b"kami"])[0] == ["aa"]


def test_model_without_labels_predicts_und_and_keeps_texts_with_letters(spark):
    identifier = train_language_identifier(table(spark, [], LABELLED_SCHEMA))
    documents_df = table(spark, [(1, "a"), (2, "1")])
    assert identifier.predict(table(spark, [])).isEmpty()
    assert values(identifier.predict(documents_df), "lang_pred") == ["und", "und"]
    assert values(filter_by_language(documents_df, identifier)) == [1]


def test_identifies_language_of_held_out_documents(spark, data_dirs):
    documents = pd.read_parquet(f"{data_dirs['supplied']}/documents.parquet")
    predicted = (
        queries.predicted_languages(spark, data_dirs["supplied"])
        .toPandas()
        .merge(documents)
    )
    assert len(predicted) == len(documents)
    assert list(predicted.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predicted.doc_id
    ]
    assert (predicted.lang_pred == predicted.lang)[predicted.held_out].mean() > 0.98
