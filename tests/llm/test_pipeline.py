"""Tests that each corpus pipeline stage removes exactly the bad data injected for that stage."""

import random

import corpus_pipeline
from lakecull.llm.queries import pack_for_pretraining
from lakecull.llm.tasks import SLICE_BYTES
from lakecull.operators.frozen import freeze
from tests.comparing import assert_same_rows, values
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    apply_random_edits,
    random_words,
    table,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM_SCHEMA = "item_id bigint, text string"


def test_each_stage_filters_output_of_previous_stage(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [random_words(rng, 200) for _ in range(12)]
    benchmark_words = random_words(rng, 20)
    unique_words = random_words(rng, 150)
    injected_docs = {
        20: ["12345", "!!!"],
        21: [],
        30: clean_docs[0],
        31: apply_random_edits(rng, clean_docs[1], 1),
        40: [*unique_words, *clean_docs[2][:60]],
        41: clean_docs[3][:70],
        50: [*random_words(rng, 30_000), *benchmark_words],
    }
    texts = {
        doc_id: " ".join(words)
        for doc_id, words in {**dict(enumerate(clean_docs)), **injected_docs}.items()
    }
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    rows += [
        rows[4],
        (22, None, None, None, None),
        (12, " ".join(random_words(rng, 99)), None, None, None),
    ]
    rows.append((None, texts[5], "xx", "web", 1))
    table(spark, [(1, " ".join(benchmark_words))], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark")
    )

    documents_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = documents_df
        documents_df = freeze(stage(spark, documents_df, str(tmp_path))).rows
        assert documents_df.dtypes == input_df.dtypes
        dropped_ids[name] = set(values(input_df)) - set(values(documents_df))
    assert dropped_ids == {
        "language_id": {20, 21, 22},
        "near_duplicates": {30, 31},
        "substring_dedup": {41},
        "decontamination": {50},
    }
    output_rows = documents_df.collect()
    trimmed_text = " ".join(unique_words) + " "
    assert [row[:5] for row in output_rows if row[:5] not in rows] == [
        (40, trimmed_text, "xx", "web", len(trimmed_text))
    ]
    assert_conflicting_columns_preserved(output_rows)
    assert values(
        corpus_pipeline.packing(spark, documents_df, str(tmp_path)).where("start = 0")
    ) == values(documents_df)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name, schema in (("documents", DOCUMENT_SCHEMA), ("benchmark", ITEM_SCHEMA)):
        table(spark, [], schema).write.parquet(str(tmp_path / name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_end_to_end_run_packs_clean_documents_and_text_exceeding_slice_size(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 200)) for _ in range(5)]
    long_text = " ".join(random_words(rng, SLICE_BYTES // 5)) + " "
    rows = [
        (doc_id, text, "xx", "web", len(text))
        for doc_id, text in enumerate([*texts, texts[0], long_text + texts[1], "!"])
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents"))
    table(spark, [(1, texts[4])], ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark")
    )
    expected_rows = [
        (doc_id, text)
        for doc_id, text in enumerate([*texts[:4], None, None, long_text])
        if text
    ]
    packed_dfs = corpus_pipeline.run(spark, str(tmp_path)), pack_for_pretraining(
        table(spark, expected_rows)
    )
    assert len(long_text) > SLICE_BYTES
    assert_same_rows(*(df.groupBy("doc_id").sum("length") for df in packed_dfs))
