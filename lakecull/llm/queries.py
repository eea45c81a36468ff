"""Queries that run each corpus operator over a full table in a data directory, with production parameters.

Where a result can be expressed in SQL, a DuckDB reference query is defined alongside it as its specification.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecull.llm import filter_audit
from lakecull.llm.decontamination import find_contamination
from lakecull.llm.html_extraction import extract_main_text
from lakecull.llm.importance_resampling import (
    HashedNgramFeaturizer,
    ImportanceModel,
    sample_gumbel_top_k,
)
from lakecull.llm.jaccard_join import JaccardJoin
from lakecull.llm.kneser_ney import train_kneser_ney
from lakecull.llm.language_id import train_language_identifier
from lakecull.llm.license_scan import scan_licenses
from lakecull.llm.nearest_neighbours import find_nearest_neighbours
from lakecull.llm.packing import SequenceLimits, pack_examples
from lakecull.llm.substring_dedup import remove_repeated_passages
from lakecull.llm.token_files import write_token_files
from lakecull.llm.url_filter import ALLOW, BLOCK, classify_urls
from lakecull.operators.frames import create_literal_df
from lakecull.sources.folders import scan_table
from lakecull.workspace import new_scratch_path

SITE_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return find_contamination(
        scan_table(spark, data_dir, "documents"),
        scan_table(spark, data_dir, "benchmark"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), placed AS (
    SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT * FROM (
        SELECT is_item, id, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text
            || ' ' || lead(word, 3) OVER in_text || ' ' || lead(word, 4) OVER in_text AS shingle
        FROM placed WINDOW in_text AS (PARTITION BY is_item, id ORDER BY place)
    ) WHERE shingle IS NOT NULL
    UNION ALL
    SELECT DISTINCT text.is_item, text.id, array_to_string(short.words, ' ') AS shingle
    FROM worded short, worded text
    WHERE short.is_item AND len(short.words) BETWEEN 1 AND 4 AND (NOT text.is_item OR text.words = short.words)
        AND contains(' ' || array_to_string(text.words, ' ') || ' ', ' ' || array_to_string(short.words, ' ') || ' ')
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, i.size AS item_shingles, count(*) AS shared_shingles,
    count(*) / i.size AS containment
FROM shingles d JOIN items i USING (shingle) WHERE NOT d.is_item
GROUP BY d.id, i.id, i.size HAVING 5 * count(*) >= 4 * i.size
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, using a Jaccard threshold of 0.85 on 4-word shingles."""
    return JaccardJoin(
        scan_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Kneser-Ney trigram model, holding out one of seven folds from training."""
    documents = scan_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, 7).alias("held_out"), "text"
    )
    model = train_kneser_ney(documents.where("NOT held_out"))
    train_tokens = F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens")
    scored_df = model.score(documents)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def pack_for_pretraining(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_examples(documents, "byte_bpe_50k.json", end_id=1, max_gap=16)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the ``documents`` table into pretraining sequences."""
    return pack_for_pretraining(scan_table(spark, data_dir, "documents"))


def pack_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack prompt-response examples into sequences of at most 2048 tokens, 6 segments and 1664 loss tokens.

    Each assistant turn is paired with the preceding turn as its prompt; any other turn becomes a prompt-only example.
    ``example_id`` is the xxhash64 of the conversation id and the response's turn number. Duplicate turns are
    deduplicated by keeping the lexicographically greatest text.
    """
    turns = scan_table(spark, data_dir, "conversations")
    is_assistant = F.col("role").eqNullSafe("assistant")
    example_id = F.xxhash64(
        "conv_id", F.col("turn") + (~is_assistant).cast("int")
    ).alias("doc_id")
    examples = turns.groupBy(example_id).agg(
        F.max(F.when(~is_assistant, F.col("text"))).alias("prompt"),
        F.max(F.when(is_assistant, F.col("text"))).alias("text"),
    )
    limits = SequenceLimits(tokens=2048, segments=6, loss_tokens=1664)
    chunks = pack_examples(
        examples, "byte_bpe_50k.json", end_id=1, limits=limits, prompt="prompt"
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnsRenamed(
        {"doc_id": "example_id", "ids": "ids_crc32"}
    )


def classify_page_urls(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page URL as allowed or blocked, using the site rules and a URL blocklist."""
    rules = create_literal_df(
        pages.sparkSession,
        SITE_RULES,
        {"host": "string", "path": "string", "verdict": "string"},
    )
    classified_df = classify_urls(pages.select("page_id", "url"), blocklist, rules)
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def _url_parts_sql(table_name: str) -> str:
    return rf"""
    SELECT *, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), '{ascii_uppercase}', '{ascii_lowercase}')
            AS host,
        nullif(regexp_replace(regexp_replace(host, '(?s)^(.*@)?(www\.)?', ''), '\.?(:80|:443)?$', ''), '')
            || rtrim(path, '/') || '?' || coalesce(array_to_string(list_sort(list_filter(
                string_split(regexp_extract(url, '://[^?#]*\??([^#]*)', 1), '&'),
                lambda it: it <> '' AND NOT regexp_matches(it, '(?i)^(utm_\w*|gclid|fbclid|msclkid|ref)(=|$)')
            )), '&'), '') AS address
    FROM {table_name}"""


# Reads from the ``pages`` and ``blocked`` tables.
CLASSIFY_PAGE_URLS_SQL = f"""
SELECT page_id, host, path, site || start AS rule, coalesce(ruling, if(listed, 'block', 'allow')) AS verdict, listed
FROM (
    SELECT *, coalesce(address IN (SELECT address FROM ({_url_parts_sql("blocked")})), false) AS listed
    FROM ({_url_parts_sql("pages")}))
LEFT JOIN (VALUES {", ".join(map(str, SITE_RULES))}) rules(site, start, ruling)
    ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files, then read them back to get each document's offset, token count and checksum."""
    documents = scan_table(spark, data_dir, "documents")
    dataset = write_token_files(
        documents, new_scratch_path(spark, "tokens"), "word_bpe_49k.json", end_id=2
    )
    return dataset.read(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    held_out = _in_fold(0, 5).alias("held_out")
    documents = scan_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = train_language_identifier(documents.where("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and their most restrictive license category."""
    return scan_licenses(scan_table(spark, data_dir, "documents")).select(
        "doc_id", "category", "licenses", "notices"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 50-word passages and return word counts and a digest of each remaining text."""
    deduplicated_df = remove_repeated_passages(
        scan_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = scan_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark, and its rank if in the 10% sample."""
    documents = scan_table(spark, data_dir, "documents")
    target = scan_table(spark, data_dir, "benchmark")
    model = ImportanceModel.fit(
        documents, target, HashedNgramFeaturizer(longest=1, buckets=10_000)
    )
    sampled_df = sample_gumbel_top_k(
        model.weigh(documents), share=0.1, min_words=20, seed=2024
    )
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-language removal counts at each step of every permutation of five quality filters."""
    filters = {
        "A": filter_audit.word_count_below(100),
        "B": filter_audit.distinct_words_below(80),
        "C": filter_audit.uppercase_above(10),
        "D": F.col("text").rlike("[#$%&*|]"),
        "E": filter_audit.TableLevelFilter.COPY,
    }
    documents = scan_table(spark, data_dir, "documents")
    labels = scan_table(spark, data_dir, "labels")
    return filter_audit.audit_filters(documents, labels, filters, part="lang")


FILTER_STEPS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, if(len(words) < 100, 'A', '') || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM worded
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS it
), steps AS (
    SELECT a.it || b.it || c.it || d.it || e.it AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e WHERE list_unique([a.it, b.it, c.it, d.it, e.it]) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed, count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = filter_order[step]) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM fates GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(
        scan_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
