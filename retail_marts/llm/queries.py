"""Entry points that run each corpus operator on a directory of tables with its production settings.

Where an operator's output is large, such as token ids or texts, the query returns counts and digests instead.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from retail_marts.functions.frames import create_local_df
from retail_marts.llm.bpe import BpeTokenizer, encode_documents
from retail_marts.llm.chat import (
    digest_conversations,
    format_conversations,
    parse_formatted,
)
from retail_marts.llm.exact_dedup import find_exact_duplicates
from retail_marts.llm.filter_audit import audit_filters, evaluate_document_filters
from retail_marts.llm.minhash import MinHash
from retail_marts.llm.mixing import fit_mixture, profile_documents, tempered_targets
from retail_marts.llm.near_dedup import find_near_duplicates
from retail_marts.llm.quality import evaluate_quality, learn_quality_rules
from retail_marts.llm.quality_classifier import train_quality_classifier
from retail_marts.llm.secret_scan import PATTERNS, find_secrets
from retail_marts.llm.tables import read_corpus_table
from retail_marts.llm.token_files import read_token_files, write_token_files
from retail_marts.llm.url_filter import ALLOW, BLOCK, UrlIndex, evaluate_urls
from retail_marts.sources.paths import ScratchFolder

# The crawl's URL rules, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Minimum score to keep a document. Dropping a good document costs more than keeping a poor one.
MIN_QUALITY_SCORE = 0.3

# Maps each letter in the audit's filter orderings to a flag column from `evaluate_document_filters`.
AUDITED_FILTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbols",
    "E": "duplicate",
}


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    return encode_documents(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets are at least 80% similar, and keep the first of each cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw, flattening token shares by source, language and topic."""
    profile = profile_documents(read_corpus_table(spark, data_dir, "documents"))
    return fit_mixture(profile, tempered_targets(profile)).draw(profile)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical texts, and keep the last of each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus the spans of all secrets, encoded or not.

    The span of an assignment runs from its name to the end of its value.
    """

    def format_spans_sql(findings_col: str) -> str:
        return f"array_join(transform({findings_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    scanned = find_secrets(
        read_corpus_table(spark, data_dir, "documents"), with_names=True
    )
    return scanned.withColumn(
        "plain", expr("filter(secrets, s -> s.layers = '')")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        "bigint(size(secrets) - size(plain)) AS n_encoded",
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations and parse them back from token ids, returning counts and digests of turns and loss text."""
    tokenizer = BpeTokenizer(conversations.sparkSession)
    return digest_conversations(
        parse_formatted(format_conversations(conversations, tokenizer), tokenizer)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    documents = read_corpus_table(spark, data_dir, "documents")
    results = evaluate_quality(
        documents,
        learn_quality_rules(documents, read_corpus_table(spark, data_dir, "labels")),
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to compressed token files, terminated by id 0, and read back each one's location and checksum."""
    output_dir = str(ScratchFolder(spark, "packed-tokens"))
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, end_id=0
    )
    return read_token_files(spark, output_dir).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in `URL_RULES` and verdict, which defaults to `allow`."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    index = UrlIndex.build(rules, str(ScratchFolder(spark, "url-rules")))
    results = evaluate_urls(read_corpus_table(spark, data_dir, "pages"), index)
    return results.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a classifier trained with a 20% holdout."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = train_quality_classifier(documents, labels.filter(~held_out)).score(
        documents
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, good and toxic documents removed per source at each step of every ordering of the five filters."""
    results = evaluate_document_filters(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    filters = {letter: col(flag_col) for letter, flag_col in AUDITED_FILTERS.items()}
    label_flags = {"good_lost": col("good"), "toxic_lost": col("toxic")}
    return audit_filters(results, filters, col("source"), label_flags, col("copies"))


FILTER_INTERACTIONS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY body) AS first_id
    FROM documents
),
judged AS (
    SELECT part,
        if(len(words) < 50, 'A', '') || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '') || if(doc_id > first_id, 'E', '') AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic, count(*) AS n
    FROM texts GROUP BY 1, 2, 3, 4
),
steps AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_position([contains(fails, filter_order[i]) FOR i IN range(1, 6)], true), 6) AS removed_at
    FROM judged, (SELECT unnest({list(map("".join, permutations(AUDITED_FILTERS)))}) AS filter_order),
        (SELECT unnest(range(1, 6))::INT AS step)
)
SELECT part, filter_order, step,
    sum(if(removed_at > step, n, 0))::BIGINT AS kept, sum(if(removed_at = step, n, 0))::BIGINT AS removed,
    sum(if(removed_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
    sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
    sum(if(removed_at = step AND good, n, 0))::BIGINT AS good_lost,
    sum(if(removed_at = step AND toxic, n, 0))::BIGINT AS toxic_lost,
    sum(sum(if(removed_at = step, n, 0))) OVER (PARTITION BY part, letter)::BIGINT AS shapley, letter AS "filter"
FROM steps GROUP BY part, filter_order, step, letter
"""
