"""Queries that run each corpus operator on a folder's tables and return per-row counts and digests.

Queries that can be expressed in SQL are followed by the equivalent DuckDB statement.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
)

from intentscope.llm import (
    bpe,
    corpus,
    decontamination,
    jaccard,
    language,
    quality,
    simhash,
    substrings,
    token_files,
    toxicity,
    warc,
)
from intentscope.llm.corpus import read_table
from intentscope.llm.fill_in_middle import fill_in_middle, restore_text
from intentscope.llm.line_dedup import drop_repeated_lines
from intentscope.llm.text import ASCII_WHITESPACE
from intentscope.session import new_scratch_path

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.clean_documents(docs).drop("text", "clean_text")


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token ids and return each document's offset, size and checksum."""
    docs = read_table(spark, folder, "documents")
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, path, corpus.BYTE_TOKENIZER, corpus.END_OF_DOCUMENT
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_bytes").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a digest of the cleaned text."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents"))
    digest = sha2("clean_text", 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


LINE_DEDUP_SQL = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM texts),
stripped AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines),
judged AS (
    SELECT *, length(bare) >= 10
        AND doc_id > min(doc_id) OVER (PARTITION BY {_ASCII_LOWER_SQL.format("bare")}) AS dropped
    FROM stripped)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_table(spark, folder, "documents")
    is_holdout = corpus.is_language_holdout()
    model = language.fit_language_model(docs.filter(~is_holdout))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, corpus.toxicity_model(docs, folder)).select(
        "doc_id",
        corpus.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated spans and return word counts and a digest of the remaining words."""
    cleaned = substrings.drop_repeated_spans(read_table(spark, folder, "documents"))
    normalized = regexp_replace(
        btrim("clean_text", lit(ASCII_WHITESPACE)), r"\s(?:\s+|(?<! ))", " "
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT doc_id, word, n,
        size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, n) > 1 AS is_repeat
    FROM windows),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY n ROWS 19 PRECEDING) AS removed
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read the captures back and report how each was stored."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, datetime.now(UTC))
    return warc.assemble_captures(
        warc.read_records(spark, path, payloads=False)
    ).selectExpr(
        "bigint(get(metadata, 0).fields['page-id']) AS page_id",
        "coalesce(response.payload_bytes, original.payload_bytes) AS payload_bytes",
        "substring_index(response.payload_digest, ':', -1) AS payload_digest",
        "response.record_type",
        "bigint(get(original.fields, 0)['page-id']) AS refers_to",
    )


WARC_CAPTURES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
compared AS (
    SELECT *, CASE WHEN strlen(html) >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared"""


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items.

    ``n_near`` also counts windows that match with up to two inserted words, including those words.
    """
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


BENCHMARK_DECONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all({_ASCII_LOWER_SQL.format("coalesce(text, '')")},
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
places AS (
    SELECT is_item, id, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS n
    FROM texts),
windows AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, id ORDER BY n ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM places),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.n, doc.n + least(item.total, 13))) AS place
    FROM windows doc JOIN windows item USING (word)
    WHERE item.is_item AND item.n <= greatest(item.total - 12, 1)
        AND NOT doc.is_item AND starts_with(doc.phrase, item.phrase)),
excerpts AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY n ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS ahead
    FROM places),
wanted AS (
    SELECT DISTINCT word, ahead[1:13] AS phrase FROM excerpts
    WHERE is_item AND n <= greatest(total - 12, 1)),
second_words AS (
    SELECT *, unnest(list_append(ahead[2:4], '')) AS second FROM excerpts WHERE NOT is_item),
nearby AS MATERIALIZED (
    SELECT id, n, ahead, phrase FROM second_words doc JOIN wanted item
        ON doc.word = item.word AND second = coalesce(phrase[2], '')
    WHERE list_contains(ahead, phrase[-1]) AND list_has_all(ahead, phrase)),
near_matches AS (
    SELECT id, n, min(len(phrase) + (a <= len(phrase))::INT + (b <= len(phrase) + 1)::INT) AS size
    FROM nearby, range(2, 16) one_gap(a), range(3, 17) other_gap(b)
    WHERE a < b AND (ahead[1:a - 1] || ahead[a + 1:b - 1] || ahead[b + 1:])[1:len(phrase)] = phrase
    GROUP BY id, n, phrase),
near AS (
    SELECT id, count(DISTINCT place) AS n_near
    FROM (SELECT id, unnest(range(n, n + size)) AS place FROM near_matches) GROUP BY id)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(max(n_near), 0) AS n_near
FROM texts LEFT JOIN hits USING (id) LEFT JOIN near USING (id) WHERE NOT is_item GROUP BY id"""


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode_documents(docs, corpus.WORD_TOKENIZER, decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shingle_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 0.9 Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, folder, "documents")
    groups = jaccard.jaccard_join(docs, shingle_words=3, min_percent=90).groups
    return groups.select("doc_id", "n_shingles", "component_id")


def fill_in_middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's split points and digests of its transformed and restored text."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )
