"""Queries on the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, percentile_approx

from intentscope.analysis import dataset as analysis
from intentscope.operators import examples
from intentscope.queries.views import CATCH_ALL_CODE, CLEAN_EXAMPLES_CTE, strip_sql
from intentscope.session import new_scratch_path
from intentscope.sources import dataset as csv_dataset
from intentscope.sources.example_store import ExampleStore
from intentscope.sources.tables import Tables


def clean_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored examples that are valid for evaluation, with label and text trimmed."""
    return examples.clean_examples(Tables(spark, folder)["examples"]).drop("code")


CLEAN_EXAMPLES_SQL = f"WITH {CLEAN_EXAMPLES_CTE} SELECT * FROM clean"


def lookup_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Map each example's folder code to an intent and its label to a code, and flag mismatches."""
    tables = Tables(spark, folder)
    return examples.lookup_labels(
        tables["examples"].drop("batch_id", "text"), tables.taxonomy()
    )


LOOKUP_LABELS_SQL = f"""
    SELECT example_id, e.code, intent_type, coalesce(by_code.intent, 'None') AS code_intent,
           coalesce(by_name.code, {CATCH_ALL_CODE}) AS intent_code,
           coalesce(by_name.code, {CATCH_ALL_CODE}) != e.code AS misfiled
    FROM examples e
    LEFT JOIN intents by_code ON by_code.code = e.code
    LEFT JOIN intents by_name ON by_name.intent = e.intent_type"""


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile class balance, duplicates and overlong texts as a check before a paid run."""
    return analysis.dataset_profile(
        clean_examples(spark, folder), Tables(spark, folder).taxonomy()
    )


DATASET_PROFILE_SQL = f"""
    WITH {CLEAN_EXAMPLES_CTE}
    SELECT coalesce(intent_type, intent) AS intent_type, code, count(text) AS n_examples,
           count(DISTINCT text) AS n_texts, count(DISTINCT batch_id) AS n_batches,
           count(*) FILTER (length(text) > 200) AS too_long, avg(length(text)) AS avg_chars,
           count(text) / greatest((SELECT count(*) FROM clean), 1) AS share
    FROM clean FULL JOIN intents ON intent = intent_type GROUP BY 1, 2"""


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find texts with conflicting labels, which cap the accuracy of any deterministic model."""
    return analysis.label_conflicts(clean_examples(spark, folder))


LABEL_CONFLICTS_SQL = f"""
    WITH {CLEAN_EXAMPLES_CTE}
    SELECT text, sum(n)::BIGINT AS n_examples, count(*) AS n_labels,
           first(intent_type ORDER BY n DESC, intent_type) AS top_label,
           n_examples - max(n) AS forced_errors
    FROM (SELECT text, intent_type, count(*) AS n FROM clean GROUP BY ALL)
    GROUP BY text HAVING n_labels > 1"""


def read_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dataset CSV files and return the valid examples."""
    return csv_dataset.parse_dataset_records(
        Tables(spark, folder)["dataset_files"]
    ).drop("modified_at")


# A comma or newline is a separator if an even number of quotes comes before it.
_UNQUOTED = (
    """if(starts_with(raw, '"'), replace(rtrim(raw, chr(13))[2:-2], '""', '"'), raw)"""
)
READ_DATASET_SQL = f"""
    WITH characters AS (
        SELECT path, unnest(chars) AS c, generate_subscripts(chars, 1) AS i
        FROM (SELECT path, regexp_extract_all(content, '(?s).') AS chars FROM dataset_files
              WHERE regexp_full_match(path, 'dataset/[^/]+/[^/]+\\.csv'))),
    quoting AS (
        SELECT *, count(*) FILTER (c = '"') OVER (PARTITION BY path ORDER BY i) % 2 = 0 AS outside
        FROM characters),
    in_records AS (
        SELECT *, count(*) FILTER (outside AND c = chr(10))
               OVER (PARTITION BY path ORDER BY i) AS record
        FROM quoting),
    in_fields AS (
        SELECT *, count(*) FILTER (outside AND c = ',')
               OVER (PARTITION BY path, record ORDER BY i) AS field
        FROM in_records),
    fields AS (
        SELECT path, record, field, string_agg(c, '' ORDER BY i) AS raw,
               {strip_sql(_UNQUOTED)} AS value
        FROM in_fields WHERE record > 0 AND NOT (outside AND c IN (',', chr(10)))
        GROUP BY path, record, field)
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY record) AS row_no,
           max(value) FILTER (field = 0) AS intent_type, max(value) FILTER (field = 1) AS text
    FROM fields GROUP BY path, record HAVING intent_type != '' AND text != ''"""


def write_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Export the clean examples as CSV in two batches, then read them back and count the copies."""
    clean_df = clean_examples(spark, folder)
    taxonomy = Tables(spark, folder).taxonomy()
    output_path = new_scratch_path(spark, "dataset")
    (median_id,) = clean_df.agg(percentile_approx("example_id", 0.5)).first()
    for batch_filter in (col("example_id") <= median_id, col("example_id") > median_id):
        csv_dataset.write_dataset(clean_df.filter(batch_filter), taxonomy, output_path)
    reloaded_df = csv_dataset.read_dataset(spark, output_path).withColumn(
        "code", expr("split_part(path, '/', 2)")
    )
    return reloaded_df.groupBy("intent_type", "text", "code").agg(
        count("*").alias("copies")
    )


WRITE_DATASET_SQL = f"""
    WITH {CLEAN_EXAMPLES_CTE}
    SELECT intent_type, text, coalesce(code, {CATCH_ALL_CODE}) AS code, count(*) AS copies
    FROM clean LEFT JOIN intents ON intent = intent_type GROUP BY intent_type, text, code"""


def append_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seed an example store with the clean examples, ingest the dataset files, and return its rows.

    Simulates two overlapping directory listings: first the older half of the files, then all files.
    """
    tables = Tables(spark, folder)
    files_df = tables["dataset_files"]
    store = ExampleStore(spark, new_scratch_path(spark, "examples"), tables.taxonomy())
    store.seed(clean_examples(spark, folder), source="examples")
    median_mtime = (
        tables["dataset_files"].agg(percentile_approx("modified_at", 0.5)).scalar()
    )
    store.deliver(files_df.filter(col("modified_at") <= median_mtime))
    store.deliver(files_df)
    return store.read().drop("modified_at")
