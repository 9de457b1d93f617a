"""Error analysis queries on the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.analysis import mistakes
from intentscope.queries.inputs import labelled_predictions
from intentscope.queries.views import LABELLED_CTE
from intentscope.sources.tables import Tables

_POOLED_CTE = f"""{LABELLED_CTE},
    pooled AS (
        SELECT example_id, arg_min(truth, result_id) AS truth, arg_min(text, result_id) AS text,
               count(*) AS n, count(*) FILTER (NOT correct) AS misses
        FROM labelled GROUP BY example_id)"""
_CELLS_CTE = f"""{LABELLED_CTE},
    cells AS (
        SELECT run_label, model, truth, prediction, count(*) AS n,
               sum(n) OVER (PARTITION BY run_label, model, truth) AS support,
               arg_min(text, result_id) AS sample_text
        FROM labelled GROUP BY 1, 2, 3, 4)"""


def top_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent misclassifications per run and model, with sample texts."""
    return mistakes.top_confusions(labelled_predictions(Tables(spark, folder)))


TOP_CONFUSIONS_SQL = f"""
    WITH {_CELLS_CTE}
    SELECT run_label, model,
           row_number() OVER (
               PARTITION BY run_label, model ORDER BY n DESC, truth, prediction)::INT AS place,
           truth, prediction, n, n / support AS share, sample_text
    FROM cells WHERE truth != prediction QUALIFY place <= 5"""


def invented_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Match out-of-taxonomy predictions to the nearest intent to tell typos from real errors."""
    tables = Tables(spark, folder)
    return mistakes.invented_labels(labelled_predictions(tables), tables.taxonomy())


def _to_single_byte_sql(text_expr: str) -> str:
    """Build SQL that encodes each character as one byte, based on its position in the intent.

    This is needed because DuckDB computes edit distance over bytes rather than characters.
    """
    chars_expr = f"regexp_extract_all({text_expr}, '(?s).')"
    return f"array_to_string([chr(32 + strpos(intent, c)::INT) FOR c IN {chars_expr}] || [''], '')"


INVENTED_LABELS_SQL = f"""
    WITH {LABELLED_CTE},
    nearest AS (
        SELECT prediction, intent AS nearest_intent,
               levenshtein({_to_single_byte_sql("prediction")}, {_to_single_byte_sql("intent")})::INT
                   AS distance
        FROM (SELECT DISTINCT prediction FROM labelled), intents
        QUALIFY row_number() OVER (PARTITION BY prediction ORDER BY distance, code::BIGINT) = 1)
    SELECT prediction AS label, count(*) AS n, count(DISTINCT model) AS n_models, nearest_intent,
           distance, count(*) FILTER (truth = nearest_intent) AS recoverable
    FROM labelled JOIN nearest USING (prediction) WHERE distance > 0 GROUP BY ALL"""


def hard_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 examples with the highest error rate for each intent."""
    return mistakes.hard_examples(labelled_predictions(Tables(spark, folder)))


HARD_EXAMPLES_SQL = f"""
    WITH {_POOLED_CTE}
    SELECT example_id, truth,
           row_number() OVER (
               PARTITION BY truth ORDER BY misses / n DESC, n DESC, example_id)::INT AS place,
           text, n, misses, misses / n AS miss_rate
    FROM pooled WHERE misses > 0 QUALIFY place <= 20"""


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely mislabelled examples, where most predictions agree on a different intent."""
    tables = Tables(spark, folder)
    return mistakes.suspect_labels(labelled_predictions(tables), tables.taxonomy())


SUSPECT_LABELS_SQL = f"""
    WITH {_POOLED_CTE}
    SELECT example_id, p.text, p.truth, intent AS suggested, count(*) AS votes, n
    FROM pooled p JOIN labelled USING (example_id) JOIN intents ON intent = prediction
    WHERE n >= 3 AND intent != p.truth GROUP BY ALL HAVING votes > n / 2"""


def frequent_missed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find texts that each account for at least 1% of a model's misclassifications."""
    return mistakes.frequent_missed_texts(labelled_predictions(Tables(spark, folder)))


FREQUENT_MISSED_TEXTS_SQL = f"""
    WITH {LABELLED_CTE}
    SELECT model, text, count(*) AS misses,
           sum(misses) OVER (PARTITION BY model)::BIGINT AS total_misses
    FROM labelled WHERE NOT correct GROUP BY model, text QUALIFY 100 * misses >= total_misses"""


def repeat_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model's prediction consistency on duplicate texts within a run."""
    return mistakes.repeat_consistency(labelled_predictions(Tables(spark, folder)))


REPEAT_CONSISTENCY_SQL = f"""
    WITH {LABELLED_CTE}
    SELECT a.run_label, a.model, count(DISTINCT b.text) AS repeated_texts,
           count(DISTINCT b.text) FILTER (a.prediction != b.prediction) AS unstable_texts,
           count(b.text) AS pairs, count(*) FILTER (a.prediction = b.prediction) AS agreeing_pairs,
           agreeing_pairs / nullif(pairs, 0) AS consistency
    FROM labelled a LEFT JOIN labelled b
        ON a.run_label = b.run_label AND a.model = b.model AND a.text = b.text
           AND a.result_id < b.result_id
    GROUP BY a.run_label, a.model"""


def confusable_label_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of labels that a model confuses, as candidates for merging or rewording."""
    return mistakes.confusable_label_groups(labelled_predictions(Tables(spark, folder)))


CONFUSABLE_LABEL_GROUPS_SQL = f"""
    WITH RECURSIVE {_CELLS_CTE},
    links AS (
        SELECT run_label, model, unnest([truth, prediction]) AS label,
               unnest([prediction, truth]) AS other
        FROM cells
        WHERE truth != prediction AND truth != 'None' AND prediction != 'None'
              AND n >= 2 AND 20 * n >= support),
    reach AS (
        SELECT * FROM links
        UNION
        SELECT r.run_label, r.model, r.label, l.other
        FROM reach r JOIN links l
            ON l.run_label = r.run_label AND l.model = r.model AND l.label = r.other)
    SELECT run_label, model, label, min(other) AS group_label, count(DISTINCT other) AS group_size
    FROM reach GROUP BY ALL"""
