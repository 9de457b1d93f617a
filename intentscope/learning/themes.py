"""Cluster misclassified sentences to find the phrasings that a prompt should address."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from intentscope.functions.values import exprs
from intentscope.learning.features import character_ngrams
from intentscope.operators.scores import confusion_cells
from intentscope.session import materialize, task_count

_NGRAM_SIZES = (2, 3)
# Number of hash buckets for discriminative terms, which fixes the size of the centroids.
_FEATURE_COUNT = 1 << 14
_ITERATIONS = 12
# Added to every text to avoid zero vectors, for which cosine distance is undefined.
_COMMON_TERM = "*"

# Phrases are whole Latin words, and runs of three to eight letters in scripts without spaces.
_PHRASE_PATTERNS = (
    r"(\p{IsLatin}{3,})",
    *(rf"(?=([\p{{L}}&&\P{{IsLatin}}]{{{length}}}))." for length in range(3, 9)),
)
# True if a phrase is not yet selected and shares no non-Latin bigram with the selected phrases.
_IS_NEW_PHRASE_SQL = r"""
    NOT array_contains(phrases, phrase)
    AND NOT exists(regexp_extract_all(phrase, r'(?=(\P{IsLatin}{2})).'),
                   pair -> contains(array_join(phrases, ' '), pair))"""


def error_themes(
    labelled: DataFrame, themes: int = 24, max_phrases: int = 4, seed: int = 0
) -> DataFrame:
    """Group similar misclassified sentences into up to ``themes`` clusters, ranked by error count.

    Each row has the theme's size, ``share`` of all errors, distinctive ``phrases``, most frequent
    confusion and most often misclassified sentence. Every error belongs to exactly one theme.
    """
    errors = materialize(confusion_cells(labelled.filter("NOT correct"), by=["text"]))
    texts = materialize(_cluster_errors(errors, themes, seed))
    cluster_stats = texts.groupBy("cluster").agg(
        *exprs("count(*) AS n_texts", "sum(misses) AS misses"),
        expr("min(struct(-misses, text)).text AS sample_text"),
    )
    summaries = (
        cluster_stats.join(_top_confusions(errors.join(texts, "text")), "cluster")
        .join(_select_distinctive_phrases(texts, max_phrases), "cluster", "left")
        .selectExpr("struct(-misses, sample_text, misses, n_texts, phrases, top) AS t")
    )
    ranked = summaries.agg(
        *exprs("sort_array(collect_list(t)) AS ts", "sum(t.misses) AS total")
    )
    return ranked.selectExpr("total", "posexplode(ts) AS (pos, t)").selectExpr(
        "pos + 1 AS theme",
        "t.n_texts",
        "t.misses",
        "t.misses / total AS share",
        "coalesce(t.phrases, array()) AS phrases",
        "t.top.truth AS top_truth",
        "t.top.prediction AS top_prediction",
        "t.top.n / t.misses AS top_confusion_share",
        "t.sample_text",
    )


def _cluster_errors(errors: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each ``text`` with its ``misses`` and spherical k-means ``cluster``.

    Features are the discriminative terms among a text's character n-grams and true label. The label
    lets a rare phrasing cluster with its own intent instead of being equidistant from all centroids.
    """
    label = expr("'label: ' || max(struct(n, truth)).truth")
    terms = array_append(character_ngrams(_NGRAM_SIZES), label)
    texts = materialize(
        errors.groupBy("text").agg(
            F.sum("n").alias("misses"), label.alias("label"), terms.alias("terms")
        )
    )
    discriminative_terms = materialize(_select_discriminative_terms(texts))
    if num_clusters < 2 or discriminative_terms.isEmpty():
        return texts.select("text", "misses", lit(0).alias("cluster"))
    join_key = xxhash64("text").alias("key")
    occurrences = texts.select(join_key, explode("terms").alias("term")).join(
        discriminative_terms, "term", "left_semi"
    )
    terms_by_text = occurrences.groupBy("key").agg(
        collect_list("term").alias("telling")
    )
    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    partitioned = materialize(
        texts.select("text", "misses", join_key)
        .join(terms_by_text, "key", "left")
        .withColumn("terms", array_append(coalesce("telling", array()), _COMMON_TERM))
        .repartition(task_count(errors.sparkSession), "text")
        .sortWithinPartitions("text")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_FEATURE_COUNT
    )
    vectors = hashing_tf.transform(partitioned)
    k_means = KMeans(
        k=num_clusters, distanceMeasure="cosine", seed=seed, maxIter=_ITERATIONS
    )
    clustered = k_means.fit(vectors).transform(vectors)
    return clustered.selectExpr("text", "misses", "prediction AS cluster")


def _select_discriminative_terms(texts: DataFrame) -> DataFrame:
    """Select terms concentrated in a few true labels, filtering out pleasantries and names.

    A term qualifies if at least a third of the pairs of texts containing it share a label.
    """
    term_label_counts = (
        texts.withColumn("term", explode("terms")).groupBy("term", "label").count()
    )
    term_stats = term_label_counts.groupBy("term").agg(
        *exprs("sum(count) AS texts", "sum(count * (count - 1.0D)) AS same_label_pairs")
    )
    discriminative_terms = term_stats.filter(
        "texts > 1 AND 3 * same_label_pairs >= texts * (texts - 1.0D)"
    )
    return discriminative_terms.select("term")


def _top_confusions(errors: DataFrame) -> DataFrame:
    counts = errors.groupBy("cluster", "truth", "prediction").agg(F.sum("n").alias("n"))
    return counts.groupBy("cluster").agg(
        expr("min(struct(-n, truth, prediction, n)) AS top")
    )


def _select_distinctive_phrases(texts: DataFrame, max_phrases: int) -> DataFrame:
    """Select phrases frequent in each cluster and rare elsewhere; longer phrases win ties."""
    matches = (
        regexp_extract_all(lower("text"), lit(pattern)) for pattern in _PHRASE_PATTERNS
    )
    scored = materialize(
        texts.withColumn("phrase", explode(array_distinct(concat(*matches))))
        .groupBy("cluster", "phrase")
        .count()
        .withColumn(
            "score", expr("pow(count, 2) / sum(count) OVER (PARTITION BY phrase)")
        )
    )
    best_phrase_sql = (
        "min(if(is_new, struct(-score, -length(phrase), phrase), NULL)).phrase"
    )
    selected = scored.selectExpr(
        "cluster", "CAST(array() AS array<string>) AS phrases"
    ).distinct()
    for _ in range(max_phrases):
        selected = (
            scored.join(selected, "cluster")
            .withColumn("is_new", expr(_IS_NEW_PHRASE_SQL))
            .groupBy("cluster", "phrases")
            .agg(expr(f"{best_phrase_sql} AS best"))
            .selectExpr(
                "cluster", "array_compact(array_append(phrases, best)) AS phrases"
            )
        )
    return selected
