"""Check dataset quality before paying for a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline

from intentscope.config import Taxonomy
from intentscope.functions.values import exprs, ratio_or_zero
from intentscope.operators.answers import with_examples
from intentscope.operators.outcomes import FINISHED
from intentscope.operators.requests import INPUT_LIMITS


def dataset_profile(clean_examples: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Profile example counts, duplication and text lengths per label, including unused intents."""
    intents = (
        clean_examples.sparkSession.range(1)
        .select(inline(taxonomy.entries()))
        .selectExpr("intent AS intent_type")
    )
    profile = (
        clean_examples.unionByName(intents, allowMissingColumns=True)
        .groupBy("intent_type")
        .agg(
            *exprs(
                "count(text) AS n_examples",
                "count(DISTINCT text) AS n_texts",
                "count(DISTINCT batch_id) AS n_batches",
                f"count_if(length(text) > {INPUT_LIMITS['text']}) AS too_long",
                "avg(length(text)) AS avg_chars",
            )
        )
    )
    total_examples = clean_examples.agg(count("*")).scalar()
    return profile.select(
        "intent_type",
        taxonomy.code_of(col("intent_type")).alias("code"),
        *profile.columns[1:],
        ratio_or_zero(col("n_examples"), total_examples).alias("share"),
    )


def label_conflicts(clean_examples: DataFrame) -> DataFrame:
    """Find texts with conflicting labels.

    ``forced_errors`` is the minimum error count for a model that predicts one label per text.
    """
    label_counts = clean_examples.groupBy("text", "intent_type").agg(
        count("*").alias("n")
    )
    text_stats = label_counts.groupBy("text").agg(
        *exprs(
            "sum(n) AS n_examples",
            "count(*) AS n_labels",
            "min(struct(-n, intent_type)).intent_type AS top_label",
            "sum(n) - max(n) AS forced_errors",
        )
    )
    return text_stats.filter("n_labels > 1")


def generation_yield(priced_requests: DataFrame) -> DataFrame:
    """Summarize generation requests per intent: examples requested, examples produced and cost."""
    is_finished_sql = f"status = '{FINISHED}'"
    requested_count_sql = rf"if({is_finished_sql} AND generate_count RLIKE r'\A[0-9]{{1,9}}\z', bigint(generate_count), 0)"
    requests = with_examples(priced_requests).selectExpr(
        "intent_type",
        f"{is_finished_sql} AS finished",
        f"{requested_count_sql} AS asked",
        "coalesce(array_size(examples), 0) AS received",
        "prompt_cost_usd + completion_cost_usd AS cost",
        "examples.text AS texts",
    )
    # Count request-level metrics once: on the first sentence's row, or the only row if it has none.
    sentences = requests.selectExpr(
        "* EXCEPT (texts)", "posexplode_outer(texts) AS (pos, text)"
    )
    request_metrics = {
        "n_requests": "1",
        "finished": "int(finished)",
        "asked": "asked",
        "produced": "received",
        "short_answers": "int(received < asked)",
        "cost": "coalesce(cost, 0)",
    }
    text_totals = sentences.groupBy("intent_type", "text").agg(
        *exprs(
            *(
                f"sum(if(pos > 0, 0, {expr})) AS {name}"
                for name, expr in request_metrics.items()
            )
        )
    )
    intent_totals = text_totals.groupBy("intent_type").agg(
        *exprs(
            "count(text) AS distinct_texts",
            *(f"sum({name}) AS {name}" for name in request_metrics),
        )
    )
    return intent_totals.selectExpr(
        "intent_type",
        "n_requests",
        "finished",
        "asked",
        "produced",
        "distinct_texts",
        "short_answers",
        "double(cost) AS cost_usd",
        "try_divide(double(cost), distinct_texts) AS cost_per_text_usd",
    )
