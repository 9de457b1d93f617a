"""Estimate example difficulty, adjusted for the ability of the answering models (Rasch model).

Abilities and difficulties are fitted on the log scale, each with a standard normal prior, and both
stay in DataFrames. Each iteration joins the abilities to the examples, solves for each difficulty
on the executors, and takes a Newton step for each *rater* (a run and model pair). Alternating
updates converge slowly, so Anderson acceleration combines the last few steps, using only their
inner products. Examples with the same raters and number of correct answers share a difficulty, so
each such response *pattern* is processed once per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, xxhash64

from intentscope.functions.values import exprs
from intentscope.session import materialize

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 300
_ANDERSON_HISTORY_SIZE = 8


def example_difficulty(labelled: DataFrame) -> DataFrame:
    """Return each example's answer count ``n``, ``n_correct`` and fitted ``difficulty``.

    A rater answers correctly with probability ``ability / (ability + difficulty)``.
    """
    answers = labelled.withColumn("rater", xxhash64("run_label", "model"))
    count_exprs = exprs("count(*) AS n", "count_if(correct) AS n_correct")
    examples = materialize(
        answers.groupBy("example_id")
        .agg(expr("sort_array(collect_list(rater)) AS raters"), *count_exprs)
        .withColumn("pattern", expr("unhex(md5(to_json(struct(raters, n_correct))))"))
    )
    pattern_raters = materialize(
        examples.groupBy("pattern", "raters", "n_correct")
        .agg(count("*").alias("examples"))
        .selectExpr("pattern", "n_correct", "examples", "explode(raters) AS rater")
    )
    raters = (
        answers.groupBy("rater")
        .agg(*count_exprs)
        .selectExpr(
            "rater",
            "n_correct AS hits",
            "ln((n_correct + 1) / (n - n_correct + 1)) AS ability",
            "CAST(array() AS array<struct<step: double, target: double>>) AS history",
        )
    )
    difficulties = _solve_pattern_difficulties(
        pattern_raters, _fit_abilities(pattern_raters, materialize(raters))
    )
    return examples.join(
        materialize(difficulties.select("pattern", "difficulty")), "pattern"
    ).selectExpr("example_id", "n", "n_correct", "exp(difficulty) AS difficulty")


def _fit_abilities(pattern_raters: DataFrame, raters: DataFrame) -> DataFrame:
    """Fit rater abilities using Anderson-accelerated Newton steps.

    If a step lowers the likelihood, backtrack to an unaccelerated step, halving it on each retry.
    """
    accepted, best_likelihood, history_size, step_size = raters, -np.inf, 0, 1.0
    for _ in range(_MAX_ITERATIONS):
        updated, history_size = materialize(
            _compute_ability_step(pattern_raters, raters)
        ), min(history_size + 1, _ANDERSON_HISTORY_SIZE)
        steps = [f"history[{i}].step" for i in range(history_size)]
        inner_products = [f"sum({a} * {b})" for a in steps for b in steps]
        likelihood, max_step, *inner_products = updated.selectExpr(
            "sum(likelihood)", f"max(abs({steps[0]}))", *inner_products
        ).first()
        if not max_step or max_step < _TOLERANCE:
            return updated
        if likelihood < best_likelihood - 1e-12 * abs(best_likelihood):
            fallback_ability = expr(f"ability + {step_size}D * history[0].step")
            raters = accepted.withColumns(
                {"ability": fallback_ability, "history": F.slice("history", 1, 1)}
            )
            history_size, step_size = 1, step_size / 2
            continue
        weights = _compute_mixing_weights(
            np.reshape(inner_products, (history_size, history_size))
        )
        mixed_ability = sum(
            weight * col("history")[i]["target"] for i, weight in enumerate(weights)
        )
        accepted = updated
        best_likelihood = likelihood
        step_size = 1.0
        raters = updated.withColumn("ability", mixed_ability)
    raise ArithmeticError(f"abilities did not settle in {_MAX_ITERATIONS} passes")


def _compute_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to one, that minimize the norm of the combined step."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _compute_ability_step(pattern_raters: DataFrame, raters: DataFrame) -> DataFrame:
    """Prepend each rater's next Newton step to its ``history`` and add its ``likelihood`` term."""
    rater_totals = (
        _solve_pattern_difficulties(pattern_raters, raters)
        .selectExpr(
            "*", "difficulty * (n_correct + difficulty / 2) / size(seats) AS cost"
        )
        .selectExpr("examples", "cost", "difficulty", "inline(seats)")
        .selectExpr("*", "exp(ability - difficulty) AS odds")
        .groupBy("rater")
        .agg(
            *exprs(
                "sum(examples * odds / (1 + odds)) AS expected",
                "sum(examples * odds / pow(1 + odds, 2)) AS information",
                "sum(examples * (log1p(odds) + cost)) AS cost",
            )
        )
    )
    step_sql = "(hits - expected - ability) / (1 + information)"
    return (
        raters.join(rater_totals, "rater")
        .withColumn("step", expr(step_sql))
        .selectExpr(
            "rater",
            "hits",
            "ability",
            "ability * (hits - ability / 2) - cost AS likelihood",
            f"""slice(array_prepend(history, struct(step, ability + step AS target)), 1, {_ANDERSON_HISTORY_SIZE})
            AS history""",
        )
    )


def _solve_pattern_difficulties(
    pattern_raters: DataFrame, raters: DataFrame
) -> DataFrame:
    """Collect each pattern's raters and abilities into ``seats`` and solve for ``difficulty``."""
    patterns = (
        pattern_raters.join(raters.select("rater", "ability"), "rater")
        .groupBy("pattern", "n_correct", "examples")
        .agg(expr("collect_list(struct(rater, ability)) AS seats"))
    )

    @arrow_udf("double")
    def solve_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (pa.array(_solve_difficulties(*batch)) for batch in batches)

    return patterns.withColumn(
        "difficulty", solve_batches(col("seats.ability"), "n_correct")
    )


def _solve_difficulties(abilities: pa.Array, n_correct: pa.Array) -> np.ndarray:
    rater_counts = abilities.value_lengths().to_numpy()
    correct_counts = n_correct.to_numpy()
    row_ids = np.repeat(np.arange(len(rater_counts)), rater_counts)
    abilities = abilities.flatten().to_numpy()
    # Newton's method, falling back on bisection whenever it would leave the bracket of the root.
    low = -correct_counts - 1.0
    high = rater_counts - correct_counts + 1.0
    difficulty = np.zeros(len(rater_counts))
    for _ in range(_MAX_ITERATIONS):
        p_correct = (1 + np.tanh((abilities - difficulty[row_ids]) / 2)) / 2
        gradient = np.bincount(row_ids, p_correct) - correct_counts - difficulty
        step = gradient / (1 + np.bincount(row_ids, p_correct * (1 - p_correct)))
        converged = np.abs(step) < 1e-12
        if converged.all():
            break
        low = np.where(step > 0, difficulty, low)
        high = np.where(step > 0, high, difficulty)
        difficulty = np.where(
            converged | (np.abs(step) < (high - low) / 2),
            difficulty + step,
            (low + high) / 2,
        )
    return difficulty
