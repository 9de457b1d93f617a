"""Bradley-Terry ratings of models from their head-to-head results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from intentscope.analysis.comparisons import count_answer_combinations
from intentscope.functions.values import exprs

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500


def model_strengths(labelled: DataFrame) -> DataFrame:
    """Return each model's ``wins``, ``losses`` and ``strength``; a run's strengths sum to 1.

    A model wins a pairwise comparison when it is correct and the other model is wrong, which stays
    fair when they were given different examples. A pseudocount of 0.5 wins for each side of every
    pair keeps all ratings finite. Wins are aggregated in Spark, so the fit only needs each run's
    model-by-model win matrix.
    """
    answers = count_answer_combinations(
        labelled, "run_label", ["model", "correct"]
    ).withColumn("own", explode("answers"))
    model_pairs = answers.withColumn("rival", explode("answers")).groupBy(
        "run_label", *exprs("own.model AS model", "rival.model AS rival")
    )
    wins = model_pairs.agg(
        expr("sum(if(own.correct AND NOT rival.correct, n, 0)) AS wins")
    )
    return wins.groupBy("run_label").applyInPandas(
        _compute_run_strengths,
        "run_label string, model string, wins bigint, losses bigint, strength double",
    )


def _compute_run_strengths(duels: pd.DataFrame) -> pd.DataFrame:
    win_table = duels.set_index(["model", "rival"])["wins"].unstack(fill_value=0)
    wins = win_table[win_table.index].to_numpy()
    return pd.DataFrame(
        {
            "run_label": duels["run_label"].iloc[0],
            "model": win_table.index,
            "wins": wins.sum(axis=1),
            "losses": wins.sum(axis=0),
            "strength": _fit_strengths(wins + 0.5 * (1 - np.eye(len(wins)))),
        }
    )


def _fit_strengths(wins: np.ndarray) -> np.ndarray:
    """Fit strengths by Newton's method on the log scale, capping the step size for stability."""
    log_strengths = np.zeros(len(wins))
    for _ in range(_MAX_ITERATIONS):
        p_win = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        gradient = (wins * p_win.T - wins.T * p_win).sum(axis=1)
        variance = (wins + wins.T) * p_win * p_win.T
        # Only differences between log-strengths matter, so fix the first one as the reference.
        information = (np.diag(variance.sum(axis=1)) - variance)[1:, 1:]
        step = np.append(0.0, np.linalg.solve(information, gradient[1:]))
        log_strengths += step / max(1.0, np.ptp(step))
        if np.ptp(step) < _TOLERANCE:
            break
    strengths = np.exp(log_strengths - log_strengths.max())
    return strengths / strengths.sum()
