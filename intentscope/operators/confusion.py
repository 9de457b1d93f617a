"""Label dictionaries and dense confusion matrices.

The operators take the `confusion_cells` of listed models, grouped by `RUN_AND_LISTED_MODEL` and
including ``first_row``. Materialize the cells first, as they are read multiple times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, inline, least, struct

from intentscope.config import Taxonomy
from intentscope.operators.frames import number_rows_by
from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.session import materialize, task_count

RUN_AND_LISTED_MODEL = (*RUN_AND_MODEL, "model_ord")

# Dense matrices are partitioned into stripes of whole rows, each with about this many cells.
_CELLS_PER_STRIPE = 50_000


def encode_labels(cells: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Build a per-run label dictionary with ``label``, numeric ``code`` and ``known`` columns.

    Known intents keep their taxonomy codes. Unknown labels get subsequent codes in order of first
    appearance: by model, then true labels before predictions, then by row.
    """
    unknown = (
        _unpivot_labels(cells)
        .filter(~taxonomy.has(col("label")))
        .groupBy("run_label", "label")
        .agg(F.min(struct("model_ord", "side", "first_row")).alias("first_seen"))
    )
    new_codes = number_rows_by(
        unknown, ["run_label"], ["first_seen"], "rank"
    ).selectExpr(
        "run_label",
        "label",
        f"{taxonomy.highest_code} + rank AS code",
        "false AS known",
    )
    intents = (
        cells.select("run_label")
        .distinct()
        .select("run_label", inline(taxonomy.entries()))
    )
    known = intents.selectExpr(
        "run_label", "intent AS label", "CAST(code AS bigint)", "true AS known"
    )
    return known.unionByName(new_codes)


def observed_labels(cells: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Return each model's distinct true and predicted labels with their codes."""
    labels = _unpivot_labels(cells).select(*RUN_AND_MODEL, "label").distinct()
    return labels.join(label_codes, ["run_label", "label"]).select(
        *RUN_AND_MODEL, "label", "code"
    )


def confusion_highlights(cells: DataFrame) -> DataFrame:
    """Add a ``highlight`` flag for cells whose count exceeds half of their model's maximum."""
    max_counts = cells.groupBy(*RUN_AND_MODEL).agg(F.max("n").alias("peak"))
    return cells.join(max_counts, list(RUN_AND_MODEL)).selectExpr(
        *cells.columns, "2 * n > peak AS highlight"
    )


def confusion_matrix(cells: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Build each model's dense confusion matrix with codes, counts and highlights, including zeros.

    This is the only table that grows quadratically with the number of labels a model
    hallucinates, so large matrices are partitioned across many tasks.
    """
    observed = observed_labels(cells, label_codes)
    num_labels = count("*")
    num_stripes = least(
        num_labels, ceil(num_labels * num_labels / _CELLS_PER_STRIPE)
    ).alias("stripes")
    stripe_counts = observed.groupBy(*RUN_AND_MODEL).agg(num_stripes)
    labels = materialize(observed.join(stripe_counts, list(RUN_AND_MODEL)))
    truths = labels.selectExpr(
        *RUN_AND_MODEL,
        "pmod(xxhash64(label), stripes) AS stripe",
        "label AS truth",
        "code AS truth_code",
    )
    predictions = labels.selectExpr(
        *RUN_AND_MODEL,
        "explode(sequence(0, stripes - 1)) AS stripe",
        "label AS prediction",
        "code AS prediction_code",
    )
    stripe_keys = [*RUN_AND_MODEL, "stripe"]
    num_tasks = task_count(cells.sparkSession)
    grid = truths.repartition(num_tasks, *stripe_keys).join(
        predictions.repartition(num_tasks, *stripe_keys), stripe_keys
    )
    cell_keys = [*RUN_AND_MODEL, "truth", "prediction"]
    return grid.join(confusion_highlights(cells), cell_keys, "left").selectExpr(
        *cell_keys,
        "truth_code",
        "prediction_code",
        "coalesce(n, 0) AS n",
        "coalesce(highlight, false) AS highlight",
    )


def _unpivot_labels(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "*", "posexplode(array(truth, prediction)) AS (side, label)"
    )
