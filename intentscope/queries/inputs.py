"""Input DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame

from intentscope.analysis.spending import with_costs
from intentscope.operators.events import filter_lines_by_requests
from intentscope.operators.requests import is_generation
from intentscope.operators.scores import normalize_labels
from intentscope.sources.tables import Tables

# Default run label for queries that plan, replay or resume a run.
MAIN_RUN = "0.9"


def classification_log(tables: Tables) -> DataFrame:
    return tables["requests"].filter(~is_generation())


def generation_log(tables: Tables) -> DataFrame:
    return tables["requests"].filter(is_generation())


def generation_lines(tables: Tables) -> DataFrame:
    """Return the response lines for `generation_log` requests, a small subset of the log."""
    return filter_lines_by_requests(
        tables["response_lines"], generation_log(tables).select("request_id")
    )


def labelled_predictions(tables: Tables) -> DataFrame:
    return normalize_labels(tables["predictions"])


def costed_predictions(tables: Tables, how: str = "left") -> DataFrame:
    return with_costs(labelled_predictions(tables), tables["cost_rows"], how)
