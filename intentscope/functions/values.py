"""Column expressions for literals, ratios and dates."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    from_json,
    lit,
    try_divide,
    unix_seconds,
)


def literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, e.g. ``grouped.agg(*exprs("count(*) AS n", ...))``."""
    return [expr(expression) for expression in expressions]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``seconds`` from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))
