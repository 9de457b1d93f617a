"""Profile model services under load to help choose a concurrency limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from intentscope.functions.values import exprs
from intentscope.operators import events as ev
from intentscope.operators.frames import running_total
from intentscope.operators.requests import is_connected
from intentscope.session import materialize

_HTTP_TOO_MANY_REQUESTS = 429
# The running total uses time buckets of 2^24 microseconds (about 17 seconds).
_TIME_BUCKET_BITS = 24
_COUNT_COLUMNS = ("n", "throttled", "finished", "waited")


def get_response_end_events(lines: DataFrame) -> DataFrame:
    """Return each response's ``end`` time: its first terminal event, or else its latest line."""
    terminal_events = ev.filter_events_by_kind(lines, ev.TERMINAL).selectExpr(
        "request_id", "ts", "seq AS finish"
    )
    timestamps = lines.select("request_id", "ts").unionByName(
        terminal_events, allowMissingColumns=True
    )
    return timestamps.groupBy("request_id").agg(
        *exprs(
            "coalesce(min_by(ts, finish), max(ts)) AS end",
            "count(finish) > 0 AS has_finish",
        )
    )


def concurrency_profile(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate throttling, completions and wait time by model and calls ``in_flight`` when sent.

    A connected request is in flight from ``sent_at`` (inclusive) to its end (exclusive). To avoid a
    self-join on overlapping intervals, each request adds 1 to its model's load when it starts and
    subtracts 1 when it ends. The running sum of these deltas is the load at each timestamp.
    """
    requests_with_end = requests.withColumn("connected", is_connected()).join(
        get_response_end_events(lines), "request_id", "left"
    )
    calls = requests_with_end.selectExpr(
        "model",
        "unix_micros(sent_at) AS sent",
        "unix_micros(end) AS ended",
        "int((connected AND ended > sent) IS TRUE) AS opens",
        "int((connected AND has_finish) IS TRUE) AS finished",
        f"int(http_status <=> {_HTTP_TOO_MANY_REQUESTS}) AS throttled",
    )
    # A request's metrics are counted on its start row. Its end row only changes the load.
    load_deltas = calls.selectExpr(
        "model",
        f"""stack(2,
            sent, opens, opens, 1, throttled, finished, double(finished * (ended - sent)),
            ended, -opens, 0, 0, 0, 0, 0D) AS (instant, change, own, {", ".join(_COUNT_COLUMNS)})""",
    )
    deltas_by_time = (
        load_deltas.filter("n > 0 OR change != 0")
        .groupBy("model", "instant", "own")
        .agg(*(F.sum(name).alias(name) for name in ("change", *_COUNT_COLUMNS)))
    )
    running_load = running_total(
        materialize(deltas_by_time),
        ["model"],
        "instant",
        "change",
        "load",
        _TIME_BUCKET_BITS,
    )
    profile = (
        running_load.filter("n > 0")
        .groupBy("model", expr("load - own AS in_flight"))
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return profile.selectExpr(
        "* EXCEPT (waited)", "try_divide(waited, finished) / 1e6 AS avg_wait_sec"
    )
