"""Builders for small test inputs. All sentences, answers, models and prices are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intentscope import ModelList, Route, Taxonomy
from intentscope.operators.scores import normalize_labels
from intentscope.sources.tables import SCHEMAS

START = datetime(2030, 1, 1, tzinfo=UTC)
TAXONOMY = Taxonomy({"1": "A", "2": "B", "3": "C", "4": "D", "5": "None"})
MODELS = ModelList.of(["m2", "m1"])
ROUTES = [
    Route(
        0,
        "stage",
        "is",
        "gen_dataset",
        "writer-1",
        "writer",
        "{{#generate_count#}} of {{#intent_type#}}",
    ),
    Route(
        1,
        "model",
        "contains",
        "m",
        "m-served",
        "classifier",
        "Classify: {{#text#}}",
        {"temperature": 0.9},
    ),
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def event(event_type, **data) -> str:
    return "data: " + json.dumps(
        {"event": event_type, "data": data}, ensure_ascii=False
    )


def finish(answer="") -> str:
    return event("workflow_finished", outputs={"answer": answer})


def finish_with_intent(intent) -> str:
    return finish(json.dumps({"intent": intent}))


def usage(prompt=100, completion=10, latency=1.0, **overrides) -> str:
    fields = {
        "prompt_tokens": prompt,
        "prompt_price_unit": "0.000001",
        "prompt_unit_price": "2.5",
        "completion_tokens": completion,
        "completion_price_unit": 1e-06,
        "completion_unit_price": 10,
        "latency": latency,
    }
    return event(
        "node_finished", node_type="llm", outputs={"usage": fields | overrides}
    )


def request(request_id, **fields) -> dict:
    defaults = {
        "run_label": "0.9",
        "sent_at": START,
        "stage": "verify_dataset",
        "text": "hello",
        "model": "m1",
        "example_id": request_id,
        "groundtruth_intent": "A",
        "http_status": 200,
    }
    return {"request_id": request_id, **defaults, **fields}


def response(request_id, *lines, step=1) -> list[dict]:
    """Build the rows of one response, spaced one second and ``step`` sequence numbers apart."""
    return [
        {"request_id": request_id, "seq": i * step, "ts": at(i), "line": line}
        for i, line in enumerate(lines)
    ]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def make_df(spark, schema: str, rows) -> DataFrame:
    """A DataFrame of tuples that needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def labelled(spark, rows) -> DataFrame:
    """Build labelled predictions from ``(run_label, model, example_id, truth, prediction)``."""
    schema = """
        result_id bigint, run_label string, model string, example_id bigint,
        groundtruth_intent string, predict_intent string"""
    return normalize_labels(
        make_df(spark, schema, [(i, *row) for i, row in enumerate(rows)])
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
