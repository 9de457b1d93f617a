"""Read a directory of ``<name>.parquet`` tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intentscope.config import ModelList, Route, Taxonomy, routes_from_table

SCHEMAS = {
    "intents": "code string, intent string",
    "eval_models": "model string, model_ord bigint",
    "routes": """
        rule_ord bigint, input_name string, comparison string, match_value string,
        served_model string,
        params struct<temperature:double, top_p:double, frequency_penalty:double,
                      presence_penalty:double>,
        template_name string, template string""",
    "examples": "example_id bigint, batch_id string, code string, intent_type string, text string",
    "dataset_files": "path string, modified_at timestamp, content string",
    "requests": """
        request_id bigint, run_label string, sent_at timestamp, stage string,
        generate_count string, intent_type string, text string, model string,
        example_id bigint, groundtruth_intent string, http_status int""",
    "response_lines": "request_id bigint, seq bigint, ts timestamp, line string",
    "predictions": """
        result_id bigint, run_label string, model string, example_id bigint, text string,
        predict_intent string, groundtruth_intent string""",
    "cost_rows": """
        result_id bigint, run_label string, model string,
        prompt_tokens bigint, prompt_price_unit decimal(10,9), prompt_unit_price decimal(12,6),
        prompt_cost_usd decimal(18,9),
        completion_tokens bigint, completion_price_unit decimal(10,9),
        completion_unit_price decimal(12,6), completion_cost_usd decimal(18,9),
        latency_sec double""",
    "result_files": "path string, run_label string, model string, content string",
    "cost_files": "path string, run_label string, model string, content string",
}


class Tables:
    """Reader for an evaluation's tables. See the README for column descriptions."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def taxonomy(self) -> Taxonomy:
        return Taxonomy.from_table(self["intents"])

    def models(self) -> ModelList:
        return ModelList.from_table(self["eval_models"])

    def routes(self) -> list[Route]:
        return routes_from_table(self["routes"])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
