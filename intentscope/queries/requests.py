"""Queries that plan, validate, route and send requests."""

from pyspark.sql import DataFrame, SparkSession

from intentscope.analysis import reliability
from intentscope.config import SAMPLING_PARAMETERS
from intentscope.operators import inference, requests
from intentscope.operators.examples import clean_examples
from intentscope.operators.responders import LogReplay
from intentscope.queries.inputs import MAIN_RUN, classification_log, generation_log
from intentscope.queries.views import IS_CLASSIFICATION, routed_requests_sql
from intentscope.session import new_scratch_path
from intentscope.sources.tables import Tables


def generation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one request per intent for each logged dataset generation run."""
    tables = Tables(spark, folder)
    runs = generation_log(tables).select("run_label").distinct()
    return requests.generation_requests(runs, tables.taxonomy())


GENERATION_REQUESTS_SQL = """
    SELECT md5(to_json([run_label, code])) AS request_id, run_label, code, intent AS intent_type,
           'gen_dataset' AS stage, '5' AS generate_count
    FROM (SELECT DISTINCT run_label FROM requests WHERE stage = 'gen_dataset'), intents"""


def evaluation_requests(
    spark: SparkSession, folder: str, run_label: str = MAIN_RUN
) -> DataFrame:
    """Build one classification request per cleaned example and evaluation model."""
    tables = Tables(spark, folder)
    planned = requests.evaluation_requests(
        clean_examples(tables["examples"]), tables.models(), run_label
    )
    return planned.selectExpr(
        "* EXCEPT (request_id, run_label)", "request_id AS request_key"
    )


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each logged request against the input limits and list its violations."""
    validated = requests.validate_requests(Tables(spark, folder)["requests"])
    return validated.select("request_id", "valid", "violations")


VALIDATE_REQUESTS_SQL = f"""
    SELECT request_id, len(violations) = 0 AS valid, violations FROM {routed_requests_sql("requests")}"""


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the serving model, template and sampling parameters for each logged request."""
    tables = Tables(spark, folder)
    routed = requests.route_requests(tables["requests"], tables.routes())
    return routed.select(
        "request_id", "rule_ord", "served_model", "template_name", *SAMPLING_PARAMETERS
    )


ROUTE_REQUESTS_SQL = f"""
    SELECT request_id, rule.rule_ord, rule.served_model, rule.template_name,
           rule.params.temperature,
           rule.params.top_p, rule.params.frequency_penalty, rule.params.presence_penalty
    FROM {routed_requests_sql("requests")}"""


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render the prompt for each logged request that matches a routing rule."""
    tables = Tables(spark, folder)
    routes = tables.routes()
    routed = requests.route_requests(tables["requests"], routes).filter(
        "rule_ord IS NOT NULL"
    )
    return requests.render_prompts(routed, routes).select(
        "request_id", "template_name", "prompt"
    )


_PLACEHOLDER_PATTERN = r"\{\{#(text|generate_count|intent_type)#\}\}"
RENDER_PROMPTS_SQL = f"""
    SELECT request_id, rule.template_name, array_to_string([
               concat(p[1], CASE p[2] WHEN 'text' THEN text
                   WHEN 'generate_count' THEN generate_count
                                      WHEN 'intent_type' THEN intent_type END)
               FOR p IN list_zip(regexp_split_to_array(rule.template, '{_PLACEHOLDER_PATTERN}'),
                                 regexp_extract_all(rule.template, '{_PLACEHOLDER_PATTERN}', 1))
           ], '') AS prompt
    FROM {routed_requests_sql("requests")} WHERE rule IS NOT NULL"""


def run_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Run batch inference on all logged requests, replaying the recorded model responses."""
    tables = Tables(spark, folder)
    responder = LogReplay.of_requests(tables["requests"], tables["response_lines"])
    response_log = inference.run_inference(
        tables["requests"],
        tables.routes(),
        responder,
        new_scratch_path(spark, "responses"),
    )
    return inference.inference_summary(response_log)


RUN_INFERENCE_SQL = f"""
    WITH sent AS (
        SELECT request_id,
               CASE WHEN len(violations) > 0 THEN 'rejected' WHEN rule IS NULL THEN 'unrouted'
                    WHEN http_status < 400 THEN 'answered' ELSE 'transport_error' END AS status
        FROM {routed_requests_sql("requests")})
    SELECT s.request_id, status, count(seq) AS n_lines,
           coalesce(sum(length(line)), 0)::BIGINT AS n_chars,
           arg_max(coalesce(line, ''), seq) AS last_line
    FROM sent s LEFT JOIN (SELECT DISTINCT *, 'answered' AS reached FROM response_lines) l
        ON l.request_id = s.request_id AND reached = status
    GROUP BY ALL"""


def routing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag runs whose recorded model or temperature differs from the one actually used."""
    tables = Tables(spark, folder)
    return reliability.routing_audit(classification_log(tables), tables.routes())


ROUTING_AUDIT_SQL = f"""
    SELECT run_label, model, rule.rule_ord, rule.served_model, rule.params.temperature,
           count(*) AS n_requests,
           rule IS NOT NULL AND rule.served_model IS DISTINCT FROM model AS substituted,
           coalesce(regexp_full_match(run_label, '[0-9]+(\\.[0-9]+)?')
                    AND try_cast(run_label AS DOUBLE) != rule.params.temperature, false)
               AS wrong_temperature
    FROM {routed_requests_sql("requests")} WHERE {IS_CLASSIFICATION} GROUP BY ALL"""
