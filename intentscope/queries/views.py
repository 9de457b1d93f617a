"""Shared SQL expressions and CTEs used by multiple queries, in the DuckDB dialect."""

_SPACE = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
LINE_BREAK = r"\r\n|[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CATCH_ALL_CODE = "(SELECT code FROM intents WHERE intent = 'None')"
IS_CLASSIFICATION = "stage IS DISTINCT FROM 'gen_dataset'"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def label(expr: str) -> str:
    return f"""CASE WHEN {expr} NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN {strip_sql(expr)} ELSE 'None' END"""


def strict_json_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as strict JSON, or yields null if it is invalid.

    DuckDB's own validation accepts trailing commas, NaN and Infinity.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN ({expr})::JSON END"
    )


def member(json_expr: str, key: str) -> str:
    """Return SQL that extracts ``key`` from a JSON object, using the last value if duplicated."""
    key_mask = f"[k = '{key}' FOR k IN json_keys({json_expr})]"
    return f"list_last(list_where(json_extract({json_expr}, '$.*'), {key_mask}))"


def json_string_field_sql(json_expr: str, key: str) -> str:
    field_expr = member(json_expr, key)
    return (
        f"CASE WHEN json_type({field_expr}) = 'VARCHAR' THEN {field_expr} ->> '$' END"
    )


def divide_half_up_sql(dividend: str, divisor: str, decimal_places: int) -> str:
    """Return SQL that divides two integers with exact half-up rounding."""
    scale = 10**decimal_places
    dividend = f"({dividend})::HUGEINT"
    divisor = f"({divisor})::HUGEINT"
    return f"((2 * {scale} * {dividend} + sign({dividend}) * {divisor}) // (2 * {divisor}) / {scale})"


def labelled(relation: str) -> str:
    return f"""(
        SELECT *, {label("groundtruth_intent")} AS truth, {label("predict_intent")} AS prediction,
               truth = prediction AS correct
        FROM {relation})"""


def class_scores_sql(relation: str) -> str:
    return f"""(
        SELECT run_label, model, label,
               count(*) FILTER (correct) AS tp,
               count(*) FILTER (label != truth) AS fp,
               count(*) FILTER (label != prediction) AS fn,
               coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               2 * tp / (2 * tp + fp + fn) AS f1
        FROM (SELECT *, unnest(list_distinct([truth, prediction])) AS label FROM {relation})
        GROUP BY run_label, model, label)"""


def leaderboard_sql(relation: str) -> str:
    return f"""(
        SELECT run_label, model,
               row_number() OVER (
                   PARTITION BY run_label ORDER BY sum(tp) / sum(tp + fn) DESC, model)::INT
                       AS place,
               sum(tp + fn)::BIGINT AS n, count(*) AS n_labels, sum(tp) / sum(tp + fn) AS accuracy,
               avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
        FROM {class_scores_sql(relation)} GROUP BY run_label, model)"""


def routed_requests_sql(relation: str) -> str:
    """Return SQL that adds the first matching ``rule`` struct and ``violations`` to requests."""
    return f"""(
        SELECT q.*,
               (SELECT arg_min(r, r.rule_ord) FROM routes r
                WHERE CASE r.comparison
                    WHEN 'is' THEN if(r.input_name = 'stage', q.stage, q.model) = r.match_value
                    ELSE contains(if(r.input_name = 'stage', q.stage, q.model), r.match_value)
                END) AS rule,
               [v FOR v IN [
                   if(q.stage IS NULL OR q.stage = '', 'stage_missing', NULL),
                   if(length(q.stage) > 48, 'stage_too_long', NULL),
                   if(length(q.generate_count) > 48, 'generate_count_too_long', NULL),
                   if(length(q.intent_type) > 48, 'intent_type_too_long', NULL),
                   if(length(q.text) > 200, 'text_too_long', NULL),
                   if(length(q.model) > 48, 'model_too_long', NULL)
               ] IF v IS NOT NULL] AS violations
        FROM {relation} q)"""


def _usage_field_sql(key: str) -> str:
    expr = f"({member('usage', key)} ->> '$')"
    return f"CASE WHEN regexp_full_match(trim({expr}), '{NUMBER}') THEN {expr}::DOUBLE ELSE 0 END"


def _json_items_sql(json_expr: str) -> str:
    return f"""CASE json_type({json_expr})
        WHEN 'OBJECT' THEN [{json_expr}] WHEN 'ARRAY' THEN json_extract({json_expr}, '$[*]') END"""


CLEAN_EXAMPLES_CTE = f"""
    clean AS (
        SELECT * FROM (
            SELECT example_id, batch_id,
                   {strip_sql("intent_type")} AS intent_type, {strip_sql("text")} AS text
            FROM examples)
        WHERE intent_type != '' AND text != '')"""

LABELLED_CTE = f"labelled AS {labelled('predictions')}"

COSTS_CTE = f"""{LABELLED_CTE},
    costed AS (
        SELECT l.*, prompt_tokens, prompt_tokens + completion_tokens AS tokens, latency_sec,
               prompt_cost_usd + completion_cost_usd AS cost
        FROM labelled l LEFT JOIN cost_rows USING (result_id))"""

EVENTS_CTE = f"""
    log AS (SELECT DISTINCT * FROM response_lines),
    payloads AS (
        SELECT *, {strict_json_sql("substr(line, 7)")} AS payload, {member("payload", "data")} AS data,
               {member("data", "outputs")} AS outputs
        FROM log WHERE starts_with(line, 'data: ')),
    log_events AS MATERIALIZED (
        SELECT request_id, seq, ts, {json_string_field_sql("payload", "event")} AS event,
               {json_string_field_sql("data", "node_type")} AS node_type,
               {json_string_field_sql("outputs", "answer")} AS answer,
               {member("outputs", "usage")} AS usage,
               min(seq) FILTER (event = 'workflow_finished')
                   OVER (PARTITION BY request_id) AS finish
        FROM payloads WHERE json_type(payload) = 'OBJECT'),
    billed AS (
        SELECT request_id, seq, ts, finish,
               {_usage_field_sql("prompt_tokens")}::BIGINT AS prompt_tokens,
               {_usage_field_sql("prompt_price_unit")} AS prompt_price_unit,
               {_usage_field_sql("prompt_unit_price")} AS prompt_unit_price,
               {_usage_field_sql("completion_tokens")}::BIGINT AS completion_tokens,
               {_usage_field_sql("completion_price_unit")} AS completion_price_unit,
               {_usage_field_sql("completion_unit_price")} AS completion_unit_price,
               {_usage_field_sql("latency")} AS latency_sec,
               -- Rates are whole numbers of 1e-15 USD per token.
               (prompt_price_unit * prompt_unit_price * 1e15)::HUGEINT AS prompt_rate,
               (completion_price_unit * completion_unit_price * 1e15)::HUGEINT AS completion_rate
        FROM log_events WHERE event = 'node_finished' AND node_type = 'llm'),
    calls AS (SELECT * FROM billed WHERE finish IS NULL OR seq < finish)"""

OUTCOMES_CTE = f"""{EVENTS_CTE},
    outcomes AS (
        SELECT r.*, e.seq AS finish, e.ts AS finish_ts,
               CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'transport_error'
                    WHEN e.seq IS NULL THEN 'unfinished' ELSE 'finished' END AS status,
               CASE WHEN status = 'finished' THEN coalesce(e.answer, '') END AS answer
        FROM requests r LEFT JOIN log_events e ON e.request_id = r.request_id AND e.seq = e.finish),
    costs AS (
        SELECT request_id,
               coalesce(sum(c.prompt_tokens), 0)::BIGINT AS prompt_tokens,
               arg_max(prompt_price_unit, seq) AS prompt_price_unit,
               arg_max(prompt_unit_price, seq) AS prompt_unit_price,
               coalesce(sum(c.completion_tokens), 0)::BIGINT AS completion_tokens,
               arg_max(completion_price_unit, seq) AS completion_price_unit,
               arg_max(completion_unit_price, seq) AS completion_unit_price,
               coalesce(arg_max(latency_sec, seq), 0) AS latency_sec,
               coalesce(sum(c.prompt_tokens * prompt_rate), 0) AS prompt_cost,
               coalesce(sum(c.completion_tokens * completion_rate), 0) AS completion_cost,
               coalesce(sum(running), 0) AS running_cost
        FROM requests LEFT JOIN (
            SELECT *, sum(prompt_tokens) OVER so_far * prompt_rate
                      + sum(completion_tokens) OVER so_far * completion_rate AS running
            FROM calls WINDOW so_far AS (PARTITION BY request_id ORDER BY seq)) c USING (request_id)
        WHERE http_status < 400 GROUP BY request_id)"""

_STRIP_CODE_FENCE_SQL = (
    "regexp_replace(regexp_replace(bare, '^```[A-Za-z]*', ''), '```$', '')"
)


def build_answers_cte(outcomes_table: str) -> str:
    """Build the ``answers`` and ``predicted`` CTEs from a table with ``status`` and ``answer``."""
    return f"""
    bodies AS MATERIALIZED (
        SELECT *, {strip_sql("answer")} AS bare, starts_with(bare, '```') AS fenced,
               if(fenced, {strip_sql(_STRIP_CODE_FENCE_SQL)}, bare) AS body
        FROM {outcomes_table}),
    documents_in_bodies AS MATERIALIZED (SELECT *, {strict_json_sql("body")} AS document FROM bodies),
    answers AS MATERIALIZED (SELECT *, {_json_items_sql("document")} AS items FROM documents_in_bodies),
    predicted AS (
        SELECT *, {json_string_field_sql("items[1]", "intent")} AS named, named IS NOT NULL AS answer_ok,
               if(status = 'transport_error', NULL, coalesce(named, 'None')) AS predict_intent
        FROM answers WHERE {IS_CLASSIFICATION})"""


ANSWERS_CTE = f"{OUTCOMES_CTE}, {build_answers_cte('outcomes')}"

SENTENCES_CTE = f"""{ANSWERS_CTE},
    contents AS MATERIALIZED (
        SELECT *, CASE
            WHEN document IS NULL THEN body
            WHEN len([i FOR i IN items
                      IF json_type(i) != 'OBJECT'
                          OR json_type({member("i", "text")}) != 'VARCHAR']) = 0
            THEN coalesce(array_to_string(
                [coalesce({json_string_field_sql("i", "text")}, '') FOR i IN items], chr(10)), '')
            END AS content
        FROM answers WHERE stage = 'gen_dataset'),
    inner_documents AS MATERIALIZED (SELECT *, {strict_json_sql("content")} AS encoded FROM contents),
    written AS (
        SELECT *,
               [{{'intent_type': {json_string_field_sql("i", "intent")},
               'text': {json_string_field_sql("i", "text")}}}
                FOR i IN {_json_items_sql("encoded")}] AS objects,
               [{strip_sql("s")} FOR s IN regexp_split_to_array(content, '{LINE_BREAK}')] AS lines,
               if(len(objects) > 0
                  AND len([o FOR o IN objects IF o.intent_type IS NULL OR o.text IS NULL]) = 0,
                  objects,
                  [{{'intent_type': intent_type, 'text': s}} FOR s IN lines IF s != ''])
                      AS sentences
        FROM inner_documents)"""

_FEMTO_SCALE = "1000000000000000::HUGEINT"
COST_METRICS = f"""
    {divide_half_up_sql("coalesce(sum(prompt_cost), 0)", _FEMTO_SCALE, 6)} AS total_prompt_cost_usd,
    {divide_half_up_sql("coalesce(sum(completion_cost), 0)", _FEMTO_SCALE, 6)} AS total_completion_cost_usd,
    {divide_half_up_sql("coalesce(sum(prompt_cost + completion_cost), 0)", _FEMTO_SCALE, 6)} AS total_cost_usd,
    {divide_half_up_sql("coalesce(sum(prompt_cost), 0)", f"{_FEMTO_SCALE} * count(*)", 6)} AS avg_prompt_cost_usd,
    {divide_half_up_sql("coalesce(sum(completion_cost), 0)", f"{_FEMTO_SCALE} * count(*)", 6)}
        AS avg_completion_cost_usd,
    {divide_half_up_sql("coalesce(sum(prompt_cost + completion_cost), 0)", f"{_FEMTO_SCALE} * count(*)", 6)}
        AS avg_cost_usd,
    {divide_half_up_sql("coalesce(sum((latency_sec * 1e9)::HUGEINT), 0)", "1000000000 * count(*)", 3)}
        AS avg_latency_sec,
    {divide_half_up_sql("count(*) FILTER (status = 'finished')", "count(*)", 4)} AS success_rate,
    count(*) FILTER (status IS DISTINCT FROM 'finished') AS fail_count,
    coalesce(sum(prompt_tokens), 0)::BIGINT AS total_prompt_tokens,
    coalesce(sum(completion_tokens), 0)::BIGINT AS total_completion_tokens,
    {divide_half_up_sql("total_prompt_tokens", "count(*)", 2)} AS avg_prompt_tokens,
    {divide_half_up_sql("total_completion_tokens", "count(*)", 2)} AS avg_completion_tokens"""

FILES_CTE = f"""
    result_lines AS (
        SELECT run_label, model, model_ord, unnest(lines) AS line,
               generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\\r?\\n') AS lines
              FROM result_files JOIN eval_models USING (model))),
    result_rows AS (
        SELECT run_label, model, line_no, model_ord,
               if(len(f) = 4, f[2], NULL) AS text, if(len(f) = 4, f[3], NULL) AS predict_intent,
               if(len(f) = 4, f[4], NULL) AS groundtruth_intent,
               if(len(f) = 4, NULL, line) AS bad_line
        FROM (SELECT *, string_split(line, ',') AS f FROM result_lines)
        WHERE line_no > 1 AND line != ''),
    file_scores AS {leaderboard_sql(labelled("result_rows WHERE bad_line IS NULL"))},
    cost_lines AS (
        SELECT run_label, model, pos, {strip_sql("raw")} AS line,
               starts_with(line, '=') AND contains(lower(line), 'aggregate') AS marker,
               min(pos) FILTER (marker) OVER (PARTITION BY run_label, model) AS opened
        FROM (SELECT *, unnest(lines) AS raw, generate_subscripts(lines, 1) AS pos
              FROM (SELECT *, regexp_split_to_array(content, '{LINE_BREAK}') AS lines
                    FROM cost_files))),
    metric_lines AS (
        SELECT run_label, model, pos, {strip_sql("split_part(line, ',', 1)")} AS metric,
               try_cast(number AS DOUBLE) AS value
        FROM (SELECT *, {strip_sql("regexp_extract(line, ',(.*)', 1)")} AS number FROM cost_lines)
        WHERE pos > opened AND NOT marker AND regexp_full_match(number, '{NUMBER}')
              AND isfinite(value)),
    stated AS (
        SELECT run_label, model, metric, arg_max(value, pos) AS value FROM metric_lines
        GROUP BY ALL)"""
