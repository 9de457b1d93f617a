"""Test request planning, validation, routing, prompt rendering and the related configuration."""

from pathlib import Path

import pytest

from intentscope import Experiment, ModelList, Route, Taxonomy
from intentscope.config import MAX_CONFIG_ROWS
from intentscope.operators.examples import clean_examples, lookup_labels
from intentscope.operators.requests import (
    evaluation_requests,
    generation_requests,
    render_prompts,
    route_requests,
    validate_requests,
)
from tests.builders import ROUTES, TAXONOMY, make_df, request, collect_sorted, table

EXAMPLES_SCHEMA = "example_id bigint, intent_type string, text string"


def test_cleaning_keeps_duplicates_and_null_like_strings(spark):
    rows = [
        (1, "\tA", "hi\xa0"),
        (2, "A", "hi"),
        (3, "None", "NA"),
        (4, None, "x"),
        (5, "A", " "),
    ]
    cleaned_df = clean_examples(make_df(spark, EXAMPLES_SCHEMA, rows))
    assert collect_sorted(cleaned_df) == [
        (1, "A", "hi"),
        (2, "A", "hi"),
        (3, "None", "NA"),
    ]
    assert collect_sorted(clean_examples(cleaned_df)) == collect_sorted(cleaned_df)


def test_label_lookup_uses_exact_string_match(spark):
    examples = make_df(
        spark,
        "code string, intent_type string",
        [("1", "A"), ("01", "A"), ("5", None), ("2", "b")],
    )
    actual = collect_sorted(
        lookup_labels(examples, TAXONOMY),
        "code",
        "code_intent",
        "intent_code",
        "misfiled",
    )
    assert actual == [
        ("01", "None", "1", True),
        ("1", "A", "1", False),
        ("2", "B", "5", True),
        ("5", "None", "5", False),
    ]


def test_evaluation_requests_cross_join_examples_and_models_with_stable_ids(spark):
    examples = make_df(spark, EXAMPLES_SCHEMA, [(1, "A", "same"), (11, "B", "same")])
    models = ModelList.of(["m", "m1"])
    requests = evaluation_requests(examples, models, "0.9")
    assert collect_sorted(
        requests, "example_id", "model", "model_ord", "stage", "groundtruth_intent"
    ) == [
        (example_id, model, model_ord, "verify_dataset", truth)
        for example_id, truth in [(1, "A"), (11, "B")]
        for model_ord, model in enumerate(["m", "m1"])
    ]
    assert collect_sorted(requests) == collect_sorted(
        evaluation_requests(examples.repartition(3), models, "0.9")
    )
    both_runs = requests.union(evaluation_requests(examples, models, "0.90"))
    assert len(set(collect_sorted(both_runs, "request_id"))) == 8


def test_generation_requests_include_catch_all_intent(spark):
    requests = generation_requests(
        make_df(spark, "run_label string", [("r",)]), TAXONOMY, count=7
    )
    assert collect_sorted(requests, "code", "intent_type", "generate_count") == [
        (code, name, "7") for code, name in TAXONOMY.names.items()
    ]


def test_length_limits_count_code_points(spark):
    requests = [
        request(1, text="😀" * 200, model=None),
        request(2, text="字" * 201, stage=None, model="m" * 49),
        request(3, stage=""),
    ]
    validated_df = validate_requests(table(spark, "requests", requests))
    assert collect_sorted(validated_df, "request_id", "valid", "violations") == [
        (1, True, []),
        (2, False, ["stage_missing", "text_too_long", "model_too_long"]),
        (3, False, ["stage_missing"]),
    ]


def test_routing_selects_matching_rule_with_lowest_ordinal(spark):
    requests = table(
        spark,
        "requests",
        [
            request(1),
            request(2, stage="gen_dataset"),
            request(3, model="M"),
            request(4, model=None),
        ],
    )
    actual = collect_sorted(
        route_requests(requests, ROUTES[::-1]),
        "request_id",
        "served_model",
        "temperature",
    )
    assert actual == [
        (1, "m-served", 0.9),
        (2, "writer-1", None),
        (3, None, None),
        (4, None, None),
    ]
    assert (
        collect_sorted(render_prompts(route_requests(requests, []), []), "prompt")
        == [(None,)] * 4
    )


def test_substituted_values_are_not_expanded(spark):
    requests = [
        request(
            1,
            stage="gen_dataset",
            generate_count="{{#intent_type#}}",
            intent_type="$1 \\ %s",
        ),
        request(2, text=None),
    ]
    rendered_df = render_prompts(
        route_requests(table(spark, "requests", requests), ROUTES), ROUTES
    )
    assert collect_sorted(rendered_df, "request_id", "prompt") == [
        (1, "{{#intent_type#}} of $1 \\ %s"),
        (2, "Classify: "),
    ]


@pytest.mark.parametrize(
    "names", [{"1": "A"}, {"x": "None"}, {"1": "None", "2": "None"}]
)
def test_rejects_invalid_taxonomy(names):
    with pytest.raises(ValueError):
        Taxonomy(names)


def test_rejects_invalid_route():
    with pytest.raises(ValueError, match="starts"):
        Route(0, "model", "starts", "m", "m", "t", "")


def test_rejects_config_table_over_row_limit(spark):
    models = spark.range(MAX_CONFIG_ROWS + 1).selectExpr(
        "string(id) AS model", "id AS model_ord"
    )
    with pytest.raises(ValueError, match="at most"):
        ModelList.from_table(models)


def test_loads_example_config():
    config_path = Path(__file__).parents[1] / "examples" / "experiment.json"
    experiment = Experiment.from_json(config_path.read_text())
    assert (experiment.run_label, experiment.models.names) == (
        "0.7",
        ["small-1", "large-1"],
    )
    assert [route.rule_ord for route in experiment.routes] == [0, 1, 2]


def test_defaults_to_passthrough_when_no_routes_are_configured(spark):
    experiment = Experiment.from_json(
        '{"INTENT_MAP": {"1": "None"}, "MODELS": [], "TEMP": "1"}'
    )
    requests = table(
        spark, "requests", [request(1), request(2, stage="gen_dataset", model=None)]
    )
    assert collect_sorted(route_requests(requests, experiment.routes), "rule_ord") == [
        (0,),
        (0,),
    ]
