"""Tests for physical query plans and the storage location of intermediate results."""

import re
from types import SimpleNamespace

import pytest

from intentscope.operators.events import filter_lines_by_requests
from intentscope.operators.responders import LogReplay
from intentscope.queries import (
    comparisons,
    dataset,
    files,
    mistakes,
    requests,
    responses,
    scores,
    spending,
)
from intentscope.queries.inputs import generation_log
from intentscope.session import materialize, get_shared_dir
from intentscope.sources import cost_files
from intentscope.sources.tables import Tables
from tests.builders import collect_sorted, write_files


@pytest.fixture(scope="module")
def plan_of(spark, sample_tables):
    """Return a function that renders a query's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return (
        lambda query: query(session, sample_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (dataset.read_dataset, 0),
        (dataset.lookup_labels, 0),
        (requests.evaluation_requests, 0),
        (requests.render_prompts, 0),
        (files.read_predictions, 0),
        (responses.extract_predictions, 3),
        (responses.log_integrity_audit, 4),
        (spending.request_costs, 4),
        (spending.cost_summary, 5),
        (scores.leaderboard, 4),
        (comparisons.model_pair_comparison, 4),
    ],
)
def test_plans_are_jvm_only_with_expected_shuffle_count(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


def test_each_line_is_parsed_once(plan_of):
    assert plan_of(spending.cost_summary).count("from_json(") == 1


def test_scans_prune_columns_and_push_down_filters(plan_of):
    columns = (
        "run_label:string,model:string,predict_intent:string,groundtruth_intent:string"
    )
    assert f"ReadSchema: struct<{columns}>" in plan_of(scores.leaderboard)
    assert "StringStartsWith(line,data: )" in plan_of(responses.request_outcomes)
    assert "In(model, [" in plan_of(files.read_predictions)


def get_operators_to_root(pattern, df):
    """Return the plan operators from the first one matching ``pattern`` up to the root."""

    def find_paths(node, ancestors):
        path = [node.simpleString(1000), *ancestors]
        children = node.children()
        if re.match(pattern, path[0]):
            yield path
        for i in range(children.size()):
            yield from find_paths(children.apply(i), path)

    return next(find_paths(df._jdf.queryExecution().executedPlan().initialPlan(), []))


def find_operator_index(path, substring):
    return next(index for index, operator in enumerate(path) if substring in operator)


def test_log_is_filtered_before_shuffle_and_parsing(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    requests_df = generation_log(tables)
    replayed = LogReplay.of_requests(requests_df, tables["response_lines"])(requests_df)
    for df in (replayed, responses.explode_examples(spark, sample_tables)):
        path = get_operators_to_root(r"FileScan .*response_lines", df)
        assert find_operator_index(path, "BroadcastHashJoin") < find_operator_index(
            path, "Exchange"
        )
    assert find_operator_index(path, "Exchange") < find_operator_index(
        path, "from_json"
    )


def test_requests_above_broadcast_limit_are_joined_by_block(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    lines = tables["response_lines"]
    request_ids = generation_log(tables).select("request_id")
    by_block = filter_lines_by_requests(lines, request_ids, broadcast_limit=0)
    assert re.search(
        r"Join \[request_id#\d+L, block#", by_block._jdf.queryExecution().toString()
    )
    assert (
        collect_sorted(by_block)
        == collect_sorted(filter_lines_by_requests(lines, request_ids))
        != []
    )


def test_cost_file_call_lines_are_filtered_before_shuffle(spark, tmp_path):
    root = write_files(
        tmp_path, {"0.9/m/cost.csv": "m,1,1,1,1,1,1,1,1,1\n= aggregate\na,1"}
    )
    lines = cost_files.read_lines_from_tree(spark, root)
    path = get_operators_to_root("MapInArrow", cost_files.cost_metrics(lines))
    assert find_operator_index(path, "substring_index") < find_operator_index(
        path, "Exchange"
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(mistakes.hard_examples))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1), columnar=True).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
