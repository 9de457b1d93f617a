"""Test queries with no exact SQL reference: approximate sketches and results with generated IDs."""

import pytest

from intentscope.queries import dataset, jobs, requests, spending
from intentscope.queries.views import (
    CATCH_ALL_CODE,
    CLEAN_EXAMPLES_CTE,
    IS_CLASSIFICATION,
    OUTCOMES_CTE,
)
from tests.awkward import make_edge_case_tables
from tests.builders import write_tables
from tests.compare import assert_same_table, connect, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, sample_tables, tmp_path_factory):
    if request.param == "sample":
        return sample_tables
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


def assert_matches_ignoring_id(result_df, id_column, tables, reference_sql):
    actual = result_df.toArrow()
    assert len(actual[id_column].drop_null().unique()) == actual.num_rows > 0
    assert_same_table(actual.drop_columns(id_column), run_sql(tables, reference_sql))


def test_quantile_rank_error_is_within_tolerance(spark, tables):
    grouped_calls = (
        connect(tables)
        .sql("SELECT * FROM cost_rows WHERE latency_sec > 0")
        .df()
        .groupby(["run_label", "model"])
    )
    actual = spending.approx_latency_quantiles(spark, tables).collect()
    assert len(actual) == 4 * len(grouped_calls)
    for row in actual:
        group = grouped_calls.get_group((row.run_label, row.model))
        assert row.n == len(group)
        rank = row.percent * row.n / 100
        tolerance = 0.002 * row.n + 1
        for column in ("latency_sec", "completion_tokens"):
            n_below = (group[column] < row[column]).sum()
            n_at_or_below = (group[column] <= row[column]).sum()
            assert (
                n_below < n_at_or_below
                and n_below + 1 - tolerance <= rank <= n_at_or_below + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts = connect(tables).sql(
        f"""SELECT model, make_timestamp(epoch_us(sent_at))::DATE AS day,
                   count(*), count(DISTINCT text)
            FROM requests WHERE {IS_CLASSIFICATION} AND model IS NOT NULL AND text IS NOT NULL
            GROUP BY model, ROLLUP (day)"""
    )
    actual = spending.approx_distinct_texts(spark, tables).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (model, day): (n, pytest.approx(n_distinct, rel=0.05))
        for model, day, n, n_distinct in exact_counts.fetchall()
    }


def test_evaluation_requests_match_reference_sql(spark, tables):
    reference_sql = f"""
        WITH {CLEAN_EXAMPLES_CTE}
        SELECT example_id, model, model_ord, 'verify_dataset' AS stage, text,
               intent_type AS groundtruth_intent
        FROM clean, eval_models"""
    assert_matches_ignoring_id(
        requests.evaluation_requests(spark, tables),
        "request_key",
        tables,
        reference_sql,
    )


def test_pending_generation_requests_match_reference_sql(spark, tables):
    reference_sql = f"""
        WITH {OUTCOMES_CTE}
        SELECT run_label, code, intent AS intent_type, stage, '5' AS generate_count,
               count(*) FILTER (o.intent_type = intent) AS attempts
        FROM outcomes o, intents WHERE stage = 'gen_dataset' GROUP BY run_label, code, intent, stage
        HAVING count(*) FILTER (o.intent_type = intent AND status = 'finished') = 0"""
    assert_matches_ignoring_id(
        jobs.resume_generation(spark, tables), "request_key", tables, reference_sql
    )


def test_appended_dataset_matches_reference_sql(spark, tables):
    reference_sql = f"""
        WITH {CLEAN_EXAMPLES_CTE}
        SELECT source, position, coalesce(code, {CATCH_ALL_CODE}) AS code, intent_type, text
        FROM (SELECT 'examples' AS source, example_id AS position, intent_type, text FROM clean
              UNION ALL SELECT * FROM ({dataset.READ_DATASET_SQL}))
        LEFT JOIN intents ON intent = intent_type"""
    assert_matches_ignoring_id(
        dataset.append_dataset_job(spark, tables), "example_id", tables, reference_sql
    )
