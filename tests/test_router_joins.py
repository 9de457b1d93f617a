"""Check that per-call and per-text data is not broadcast via the driver. Test data is synthetic."""

from intentscope.analysis.spending import with_costs
from intentscope.learning.baseline import join_on_text
from tests.builders import make_df, collect_sorted, table


def final_plan(executed_df):
    return executed_df._jdf.queryExecution().executedPlan().toString()


def test_cost_rows_are_not_broadcast_even_when_small(spark):
    predictions = table(spark, "predictions", [{"result_id": 1}, {"result_id": 2}])
    costs = table(spark, "cost_rows", [{"result_id": 1, "prompt_tokens": 7}])
    joined_df = with_costs(predictions, costs).select("result_id", "prompt_tokens")
    assert collect_sorted(joined_df) == [(1, 7), (2, None)]
    assert "Broadcast" not in final_plan(joined_df)


def test_texts_are_not_broadcast_even_when_small(spark):
    sentences = make_df(spark, "text string", [("a",), ("a",), ("b",), (None,)])
    joined_df = join_on_text(
        sentences, make_df(spark, "text string, fold int", [("a", 3)])
    )
    assert collect_sorted(joined_df) == [(None, None), ("a", 3), ("a", 3), ("b", None)]
    assert "Broadcast" not in final_plan(joined_df)
