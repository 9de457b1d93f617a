"""Test scores, label encoding and confusion matrices against hand-computed values."""

import pytest

from intentscope import ModelList
from intentscope.operators.confusion import (
    RUN_AND_LISTED_MODEL,
    confusion_matrix,
    encode_labels,
)
from intentscope.operators.scores import confusion_cells, leaderboard, per_class_metrics
from tests.builders import TAXONOMY, labelled, collect_sorted

ANSWERS = {
    "first": [
        ("A", "A"),
        ("A", "A"),
        ("A", "B"),
        ("B", "B"),
        ("B", "X"),
        ("C", None),
        ("D", "D"),
        ("NA", ""),
    ],
    "later": [("A", "Y"), ("A", "X"), ("Z", "A")],
}


def make_confusion_cells(spark, answers):
    rows = [
        ("r", model, n, *pair)
        for model, pairs in answers.items()
        for n, pair in enumerate(pairs)
    ]
    predictions = ModelList.of(answers).restrict(labelled(spark, rows))
    return confusion_cells(predictions, RUN_AND_LISTED_MODEL, "result_id")


@pytest.fixture(scope="module")
def cells(spark):
    return make_confusion_cells(spark, ANSWERS)


def test_counts_per_label(cells):
    actual = collect_sorted(
        per_class_metrics(cells).filter("model = 'first'"), "label", "tp", "fp", "fn"
    )
    assert actual == [
        ("A", 2, 0, 1),
        ("B", 1, 1, 1),
        ("C", 0, 0, 1),
        ("D", 1, 0, 0),
        ("None", 1, 1, 0),
        ("X", 0, 1, 0),
    ]


def test_unknown_label_lowers_macro_scores(cells):
    first_scores, later_scores = (row[2:] for row in collect_sorted(leaderboard(cells)))
    assert first_scores == pytest.approx((1, 8, 6, 5 / 8, 1 / 2, 19 / 36, 89 / 180))
    assert later_scores == (2, 3, 4, 0, 0, 0, 0)


def test_unknown_label_codes_are_ordered_by_model_then_column_then_row(cells):
    unknown_labels = encode_labels(cells, TAXONOMY).filter("NOT known")
    assert collect_sorted(unknown_labels, "code", "label") == [
        (6, "X"),
        (7, "Z"),
        (8, "Y"),
    ]


def test_confusion_matrix_is_dense(cells):
    matrix = (
        confusion_matrix(cells, encode_labels(cells, TAXONOMY))
        .filter("model = 'first'")
        .collect()
    )
    assert (len(matrix), sum(cell.n for cell in matrix)) == (36, 8)
    highlighted_cells = [
        (cell.truth_code, cell.prediction_code) for cell in matrix if cell.highlight
    ]
    assert highlighted_cells == [(1, 1)]


def test_large_confusion_matrix_contains_each_cell_exactly_once(spark):
    cells = make_confusion_cells(
        spark, {"inventive": [("A", f"label {n}") for n in range(599)]}
    )
    matrix = confusion_matrix(cells, encode_labels(cells, TAXONOMY))
    totals = matrix.selectExpr(
        "count(*)",
        "count(DISTINCT truth_code, prediction_code)",
        "sum(n)",
        "max(truth_code)",
    )
    assert tuple(totals.first()) == (600 * 600, 600 * 600, 599, 5 + 599)
