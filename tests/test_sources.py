"""Tests for directory tree readers, write/read round trips and idempotent reruns."""

import csv
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from intentscope import ModelList
from intentscope.operators.costs import COST_METRICS, cost_summary
from intentscope.operators.outcomes import priced_outcomes
from intentscope.sources import cost_files, result_files
from intentscope.sources.batch_table import BatchTable
from intentscope.sources.dataset import (
    parse_dataset_records,
    read_dataset,
    write_dataset,
)
from intentscope.sources.example_store import ExampleStore
from intentscope.sources.folders import StoragePath
from intentscope.sources.results import ResultStore
from tests import awkward
from tests.builders import (
    TAXONOMY,
    at,
    make_df,
    request,
    response,
    collect_sorted,
    table,
    usage,
    write_files,
)

TABLES = awkward.make_edge_case_tables()
SENTENCES_SCHEMA = "intent_type string, text string"
PREDICTIONS_SCHEMA = """
    request_id string, run_label string, model string, example_id bigint, text string,
    predict_intent string, groundtruth_intent string"""


def write_fixture_tree(tmp_path, table_name):
    files = {
        row["path"].partition("/")[2]: row["content"] for row in TABLES[table_name]
    }
    return write_files(tmp_path / "a tree+%20", files)


def test_dataset_tree_matches_table(spark, tmp_path):
    tree_df = read_dataset(spark, write_fixture_tree(tmp_path, "dataset_files"))
    table_df = parse_dataset_records(
        table(spark, "dataset_files", TABLES["dataset_files"])
    )
    assert (
        collect_sorted(tree_df.drop("modified_at"))
        == collect_sorted(table_df.drop("modified_at"))
        != []
    )


def test_reads_paths_spark_treats_as_hidden(spark, tmp_path):
    paths = ["1/_b.csv", "1/a.csv", "2/.d.csv", "_old/c.csv"]
    root = write_files(tmp_path / "[x]*", dict.fromkeys(paths, "h\nA,x"))
    assert collect_sorted(read_dataset(spark, root), "path") == [
        (f"dataset/{path}",) for path in paths
    ]
    write_files(
        tmp_path / "runs",
        {"_run/.org/_m/result.csv": "h", "run/result.csv": "no model"},
    )
    lines_df = result_files.lines_of_tree(spark, str(tmp_path / "runs"))
    assert collect_sorted(lines_df, "run_label", "model") == [("_run", ".org/_m")]


@pytest.mark.parametrize("split_bytes", [7, 300, 1 << 20])
def test_result_tree_matches_table_when_read_in_splits(spark, tmp_path, split_bytes):
    models = ModelList(awkward.MODELS)
    root = write_fixture_tree(tmp_path, "result_files")
    tree_df = result_files.lines_of_tree(spark, root, split_bytes=split_bytes)
    table_df = result_files.lines_of_table(
        table(spark, "result_files", TABLES["result_files"])
    )
    actual, expected = (
        collect_sorted(result_files.result_rows(lines_df, models).drop("path"))
        for lines_df in (tree_df, table_df)
    )
    assert actual == expected and any("/" in model for _, model, *_ in actual)


def test_cost_tree_matches_table_when_read_in_splits(spark, tmp_path):
    root = write_fixture_tree(tmp_path, "cost_files")
    tree_df = cost_files.read_lines_from_tree(
        spark, root, ["0.90", "a b=c"], split_bytes=50
    )
    table_df = cost_files.read_lines_from_table(
        table(spark, "cost_files", TABLES["cost_files"])
    )
    expected = collect_sorted(
        cost_files.cost_metrics(table_df.filter("run_label != '0.9'"))
    )
    assert collect_sorted(cost_files.cost_metrics(tree_df)) == expected != []


def test_missing_and_empty_directories_return_no_rows(spark, tmp_path):
    for root in (str(tmp_path), str(tmp_path / "missing")):
        assert read_dataset(spark, root).collect() == []
        assert (
            cost_files.cost_metrics(
                cost_files.read_lines_from_tree(spark, root)
            ).collect()
            == []
        )


def test_csv_round_trip_preserves_arbitrary_text(spark, folder):
    rng = Random(0)
    fragments = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "'",
        " ",
        "\t",
        "NA",
        "字",
        "😀",
        "\0",
        awkward.BOM,
    ]
    texts = {
        "".join(rng.choices(fragments, k=rng.randrange(1, 7))).strip()
        for _ in range(3000)
    } - {""}
    rows = sorted(
        [("A", text) for text in texts]
        + [(text, "x" * 5) for text in texts]
        + [("B", 'é"\n,' * 200_000)]
    )
    write_dataset(make_df(spark, SENTENCES_SCHEMA, rows), TAXONOMY, folder)
    assert collect_sorted(read_dataset(spark, folder), "intent_type", "text") == rows

    assert sorted(path.parent.name for path in Path(folder).glob("*/*.csv")) == [
        "1",
        "2",
        "5",
    ]
    with next(Path(folder).glob("1/*.csv")).open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert (header, {text for _, text in records}) == (["intent_type", "text"], texts)


def test_retrying_interrupted_append_is_idempotent(spark, folder, monkeypatch):
    write_dataset(
        make_df(spark, SENTENCES_SCHEMA, [("A", "earlier")]), TAXONOMY, folder
    )
    batch_df = make_df(spark, SENTENCES_SCHEMA, [("A", "a"), ("B", "b"), ("C", "c")])
    original_move_to = StoragePath.move_to

    def fail_at_second_folder(source, target):
        if target.path.startswith(f"{folder}/2/"):
            raise OSError("stopped")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoragePath, "move_to", fail_at_second_folder)
        write_dataset(batch_df, TAXONOMY, folder, "../odd id")
    for _ in range(2):
        write_dataset(batch_df, TAXONOMY, folder, "../odd id")
    assert collect_sorted(read_dataset(spark, folder), "text") == [
        ("a",),
        ("b",),
        ("c",),
        ("earlier",),
    ]


def test_overlapping_loads_deduplicate_files_and_keep_ids_stable(spark, folder):
    def make_files_df(*names):
        content = "intent_type,text\nA,same\nX,same\n"
        rows = [
            {"path": f"dataset/1/{name}.csv", "modified_at": at(0), "content": content}
            for name in names
        ]
        return table(spark, "dataset_files", rows)

    store = ExampleStore(spark, folder, TAXONOMY)
    for _ in range(2):
        store.seed(
            make_df(
                spark, f"example_id bigint, {SENTENCES_SCHEMA}", [(70, "B", "old")]
            ),
            "start",
        )
    store.deliver(make_files_df("m", "n"))
    initial_rows = collect_sorted(store.read())
    store.deliver(make_files_df("n", "a", "a"))
    store.deliver(make_files_df("a"))
    assert set(initial_rows) < set(collect_sorted(store.read()))
    assert collect_sorted(store.read(), "example_id", "source", "position", "code") == [
        (70, "start", 70, "2"),
        (71, "dataset/1/m.csv", 1, "1"),
        (72, "dataset/1/m.csv", 2, "5"),
        (73, "dataset/1/n.csv", 1, "1"),
        (74, "dataset/1/n.csv", 2, "5"),
        (75, "dataset/1/a.csv", 1, "1"),
        (76, "dataset/1/a.csv", 2, "5"),
    ]


def test_incremental_load_skips_stored_examples_and_loaded_files(
    spark, folder, tmp_path
):
    store = ExampleStore(spark, folder, TAXONOMY)
    for name in "abc":
        store.deliver_tree(
            write_files(tmp_path / "tree", {f"1/{name}.csv": f"h\nA,{name}"})
        )
        if name == "b":
            # Deliberately corrupt the first batch so that any attempt to reread it fails.
            for parquet_file in Path(folder).glob("batch=0/*/*.parquet"):
                parquet_file.write_bytes(b"damaged")
            write_files(tmp_path / "tree", {"1/a.csv": "h\nA,changed"})
    assert collect_sorted(store.table.read_batch(2), "example_id", "text") == [(3, "c")]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_preserves_partition_values_too_long_for_directory_names(
    spark, folder, file_format
):
    partitions = [
        ("0.9", "m" * 300),
        ("0.9", "m" * 301),
        ("字" * 90, "/" * 90),
        ("0.9", "f" * 64),
    ]
    rows = [
        (str(n), *partition, 1, "x", "A", "A") for n, partition in enumerate(partitions)
    ]
    store = ResultStore(spark, folder, file_format=file_format)
    predictions_df = make_df(spark, PREDICTIONS_SCHEMA, rows)
    store.write_predictions(predictions_df)
    assert collect_sorted(store.predictions()) == rows
    store.write_predictions(
        predictions_df.limit(0), replacing=predictions_df.filter("request_id = '0'")
    )
    assert collect_sorted(store.predictions()) == rows[1:]


def test_rerun_overwrites_only_matching_run_and_model(spark, folder):
    old_rows = [
        ("1", "0.9", "m", 1, "x", "A", "A"),
        ("2", "0.90", "m", 1, " a,\n", "", None),
        ("2b", "0.9", "M", 1, "x", "A", "A"),
        ("3", "", "M", None, None, "A", "A"),
        ("4", "0.9", "now failing", 1, "x", "A", "A"),
    ]
    new_rows = [("5", "0.9", "m", 2, "y", "B", "B")]
    store = ResultStore(spark, folder)
    assert store.predictions().collect() == []
    store.write_predictions(make_df(spark, PREDICTIONS_SCHEMA, old_rows))
    rerun_keys_df = make_df(
        spark, "run_label string, model string", [("0.9", "m"), ("0.9", "now failing")]
    )
    for _ in range(2):
        store.write_predictions(
            make_df(spark, PREDICTIONS_SCHEMA, new_rows), replacing=rerun_keys_df
        )
        assert collect_sorted(store.predictions()) == old_rows[1:-1] + new_rows


def test_cost_csv_uses_nine_decimal_places(spark, folder):
    lines_df = table(
        spark,
        "response_lines",
        response(1, usage(1, 0, 0.1234567895, prompt_unit_price="0.0125")),
    )
    priced_df = priced_outcomes(
        table(spark, "requests", [request(1, run_label="1.0")]), lines_df
    )
    store = ResultStore(spark, folder, id_type="bigint", file_format="csv")
    store.write_costs(priced_df, cost_summary(priced_df))
    (record,) = csv.DictReader(
        next(Path(folder).glob("costs/*/*/*.csv")).read_text().splitlines()
    )
    csv_values = [
        record[name]
        for name in ("prompt_cost_usd", "completion_cost_usd", "latency_sec")
    ]
    assert csv_values == ["0.000000013", "0.000000000", "0.123456790"]
    assert collect_sorted(store.costs(), "run_label", "prompt_cost_usd") == [
        ("1.0", Decimal("0.000000013"))
    ]
    assert collect_sorted(store.cost_metrics(), "pos", "metric") == list(
        enumerate(COST_METRICS, 1)
    )


def test_batch_append_is_atomic_and_idempotent(spark, folder):
    schema = "k string, v int"
    batch_table = BatchTable(spark, folder, schema, key=["k"])
    assert batch_table.read().collect() == []
    batch_table.append(make_df(spark, schema, [("a", 1), (None, 1)]), batch=0)
    batch_table.append(make_df(spark, schema, [("a", 99)]), batch=0)
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'a' AS k", "int(if(id = 7, raise_error('stopped'), id)) AS v"
    )
    with pytest.raises(Exception, match="stopped"):
        batch_table.append(failing_df)
    assert collect_sorted(batch_table.read()) == [(None, 1), ("a", 1)]
    assert batch_table.append(make_df(spark, schema, [(None, 2)])) == 1
    assert collect_sorted(batch_table.read()) == [(None, 2), ("a", 1)]


def test_compacting_full_spans_reduces_input_files(spark, folder):
    schema = "k int, v int, part string"
    batch_table = BatchTable(
        spark, folder, schema, ["part"], key=["k"], batches_per_span=3
    )
    for batch_id in range(7):
        batch_table.append(make_df(spark, schema, [(batch_id % 5, batch_id, "007")]))
    assert collect_sorted(batch_table.read()) == [
        (k, v, "007") for k, v in enumerate([5, 6, 2, 3, 4])
    ]
    assert collect_sorted(batch_table.read_before(4), "v") == [(0,), (1,), (2,), (3,)]
    assert len(batch_table.history().inputFiles()) == 3


def test_compaction_keeps_only_latest_row_per_key(spark, folder):
    batch_table = BatchTable(
        spark, folder, "k int, v int", key=["k"], batches_per_span=3
    )
    for batch_id in range(3):
        batch_table.append(make_df(spark, "k int, v int", [(1, batch_id)]))
    assert collect_sorted(batch_table.history(), "k", "v", "batch") == [(1, 2, 2)]
