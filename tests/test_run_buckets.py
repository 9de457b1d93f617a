"""Test importing many small runs into buckets. All test data is synthetic."""

from pathlib import Path

import pytest

from intentscope.plans.exchange import ImportedRuns
from intentscope.sources import cost_files, result_files
from tests.builders import collect_sorted, table


def import_files(runs, contents):
    files = [
        {"path": f"{run}/{model}", "run_label": run, "model": model, "content": content}
        for (run, model), content in contents.items()
    ]
    runs.import_lines(
        result_files.lines_of_table(table(runs.spark, "result_files", files)),
        cost_files.read_lines_from_table(table(runs.spark, "cost_files", [])),
    )


def test_runs_are_bucketed_and_reimport_preserves_other_runs(spark, folder):
    pairs = [(f"0.{n}", model) for n in range(100) for model in "ab"]
    runs = ImportedRuns(spark, folder)
    import_files(
        runs, {(run, model): f"header\n{model},old,A,A" for run, model in pairs}
    )
    original_files = set(Path(folder, "results").rglob("*.parquet"))
    assert len(original_files) <= 64

    import_files(runs, {("0.9", "a"): "header\na,new,A,A", ("0.7", "b"): "header"})
    expected = dict.fromkeys(pairs, "old") | {("0.9", "a"): "new"}
    del expected["0.7", "b"]
    actual = collect_sorted(runs.results.read(), "run_label", "model", "text")
    assert actual == sorted((*pair, text) for pair, text in expected.items())
    assert len(original_files - set(Path(folder, "results").rglob("*.parquet"))) <= 2


def test_bucketed_import_rejects_table_partitioned_by_run(spark, folder):
    Path(folder, "results/run_label=0.9").mkdir(parents=True)
    with pytest.raises(ValueError, match="a folder for each run"):
        import_files(ImportedRuns(spark, folder), {("0.9", "a"): "header\na,t,A,A"})
