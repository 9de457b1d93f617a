"""Test overwrite atomicity by injecting a failure at each step. All test data is synthetic."""

import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from intentscope.sources.folders import StoragePath
from intentscope.sources.partitions import OverwriteTransaction, read_partitions
from intentscope.sources.reports import write_report
from intentscope.sources.results import ResultStore
from tests.builders import make_df, collect_sorted

SCHEMA = "run_label string, model string, value int"
BY = ["run_label", "model"]
FORMATS = ("parquet", "csv")
INITIAL_ROWS = [("r", "emptied", 1), ("r", "kept", 2), ("r", "rerun", 3)]
WRITTEN_ROWS = [("new run", "m", 4), ("r", "rerun", 5)]
EXPECTED_ROWS = sorted([INITIAL_ROWS[1], *WRITTEN_ROWS])


class FaultInjector:
    """Allow a set number of moves and writes under each root, then fail all subsequent ones."""

    def __init__(self, monkeypatch):
        self.allowed, self._lock = {}, threading.Lock()
        for name in ("move_to", "write"):
            monkeypatch.setattr(
                StoragePath, name, self._guarded(getattr(StoragePath, name))
            )

    def _guarded(self, operation):
        def wrapper(storage_path, argument):
            with self._lock:
                for root in list(self.allowed):
                    if storage_path.path.startswith(f"{root}/"):
                        self.allowed[root] -= 1
                        if self.allowed[root] < 0:
                            raise OSError("stopped")
            operation(storage_path, argument)

        return wrapper


def overwrite_both_formats(spark, root, rows, partitions_to_clear=()):
    partitions_df = make_df(
        spark, "run_label string, model string", partitions_to_clear
    )
    with OverwriteTransaction(spark, root) as transaction:
        for name in FORMATS:
            transaction.stage(
                name, make_df(spark, SCHEMA, rows), BY, name, partitions_df
            )


def read_both_formats(spark, root):
    return [
        collect_sorted(read_partitions(spark, root, SCHEMA, BY, name, name))
        for name in FORMATS
    ]


def test_overwrite_is_atomic_on_failure_at_any_step(spark, tmp_path, monkeypatch):
    overwrite_both_formats(spark, str(tmp_path / "start"), INITIAL_ROWS)
    injector = FaultInjector(monkeypatch)
    # Two empty-file writes, the commit, five moves per table, and archiving the old directories.
    total_steps = 2 + 1 + 2 * 5 + 1

    def fail_after(completed_steps):
        root = str(shutil.copytree(tmp_path / "start", tmp_path / str(completed_steps)))
        injector.allowed[root] = completed_steps
        with pytest.raises(OSError, match="stopped"):
            overwrite_both_formats(
                spark, root, WRITTEN_ROWS, [("r", "emptied"), ("r", "never there")]
            )
        after_failure = read_both_formats(spark, root)
        for name in FORMATS:
            direct_read_df = spark.read.schema(SCHEMA).load(
                f"{root}/{name}", name, header=True
            )
            assert set(collect_sorted(direct_read_df, *BY, "value")) <= {
                *INITIAL_ROWS,
                *EXPECTED_ROWS,
            }
        injector.allowed[root] = 100
        overwrite_both_formats(spark, root, [("z", "later", 6)])
        assert read_both_formats(spark, root) == [
            [*rows, ("z", "later", 6)] for rows in after_failure
        ]
        assert not Path(root, "_pending").exists()
        return after_failure

    with ThreadPoolExecutor(7) as pool:
        snapshots = list(pool.map(fail_after, range(total_steps)))
    assert snapshots == [[INITIAL_ROWS, INITIAL_ROWS]] * 3 + [
        [EXPECTED_ROWS, EXPECTED_ROWS]
    ] * (total_steps - 3)


def test_failed_table_write_aborts_transaction(spark, folder):
    overwrite_both_formats(spark, folder, INITIAL_ROWS)
    df = make_df(spark, SCHEMA, WRITTEN_ROWS)
    failing_df = df.repartition(2).selectExpr(
        *BY, "int(raise_error('stopped' || value)) AS value"
    )
    with pytest.raises(Exception, match="stopped"), OverwriteTransaction(
        spark, folder
    ) as transaction:
        transaction.stage("parquet", df, BY)
        transaction.stage("csv", failing_df, BY, "csv")
    assert read_both_formats(spark, folder) == [INITIAL_ROWS, INITIAL_ROWS]


def test_clears_partitions_with_null_or_special_character_values(spark, folder):
    characters = "".join(map(chr, range(1, 128)))
    names = [
        None,
        "字 😀",
        *(characters[start : start + 32] for start in range(0, 127, 32)),
    ]
    overwrite_both_formats(spark, folder, [("r", name, 1) for name in [*names, "kept"]])
    overwrite_both_formats(spark, folder, [], [("r", name) for name in names])
    assert read_both_formats(spark, folder) == [[("r", "kept", 1)]] * 2
    assert len(list(Path(folder).glob("_replaced/*/old/csv/*/*/*.csv"))) == len(names)


@pytest.mark.parametrize("file_format", FORMATS)
def test_predictions_are_cleared_atomically_when_all_calls_failed(
    spark, folder, monkeypatch, file_format
):
    schema = """request_id string, run_label string, model string, example_id bigint, text string,
        predict_intent string, groundtruth_intent string"""
    old_rows = [("1", "0.9", "m", 1, "x", "A", "B")]
    store = ResultStore(spark, folder, file_format=file_format)
    injector = FaultInjector(monkeypatch)
    for completed_steps, expected in enumerate([old_rows, old_rows, [], [], []]):
        injector.allowed[folder] = 100
        store.write_predictions(make_df(spark, schema, old_rows))
        injector.allowed[folder] = completed_steps
        with pytest.raises(OSError, match="stopped"):
            store.write_predictions(
                make_df(spark, schema, []), replacing=make_df(spark, schema, old_rows)
            )
        assert collect_sorted(store.predictions()) == expected


def test_empty_report_keeps_header(spark, folder):
    report_df = make_df(spark, SCHEMA, INITIAL_ROWS)
    write_report(report_df, folder, ["value"])
    write_report(report_df.limit(0), folder, ["value"], replacing=report_df)
    assert [file.read_text() for file in Path(folder).glob("*/*.csv")] == [
        "model,value\n"
    ]
