"""Test the output files of reports covering many runs. All test data is synthetic."""

from pathlib import Path

from intentscope.sources.partitions import OverwriteTransaction
from intentscope.sources.reports import ReportWriter
from tests import builders


def test_summaries_match_spark_csv_bytes_without_sidecar_files(spark, tmp_path):
    models = [None, "", " padded ", 'a,"b"', "two\nlines", "back\\slash", "#字 😀"]
    runs = [None, "0.90", "a b%2F/c?#", "字"]
    rows = [(run, model, n, 1e-7 / 3) for run in runs for n, model in enumerate(models)]
    leaderboard = builders.make_df(
        spark, "run_label string, model string, place int, f1 double", rows
    )
    with OverwriteTransaction(spark, str(tmp_path / "spark")) as transaction:
        sorted_df = leaderboard.coalesce(1).sortWithinPartitions("run_label", "place")
        transaction.stage("board", sorted_df, ["run_label"], "csv")
    with ReportWriter(spark, str(tmp_path / "report"), None) as writer:
        writer.write_summary("board", leaderboard, ["place"])

    def read_contents(pattern):
        return sorted(
            (file.parent.name, file.read_bytes()) for file in tmp_path.glob(pattern)
        )

    assert (
        read_contents("report/board/*/*") == read_contents("spark/board/*/*.csv") != []
    )


def test_details_are_bucketed_and_overwritten_by_run(spark, folder):
    def write(rows, runs):
        with ReportWriter(
            spark, folder, builders.make_df(spark, "run_label string", runs)
        ) as writer:
            writer.write_details(
                "cells", builders.make_df(spark, "run_label string, n int", rows)
            )

    old_rows = [(f"0.{n}", n) for n in range(200)]
    write(old_rows, old_rows)
    assert len(list(Path(folder, "cells").rglob("*.parquet"))) <= 64
    write([("0.0", -1)], old_rows[:2])
    actual = builders.collect_sorted(
        spark.read.parquet(f"{folder}/cells"), "run_label", "n"
    )
    assert actual == sorted([("0.0", -1), *old_rows[2:]])
