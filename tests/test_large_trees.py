"""Tests for breadth-first directory listing and parallel CSV reads. All files are synthetic."""

import csv
import io
import os
from pathlib import Path
from random import Random

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext

from intentscope.sources import task_files
from intentscope.sources.dataset import (
    dataset_files,
    parse_dataset_records,
    read_dataset,
)
from intentscope.sources.quoted_csv import split_record_ranges
from intentscope.sources.trees import list_tree
from tests.awkward import BOM
from tests.builders import at, collect_sorted, table, write_files

CSV_FRAGMENTS = [
    '"',
    '"',
    ",",
    "\n",
    "\n",
    "\r\n",
    "\\",
    " ",
    "A,b\n",
    '\n"',
    "字",
    "😀",
    "x",
    BOM,
]


def make_valid_csv(seed, num_records):
    rng, buffer = Random(seed), io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(["intent\ntype", "text"])
    for _ in range(num_records):
        lengths = rng.choices([0, 1, 3, 8, 60], k=rng.choice([0, 1, 2, 2, 2, 3]))
        writer.writerow(
            "".join(rng.choices(CSV_FRAGMENTS, k=length)) for length in lengths
        )
    return buffer.getvalue()


def parse_with_csv_reader(content):
    _, *records = csv.reader(io.StringIO(content.removeprefix(BOM), newline=""))
    pairs = (
        [value.strip() for value in record[:2]] for record in records if len(record) > 1
    )
    return [(row_no, *pair) for row_no, pair in enumerate(filter(all, pairs), 1)]


@pytest.mark.parametrize("split_bytes", [1, 7, 200])
def test_small_splits_match_python_csv_reader(spark, tmp_path, split_bytes):
    files = {f"{seed}/data.csv": make_valid_csv(seed, 25) for seed in range(6)}
    files["6/marked.csv"] = BOM + make_valid_csv(6, 5).rstrip()
    files["6/inches.csv"] = 'h\nA,5" disk\nB,"two\nlines"\nC,3" and\n"D\n",last'
    actual_df = read_dataset(spark, write_files(tmp_path, files), split_bytes)
    expected = [
        (f"dataset/{path}", *row)
        for path in files
        for row in parse_with_csv_reader(files[path])
    ]
    assert collect_sorted(actual_df.drop("modified_at")) == sorted(expected)
    assert len(expected) > 50


def test_split_and_whole_file_reads_match_for_malformed_csv(spark, tmp_path):
    # Deliberately malformed input: quotes and delimiters in random order.
    rng = Random(0)
    files = {f"1/{n}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=n)) for n in range(120)}
    rows = [
        {"path": f"dataset/{p}", "modified_at": at(0), "content": c}
        for p, c in files.items()
    ]
    whole_file_df = parse_dataset_records(table(spark, "dataset_files", rows))
    split_df = read_dataset(spark, write_files(tmp_path, files), split_bytes=9)
    assert (
        collect_sorted(split_df.drop("modified_at"))
        == collect_sorted(whole_file_df.drop("modified_at"))
        != []
    )


def test_large_file_is_read_in_parallel_with_bounded_split_size(spark, tmp_path):
    content = "h\n" + "".join(f'A,"{n}\nA,not a record"\n' for n in range(1, 50_001))
    root = write_files(tmp_path, {"1/large.csv": content})
    split_sizes = split_record_ranges(dataset_files(spark, root), 40_000).selectExpr(
        "end - start AS size"
    )
    total_size, max_size = split_sizes.selectExpr("sum(size)", "max(size)").first()
    assert total_size == len(content) and max_size < 40_100
    actual_df = read_dataset(spark, root, 40_000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    match_count_expr = "count_if(text = row_no || '\\nA,not a record')"
    row_count, match_count, task_count = actual_df.selectExpr(
        "count(*)", match_count_expr, "count(DISTINCT task)"
    ).first()
    assert row_count == match_count == 50_000 and task_count > 4


def test_subdirectories_are_listed_in_parallel_and_only_once(
    spark, tmp_path, monkeypatch
):
    paths = [f"only/_{n % 30}/{'.deep/' * (n % 3)}{n}.csv" for n in range(90)]
    root = write_files(
        tmp_path / "tree", dict.fromkeys([*paths, "top.csv", "only/other.txt"], "x")
    )
    original_entries = task_files.entries
    call_log = tmp_path / "listed"

    def spy_entries(uri, folder, suffix):
        with call_log.open("a") as file:
            file.write(f"{TaskContext.get().taskAttemptId()} {folder}\n")
        return original_entries(uri, folder, suffix)

    monkeypatch.setattr(task_files, "entries", spy_entries)
    listing_df = list_tree(spark, root, ".csv")
    for _ in range(2):
        assert collect_sorted(listing_df, "path", "size") == [
            (p, 1) for p in sorted([*paths, "top.csv"])
        ]
    task_ids, folders = zip(
        *(line.split(" ") for line in call_log.read_text().splitlines())
    )
    assert sorted(str(Path(root, f)) for f in folders) == sorted(
        f for f, _, _ in os.walk(root)
    )
    assert (
        len(
            {
                task_id
                for task_id, folder in zip(task_ids, folders)
                if folder.count("/") == 1
            }
        )
        > 4
    )


def test_listing_can_be_limited_by_directory_or_depth(spark, tmp_path):
    root = write_files(
        tmp_path, dict.fromkeys(["0.csv", "a/1.csv", "a/b/2.csv", "c/3.csv"], "")
    )
    assert collect_sorted(list_tree(spark, root, ".csv", levels=1), "path") == [
        ("0.csv",)
    ]
    filtered_df = list_tree(spark, root, ".csv", ["a", "0.csv", "missing"])
    assert collect_sorted(filtered_df, "path") == [("a/1.csv",), ("a/b/2.csv",)]


def test_remote_filesystem_listing_matches_local(tmp_path, monkeypatch):
    uri = "file:" + write_files(
        tmp_path, dict.fromkeys(["a/_1.csv", "a/b/2.csv", "a/3.txt"], "xy")
    )
    local_entries = sorted(task_files.entries(uri, "a", ".csv"))
    fake_remote_fs = SubTreeFileSystem("/", LocalFileSystem())
    monkeypatch.setattr(
        task_files, "_resolve", lambda uri: (fake_remote_fs, uri.removeprefix("file:/"))
    )
    assert sorted(task_files.entries(uri, "a", ".csv")) == local_entries
    assert [entry[:2] for entry in local_entries] == [("a/_1.csv", 2), ("a/b", None)]
