"""Test file arrival stream offsets and loader recovery after a failure, using synthetic files."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from intentscope.sources import arrivals
from intentscope.sources.arrivals import FileArrivalReader
from intentscope.streaming.dataset import DatasetLoader
from tests.builders import TAXONOMY, collect_sorted, write_files


def write_input_files(root, *paths):
    return write_files(root, {path: f'h\nA,"from\n{path}"' for path in paths})


def make_reader(tmp_path, files_per_batch=10):
    return FileArrivalReader(
        f"file:{tmp_path}/tree", ".csv", f"file:{tmp_path}/log", files_per_batch
    )


def paths_between(reader, start, end):
    batches = (
        batch
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
    )
    return sorted(path for batch in batches for path in batch["path"].to_pylist())


def test_offset_range_replays_same_files_after_restart(tmp_path):
    reader = make_reader(tmp_path)
    assert reader.latestOffset() == (start := reader.initialOffset())
    write_input_files(
        tmp_path / "tree", "1/a.csv", "1/deeper/b.csv", "1/c.txt", "top.csv"
    )
    middle = reader.latestOffset()
    write_input_files(tmp_path / "tree", "1/a.csv", "0/_early.csv")
    restarted_reader = make_reader(tmp_path)
    assert restarted_reader.latestOffset() == (end := restarted_reader.latestOffset())
    assert paths_between(restarted_reader, start, middle) == ["1/a.csv"]
    assert paths_between(restarted_reader, middle, end) == ["0/_early.csv"]
    with pytest.raises(ValueError, match="lacks deliveries"):
        restarted_reader.partitions(end, middle)


def test_backlog_is_listed_once_and_split_into_bounded_batches(tmp_path, monkeypatch):
    paths = sorted(f"{n % 2}/{n}.csv" for n in range(25))
    write_input_files(tmp_path / "tree", *paths)
    original_entries = arrivals.entries
    listed_dirs = []
    monkeypatch.setattr(
        arrivals,
        "entries",
        lambda *args: listed_dirs.append(args[1]) or original_entries(*args),
    )
    reader = make_reader(tmp_path)
    offsets = [reader.initialOffset(), *(reader.latestOffset() for _ in range(3))]
    assert [len(paths_between(reader, *offsets[n : n + 2])) for n in range(3)] == [
        10,
        10,
        5,
    ]
    assert paths_between(reader, offsets[0], offsets[-1]) == paths
    assert sorted(listed_dirs) == ["", "0", "1"]


class RecordingLoader(DatasetLoader):
    """Loader that records each batch's file paths in ``seen`` and raises when ``stop`` is set."""

    stop = False

    def __init__(self, spark, folder, seen):
        super().__init__(spark, folder, TAXONOMY)
        self.seen = seen

    def apply(self, batch_df, batch_id):
        self.seen.append(
            [
                path.removeprefix("dataset/")
                for (path,) in collect_sorted(batch_df, "path")
            ]
        )
        if self.stop:
            raise RuntimeError("stopped on purpose")
        super().apply(batch_df, batch_id)


def test_late_arriving_hidden_files_are_loaded_exactly_once_across_restart(
    spark, folder, tmp_path
):
    root, seen = tmp_path / "a tree+%20", []
    job = RecordingLoader(spark, folder, seen)
    query = job.start(job.arrivals(str(root)), every="0 seconds")
    query.processAllAvailable()

    def publish_atomically(dir_name, *paths):
        """Stage the files, then rename their directory so the stream never sees a partial write."""
        root.mkdir(exist_ok=True)
        staging_dir = write_input_files(
            tmp_path / "draft", *(f"{dir_name}/{path}" for path in paths)
        )
        Path(staging_dir, dir_name).rename(root / dir_name)

    publish_atomically("1", "a.csv", "_b.csv")
    while not any(seen):
        query.processAllAvailable()
    query.processAllAvailable()
    job.stop = True
    publish_atomically("_old", "c.csv")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        query.awaitTermination(120)

    publish_atomically("2", ".d.csv", "_e.csv")
    job = RecordingLoader(spark, folder, seen)
    job.catch_up(job.arrivals(str(root), files_per_batch=1))
    first, failed, replayed, *later = filter(None, seen)
    assert (first, failed, replayed) == (
        ["1/_b.csv", "1/a.csv"],
        ["_old/c.csv"],
        ["_old/c.csv"],
    )
    assert sorted(later) == [["2/.d.csv"], ["2/_e.csv"]]
    paths = ["1/_b.csv", "1/a.csv", "2/.d.csv", "2/_e.csv", "_old/c.csv"]
    assert collect_sorted(job.examples.read(), "text") == [
        (f"from\n{path}",) for path in paths
    ]
    assert collect_sorted(job.result(), "intent_type", "n_examples", "n_files") == [
        ("A", 5, 5)
    ]
