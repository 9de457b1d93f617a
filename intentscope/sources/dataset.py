"""The labelled dataset: ``<root>/<intent code>/<name>.csv`` with header ``intent_type,text``."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    when,
    zip_with,
)

from intentscope.config import Taxonomy
from intentscope.functions.text import strip
from intentscope.session import parallel_for_each
from intentscope.sources.arrivals import stream_new_files
from intentscope.sources.folders import StoragePath
from intentscope.sources.partitions import CSV_OPTIONS
from intentscope.sources.quoted_csv import split_record_ranges
from intentscope.sources.trees import list_tree, read_ranges

# Most other tools cannot split multiline CSV, so output files are kept small.
RECORDS_PER_FILE = 100_000
# Input split size. A task holds the parsed records of one split in memory at a time.
SPLIT_BYTES = 4 << 20

# Paths always use "dataset" as the root prefix, regardless of the actual directory name.
_ROOT_NAME = "dataset"
_DATASET_PATH = rf"\A{_ROOT_NAME}/[^/]+/[^/]+\.csv\z"

# Capture a CSV record's first two fields. Possessive to avoid stack overflow on long values.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = rf"(?:\A\x{{FEFF}})?+({_FIELD})(?:,({_FIELD}))?(?:,{_FIELD})*+(?:\n|\z)"


def dataset_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path``, ``uri``, ``size`` and ``modified_at`` of a dataset's files, if any."""
    return _filter_dataset_paths(list_tree(spark, root, ".csv", levels=2))


def stream_dataset_files(
    spark: SparkSession,
    root: str,
    files_per_batch: int = 10_000,
    log_dir: str | None = None,
) -> DataFrame:
    """Stream `dataset_files`. Each file is emitted once, regardless of its name or age.

    Seen files are tracked in ``log_dir``, which defaults to the dataset's ``_arrivals`` directory.
    """
    log_dir = log_dir or f"{root.rstrip('/')}/_arrivals"
    return _filter_dataset_paths(
        stream_new_files(spark, root, ".csv", log_dir, files_per_batch)
    )


def parse_dataset_records(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Parse the valid examples from ``files``, numbered by ``row_no`` within each file.

    ``files`` either has a ``content`` column or is a listing like `dataset_files`. Listed files
    can be any size: they are read in parallel, in splits of about ``split_bytes``.

    Only files in an immediate subdirectory of the root are read. Each file's first record is
    skipped as its header. The first two fields of the remaining records are trimmed and returned
    as ``intent_type`` and ``text``. Records where either is empty are dropped.
    """
    matched = files.filter(col("path").rlike(_DATASET_PATH))
    if "content" in files.columns:
        examples = _parse_examples(col("content"))
        splits = matched.withColumn("before", lit(0))
    else:
        # Prepend an empty line as a placeholder header to every split except a file's first.
        examples = _parse_examples(
            expr("if(start = 0, content, concat(chr(10), content))")
        )
        splits = read_ranges(split_record_ranges(matched, split_bytes), size(examples))
    numbered = splits.select("path", "modified_at", "before", posexplode(examples))
    return numbered.selectExpr(
        "path", "modified_at", "before + pos + 1L AS row_no", "col.*"
    )


def read_dataset(
    spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the examples under ``root`` using `parse_dataset_records`."""
    return parse_dataset_records(dataset_files(spark, root), split_bytes)


def write_dataset(
    examples: DataFrame, taxonomy: Taxonomy, root: str, batch_id: str | None = None
) -> None:
    """Append examples as new files, partitioned by their label's code or the fallback code.

    Writes are idempotent per ``batch_id``. Files are fully staged in a hidden directory and then
    moved into place, so a retry after an interruption only moves the remaining files.
    """
    dataset = StoragePath(examples.sparkSession, root)
    stem = _file_stem(batch_id or uuid.uuid4().hex)
    batch_dir = dataset / f"_batches/{stem}"
    if not batch_dir.exists():
        staging_dir = dataset / f"_staging/{uuid.uuid4().hex}"
        code = taxonomy.filing_code(col("intent_type")).alias("code")
        rebalanced = examples.select(code, "intent_type", "text").hint(
            "rebalance", "code"
        )
        writer = rebalanced.write.options(
            **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
        )
        writer.partitionBy("code").csv(staging_dir.path)
        staging_dir.move_to(batch_dir)

    def publish_part(part: tuple[str, str]) -> None:
        partition, file = part
        target = dataset / f"{partition.removeprefix('code=')}/{stem}-{file}"
        (batch_dir / f"{partition}/{file}").move_to(target)

    partitions = (entry for entry in batch_dir.names() if entry.startswith("code="))
    parts = (
        (subdir, file) for subdir in partitions for file in (batch_dir / subdir).names()
    )
    parallel_for_each(
        publish_part, (part for part in parts if part[1].endswith(".csv"))
    )


def _filter_dataset_paths(files: DataFrame) -> DataFrame:
    prefixed = files.withColumn("path", concat(lit(f"{_ROOT_NAME}/"), "path"))
    return prefixed.filter(col("path").rlike(_DATASET_PATH))


def _parse_examples(content: Column) -> Column:
    """Parse CSV content into an array of valid examples, skipping the header."""

    def extract_field(group: int) -> Column:
        return regexp_extract_all(content, lit(_RECORD), group)

    def build_example(label: Column, text: Column) -> Column:
        return struct(
            _unquote_field(label).alias("intent_type"),
            _unquote_field(text).alias("text"),
        )

    def is_valid(record: Column, index: Column) -> Column:
        return (index > 0) & (record["intent_type"] != "") & (record["text"] != "")

    return F.filter(
        zip_with(extract_field(1), extract_field(2), build_example), is_valid
    )


def _unquote_field(field: Column) -> Column:
    inner = regexp_extract(field, r'(?s)\A"(.*)"', 1)
    return strip(
        when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        )
    )


def _file_stem(batch_id: str) -> str:
    """Return the batch id if it is a safe, non-hidden file name, otherwise its SHA-256 digest."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]{0,63}", batch_id):
        return batch_id
    return hashlib.sha256(batch_id.encode()).hexdigest()
