"""Write pages to WARC files and assemble WARC records into captures.

Each fetch produces a request, a response or revisit, and a metadata record, which reference each
other through ``WARC-Concurrent-To``. These records may not be adjacent or even in the same file,
so they are assembled by joining on record IDs.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    length,
    lit,
    md5,
    nullif,
    pmod,
    row_number,
    sha2,
    struct,
    to_json,
    when,
)

from intentscope.llm.batches import BATCH_BYTES, arrow_schema, slices
from intentscope.llm.components import find_connected_components
from intentscope.llm.frames import GroupedAggregates, store
from intentscope.llm.text import sanitize_text
from intentscope.llm.warc_records import (
    Fields,
    format_fields,
    gzip_record,
    parse_fields,
    read_file,
)
from intentscope.operators.frames import salted_join
from intentscope.sources.folders import StoragePath
from intentscope.sources.task_files import (
    create_empty_dir,
    open_file,
    part_file_name,
    published,
    repartition_files,
)
from intentscope.sources.trees import list_tree

RECORD_SCHEMA = """
    file string, ordinal bigint, record_type string, record_id string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, http_line string,
    fields map<string, string>, payload_digest string, payload_bytes bigint, payload binary"""
# Standard WARC profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_IS_RESPONSE = "record_type IN ('response', 'revisit', 'resource')"
_IS_COMPANION = "record_type IN ('request', 'metadata')"
_SUFFIXES = (".warc", ".warc.gz")
_SALT_BUCKETS = 256
_MANIFEST_SCHEMA = "file string, n_captures bigint, size bigint"
_URL = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?(?P<host>[^/?#]*))?(?P<target>[^#]*)"
)
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    gzip_level: int = 1,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows to WARC files and return a manifest of the files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` is written as a response and the rest as revisits of it. ``page_id`` is stored in
    the metadata record. ``path`` must be new or empty, and files roll over at ``file_bytes``.

    Null html is treated as empty, and a null or empty url as ``about:blank``. Null IDs sort last.
    Each row produces its own capture: if rows tie for a payload, one becomes the response and the
    rest become revisits. Other columns are ignored, and empty input writes no files.
    """
    output_dir = create_empty_dir(pages.sparkSession, path)
    schema = arrow_schema(_MANIFEST_SCHEMA)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(slices, batches))
        captures = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for file_index, first_capture in enumerate(captures):
            file_name = part_file_name(file_index, ".warc.gz")
            with published(f"{output_dir}/{file_name}") as file:
                file.write(
                    gzip_record(*_build_warcinfo_record(file_name, date), gzip_level)
                )
                for count, capture in enumerate(chain([first_capture], captures), 1):
                    for header, block in _build_capture_records(capture, date):
                        file.write(gzip_record(header, block, gzip_level))
                    if file.tell() >= file_bytes:
                        break
                size = file.tell()
            yield pa.record_batch([[file_name], [count], [size]], schema)
        # Release Arrow memory so the idle worker does not hold executor memory needed by joins.
        pa.default_memory_pool().release_unused()

    return store(
        _plan_captures(pages, min_revisit_bytes).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path`` into ``RECORD_SCHEMA`` rows.

    ``fields`` holds a record's HTTP headers or metadata, keyed by lowercase name. The payload is
    the HTTP body as stored, with a SHA-256 digest; a revisit has only its declared digest.
    If ``payloads`` is false, the ``payload`` column is null. Files are streamed, so they can be
    any size, and no file with a matching suffix is skipped. A corrupt file or missing path
    raises an error that identifies it.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def read_batches(uri: str) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        with open_file(uri) as file:
            for ordinal, (header, block) in enumerate(read_file(file)):
                rows.append(
                    {
                        "file": uri,
                        "ordinal": ordinal,
                        **_parse_record(header, block, payloads),
                    }
                )
                if (size := size + len(block) + 1024) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            try:
                yield from read_batches(uri)
            except (ValueError, OSError) as error:
                raise ValueError(f"cannot read the archive {uri}: {error}") from error
        pa.default_memory_pool().release_unused()

    if not (root := StoragePath(spark, path)).exists():
        raise FileNotFoundError(path)
    if root.is_file():
        archives = spark.range(1).select(lit(root.uri()).alias("uri"))
    else:
        archives = list_tree(spark, path, _SUFFIXES).select("uri")
    return repartition_files(archives).mapInArrow(read_partition, RECORD_SCHEMA)


def assemble_captures(records: DataFrame, records_per_row: int = 10_000) -> DataFrame:
    """Group WARC records into one row per capture.

    Each row has ``capture_id``, ``response``, ``requests``, ``metadata`` and ``original``. Records
    are nested in full, and ``response`` holds the response, revisit or resource record.

    Two records are linked if either references the other or both reference the same missing
    record. A request or metadata record belongs to the response it is transitively linked to. If
    several responses are connected, each forms its own capture. A record then belongs to every
    directly linked response or, if there are none, to the response with the smallest ID reachable
    without passing through another. Records that reach none form a capture with a null response.

    For a revisit, ``original`` has the ``target_uri``, ``date``, ``payload_bytes`` and metadata
    ``fields`` of the referenced capture, or is null if that capture is not in the input.

    A skewed capture, such as one referenced by a third of all records, would not fit in one row.
    Captures with more than ``records_per_row`` records are therefore split across rows numbered
    by ``part``, with the response in part 0.

    Records are deduplicated by ID, falling back to file and ordinal when the ID is null. Other
    record types and columns are ignored.
    """
    columns = arrow_schema(RECORD_SCHEMA).names
    with_ids = (
        records.filter(f"{_IS_RESPONSE} OR {_IS_COMPANION}")
        .select(columns)
        .withColumn(
            "record_id", coalesce("record_id", concat_ws("#", "file", "ordinal"))
        )
    )
    row_num = row_number().over(
        Window.partitionBy("record_id").orderBy("file", "ordinal")
    )
    records = store(
        with_ids.withColumn("copy", row_num).filter("copy = 1").drop("copy")
    )

    # One record can belong to many captures, so replicate it per salt to avoid join skew.
    assignments = _split_large_captures(
        store(_resolve_capture_ids(records)), records_per_row
    )
    assignments = assignments.withColumn("salt", _salt("capture_id"))
    salts = assignments.groupBy("record_id").agg(
        explode(collect_set("salt")).alias("salt")
    )
    companions = (
        records.filter(_IS_COMPANION)
        .join(salts.hint("shuffle_hash"), "record_id", "left")
        .join(assignments.hint("shuffle_hash"), ["record_id", "salt"], "left")
    )
    id_comparator = (
        "(a, b) -> int(a.record_id > b.record_id) - int(a.record_id < b.record_id)"
    )
    members = (
        companions.unionByName(records.filter(_IS_RESPONSE), allowMissingColumns=True)
        .fillna(0, "part")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"), "part")
        .agg(
            expr(
                f"array_sort(collect_list(struct({', '.join(columns)})), {id_comparator}) AS members"
            )
        )
    )
    captures = members.selectExpr(
        "capture_id",
        "part",
        f"get(filter(members, member -> member.{_IS_RESPONSE}), 0) AS response",
        "filter(members, member -> member.record_type = 'request') AS requests",
        "filter(members, member -> member.record_type = 'metadata') AS metadata",
    )
    return _with_originals(store(captures))


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each linked non-response ``record_id``, including missing records, to its capture IDs."""
    responses = records.filter(_IS_RESPONSE).selectExpr(
        "record_id AS target", "true AS to_response"
    )
    references = records.selectExpr(
        "record_id AS source",
        f"{_IS_RESPONSE} AS from_response",
        "explode(array_except(concurrent_to, array(record_id, NULL))) AS target",
    )
    edges = salted_join(references, responses, "target", _salt("source"), "left")
    edges = store(edges.fillna(False, "to_response"))
    direct = edges.filter("from_response != to_response").selectExpr(
        "if(to_response, source, target) AS record_id",
        "if(to_response, target, source) AS capture_id",
    )
    non_response_edges = edges.filter("NOT (from_response OR to_response)").select(
        "source", "target"
    )
    if non_response_edges.isEmpty():
        return direct.distinct()

    # If a capture has no response, prefer a missing record's ID: it may have been the response.
    first_responses = direct.groupBy("record_id").agg(
        F.min("capture_id").alias("response")
    )
    nodes = (
        find_connected_components(non_response_edges)
        .withColumnRenamed("node", "record_id")
        .join(first_responses, "record_id", "left")
        .join(records.select("record_id", "record_type"), "record_id", "left")
    )
    id_sql = "coalesce(min(response), min(if(record_type IS NULL, record_id, NULL)), min(record_id))"
    components = GroupedAggregates(
        store(nodes), "component", ["record_id"], capture_id=expr(id_sql)
    ).join()
    return direct.distinct().union(
        components.filter("response IS NULL").select(direct.columns)
    )


def _split_large_captures(assignments: DataFrame, records_per_row: int) -> DataFrame:
    num_parts = ceil(F.count("*") / records_per_row).cast("int")
    large = GroupedAggregates(
        assignments, "capture_id", ["record_id"], having=num_parts > 1, parts=num_parts
    )
    if large.summary.isEmpty():
        return assignments.withColumn("part", lit(0))
    return (
        large.join("left")
        .withColumn("part", pmod(F.hash("record_id"), "parts"))
        .drop("parts")
    )


def _salt(column: str) -> Column:
    return pmod(F.hash(column), lit(_SALT_BUCKETS))


def _with_originals(captures: DataFrame) -> DataFrame:
    """Join revisits to their originals, with salting as a third of captures may revisit one page."""
    first_parts = captures.filter("part = 0")
    originals = first_parts.selectExpr(
        "capture_id", "response.*", "metadata"
    ).selectExpr(
        "capture_id AS referred",
        "struct(target_uri, date, payload_bytes, metadata.fields AS fields) AS original",
    )
    keyed = captures.withColumn("referred", col("response.refers_to"))
    revisits, non_revisits = (
        keyed.filter(f"referred IS {check}") for check in ("NOT NULL", "NULL")
    )
    resolved = salted_join(revisits, originals, "referred", _salt("capture_id"), "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop("referred")


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one capture row per page, referencing the original response for revisits."""
    page = struct(
        isnull("page_id").alias("unnamed"),
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank")).alias(
            "url"
        ),
        sha2(sanitize_text("html"), 256).alias("digest"),
    ).cast("struct<unnamed: boolean, page_id: bigint, url: string, digest: string>")
    keyed = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    candidates = keyed.filter(length("payload") >= min_revisit_bytes).select(
        "page.digest", "page"
    )
    duplicates = GroupedAggregates(
        store(candidates),
        "digest",
        ["page"],
        having=F.count("*") > 1,
        first=F.min("page"),
    )
    originals = store(duplicates.join().select("page", "first").distinct())
    # The join and window use the same key with no cast, so payloads are shuffled only once.
    joined = keyed.join(originals.hint("shuffle_hash"), "page", "left")
    row_num = row_number().over(Window.partitionBy("page").orderBy("page"))
    is_revisit = expr("first IS NOT NULL AND (page != first OR copy > 1)")

    def make_capture_name(page_col: str, row_num: Column) -> Column:
        return md5(concat(to_json(page_col), row_num.cast("string")))

    return joined.withColumn("copy", row_num).select(
        "page.page_id",
        "page.url",
        "page.digest",
        make_capture_name("page", col("copy")).alias("name"),
        length("payload").alias("size"),
        when(~is_revisit, col("payload")).alias("payload"),
        when(is_revisit, make_capture_name("first", lit(1))).alias("original_name"),
        when(is_revisit, col("first.url")).alias("original_url"),
    )


def _make_record_id(*parts: str) -> str:
    """Return a deterministic record ID that is stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts)).urn}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)


def _build_warcinfo_record(file_name: str, date: str) -> tuple[dict, bytes]:
    header = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return (
        header,
        format_fields({"software": "intentscope", "format": "WARC 1.1"}).encode(),
    )


def _build_capture_records(capture: dict, date: str) -> Iterator[tuple[dict, bytes]]:
    url = _escape_url(capture["url"])
    response_id = _make_record_id(capture["name"], date)
    common = {"WARC-Date": date, "WARC-Target-URI": url}

    def build_companion_header(record_type: str, content_type: str) -> dict:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(response_id, record_type),
        }
        return (
            fields
            | common
            | {"WARC-Concurrent-To": response_id, "Content-Type": content_type}
        )

    url_match = _URL.match(url)
    target = url_match["target"].removeprefix("/")
    host = url_match["host"] or ""
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_companion_header(
        "request", "application/http; msgtype=request"
    ), request.encode()

    header = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        **common,
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["original_name"]:
        header |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(capture["original_name"], date),
            "WARC-Refers-To-Target-URI": _escape_url(capture["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["size"],
    }
    http_head = f"HTTP/1.1 200 OK\r\n{format_fields(http_headers)}\r\n"
    yield header, http_head.encode() + (capture["payload"] or b"")

    metadata = format_fields({"page-id": capture["page_id"]})
    yield build_companion_header(
        "metadata", "application/warc-fields"
    ), metadata.encode()


def _parse_record(header: Fields, block: bytes, keep_payload: bool) -> dict:
    first_values = {name: values[0] for name, values in header.items()}
    record_type = first_values.get("warc-type", "").lower()
    content_type = first_values.get("content-type", "").lower()
    http_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        head_end = _HTTP_HEAD_END.search(block)
        start_line, _, raw_headers = block[: head_end.start()].partition(b"\n")
        http_line, fields = start_line.strip().decode(errors="replace"), parse_fields(
            raw_headers
        )
        payload = block[head_end.end() :]
    elif content_type.startswith("application/warc-fields"):
        fields, payload = parse_fields(block), None
    row = {
        "record_type": record_type,
        "record_id": first_values.get("warc-record-id"),
        "concurrent_to": header.get("warc-concurrent-to", []),
        "refers_to": first_values.get("warc-refers-to"),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "http_line": http_line,
        "fields": [(name, ", ".join(values)) for name, values in fields.items()],
        "payload_digest": first_values.get("warc-payload-digest"),
    }
    if payload or (payload is not None and record_type not in ("revisit", "request")):
        row["payload_digest"] = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        row["payload_bytes"], row["payload"] = len(payload), (
            payload if keep_payload else None
        )
    return row
