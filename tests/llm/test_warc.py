"""Test WARC round trips and capture assembly from record layouts used by other crawlers.

All URLs, pages and corrupt files are synthetic.
"""

import gzip
import hashlib
import zlib
from itertools import chain
from pathlib import Path
from random import Random

import pytest

from intentscope.llm.corpus import read_table
from intentscope.llm.warc import (
    _plan_captures,
    assemble_captures,
    read_records,
    write_archives,
)
from tests.builders import START, make_df, collect_sorted, write_files
from tests.llm.corpora import physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string, page int, payload int"
LARGE_TEXT = "é" * 50
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"


def record(record_type, record_id, *concurrent_ids, block=b"", more=""):
    link_headers = "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    id_header = f"warc-record-id: <{record_id}>\r\n" if record_id else ""
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{id_header}{link_headers}{more}Content-Length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


def test_pages_round_trip_as_captures(spark, folder):
    pages = [
        (5, "http://user@a.example:81/x?y#z", LARGE_TEXT),
        *[(3, "http://b.example/a b\r\nWARC-Type: x", LARGE_TEXT)] * 2,
        (None, None, LARGE_TEXT),
        *[(6, "", LARGE_TEXT[1:] + "x")] * 2,
        (7, "http://[broken", None),
        (8, "http://c.example/字", FAKE_WARC_HEADER * 200_000),
    ]
    path = f"{folder}/a b%20"
    pages_df = make_df(spark, PAGES_SCHEMA, [(*page, 0, 0) for page in pages])
    manifest = write_archives(pages_df, path, START, file_bytes=1)
    assert collect_sorted(manifest, "n_captures") == [(1,)] * len(pages)

    captures = assemble_captures(read_records(spark, path)).selectExpr(
        "int(metadata[0].fields['page-id']) AS page_id",
        "response.record_type",
        "string(response.payload) AS html",
        "original.fields[0]['page-id'] AS original",
        "response.target_uri",
        "response.payload_digest",
        "requests[0].http_line",
        "requests[0].fields.host",
    )
    actual = collect_sorted(captures)
    assert [row[:5] for row in actual] == [
        (None, "revisit", None, "3", "about:blank"),
        (3, "response", LARGE_TEXT, None, "http://b.example/a%20b%0D%0AWARC-Type:%20x"),
        (3, "revisit", None, "3", "http://b.example/a%20b%0D%0AWARC-Type:%20x"),
        (5, "revisit", None, "3", pages[0][1]),
        *[(6, "response", LARGE_TEXT[1:] + "x", None, "about:blank")] * 2,
        (7, "response", "", None, "http://[broken"),
        (8, "response", pages[-1][2], None, "http://c.example/字"),
    ]
    digest = f"sha256:{hashlib.sha256(LARGE_TEXT.encode()).hexdigest()}"
    assert actual[3][5:] == (digest, "GET /x?y HTTP/1.1", "a.example:81")


def test_payloads_are_shuffled_once(spark, sample_tables):
    plan = physical_plan(_plan_captures(read_table(spark, sample_tables, "pages"), 100))
    assert plan.count("Exchange") == 2, "one for the pages and one for their verdicts"


def test_each_record_is_a_gzip_member_with_the_required_fields(spark, folder):
    write_archives(
        make_df(spark, PAGES_SCHEMA, [(1, "http://a.example/", "<p>", 0, 0)]),
        folder,
        START,
    )
    (path,) = Path(folder).iterdir()
    remaining, record_types = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2030-01-01T00:00:00Z")
        assert fields["WARC-Record-ID"].startswith("<urn:uuid:")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        remaining = decompressor.unused_data
        record_types = [*record_types, fields["WARC-Type"]]
    assert record_types == ["warcinfo", "request", "response", "metadata"]


def test_resolves_record_links_across_files_in_both_directions(spark, tmp_path):
    content_type_header = "Content-Type: application/http;\r\n msgtype=response\r\n"
    response_record = record(
        "response",
        "r1",
        block=b"HTTP/1.0 200 OK\nA: 1\nA: 2\n\nbody",
        more=content_type_header,
    )
    first_file_records = [
        record("warcinfo", "info"),
        response_record,
        record("response", "r2", "q2"),
        record("metadata", "m2b", "q2"),
        record("revisit", "r3", more="WARC-Refers-To: <elsewhere>\r\n"),
    ]
    second_file_records = [
        record("request", "q1", "r1"),
        record("request", "q2"),
        record("metadata", "m2a", "r2", "q2"),
        record("request", "q4", "lost"),
        record("resource", None, block=b"file"),
        response_record,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    captures = assemble_captures(read_records(spark, str(tmp_path))).selectExpr(
        "substring_index(capture_id, '/', -1)",
        "string(response.payload)",
        "response.fields.a",
        "requests.record_id",
        "metadata.record_id",
        "original IS NULL",
    )
    assert collect_sorted(captures) == [
        ("<lost>", None, None, ["<q4>"], [], True),
        ("<r1>", "body", "1, 2", ["<q1>"], [], True),
        ("<r2>", "", None, ["<q2>"], ["<m2a>", "<m2b>"], True),
        ("<r3>", None, None, [], [], True),
        ("b.warc.gz#4", "file", None, [], [], True),
    ]


def test_reads_hidden_files_and_single_file_paths(spark, tmp_path):
    names = [".d.warc", "_b.warc", "_old/deep/c.warc", "a.warc"]
    write_files(tmp_path, {name: record("resource", name).decode() for name in names})
    assert collect_sorted(read_records(spark, str(tmp_path)), "record_id") == [
        (f"<{n}>",) for n in names
    ]
    assert read_records(spark, str(tmp_path / "_b.warc")).count() == 1
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path / "missing"))


def build_linked_captures(spark, folder, links, **options):
    """Write linked records and collect their captures. An ID's first letter sets the record type."""
    record_types = {"r": "response", "q": "request", "m": "metadata"}
    rng = Random(0)
    for record_id, concurrent_ids in links.items():
        with (folder / f"{rng.randrange(4)}.warc").open("ab") as file:
            file.write(record(record_types[record_id[0]], record_id, *concurrent_ids))
    captures = assemble_captures(read_records(spark, str(folder)), **options)
    ids_expr = "array_compact(concat(array(response), requests, metadata).record_id)"
    members_expr = f"sort_array(transform({ids_expr}, id -> btrim(id, '<>')))"
    return collect_sorted(
        captures.selectExpr("btrim(capture_id, '<>')", "part", members_expr)
    )


def test_captures_match_union_find_components(spark, tmp_path):
    links = {"r-a": ["q-a"], "q-a": ["m-a"], "m-a": []}
    links |= {"r-b": [], "q-b": ["r-b", "m-b"], "m-b": []}
    links |= {"r-c": [], "q-c": ["r-c", "absent"]}
    rng = Random(1)
    for group in range(80):
        record_ids = [f"{prefix}{group}-{n}" for n, prefix in enumerate("rxqqqmmmm")]
        for record_id in rng.sample(record_ids[:1] + record_ids[2:], 7):
            links[record_id] = rng.choices(record_ids, k=rng.choice([0, 1, 1, 2]))

    components = {
        record_id: {record_id} for record_id in [*links, *chain(*links.values())]
    }
    for record_id, concurrent_ids in links.items():
        merged = components[record_id].union(*map(components.get, concurrent_ids))
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        {tuple(sorted(components[record_id] & links.keys())) for record_id in links}
    )
    assert (
        sorted(
            tuple(members)
            for _, _, members in build_linked_captures(spark, tmp_path, links)
        )
        == expected
    )
    assert expected[:2] == [("m-a", "q-a", "r-a"), ("m-b", "q-b", "r-b")]


def test_keeps_linked_responses_separate_and_splits_oversized_captures(spark, tmp_path):
    links = {
        "r1": ["r2"],
        "r2": ["q2"],
        "q2": [],
        "m2": ["q2"],
        "q0": ["r1", "r2"],
        "m0": ["q0"],
    }
    skewed_links = {f"m-{n}": ["r9"] for n in range(300)}
    actual = build_linked_captures(
        spark, tmp_path, links | skewed_links | {"r9": []}, records_per_row=50
    )
    assert actual[:2] == [
        ("r1", 0, ["m0", "q0", "r1"]),
        ("r2", 0, ["m2", "q0", "q2", "r2"]),
    ]
    assert [row[:2] for row in actual[2:]] == [("r9", part) for part in range(6)]
    assert sorted(chain(*(members for _, _, members in actual[2:]))) == sorted(
        [*skewed_links, "r9"]
    )
    assert "r9" in actual[2][2] and max(len(members) for _, _, members in actual) < 75


COMPLETE_RECORD = record("resource", "r", block=b"0123456789")


@pytest.mark.parametrize(
    "content",
    [
        COMPLETE_RECORD[:-8],
        COMPLETE_RECORD + b"junk",
        gzip.compress(COMPLETE_RECORD)[:-12],
    ],
)
def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="cannot read the archive .*damaged.warc.gz"):
        read_records(spark, str(tmp_path)).collect()
