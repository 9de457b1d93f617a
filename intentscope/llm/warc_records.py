"""Read and write individual WARC records (ISO 28500)."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

# Maps each lowercase field name to its values.
Fields = dict[str, list[str]]

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def format_fields(fields: Mapping[str, object]) -> str:
    """Format fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )


def parse_fields(block: bytes) -> Fields:
    """Parse ``name: value`` lines, treating indented lines as continuations."""
    fields: Fields = {}
    values: list[str] = []
    for line in block.decode(errors="replace").split("\n"):
        if values and line.startswith((" ", "\t")):
            values[-1] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t\r"))
    return fields


def gzip_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so readers can seek to any record."""
    header = f"WARC/1.1\r\n{format_fields(fields)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), level, _GZIP_WINDOW
    )


def read_file(file: pa.NativeFile) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header and content block of each record in a plain or gzipped archive.

    Raises ``ValueError`` or ``OSError`` if the archive is corrupt or truncated.
    """
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    stream = io.BufferedReader(
        pa.CompressedInputStream(file, "gzip") if is_gzip else file, 1 << 20
    )
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            header_lines.append(line)
        header = parse_fields(b"".join(header_lines))
        length = header.get("content-length", [""])[0]
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError("a record has no length or is cut off")
        yield header, block
