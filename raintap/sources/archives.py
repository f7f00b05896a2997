"""Reading landed files: ZIP archives of quarterly fact files, as a binary-file listing.

The input is a DataFrame shaped like Spark's ``binaryFile`` source
(``path``, ``modification_time``, ``length``, ``content``), either read from a
stored listing or from ``spark.read.format("binaryFile")`` over a landing folder.

Spark has no ZIP codec, so opening archives is the one step that runs Python
on executors (``mapInPandas``). An archive is first taken apart into its members,
still compressed; the members are dealt out over the cluster and each is then
expanded as a stream, in bounded batches of lines, so a large member never sits
whole in memory. Everything after the lines exist - header detection, field
splitting, binding by column name - is Spark SQL.
"""

from __future__ import annotations

import codecs
import gzip
import io
import shutil
import struct
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines emitted per Arrow batch by the archive reader.
LINES_PER_BATCH = 20_000

# Consecutive lines of one member kept together when expanded lines are redistributed.
LINES_PER_CHUNK = 200_000


MEMBER_SCHEMA = "path string, member string, bytes long, is_archive boolean"
LINE_SCHEMA = "path string, member string, line_no long, line string"
PACKED_SCHEMA = "path string, member string, packed binary"

# Start of a gzip file without name or time, for content packed by deflate.
GZIP_HEAD = bytes([0x1F, 0x8B, 8, 0, 0, 0, 0, 0, 0, 255])


def _open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None


def _members(zf: zipfile.ZipFile, suffix: str) -> list[zipfile.ZipInfo]:
    return [info for info in zf.infolist() if not info.is_dir() and info.filename.endswith(suffix)]


def _packed(content: bytes, zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bytes:
    """One member as a gzip file. Deflated members, the usual kind, are cut out without expanding them."""
    if info.compress_type == zipfile.ZIP_DEFLATED and not info.flag_bits & 1:
        name, extra = struct.unpack_from("<HH", content, info.header_offset + 26)
        start = info.header_offset + 30 + name + extra
        return b"".join((GZIP_HEAD, content[start:start + info.compress_size],
                         struct.pack("<II", info.CRC, info.file_size & 0xFFFFFFFF)))
    out = io.BytesIO()
    with zf.open(info) as raw, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as packed:
        shutil.copyfileobj(raw, packed)
    return out.getvalue()


def _is_utf8(packed: bytes) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        with gzip.open(io.BytesIO(packed)) as fh:
            for chunk in iter(lambda: fh.read(1 << 20), b""):
                decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def _member_lines(packed: bytes) -> Iterator[tuple[int, str]]:
    """Numbered lines of one member: split at LF, a CR before LF dropped, no line after a final LF.

    The encoding depends on the whole member, so a first pass finds it: holding the expanded text
    instead would take memory without bound.
    """
    encoding = "utf-8" if _is_utf8(packed) else "iso-8859-1"
    with gzip.open(io.BytesIO(packed), "rt", encoding=encoding, newline="\n") as text:
        for no, line in enumerate(text, start=1):
            if line.endswith("\n"):
                line = line[:-1]
                if line.endswith("\r"):
                    line = line[:-1]
            yield no, line


def _packed_members_of(suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                zf = _open_zip(content)
                if zf is None:
                    continue
                with zf:
                    for info in _members(zf, suffix):
                        yield pd.DataFrame({"path": [path], "member": [info.filename],
                                            "packed": [_packed(bytes(content), zf, info)]})
    return run


def _lines_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buf: list[tuple[str, str, int, str]] = []
    for pdf in batches:
        for path, member, packed in zip(pdf["path"], pdf["member"], pdf["packed"]):
            for no, line in _member_lines(bytes(packed)):
                buf.append((path, member, no, line))
                if len(buf) >= LINES_PER_BATCH:
                    yield pd.DataFrame(buf, columns=["path", "member", "line_no", "line"])
                    buf = []
    if buf:
        yield pd.DataFrame(buf, columns=["path", "member", "line_no", "line"])


def _decode_first_line(raw: bytes) -> str:
    """First line of a member or file: UTF-8, or ISO-8859-1 when that line is not valid UTF-8."""
    raw = raw[:-1] if raw.endswith(b"\n") else raw
    raw = raw[:-1] if raw.endswith(b"\r") else raw
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("iso-8859-1")


def _first_lines_of(suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                zf = _open_zip(content)
                if zf is None:
                    continue
                with zf:
                    for info in _members(zf, suffix):
                        with zf.open(info) as fh:
                            raw = fh.readline()
                        if raw:
                            rows.append((path, info.filename, 1, _decode_first_line(raw)))
            yield pd.DataFrame(rows, columns=["path", "member", "line_no", "line"])
    return run


def _members_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content, length in zip(pdf["path"], pdf["content"], pdf["length"]):
            zf = _open_zip(content)
            if zf is None:
                rows.append((path, None, int(length), False))
                continue
            with zf:
                for info in zf.infolist():
                    if not info.is_dir():
                        rows.append((path, info.filename, int(info.file_size), True))
        yield pd.DataFrame(rows, columns=["path", "member", "bytes", "is_archive"])


def archive_lines(landed: DataFrame, suffix: str = "") -> DataFrame:
    """One row per text line of every member of every ZIP archive: ``(path, member, line_no, line)``.

    Only members whose name ends in ``suffix`` are expanded, each on its own wherever the cluster has
    room. Members are UTF-8, or ISO-8859-1 when not valid UTF-8. Files that are not ZIP archives give
    no rows.
    """
    members = landed.select("path", "content").mapInPandas(_packed_members_of(suffix), PACKED_SCHEMA)
    return members.repartition("path", "member").mapInPandas(_lines_of, LINE_SCHEMA)


def archive_first_lines(landed: DataFrame, suffix: str = "") -> DataFrame:
    """The first line of every archive member named like ``suffix``, reading only the start of each member.

    Header lines come from here rather than from the full expansion, so binding
    lines to their headers never unzips an archive twice. (The line is decoded
    on its own: UTF-8 when that line is valid UTF-8, else ISO-8859-1.)
    """
    return landed.select("path", "content").mapInPandas(_first_lines_of(suffix), LINE_SCHEMA)


def spread_lines(lines: DataFrame, chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Redistribute expanded lines in chunks of ``chunk`` consecutive lines of a member.

    Expanding a member is one task however large it is; hashing (path,
    member, line chunk) spreads the parsing and writing that follow over the
    cluster. The partitioning is deterministic, so a retried task rebuilds the
    same chunks.
    """
    return lines.repartition(F.col("path"), F.col("member"), F.floor(F.col("line_no") / F.lit(chunk)))


def archive_members(landed: DataFrame) -> DataFrame:
    """One row per archive member and per landed file that is not an archive (``member`` NULL).

    ``bytes`` is the member's uncompressed size, or the file's length.
    Only the archives' central directories are read.
    """
    return landed.select("path", "content", "length").mapInPandas(_members_of, MEMBER_SCHEMA)


def binary_listing(spark, folder: str, glob: str | None = None) -> DataFrame:
    """Files of a landing folder in the listing shape used here (binaryFile source, renamed)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
