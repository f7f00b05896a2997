"""Web pages in WARC records, packed in ZIP files that are read in place.

A package is a ZIP file whose members are stored as they are: ``archive/data.warc.gz``, one gzip member
per record, and ``indexes/index.cdxj``, one line per record with its place. Reading takes the place of
both from the ZIP directory (see ``zip_directory``), then the index, then only the ranges that hold the
wanted records.

A page whose payload another record holds as well becomes a ``revisit``: headers without the payload.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import json
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.llm.files import open_for_ranges, shared_folder, write_whole
from raintap.llm.words import steps
from raintap.llm.zip_directory import data_offset, members
from raintap.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from raintap.operators.storage import cut_lineage, new_table_path, store_and_reload

ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

# Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000

# A package is closed once its compressed records reach this size.
PACKAGE_BYTES = 64_000_000

# Neighbouring records are read together up to this many compressed bytes.
READ_BYTES = 4_000_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%s>"

INDEX_SCHEMA = "package string, url string, record_type string, offset long, length long"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


def with_originals(pages: DataFrame, min_bytes: int = REVISIT_BYTES, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``pages(page_id, url, html)`` with ``refers_to``: the greatest page_id that has the same payload.

    It is NULL for that page itself, for payloads under ``min_bytes`` and for pages without an id. Only
    digests are compared. If more than ``max_rows`` payloads occur repeatedly, the pages meet their
    originals by page_id, so that a payload that very many pages share never gathers in one task.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.when(F.octet_length(html) >= min_bytes, F.sha1(html)).alias("digest"))
    keys = pages.select("page_id", "digest").where("page_id IS NOT NULL AND digest IS NOT NULL")
    originals = (keys.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
                 .where("least < original").drop("least"))
    originals = cut_lineage(originals)
    if originals.limit(max_rows + 1).count() <= max_rows:
        found = pages.join(F.broadcast(originals), "digest", "left")
    else:
        revisits = keys.join(originals, "digest").where("page_id < original").distinct()
        found = pages.join(bounded_broadcast(revisits, max_rows), ["page_id", "digest"], "left")
    return found.select("page_id", "url", "html",
                        F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {RECORD_ID % ('' if page_id is None else page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        # Line breaks would end the header.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1F]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {RECORD_ID % refers_to}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:] if ":" in line)
    return {name.lower(): value.strip() for name, value in pairs}


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html, refers_to)`` as packages to ``folder``; returns ``(package, n_records)``.

    NULL html is an empty payload. Control characters in addresses are percent-encoded. Every row becomes
    a record, repeated rows too; an empty table gives no package.
    """
    root = shared_folder(pages.sparkSession, folder)
    now = dt.datetime.now(dt.timezone.utc)
    date, stamp = f"{now:%Y-%m-%dT%H:%M:%SZ}", f"{now:%Y%m%d%H%M%S}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, count = TaskContext.get().partitionId(), 0
        records, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            package = io.BytesIO()
            with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as out:
                out.writestr(ARCHIVE_MEMBER, records.getbuffer())
                out.writestr(INDEX_MEMBER, "".join(index).encode())
            uri = f"{root}/{part:06d}-{count:06d}.wacz"
            write_whole(uri, package.getvalue())
            return pa.record_batch([pa.array([uri]), pa.array([len(index)], pa.int64())], ["package", "n_records"])

        for batch in batches:
            for rows in steps(batch, "html"):
                columns = (rows.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))
                for page_id, url, html, refers_to in zip(*columns, strict=True):
                    record = gzip.compress(_record(page_id, url, (html or "").encode(), refers_to, date), 6, mtime=0)
                    entry = {"url": url, "type": "response" if refers_to is None else "revisit",
                             "offset": records.tell(), "length": len(record)}
                    records.write(record)
                    index.append(f"{RECORD_ID[1:-1] % page_id} {stamp} {json.dumps(entry)}\n")
                if records.tell() >= package_bytes:
                    yield close()
                    records, index, count = io.BytesIO(), [], count + 1
        if index:
            yield close()

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "package string, n_records long")


def package_index(packages: DataFrame) -> DataFrame:
    """Every record of the ``packages`` with its address, type and place in the file; no record is read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("package").to_pylist():
                with open_for_ranges(uri) as file:
                    by_name = {m.name: m for m in members(file)}
                    index, archive = by_name[INDEX_MEMBER], data_offset(file, by_name[ARCHIVE_MEMBER])
                    lines = file.read_at(index.size, data_offset(file, index)).decode().split("\n")[:-1]
                entries = [json.loads(line.split(" ", 2)[2]) for line in lines]
                for i in range(0, len(entries), 10_000):
                    part = entries[i:i + 10_000]
                    yield pa.record_batch([
                        pa.array([uri] * len(part)), pa.array([e["url"] for e in part], pa.string()),
                        pa.array([e["type"] for e in part]), pa.array([archive + e["offset"] for e in part], pa.int64()),
                        pa.array([e["length"] for e in part], pa.int64())],
                        ["package", "url", "record_type", "offset", "length"])

    return packages.select("package").mapInArrow(run, INDEX_SCHEMA)


def _page_id(value: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(digits[1]) if digits else None


def _parsed(packed: bytes) -> tuple:
    head, block = gzip.decompress(packed).split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = block[:int(warc["content-length"])].split(b"\r\n\r\n", 1)
    revisit = warc["warc-type"] == "revisit"
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {warc['warc-record-id']}: its payload does not match its digest")
    return (_page_id(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
            _page_id(warc.get("warc-refers-to")), digest, int(_headers(http)["content-length"]),
            None if revisit else payload)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (from :func:`package_index`, filtered or not) lists, read range by range.

    ``payload`` is NULL for revisits, whose digest and length are those of the payload they refer to.
    """
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("package", "offset", "length")), strict=True))
            at = 0
            while at < len(places):
                package, start, length = places[at]
                end, last = start + length, at + 1
                while (last < len(places) and places[last][:2] == (package, end)
                       and end + places[last][2] - start <= READ_BYTES):
                    end, last = end + places[last][2], last + 1
                with open_for_ranges(package) as file:
                    data = file.read_at(end - start, start)
                rows = [_parsed(data[o - start:o - start + n]) for _, o, n in places[at:last]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.types, strict=True)], schema=types)
                at = last

    return index.select("package", "offset", "length").mapInArrow(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``pages`` table as packages and read every record back from them."""
    pages = with_originals(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    packages = store_and_reload(write_packages(pages, new_table_path(spark, "web_archives")),
                                new_table_path(spark, "web_archive_list"))
    # One task per package, each of bounded size.
    packages = packages.repartition(max(1, packages.count()))
    return read_records(package_index(packages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
