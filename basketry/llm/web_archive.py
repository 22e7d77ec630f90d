"""WARC archives of web pages: write with revisit records, read back record by record.

Each record is a gzip member of its own. The reader inflates archives in
small steps, frames blocks by their Content-Length and checks their digests,
so it holds one record at a time, however large the archive is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.files import reading, whole_file
from basketry.llm.workers import ship_package, text_slices
from basketry.sources.storage import Workspace

READ_BYTES = 1 << 16
RECORD_URI = "urn:page:"
_CONTROL = re.compile(r"[\x00-\x20\x7f<>]")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A record's type, lower-case header fields, HTTP fields and payload; ``verified`` is False on a wrong digest."""

    type: str
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes
    verified: bool


def digest(content: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the page's HTTP fields and leaves its payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{RECORD_URI}{page_id}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{RECORD_URI}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(level=3, wbits=31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space goes on with the one before."""
    joined = re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    return {name.strip().lower(): value.strip()
            for name, found, value in (line.partition(":") for line in joined.split("\r\n")[1:]) if found}


def _record(content: bytes, at: int, fields: dict[str, str]) -> Record:
    block = content[at:at + int(fields["content-length"])]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    kind = fields.get("warc-type", "")
    checks = [("warc-block-digest", block)] + ([("warc-payload-digest", payload)] if kind != "revisit" else [])
    verified = all(fields[name].removeprefix("sha1:") == digest(part) for name, part in checks if name in fields)
    return Record(kind, fields, http, payload, verified)


def read_records(stream) -> Iterator[Record]:
    """The records of a compressed archive in order; a truncated record raises an error."""
    packed = stream.read(READ_BYTES)
    while packed:
        unpacker, content, size, start, fields = zlib.decompressobj(wbits=31), bytearray(), None, 0, {}
        while not unpacker.eof:
            if not packed:
                raise ValueError("the archive ends within a record")
            content += unpacker.decompress(packed, READ_BYTES)
            packed = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail or stream.read(READ_BYTES)
            if size is None and (end := content.find(b"\r\n\r\n")) >= 0:
                fields, start = _fields(bytes(content[:end])), end + 4
                size = start + int(fields["content-length"])
        if size is None or len(content) != size + 4 or content[size:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        yield _record(bytes(content), start, fields)
        packed = packed or stream.read(READ_BYTES)


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(``page_id``, ``payload_sha1``, ``refers_to``) of pages whose payload a page with a larger id holds too.

    Only digests are grouped and joined, never the pages themselves.
    """
    keys = pages.select("page_id", "payload_sha1", "payload_bytes").where(F.col("payload_bytes") >= min_bytes)
    latest = (keys.groupBy("payload_sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return (keys.join(latest, "payload_sha1").where("page_id < refers_to")
            .select("page_id", "payload_sha1", "refers_to").distinct())


def write_archives(pages: DataFrame, workspace: Workspace, min_bytes: int = 0,
                   date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the archives, one row each: ``path`` and ``n_records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null html is an empty payload; a null url leaves its field out. Of pages
    with equal payloads of at least ``min_bytes`` bytes, that with the largest
    id is the response and the others revisit it.
    """
    ship_package(pages.sparkSession)
    folder = workspace.path("archives")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html", F.unhex(F.sha1(payload)).alias("payload_sha1"),
                        F.octet_length(payload).alias("payload_bytes"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, count = f"part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with whole_file(folder, name) as stream:
            for part in text_slices(frames, "html"):
                for page_id, url, html, refers_to in zip(part["page_id"], part["url"], part["html"],
                                                         part["refers_to"], strict=True):
                    stream.write(record_bytes(page_id, url, html.encode(), None if refers_to < 0 else refers_to, date))
                    count += 1
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [count]})

    linked = (rows.join(revisits(rows, min_bytes), ["page_id", "payload_sha1"], "left")
              .select("page_id", "url", "html", F.coalesce("refers_to", F.lit(-1)).alias("refers_to")))
    return workspace.save(linked.mapInPandas(write, "path string, n_records long"), "manifest")


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives named in column ``path``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload; a
    revisit takes both from its fields. ``verified`` is false where a stored
    digest doesn't match the content.
    """
    ship_package(spark)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest",
                   "verified", "payload"]
        for path in (path for frame in frames for path in frame["path"]):
            rows, held = [], 0
            with reading(path) as stream:
                for record in read_records(stream):
                    fields, revisit = record.fields, record.type == "revisit"
                    rows.append((
                        fields.get("warc-record-id", "").strip("<>"), record.type, fields.get("warc-target-uri"),
                        fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                        int(record.http.get("content-length", 0)) if revisit else len(record.payload),
                        fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit
                        else digest(record.payload),
                        record.verified, record.payload if with_payload and not revisit else None))
                    held += len(record.payload) if with_payload else 100
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return (archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInPandas(
        read, "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
              "payload_digest string, verified boolean, payload binary"))
