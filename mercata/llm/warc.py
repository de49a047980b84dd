"""WARC archives: a writer with deduplicated payloads and a reader that salvages damaged files.

Every record is a gzip member of its own. The reader checks members, record
framing and payload digests. After a failed check it searches for the next
gzip member or version line that passes, also inside what a damaged member still
holds, goes on from there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text import whole

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/"
VERSION_LINE = re.compile(rb"WARC/[0-9]\.[0-9]\r\n")
RESYNC = re.compile(rb"\x1f\x8b\x08|" + VERSION_LINE.pattern)
# An empty gzip member: stands where the text sink wants a line end, and unpacks to nothing.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
                refers_to: int | None) -> bytes:
    """One response or revisit record; a revisit names the response that holds its payload.

    A page without an id gives a record without one.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        head.insert(1, f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        head.insert(1, "WARC-Target-URI: " + re.sub(r"[\r\n]", " ", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = 1000, archive_bytes: int = 32 << 20) -> None:
    """Write one record per row of ``pages`` to archives under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the largest id is stored and the others refer to it; rows that repeat that
    id are stored too, as are pages without an id. A null page is an empty payload.
    An archive ends once it reaches ``archive_bytes``, as a reading task holds it in
    memory; only a single larger page makes a larger one.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), whole(html_col).alias("html"),
                        F.sha1(whole(html_col)).alias("digest"))
    size = F.octet_length("html")
    stored = (rows.where(size >= revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("stored"), F.min("id").alias("smallest")).where("stored != smallest")
              .select("digest", "stored"))
    # Small copies of a short payload never match: only digests of long ones are listed.
    linked = rows.join(stored, "digest", "left").select(
        "id", "url", "html", "digest", F.when(F.col("stored") != F.col("id"), F.col("stored")).alias("refers_to"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda members: pa.record_batch([pa.array([b"".join(members)], pa.binary())], names=["archive"])
        packed, size = [], 0
        for batch in batches:
            for page, url, html, digest, refers_to in zip(*batch.columns):
                payload = html.as_py().encode()
                packed.append(gzip.compress(warc_record(page.as_py(), url.as_py(), payload, digest.as_py(),
                                                        len(payload), refers_to.as_py()), 6, mtime=0))
                size += len(packed[-1])
                if size >= archive_bytes:
                    yield row(packed)
                    packed, size = [], 0
        if packed:
            yield row(packed)

    (linked.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", 1).text(path))


def _parse(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """The record at ``start``: header fields, block and the position after it. Raises ValueError if damaged."""
    end = data.find(b"\r\n\r\n", start)
    if not data.startswith(VERSION, start) or end < 0:
        raise ValueError("no record header")
    lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        raise ValueError("no content length")
    stop = end + 4 + int(length)
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("record end is not where its length puts it")
    block = data[end + 4:stop]
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and digest.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload_of(block)).digest()).decode() != digest[5:]:
            raise ValueError("payload digest differs")
    return fields, block, stop + 4


def payload_of(block: bytes) -> bytes:
    """The HTTP body of a response block."""
    return block.partition(b"\r\n\r\n")[2]


def _next_member(data: bytes, start: int) -> int:
    """Where the next gzip member with a record begins."""
    while (start := data.find(MEMBER, start)) >= 0:
        try:
            if zlib.decompressobj(31).decompress(data[start:start + 1024], len(VERSION)) == VERSION:
                return start
        except zlib.error:
            pass
        start += 1
    return len(data)


def _unpack(data: bytes, start: int, stop: int, step: int = 16_384) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``start`` holds, the position after what was read, and its fault if it has one."""
    member, parts, at = zlib.decompressobj(31), [], start
    while not member.eof:
        if at >= stop:
            return b"".join(parts), stop, "gzip member is cut off"
        try:
            parts.append(member.decompress(data[at:min(at + step, stop)]))
        except zlib.error:
            break
        at += step
    else:
        return b"".join(parts), min(at, stop) - len(member.unused_data), None
    # Go over the damaged step byte by byte, to get all that stands before the fault.
    member = zlib.decompressobj(31)
    member.decompress(data[start:at])
    while True:
        try:
            parts.append(member.decompress(data[at:at + 1]))
        except zlib.error as problem:
            return b"".join(parts), at, str(problem)
        at += 1


def _records(raw: bytes, damaged: bool) -> Iterator[tuple[dict[str, str] | None, bytes | str]]:
    """(fields, block) per record of a member's content, (None, reason) per stretch without a valid one.

    In a ``damaged`` member only records that a payload digest confirms are valid.
    """
    at, lost, reason = 0, None, ""
    while at < len(raw):
        try:
            fields, block, end = _parse(raw, at)
            if damaged and not (fields.get("warc-type") == "response" and "warc-payload-digest" in fields):
                raise ValueError("no digest confirms this record of a damaged member")
        except ValueError as problem:
            if lost is None:
                lost, reason = at, str(problem)
            following = VERSION_LINE.search(raw, at + 1)
            at = following.start() if following else len(raw)
            continue
        if lost is not None:
            yield None, f"{reason} (unpacked bytes {lost} to {at})"
            lost = None
        yield fields, block
        at = end
    if lost is not None:
        yield None, f"{reason} (unpacked bytes {lost} to {len(raw)})"


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """Walk an archive: (start, end, fields, block) per record, (start, end, None, reason) per gap.

    Gzip members and plain records may alternate. Positions are bytes of the
    archive; the records and gaps inside one member share its positions, and
    such a gap's reason names its place in the unpacked content. Every byte is in
    a record, an empty member or a gap.
    """
    position, lost, reason = 0, None, ""
    while position < len(data):
        fault = None
        if data.startswith(MEMBER, position):
            raw, end, fault = _unpack(data, position, len(data))
            following = end
            if fault:
                following = _next_member(data, position + 1)
                raw, end, fault = _unpack(data, position, following)
            found = list(_records(raw, fault is not None))
            failed = None if any(fields for fields, _ in found) else fault or (found[0][1] if found else None)
        else:
            try:
                fields, block, end = _parse(data, position)
                found, failed, following = [(fields, block)], None, end
            except ValueError as problem:
                failed = str(problem)
        if failed:
            if lost is None:
                lost, reason = position, failed
            resume = RESYNC.search(data, position + 1)
            position = resume.start() if resume else len(data)
            continue
        if lost is not None:
            yield lost, position, None, reason
            lost = None
        for fields, block in found:
            yield position, end, fields, block
        if end < following:
            lost, reason = end, fault
        position = following
    if lost is not None:
        yield lost, len(data), None, reason


RECORDS = ("archive string, start bigint, end bigint, problem string, record_type string, record_id string, "
           "refers_to string, target_uri string, payload_digest string, payload_bytes bigint, payload binary")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records and gaps of all archives under ``path``, one row each.

    A gap has a ``problem`` and no record fields. ``payload_digest`` is
    lower-case hex, of the full payload also for a revisit, as is
    ``payload_bytes``. Without ``payloads`` that column is null. Each archive
    is read by one task and must fit into its memory.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = dict(zip(names, [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]))
        schema = pa.schema(types.items())
        for batch in batches:
            for archive, content in zip(*batch.columns):
                rows, held = [], 0
                for start, end, fields, block in salvage(content.as_py()):
                    row = {"archive": archive.as_py(), "start": start, "end": end}
                    if fields is None:
                        row["problem"] = block
                    else:
                        body = payload_of(block)
                        digest = fields.get("warc-payload-digest", "")[5:]
                        declared = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", block)
                        revisit = fields.get("warc-type") == "revisit"
                        row |= {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                                "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
                                "payload_digest": base64.b32decode(digest).hex() if digest else None,
                                "payload_bytes": int(declared[1]) if revisit and declared else len(body),
                                "payload": body if payloads else None}
                    rows.append(row)
                    held += len(block) if payloads else 0
                    if len(rows) >= 5000 or held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(read, RECORDS))
