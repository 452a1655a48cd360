"""Web archives: writing pages as WARC records and putting segmented records together again.

Equal payloads are stored once; the other captures are revisit records that point to it. A record
longer than a segment goes on in continuation records, which name the first one as their origin.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
SHARED_PAYLOAD_BYTES = 1_000  # shorter payloads are stored with each capture
# With segments this bounds an archive file to about 30 MB before compression.
RECORDS_PER_FILE = 2_000
VERSION, LINE, RECORD_END = b"WARC/1.1", b"\r\n", b"\r\n\r\n"
HTTP_START = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record, dated now, without the two line ends that close it; fields without a value are left out."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in fields.items() if value is not None),
             f"WARC-Date: {now}".encode(),
             f"Content-Length: {len(block)}".encode()]
    return LINE.join(lines) + RECORD_END + block


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing: each chunk behind its length in hexadecimal, then an empty one."""
    chunks = [payload[at: at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(LINE, at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2: end + 2 + size])
        at = end + 2 + size + 2


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> list[bytes]:
    """A revisit record, or a response record followed by its continuations."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    address = re.sub(r"[\r\n]", " ", url) if url is not None else None
    about = {"WARC-Target-URI": address, "Page-Id": page_id, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [record({"WARC-Type": "revisit", "WARC-Record-ID": name, **about, "WARC-Profile": profile,
                        "Refers-To-Page-Id": refers_to}, HTTP_START + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = HTTP_START + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[at: at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    first = {"WARC-Type": "response", "WARC-Record-ID": name, **about}
    if len(parts) == 1:
        return [record(first, block)]
    records = [record(first | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        records.append(record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                               "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                               "WARC-Segment-Total-Length": total}, part))
    return records


def _write_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield pd.DataFrame({"value": [
                part for page, url, html, digest, refers_to in batch.iloc[at: at + 500].itertuples(index=False, name=None)
                for part in page_records(None if pd.isna(page) else int(page), url, (html or "").encode(), digest,
                                         None if pd.isna(refers_to) else int(refers_to))]})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) as gzipped WARC files.

    Of pages with equal payloads of SHARED_PAYLOAD_BYTES or more, those with the largest id are
    responses and the others revisit them. A null html is an empty payload, a null id counts as the
    smallest, and repeated rows are written as often as they come.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    captures = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    # Grouped by size as well: the join then deals both sides anew, and the rows of a hot payload can be split.
    shared = (captures.where(F.col("size") >= SHARED_PAYLOAD_BYTES).groupBy("digest", "size")
              .agg(F.max("page_id").alias("last"), F.count("*").alias("captures"))
              .where("captures > 1").select("digest", "last"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("last")), F.col("last"))
    records = (captures.join(shared, "digest", "left")
               .select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
               .mapInPandas(_write_records, "value binary"))
    (records.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path, compression="gzip", lineSep=RECORD_END.decode()))


def records_of(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of an archive file."""
    at = 0
    while at < len(content):
        end = content.index(RECORD_END, at)
        head = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head[1:])
        start = end + len(RECORD_END)
        size = int(fields["Content-Length"])
        yield fields, content[start: start + size]
        at = start + size + len(RECORD_END)


CAPTURE = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def capture(fields: dict[str, str], block: bytes) -> tuple:
    """The CAPTURE row of a whole record. The digest is computed from the payload where there is one."""
    head, _, body = block.partition(RECORD_END)
    page, other = (int(fields[name]) if name in fields else None for name in ("Page-Id", "Refers-To-Page-Id"))
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
        return (page, fields.get("WARC-Target-URI"), "revisit", other,
                fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, None)
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    return (page, fields.get("WARC-Target-URI"), "response", None, hashlib.sha1(payload).hexdigest(), len(payload), payload)


def frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[column.split()[0] for column in schema.split(", ")], dtype=object)


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = [capture(fields, block) for fields, block in records_of(gzip.decompress(content))
                    if "WARC-Segment-Number" not in fields]
            yield frame(rows, CAPTURE)


SEGMENT = "origin string, number int, total long, fields map<string,string>, block binary"


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = [(f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), int(f["WARC-Segment-Number"]),
                     int(f["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in f else None, f, block)
                    for f, block in records_of(gzip.decompress(content)) if "WARC-Segment-Number" in f]
            yield frame(rows, SEGMENT)


def _reassembled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for segments, total in zip(batch["segments"], batch["total"]):
            block = b"".join(part["block"] for part in segments)
            numbers = [part["number"] for part in segments]
            if numbers != list(range(1, len(numbers) + 1)) or len(block) != total:
                raise ValueError(f"record {segments[0]['fields']}: segments {numbers}, {len(block)} of {total} bytes")
            rows.append(capture(dict(segments[0]["fields"]), block))
        yield frame(rows, CAPTURE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures of gzipped WARC files, with the columns of CAPTURE.

    Segments are grouped by the record they continue, put in order and checked against the total
    length; a record with a missing or extra segment raises an error. Revisits have no payload.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInPandas(_segments, SEGMENT)
    grouped = segments.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block", F.to_json("fields").alias("fields")))).alias("segments"),
        F.max("total").alias("total"))
    parsed = grouped.select(F.transform("segments", lambda s: F.struct(
        s["number"].alias("number"), s["block"].alias("block"),
        F.from_json(s["fields"], "map<string,string>").alias("fields"))).alias("segments"), "total")
    return files.mapInPandas(_whole_records, CAPTURE).unionByName(parsed.mapInPandas(_reassembled, CAPTURE))
