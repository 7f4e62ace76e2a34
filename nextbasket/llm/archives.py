"""Web archives (WARC) of pages: writing them, and reading them back whole.

Payloads travel in chunked transfer framing. Records over a size limit are cut
into a first segment and continuation records, which name the record they
belong to and their number; the last one states the total length. Reading
collects the segments of each record, checks that length and takes the framing
off. Spark's text source moves the raw bytes in both directions, so archives of
any size are written and read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.llm.graph import stored
from nextbasket.llm.members import split_by_membership

VERSION, GAP = b"WARC/1.1\r\n", b"\r\n\r\n"
SEGMENT_BYTES, CHUNK_BYTES = 32 << 10, 8 << 10
LEAST_REVISIT_BYTES = 1000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, type string, refers_to string, origin string, segment int, total long, block binary"


def record_name(page_id: int) -> str:
    """The record id of a page."""
    return f"<urn:page:{page_id}>"


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked framing, cut inside every record marker so that readers can split archives at markers."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), *(m.start() + 4 for m in re.finditer(re.escape(VERSION), payload)), len(payload)}
    ends = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(ends, ends[1:])]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _head(fields: dict[str, object]) -> bytes:
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n"


def _records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> Iterator[bytes]:
    name = record_name(page_id)
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
              "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
              "WARC-Payload-Digest": f"sha1:{sha1(payload).hexdigest()}"}
    if refers_to is not None:
        yield _head(fields | {"WARC-Type": "revisit", "WARC-Refers-To": record_name(refers_to), "WARC-Profile": _PROFILE, "Content-Length": 0})
        return
    block = _HTTP + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        yield _head(fields | {"Content-Length": len(block)}) + block
        return
    yield _head(fields | {"WARC-Segment-Number": 1, "Content-Length": len(parts[0])}) + parts[0]
    for number, part in enumerate(parts[1:], 2):
        yield _head({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{number}>", "WARC-Date": date,
                     "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                     "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
                     "Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, fetched: datetime | None = None) -> None:
    """Write one record for each row of ``pages (page_id, url, html)``, with continuations where it is long.

    Of the pages whose equal payloads have at least 1000 bytes, the one with
    the largest page_id is stored and the others revisit it. Null html is an
    empty payload; rows without a page_id are left out; rows that repeat a
    page_id must be equal and are written once. ``fetched`` is the time all
    records carry, by default now.
    """
    date = (fetched or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.when(F.octet_length("payload") >= LEAST_REVISIT_BYTES, F.sha1("payload"))
    facts = stored(pages.groupBy("page_id").agg(F.max(digest).alias("digest"), F.count("*").alias("rows")), "facts")
    responses = facts.where("digest IS NOT NULL").groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("_pages")).where("_pages > 1").drop("_pages")
    revisits = facts.join(responses, "digest").where("page_id < refers_to").select("page_id", "refers_to")
    repeated = facts.where("rows > 1").select("page_id", F.lit(None).cast("long").alias("refers_to"))
    special = stored(revisits.union(repeated).groupBy("page_id").agg(F.max("refers_to").alias("refers_to")), "revisits")
    # Only revisits and repeated rows are shuffled with their payloads; other pages are written where they were read.
    maybe, others = split_by_membership(pages, "page_id", special.select("page_id"))
    pages = maybe.dropDuplicates(["page_id"]).join(special, "page_id", "left") \
        .unionByName(others.withColumn("refers_to", F.lit(None).cast("long")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = batch.slice(i, 500).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array(
                    [r for p in rows for r in _records(p["page_id"], p["url"], p["payload"], p["refers_to"], date)], pa.binary())], ["record"])

    pages.mapInArrow(run, "record binary") \
        .select(F.col("record").cast("string")).write.option("lineSep", GAP.decode()).text(path)


def _parse(record: bytes) -> tuple | None:
    head, found, rest = record.partition(GAP)
    if not found:
        return None
    # Field names may be in any case.
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n"))}
    name, size = fields["warc-record-id"], int(fields["content-length"])
    if len(rest) < size:
        raise ValueError(f"record {name} has {len(rest)} of {size} bytes")
    return (name, fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-segment-origin-id", name),
            int(fields.get("warc-segment-number", 0)),
            int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None, rest[:size])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of archives: ``(record_id, type, refers_to, payload)``.

    Record ids may be any text. Payloads must be in chunked framing without a
    record marker inside, as :func:`write_archives` leaves them. A revisit has no payload. Missing bytes or segments are an error.
    """
    names = [f.split()[0] for f in _RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = [r for r in map(_parse, batch.column(0).to_pylist()) if r]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def payload(blocks: pd.Series, total: pd.Series) -> pd.Series:
        out = []
        for parts, size in zip(blocks, total):
            block = b"".join(parts)
            if size == size and size is not None and len(block) != size:
                raise ValueError(f"segments have {len(block)} of {size:.0f} bytes")
            out.append(unchunked(block.partition(GAP)[2]))
        return pd.Series(out)

    records = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.col("value").cast("binary")) \
        .mapInArrow(parse, _RECORD)
    single = records.where("segment = 0").select("record_id", "type", "refers_to", F.array("block").alias("blocks"), "total")
    joined = records.where("segment > 0").groupBy(F.col("origin").alias("record_id")).agg(
        F.lit("response").alias("type"), F.lit(None).cast("string").alias("refers_to"),
        F.sort_array(F.collect_list(F.struct("segment", "block")))["block"].alias("blocks"), F.coalesce(F.max("total"), F.lit(-1)).alias("total"))
    whole = F.pandas_udf(payload, "binary")("blocks", "total")
    pages = single.where("type = 'response'").union(joined).withColumn("payload", whole)
    return pages.select("record_id", "type", "refers_to", "payload").union(
        single.where("type = 'revisit'").select("record_id", "type", "refers_to", F.lit(None).cast("binary")))
