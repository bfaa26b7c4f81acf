"""Web archives: writing pages as WARC records and reading them back.

A page's payload is sent in chunked transfer framing, as a server would send it, and
long records are cut into segments: a first record and continuation records that name
it as their origin. Pages with a payload that another page already has are revisit
records. Reading groups the segments by origin, puts them in order, checks the total
length that the last one states, and decodes the framing.

Archives are WARC 1.1 files, each compressed as a whole. Spark's text reader cuts them at
the version line that begins each record, and the record's stated length says where its
block ends. The writer sees to it that a version line stands nowhere else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage, run_dir

_END = "\r\n\r\n"
_VERSION = "WARC/1.1\r\n"
_CHUNK = 1 << 14
_DATE = "2026-01-01T00:00:00Z"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing. A chunk ends inside every ``WARC/``, so that no record mark remains."""
    out, start = [], 0
    while start < len(payload):
        mark = payload.find(b"WARC/", start, start + _CHUNK + 4)
        end = min(start + _CHUNK, len(payload)) if mark < 0 else mark + 4
        out.append(b"%x\r\n%b\r\n" % (end - start, payload[start:end]))
        start = end
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked framing; None if the framing is broken."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        if body[end + 2 + size : end + 4 + size] != b"\r\n":
            return None
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without its closing blank lines. Line breaks in values become spaces."""
    # A space after each value keeps one that ends like a version line from being taken for one.
    lines = [_VERSION, *(f"{k}: {' '.join(str(v).split())} \r\n" for k, v in fields.items() if v is not None)]
    return "".join(lines).encode("utf-8", "surrogatepass") + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, digest: str,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    name = f"<urn:uuid:{uuid4()}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": _DATE,
              "WARC-Target-URI": url or f"urn:page:{page_id}", "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page_id,
              "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record(fields | {"WARC-Profile": profile, "Refers-To-Page-ID": refers_to}, head)
        return
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for i, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>", "WARC-Date": _DATE,
            "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": i,
            "WARC-Segment-Total-Length": len(block) if last else None,
        }, block[at : at + segment_bytes])


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``id, digest, refers_to`` for pages whose payload a page with a larger id has too: the largest such id.

    ``pages`` has ``id, digest, payload``. Payloads under ``least_bytes`` are always stored.
    """
    rows = pages.where(F.octet_length("payload") >= least_bytes).select("id", "digest")
    holders = rows.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored, so that the pages of a very frequent payload can be split in the join.
    again = rows.join(cut_lineage(holders, run_dir(pages.sparkSession, "warc")), "digest")
    return again.where(F.col("refers_to") != F.col("id")).select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 15, least_revisit_bytes: int = 1000,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for each page to new archives in the folder ``path``.

    A null payload is empty. Repeated rows of the largest id are stored each, an id
    with several payloads has a record for each, and a page without an id is always stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload"))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for r in part.itertuples(index=False):
                records = page_records(r.id, r.url, r.payload, r.refers_to, r.digest, segment_bytes)
                yield pd.DataFrame({"record": [*records]})

    # Ids travel as text, since pandas would turn whole numbers beside nulls into floats.
    sent = rows.join(revisits(rows, least_revisit_bytes), ["id", "digest"], "left").withColumns(
        {c: F.col(c).cast("string") for c in ("id", "refers_to")})
    records = sent.mapInPandas(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _field(head: Column, name: str) -> Column:
    found = F.rtrim(F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1))
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``type, record_id, page_id, digest, refers_to, origin, segment, total, block``.

    ``whole`` is false where the block is not as long as its header says.
    """
    # No part of the version line repeats its beginning, so it is found wherever the reader's buffer ends.
    text = spark.read.option("lineSep", _VERSION).text(path).where("value != ''")
    raw = F.substring_index("value", _END, 1)
    data, head = F.col("value").cast("binary"), raw.cast("binary")
    size = _field(raw, "Content-Length").cast("int")
    rows = text.select(
        _field(raw, "WARC-Type").alias("type"), _field(raw, "WARC-Record-ID").alias("record_id"),
        _field(raw, "Page-ID").cast("long").alias("page_id"), _field(raw, "WARC-Payload-Digest").alias("digest"),
        _field(raw, "Refers-To-Page-ID").cast("long").alias("refers_to"),
        _field(raw, "WARC-Segment-Origin-ID").alias("origin"), _field(raw, "WARC-Segment-Number").cast("int").alias("segment"),
        _field(raw, "WARC-Segment-Total-Length").cast("long").alias("total"),
        F.substring(data, F.octet_length(head) + len(_END) + 1, size).alias("block"), size.alias("size"),
    )
    return rows.withColumn("whole", F.octet_length("block") == F.col("size")).drop("size")


def reassembled(records: DataFrame) -> DataFrame:
    """Responses and revisits with their full block. ``whole`` is false where a segment is missing or the length differs."""
    single = records.where("segment IS NULL")
    parts = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("page_id", "digest", "refers_to", "total")],
        F.min(F.when(F.col("segment") == 1, F.col("type"))).alias("type"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.bool_and("whole").alias("whole"),
    )
    block = F.aggregate("parts.block", F.lit(b""), lambda a, x: F.concat(a, x))
    joined = parts.withColumn("block", block)
    complete = F.col("whole") & (F.size("parts") == F.element_at("parts.segment", -1)) & (F.octet_length("block") == F.col("total"))
    columns = ["record_id", "type", "page_id", "digest", "refers_to", "block"]
    return single.select(*columns, "whole").unionByName(
        joined.select(*columns, F.coalesce(complete, F.lit(False)).alias("whole")))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload, payload_bytes, payload_digest, intact`` of every page in the archives.

    A revisit has no payload of its own; its size and digest are those its record
    states. ``intact`` is false where segments, framing or digest are wrong.
    """

    @F.pandas_udf("payload binary, payload_bytes long, payload_digest string, intact boolean")
    def decoded(types: pd.Series, blocks: pd.Series, digests: pd.Series, whole: pd.Series) -> pd.DataFrame:
        out = []
        for kind, block, digest, complete in zip(types, blocks, digests, whole, strict=True):
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n"))}
            stated = (digest or "").removeprefix("sha1:")
            if kind == "revisit":
                out.append((None, int(fields.get(b"content-length", b"0")), stated, complete))
                continue
            payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
            found = hashlib.sha1(payload or b"").hexdigest()
            out.append((payload, len(payload or b""), found, complete and payload is not None and found == stated))
        return pd.DataFrame(out, columns=["payload", "payload_bytes", "payload_digest", "intact"])

    pages = reassembled(read_records(spark, path)).withColumn("d", decoded("type", "block", "digest", "whole"))
    return pages.select("page_id", F.col("type").alias("record_type"), "refers_to", "d.*")
