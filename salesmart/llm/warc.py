"""Write web pages as WARC archives and read archives back, with segmented records put together again.

Archives are written and read by Spark's text source: every WARC record ends in
two line breaks, which serve as the line separator, so files of any size stream
through a task record by record. A record whose block is long is split into
segments; a reader groups continuation records by the id of the first one, orders
them by segment number, checks the total length and decodes the chunked body.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus, stored
from salesmart.session import work_dir

END = "\r\n\r\n"
FRAME_CHARS = 4_000_000
SEGMENT_CHARS = 1 << 15
CHUNK_CHARS = 1 << 13
REVISIT_BYTES = 1000
_HTTP = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked{END}"
# Pages below this length are one record with one chunk, which Spark's string functions write.
SHORT_CHARS = SEGMENT_CHARS - 1024
# Records that hold no page.
_OTHER_TYPES = ("warcinfo", "request", "metadata", "conversion")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, record_id string, origin_id string, segment int, total_length long, "
           "refers_to long, digest string, block binary")


def _chunked(text: str) -> str:
    """HTTP chunked framing; chunks end between characters and count bytes."""
    parts = [text[i:i + CHUNK_CHARS] for i in range(0, len(text), CHUNK_CHARS)]
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + f"0{END}"


def _unchunked(body: bytes) -> bytes:
    """The payload of a chunked HTTP body."""
    at, parts = 0, []
    while size := int(body[at:(start := body.index(b"\r\n", at) + 2) - 2].partition(b";")[0], 16):
        parts.append(body[start:start + size])
        if body[start + size:start + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        at = start + size + 2
    return b"".join(parts)


def _body(block: bytes) -> bytes:
    """The payload of a response: the HTTP body without chunked framing, or the whole block of other protocols."""
    if not block.startswith(b"HTTP/"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    return _unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def _record(fields: dict[str, object], block: str) -> str:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block.encode())}\r\n\r\n{block}"


def _segments(block: str) -> list[str]:
    """Cut a block into segments of about SEGMENT_CHARS.

    No segment ends in an odd number of line breaks: a reader would take the last one
    for the first half of the record separator. The end of the block stays whole.
    """
    parts, at = [], 0
    while at < len(block):
        end, breaks = at + SEGMENT_CHARS, 0
        while block.endswith("\r\n", at, end - 2 * breaks):
            breaks += 1
        end += breaks % 2
        if len(block) - end < len(END):
            end = len(block)
        parts.append(block[at:end])
        at = end
    return parts


def _long_page(page_id: int | None, url: str | None, html: str, digest: str, date: str) -> Iterator[str]:
    """The response of one page in one or more segments."""
    first = f"<urn:uuid:{uuid.uuid4()}>"
    named = {"WARC-Date": date, "WARC-Target-URI": url, "X-Page-ID": page_id, "WARC-Payload-Digest": digest}
    block = _HTTP + _chunked(html)
    parts = _segments(block)
    for number, part in enumerate(parts, 1):
        split = {"WARC-Segment-Number": number} if len(parts) > 1 else {}
        if number > 1:
            split["WARC-Segment-Origin-ID"] = first
        if 1 < number == len(parts):
            split["WARC-Segment-Total-Length"] = len(block.encode())
        own = {"WARC-Type": "response", "WARC-Record-ID": first, **named} if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date}
        yield _record({**own, **split}, part)


def _base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 as archives state it: `sha1:` and base 32, in which 5 hexadecimal digits make 4."""
    part = lambda start, size: F.lpad(F.conv(F.substring(digest, start, size), 16, 32), size * 4 // 5, "0")
    digits = F.translate(F.concat(part(1, 15), part(16, 15), part(31, 10)),
                         "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.concat(F.lit("sha1:"), digits)


def _short_record(date: str) -> Column:
    """The record of a page that is short or a revisit; revisits have no payload."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    revisit, size = F.col("target").isNotNull(), F.octet_length("html")
    chunk = F.when(size > 0, F.concat(F.hex(size), F.lit("\r\n"), "html", F.lit("\r\n"))).otherwise("")
    block = F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP), chunk, F.lit(f"0{END}")))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")), line("X-Page-ID", F.col("page_id")), line("WARC-Payload-Digest", F.col("digest")),
        line("X-Refers-To-Page-ID", F.col("target")), line("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of `pages` (page_id, url, html) to gzipped WARC files in the new folder `path`.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    page_id is a response and the others are revisits of it; repeated rows with that
    id are responses too. NULL html is an empty payload, NULL urls have no target field.
    """
    full = pages.select(
        F.col("page_id").cast("long"), F.nullif(F.regexp_replace("url", r"(?U)\s", "%20"), F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", _base32(F.sha1(F.encode("html", "utf-8"))))
    groups = stored(full.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("target"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "equal-pages")
    marked = full.join(groups, "digest", "left").withColumn(
        "target", F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("target")), F.col("target")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records: list[str] = []
            held = 0
            for row in batch.itertuples(index=False):
                number = None if pd.isna(row.page_id) else int(row.page_id)
                records += _long_page(number, row.url, row.html, row.digest, date)
                held += len(row.html)
                if held >= FRAME_CHARS:
                    yield pd.DataFrame({"value": records})
                    records, held = [], 0
            yield pd.DataFrame({"value": records}, dtype=object)

    short = F.col("target").isNotNull() | (F.length("html") < SHORT_CHARS)
    long_pages = marked.where(~short).select("page_id", "url", "html", "digest").mapInPandas(run, "value string")
    marked.where(short).select(_short_record(date).alias("value")).unionByName(long_pages).write.option(
        "lineSep", END).option("compression", "gzip").text(path)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put the pieces between double line breaks together into records, by each record's Content-Length."""
    fields: dict[str, str] | None = None
    parts: list[bytes] = []
    missing, odd = 0, False
    for batch in batches:
        rows = []
        for piece in batch["value"]:
            piece = bytes(piece)
            if odd:  # the rest of the separator after a block that ended in a line break
                piece, odd = piece.removeprefix(b"\r\n"), False
                if not piece:
                    continue
            if fields is None:
                version, *lines = piece.decode("utf-8").split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"expected a WARC record, found {version[:40]!r}")
                fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                parts, missing = [], int(fields["content-length"])
                continue
            parts.append(piece)
            missing -= len(piece) + (4 if len(parts) > 1 else 0)
            if missing == 2:  # the block's last line break was taken for the first half of the separator
                parts[-1] += b"\r\n"
                missing, odd = 0, True
            if missing < 0:
                raise ValueError(f"record {fields.get('warc-record-id')} is longer than its Content-Length")
            if missing == 0:
                number = lambda name: int(fields[name]) if name in fields else None
                digest = re.match(r"sha1:([A-Z2-7]{32})$", fields.get("warc-payload-digest", ""))
                rows.append((number("x-page-id"), fields.get("warc-target-uri"), fields["warc-type"], fields["warc-record-id"],
                             fields.get("warc-segment-origin-id", fields["warc-record-id"]), number("warc-segment-number"),
                             number("warc-segment-total-length"), number("x-refers-to-page-id"),
                             base64.b32decode(digest[1]).hex() if digest else None, b"\r\n\r\n".join(parts)))
                fields = None
        frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "record_id", "origin_id", "segment", "total_length",
                                            "refers_to", "digest", "block"])
        yield frame.astype({"page_id": "Int64", "segment": "Int32", "total_length": "Int64", "refers_to": "Int64"})
    if fields is not None:
        raise ValueError(f"record {fields.get('warc-record-id')} is cut off")


def _payload(blocks: pd.Series) -> pd.DataFrame:
    payloads = [None if b is None else _body(bytes(b)) for b in blocks]
    return pd.DataFrame({"payload": payloads, "digest": [None if p is None else hashlib.sha1(p).hexdigest() for p in payloads]})


def _joined(segments: pd.Series, total: pd.Series) -> pd.Series:
    """The block of a segmented record; its segments must be complete."""
    blocks = []
    for parts, length in zip(segments, total):
        numbers = [p["segment"] for p in parts]
        block = b"".join(bytes(p["block"]) for p in parts)
        if numbers != list(range(1, len(parts) + 1)) or pd.isna(length) or len(block) != length:
            raise ValueError(f"segments {numbers} with {len(block)} bytes do not make up {length} bytes")
        blocks.append(block)
    return pd.Series(blocks)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, digest, payload) of every page in the gzipped archives at `path`.

    Archives of other writers are read too; they have no page_id and refers_to. Payloads
    are bytes in the page's own encoding. Revisits have no payload; their digest is
    the one that the record states. Requests, metadata and the like are left out. A
    damaged record, or one with a missing segment, raises an error; no archives give no rows.
    """
    records = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary")).mapInPandas(_parse, _RECORD)
    columns = ["page_id", "url", "record_type", "refers_to", "digest", "block"]
    whole = records.where("segment IS NULL").select(*columns)
    split = records.where("segment IS NOT NULL").groupBy("origin_id").agg(
        *[F.max(c).alias(c) for c in ("page_id", "url", "refers_to", "digest")], F.max("total_length").alias("total"),
        F.min_by("record_type", "segment").alias("record_type"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"))
    together = split.withColumn("block", F.pandas_udf(_joined, "binary")("segments", "total")).withColumn(
        "record_type", F.when(F.col("record_type") == "continuation", "response").otherwise(F.col("record_type")))
    body = F.when(F.col("record_type") != "revisit", F.col("block"))
    return whole.unionByName(together.select(*columns)).where(~F.col("record_type").isin(*_OTHER_TYPES)).withColumn(
        "body", F.pandas_udf(_payload, "payload binary, digest string")(body)).select(
        "page_id", "url", "record_type", "refers_to", F.coalesce("body.digest", "digest").alias("digest"), "body.payload")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and report what each record holds."""
    path = work_dir(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), path)
    read = stored(read_archives(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to"), "archived-pages")
    lengths = read.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("original_bytes"))
    revisits = read.where("record_type = 'revisit'").join(lengths, "refers_to", "left").select(
        "page_id", F.col("original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    return read.where("record_type = 'response'").unionByName(revisits)
