"""Derived WARC records: metadata and plain text of captured web pages.

Each response record gives two records that refer to it: ``metadata``, with the
title, the language and the outgoing links of the page, and ``conversion``, with its
text. Both keep the response's target, date and identifier (``WARC-Refers-To``), the
source's own headers, and the digest of the payload they were made from. Their own
identifiers follow from the response's, so a repeated run or a retried task writes
the same records.

Odd rows: a null payload is an empty page; a null target, date or header is left out
of the record; repeated rows give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = ("source_id string, record_type string, record_id string, target_uri string, payload_digest string, "
          "block_digest string, content_length long, record binary")
ROWS_AT_ONCE = 256
# Elements whose content is never text. Elements and tags that aren't closed run to the end of the
# page, so that a page of open tags is read once, not once per tag.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^>]*(?:\Z|>.*?(?:</\1\s*>|\Z))", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"<[!/?a-zA-Z][^>]*>?")
TITLE = re.compile(r"<title\b[^>]*(?:>([^<]*)|\Z)", re.I)
ROOT = re.compile(r"<html\b[^>]*", re.I)
LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([A-Za-z0-9-]+)", re.I)
ANCHOR = re.compile(r"<a\s[^>]*", re.I)
HREF = re.compile(r"\bhref\s*=\s*", re.I)
TARGET = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)")


def links(page: str) -> Iterator[str]:
    """The target of each link, in the page's order; a quoted one may hold ``>``."""
    at = 0
    while tag := ANCHOR.search(page, at):
        at = tag.end()
        name = HREF.search(page, tag.start(), at)
        target = name and TARGET.match(page, name.end())
        if target:
            at = max(at, target.end())
            yield target[1] or target[2] or target[3]


def page_text(page: str) -> str:
    """The visible text of a page, one line per block, blanks collapsed."""
    text = html.unescape(TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(raw.split()) for raw in text.split("\n")) if line)


def page_metadata(page: str) -> str:
    """Title, language and links of a page as WARC fields, in the page's order."""
    shown = HIDDEN.sub(" ", page)
    title, root = TITLE.search(shown), ROOT.search(shown)
    language = root and LANGUAGE.search(root[0])
    fields = [("title", title and title[1]), ("language", language and language[1])]
    fields += [("outlink", target) for target in links(shown)]
    return "".join(f"{name}: {' '.join(html.unescape(value).split())}\r\n" for name, value in fields if value)


def digest(data: bytes) -> str:
    """A labelled digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived(source: dict, kind: str) -> tuple:
    """One derived record of a response: the columns of ``SCHEMA``."""
    page = source["payload"] or ""
    payload = digest(page.encode())
    block = (page_text(page) if kind == "conversion" else page_metadata(page)).encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source["record_id"]}#{kind}')}>"
    headers = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["record_id"]),
        ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["date"]), ("WARC-Refers-To-Date", source["date"]),
        ("WARC-Source-Payload-Digest", payload), ("WARC-Block-Digest", digest(block)),
        *((f"WARC-Source-{name}", value) for name, value in (source["headers"] or [])),
        ("Content-Type", "text/plain; charset=utf-8" if kind == "conversion" else "application/warc-fields"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in headers if value is not None)
    record = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    return source["record_id"], kind, record_id, source["target_uri"], payload, digest(block), len(block), record


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (*[pa.string()] * 6, pa.int64(), pa.binary())
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE).to_pylist()
            columns = zip(*(derived(row, kind) for row in rows for kind in ("metadata", "conversion")))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  [field.split()[0] for field in SCHEMA.split(", ")])


def derive_records(responses: DataFrame) -> DataFrame:
    """The metadata and conversion record of each response.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``headers`` (a map of
    the response's HTTP headers) and ``payload`` (its page as text).
    """
    return responses.select("record_id", "target_uri", "date", "headers", "payload").mapInArrow(_derive, SCHEMA)


def responses_of(pages: DataFrame, date: str) -> DataFrame:
    """Stored pages as response records captured at ``date``; identifiers follow from page and address."""
    key = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url"))
    urn = F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    return pages.select(
        urn.alias("record_id"), F.col("url").alias("target_uri"), F.lit(date).alias("date"),
        F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8"), F.lit("Content-Length"),
                     F.coalesce(F.octet_length("html"), F.lit(0)).cast("string")).alias("headers"),
        F.col("html").alias("payload"))


def derived_records(spark: SparkSession, data_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """The metadata and conversion records of all stored pages; pages carry no capture date, so ``date`` is used."""
    return derive_records(responses_of(spark.read.parquet(f"{data_dir}/pages.parquet"), date))
