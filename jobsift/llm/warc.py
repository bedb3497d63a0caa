"""Derivatives of WARC responses: linked metadata records and plain-text conversion records.

Each response gives two records. The metadata record keeps where the text came from: the response's
own WARC fields and HTTP headers as they were, its digests, and whether the declared payload digest is
right. The conversion record holds the text of the page. Both name the response in WARC-Refers-To and
repeat its target and date. Record ids follow from the response's id, so a task that runs again
writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = ("warc_type string, record_id string, refers_to string, target_uri string, date string, "
           "content_type string, block_digest string, payload_digest string, block string")
_UNSEEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|"
                    r"title|blockquote|pre|dd|dt|dl|hr|form|main|aside)\b[^>]*>")
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_LONG_REFERENCE = re.compile(r"&#[xX]?[0-9a-fA-F]{10,};?")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP response. A block without a head is all
    body."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    end = re.search(rb"\r?\n\r?\n", block)
    head, body = (block[:end.start()], block[end.end():]) if end else (block, b"")
    status, *lines = head.decode("latin-1").splitlines()
    headers = [(name.strip(), value.strip()) for name, _, value in (x.partition(":") for x in lines)]
    return status, headers, body


def page_text(page: str) -> str:
    """What a reader sees of an HTML page: one line for each block, without scripts and styles."""
    text = _TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub(" ", page)))
    text = html.unescape(_LONG_REFERENCE.sub("�", text))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _derive(fields: dict, block: bytes) -> Iterator[tuple]:
    status, headers, body = split_response(block)
    source = fields.get("WARC-Record-ID") or f"<urn:sha1:{hashlib.sha1(block).hexdigest()}>"
    uri, date = fields.get("WARC-Target-URI"), fields.get("WARC-Date")
    digest, declared = sha1_digest(body), fields.get("WARC-Payload-Digest")
    kind = next((v for n, v in headers if n.lower() == "content-type"), "")
    about = json.dumps({"warc": fields, "status": status, "http": headers, "payload-digest": digest,
                        "payload-digest-declared": declared,
                        "payload-digest-valid": None if declared is None else declared == digest,
                        "payload-length": len(body)}, ensure_ascii=False, sort_keys=True)
    charset = _CHARSET.search(kind) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    text = " ".join(page.split(" ")) if kind.lower().startswith("text/plain") else page_text(page)
    for name, content_type, content in (("metadata", "application/json", about),
                                        ("conversion", "text/plain; charset=utf-8", text)):
        content = content.encode("utf-8", "replace").decode()
        record = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>"
        yield (name, record, source, uri, date, content_type, sha1_digest(content.encode()), digest,
               content)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records (see ``RECORDS``) for each row of ``responses``: fields (map of its WARC headers) and
    block (the HTTP response, binary).

    Null fields count as none and a null block as empty; a response without WARC-Record-ID is named by
    its block's digest. Bodies without text give an empty conversion record. Repeated responses give
    repeated records."""
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for fields, block in zip(batch.column("fields").to_pylist(),
                                                 batch.column("block").to_pylist())
                    for row in _derive(dict(fields or ()), block or b"")]
            if rows:
                yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*rows)], names)

    return responses.select("fields", "block").mapInArrow(run, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Records as WARC/1.1 files, gzip-compressed, in a new folder ``path``."""
    def line(name: str, column: str):
        value = F.regexp_replace(F.col(column), r"[\r\n]+", " ")
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")))

    head = F.concat_ws("", F.lit("WARC/1.1\r\n"), line("WARC-Type", "warc_type"),
                       line("WARC-Record-ID", "record_id"), line("WARC-Refers-To", "refers_to"),
                       line("WARC-Target-URI", "target_uri"), line("WARC-Date", "date"),
                       line("WARC-Block-Digest", "block_digest"), line("Content-Type", "content_type"),
                       F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    records.select(F.concat(head, F.lit("\r\n\r\n"), F.col("block"))).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
