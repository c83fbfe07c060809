"""Metadata and plain-text records derived from archived web responses.

Every WARC response gives two linked records: a ``metadata`` record, a JSON summary
of its headers, title and links, and a ``conversion`` record with the page's visible
text.  Both refer to the response by its record id, keep its URI and date, and carry
its digests beside their own.  Record ids are derived from the source's id, so a
repeated task or run writes the same records.

A record is one row and yields at most two, in the same task: nothing is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "source_digest string, payload_digest string, record binary"
)
NOT_TEXT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|head)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
BREAK = re.compile(
    r"<(?:/?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|aside|form|blockquote|pre|dl|dd|dt)|br|hr)\b[^>]*>",
    re.IGNORECASE,
)
TAG = re.compile(r"<[^>]*>")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.DOTALL | re.IGNORECASE)
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
DECLARED = re.compile(rb"<(?:meta|\?xml)\b[^>]*?\b(?:charset|encoding)\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
DECLARED_WITHIN = 1024  # bytes in which browsers look for a declared character set
UNPACK_BYTES = 1 << 14  # packed bytes at a time; what comes before a broken piece is kept
MARKS = ((b"\xef\xbb\xbf", "utf-8-sig"), (b"\xff\xfe", "utf-16"), (b"\xfe\xff", "utf-16"))
HEAD_END = re.compile(rb"\r?\n\r?\n")
CHUNK = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\r\n]*\r?\n")
MARKUP_TYPE = re.compile(r"html|xml", re.IGNORECASE)
TEXT_TYPE = re.compile(r"text/|application/(?:json|javascript)", re.IGNORECASE)


def digest(block: bytes) -> str:
    """SHA-1 in base 32, labelled, as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_head(block: bytes) -> tuple[bytes, bytes]:
    """Header lines and what follows the first empty line."""
    end = HEAD_END.search(block)
    return (block[: end.start()], block[end.end() :]) if end else (block, b"")


def headers_of(head: bytes) -> tuple[str, dict[str, list[str]]]:
    """First line, and all values of each header field by its lower-case name."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace"))
    first, *lines = re.split(r"\r?\n", unfolded)
    fields: dict[str, list[str]] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip())
    return first, fields


def joined_chunks(body: bytes) -> bytes:
    """The body without its chunk sizes; as it is if it was stored without them."""
    parts, at = [], 0
    while (size := CHUNK.match(body, at)) and int(size[1], 16):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end() : at])
    return b"".join(parts) if parts or size else body


def inflated(body: bytes) -> bytes:
    """Unpacked gzip or deflate data, up to where it breaks off; as it is if it is neither."""
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, at, member = [], 0, zlib.decompressobj(window)
        try:
            while at < len(body):
                piece = body[at : at + UNPACK_BYTES]
                parts.append(member.decompress(piece))
                at += len(piece) - len(member.unused_data)
                if member.eof:
                    member = zlib.decompressobj(window)
        except zlib.error:
            pass
        if parts:
            return b"".join(parts)
    return b"" if body.startswith(b"\x1f\x8b") else body


def unpacked(payload: bytes, http: dict[str, list[str]]) -> bytes | None:
    """The payload without transfer and content codings; null if one of them is unknown."""
    listed = lambda name: [c.strip().lower() for c in ",".join(http.get(name, [])).split(",")]
    for coding in reversed(listed("content-encoding") + listed("transfer-encoding")):
        if coding == "chunked":
            payload = joined_chunks(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
        elif coding not in ("", "identity"):
            return None
    return payload


def decoded(body: bytes, content_type: str) -> str:
    """Text by its byte order mark, the header's character set, the declared one, or UTF-8."""
    marked = next((name for mark, name in MARKS if body.startswith(mark)), None)
    named, declared = CHARSET.search(content_type), DECLARED.search(body, 0, DECLARED_WITHIN)
    for name in (marked, named and named[1], declared and declared[1].decode()):
        try:
            if name:
                return body.decode(name, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode("utf-8", "replace")


def visible_text(markup: str) -> str:
    """All text a reader sees, one line per block, white space folded."""
    lines = TAG.sub("", BREAK.sub("\n", NOT_TEXT.sub(" ", markup).replace("\n", " ")))
    folded = (" ".join(line.split()) for line in html.unescape(lines).split("\n"))
    return "\n".join(line for line in folded if line)


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC/1.1 record; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[tuple]:
    """The metadata and conversion records of one response; none for other records."""
    head, rest = split_head(record or b"")
    version, fields = headers_of(head)
    source = {name: values[-1] for name, values in fields.items()}
    source_id = source.get("warc-record-id")
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or not source_id:
        return []
    size = source.get("content-length", "")
    block = rest[: int(size)] if re.fullmatch("[0-9]{1,15}", size) else rest.removesuffix(b"\r\n\r\n")
    http, payload = split_head(block)
    status, http_fields = headers_of(http)
    content_type = http_fields.get("content-type", ["text/html"])[-1]
    is_markup = MARKUP_TYPE.search(content_type) and not content_type.lower().startswith("image/")
    is_text = is_markup or TEXT_TYPE.match(content_type)
    body = unpacked(payload, http_fields) if is_text else None
    text = decoded(body, content_type) if body is not None else ""
    markup = text if is_markup else ""
    title = TITLE.search(markup)
    summary = {
        "status": status,
        "headers": http_fields,
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": [html.unescape("".join(link)) for link in LINK.findall(markup)],
    }
    outputs = [("metadata", "application/json", json.dumps(summary, ensure_ascii=False).encode())]
    if body is not None:
        plain = visible_text(markup) if is_markup else text
        outputs.append(("conversion", "text/plain", plain.encode("utf-8", "replace")))
    source_digest = source.get("warc-block-digest") or digest(block)
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    derived = []
    for kind, derived_type, body in outputs:
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source_id + kind)}>"
        fields = {
            "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id,
            "WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date"),
            "WARC-Refers-To-Block-Digest": source_digest, "WARC-Refers-To-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest(body), "Content-Type": derived_type,
        }
        derived.append((record_id, kind, source_id, source.get("warc-target-uri"), source.get("warc-date"),
                        source_digest, payload_digest, warc_record(fields, body)))
    return derived


def build_derivatives(records: DataFrame, record: str = "record") -> DataFrame:
    """The derived records of every WARC response in column ``record``: two, or one if it is no text.

    Records of other types, null and malformed ones give none; repeated responses
    give equal records again.  Other columns of ``records`` are not carried over.
    """
    names = [field.split()[0] for field in DERIVED.split(", ")]

    def converted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = [d for r in batch["record"].iloc[start : start + 200] for d in derive(r)]
                yield pd.DataFrame(rows, columns=names)

    return records.select(F.col(record).alias("record")).mapInPandas(converted, DERIVED)
