"""Packed, encoded and non-text bodies of archived responses.  All responses are made up."""

from __future__ import annotations

import gzip
import json
import zlib

import pytest

from rxaudit.llm.warc_derivatives import build_derivatives, derive

PAGE = "<title>Мост</title><p>Старый мост <a href='/a'>закрыт</a></p>"
TEXT = "Мост\nСтарый мост закрыт"


def response(body: bytes, *http: str, length: str | None = None) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http, "", ""]).encode() + body
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: {length or len(block)}"
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def chunked(body: bytes, size: int = 7) -> bytes:
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def text_of(record: bytes) -> str | None:
    texts = [row[-1] for row in derive(record) if row[1] == "conversion"]
    return texts[0].partition(b"\r\n\r\n")[2].decode().strip() if texts else None


HTML = "Content-Type: text/html"
RAW = PAGE.encode()
DEFLATED = zlib.compressobj(wbits=-15)


@pytest.mark.parametrize("record", [
    response(gzip.compress(RAW), HTML, "Content-Encoding: gzip"),
    response(gzip.compress(RAW[:20]) + gzip.compress(RAW[20:]), HTML, "Content-Encoding: gzip"),
    response(gzip.compress(RAW) + bytes(9), HTML, "Content-Encoding: gzip"),
    response(zlib.compress(RAW), HTML, "Content-Encoding: deflate"),
    response(DEFLATED.compress(RAW) + DEFLATED.flush(), HTML, "Content-Encoding: deflate"),
    response(chunked(RAW), HTML, "Transfer-Encoding: chunked"),
    response(chunked(gzip.compress(RAW)), HTML, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
    response(RAW, HTML, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),  # stored unpacked
    response(b"<meta charset='windows-1251'>" + PAGE.encode("cp1251"), HTML),
    response(PAGE.encode("cp1251"), "Content-Type: text/html; charset=windows-1251"),
    response(PAGE.encode("utf-16"), HTML),
    response(RAW, HTML + "; charset=nonsense"),
    response(RAW),
    response(RAW, HTML, length="²"),
])
def test_text_of_any_body(record):
    assert text_of(record) == TEXT


@pytest.mark.parametrize("record", [
    response(b"\x89PNG", "Content-Type: image/png"),
    response(b"<svg/>", "Content-Type: image/svg+xml"),
    response(b"\x01\x02", HTML, "Content-Encoding: br"),
])
def test_no_text_record_without_text(record):
    assert [row[1] for row in derive(record)] == ["metadata"]


def test_plain_text_keeps_its_signs_and_all_headers_stay():
    record = response(b"a < b\n  c > d", "Content-Type: text/plain", "Set-Cookie: a=1", "Set-Cookie: b=2")
    assert text_of(record) == "a < b\n  c > d"
    summary = json.loads(derive(record)[0][-1].partition(b"\r\n\r\n")[2])
    assert summary["headers"]["set-cookie"] == ["a=1", "b=2"]


def test_odd_records(spark):
    rows = [(None,), (b"",), (b"WARC/1.1",), (response(b"", HTML),), (response(b"", HTML),)]
    got = build_derivatives(spark.createDataFrame(rows, "record binary"))
    assert sorted(r.record_type for r in got.collect()) == ["conversion"] * 2 + ["metadata"] * 2
