"""Operators on single rows: brute-force versions, round trips and odd rows."""

from __future__ import annotations

import collections
import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxaudit.llm import byte_bpe, licence_scan, line_quality, main_text, personal_data, warc_derivatives

# Texts are made up for the tests; card and phone numbers are the usual dummy ones.
ODD = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, " \n\t ", None), (3, "a" * 50_000, "y"), (4, "word " * 9_000, "y")]
ODD_DDL = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_DDL)


PAGE = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice"><p>We use cookies on this site to make it better for you and for all of the readers.</p></div>
<div><h2>On &amp; off</h2><p>It is a truth universally acknowledged, that a single man in possession of a
fortune must be in want of a wife.<br>So it is.</p><p>Short.</p></div>
<div id="comments"><p>This is the best of all the articles that I have read on this site for a year.</p></div>
<footer>The end of the page</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    assert main_text.main_text(PAGE).split("\n") == [
        "On & off",
        "It is a truth universally acknowledged, that a single man in possession of a fortune must be in want "
        "of a wife. So it is.",
        "Short.",
    ]


@pytest.mark.parametrize(
    "prose",
    [
        "Вчера вечером жители города собрались на площади, чтобы обсудить новый мост через реку и его стоимость.",
        "Wczoraj wieczorem mieszkańcy miasta zebrali się na rynku, aby omówić nowy most przez rzekę i jego koszt.",
        "Gisteravond kwamen bewoners van het dorp bijeen om over hun nieuwe brug te praten, want die wordt erg duur.",
        "昨天晚上，市民聚集在广场上，讨论跨河新桥及其造价，市长回答了许多问题。",
    ],
)
def test_main_text_in_any_language(prose):
    page = f"<body><div><a href='/'>Home</a> <a href='/x'>News</a></div><div>{prose}</div><div>{prose}</div></body>"
    assert main_text.main_text(page) == f"{prose}\n{prose}"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='site has-sidebar'><div>{}</div><div class='sidebar'>{other}</div></div>",
        "<article class='post no-comments'><p>{}</p></article>",
        "<div class='content-sidebar'><main><p>{}</p><div class='comments'><article>{other}</article></div></main></div>",
        "<div id='search-page'><article><p>{}</p></article></div><div class='site-footer'>{other}</div>",
    ],
)
def test_names_of_wrappers_do_not_hide_the_article(page):
    prose = "The bridge over the river was opened in the morning, and the people of the town walked to the other side."
    other = "This is what the readers of the page have said about it, and it is not a part of the text of the article."
    assert main_text.main_text(page.format(prose, other=other)) == prose


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>of the"), (4, "<p>" * 500)], "page_id long, html string")
    assert [r["text"] for r in main_text.extract_main_text(pages).collect()] == ["", "", "", ""]


PIECES = st.sampled_from(["a", "b", "'s", "'re", " ", "  ", "\n", "\t", "é", "12", "!", "...", " the", "日本", "🙂", "\x1c"])


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=40).map("".join), st.integers(1, 9))
def test_halves_join_into_the_direct_encoding(text, leaf):
    encode = byte_bpe._leaf_encoder(byte_bpe.default_ranks_path())
    assert byte_bpe.encode_by_halves(text, encode, leaf).tolist() == encode(text).tolist()


def test_bpe_round_trip_of_odd_rows(odd):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd)).collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [text or "" for _, text, _ in ODD]
    assert rows[0]["token_ids"] == []


def _repeats(words):
    places = collections.defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    return len({i + k for v in places.values() if len(v) > 1 for i in v for k in range(3)})


@pytest.mark.parametrize("seed", [0, 1])
def test_quality_figures_match_brute_force(spark, seed):
    import random

    rng = random.Random(seed)
    texts = ["".join(rng.choice(["a", "b", "cé", " ", " ", "\n", "\t", "#", "|"]) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in line_quality.judge_documents(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"])
        lines = [line for line in row["text"].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", row["text"]))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == _repeats(words)


def test_quality_removes_bad_lines_and_rejects_documents(spark, odd):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | Contact | About"
    noise = " ".join(f"w{i}###" for i in range(80))
    docs = spark.createDataFrame([(1, good), (2, f"{good}\n{menu}"), (3, f"{good}\n{noise}"), (4, "few words.")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in line_quality.judge_documents(docs).collect()}
    assert [rows[i]["kept"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert rows[1]["clean_text"] == rows[2]["clean_text"] == good
    judged = line_quality.judge_documents(odd).collect()
    assert [r["kept"] for r in judged] == [False] * len(ODD)


def test_licences_and_notices(spark, odd):
    text = "Some story.\nReleased under the MIT license\nThe end."
    docs = spark.createDataFrame([(1, licence_scan.LICENCES["ISC"]), (2, text)], "doc_id long, text string")
    whole, part = licence_scan.scan_licences(docs).orderBy("doc_id").collect()
    assert whole["licence"]["licence"] == "ISC" and part["licence"] is None
    assert [(n["line"], n["licence"]) for n in part["notices"]] == [(2, "MIT")]
    assert all(r["licence"] is None and r["notices"] == [] for r in licence_scan.scan_licences(odd).collect())


def test_licences_inside_longer_texts(spark):
    story = " ".join(f"word{i}" for i in range(700))
    texts = {name: f"{story}\n{text}\n{story}" for name, text in licence_scan.LICENCES.items()}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = {r["name"]: r["licence"] and r["licence"]["licence"] for r in licence_scan.scan_licences(docs).collect()}
    assert found == {name: name for name in texts} and {"Apache-2.0", "GPL-3.0-only", "MPL-2.0", "BSD-3-Clause"} <= set(found)


def test_notices_inside_longer_lines(spark):
    story = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(name, f"{story}\n{story} {text} {story}") for name, text in licence_scan.NOTICES.items()], "name string, text string")
    for row in licence_scan.scan_licences(docs).collect():
        assert [(n["line"], n["licence"]) for n in row["notices"]] == [(2, row["name"])]


def _luhn(digits):
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(k, *m.span()) for k, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["1", "25", "6", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "4111111111111111", "é", "%"]), max_size=25).map("".join))
def test_exact_spans_match_plain_patterns(text):
    assert personal_data.exact_spans(text) == _plain_spans(text)


def test_documents_count_each_kind_apart(spark, scratch):
    texts = [(1, "a@b.example, c@d.example and 10.0.0.1"), (2, "+1 555 010 1000 or 4111 1111 1111 1111"), (3, None), (4, "10.0.0.1")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in personal_data.document_spans(spark, scratch).collect()}
    counts = {i: tuple(r[f"n_{kind}"] for kind in personal_data.KINDS) for i, r in found.items()}
    assert counts == {1: (2, 1, 0, 0), 2: (0, 0, 1, 1), 3: (0, 0, 0, 0), 4: (0, 1, 0, 0)}
    for i, text in texts:
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in _plain_spans(text or ""))
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_contexts_reveal_identifiers_without_exact_shape(spark, odd):
    seeds = [(i, f"Please call me at +1 555 010 {1000 + i} today.") for i in range(8)]
    hidden = [(100, "Please call me at 555 010 7777 today."), (101, "It sold 555 010 7777 units.")]
    docs = spark.createDataFrame(seeds + hidden, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(docs).collect()}
    assert texts[0] == texts[100] == "Please call me at [phone] today."
    assert texts[101] == hidden[1][1]
    assert sorted(map(str, personal_data.redact_documents(odd).collect())) == sorted(map(str, odd.collect()))


def test_warc_derivatives_refer_to_their_response(spark):
    html = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>One &amp; two<p><a href='/x'>three</a>"
    source = warc_derivatives.warc_record(
        {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Block-Digest": "sha1:SOURCE"}, html
    )
    records = spark.createDataFrame([(source,), (None,), (b"",), (source.replace(b"response", b"request"),)], "record binary")
    meta, text = warc_derivatives.build_derivatives(records).collect()
    assert (meta["record_type"], text["record_type"]) == ("metadata", "conversion")
    assert meta["refers_to"] == text["refers_to"] == "<urn:uuid:1>" and text["source_digest"] == "sha1:SOURCE"
    assert bytes(text["record"]).endswith(b"\r\n\r\nT\nOne & two\nthree\r\n\r\n") and b'"links": ["/x"]' in bytes(meta["record"])
