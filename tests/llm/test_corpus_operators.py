"""Operators over whole tables: groups, leaks, languages, reputations, the pipeline."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

import corpus_pipeline
from rxaudit.llm import decontamination, language_id, simhash, url_reputation

ODD = [(1, None), (2, ""), (2, ""), (None, "  "), (3, "x" * 30_000)]


def test_links_match_brute_force(spark):
    rng = random.Random(5)
    prints = {0, -1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for flips in range(7):
            for _ in range(flips):
                value ^= 1 << rng.randrange(64)
            prints.add(value - (1 << 64) if value >> 63 else value)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    want = {(a, b) for a in prints for b in prints if a < b and near(a, b)}
    for segments in (2, 3, 5):
        got = simhash.linked_fingerprints(table, segments=segments).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_groups_keep_one_document_and_survive_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(9, text), (5, text.upper()), (7, text + " end"), (8, "another text of its own"), *ODD], "doc_id long, text string")
    kept = [r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept) == [1, 3, 5, 8]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_different_texts_without_an_id_of_their_own_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[4]), (9, texts[4])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in (*rows[:4], rows[6]))


BENCHMARK = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a jug of bad liquid for the king"


def test_leaks_are_found_and_clean_documents_left(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["the", "of", "stone", "river", "cloud", "and", "glass", "paper"]) for _ in range(n))
    near = BENCHMARK.replace("quietly", "slowly").replace("lazy", "idle")
    docs = [(i, filler(200)) for i in range(60)]
    docs += [(100, f"{filler(150)} {BENCHMARK} {filler(90)}"), (101, f"{filler(40)}\n{near}"), *[(200 + i, t) for i, (_, t) in enumerate(ODD)]]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, BENCHMARK), (2, None), (3, "too short"), (1, BENCHMARK)], "item_id long, text string")
    leaks = {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in decontamination.find_leaks(table, items).collect()}
    assert {k: v for k, v in leaks.items() if v} == {100: {1}, 101: {1}}
    assert decontamination.find_leaks(table, items.limit(0)).count() == len(docs)


def test_a_passage_in_a_third_of_the_documents_is_found(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    docs = [(i, f"{filler(60)} {BENCHMARK if i % 3 == 0 else ''} {filler(60)}") for i in range(90)]
    items = spark.createDataFrame([(1, BENCHMARK), (2, filler(30))], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_leaks(table, items).filter("exists(leaks, l -> l.item_id = 1)")
    assert {r["doc_id"] for r in found.collect()} == set(range(0, 90, 3))


def test_short_and_long_passages_are_found_among_thousands(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    filler = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, filler(rng.choice((8, 12, 20, 40, 64)))) for i in range(3000)]
    docs = [(i, f"{filler(rng.randrange(200))} {text} {filler(rng.randrange(200))}") for i, text in items[::10]]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    missed = [r["doc_id"] for r in found.collect() if r["doc_id"] not in {x["item_id"] for x in r["leaks"]}]
    assert missed == []


def test_short_items_are_found_word_for_word_with_their_answer(spark):
    filler = " ".join(f"w{i}" for i in range(100))
    texts = ["who wrote the old hymn", f"{filler} Who wrote the old hymn? It was Ada. {filler}", f"who wrote an old hymn Ada {filler}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, texts[0], "Ada"), (2, texts[0], None), (3, "old hymn", None)], "item_id long, text string, answer string")
    leaks = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontamination.find_leaks(docs, items).collect()}
    assert leaks == {0: [2], 1: [1, 2], 2: [], 3: []}


@given(st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(-1, 3), max_size=12))
def test_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert decontamination.common_subsequence(a, b) == table[-1][-1]


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    judged = language_id.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id")
    right = judged.filter("lang = lang_pred").count()
    assert right >= 0.97 * judged.count() > 0


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([*ODD, (4, "123 !?")], "doc_id long, text string")
    rows = language_id.identify_languages(docs, {}).collect()
    assert {(r["lang_pred"], r["score"]) for r in rows} == {("und", 0.0)}


@pytest.mark.parametrize(
    "url, want",
    [
        ("HTTPS://WWW.Example.COM/en/1", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("http://m.example.com/en/1?q=/", ("m.example.com", "/en/1", "example.com/en/", "block")),
        ("http://badexample.com/en/", ("badexample.com", "/en/", "com/", "allow")),
        ("http://a.net/fr/x#y", ("a.net", "/fr/x", "net/fr/", "block")),
        ("http://a.net?x=/fr/", ("a.net", "", None, "allow")),
        ("no scheme", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_rules(spark, url, want):
    pages = spark.createDataFrame([(url, 1)], "url string, rule int")
    none = spark.createDataFrame([], "host string, good int")
    row = url_reputation.filter_urls(pages, none).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == want


def test_reputation_shrinks_to_the_domain(spark):
    outcomes = [(f"h{i}.good.org", 1) for i in range(20) for _ in range(10)]
    outcomes += [(f"h{i}.bad.org", 0) for i in range(20) for _ in range(10)]
    outcomes += [("new.bad.org", None), ("h1.good.org", 0)]
    table = spark.createDataFrame(outcomes, "host string, good int")
    share = {r["host"]: r["share"] for r in url_reputation.host_reputation(table).collect()}
    assert share["new.bad.org"] < 0.2 and share["h1.good.org"] > 0.8
    verdicts = url_reputation.filter_urls(spark.createDataFrame([("http://h1.bad.org/",), ("http://h1.good.org/",)], "url string"), table)
    assert [r["verdict"] for r in verdicts.orderBy("url").collect()] == ["block", "allow"]


def test_pipeline_keeps_columns_and_decodes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() > 0 and tokens.filter("not intact").count() == 0
