"""Tokenizing and markup rules on small hand-made rows, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import plain_python as ref
from wordspace.functions import markup, text
from wordspace.operators import tokens as tokenops

TOKEN_CASES = [
    ("Hello, World!", ["hello", "world"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("a\nb c", ["a\nb", "c"]),
    ("a\tb", ["a\tb"]),
    ("a \n", ["a", "\n"]),
    ("", [""]),
    (" ", []),
    ("!!!", [""]),
    ("! !", []),
    ("don't re-do", ["dont", "redo"]),
    ("café naïve", ["caf", "nave"]),
    ("snake_case", ["snakecase"]),
    ("日本語 x", ["", "x"]),
    (None, None),
]

MARKUP_CASES = [
    ("A '''king''' is a [[monarch|ruler]].<ref>note</ref>", "A king is a ruler."),
    ("[[queen]]s", "queens"),
    ("{{a|{{b}}}}bare", "bare"),
    ("== Noun ==\n* one\n# two", "Noun\none\ntwo"),
    ("a<!-- x -->b", "ab"),
    ("a<ref name=x/>b<ref>c</ref>d", "abd"),
    ("[https://example.org site] x", "site x"),
    ("[[File:a.png|thumb|a [[b]] c]]x[[Category:K]]", "x"),
    ("{|\n|a\n|}x", "x"),
    ("<b>a</b> &amp; b", "a & b"),
    ("#REDIRECT [[King]]", "REDIRECT King"),
    ("{{only}}", ""),
    ("{{open", "{{open"),
    ("[[File:a.png|x [[b]]]]{{a|{{b}}}}'''K''' [[m|r]]", "K r"),
    ("&amp;lt;b&amp;gt;", "&lt;b&gt;"),
    (None, None),
]


def test_tokens_match_java_split(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in tokenops.tokenize(df).collect()}
    for i, (t, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, t
        assert ref.java_split_tokens(t) == want


def test_markup_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(MARKUP_CASES)], "doc_id long, text string")
    got = {r.doc_id: r.out for r in df.select("doc_id", markup.strip_markup("text").alias("out")).collect()}
    for i, (t, want) in enumerate(MARKUP_CASES):
        assert got[i] == want, t


def test_lowercase_laws(spark):
    rows = [("ÀBC İstanbul ΣΑΣ",), ("already lower",), ("MiXeD 123 _",)]
    df = spark.createDataFrame(rows, "text string")
    out = df.select(text.lowercase("text").alias("once"), text.lowercase(text.lowercase("text")).alias("twice"))
    for r in out.collect():
        assert r.once == r.twice
        assert not any("A" <= ch <= "Z" for ch in r.once)
    assert out.first().once.startswith("àbc i̇stanbul")


@pytest.mark.parametrize("needle, text_value, want", [("{{", "{{{{ {{", 3), ("[[", "[[[", 1), ("{{", "", 0)])
def test_count_occurrences(spark, needle, text_value, want):
    df = spark.createDataFrame([(text_value,)], "t string")
    assert df.select(text.count_occurrences("t", needle).alias("n")).first().n == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lowercase_whole_table_matches_python(spark, request, folder):
    from wordspace.plans import jobs

    tables = request.getfixturevalue(folder)
    got = sorted((r.doc_id, r.text) for r in jobs.lowercase(spark, tables).collect())
    pages = spark.read.parquet(f"{tables}/wiki_pages.parquet").select("id", "revision.text").collect()
    want = sorted((r.id, r.text.lower()) for r in pages if r.text is not None)
    assert got == want
