"""Property tests: random texts through the Spark column functions and a
plain-Python version of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_python as ref
from wordspace.functions import markup
from wordspace.operators import tokens as tokenops

PIECES = ["a", "Z", "q", "7", " ", "  ", "\t", "\n", "!", "'", "_", "-", "é", "ß", "日", "😀", "İ", "K", "\x0b", "\x0c"]
texts = st.lists(st.sampled_from(PIECES), max_size=30).map("".join)

MARKUP_PIECES = [
    "word", " ", "\n", "[[", "]]", "{{", "}}", "|", "'''", "''", "<ref>", "</ref>", "<ref name=x/>",
    "<!--", "-->", "== ", " ==", "* ", "# ", "{|", "|}", "[https://x.org ", "]", "<b>", "</b>",
    "&amp;", "&lt;", "&gt;", "&quot;", "&nbsp;", "File:", "Category:", "é",
]
markups = st.lists(st.sampled_from(MARKUP_PIECES), max_size=25).map("".join)


def python_strip(text: str) -> str:
    for pattern, replacement in markup.RULES:
        text = re.sub(pattern, replacement.replace("$1", r"\1"), text, flags=re.ASCII)
    for entity, char in markup.ENTITIES:
        text = text.replace(entity, char)
    return text


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=40, max_size=40))
def test_tokens_match_plain_python(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in tokenops.tokenize(df).collect()}
    for i, t in enumerate(batch):
        assert got[i] == ref.java_split_tokens(t), repr(t)


@settings(max_examples=4, deadline=None)
@given(st.lists(markups, min_size=40, max_size=40))
def test_markup_matches_python_regex(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "doc_id long, text string")
    got = {r.doc_id: r.out for r in df.select("doc_id", markup.strip_markup("text").alias("out")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == python_strip(t), repr(t)
