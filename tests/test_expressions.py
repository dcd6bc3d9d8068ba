"""Word expressions: grammar, signs and errors, against a recursive parser."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_python as ref
from wordspace.operators import expressions

VALID = {
    "king - man + woman": [("king", 1), ("man", -1), ("woman", 1)],
    "king-(man-woman)": [("king", 1), ("man", -1), ("woman", 1)],
    "king - (man + woman)": [("king", 1), ("man", -1), ("woman", -1)],
    "king-(man-(woman-queen))": [("king", 1), ("man", -1), ("woman", 1), ("queen", -1)],
    "((king))": [("king", 1)],
    "king + king": [("king", 1), ("king", 1)],
    "\tking\n-\x0bman\r+\x0cwoman ": [("king", 1), ("man", -1), ("woman", 1)],
    "a-(b-(c-(d-(e))))": [("a", 1), ("b", -1), ("c", 1), ("d", -1), ("e", 1)],
    "007 + snake_case": [("007", 1), ("snake_case", 1)],
}
INVALID = ["", "   ", "-king", "king +", "king man", "(king", "king)", "king)+(man", "()", "king * man",
           "café", "king – man", "ｋｉｎｇ", "king​", "a--b", "a+-b", "(a)(b)", "a(b)"]


def _key(e: str) -> str:
    return "=" + e if len(e) <= 64 else "#" + hashlib.sha256(e.encode("utf-8")).hexdigest()


def _parse(spark, exprs):
    df = spark.createDataFrame([(e,) for e in exprs], "expr string")
    by_key = {_key(e): e for e in exprs}
    out: dict[str, list] = {}
    for r in expressions.parse_expressions(df).collect():
        out.setdefault(by_key[r.ekey], []).append(r)
    return out


def test_fixture_expressions(spark):
    got = _parse(spark, list(VALID) + INVALID)
    for e, terms in VALID.items():
        rows = sorted(got[e], key=lambda r: r.pos)
        assert [(r.word, r.sign) for r in rows] == terms, e
        assert [r.pos for r in rows] == list(range(1, len(terms) + 1))
        assert {r.status for r in rows} == {"ok"}
    for e in INVALID:
        assert [(r.status, r.pos, r.word, r.sign, r.detail) for r in got[e]] == [("parse_error", None, None, None, e)], repr(e)


def _render(tree, rnd):
    if tree[0] == "w":
        return tree[1]
    left = _render(tree[1], rnd)
    right = _render(tree[2], rnd)
    if tree[2][0] != "w" or rnd:
        right = f"({right})"
    return f"{left} {tree[0]} {right}"


words = st.sampled_from(["a", "b", "c", "king", "x_1", "9"])
trees = st.recursive(
    words.map(lambda w: ("w", w)),
    lambda sub: st.tuples(st.sampled_from(["+", "-"]), sub, sub),
    max_leaves=12,
)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(trees, st.booleans()), min_size=60, max_size=60))
def test_random_trees_match_recursive_parser(spark, cases):
    exprs = sorted({_render(t, r) for t, r in cases})
    got = _parse(spark, exprs)
    for e in exprs:
        want = ref.signed_terms(ref.parse(e))
        rows = sorted(got[e], key=lambda r: r.pos)
        assert [(r.word, r.sign) for r in rows] == want, e


def test_long_expression_is_one_bounded_group(spark):
    terms = [f"w{i}" for i in range(3000)]
    expr = " - (".join(terms[:50]) + ")" * 49 + " + " + " + ".join(terms[50:])
    got = _parse(spark, [expr])[expr]
    want = ref.signed_terms(ref.parse(expr))
    assert [(r.word, r.sign) for r in sorted(got, key=lambda r: r.pos)] == want


def test_tokens_are_not_shuffled(spark):
    df = spark.createDataFrame([("a - b",), ("a -",), ("a - b",)], "expr string")
    parsed = expressions.parse_expressions(df)
    # Each of the two kinds of rows deals the expressions once.
    assert parsed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert parsed.count() == 3
