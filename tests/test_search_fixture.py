"""Synonyms and analogies on a tiny hand-made vocabulary with known answers."""

from __future__ import annotations

import pytest

from wordspace.operators import queries as q

VECTORS = {
    "king": [1, 1, 0], "queen": [1, 0, 1], "man": [0, 1, 0], "woman": [0, 0, 1],
    "prince": [2, 1, 0], "apple": [-1, 0, 0], "zero": [0, 0, 0],
}


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(w, [float(x) for x in v]) for w, v in VECTORS.items()], "word string, vector array<float>")


def _answers(df):
    out: dict[int, list] = {}
    for r in df.collect():
        out.setdefault(r.query_id, []).append(r)
    return {k: sorted(v, key=lambda r: (r.rank is None, r.rank)) for k, v in out.items()}


def test_synonyms_fixture(spark, vectors):
    words = spark.createDataFrame(
        [(1, "king"), (2, "King"), (3, "king "), (4, "foo"), (5, None), (1, "king")], "query_id long, word string"
    )
    got = _answers(q.synonyms(words, vectors))
    assert [(r.word, round(r.similarity, 6)) for r in got[1]] == [
        ("prince", 0.948683), ("man", 0.707107), ("queen", 0.5), ("woman", 0.0), ("zero", 0.0)
    ]
    assert [r.rank for r in got[1]] == [1, 2, 3, 4, 5]
    for qid, word in [(2, "King"), (3, "king "), (4, "foo"), (5, None)]:
        assert [(r.status, r.detail, r.rank, r.word) for r in got[qid]] == [("not_found", word, None, None)]


def test_synonyms_k_larger_than_vocabulary(spark, vectors):
    words = spark.createDataFrame([(1, "king")], "query_id long, word string")
    assert len(q.synonyms(words, vectors, k=100).collect()) == 6


def test_skip_best_drops_the_query_word(spark, vectors):
    words = spark.createDataFrame([(1, "king")], "query_id long, word string")
    got = _answers(q.synonyms(words, vectors, skip_best=True))[1]
    assert [r.word for r in got] == ["prince", "man", "queen", "woman", "zero"]


ANALOGIES = {
    "king - man + woman": [("queen", 1.0), ("woman", 0.707107), ("prince", 0.632456), ("king", 0.5), ("man", 0.0)],
    "king - man - woman": [("prince", 0.632456), ("king", 0.5), ("man", 0.0), ("queen", 0.0), ("zero", 0.0)],
    "((king))": [("king", 1.0), ("prince", 0.948683), ("man", 0.707107), ("queen", 0.5), ("woman", 0.0)],
    "king - king": [("apple", 0.0), ("king", 0.0), ("man", 0.0), ("prince", 0.0), ("queen", 0.0)],
}


def test_query_stats(spark, vectors):
    words = spark.createDataFrame([(1, "king"), (2, "foo"), (3, "foo"), (4, None), (4, None)], "query_id long, word string")
    exprs = spark.createDataFrame([(1, "a - king"), (2, "king +"), (3, "king - foo")], "query_id long, expr string")
    counts = {(r.mode, r.status): r.n_queries for r in q.query_status_counts(words, exprs, vectors).collect()}
    assert counts == {("synonym", "ok"): 1, ("synonym", "not_found"): 3,
                      ("analogy", "not_found"): 2, ("analogy", "parse_error"): 1}
    unknown = {r.word: r.n_queries for r in q.unknown_query_words(words, exprs, vectors).collect()}
    assert unknown == {"foo": 3, "a": 1}
