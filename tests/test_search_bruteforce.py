"""Whole-table checks of the search jobs against brute force in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tests import plain_python as ref
from wordspace.plans import jobs


def _vocab(spark, tables):
    pdf = spark.read.parquet(f"{tables}/word_vectors.parquet").toPandas()
    words = pdf["word"].tolist()
    matrix = np.stack(pdf["vector"].to_numpy()).astype(np.float32)
    return words, matrix, dict(zip(words, matrix))


def _expected_synonyms(spark, tables, skip_best):
    words, matrix, lookup = _vocab(spark, tables)
    qs = spark.read.parquet(f"{tables}/word_queries.parquet").toPandas().drop_duplicates("query_id")
    cache = {}
    out = []
    for qid, w in zip(qs["query_id"], qs["word"]):
        if w is None or w not in lookup:
            out.append((qid, "not_found", w, None, None))
            continue
        if w not in cache:
            sims = ref.cosine_all(lookup[w], matrix)
            cache[w] = ref.rank(words, sims, 5, exclude=None if skip_best else w, skip_best=skip_best)
        out.extend((qid, "ok", None, r, n) for r, n, _ in cache[w])
    return out


def _expected_analogies(spark, tables, skip_best):
    words, matrix, lookup = _vocab(spark, tables)
    qs = spark.read.parquet(f"{tables}/expr_queries.parquet").toPandas().drop_duplicates("query_id")
    cache = {}
    out = []
    for qid, e in zip(qs["query_id"], qs["expr"]):
        if e not in cache:
            try:
                terms = ref.signed_terms(ref.parse(e))
            except ref.ParseError:
                cache[e] = [("parse_error", e, None, None)]
            else:
                missing = next((w for w, _ in terms if w not in lookup), None)
                if missing is not None:
                    cache[e] = [("not_found", missing, None, None)]
                else:
                    vec = sum(s * lookup[w].astype(np.float64) for w, s in terms)
                    sims = ref.cosine_all(vec, matrix)
                    cache[e] = [("ok", None, r, n) for r, n, _ in ref.rank(words, sims, 5, skip_best=skip_best)]
        out.extend((qid,) + row for row in cache[e])
    return out


def _rows(df):
    return sorted(((r.query_id, r.status, r.detail, r.rank, r.word) for r in df.collect()), key=repr)


@pytest.mark.parametrize("skip_best", [False, True])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_synonyms_match_brute_force(spark, request, folder, skip_best):
    tables = request.getfixturevalue(folder)
    fn = jobs.synonyms_skip_best if skip_best else jobs.synonyms
    assert _rows(fn(spark, tables)) == sorted(_expected_synonyms(spark, tables, skip_best), key=repr)


@pytest.mark.parametrize("skip_best", [False, True])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analogies_match_brute_force(spark, request, folder, skip_best):
    tables = request.getfixturevalue(folder)
    fn = jobs.analogies_skip_best if skip_best else jobs.analogies
    assert _rows(fn(spark, tables)) == sorted(_expected_analogies(spark, tables, skip_best), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_synonyms_from_table_equal_synonyms(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert _rows(jobs.synonyms_from_table(spark, tables)) == _rows(jobs.synonyms(spark, tables))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolved_terms_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lookup = _vocab(spark, tables)[2]
    expected = []
    asked = {r.query_id: r.expr for r in spark.read.parquet(f"{tables}/expr_queries.parquet").collect()}
    for query_id, expr in asked.items():
        try:
            terms = ref.signed_terms(ref.parse(expr))
        except ref.ParseError:
            continue
        missing = next((w for w, _ in terms if w not in lookup), None)
        for pos, (word, sign) in enumerate(terms, 1):
            vector = tuple(lookup[word].tolist()) if word in lookup else None
            expected.append((query_id, pos, word, sign, vector and hash(vector), missing))
    found = [
        (r.query_id, r.pos, r.word, r.sign, r.vector and hash(tuple(r.vector)), r.missing_word)
        for r in jobs.resolve_terms(spark, tables).toLocalIterator()
    ]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_search_does_not_shuffle_vectors_for_each_block(spark):
    from wordspace.operators import neighbours

    vectors = spark.range(50).selectExpr("string(id) AS word", "array(float(id), float(1)) AS vector")
    found = neighbours.top_k(vectors.withColumnRenamed("word", "qkey"), vectors, 3, query_block=10, word_block=10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the winners are brought together.
    assert plan.count("Exchange") == 1
    assert found.count() == 150


def test_a_task_keeps_only_the_best_words_of_all_blocks():
    import pyarrow as pa

    from wordspace.operators import neighbours

    names = ["row", "qkey", "word", "similarity"]
    one = pa.table([[0, 0, 1], ["a", "a", "b"], ["x", "y", "x"], [0.5, 0.25, 0.5]], names)
    other = pa.table([[0, 0, 1], ["a", "a", "b"], ["m", "z", "n"], [0.5000001, 0.75, 0.125]], names)
    best = neighbours._best_rows(one, other, 2).select(["qkey", "word"]).to_pydict()
    assert best == {"qkey": ["a", "a", "b", "b"], "word": ["z", "m", "x", "n"]}
