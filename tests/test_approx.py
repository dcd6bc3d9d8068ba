"""Approximate operators: recall, exact similarities, bounded estimates."""

from __future__ import annotations

import re

from wordspace.plans import jobs


def _by_query(df, key="query_id", item="word"):
    out: dict = {}
    for r in df.collect():
        if getattr(r, "rank", None) is not None:
            out.setdefault(getattr(r, key), {})[getattr(r, item)] = r.similarity
    return out


def _recall(approx, exact):
    shares = [len(set(approx.get(q, {})) & set(words)) / len(words) for q, words in exact.items() if words]
    return sum(shares) / len(shares)


def test_approx_synonyms_recall(spark, sf001):
    exact = _by_query(jobs.synonyms(spark, sf001))
    approx = _by_query(jobs.approx_synonyms(spark, sf001))
    assert _recall(approx, exact) >= 0.9
    for q, words in approx.items():
        assert len(words) == len(exact[q])
        for w, s in words.items():
            if w in exact[q]:
                assert abs(exact[q][w] - s) < 1e-6


def test_approx_analogies_recall(spark, sf001):
    exact = _by_query(jobs.analogies(spark, sf001))
    approx = _by_query(jobs.approx_analogies(spark, sf001))
    assert _recall(approx, exact) >= 0.9


def test_approx_all_words_recall(spark, sf001):
    exact = _by_query(jobs.synonyms_all_words(spark, sf001), key="word", item="neighbour")
    approx = _by_query(jobs.approx_synonyms_all_words(spark, sf001), key="word", item="neighbour")
    assert _recall(approx, exact) >= 0.9
    assert all(len(v) == 5 for v in approx.values())


def test_frequent_tokens_read_the_pages_once(spark, sf001):
    plan = jobs.approx_token_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "regexp_replace" not in plan


def test_frequent_tokens(spark, sf001):
    counts = {r.word: r.n for r in jobs.token_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_est for r in jobs.approx_token_counts(spark, sf001).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0005 * total


def test_distinct_tokens_estimate(spark, sf001):
    exact = jobs.token_counts(spark, sf001).count()
    est = jobs.approx_distinct_tokens(spark, sf001).first().n_distinct
    assert abs(est - exact) / exact <= 0.02
