"""Corpus operators: page limit, counts, residue and validation."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import plain_python as ref
from wordspace.operators import corpus, tokens as tokenops
from wordspace.plans import jobs
from wordspace.schemas import PAGE_SCHEMA


def _corpus(spark, ids):
    return spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 7, 9, 100])
def test_page_limit_counts_each_copy(spark, n):
    ids = [5, 1, 3, 3, 9, 2, 2, 2, 8]  # repeated pages are identical copies
    got = sorted(r.doc_id for r in corpus.limit_pages(_corpus(spark, ids), n).collect())
    assert got == sorted(ids)[:n]


def test_page_limit_none_and_negative(spark):
    df = _corpus(spark, [1, 2])
    assert corpus.limit_pages(df, None).count() == 2
    with pytest.raises(ValueError):
        corpus.limit_pages(df, -1)


def test_page_limit_takes_pages_without_id_last(spark):
    df = _corpus(spark, [3, None, 1, None, 2])
    for n, want in ((2, [1, 2]), (4, [None, 1, 2, 3]), (9, [None, None, 1, 2, 3])):
        got = [r.doc_id for r in corpus.limit_pages(df, n).collect()]
        assert sorted(got, key=lambda i: i or 0) == want


def test_page_limit_large_table(spark):
    df = spark.range(0, 200_000).select((F.col("id") * 7 % 200_003).alias("doc_id"), F.lit("t").alias("text"))
    want = sorted(r.doc_id for r in df.collect())[:123_457]
    got = sorted(r.doc_id for r in corpus.limit_pages(df, 123_457).collect())
    assert got == want


def test_whole_table_token_counts_match_python(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/wiki_pages.parquet")
    stripped = corpus.strip_corpus(corpus.corpus_of(pages)).toPandas()
    want: dict[str, int] = {}
    for t in stripped["text"]:
        for tok in ref.java_split_tokens(t):
            want[tok] = want.get(tok, 0) + 1
    got = {r.word: r.n for r in jobs.token_counts(spark, sf001).collect()}
    assert got == want
    vocab = {r.word for r in jobs.vocabulary(spark, sf001).collect()}
    assert vocab == {w for w, n in want.items() if n >= 5}
    by_min = {r.min_count: r.n_words for r in jobs.vocabulary_by_min_count(spark, sf001).collect()}
    assert by_min == {m: sum(1 for n in want.values() if n >= m) for m in range(1, 21)}


def test_profile_and_validate_on_odd_rows(spark, odd):
    pages = spark.read.parquet(f"{odd}/wiki_pages.parquet").toPandas()
    prof = jobs.corpus_profile(spark, odd).first()
    assert prof.n_pages == len(pages)
    with_text = [r for r in pages["revision"] if r is not None and r["text"] is not None]
    assert prof.n_docs == len(with_text)
    v = jobs.pages_validate(spark, odd).first()
    assert v.n_rows == len(pages)
    assert v.n_corrupt == int(pages["_corrupt_record"].notna().sum())
    assert v.n_redirect == int(pages["redirect"].notna().sum())
    assert v.n_repeated >= 0


def test_markup_residue_counts(spark):
    pages = spark.createDataFrame(
        [(1, "{{open {{x"), (1, "{{open {{x"), (2, "[[a [[b"), (3, "clean [[x]]")],
        "id long, text string",
    ).select("id", F.struct(F.col("text").alias("text")).alias("revision"))
    got = {r.doc_id: (r.n_braces, r.n_brackets) for r in corpus.markup_residue(pages).collect()}
    assert got == {1: (2, 0), 2: (0, 2)}


def test_doc_token_stats(spark):
    df = spark.createDataFrame([(1, "a  b\tc \n"), (1, "a  b\tc \n"), (2, "")], "doc_id long, text string")
    got = {r.doc_id: (r.n_tokens, r.n_empty, r.n_whitespace) for r in tokenops.doc_token_stats(tokenops.tokenize(df)).collect()}
    assert got == {1: (4, 1, 2), 2: (1, 1, 0)}


def test_vocabulary_coverage_matches_python(spark, sf001):
    counts = {r.word: r.n for r in jobs.token_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.min_count: (r.n_words, r.n_tokens_covered, r.coverage) for r in jobs.vocabulary_coverage(spark, sf001).collect()}
    for m in range(1, 21):
        kept = [n for n in counts.values() if n >= m]
        assert got[m][0] == len(kept) and got[m][1] == sum(kept)
        assert abs(got[m][2] - sum(kept) / total) < 1e-12


def test_pages_validate_counts_repeats_exactly(spark, odd):
    pages = spark.read.parquet(f"{odd}/wiki_pages.parquet")
    want = pages.count() - pages.dropDuplicates().count()
    assert jobs.pages_validate(spark, odd).first().n_repeated == want


@pytest.mark.parametrize("n", [1, 100, 391])
def test_page_limit_on_real_pages_matches_sql(spark, odd, n):
    import duckdb

    want = sorted(
        duckdb.sql(
            f"SELECT id, revision.text FROM read_parquet('{odd}/wiki_pages.parquet') "
            f"WHERE revision.text IS NOT NULL ORDER BY id LIMIT {n}"
        ).fetchall()
    )
    got = sorted((r.doc_id, r.text) for r in jobs.page_limit(spark, odd, n).collect())
    assert got == want


def test_take_copies_is_exact_across_partitions(spark):
    copies = spark.range(0, 10_000, numPartitions=7).select(F.lit(5).alias("doc_id"), F.lit("same").alias("text"))
    for m in [0, 1, 1234, 9_999, 10_000, 20_000]:
        assert corpus.take_copies(copies, m).count() == min(m, 10_000)


def test_page_limit_with_a_heavily_copied_page(spark):
    # A third of the rows are copies of one page, right at the cut-off.
    ids = list(range(1, 2001)) + [1500] * 1000 + list(range(3000, 4000))
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(5)
    for n in [1499, 1500, 2000, 2499, 2500, 3000]:
        got = sorted(r.doc_id for r in corpus.limit_pages(df, n, accuracy=100).collect())
        assert got == sorted(ids)[:n], n


def test_pages_a_microsecond_apart_are_no_repeats(spark):
    def page(micros):
        revision = (1, None, datetime(2026, 3, 1, 0, 0, 0, micros), None, None, None, None, None, "a", None)
        return (1, "A", 0, None, revision, None)

    pages = spark.createDataFrame([page(1), page(2), page(2)], PAGE_SCHEMA)
    assert corpus.pages_validate(pages).first().n_repeated == 1
