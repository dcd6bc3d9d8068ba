"""Stored pages, ingest-once and model folders."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.ml.feature import Word2Vec
from wordspace.sources import models, pages as pagesrc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_write_and_read_pages_round_trip(spark, odd, scratch):
    original = pagesrc.read_pages(spark, f"{odd}/wiki_pages.parquet")
    pagesrc.write_pages(original, scratch)
    assert _rows(pagesrc.read_pages(spark, scratch)) == _rows(original)
    with pytest.raises(FileExistsError):
        pagesrc.write_pages(original, scratch)


def test_read_pages_fills_missing_fields(spark, scratch):
    spark.createDataFrame([(1, "t", "extra")], "id long, title string, junk string").write.parquet(scratch)
    df = pagesrc.read_pages(spark, scratch)
    assert df.columns == ["id", "title", "ns", "redirect", "revision", "_corrupt_record"]
    r = df.first()
    assert (r.id, r.title, r.revision) == (1, "t", None)


def test_model_saved_by_spark_itself_loads(spark, scratch):
    words = spark.createDataFrame([(["a", "b", "c"] * 5,)], "words array<string>")
    model = Word2Vec(vectorSize=4, minCount=1, inputCol="words", seed=1, maxIter=1).fit(words)
    model.write().save(scratch)
    loaded = models.load_vectors(spark, scratch)
    assert sorted(r["word"] for r in loaded.collect()) == ["a", "b", "c"]
    assert all(len(r["vector"]) == 4 for r in loaded.collect())


def test_model_layouts(spark, sf001, scratch):
    vectors = spark.read.parquet(f"{sf001}/word_vectors.parquet")
    for layout in ["ml", "mllib"]:
        path = f"{scratch}-{layout}"
        models.save_vectors(vectors, path, layout=layout)
        assert _rows(models.load_vectors(spark, path)) == _rows(vectors.select("word", "vector"))
        with pytest.raises(FileExistsError):
            models.save_vectors(vectors, path, layout=layout)


def test_model_without_marker_is_an_error(spark, scratch):
    spark.createDataFrame([("a", [1.0])], "word string, vector array<float>").write.parquet(f"{scratch}/data")
    with pytest.raises(FileNotFoundError):
        models.load_vectors(spark, scratch)


def test_synonyms_agree_with_spark_ml_model(spark, sf001, scratch):
    from wordspace.operators import queries as q

    vectors = spark.read.parquet(f"{sf001}/word_vectors.parquet").select("word", "vector")
    models.save_vectors(vectors, scratch)
    model = models.load_model(scratch)
    words = [r.word for r in vectors.orderBy("word").limit(40).collect()]
    asked = spark.createDataFrame(list(enumerate(words)), "query_id long, word string")
    ours: dict[int, list] = {}
    for r in q.synonyms(asked, models.load_vectors(spark, scratch)).collect():
        ours.setdefault(r.query_id, []).append((r.rank, r.word, r.similarity))
    for qid, word in enumerate(words):
        theirs = model.findSynonymsArray(word, 5)
        mine = [s for _, _, s in sorted(ours[qid])]
        # Spark ML scores in single precision.
        assert mine == pytest.approx([s for _, s in theirs], abs=1e-5)
        assert {w for _, w, s in ours[qid] if s < mine[-1] - 1e-5} <= {w for w, _ in theirs}


def test_model_round_trip_matches_sql(spark, sf001, scratch):
    import duckdb

    from wordspace.plans import jobs
    from wordspace.plans import sql_statements as sql

    con = duckdb.connect()
    con.execute(f"CREATE VIEW word_vectors AS SELECT * FROM read_parquet('{sf001}/word_vectors.parquet')")
    want = sorted((w, tuple(v)) for w, v in con.execute(sql.WORD_VECTORS_SQL).fetchall())
    got = sorted((r.word, tuple(r.vector)) for r in jobs.model_save(spark, sf001, target=scratch).collect())
    assert got == want
