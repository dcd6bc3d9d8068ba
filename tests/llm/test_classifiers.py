"""Held-out accuracy of the trained classifiers on the test tables."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordspace.llm import html_text, queries

LETTERS = str.maketrans("0123456789", "ghijklmnop")
TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize(("scores", "label"), [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, scores, label):
    labels = spark.read.parquet(f"{TABLES}/labels.parquet")
    held = scores(spark, TABLES).where("held_out").join(labels, "doc_id").toPandas()
    assert ((held["predicted"] == held[label]).mean()) > 0.95
    assert held["score"].between(0, 1).all()


def test_word_vectors_grow_with_the_vocabulary(spark, monkeypatch):
    # Made-up texts of nothing but distinct words.
    texts = [(" ".join(hashlib.md5(f"{d} {i}".encode()).hexdigest().translate(LETTERS) for i in range(20_000)),) for d in range(10)]
    slots = lambda n: queries.quality.needed_slots(spark.createDataFrame(texts[:n], "text string"))
    assert slots(1) == slots(10) == queries.quality.FEWEST_SLOTS
    monkeypatch.setattr(queries.quality, "SLOT_WORDS", 8)
    assert slots(1) < slots(10) == 1 << 15


def test_articles_are_told_from_the_rest(spark):
    pages = spark.read.parquet(f"{TABLES}/pages.parquet")
    model = html_text.train(pages)
    texts = pages.select("html", html_text.main_text(model).alias("text")).limit(300).collect()
    for row in texts:
        blocks = html_text.blocks(row["html"])
        assert row["text"] == "\n".join(b.text for b in blocks if "article" in b.path)


def test_comments_far_down_a_long_page_are_left_out(spark):
    # A made-up page: an article of 400 paragraphs, then readers' comments.
    pages = spark.read.parquet(f"{TABLES}/pages.parquet")
    body = "".join(f"<p>Paragraph {i} of the article, which goes on.</p>" for i in range(400))
    html = f"<html><body><article>{body}</article><section class=comments><p>Nice one!</p></section></body></html>"
    page = spark.createDataFrame([(html,)], "html string")
    text = page.select(html_text.main_text(html_text.train(pages))).first()[0]
    assert text.count("\n") == 399 and "Nice" not in text


def test_every_word_of_a_block_is_read():
    same = "word " * 40
    one, other = (html_text._features([html_text.Block(same + end, ("p",))]) for end in ("reply", "story"))
    assert (one != other).any()


def test_learned_words_do_not_depend_on_partitions(spark):
    # Made-up texts: "blorp" marks the toxic ones, the other words are in all of them.
    rows = [(i, f"some ordinary words {'blorp' if i % 2 else 'again'}", i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    one, many = (queries.toxicity.train(docs, table).lexicon for docs in (table.coalesce(1), table.repartition(40, "doc_id")))
    # The word itself and its beginnings of four and five letters.
    assert len(one) == 3 and list(one) == list(many)


@pytest.mark.parametrize("rows", [[], [(7, 1)]])
def test_documents_stay_when_none_is_labelled(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "a clean text"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.without_toxic(spark, docs, str(tmp_path)).count() == 2


def test_empty_and_null_texts_get_scores(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (queries.quality, queries.toxicity):
        model = module.train(docs, labels)
        assert [r[0] for r in docs.select(F.round(model.score(), 3)).collect()] == [0.5, 0.5]
