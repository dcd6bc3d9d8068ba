"""Page importance, phrases, model changes and model updates against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_python as ref
from wordspace.operators import importance, updating
from wordspace.plans import jobs, training
from wordspace.sources import fs, models

PAGE = "id long, title string, revision struct<text: string>, _corrupt_record string"
VECTORS = "word string, vector array<float>"


def _importance(rows):
    pages = {r.id: r for r in rows if r.id is not None and r._corrupt_record is None}
    titles = {}
    for i in sorted(pages, reverse=True):
        titles[pages[i].title] = i
    ids = sorted(pages)
    place = {page: i for i, page in enumerate(ids)}
    n = len(ids)
    move = np.zeros((n, n))
    for i in ids:
        text = (pages[i].revision and pages[i].revision.text) or ""
        names = {t.replace("_", " ").strip(" ") for t in re.findall(r"\[\[([^\[\]|#]+)", text)}
        to = {titles.get(name[:1].upper() + name[1:]) for name in names} - {None, i}
        move[[place[x] for x in to] or slice(None), place[i]] = 1 / (len(to) or n)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    return dict(zip(ids, ranks))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_importance_equals_the_exact_solution(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = _importance(jobs.pages_read(spark, tables).collect())
    rows = jobs.page_importance(spark, tables).collect()
    assert len(rows) == len(want)
    assert {r.id: r.importance for r in rows} == pytest.approx(want, rel=1e-3)
    assert sum(r.importance for r in rows) == pytest.approx(1)


def test_importance_of_pages_in_a_ring_and_a_star(spark):
    text = lambda *titles: (" ".join(f"[[{t}]]" for t in titles),)
    rows = [(1, "A b", text("c", "c", "A b", "nowhere"), None), (2, "C", text("_a_b |x"), None), (3, "C", text("C#top", "[x"), None)]
    rows += [(i, f"P{i}", text("A_b", ""), None) for i in range(4, 60)]
    rows += [(60, None, None, None), (None, "A b", text("C"), None), (61, "X", text("C"), "<page>"), rows[0]]
    pages = spark.createDataFrame(rows, PAGE)
    found = {r.id: r.importance for r in importance.page_importance(pages).collect()}
    assert found == pytest.approx(_importance(pages.collect()), rel=1e-3)
    assert importance.page_importance(pages.limit(0)).collect() == []


def _with_phrases(documents, min_count=5, threshold=1.0):
    counts = Counter(t for words in documents for t in words)
    pairs = Counter(p for words in documents for p in zip(words, words[1:]) if all(p))
    total = sum(counts.values())
    known = {p for p, n in pairs.items() if (n - min_count) * total > threshold * counts[p[0]] * counts[p[1]]}
    out = []
    for words in documents:
        joined, i = [], 0
        while i < len(words):
            step = 2 if tuple(words[i : i + 2]) in known else 1
            joined.append("_".join(words[i : i + step]))
            i += step
        out.append(joined)
    return out


def _changes(old, new, k=5):
    shared = sorted(set(old) & set(new))

    def nearest(model):
        matrix = np.stack([model[w] for w in shared])
        return {w: {x for _, x, _ in ref.rank([v for v in shared if v != w], np.delete(ref.cosine_all(model[w], matrix), i), k)}
                for i, w in enumerate(shared)}

    a, b = (nearest(old), nearest(new)) if shared else ({}, {})
    out = {w: ("shared", len(a[w] & b[w])) for w in shared}
    return out | {w: ("lost", None) for w in set(old) - set(new)} | {w: ("added", None) for w in set(new) - set(old)}


def test_neighbour_counts_equal_brute_force(spark):
    documents = [["a", "b", "a", "", "c", "a"], ["b"], [], ["c"] * 9]
    want = Counter()
    for words in documents:
        for i, word in enumerate(words):
            want.update((word, words[j]) for j in range(max(0, i - 3), min(len(words), i + 4)) if j != i)
    tokens = spark.createDataFrame([(words,) for words in documents], "tokens array<string>")
    assert {(r.id, r.word): r.n for r in updating.neighbour_counts(tokens, 3).collect()} == want


def test_neighbour_counts_are_shuffled_once(spark):
    tokens = spark.createDataFrame([(["a", "b", "c", "a"],), (["b", "a"],)], "tokens array<string>").repartition(2)
    counts = updating.neighbour_counts(tokens.localCheckpoint(), 2, 5)
    frequent = spark.createDataFrame([("a",), ("b",)], "id string")
    used = counts.join(frequent.hint("merge"), "id", "left_semi")
    plan = used._jdf.queryExecution().executedPlan().toString()
    # One for the counts and one for the frequent words.
    assert plan.count("Exchange hashpartitioning") == 2
    places = used.withColumn("at", F.spark_partition_id()).groupBy("id").agg(F.count_distinct("at").alias("n"), F.sum("n").alias("total"))
    assert sorted(map(tuple, places.collect())) == [("a", 1, 5), ("b", 1, 3 + 1)]


def test_update_places_new_words_among_their_neighbours(spark):
    # Made-up language: words of one topic stand together, and each topic has a direction.
    rng = np.random.default_rng(3)
    topics = np.eye(12)[:6] * 4
    old = {f"t{t}w{i}": topics[t] + rng.normal(size=12) * 0.5 for t in range(6) for i in range(30)}
    documents = []
    for n in range(600):
        words = [f"t{n % 6}w{i}" for i in rng.integers(0, 29, 20)]
        documents.append(words[:10] + [f"new{n % 6}"] + words[10:])
    documents += [["lonely"]] * 5 + [["rare"]] * 4
    vectors = spark.createDataFrame([(w, v.tolist()) for w, v in old.items()], VECTORS)
    tokens = spark.createDataFrame([(i, d) for i, d in enumerate(documents)], "doc_id long, tokens array<string>")
    found = {r.word: np.array(r.vector) for r in updating.updated_vectors(vectors, tokens).collect()}
    assert set(found) == set(old) | {f"new{t}" for t in range(6)} | {"lonely"}
    assert not found["lonely"].any()
    for t in range(6):
        assert np.argmax(topics @ found[f"new{t}"]) == t
        assert found[f"t{t}w29"].tolist() == np.float32(old[f"t{t}w29"]).tolist()
    cosine = [ref.cosine_all(found[w], np.stack([v]))[0] for w, v in old.items()]
    assert min(cosine) > 0.8


def test_updated_model_is_stored_beside_the_old_one(spark, scratch, tmp_path):
    page = "<page><title>T{0}</title><ns>0</ns><id>{0}</id><revision><id>{0}</id><text>old words near fresh ones</text></revision></page>"
    dump = tmp_path / "x-pages-articles.xml"
    dump.write_text("<mediawiki>\n" + "\n".join(page.format(i) for i in range(1, 7)) + "\n</mediawiki>\n")
    vectors = spark.createDataFrame([("old", [1.0, 0.0]), ("near", [0.5, 1.0]), ("", [0.0, 0.0]), ("far", [3.0, 1.0])], VECTORS)
    models.save_vectors(vectors, f"{scratch}/old")
    before = fs.list_files(spark, f"{scratch}/old")
    found = training.update_model(spark, f"{scratch}/old", str(dump), f"{scratch}/out")
    rows = {r.word: r.vector for r in found.collect()}
    assert set(rows) == {"old", "words", "near", "fresh", "ones", "", "far"}
    assert rows["far"] == [3.0, 1.0] and all(np.isfinite(v).all() and len(v) == 2 for v in rows.values())
    files = fs.list_files(spark, f"{scratch}/out")
    assert training.update_model(spark, f"{scratch}/old", str(dump), f"{scratch}/out").count() == 7
    assert fs.list_files(spark, f"{scratch}/out") == files and fs.list_files(spark, f"{scratch}/old") == before
