"""Suggestions, related pages, word classes and analogy accuracy against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import plain_python as ref
from wordspace.operators import classes, suggestions
from wordspace.plans import jobs


def _vocabulary(spark, tables):
    rows = spark.read.parquet(f"{tables}/word_vectors.parquet").select("word", "vector").collect()
    return {r.word: np.array(r.vector, dtype=np.float64) for r in rows}


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggested(asked, vocabulary):
    out = []
    for word in {w for w in asked if w is not None and w not in vocabulary}:
        clean = re.sub(r"[^a-z0-9 \t\n\x0b\f\r]", "", word.lower()).strip(" \t\n\x0b\f\r")
        if clean:
            near = [(_distance(clean, v), v) for v in vocabulary if v and abs(len(v) - len(clean)) <= 2]
            near = sorted(pair for pair in near if pair[0] <= 2)[:5]
            out += [(word, rank, v, d) for rank, (d, v) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suggestions_equal_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    asked = [r.word for r in spark.read.parquet(f"{tables}/word_queries.parquet").select("word").distinct().collect()]
    assert sorted(map(tuple, jobs.word_suggestions(spark, tables).collect())) == _suggested(asked, _vocabulary(spark, tables))


def test_suggestions_for_long_and_short_words(spark):
    # Made-up words around the length at which the way of filing changes.
    base = ["abcdefghijkl", "abcdefghijklm", "mnopqrstuvwxyz0123", "a", "ab", "abc", "", "a\nb", "x" * 300]
    asked = [None, "", "?!", "A", "É", "b" * 3, "x" * 299 + "y", "x" * 303, "z" * 5000]
    for word in base:
        for i in range(0, min(len(word), 20), 2):
            asked += [word[:i] + word[i + 1 :], word[:i] + "7" + word[i:], word[:i] + "77" + word[i:], word[:i] + "7" + word[i + 2 :]]
            asked += [word[:i] + "7" + word[i + 1 :] + "8", word[i + 1 :] + "-" + word[:i]]
    vectors = spark.createDataFrame([(w, [1.0]) for w in base], "word string, vector array<float>")
    found = suggestions.word_suggestions(spark.createDataFrame([(w,) for w in asked], "word string"), vectors)
    assert sorted(map(tuple, found.collect())) == _suggested(asked, base)


def _check_classes(rows, vocabulary, k):
    of = {r["word"]: r["class"] for r in rows}
    assert len(rows) == len(vocabulary) and set(of) == set(vocabulary)
    unit = {w: v / np.linalg.norm(v) for w, v in vocabulary.items() if v.any()}
    assert all((of[w] is None) == (w not in unit) for w in of)
    members = defaultdict(list)
    for word, v in unit.items():
        assert 1 <= of[word] <= k
        members[of[word]].append(v)
    directions = {tuple(np.round(v, 5)) for v in unit.values()}
    assert len(members) >= 0.9 * min(k, len(directions))
    names = list(members)
    centres = np.stack([np.mean(members[c], axis=0) for c in names])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    own = np.array([names.index(of[w]) for w in unit])
    cosine = np.stack(list(unit.values())) @ centres.T
    settled = cosine.max(axis=1) <= cosine[np.arange(len(own)), own] + 1e-9
    assert settled.mean() >= 0.95
    same = defaultdict(set)
    for word, v in vocabulary.items():
        same[v.tobytes()].add(of[word])
    assert all(len(found) == 1 for found in same.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_word_classes_have_settled(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _check_classes(jobs.word_classes(spark, tables).collect(), _vocabulary(spark, tables), classes.CLASSES)


def test_word_classes_of_few_directions(spark):
    vocabulary = {f"w{i}": np.eye(4)[i % 4] * (1 + i) for i in range(20)} | {"": np.zeros(4)}
    vectors = spark.createDataFrame([(w, v.tolist()) for w, v in vocabulary.items()], "word string, vector array<float>")
    found = classes.word_classes(vectors, 10).collect()
    _check_classes(found, vocabulary, 10)
    assert Counter(r["class"] for r in found if r["class"]).most_common()[-1][1] == 5
    assert classes.word_classes(vectors.where("word = ''"), 3).collect() == [("", None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analogy_accuracy_equals_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    vocabulary = _vocabulary(spark, tables)
    words, matrix = list(vocabulary), np.stack(list(vocabulary.values()))
    asked = {r.question_id: r for r in spark.read.parquet(f"{tables}/analogy_questions.parquet").collect()}
    answered = correct = 0
    for r in asked.values():
        try:
            terms = ref.signed_terms(ref.parse(r.expr))
        except ref.ParseError:
            continue
        if all(word in vocabulary for word, _ in terms):
            vector = sum(sign * vocabulary[word] for word, sign in terms)
            answered += 1
            correct += r.expected in [word for _, word, _ in ref.rank(words, ref.cosine_all(vector, matrix), 5)]
    found = jobs.analogy_accuracy(spark, tables).first()
    assert tuple(found) == (len(asked), answered, correct, correct / len(asked))
