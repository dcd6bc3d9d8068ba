"""Operators on text for language models, against brute force and exact round trips.

All texts here are made up for the tests.
"""

import functools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordspace.llm import bpe, context_tree, decontaminate, fingerprint, html_text, jaccard, token_files, url_filter, word_model
from wordspace.llm.components import components
from wordspace.llm.jaccard import near_duplicates
from wordspace.llm.queries import ALLOWED, BLOCKED, vocabulary

SYLLABLES = "ka lo mi tu re sa no pe".split()


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=3)) for _ in range(n))


def _docs(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts))
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, id string")


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [jaccard.BLOCK, 400])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    base = [_text(i, 60 + 40 * i) for i in range(8)]
    texts = [*base, None, "", "  ", "one two", "one two", base[0].upper()]
    for i, text in enumerate(base):
        for edit in range(6):
            words = text.split()
            for k in range(edit):
                words[(7 + 11 * k) % len(words)] = f"new{i}{k}"
            texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(_docs(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_rows_between_buckets_do_not_follow_documents():
    """A bucket gives a row for each part of the documents, not for each document."""
    rng = np.random.default_rng(0)
    ids, hashes = np.arange(1000), rng.integers(0, 400, size=1000).astype(np.uint64)
    counts = np.ones(1000, np.int32)
    table = pa.table({"ids": [ids.tobytes()], "counts": [counts.tobytes()], "hashes": [hashes.tobytes()]})
    look = jaccard._in_bucket(np.zeros(0, np.uint64), np.zeros(0, np.int64), parts=8)
    found = look((pa.scalar(3), pa.scalar(jaccard.ALL)), table)
    assert sorted(found.column("part").to_pylist()) == list(range(8))
    shared = ids[np.bincount(hashes.astype(int))[hashes.astype(int)] > 1]
    sent = np.concatenate([np.frombuffer(x, np.int64) for x in found.column("ids").to_pylist()])
    assert sorted(sent) == shared.tolist()


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(_docs(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("last_links", [0, 20, 1000])
def test_components_of_a_long_path(spark, last_links):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links, last_links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100}


def test_encoding_equals_the_tokenizers_library_and_decodes_back(spark):
    pieces = ["<|endoftext|>", "'re", " ", "  ", "\n", "abc", " the", " 23", "é", "漢", "!", "\t", "<|endof", "text|>"]
    draw = random.Random(3)
    texts = [None, "", " ", _text(1, 3000), "x" * 3000, *("".join(draw.choices(pieces, k=900)) for _ in range(20))]
    content = vocabulary()
    library = Tokenizer.from_str(content)
    rows = _docs(spark, texts).coalesce(1).withColumn("ids", bpe.encode("text", content))
    rows = rows.withColumn("back", bpe.decode("ids", content)).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r["back"] for r in rows] == [t or "" for t in texts]


def test_reordered_benchmark_passages_are_found(spark):
    items = [_text(50 + i, 40) for i in range(3)]
    words = items[0].split()
    swapped = " ".join([*words[20:], "between", *words[:20]])
    texts = [f"{_text(1, 30)} {items[1]} {_text(2, 30)}", swapped.upper(), _text(3, 200), None, "", " ".join(words[:12])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    for part_bytes in (1 << 20, 300):
        hits = _docs(spark, texts).select("doc_id", F.explode(decontaminate.covered_items(benchmark, part_bytes=part_bytes)))
        assert {(r[0], r[1]["item_id"], r[1]["tiles"], r[1]["coverage"]) for r in hits.collect()} == {(0, 1, 1, 1.0), (1, 0, 2, 1.0)}


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("http://a.Example.ORG/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12?x", "example.org/en/1", "block"),
        ("http://notexample.org/es/1", "org/", "allow"),
        ("http://x.com/fr/", "com/fr/", "allow"),
        ("http://x.com/de/", "com/de/", "block"),
        ("http://x.com/fr", None, "allow"),
        ("http://org?/", None, "allow"),
        ("", None, "allow"),
        (None, None, "allow"),
    ],
)
def test_url_rules(spark, url, rule, verdict):
    pages = spark.createDataFrame([(url, "old"), ("http://b.com/de/2", "old")], "url string, rule string")
    found = [r for r in url_filter.judge(pages, ALLOWED, BLOCKED).collect() if r["url"] == url]
    assert [(r["rule"], r["verdict"]) for r in found] == [(rule, verdict)]


def test_filter_cascade_is_exact_over_its_keys():
    keys = np.random.default_rng(0).integers(0, 2**63, (60_000, 2)).astype(np.uint64)
    listed, others = keys[:3000], keys[3000:]
    cascade = url_filter.Cascade([])
    cascade.add_level(listed)
    cascade.complete(listed, others[cascade._passes(others, 0, cascade.levels[0])])
    assert cascade.contains(listed).all() and not cascade.contains(others).any()


def _tree_probability(training, text, depth):
    """Context-tree weighting by recursion: log10 probability of a text."""
    symbols = lambda t: [255] * depth + list((t or "").lower().encode()) + [255]
    counts = Counter()
    for t in training:
        s = symbols(t)
        for i in range(depth, len(s)):
            for d in range(depth + 1):
                for bit in range(8):
                    counts[tuple(s[i - d : i][::-1]), s[i] >> (8 - bit) | 1 << bit, s[i] >> (7 - bit) & 1] += 1
    children = defaultdict(set)
    for context, decided, _ in counts:
        if context:
            children[context[:-1], decided].add(context)

    def kt(context, decided):
        a, b = counts[context, decided, 0], counts[context, decided, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def total(context, decided):
        own = kt(context, decided)
        if len(context) == depth:
            return own
        return np.logaddexp(own, sum(total(c, decided) for c in children[context, decided])) - math.log(2)

    s, score = symbols(text), 0
    for i in range(depth, len(s)):
        for bit in range(8):
            decided, mixed, left, value = s[i] >> (8 - bit) | 1 << bit, 0, 1, 0.5
            for d in range(depth + 1):
                context = tuple(s[i - d : i][::-1])
                a, b = counts[context, decided, 0], counts[context, decided, 1]
                if a + b == 0:
                    break
                value = mixed + left * (b + 0.5) / (a + b + 1)
                weight = math.exp(kt(context, decided) - math.log(2) - total(context, decided))
                mixed, left = mixed + left * weight * (b + 0.5) / (a + b + 1), left * (1 - weight)
            score += math.log10(value if s[i] >> (7 - bit) & 1 else 1 - value)
    return score


def test_context_tree_equals_recursion(spark, monkeypatch):
    texts = [*(_text(i, 12) for i in range(12)), None, "", "", "É zq", _text(1, 12)]
    training = [t for i, t in enumerate(texts) if i % 3]
    docs = _docs(spark, texts).withColumn("key", context_tree.text_key())
    for block_bytes in (300, 1 << 20):
        monkeypatch.setattr(context_tree, "BLOCK_BYTES", block_bytes)
        scores = context_tree.log10_probabilities(docs, F.col("doc_id") % 3 != 0)
        found = {r["doc_id"]: r["score"] for r in docs.join(scores, "key").collect()}
        assert found == {i: pytest.approx(_tree_probability(training, t, context_tree.DEPTH), rel=1e-4) for i, t in enumerate(texts)}


def test_context_tree_of_nothing(spark):
    docs = _docs(spark, ["a"])
    assert context_tree.log10_probabilities(docs.limit(0), F.lit(True)).count() == 0
    untrained = context_tree.log10_probabilities(docs, F.lit(False)).first()["score"]
    assert untrained == pytest.approx(16 * math.log10(0.5), rel=1e-4)


@pytest.mark.parametrize("frequent", [3, 1000])
def test_word_scores_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(word_model, "FREQUENT", frequent)
    texts = [*(_text(i, 9) for i in range(6)), "a A b", "b", None, "", "new words"]
    words = [[*(t or "").lower().split(), None] for t in texts]
    count = Counter(x for i, found in enumerate(words) if i < 9 for x in found)
    total = count.total()
    score = lambda x: math.log10((count[x] + 0.1) / (total + 0.1 * (len(count) + 1)))
    rows = word_model.word_scores(_docs(spark, texts), F.col("doc_id") < 9).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows} == {
        i: (len(x), sum(count[y] > 0 for y in x), total, pytest.approx(sum(map(score, x)))) for i, x in enumerate(words)
    }


def test_documents_across_blocks_of_token_files(spark, tmp_path):
    lengths = [0, 3, 0, 40, 1, 17, 5]
    tokens = np.concatenate([np.r_[np.arange(n), 99] for n in lengths]).astype("<u2")
    np.concatenate([tokens, [1, 2]]).astype("<u2").tofile(tmp_path / "a.bin")
    tokens.tofile(tmp_path / "b.bin")
    (tmp_path / "c.bin").write_bytes(b"")
    for block in (4, 1000):
        rows = token_files.document_lengths(spark, str(tmp_path), 99, block_tokens=block).orderBy("file", "document").collect()
        assert [r["n_tokens"] for r in rows] == [*lengths, 2, *lengths]


def test_fingerprints_count_shared_paragraphs(spark):
    lines = [_text(i, 6) for i in range(9)]
    cases = [(lines, lines, 1.0), (lines[:6], lines[3:], 3 / 9), (lines[:2], lines[2:4], 0.0), ([], [], 1.0), (lines[:1], [], 0.0)]
    rows = [("\n".join(a), "\n".join(b), share) for a, b, share in cases]
    table = spark.createDataFrame(rows, "a string, b string, share double")
    near = fingerprint.likeness(F.col("x"), F.col("y"))
    table = table.withColumns({"x": fingerprint.digests(F.col("a")), "y": fingerprint.digests(F.col("b"))})
    assert all(abs(r["near"] - r["share"]) < 1e-9 for r in table.withColumn("near", near).collect())


def test_fingerprints_of_long_texts_count_every_paragraph(spark):
    lines = [_text(i, 6) for i in range(1500)]
    cases = [(lines[:30], lines[1:30], 29 / 30), (lines[:90], lines[60:150], 30 / 150), (lines, lines[:-1], 1499 / 1500), (lines[:700], lines[700:], 0.0)]
    table = spark.createDataFrame([("\n".join(a), "\n".join(b), share) for a, b, share in cases], "a string, b string, share double")
    table = table.withColumns({"x": fingerprint.digests(F.col("a")), "y": fingerprint.digests(F.col("b"))})
    near = table.select("share", fingerprint.likeness(F.col("x"), F.col("y")).alias("near")).collect()
    assert [r["near"] for r in near] == [pytest.approx(r["share"], abs=1e-9) for r in near]


def test_next_documents_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "RANGE_ROWS", 7)
    ids = [i * i for i in range(50)]
    docs = _docs(spark, [str(i) for i in ids], ids).select("doc_id", "text")
    found = {r["doc_id"]: r["next_text"] for r in fingerprint.with_next(docs, "doc_id", ["text"]).collect()}
    assert found == {b: str(a) for a, b in zip([ids[-1], *ids[:-1]], ids)}


def test_blocks_of_odd_markup():
    page = '<p>a &amp; b<br>c<p class="x>y">d<script>var t="</p>";</script>e</div><!-- <p>no --><ul><li>f<li>g'
    assert [b.text for b in html_text.blocks(page)] == ["a & b c", "de", "f", "g"]
    assert html_text.blocks("") == []


def test_blocks_after_end_tags_left_out():
    found = lambda page: [(b.text, b.path) for b in html_text.blocks(page)]
    article = ("html", "body", "article")
    for head in ("<head><title>t</title>", "<head><title>t</title></head>", "<head><meta charset=x><style>a</style>"):
        assert found(f"<html>{head}<body><article>a</article>") == [("a", article)]
    assert found("<head><title>t</title><p>a") == [("a", ("p",))]
    page = "<p>a <datalist><option>x<option><b>y</b> z</datalist> b</p><div><option>x</div><p>c <span><option>x</option></span> d"
    assert [b.text for b in html_text.blocks(page)] == ["a b", "c d"]
    page = "<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math> holds"
    assert [b.text for b in html_text.blocks(page)] == ["so x=1 holds"]


def test_quotes_in_tags_that_hold_no_value():
    texts = lambda page: [b.text for b in html_text.blocks(page)]
    assert texts("<p data=it's>hello</p><p>it's ok</p><p>end</p>") == ["hello", "it's ok", "end"]
    assert texts("<p title='a > b' x=\"c > d\">one</p><p 5\">two</p>") == ["one", "two"]
    # No tag ends here, which must not take long to find out.
    assert texts("<p " + "a='" * 5000) == ["<p " + "a='" * 5000]
