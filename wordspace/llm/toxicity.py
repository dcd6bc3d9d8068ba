"""Toxicity scores: gradient-boosted trees over dense features of the whole text.

The features are densities of abusive words (a stated list, and a lexicon of
words and word beginnings that the training labels single out), how near they
stand to words of address, and the rates of capitals, punctuation and
disguised spelling.  Scores are calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.llm import boosting
from wordspace.llm import words as w
from wordspace.llm.labelled import SAMPLE_ROWS, labelled_sample

#: Rows are rejected from this score on.
REJECT = 0.3
#: Common English insults; the training labels add the rest.
INSULTS = """bastard bitch clown disgusting dumb fool garbage idiot idiotic imbecile jerk loser moron moronic
pathetic scum stupid trash ugly vermin worthless""".split()
#: Words that address the reader, in English, German, French and Spanish.
ADDRESS = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta vous votre tú ti usted ustedes vosotros".split()
#: Characters that stand in for letters in disguised spellings.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Bytes of a word's beginning that may be a lexicon entry of its own.
STEMS = (4, 5, 6, 7)
#: A term enters the lexicon if at least this share of the toxic texts have it,
#: in three texts or more, and at most one clean text for each so many toxic ones.
LEAST_SHARE, LEAST_TEXTS, PURITY = 0.01, 3, 20
#: Columns of `features`.
FEATURES = 11

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = 1
_PLAIN = w.LOWER.copy()
_DISGUISED = _LETTERS.copy()
for _sign, _letter in STAND_INS.items():
    _DISGUISED[ord(_sign)] = 1
    _PLAIN[ord(_sign)] = ord(_letter)


def _hashes(listed: list[str]) -> np.ndarray:
    return np.sort(w.words(pa.array(listed), _LETTERS).hash)


_INSULTS, _ADDRESS = _hashes(INSULTS), _hashes(ADDRESS)


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _terms(data: np.ndarray, at: np.ndarray, found: w.Words) -> Iterator[np.ndarray]:
    """Each word's own hash, then those of its beginnings (0 where it is shorter)."""
    yield found.hash
    inside, total = np.ones(len(found.start), bool), np.zeros(len(found.start), w.U64)
    for i, weight in enumerate(w.powers(STEMS[-1])):
        byte = data[np.minimum(found.start + i, len(data) - 1)] if len(data) else data
        inside &= (_LETTERS[byte] == 1) & (found.start + i < at[found.text + 1])
        total += (w.LOWER[byte].astype(w.U64) + w.U64(1)) * weight
        if i + 1 in STEMS:
            yield np.where(inside, w.mix(total ^ w.U64(i)), w.U64(0))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every term of a slice, the number of toxic and of clean texts with it."""
    for batch in batches:
        done = 0
        for texts in w.slices(batch.column("text")):
            label = batch.column("label").slice(done, len(texts)).to_numpy(zero_copy_only=False)
            done += len(texts)
            found = w.words(texts, _LETTERS)
            data, at = w.bytes_of(texts)
            term = np.concatenate(list(_terms(data, at, found)))
            text = np.tile(found.text, 1 + len(STEMS))
            order = np.lexsort((text, term))
            term, text = term[order], text[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            new &= term != 0
            distinct, place = np.unique(term[new], return_inverse=True)
            toxic = np.bincount(place, label[text[new]] == 1, len(distinct)).astype(np.int64)
            clean = np.bincount(place, minlength=len(distinct)) - toxic
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(toxic), pa.array(clean.astype(np.int64))],
                names=["term", "toxic", "clean"],
            )


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of dense features for each text."""
    data, at = w.bytes_of(texts)
    length = np.maximum(np.diff(at), 1)
    sums = lambda flag: np.diff(np.concatenate([[0], np.cumsum(flag)])[at])
    found = w.words(texts, _LETTERS)
    n = len(texts)
    count = np.bincount(found.text, minlength=n)
    listed = _within(found.hash, _INSULTS)
    learned = np.zeros(len(found.hash), bool)
    for term in _terms(data, at, found):
        learned |= _within(term, lexicon)
    disguised = w.words(texts, _DISGUISED, _PLAIN)
    hidden = _within(disguised.hash, _INSULTS) | _within(disguised.hash, lexicon)
    hit = listed | learned
    per = lambda flag, text: np.bincount(text[flag], minlength=n)
    # Distance in words from each hit to the nearest word of address before or after it.
    address = np.flatnonzero(_within(found.hash, _ADDRESS))
    hits = np.flatnonzero(hit)
    near = np.zeros(n)
    if len(address) and len(hits):
        after = np.minimum(np.searchsorted(address, hits), len(address) - 1)
        for other in (address[after], address[np.maximum(after - 1, 0)]):
            same = found.text[other] == found.text[hits]
            np.maximum.at(near, found.text[hits[same]], 1 / (1 + np.abs(other - hits)[same]))
    capital = (data >= 65) & (data <= 90)
    letter = _LETTERS[data] == 1
    sign = ~letter & (data > 32) & ~((data >= 48) & (data <= 57))
    inner = np.zeros(len(data), bool)
    inner[1:-1] = letter[:-2] & ~letter[1:-1] & (data[1:-1] > 32) & letter[2:]
    words_ = np.maximum(count, 1)
    return np.column_stack(
        [
            per(listed, found.text) / words_,
            per(learned, found.text) / words_,
            np.log1p(per(hit, found.text)),
            np.maximum(per(hidden, disguised.text) - per(hit, found.text), 0),
            near,
            per(_within(found.hash, _ADDRESS), found.text) / words_,
            sums(capital) / length,
            sums(sign) / length,
            sums(data == 33) / length,
            sums(inner) / words_,
            np.log1p(count),
        ]
    )


@dataclass
class Toxicity:
    lexicon: np.ndarray
    trees: boosting.Trees
    #: Number of labelled texts it was fitted on; without any, scores say nothing.
    labelled: int

    def score(self, text: str | Column = "text") -> Column:
        """Probability that a text is toxic, from 0 to 1; NULL counts as empty."""
        lexicon, trees = self.lexicon, self.trees

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            out = [trees.probability(features(part, lexicon)) for part in w.slices(texts)]
            return pa.array(np.concatenate([np.zeros(0), *out]))

        return toxicity(F.col(text).cast("string") if isinstance(text, str) else text)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Toxicity:
    """Fit on at most `rows` documents with a `toxic` label for which `usable` holds.

    `usable` may use the labels' columns.  Without labelled rows every text
    scores one half.
    """
    sample = labelled_sample(docs, labels, "toxic", usable, rows)
    counted = sample.groupBy("label").count().toPandas()
    toxic = int(counted.loc[counted["label"] == 1, "count"].sum())
    terms = (
        sample.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(
            (F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * toxic)) & (F.col("clean") * PURITY <= F.col("toxic"))
        )
        .select("term")
        .toPandas()
    )
    lexicon = np.sort(terms["term"].to_numpy(np.int64).view(w.U64))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(part, lexicon) for part in w.slices(batch.column("text"))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(np.concatenate(rows)), pa.list_(pa.float64())), batch.column("label")],
                    names=["x", "label"],
                )

    data = sample.mapInArrow(extract, "x array<double>, label int").orderBy("x", "label").toPandas()
    shuffled = np.random.default_rng(0).permutation(len(data))
    x = np.array(data["x"].tolist()).reshape(len(data), FEATURES)[shuffled]
    return Toxicity(lexicon, boosting.fit(x, data["label"].to_numpy()[shuffled]), len(data))
