"""Quality scores: random-indexing word vectors, pooled, and a two-layer network.

Words here are runs of one kind of character, case kept, so signs and shouted
words count as words.  Each has a fixed sparse random vector; a word's meaning
vector adds up the random vectors of its neighbours over the whole corpus.
Words share slots by hash: one for about 128 distinct words of the corpus, so
the table grows with its vocabulary, up to a size that every worker can hold.
A text is the mean of its words' vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.llm import words as w
from wordspace.llm.labelled import SAMPLE_ROWS, labelled_sample

#: Texts are kept from this score on.
KEEP = 0.3
#: Distinct words to a slot, and fewest and most slots (the most take 32 MB).
SLOT_WORDS, FEWEST_SLOTS, MOST_SLOTS = 128, 4096, 1 << 18
WIDTH, NON_ZERO = 32, 4
#: Words are counted by those whose hash has so many leading zeros.
COUNTED_BITS = 10
#: Slots in one row while partial sums travel.
ROW_SLOTS = 256
HIDDEN, EPOCHS, BATCH, RATE = 16, 60, 256, 0.01

_KIND = np.full(256, 4, np.uint8)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[w.WORD_BYTE == 0] = 0
_AS_IS = np.arange(256, dtype=np.uint8)


def _slots(texts: pa.Array, slots: int) -> tuple[w.Words, np.ndarray]:
    found = w.words(texts, _KIND, _AS_IS)
    return found, (found.hash % w.U64(slots)).astype(np.int64)


@lru_cache(maxsize=1)
def _random_vectors(slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each slot, the places and signs of its random vector's non-zero elements, and the vector."""
    drawn = w.mix(np.arange(slots * NON_ZERO) + 1).reshape(slots, NON_ZERO)
    place, sign = (drawn % w.U64(WIDTH)).astype(np.int64), np.where(drawn >> w.U64(63), 1.0, -1.0)
    flat = np.zeros((slots, WIDTH), np.float32)
    np.add.at(flat, (np.arange(slots)[:, None], place), sign)
    return place, sign, flat


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in w.slices(batch.column(0)):
            found = w.words(texts, _KIND, _AS_IS).hash
            found = np.unique(found[found >> w.U64(64 - COUNTED_BITS) == 0]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], names=["word"])


def needed_slots(docs: DataFrame, text_column: str = "text") -> int:
    """A power of two that suits the number of distinct words of all texts."""
    counted = docs.select(F.col(text_column).cast("string")).mapInArrow(_counted_words, "word long")
    words = counted.distinct().count() << COUNTED_BITS
    return min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (words // SLOT_WORDS).bit_length()))


def _add_neighbours(slots: int):
    """Each task's sums of neighbours' random vectors, a row for each range of slots."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign, _ = _random_vectors(slots)
        total = np.zeros(slots * WIDTH)
        for batch in batches:
            for texts in w.slices(batch.column(0)):
                found, slot = _slots(texts, slots)
                together = np.flatnonzero(found.text[1:] == found.text[:-1])
                left, right = slot[together], slot[together + 1]
                for word, neighbour in ((left, right), (right, left)):
                    pairs, n = np.unique(word * slots + neighbour, return_counts=True)
                    word, neighbour = pairs // slots, pairs % slots
                    for k in range(NON_ZERO):
                        np.add.at(total, word * WIDTH + place[neighbour, k], n * sign[neighbour, k])
        rows = total.astype(np.float32).reshape(-1, ROW_SLOTS * WIDTH)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([rows[i].tobytes() for i in used], pa.binary())], names=["range", "sums"]
        )

    return scan


def _add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(ROW_SLOTS * WIDTH)
    for batch in batches:
        for sums in batch.column("sums"):
            total += np.frombuffer(sums.as_buffer(), np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["range", "sums"])


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit meaning vectors of all slots, from every text of the table."""
    slots = needed_slots(docs, text_column)
    sums = (
        docs.select(F.col(text_column).cast("string"))
        .mapInArrow(_add_neighbours(slots), "range int, sums binary")
        .groupBy("range")
        .applyInArrow(_add_up, "range int, sums binary")
        .toPandas()
    )
    out = np.zeros((slots // ROW_SLOTS, ROW_SLOTS * WIDTH))
    for at, row in zip(sums["range"], sums["sums"]):
        out[at] = np.frombuffer(row)
    out = out.reshape(slots, WIDTH)
    out = out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out.astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean vector of its words, how concentrated its
    words are (the mean random vector's length; repeated neighbours), and its size."""
    flat = _random_vectors(len(vectors))[2]
    found, slot = _slots(texts, len(vectors))
    count = np.bincount(found.text, minlength=len(texts))
    some = np.flatnonzero(count)
    out = np.zeros((len(texts), WIDTH + 3))
    out[:, -1] = np.log1p(count) / 10
    if len(some):
        starts, n = found.bounds[some], count[some, None]
        out[some, :WIDTH] = np.add.reduceat(vectors[slot], starts) / n
        out[some, WIDTH] = np.linalg.norm(np.add.reduceat(flat[slot], starts) / n, axis=1)
        same = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
        out[:, WIDTH + 1] = np.bincount(found.text[1:][same], minlength=len(texts)) / np.maximum(count, 1)
    return out


@dataclass
class Network:
    """Two layers, on standardised inputs; the temperature divides the output before the sigmoid."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        one = np.ones((len(x), 1))
        x = np.hstack([(x - self.mean) / self.scale, one])
        h = np.hstack([np.tanh(x @ self.inner), one])
        return x, h, h @ self.outer

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._forward(x)[2] / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray) -> Network:
        """Adam on log loss; every fifth row sets the temperature.  With no rows, every text scores one half."""
        random = np.random.default_rng(0)
        held = np.arange(len(x)) % 5 == 4
        train, y = x[~held], label[~held]
        inner = random.normal(0, 0.3, (x.shape[1] + 1, HIDDEN))
        net = cls(np.zeros(x.shape[1]), np.ones(x.shape[1]), inner, np.zeros(HIDDEN + 1))
        if not len(train):
            return net
        net.mean, net.scale = train.mean(0), train.std(0) + 1e-6
        weights = [net.inner, net.outer]
        first, second = [np.zeros_like(v) for v in weights], [np.zeros_like(v) for v in weights]
        step = 0
        for _ in range(max(EPOCHS, 400 * BATCH // len(train))):
            order = random.permutation(len(train))
            for at in range(0, len(train), BATCH):
                rows = order[at : at + BATCH]
                inputs, h, out = net._forward(train[rows])
                error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[rows]) / len(rows)
                back = np.outer(error, net.outer[:-1]) * (1 - h[:, :-1] ** 2)
                step += 1
                for i, gradient in enumerate((inputs.T @ back, h.T @ error)):
                    gradient = gradient + 1e-4 * weights[i]
                    first[i] += 0.1 * (gradient - first[i])
                    second[i] += 0.001 * (gradient**2 - second[i])
                    weights[i] -= RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            out, y = net._forward(x[held])[2], label[held]
            loss = lambda t: np.mean(np.logaddexp(0, np.where(y == 1, -out, out) / t))
            net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
        return net


@dataclass
class Quality:
    vectors: np.ndarray
    network: Network

    def score(self, text: str | Column = "text") -> Column:
        """Probability that a text is of good quality, from 0 to 1; NULL counts as empty."""
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            out = [network.probability(pooled(part, vectors)) for part in w.slices(texts, w.SLICE_BYTES // 2)]
            return pa.array(np.concatenate([np.zeros(0), *out]))

        return quality(F.col(text).cast("string") if isinstance(text, str) else text)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Quality:
    """Word vectors from all documents; the network from at most `rows` labelled
    ones (`quality`) for which `usable`, a condition on the labels, holds."""
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(part, vectors) for part in w.slices(batch.column("text"), w.SLICE_BYTES // 2)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(np.concatenate(found)), pa.list_(pa.float64())), batch.column("label")],
                    names=["x", "label"],
                )

    sample = labelled_sample(docs, labels, "quality", usable, rows)
    data = sample.mapInArrow(pool, "x array<double>, label int").orderBy("x", "label").toPandas()
    shuffled = np.random.default_rng(0).permutation(len(data))
    x = np.array(data["x"].tolist()).reshape(len(data), WIDTH + 3)[shuffled]
    return Quality(vectors, Network.fit(x, data["label"].to_numpy(float)[shuffled]))
