"""Context-tree weighting over bytes: a language model with code lengths.

Every byte is eight binary decisions, each in the context of the bytes before
it and of the bits already decided.  For contexts of every depth there is a
Krichevsky-Trofimov estimate from the training counts; context-tree weighting
mixes all depths by how well each would have coded the training text.  Texts
are modelled with A-Z lower-cased and end with a symbol of their own.

The tree has a node for every context of the corpus, so it stays on the
cluster.  Blocks of texts ask for their distinct byte strings; subtrees, by the
two bytes next to the decision, answer with the probabilities.  Only the nodes
above the subtrees, at most one for each string of three bytes, are mixed on
the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.llm import words as w
from wordspace.llm.lookup import Lookup
from wordspace.llm.words import U64
from wordspace.session import materialize, new_work_dir

#: Bytes of context.
DEPTH = 5
#: Bytes of text in a block, which asks for its strings once.
BLOCK_BYTES = 24 << 20
#: Texts worked on at a time, so that arrays stay in the processor's cache.
SLICE_BYTES = 1 << 20
#: Ends a text, and stands for what is before it; no byte of UTF-8 text.
END = 0xFF


def _strings(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the `depth` bytes before it, as one number, the symbol
    lowest; and where each text begins, with the total at the end."""
    data, at = w.bytes_of(texts)
    n = len(texts)
    starts = at + np.arange(n + 1)
    symbols = np.full(len(data) + n + depth, END, U64)
    inside = np.ones(len(data) + n, bool)
    inside[starts[1:] - 1] = False
    symbols[depth:][inside] = w.LOWER[data]
    out = symbols[depth:].copy()
    for k in range(1, depth + 1):
        out |= symbols[depth - k : len(symbols) - k] << U64(8 * k)
    for j in range(depth):
        early = starts[:-1] + j
        early = early[early < starts[1:]]
        out[early] |= U64((1 << 8 * (depth + 1)) - (1 << 8 * (j + 1)))
    return out, starts


def _distinct(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key, ordered, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def _ask(groups: int):
    """A block's distinct strings and their training counts, one row per group of subtrees."""

    def ask(table: pa.Table) -> pa.Table:
        found = []
        weight = table.column("n").to_numpy()
        done = 0
        for chunk in table.column("text").chunks:
            for texts in w.slices(chunk, SLICE_BYTES):
                strings, starts = _strings(texts, DEPTH)
                found.append(_distinct(strings, np.repeat(weight[done : done + len(texts)], np.diff(starts))))
                done += len(texts)
        strings, counts = _distinct(*(np.concatenate(x) for x in zip(*found)))
        group = w.mix(strings >> U64(8) & U64(0xFFFF)) % U64(groups)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        rows = [(int(group[at[0]]), strings[at].tobytes(), counts[at].tobytes()) for at in np.split(order, cuts)]
        which, asked, n = zip(*rows)
        block = pa.array([table.column("block")[0].as_py()] * len(rows), pa.int64())
        return pa.table({"group": pa.array(which, pa.int64()), "block": block, "strings": asked, "counts": n})

    return ask


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 1/2, by Stirling's series above 8."""
    shift = np.zeros_like(x)
    x = x.copy()
    for _ in range(8):
        small = x < 8
        shift[small] -= np.log(x[small])
        x[small] += 1
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def _log_kt(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any sequence with these counts."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1.0) - np.log(np.pi)


class _Levels:
    """Nodes of some depths, deepest first: a key without its last byte is its parent's.

    `total` is what the highest nodes' whole subtrees make of the training text.
    """

    def __init__(self, keys: np.ndarray, zero: np.ndarray, one: np.ndarray, steps: int, total: np.ndarray | None = None):
        own = _log_kt(zero, one)
        self.levels = [(zero, one, np.ones(len(own)) if total is None else np.exp(own - np.log(2) - total), None)]
        total = own if total is None else total
        for _ in range(steps):
            keys = keys >> U64(8)
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            children = np.diff(np.append(first, len(keys)))
            keys, zero, one = keys[first], np.add.reduceat(zero, first), np.add.reduceat(one, first)
            own = _log_kt(zero, one)
            total = np.logaddexp(own, np.add.reduceat(total, first)) - np.log(2)
            self.levels.append((zero, one, np.exp(own - np.log(2) - total), children))
        self.keys, self.total = keys, total

    def mix(self, mixed: np.ndarray, left: np.ndarray, value: np.ndarray, last: int = 0) -> tuple[np.ndarray, ...]:
        """Mix the estimates from the highest nodes down to level `last`.

        `mixed` is the sum so far, `left` the weight of what is deeper, `value`
        the probability of a one if the path ended here, as it does where the
        training text never was.
        """
        for level in range(len(self.levels) - 1, last - 1, -1):
            zero, one, weight, children = self.levels[level]
            estimate = (one + 0.5) / (zero + one + 1)
            value = np.where(zero + one > 0, mixed + left * estimate, value)
            mixed, left = mixed + left * weight * estimate, left * (1 - weight)
            if level > last or last:
                mixed, left, value = (np.repeat(x, children) for x in (mixed, left, value))
        return mixed, left, value


def _decisions(strings: np.ndarray, counts: np.ndarray):
    """For each of the eight decisions: order of the strings, their runs with one
    deepest context, the next bit, and the subtrees' levels."""
    symbol = strings & U64(255)
    near = (strings >> U64(8) & U64(255)) << U64(8) | (strings >> U64(16) & U64(255))
    far = U64(0)
    for d in range(3, DEPTH + 1):
        far = far << U64(8) | (strings >> U64(8 * d) & U64(255))
    for bit in range(8):
        decided = (symbol >> U64(8 - bit)) | U64(1 << bit)
        keys = (near << U64(8) | decided) << U64(8 * (DEPTH - 2)) | far
        order = np.argsort(keys, kind="stable")
        keys, one = keys[order], (symbol >> U64(7 - bit) & U64(1)).astype(bool)[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        n = counts[order]
        ones = np.add.reduceat(np.where(one, n, 0), first)
        levels = _Levels(keys[first], np.add.reduceat(n, first) - ones, ones, DEPTH - 2)
        yield order, np.diff(np.append(first, len(keys))), one, levels


def _asked(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """A group's strings block by block, and all of them once with their counts."""
    parts = [np.frombuffer(x, U64) for x in table.column("strings").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist()])
    return parts, *_distinct(np.concatenate(parts), counts)


def _summary(table: pa.Table) -> pa.Table:
    """The highest nodes of a group's subtrees: key, zeros, ones and total."""
    _, strings, counts = _asked(table)
    out = []
    for *_, levels in _decisions(strings, counts):
        zero, one = levels.levels[-1][:2]
        out.append((levels.keys, zero, one, levels.total))
    return pa.table({name: [np.concatenate(x).tobytes()] for name, x in zip(("keys", "zero", "one", "total"), zip(*out))})


def _top(rows: list) -> tuple[np.ndarray, ...]:
    """Mix the nodes above the subtrees: key of each subtree's highest node, then
    the weighted sum, the weight left and the value that reach it."""
    keys, zero, one, total = (
        np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        for name, kind in (("keys", U64), ("zero", np.int64), ("one", np.int64), ("total", np.float64))
    )
    turned = (keys & U64(255)) << U64(16) | keys >> U64(8)
    order = np.argsort(turned)
    levels = _Levels(turned[order], zero[order], one[order], 2, total[order])
    n = len(levels.keys)
    mixed = levels.mix(np.zeros(n), np.ones(n), np.full(n, 0.5), last=1)
    back = np.argsort(keys[order])
    return keys[order][back], *(x[back] for x in mixed)


def _answer(shared):
    """Log10 probability of each string's last byte, for every block that asked."""

    def answer(table: pa.Table) -> pa.Table:
        parts, strings, counts = _asked(table)
        keys, *above = shared.value
        total = np.zeros(len(strings))
        for order, runs, one, levels in _decisions(strings, counts):
            at = np.searchsorted(keys, levels.keys)
            value = np.repeat(levels.mix(*(x[at] for x in above))[2], runs)
            total[order] += np.log10(np.where(one, value, 1 - value))
        total = total.astype(np.float32)
        answers = [total[np.searchsorted(strings, part)].tobytes() for part in parts]
        return pa.table({"block": table.column("block"), "strings": table.column("strings"), "answers": answers})

    return answer


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Log10 probability of each text of a block."""
    join = lambda name, kind: np.frombuffer(b"".join(answers.column(name).to_pylist()), kind)
    known = Lookup(join("strings", U64), join("answers", np.float32))
    out = []
    for chunk in texts.column("text").chunks:
        for part in w.slices(chunk, SLICE_BYTES):
            strings, starts = _strings(part, DEPTH)
            out.append(np.add.reduceat(known.get(strings)[0].astype(np.float64), starts[:-1]))
    return pa.table({"key": texts.column("key"), "score": np.concatenate(out)})


def text_key(text: str = "text") -> Column:
    """What tells texts apart in the result of `log10_probabilities`."""
    return F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")))


def log10_probabilities(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Log10 probability of every distinct text: (key, score), `key` as `text_key` gives it.

    The model learns from the rows where `training` holds, each copy counted.
    NULL texts count as empty.  Without any training text, every decision is
    even.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.groupBy(text_key(text).alias("key")).agg(F.first(content).alias("text"), F.count_if(training).alias("n"))
    path = new_work_dir(spark, "texts")
    texts.write.parquet(path)
    texts = spark.read.schema("key string, text string, n long").parquet(path)
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    if size is None:
        return texts.select("key", F.lit(0.0).alias("score"))
    blocks = size // BLOCK_BYTES + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    asked = texts.groupBy("block").applyInArrow(_ask(4 * blocks), "group long, block long, strings binary, counts binary")
    asked = materialize(asked)
    summary = asked.groupBy("group").applyInArrow(_summary, "keys binary, zero binary, one binary, total binary")
    shared = spark.sparkContext.broadcast(_top(summary.collect()))
    answers = asked.groupBy("group").applyInArrow(_answer(shared), "block long, strings binary, answers binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score, "key string, score double")
