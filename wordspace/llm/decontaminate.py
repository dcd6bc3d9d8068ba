"""Benchmark passages in documents, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds.
Where there are any, the longest common run of words is marked in both, then
the longest among the words still free, and so on, with rolling (Karp-Rabin)
hashes to find each.  Tiles may stand in any order, so reordered passages
count in full.  A document is contaminated if tiles cover enough of an item.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.llm import words as w

#: Words in a seed, which is also the shortest tile.
SEED_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Benchmark text sent to tasks at a time.  A larger benchmark is split by item
#: into parts of about this size, each with a pass of its own over the text.
PART_BYTES = 32 << 20

_INVERSE = w.U64(pow(int(w.powers(2)[1]), -1, 2**64))
HIT = "array<struct<item_id: long, coverage: double, tiles: int, longest: int>>"


def _rolling(tokens: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hash of every run of n tokens."""
    sums = np.concatenate([np.zeros(1, w.U64), np.cumsum(tokens * w.powers(len(tokens)))])
    back = np.full(len(tokens) - n + 1, _INVERSE)
    back[0] = 1
    return (sums[n:] - sums[:-n]) * np.multiply.accumulate(back)


def _matches(text: np.ndarray, item: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Places (in text, in item) of equal runs of n free tokens; free ones are not 0."""
    if n > min(len(text), len(item)):
        return []
    free = lambda t: np.convolve(t == 0, np.ones(n, int), "valid") == 0
    a, b = _rolling(text, n), _rolling(item, n)
    a[~free(text)] = 0
    places: dict[int, list[int]] = {}
    for at in np.flatnonzero(free(item)):
        places.setdefault(int(b[at]), []).append(int(at))
    hits = np.flatnonzero(np.isin(a, np.fromiter(places, w.U64, len(places))) & free(text))
    return [
        (int(at), to) for at in hits for to in places[int(a[at])] if np.array_equal(text[at : at + n], item[to : to + n])
    ]


def tiles(text: np.ndarray, item: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two token arrays: (place in text, place in item, length)."""
    text, item, found = text.copy(), item.copy(), []
    high = min(len(text), len(item))
    while True:
        # If runs of n match, so do shorter ones: halve the range to find the longest.
        low = shortest - 1
        matches: list[tuple[int, int]] = []
        while low < high:
            middle = (low + high + 1) // 2
            some = _matches(text, item, middle)
            if some:
                low, matches = middle, some
            else:
                high = middle - 1
        if not matches:
            return found
        for at, to in matches:
            if text[at : at + low].all() and item[to : to + low].all():
                found.append((at, to, low))
                text[at : at + low] = 0
                item[to : to + low] = 0


def _hits(ids: list[int], items: list[np.ndarray], coverage: float):
    """A function of texts that gives each one's covered items."""
    joined = np.concatenate([np.zeros(0, w.U64), *items])
    owner = np.repeat(np.arange(len(items)), [len(x) for x in items])
    first, seeds = w.windows(w.Words(owner, joined, owner, owner, len(items)), SEED_WORDS)
    pairs = np.unique(np.stack([seeds, owner[first].astype(w.U64)], 1), axis=0)
    known, of = np.ascontiguousarray(pairs[:, 0]), pairs[:, 1].astype(np.int64)

    def look(texts: pa.Array) -> list[list[dict]]:
        found = w.words(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(known):
            return out
        at, seed = w.windows(found, SEED_WORDS)
        hit = known[np.minimum(np.searchsorted(known, seed), len(known) - 1)] == seed
        at, seed = at[hit], seed[hit]
        bounds = np.flatnonzero(np.diff(found.text[at], prepend=-1, append=len(texts)))
        for a, b in zip(bounds[:-1], bounds[1:]):
            # Only words within seeds can be in a tile; a 0 stands for each gap.
            covered = np.unique((at[a:b, None] + np.arange(SEED_WORDS)).ravel())
            gaps = np.flatnonzero(np.diff(covered) > 1) + 1
            text = np.insert(found.hash[covered], gaps, w.U64(0))
            left, right = np.searchsorted(known, seed[a:b]), np.searchsorted(known, seed[a:b], "right")
            for i in sorted({int(x) for lo, hi in set(zip(left, right)) for x in of[lo:hi]}):
                lengths = [n for _, _, n in tiles(text, items[i])]
                share = sum(lengths) / len(items[i])
                if share >= coverage:
                    row = {"item_id": ids[i], "coverage": share, "tiles": len(lengths), "longest": max(lengths)}
                    out[found.text[at[a]]].append(row)
        return out

    return look


def _column(look):
    kind = pa.list_(
        pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()), ("longest", pa.int32())])
    )

    @F.arrow_udf(HIT)
    def tiled(texts: pa.Array) -> pa.Array:
        return pa.array([hits for piece in w.slices(texts) for hits in look(piece)], kind)

    return tiled


def covered_items(
    benchmark: DataFrame, text: str = "text", coverage: float = COVERAGE, part_bytes: int = PART_BYTES
) -> Column:
    """The benchmark items (`item_id`, `text`) that a document's text holds.

    An array of (item_id, coverage, tiles, longest): the share of the item's
    words in tiles, their number, and the longest one's words; empty for clean
    texts and for NULL.  Case (A-Z) and white space do not matter.  Items with
    fewer than five words are too short to prove anything and never match.
    Repeated items are reported once each; items without id have a NULL one.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // part_bytes) + 1
    columns = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        found = w.words(pa.array([r["text"] for r in rows], pa.string()))
        bounds = found.bounds
        look = _hits([r["item_id"] for r in rows], [found.hash[a:b] for a, b in zip(bounds[:-1], bounds[1:])], coverage)
        columns.append(_column(look)(F.col(text).cast("string")))
    return reduce(lambda a, b: F.concat(a, b), columns)
