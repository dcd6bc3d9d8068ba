"""URL allow and block lists held in a cascade of Bloom filters.

A rule names a host, for itself and its subdomains, and the beginning of a
path.  The keys a URL can match are few: its host's endings with its path's
beginnings, of the sizes that rules have.  A first Bloom filter holds the
listed keys.  Over all keys of the corpus, the unlisted ones that pass it by
mistake go into a second filter, the listed ones that pass that by mistake
into a third, and so on until no mistake is left.  The first level that a key
does not pass then tells exactly whether it is listed, with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordspace.llm.words import U64, mix

#: Bits for each key in a level; hashes for each key.
BITS, HASHES = 12, 6
#: Rules in one cascade.  A longer list is held in several, looked up in turn.
CASCADE_RULES = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Cascade:
    """Levels of Bloom filters over 128-bit keys (two columns of 64 bits)."""

    levels: list[np.ndarray]

    @staticmethod
    def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.arange(HASHES, dtype=U64)[:, None]
        return mix(keys[:, 0] + U64(level) + step * (keys[:, 1] | U64(1))) % U64(size)

    @classmethod
    def _passes(cls, keys: np.ndarray, level: int, filled: np.ndarray) -> np.ndarray:
        at = cls._bits(keys, level, 8 * len(filled))
        return (filled[at >> U64(3)] >> (at & U64(7)).astype(np.uint8) & 1).all(axis=0)

    def add_level(self, keys: np.ndarray) -> None:
        filled = np.zeros(8 * (len(keys) * BITS // 8 + 8), np.uint8)
        filled[self._bits(keys, len(self.levels), len(filled))] = 1
        self.levels.append(np.packbits(filled, bitorder="little"))

    def complete(self, listed: np.ndarray, mistaken: np.ndarray) -> None:
        """Add levels until listed keys and the first level's mistakes are told apart."""
        inside, outside = mistaken, listed
        while len(inside):
            self.add_level(inside)
            inside, outside = outside[self._passes(outside, len(self.levels) - 1, self.levels[-1])], inside

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether keys of the corpus are listed: the number of levels passed in a row is odd."""
        passed = np.zeros(len(keys), np.int64)
        still = np.arange(len(keys))
        for level, filled in enumerate(self.levels):
            still = still[self._passes(keys[still], level, filled)]
            passed[still] += 1
        return passed % 2 == 1


def host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Every key that a rule could have for this URL, longest first."""
    parts = F.size(F.split(host, r"\."))
    hosts = F.array(*(F.when(parts >= n, F.substring_index(host, ".", -n)) for n in labels))
    paths = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths))
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    longest = F.array_sort(F.transform(F.array_compact(pairs), lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k"))))
    return F.transform(longest, lambda x: x["k"])


def _hashed(keys: Column) -> Column:
    return F.flatten(F.transform(keys, lambda k: F.array(F.xxhash64(k), F.xxhash64(k, F.lit(1)))))


def _pairs(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.int64).view(U64).reshape(-1, 2)


def _member(cascade: Cascade):
    @F.arrow_udf("array<boolean>")
    def member(hashes: pa.Array) -> pa.Array:
        found = cascade.contains(_pairs(hashes.flatten()))
        offsets = np.cumsum([0, *hashes.value_lengths().to_numpy(zero_copy_only=False)]) // 2
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found))

    return member


def _cascades(keys: DataFrame, rules: list[str]) -> list[Cascade]:
    """Cascades that tell the rules from all other keys of the corpus (hashes).

    The first level makes about one mistake in three hundred.  Should the
    corpus have more distinct mistakes than there are rules, the level is made
    larger, so what reaches the driver stays within the size of the rule list.
    """
    spark, out = keys.sparkSession, []
    for at in range(0, len(rules), CASCADE_RULES):
        part = spark.createDataFrame([(r,) for r in rules[at : at + CASCADE_RULES]], "rule string")
        hashed = part.select(_hashed(F.array("rule")).alias("h")).toPandas()["h"]
        listed = np.array(hashed.tolist(), np.int64).view(U64).reshape(-1, 2)
        known = {tuple(k) for k in listed.view(np.int64).tolist()}
        room = 1
        while True:
            cascade = Cascade([])
            padded = np.concatenate([listed] * room)
            cascade.add_level(padded)
            passing = keys.where(_member(cascade)("hashes")[0]).select(F.col("hashes")[0], F.col("hashes")[1]).distinct()
            limit = 2 * len(listed) + 1000
            found = [k for k in passing.limit(limit + 1).toPandas().itertuples(index=False, name=None)]
            if len(found) <= limit:
                break
            room *= 4
        mistaken = np.array([k for k in found if k not in known], np.int64).reshape(-1, 2).view(U64)
        cascade.complete(listed, mistaken)
        out.append(cascade)
    return out


def judge(pages: DataFrame, allow: list[str], block: list[str], url_column: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row.

    Rules are written host/path, such as `example.org/en/`.  One fits its host
    and all subdomains if the URL's path starts with the rule's; of several,
    the longest decides, and a rule on both lists blocks.  URLs that no rule
    fits are allowed and have no rule.  NULL and URLs without `://` have an
    empty host and path.  Columns of these four names are replaced.
    """
    written = lambda rules: {r.partition("/")[0].lower() + "/" + r.partition("/")[2] for r in rules}
    lists = {"block": sorted(written(block)), "allow": sorted(written(allow) - written(block))}
    split = [rule.partition("/") for rules in lists.values() for rule in rules]
    out = pages.withColumns({"host": host(F.col(url_column)), "path": path(F.col(url_column))})
    if not split:
        return out.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    labels = sorted({h.count(".") + 1 for h, _, _ in split})
    lengths = sorted({1 + len(p) for _, _, p in split})
    keys = _keys(F.col("host"), F.col("path"), labels, lengths)
    corpus = pages.select(url_column).withColumns({"host": host(F.col(url_column)), "path": path(F.col(url_column))})
    corpus = corpus.select(F.explode(keys).alias("key")).select(_hashed(F.array("key")).alias("hashes"))
    found = []
    out = out.withColumn("_keys", keys).withColumn("_hashes", _hashed(F.col("_keys")))
    for verdict, listed in lists.items():
        for cascade in _cascades(corpus, listed) if listed else []:
            name = f"_member{len(found)}"
            out = out.withColumn(name, _member(cascade)("_hashes"))
            found.append((verdict, name))
    first = [F.struct(F.array_position(F.col(n), True).alias("at"), F.lit(v).alias("verdict")) for v, n in found]
    best = F.array_min(F.filter(F.array(*first), lambda x: x["at"] > 0))
    return (
        out.withColumn("_best", best)
        .withColumn("rule", F.when(F.col("_best").isNotNull(), F.element_at("_keys", F.col("_best.at").cast("int"))))
        .withColumn("verdict", F.coalesce("_best.verdict", F.lit("allow")))
        .drop("_keys", "_hashes", "_best", *(n for _, n in found))
    )
