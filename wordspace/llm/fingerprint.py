"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

A sketch has three tables of cells.  Each distinct paragraph's digest is added
(by exclusive or) to one cell of each table, so subtracting two texts' sketches
cancels what they share.  Cells then left with one digest, which its checksum
shows, are peeled: the digest is noted and taken out of its other cells, until
all are empty and every differing paragraph is known.  If some remain, larger
sketches are tried.  Long texts get a sketch for each stratum of their digests,
so tables stay small and no paragraph is left out.  Everything is built-in
column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Digest bits: 3 x 8 for the cells, 20 for the strata, 20 checksum.
PLACE_BITS, STRATUM_AT, CHECK_AT = 8, 24, 44
#: Cells of a table (as powers of two): of the printed fingerprint, and of the
#: sketches that are compared, one after the other until one can be peeled.
PRINTED, TRIED = 1, (4, 5, 6, 8)
#: Digests of two texts that are compared in one stratum, on average at most.
COMPARED = 20
ROUNDS = 8
#: Rows in one range when documents are put in order.
RANGE_ROWS = 20_000
#: Paragraphs end with a line or a sentence.
PARAGRAPH_END = r"\n|(?<=[.!?]) "


def digests(text: Column) -> Column:
    """Checksummed digests of a text's distinct paragraphs; none for NULL or blank ones."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    low = F.transform(parts, lambda p: F.xxhash64(p).bitwiseAND((1 << CHECK_AT) - 1))
    return F.array_distinct(F.transform(low, lambda d: d.bitwiseOR(F.shiftleft(_check(d), CHECK_AT))))


def _check(low: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(low), CHECK_AT)


def _place(digest: Column, table: int, bits: int) -> Column:
    """The cell of one of the three tables that a digest belongs to."""
    return F.shiftright(digest, table * PLACE_BITS).bitwiseAND((1 << bits) - 1)


def _xor(digests_: Column, start: Column) -> Column:
    return F.aggregate(digests_, start, lambda a, b: a.bitwiseXOR(b))


def _toggled(cells: Column, digests_: Column, table: int, bits: int) -> Column:
    """A table's cells after adding digests, or taking them out again."""
    return F.transform(cells, lambda v, i: _xor(F.filter(digests_, lambda d: _place(d, table, bits) == i), v))


def sketch(digests_: Column, bits: int) -> Column:
    """Three tables of cells for a set of digests; a cell is all its digests' exclusive or."""
    empty = F.array_repeat(F.lit(0).cast("long"), 1 << bits)
    return F.array(*(_toggled(empty, digests_, table, bits) for table in range(3)))


def _peeled(cells: Column, bits: int) -> Column:
    """Number of digests in a difference of sketches; NULL if it can't be peeled."""
    low = (1 << CHECK_AT) - 1

    def single(table: int):
        def checked(value: Column, cell: Column) -> Column:
            fits = F.shiftrightunsigned(value, CHECK_AT) == _check(value.bitwiseAND(low))
            return F.when((value != 0) & (_place(value, table, bits) == cell) & fits, value)

        return checked

    def peel(state: Column, _: Column) -> Column:
        alone = F.concat(*(F.transform(state["cells"][table], single(table)) for table in range(3)))
        alone = F.array_distinct(F.array_compact(alone))

        def taken(found: Column) -> Column:
            left = F.array(*(_toggled(state["cells"][table], found, table, bits) for table in range(3)))
            changed = F.struct(left.alias("cells"), (state["n"] + F.size(found)).alias("n"))
            return F.when(F.size(found) > 0, changed).otherwise(state)

        # A one-element array binds the digests found, so that they are computed once.
        return F.transform(F.array(alone), taken)[0]

    start = F.struct(cells.alias("cells"), F.lit(0).alias("n"))
    empty = lambda state: F.forall(F.flatten(state["cells"]), lambda v: v == 0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda state: F.when(empty(state), state["n"]))


def _subtracted(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda s, t: F.zip_with(s, t, lambda p, q: p.bitwiseXOR(q)))


def _strata(a: Column, b: Column) -> Column:
    """All digests of two texts, dealt by their own bits into strata of about COMPARED or fewer."""
    total = F.greatest(F.size(a) + F.size(b), F.lit(1))
    halvings = F.greatest(F.lit(0), F.ceil(F.log2(total / F.lit(COMPARED)))).cast("int")
    bits = F.transform(F.array_repeat(F.lit(STRATUM_AT), halvings), lambda first, i: first + i)

    def halved(strata: Column, bit: Column) -> Column:
        def half(x: Column, side: int) -> Column:
            inside = lambda d: F.call_function("shiftright", d, bit).bitwiseAND(1) == side
            return F.struct(F.filter(x["a"], inside).alias("a"), F.filter(x["b"], inside).alias("b"))

        return F.flatten(F.transform(strata, lambda x: F.array(half(x, 0), half(x, 1))))

    return F.aggregate(bits, F.array(F.struct(a.alias("a"), b.alias("b"))), halved)


def _differing(x: Column) -> Column:
    """Number of digests in a stratum that only one of the texts has."""
    peeled = [_peeled(_subtracted(sketch(x["a"], bits), sketch(x["b"], bits)), bits) for bits in TRIED]
    # Digests that share their cells in all three tables can't be peeled at any size.
    listed = F.size(F.array_except(x["a"], x["b"])) + F.size(F.array_except(x["b"], x["a"]))
    return F.coalesce(*peeled, listed)


def likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs of two texts' digests over all of theirs, from 0 to 1.

    Two texts without paragraphs are alike (1).
    """
    total = F.size(a) + F.size(b)
    differing = F.aggregate(F.transform(_strata(a, b), _differing), F.lit(0), lambda n, d: n + d)
    # A one-element array binds the number, so that it is computed once.
    share = F.transform(F.array(differing), lambda d: (total - d) / (total + d))[0]
    return F.when(F.array_sort(a) == F.array_sort(b), 1.0).otherwise(share)


def printed(digests_: Column) -> Column:
    """A short fingerprint: the cells of a small sketch in hexadecimal."""
    return F.array_join(F.transform(F.flatten(sketch(digests_, PRINTED)), lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def with_next(docs: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Add `next_<column>` from the document with the next lower id; the last one gets the first's.

    Documents are split into ranges of ids and each range is ordered by itself;
    the first document of a range also visits the range above it, whose last
    document it follows.  NULL ids come last; equal ids are ordered by the columns.
    """
    key = F.coalesce(F.col(id_column), F.lit(-(2**63)).cast("long"))
    docs = docs.withColumn("_key", key)
    rows = docs.count()
    ranges = max(1, min(rows // RANGE_ROWS, 10_000))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted({int(b) for b in docs.agg(F.percentile_approx("_key", shares, 100 * ranges)).first()[0] or []}) if shares else []
    # Two steps of comparisons find the range: first among every so many bounds.
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)] or [[]]
    below = lambda values: F.size(F.filter(F.lit(values).cast("array<long>") if values else F.array().cast("array<long>"), lambda b: b < F.col("_key")))
    group = F.greatest(below([g[0] for g in groups[1:]]), F.lit(0))
    fine = reduce(lambda rest, i: F.when(group == i, i * step + below(groups[i])).otherwise(rest), range(1, len(groups)), below(groups[0]))
    docs = docs.withColumn("_range", fine)
    first = docs.groupBy("_range").agg(F.max("_key").alias("_key")).orderBy("_range").collect()
    visits = [(b["_key"], a["_range"]) for a, b in zip(first, [first[-1], *first[:-1]])] if first else []
    visits = docs.sparkSession.createDataFrame(visits, "_key long, _visits int")
    both = F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("visit")), F.struct(F.col("_visits").alias("at"), F.lit(1).alias("visit")))
    docs = docs.join(F.broadcast(visits), "_key", "left").withColumn("_in", F.explode(both)).where("_in.at IS NOT NULL")
    order = W.partitionBy("_in.at").orderBy("_in.visit", F.desc("_key"), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return docs.withColumns(following).where("_in.visit = 0").drop("_key", "_range", "_visits", "_in")
