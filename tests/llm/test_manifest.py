"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from wordspace.llm import manifest
from wordspace.llm.queries import verified_documents


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """(root, digests beside each leaf's path in order)."""
    nodes, under, beside = leaves, [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for x in run:
                for leaf in under[x]:
                    beside[leaf] += "".join(nodes[y] for y in run if y != x)
        nodes, under = (
            [_sha("".join(nodes[x] for x in run)) for run in runs],
            [[leaf for x in run for leaf in under[x]] for run in runs],
        )
    return nodes[0], beside


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _expected(rows):
    """(subroot, root, digest of the path) by (id, leaf) of rows (id, source, leaf)."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (row[0] is not None, row[0] or 0, row[2]))
        trees[name] = _tree([row[2] for row in groups[name]])
    root, above = _tree([trees[name][0] for name in names])
    return {
        (row[0], row[2]): (trees[name][0], root, _sha(beside + above[names.index(name)]))
        for name in names
        for row, beside in zip(groups[name], trees[name][1])
    }


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 33, 2, 1, 1], [3] * 18])
def test_trees_of_all_shapes(spark, sizes):
    names = [None, "é", "z", "", "~", *(f"s{i}" for i in range(20))]
    rows = [(i, names[s], _sha(f"{s} {i}")) for s, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "at long, hash string, leaf string").repartition(5)
    found = manifest.with_proofs(table, tree="hash", order="at")
    assert found.columns == ["at", "hash", "leaf", "subroot", "root", "path"]
    found = found.withColumn("proof", manifest.proof_digest(F.col("path")))
    found = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert {(r["at"], r.leaf): (r.subroot, r.root, r.proof) for r in found} == _expected(rows)
    assert len(found) == len(rows) and all(r.folded == r.root for r in found)


def test_repeated_rows_and_empty_table(spark):
    rows = [(None, "a", _sha("x")), (None, "a", _sha("x")), (5, "a", _sha("y")), (5, "a", _sha("w"))]
    table = spark.createDataFrame(rows, "id long, source string, leaf string")
    found = manifest.with_proofs(table, "source", "id").collect()
    assert len(found) == 4 and {r.root for r in found} == {_tree([_tree(sorted([_sha("x")] * 2) + sorted([_sha("y"), _sha("w")]))[0]])[0]}
    assert manifest.with_proofs(table.limit(0), "source", "id").count() == 0


def test_altered_documents_are_found(spark, scratch):
    # Made-up documents; texts without capitals stay as they are.
    rows = [(i, f"s{i % 3}", None if i % 7 else "en", i, (None, "", "Ab é", "ab")[i % 4]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in verified_documents(spark, scratch).collect()}
    expected = _expected([(r[0], r[1], _sha("".join(map(_field, r)))) for r in rows])
    for row in rows:
        r = found[row[0]]
        assert (r.subroot, r.root, r.proof_sha256) == expected[r.doc_id, r.leaf]
        altered = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] == "Ab é"
        assert r.verified != altered and (r.folded_root == r.root) == r.verified
    assert not all(r.verified for r in found.values())
