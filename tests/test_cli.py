"""The command-line modes, run in-process on a small made-up dump."""

from __future__ import annotations

import pytest

from tests.test_training import _write_dump
from wordspace import cli


def test_modes(spark, tmp_path, scratch):
    dump = str(tmp_path / "c-pages-articles.xml")
    _write_dump(dump, 30)
    out = f"{scratch}/out"
    cli.main(["train-only", "--dump", dump, "--page-limit", "20", "--iterations", "2", "--out-dir", out], spark)
    words = spark.createDataFrame([(1, "king"), (2, "nope")], "query_id long, word string")
    words.write.parquet(str(tmp_path / "words"))
    cli.main(
        ["synonym", "--dump", dump, "--page-limit", "20", "--iterations", "2", "--out-dir", out,
         "--queries", str(tmp_path / "words"), "--output", f"{scratch}/syn"],
        spark,
    )
    rows = spark.read.parquet(f"{scratch}/syn").collect()
    assert sorted({(r.query_id, r.status) for r in rows}) == [(1, "ok"), (2, "not_found")]
    assert len([r for r in rows if r.query_id == 1]) == 5


def test_bad_arguments():
    with pytest.raises(SystemExit):
        cli.parse_args(["synonym", "--dump", "x", "--page-limit", "3"])
    with pytest.raises(SystemExit):
        cli.parse_args(["train-only", "--dump", "x", "--page-limit", "-1"])
