"""Training on planted topics, and get-or-train reuse."""

from __future__ import annotations

import os
import random

import pytest
from wordspace.plans import training as trainplans
from wordspace.sources import models

ROYAL = "king queen prince duke earl baron".split()
FRUIT = "apple pear plum fig lime grape".split()


def _planted(spark):
    rnd = random.Random(5)
    rows = [(i, [rnd.choice(ROYAL if i % 2 == 0 else FRUIT) for _ in range(12)]) for i in range(400)]
    rows += [(400, ["four"] * 4), (401, ["five"] * 5)]
    return spark.createDataFrame(rows, "doc_id long, tokens array<string>")


def _write_dump(path, n_pages):
    words = ROYAL + FRUIT
    rnd = random.Random(n_pages)
    pages = "".join(
        f"<page><title>P{i}</title><ns>0</ns><id>{i}</id><revision><id>{i}</id>"
        f"<text>{' '.join(rnd.choice(words) for _ in range(30))}</text></revision></page>\n"
        for i in range(1, n_pages + 1)
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(f"<mediawiki>\n{pages}</mediawiki>\n")


def _foreign_model(spark, folder, layout="mllib"):
    """A finished model as other applications leave it: without a marker of ours."""
    rows = [("", [0.1, -0.0]), ("a\nb", [1e-38, 3.0]), ("c", [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "word string, vector array<float>")
    models.save_vectors(vectors, folder, layout=layout)
    os.remove(f"{folder.removeprefix('file:')}/{models.MARKER}")
    return sorted(map(tuple, vectors.collect()))


def test_unfinished_or_unnamed_model_is_refused(spark, tmp_path, scratch):
    dump = str(tmp_path / "u-pages-articles.xml")
    _write_dump(dump, 10)
    folder = f"{scratch}/pagelimit7_iterations3"
    _foreign_model(spark, folder)
    os.remove(f"{folder.removeprefix('file:')}/data/_SUCCESS")
    with pytest.raises(FileNotFoundError, match="unfinished"):
        trainplans.import_model(spark, folder, dump, f"{scratch}/out")
    with pytest.raises(ValueError, match="named"):
        trainplans.import_model(spark, scratch, dump, f"{scratch}/out")
    assert not os.path.exists(f"{scratch.removeprefix('file:')}/out")
