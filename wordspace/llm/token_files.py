"""Document lengths of flat token files, which have no index.

A token file is a plain run of fixed-width token ids, with an end-of-document
id after each document.  Files are read in blocks, each searched for that id
as one vector.  Where a document began before its block, its start comes from
a prefix scan over the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from wordspace.session import materialize

#: Tokens in a block.
BLOCK_TOKENS = 2 << 20


def _search(end_id: int, kind: str, block_tokens: int):
    width = np.dtype(kind).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, block in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                first = block * block_tokens
                n = min(block_tokens, size // width - first)
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(n * width, first * width), kind)
                ends = np.flatnonzero(tokens == end_id) + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([first + n]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "stop", "ends"],
                )

    return search


def document_lengths(
    spark: SparkSession, path: str, end_id: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """(file, document, start, n_tokens) of every document in the files under `path`.

    Documents are numbered from 0 in each file; `start` is the first token's
    place and `n_tokens` leaves out the separator.  `kind` is a NumPy type
    string.  Tokens after the last separator are a document that was cut off;
    an empty file has none.  A file whose size isn't a whole number of tokens
    is an error.  Executors must reach the files by a URI that PyArrow can open.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("length").alias("size"))
    torn = files.where(F.col("size") % width != 0).select("file").first()
    if torn:
        raise ValueError(f"{torn['file']} does not hold whole tokens of {width} bytes")
    blocks = files.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / (width * block_tokens))))
    )
    scanned = materialize(
        blocks.repartition("file", "block").mapInArrow(
            _search(end_id, kind, block_tokens), "file string, block long, stop long, ends array<long>"
        )
    )
    # One small row for each block: what stands before it in its file.
    before = W.partitionBy("file").orderBy("block")
    earlier = before.rowsBetween(W.unboundedPreceding, -1)
    found = F.size("ends")
    scan = scanned.select("file", "block", "stop", found.alias("n"), F.element_at("ends", F.when(found > 0, -1)).alias("last"))
    scan = scan.select(
        "file",
        "block",
        F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("number"),
        F.lead("block").over(before).isNull().alias("final"),
    )
    joined = scanned.join(scan, ["file", "block"])
    tail = F.when(F.col("final"), F.array("stop")).otherwise(F.array().cast("array<long>"))
    ended = joined.select(
        "file",
        "number",
        F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)).alias("starts"),
        F.concat("ends", tail).alias("stops"),
        F.size("ends").alias("whole"),
    )
    documents = ended.select("file", "number", "starts", "whole", F.posexplode("stops").alias("i", "stop"))
    return documents.select(
        "file",
        (F.col("number") + F.col("i")).alias("document"),
        F.col("starts")[F.col("i")].alias("start"),
        (F.col("stop") - F.col("starts")[F.col("i")]).alias("n_tokens"),
    ).where((F.col("i") < F.col("whole")) | (F.col("n_tokens") > 0))
