"""The stored page table: Parquet with a declared schema, and ingest-once.

A dump is converted once and kept as Parquet; later runs read the Parquet.
A stored copy is reused only when it was finished and was made from the
same source files, identified by (path, size, modification time).  Each
conversion writes into a fresh folder and then a small completion marker
naming it; the marker is written last, so a run stopped half-way leaves no
marker and its folder is simply never used.  Nothing is overwritten.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.schemas import PAGE_SCHEMA
from wordspace.sources import dump as dumpsrc
from wordspace.sources import fs

MARKER = "_COMPLETE.json"


def conform(pages: DataFrame) -> DataFrame:
    """Select and cast the declared page columns."""
    return pages.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAGE_SCHEMA.fields])


def write_pages(pages: DataFrame, path: str) -> None:
    """Store every row as Parquet; fails if `path` exists, leaving it untouched."""
    spark = pages.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"page table target already exists: {path}")
    conform(pages).write.mode("errorifexists").parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored page table with the declared schema, never inferring one.

    Declared fields the files lack read as NULL; extra columns are dropped.
    """
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def source_fingerprint(spark: SparkSession, path: str) -> dict:
    """Identity of the source files: sorted (path, size, modification time)."""
    files = fs.list_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no dump files at {path}")
    listing = [{"path": p, "size": s, "mtime": m} for p, s, m in files]
    digest = hashlib.sha256(json.dumps(listing, sort_keys=True).encode("utf-8")).hexdigest()[:20]
    return {"files": listing, "digest": digest}


def finished_folder(spark: SparkSession, slot: str, expect: dict) -> str | None:
    """The data folder named by `slot`'s marker when it matches `expect`."""
    for marker in fs.read_markers(spark, f"{slot}/{MARKER}"):
        data = f"{slot}/{marker.get('data')}"
        if all(marker.get(k) == v for k, v in expect.items()) and fs.exists(spark, data):
            return data
    return None


def mark_finished(spark: SparkSession, slot: str, data_name: str, payload: dict) -> None:
    """Write the completion marker (last step of a conversion or training).

    A marker left by an earlier finished run for another source under the
    same slot is never overwritten: slots are keyed by fingerprint.
    """
    body = dict(payload)
    body["data"] = data_name
    fs.write_marker(spark, f"{slot}/{MARKER}", body)


def load_pages(spark: SparkSession, dump_path: str, out_dir: str) -> DataFrame:
    """The stored page table for a dump, converting the dump only when needed.

    On reuse the XML is not read at all.  A changed dump (other size or
    modification time) has another fingerprint and is converted again.
    """
    source = source_fingerprint(spark, dump_path)
    slot = f"{out_dir.rstrip('/')}/pages/{source['digest']}"
    expect = {"source": source["files"]}
    done = finished_folder(spark, slot, expect)
    if done is not None:
        return read_pages(spark, done)
    data_name = f"run-{uuid.uuid4().hex[:12]}"
    write_pages(dumpsrc.read_dump(spark, dump_path), f"{slot}/{data_name}")
    mark_finished(spark, slot, data_name, expect)
    return read_pages(spark, f"{slot}/{data_name}")


QUARANTINE_DDL = "file_name string, page_no bigint, fragment string"


def ingest_dump(spark: SparkSession, dump_path: str, target: str) -> DataFrame:
    """Convert a whole dump into a stored page table under `target` (must not exist).

    Every page element becomes a row of `<target>/pages`, before any filter
    or limit; unreadable page elements are also listed, with file and
    position, in `<target>/quarantine`.  The dump is parsed once: the list is
    made from the stored pages, which keep their places in further columns.
    The completion marker is written last.  Returns the page table read back.
    """
    if fs.exists(spark, target):
        raise FileExistsError(f"ingest target already exists: {target}")
    source = source_fingerprint(spark, dump_path)
    dumpsrc.read_placed_pages(spark, dump_path).write.mode("errorifexists").parquet(f"{target}/pages")
    placed = spark.read.parquet(f"{target}/pages")
    dumpsrc.quarantined(placed).write.mode("errorifexists").parquet(f"{target}/quarantine")
    mark_finished(spark, target, "pages", {"source": source["files"]})
    return read_pages(spark, f"{target}/pages")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The unreadable page elements listed by `ingest_dump`."""
    return spark.read.schema(QUARANTINE_DDL).parquet(f"{target}/quarantine")
