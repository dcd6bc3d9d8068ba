"""Small file-system helpers over Hadoop's FileSystem API.

They work on every file system Spark supports (local, HDFS, object stores),
unlike checks with the driver's local disk.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath, jpath.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _path(spark, path)
    return bool(fs.exists(jpath))


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document in one step; fails if the file exists.

    The content goes to a hidden file first, which then gets its name, so a
    writer that is stopped never leaves an empty or cut-off document there.
    """
    jpath, fs = _path(spark, path)
    draft, _ = _path(spark, f"{jpath.getParent()}/.{jpath.getName()}-{uuid.uuid4().hex[:12]}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath) or not fs.rename(draft, jpath):
        fs.delete(draft, False)
        raise FileExistsError(f"already exists: {path}")


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a completion marker; beside one that is there already but dead, under a name of its own."""
    stem, dot, ending = path.rpartition(".")
    write_json(spark, f"{stem}-{uuid.uuid4().hex[:12]}{dot}{ending}" if exists(spark, path) else path, payload)


def read_markers(spark: SparkSession, path: str) -> list[dict]:
    """All readable markers written for `path`; empty and cut-off files are passed over."""
    stem, dot, ending = path.rpartition(".")
    jpath, fs = _path(spark, f"{stem}*{dot}{ending}")
    found = [read_json(spark, status.getPath().toString()) for status in fs.globStatus(jpath) or []]
    return [marker for marker in found if marker]


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document, or None when it does not exist or is not whole."""
    jpath, fs = _path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    try:
        return json.loads("\n".join(lines))
    except json.JSONDecodeError:
        return None


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under `path` or a glob.

    Hidden files (names starting with "_" or ".") are skipped, as Spark's
    file sources skip them.
    """
    jpath, fs = _path(spark, path)
    statuses = fs.globStatus(jpath)
    out: list[tuple[str, int, int]] = []
    if statuses is None:
        return out
    stack = list(statuses)
    while stack:
        st = stack.pop()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if st.isDirectory():
            stack.extend(fs.listStatus(st.getPath()))
        else:
            out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def tail(spark: SparkSession, path: str, size: int, n: int = 16) -> bytes:
    """The last `n` bytes of a file of `size` bytes (fewer if it is shorter)."""
    n = min(n, size)
    if n <= 0:
        return b""
    jpath, fs = _path(spark, path)
    stream = fs.open(jpath)
    try:
        stream.seek(size - n)
        out = bytearray()
        for _ in range(n):
            b = stream.read()
            if b < 0:
                break
            out.append(b)
    finally:
        stream.close()
    return bytes(out)
