"""Word-vector model folders.

Two layouts are read: the current Spark ML one (metadata of class
org.apache.spark.ml.feature.Word2VecModel) and the older RDD-based MLlib
one (org.apache.spark.mllib.feature.Word2VecModel).  Both keep the vectors
as Parquet rows (word string, vector array<float>) under `data/`, so
queries read them straight into a DataFrame on the executors; the model
never has to pass through the driver.

A folder counts only with its completion marker, written last.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordspace.schemas import VECTORS_SCHEMA
from wordspace.sources import fs

MARKER = "_COMPLETE.json"
ML_CLASS = "org.apache.spark.ml.feature.Word2VecModel"
MLLIB_CLASS = "org.apache.spark.mllib.feature.Word2VecModel"


def word_vectors(model: Word2VecModel) -> DataFrame:
    """A fitted model's vectors as (word, vector array<float>), one row per word."""
    return model.getVectors().select(
        "word", vector_to_array(F.col("vector"), "float32").alias("vector")
    )


def _ensure_new(spark: SparkSession, path: str) -> None:
    if fs.exists(spark, path):
        raise FileExistsError(f"model folder already exists: {path}")


def _mark(spark: SparkSession, path: str, payload: dict) -> None:
    fs.write_json(spark, f"{path}/{MARKER}", payload)


def save_model(model: Word2VecModel, path: str, settings: dict | None = None) -> None:
    """Store a fitted model (current layout); fails if `path` exists."""
    spark = model.getVectors().sparkSession
    _ensure_new(spark, path)
    model.write().save(path)
    _mark(spark, path, {"layout": "ml", "settings": settings or {}})


def save_vectors(vectors: DataFrame, path: str, layout: str = "ml", settings: dict | None = None) -> None:
    """Store a word-vector table as a model folder of the given layout.

    Vectors are written bit-exact as 32-bit floats; fails if `path` exists.
    """
    spark = vectors.sparkSession
    _ensure_new(spark, path)
    data = vectors.select(F.col("word").cast("string"), F.col("vector").cast("array<float>"))
    data.write.mode("errorifexists").parquet(f"{path}/data")
    # Read back, as the vectors may have taken long to make.
    dim = spark.read.schema(VECTORS_SCHEMA).parquet(f"{path}/data").select(F.max(F.size("vector"))).first()[0] or 0
    if layout == "ml":
        meta = {
            "class": ML_CLASS,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"Word2Vec_{uuid.uuid4().hex[:12]}",
            "paramMap": {"vectorSize": int(dim)},
            "defaultParamMap": {},
        }
    elif layout == "mllib":
        meta = {"class": MLLIB_CLASS, "version": "1.0", "vectorSize": int(dim)}
    else:
        raise ValueError(f"unknown model layout: {layout}")
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    _mark(spark, path, {"layout": layout, "settings": settings or {}})


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a model folder is whole, by its own marker or by those that Spark's writers leave."""
    if fs.read_json(spark, f"{path}/{MARKER}") is not None:
        return True
    return all(fs.exists(spark, f"{path}/{part}/_SUCCESS") for part in ("data", "metadata"))


def load_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The vectors of a finished model folder of either layout.

    A folder without its completion marker is an error, not an empty table.
    """
    if not is_finished(spark, path):
        raise FileNotFoundError(f"no finished model at {path} (completion marker missing)")
    return spark.read.schema(VECTORS_SCHEMA).parquet(f"{path}/data")


def load_model(path: str) -> Word2VecModel:
    """Load a finished model folder of the current layout as a Spark ML model."""
    return Word2VecModel.load(path)
