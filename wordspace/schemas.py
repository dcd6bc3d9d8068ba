"""Declared schemas.  Nothing in the package infers a schema from data."""

from pyspark.sql import types as T

# The stored page table: one row per <page> element of a dump.
PAGE_DDL = (
    "id bigint, title string, ns int, redirect string, "
    "revision struct<id:bigint,parentid:bigint,timestamp:timestamp,"
    "contributor:struct<username:string,id:bigint,ip:string>,"
    "minor:boolean,comment:string,model:string,format:string,"
    "text:string,sha1:string>, "
    "_corrupt_record string"
)

CONTRIBUTOR = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("ip", T.StringType()),
    ]
)

REVISION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parentid", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("contributor", CONTRIBUTOR),
        T.StructField("minor", T.BooleanType()),
        T.StructField("comment", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("sha1", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("redirect", T.StringType()),
        T.StructField("revision", REVISION),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# Schema handed to from_xml for one <page> element.  Attributes appear as
# "_name" fields and an element's text next to attributes as "_VALUE".
# Timestamps are read as strings and checked strictly afterwards.
RAW_PAGE_XML_DDL = (
    "title string, ns int, id bigint, redirect struct<_title:string>, "
    "revision struct<id:bigint, parentid:bigint, timestamp:string, "
    "contributor:struct<username:string, id:bigint, ip:string, _deleted:string>, "
    "minor:string, comment:string, model:string, format:string, "
    "text:struct<_VALUE:string, _deleted:string>, sha1:string>, "
    "_corrupt_record string"
)

# Word vectors of one model: one row per vocabulary word.
VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

# Answers of synonym and analogy queries.
NEIGHBOURS_DDL = (
    "query_id bigint, status string, detail string, rank int, "
    "word string, similarity double"
)

CORPUS_DDL = "doc_id bigint, text string"
TOKENS_DDL = "doc_id bigint, tokens array<string>"

# Query status values.
OK = "ok"
NOT_FOUND = "not_found"
PARSE_ERROR = "parse_error"
