"""Landed files: Parquet or JSON lines read under a declared schema, never by inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.timekeys import parse_utc_instant

_TIME_TYPES = (T.TimestampNTZType, T.TimestampType)


def landed_scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read landed files under ``schema``.

    Every stored record is kept, exact repeats included; columns come in
    schema order with schema types; a field absent from a record is NULL and
    fields outside the schema are dropped.  JSON times are ISO-8601 text: with
    an offset they are converted to UTC, without one they are taken as UTC.
    A value that cannot be read as its declared type fails the read.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if fmt not in ("json", "jsonl"):
        raise ValueError(f"unsupported landed format {fmt!r}")
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, _TIME_TYPES) else f.dataType, True)
        for f in schema.fields
    ])
    raw = spark.read.schema(text_schema).option("mode", "FAILFAST").json(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, _TIME_TYPES):
            c = parse_utc_instant(F.col(f.name)).cast(f.dataType)
        else:
            c = F.col(f.name)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_landed_json(df: DataFrame, path: str, files: int | None = None) -> None:
    """Land a table as JSON lines: money as JSON numbers, times as ISO-8601 UTC text."""
    out = df.select(*[
        F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name)
        if isinstance(f.dataType, _TIME_TYPES) else F.col(f.name)
        for f in df.schema.fields
    ])
    if files:
        out = out.repartition(files)
    out.write.mode("error").option("ignoreNullFields", "true").json(path)
