"""Typed CSV with a header row and CRLF line ends: seeds and accounting report exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.timekeys import _parse_or_fail

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# What the parser hands back for a quoted empty field, so it can be told from
# an unquoted empty field (NULL) and restored to an empty string.
_EMPTY = "\u0000empty\u0000"

# Schemas of the due-date seeds and the ignore list.
POSTPAID_DUE_SEED = T.StructType([T.StructField("billing_cycle", T.StringType()),
                                  T.StructField("invoice_due", T.TimestampNTZType())])
PREPAID_DUE_SEED = T.StructType([T.StructField("invoice_created", T.DateType()),
                                 T.StructField("invoice_due", T.TimestampNTZType())])
IGNORE_LIST = T.StructType([T.StructField("email", T.StringType()), T.StructField("note", T.StringType())])


def _options() -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "nullValue": "",
        "emptyValue": '""',
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _time(name: str) -> Column:
    text = F.col(name)
    return _parse_or_fail(text, F.expr(f"try_cast(`{name}` AS timestamp_ntz)"), "time").alias(name)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read CSV files typed by ``schema`` in file column order.

    The header is skipped, quoted fields may hold commas, doubled quotes and
    line breaks, an empty unquoted field is NULL and a quoted empty field is
    an empty string.  Text keeps its spaces, case and accents; CRLF line ends
    leave no carriage return behind.  Times may have a ``T`` or a space before
    the time of day and any fraction.  Malformed values fail the read.

    With ``line_breaks=False``, for files whose fields have none, large files
    are read in parallel.
    """
    opts = _options()
    opts["emptyValue"] = _EMPTY
    texts = T.StructType([T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.TimestampNTZType) else f
                          for f in schema.fields])
    raw = (spark.read.schema(texts).options(**opts)
           .option("multiLine", str(line_breaks).lower()).option("mode", "FAILFAST").option("enforceSchema", "true")
           .csv(path))
    cols = [F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else _time(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name) for f in schema.fields]
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a report export: header, comma separated, CRLF, quoting only where needed."""
    out = df.repartition(files) if files else df
    (out.write.mode("error").options(**_options()).option("lineSep", "\r\n")
     .option("quoteAll", "false").csv(path))
