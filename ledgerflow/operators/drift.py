"""Comparing a replicated table with its source without moving all rows.

Rows are reduced to two 64-bit hashes.  Buckets of rows are compared by the
sums of their hashes, so only a small table per side is exchanged; the rows of
buckets that disagree are then compared key by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 512


def _hashed(df: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    # a hash passes over NULLs, so where they stand is hashed as well
    parts = [*columns, *[F.col(c).isNull() for c in columns]]
    row = [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]
    return df.select(F.col(key).alias("id"), F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"), *[
        h.alias(name) for h, name in zip(row, ("h1", "h2"), strict=True)])


def _sums(side: Column) -> list[Column]:
    """Number of one side's rows and the sums of their hashes, in halves that cannot overflow."""
    halves = [half for h in ("h1", "h2") for half in (F.col(h).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    return [F.count_if(side), *[F.sum(F.when(side, half).otherwise(0)) for half in halves]]


def _compared(rows: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``, what the source and the copy hold."""
    source, copy = _sums(F.col("source")), _sums(~F.col("source"))
    return rows.groupBy(by).agg(F.struct(*[c.alias(f"s{i}") for i, c in enumerate(source)]).alias("source"),
                                F.struct(*[c.alias(f"s{i}") for i, c in enumerate(copy)]).alias("copy"))


def table_drift(source: DataFrame, copy: DataFrame, key: str = "id") -> DataFrame:
    """One row (id, drift) per key on which ``copy`` disagrees with ``source``.

    ``missing`` keys are in the source only, ``deleted`` ones in the copy only;
    ``changed`` ones differ in a column or in their number of rows.  NULL
    equals NULL, as a value and as a key; text compares as stored.  Columns
    are matched by name, and both sides must have the same.
    """
    columns = sorted(source.columns)
    if columns != sorted(copy.columns):
        raise ValueError(f"columns differ: {sorted(set(columns) ^ set(copy.columns))}")
    copy = copy.select(*[F.col(c).cast(source.schema[c].dataType) for c in source.columns])
    buckets = source.count() // ROWS_PER_BUCKET + 1
    rows = (_hashed(source, key, columns, buckets).withColumn("source", F.lit(True))
            .unionAll(_hashed(copy, key, columns, buckets).withColumn("source", F.lit(False))))
    apart = _compared(rows, "bucket").where("source != copy").select("bucket")
    keys = _compared(rows.join(apart, "bucket", "left_semi"), "id").where("source != copy")
    return keys.select("id", F.when(F.col("copy.s0") == 0, "missing").when(F.col("source.s0") == 0, "deleted")
                       .otherwise("changed").alias("drift"))


def replication_drift(tables: dict[str, tuple[DataFrame, DataFrame]], key: str = "id") -> DataFrame:
    """``table_drift`` of several tables, given as (source, copy) by name."""
    return reduce(DataFrame.unionAll, [table_drift(source, copy, key).select(F.lit(name).alias("table_name"), "id", "drift")
                                       for name, (source, copy) in tables.items()])
