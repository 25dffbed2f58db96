"""Joining a large fact to a dimension when a few keys hold a large share of the fact's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(fact: DataFrame, key: str, hot_share: float) -> DataFrame:
    """Keys holding at least ``hot_share`` of the fact's rows with a non-NULL key.

    Counting per key is an aggregate combined map-side, and at most
    ``1 / hot_share`` keys can pass, so the result is small by construction.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(float(hot_share))).select(F.col(key).alias("_hot_key"))


def left_join_spreading_nulls(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, spread_by: str,
                              salts: int = 64) -> DataFrame:
    """Left join by an integer key that many fact rows lack.

    Keys are compared as text, so that rows without one can get text that is
    no number and differs by a hash of ``spread_by``: they match nothing, and
    spread over many tasks instead of one.
    """
    none = F.concat(F.lit("none-"), F.pmod(F.xxhash64(fact[spread_by]), F.lit(salts)).cast("string"))
    return fact.join(dim, F.coalesce(fact[fact_key].cast("string"), none) == dim[dim_key].cast("string"), "left")


def salted_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, spread_by: str | list[str],
                how: str = "inner", hot_share: float = 0.001, salts: int = 64) -> DataFrame:
    """Join ``fact`` to ``dim``, spreading each hot key's fact rows over ``salts`` tasks.

    Fact rows of a hot key get a salt from a hash of ``spread_by`` (a stable
    row id or several columns, so a retried task salts the same way); the dimension rows of each
    hot key are repeated once per salt, which for a dimension unique on
    ``dim_key`` adds at most ``salts / hot_share`` rows.  All other rows join with salt 0, so the
    shuffle on (key, salt) sends no key's rows to a single task.  The
    hot-key list is broadcast; its size is bounded by ``1 / hot_share``.
    Column names of the two sides must not clash.  A streaming fact is
    joined plainly, one bounded micro-batch at a time.
    """
    if fact.isStreaming:
        # an unbounded stream has no up-front key counts; each micro-batch is bounded
        return fact.join(dim, fact[fact_key] == dim[dim_key], how)
    hot = F.broadcast(hot_keys(fact, fact_key, hot_share).withColumn("_hot", F.lit(True)))
    f = fact.join(hot, fact[fact_key] == hot["_hot_key"], "left")
    spread = [spread_by] if isinstance(spread_by, str) else list(spread_by)
    f = f.withColumn("_fsalt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts)))
                     .otherwise(F.lit(0).cast("long"))).drop("_hot_key", "_hot")
    d = dim.join(hot, dim[dim_key] == hot["_hot_key"], "left")
    d = d.withColumn("_dsalt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"),
                                                                          F.lit(salts - 1).cast("long")))
                                         .otherwise(F.array(F.lit(0).cast("long"))))).drop("_hot_key", "_hot")
    on = (f[fact_key] == d[dim_key]) & (f["_fsalt"] == d["_dsalt"])
    return f.join(d, on, how).drop("_fsalt", "_dsalt")


def version_in_force(facts: DataFrame, history: DataFrame, key: str, at: str, columns: list[str],
                     valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """``facts`` with ``columns`` of the version of their ``key`` that was in force at the time ``at``.

    A version holds from ``valid_from`` until before ``valid_to``, or on if
    that is NULL.  If several were in force, the latest counts, so no fact is
    repeated; facts without one, or with a NULL key or time, get NULLs.  Only
    distinct keys and times meet the history, however many facts share them.
    """
    versions = history.select(F.col(key).alias("_key"), F.col(valid_to).alias("_to"), F.struct(
        F.col(valid_from).alias("_from"), *columns).alias("_version"))
    began = (F.col("_version._from") <= F.col(at)) & (F.col("_to").isNull() | (F.col("_to") > F.col(at)))
    found = (facts.select(key, at).distinct().join(versions, (F.col(key) == F.col("_key")) & began)
             .groupBy(key, at).agg(F.max("_version").alias("_version")))
    return facts.join(found, [key, at], "left").select(*facts.columns, *[F.col(f"_version.{c}").alias(c) for c in columns])
