"""A training curriculum that mixes sources to target weights that change over time.

Every source has a share of the token budget and a schedule by which its
weight moves during training.  The integral of the schedule says how much of
the source must have been read by each moment; inverting it gives every
document the moment at which it is due.  Sorting all documents by that moment
gives the training order.

Everything is DataFrame expressions: documents are ordered within their
source by a seeded hash, running totals are taken over blocks (see
``ranking``), and only tables with a row per source or block are sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.ranking import block_bits, block_starts, key_block, own_key, total_before
from ledgerflow.session import run_folder

MAX_EPOCHS = 3
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"


def source_weights(names: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources in code point order (NULL last), with their schedules.

    ``tilt`` is the slope of the schedule: the weight runs from (1 - tilt) to
    (1 + tilt) times its mean.  Sources of weight 1 fade out, those of weight
    3 come in late.
    """
    place = F.row_number().over(Window.orderBy(F.col("src.none"), F.col("src.name"))) - 1
    return names.select("src", (place % 3 + 1).cast("double").alias("weight")).withColumn(
        "tilt", (F.col("weight") - 2) * 0.5)


def share_out(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: each source's part of the total ``source_size`` by ``weight``.

    No target exceeds ``max_epochs`` times its source; what is above goes to
    the others by weight.  The common level per unit of weight follows from
    one pass over the sources sorted by the level at which each is full.
    """
    full = F.col("source_size") * max_epochs
    by_level = Window.orderBy((full / F.col("weight")), "src")
    upto = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(upto), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))))
    levels = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= full)
    common = F.min(F.when(F.col("open"), F.struct(full / F.col("weight"), F.col("src"), F.col("level"))))
    shared = levels.withColumn("common", common.over(everything)["level"])
    return shared.withColumn("target", F.least(full.cast("double"), F.coalesce(F.col("common") * F.col("weight"), full.cast("double")))
                             ).drop("level", "open", "common")


def due(share: Column, tilt: Column) -> Column:
    """The moment (0 to 1) by which ``share`` of a source has been read.

    The weight 1 + tilt * (2t - 1) integrates to (1 - tilt) * t + tilt * t^2;
    this is the inverse, in a form that also holds for a tilt of 0.
    """
    b = 1 - tilt
    root = F.sqrt(b * b + 4 * tilt * share)
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (b + root))


def curriculum(df: DataFrame, rows: int, size: str = "size", source: str = "source", key: str = "doc_id",
               max_epochs: int = MAX_EPOCHS, seed: int = SEED, weights=source_weights) -> DataFrame:
    """Add to every row ``source_size``, ``target`` (its source's) and ``positions``, the moments it is trained on.

    ``rows`` is the number of rows, ``size`` a non-null count of tokens.  A
    row is read once in each epoch of its source until the source's target is
    met; the last reading is the one whose middle still lies before the
    target.  Rows not read, and rows of size 0, have no positions.  A NULL
    source is a source of its own; repeated rows are read one by one; an empty
    table stays empty.  The frame is read twice, so pass a stored one if it is
    costly to compute.  ``source_size``, ``target`` and ``positions`` columns
    of the input are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("source_size", "target", "positions")]
    mine = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    mine = mine.select("row", F.struct(F.col(f"row.`{source}`").isNull().alias("none"),
                                       F.coalesce(F.col(f"row.`{source}`"), F.lit("")).alias("name")).alias("src"),
                       F.xxhash64(F.lit(seed), F.col(f"row.`{key}`")).alias("h"))
    mine = mine.withColumn("block", key_block("h", block_bits(rows)))
    tokens = F.col(f"row.`{size}`")
    starts = block_starts(mine, ["src"], "block", tokens, "before").withColumnRenamed("before_all", "source_size")
    sources = starts.groupBy("src").agg(F.max("source_size").alias("source_size"))
    plan = share_out(sources.join(weights(sources), "src"), max_epochs).drop("source_size")
    ready = mine.join(starts.join(plan, "src"), ["src", "block"])
    ready = ready.withColumn("middle", total_before(["src"], "block", ["h", f"row.`{key}`"], tokens, "before")
                             + tokens / 2)
    readings = F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)),
                           lambda e: (F.col("middle") + e * F.col("source_size")) / F.col("target"))
    positions = F.transform(F.filter(readings, lambda share: share < 1), lambda share: due(share, F.col("tilt")))
    return ready.select(*[F.col(f"row.`{c}`") for c in kept], "source_size", "target",
                        F.when(tokens > 0, positions).otherwise(F.array().cast("array<double>")).alias("positions"))


def training_order(planned: DataFrame) -> DataFrame:
    """One row per reading of a document, range-sorted by ``position``."""
    return planned.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def words_in(text: str) -> Column:
    """Number of words of a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, in the order in which training first meets them."""
    slim = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", own_key("doc_id").alias("key"), "source", words_in("text").alias("size"))
    stored = run_folder(spark, "mixing")
    slim.write.parquet(stored)
    slim = spark.read.schema(slim.schema).parquet(stored)
    planned = curriculum(slim, slim.count(), key="key")
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.size("positions")).alias("taken"), "source", "positions"
                          ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
