"""Shards that each hold the mixture of sources of the whole corpus.

Rows are shuffled by a seed within their source and ranked.  A row's rank
divided by its source's size spreads every source evenly over 0 to 1, so
sorting all rows by that fraction interleaves the sources in proportion, and
equal cuts of the sorted rows are shards of equal mixture.  Each source starts
at an offset of its own, so that many small ones do not all meet in one place.

Both rankings use running totals over blocks (see ``ranking``): no task sorts
a whole source or the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.ranking import BLOCK_ROWS, block_bits, block_starts, key_block, own_key, total_before
from ledgerflow.session import run_folder

SHARDS = 24
SEED = 20


def interleave(df: DataFrame, rows: int, shards: int = SHARDS, seed: int = SEED, source: str = "source",
               key: str = "doc_id", order: str | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0 without gaps) to every row.

    ``rows`` is the number of rows of ``df``.  Shards differ by one row at
    most.  Within a shard rows follow the column ``order``, a number from 0 to
    1 (NULL counts as 1), or else the interleaving.  The ``key`` should tell rows
    apart; those that share one are sorted in one task.  Rows without a source form a source of their own; repeated rows
    take slots of their own; with fewer rows than shards some shards stay
    empty; an empty table gives an empty table.  The frame is read twice, so
    pass a stored one if it is costly to compute.  Columns named ``shard`` or
    ``slot`` are replaced.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    mine = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    mine = mine.select("row", F.struct(F.col(f"row.`{source}`").isNull().alias("none"),
                                       F.coalesce(F.col(f"row.`{source}`"), F.lit("")).alias("name")).alias("src"),
                       F.xxhash64(F.lit(seed), F.col(f"row.`{key}`")).alias("h"))
    mine = mine.withColumn("block", key_block("h", block_bits(rows)))
    one = F.lit(1).cast("long")
    starts = block_starts(mine, ["src"], "block", one, "before")
    ranked = mine.join(starts, ["src", "block"]).select(
        "row", "src", "h", "before_all",
        total_before(["src"], "block", ["h", f"row.`{key}`"], one, "before").alias("rank"))
    parts = max(1, rows // BLOCK_ROWS)
    offset = F.pmod(F.xxhash64(F.lit(seed), "src"), F.lit(1 << 30)) / float(1 << 30)
    spread = ranked.withColumn("at", (F.col("rank") + offset) / F.col("before_all")).withColumn(
        "part", F.floor(F.col("at") * parts))
    cuts = block_starts(spread, [], "part", one, "first").drop("first_all")
    place = total_before([], "part", ["at", "src", "h", f"row.`{key}`"], one, "first")
    placed = spread.join(cuts, "part").withColumn("place", place)
    placed = placed.withColumn("shard", F.expr(f"place * {shards} div {max(rows, 1)}").cast("int"))
    slot = F.col("place") - F.expr(f"(cast(shard as bigint) * {max(rows, 1)} + {shards - 1}) div {shards}")
    if order:
        placed = placed.withColumn("due", F.coalesce(F.col(f"row.`{order}`"), F.lit(1.0))).withColumn(
            "span", F.floor(F.col("due") * max(1, parts // shards)))
        placed = placed.join(block_starts(placed, ["shard"], "span", one, "earlier"), ["shard", "span"])
        slot = total_before(["shard"], "span", ["due", "place"], one, "earlier")
    return placed.select(*[F.col(f"row.`{c}`") for c in kept], "shard", slot.alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum by which a loader verifies its shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the record's length field.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", own_key("doc_id").alias("key"), "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    stored = run_folder(spark, "shards")
    slim.write.parquet(stored)
    slim = spark.read.schema(slim.schema).parquet(stored)
    return interleave(slim, slim.count(), key="key").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
