"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links`` (a, b): the smallest id it is linked to, itself included.

    Links are redrawn until each leads from an id straight to the smallest.
    Each round the larger neighbours of an id are linked to the least id
    around it, and then the smaller ones, which halves long chains.  Links
    that become equal count once, so soon there are no more of them than ids.
    Rounds are checkpointed to the shared folder.  NULL ends are not ids; an
    empty table has no components.
    """
    given = links.where("a is not null and b is not null").select("a", "b").checkpoint()
    drawn = given.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        ways = drawn.unionAll(drawn.select("b", "a"))
        around = ways.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("near")).select("b", F.least("b", "near").alias("least"))
        above = drawn.join(around, "b").select("a", F.col("least").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").where("b != least").select("b", "least")
        drawn = least.unionAll(below).toDF("a", "b").distinct().checkpoint()
        ends = drawn.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            drawn.select("b", F.lit(0), F.lit(1)))
        if not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").take(1):
            break
    ids = given.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return ids.join(drawn.toDF("id", "label"), "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def merged_components(known: DataFrame, links: DataFrame) -> DataFrame:
    """The ``components`` of ``links`` and of those links from which ``known`` (id, label) came.

    Links are first taken from ids to the components they are in.  However
    many lead from one component to another, they count as one.
    """
    known = known.select("id", "label")
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).where("id is not null").distinct()
    every = known.unionAll(ends.join(known, "id", "left_anti").select("id", F.col("id").alias("label"))).checkpoint()
    between = links.join(every.toDF("a", "from"), "a").join(every.toDF("b", "to"), "b").where("from != to").select(
        F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct()
    merged = components(between).toDF("label", "least")
    return every.join(merged, "label", "left").select("id", F.coalesce("least", "label").alias("label"))
