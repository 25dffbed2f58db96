"""Running totals within groups of any size.

A window over a whole group sorts that group in one task, so a source holding
a third of the rows would set the running time.  Here rows are cut into blocks
along the sort key; the totals of the blocks are summed up in a small table,
and only the rows of one block are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that share a block: small enough to sort in memory, large enough to keep the table of blocks small.
BLOCK_ROWS = 4096


def own_key(key: str) -> Column:
    """The row's id, or a number below 0 where it is NULL: rows without an id must not all share a block.

    Those numbers change if the rows are read in other parts, so store them before they are used twice.
    """
    return F.coalesce(F.col(key).cast("long"), -1 - F.monotonically_increasing_id())


def block_bits(rows: int) -> int:
    """How many leading bits of a random key cut ``rows`` rows into blocks of about ``BLOCK_ROWS``."""
    return max(0, (rows // BLOCK_ROWS).bit_length())


def key_block(key: str, bits: int) -> Column:
    """The block of a random long key; blocks sort as their keys do."""
    return F.shiftright(F.col(key), 64 - bits) if bits else F.lit(0).cast("long")


def block_starts(df: DataFrame, group: list[str], block: str, value: Column, out: str) -> DataFrame:
    """One row per group and block: the group's total of ``value`` before the block (``out``) and overall (``out``_all)."""
    totals = df.groupBy(*group, block).agg(F.sum(value).alias("_block_total"))
    w = Window.partitionBy(*group)
    before = w.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*group, block, F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias(out),
                         F.sum("_block_total").over(w).alias(f"{out}_all"))


def total_before(group: list[str], block: str, order: list[Column | str], value: Column, start: str) -> Column:
    """Total of ``value`` over the earlier rows of the group, for rows joined to their ``block_starts``."""
    w = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.col(start) + F.coalesce(F.sum(value).over(w), F.lit(0))
