"""Ledger aggregates kept current while the wallet ledger arrives as a stream.

Both jobs use Structured Streaming's stateful aggregation without a
watermark, so a row landing months after its month still updates that
month's group; Spark keeps the group state in the checkpoint, which makes a
restart neither lose nor repeat rows.  In update mode each micro-batch emits
the groups it changed with their new totals, and ``foreachBatch`` appends
them, stamped with the batch id, as a new part of the published table, so a
batch costs in proportion to the groups it changed.  Readers take each
group's row from its latest batch; every ``compact_every`` parts the table is
compacted into one.  A replayed batch finds itself recorded and is skipped.
A new checkpoint reads the whole ledger again, so its first batch starts the
published table anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.lookups import WALLET_NAMES
from ledgerflow.functions.timekeys import LOCAL_TZ, month_key, to_local
from ledgerflow.operators import accounting as acc
from ledgerflow.schemas import BALANCE_ADJUSTMENTS, TOTAL
from ledgerflow.sources.store import VersionedTable, stream_id


USAGE_KEYS = ["billing_cycle", "email"]
MOVEMENT_KEYS = ["account_id", "month"]


def _publish(table: VersionedTable, keys: list[str], compact_every: int, name: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        done = table.last_batch(name)
        if done is not None and batch_id <= done:
            return
        table.write(batch.withColumn("_batch", F.lit(batch_id).cast("long")),
                    mode="overwrite" if done is None else "append", batch=(name, batch_id))
        if len(table.commit_info()["parts"]) >= compact_every:
            table.write(_latest(table.read(), keys))
    return apply


def _latest(parts: DataFrame, keys: list[str]) -> DataFrame:
    others = [c for c in parts.columns if c not in keys and c != "_batch"]
    best = parts.groupBy(*keys).agg(F.max(F.struct("_batch", *others)).alias("_r"))
    return best.select(*keys, "_r._batch", *[F.col(f"_r.{c}").alias(c) for c in others]).select(*parts.columns)


def read_published(table: VersionedTable, keys: list[str]) -> DataFrame | None:
    """The current aggregate table: each group's row from the latest batch that changed it."""
    df = table.read()
    if df is None:
        return None
    return _latest(df, keys).drop("_batch")


def _run(agg: DataFrame, table: VersionedTable, keys: list[str], checkpoint: str, compact_every: int = 16) -> None:
    q = (agg.writeStream.outputMode("update").foreachBatch(
        _publish(table, keys, compact_every, stream_id(agg.sparkSession, checkpoint)))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _ledger_stream(spark: SparkSession, ledger_path: str, files_per_batch: int | None,
                   schema: T.StructType = BALANCE_ADJUSTMENTS) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(ledger_path).select(*schema.fieldNames())


def stream_monthly_customer_usages(spark: SparkSession, ledger_path: str, invoices: DataFrame,
                                   accounts: DataFrame, table: VersionedTable, checkpoint: str,
                                   files_per_batch: int | None = None, tz: str = LOCAL_TZ) -> None:
    """Keep charges per (billing cycle, email) current from the ledger stream.

    Each streamed ledger row is joined to the static accounts and open or
    paid invoices exactly as in the batch charge report, then summed.
    """
    ledger = acc.fact_balance_adjustments(_ledger_stream(spark, ledger_path, files_per_batch), tz)
    decreases = acc.report_decrease_balance_adjustments(ledger, acc.dim_invoices(invoices), accounts,
                                                        ordered=False)
    agg = (decreases.groupBy("billing_cycle", "email").agg(
        F.sum("total_amount").alias("total"), F.sum("promotion_amount").alias("promotion_amount"),
        F.sum("primary_amount").alias("primary_amount"))
        .select("billing_cycle", "email", *[F.col(c).cast(TOTAL).alias(c)
                                            for c in ("total", "promotion_amount", "primary_amount")]))
    _run(agg, table, USAGE_KEYS, checkpoint)


def _wallet_is_primary(names: dict[int, str] = WALLET_NAMES) -> Column:
    return acc.wallet_name("balance_type_id", names) == "primary"


def stream_wallet_movements(spark: SparkSession, ledger_path: str, table: VersionedTable, checkpoint: str,
                            files_per_batch: int | None = None, tz: str = LOCAL_TZ) -> None:
    """Keep per-account monthly wallet increases and decreases current from the ledger stream."""
    raw = _ledger_stream(spark, ledger_path, files_per_batch)
    rows = (raw.where(F.col("account_id").isNotNull() & F.col("_created").isNotNull()
                      & F.col("type").isin("increase", "decrease"))
            .select("account_id", month_key(to_local("_created", tz)).alias("month"), "type", "amount",
                    _wallet_is_primary().alias("_primary")))
    inc = F.col("type") == "increase"
    dec = F.col("type") == "decrease"

    def s(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("amount")).otherwise(F.lit(0)))

    agg = rows.groupBy("account_id", "month").agg(
        s(inc & F.col("_primary")).alias("pi"), s(inc & ~F.col("_primary")).alias("qi"),
        s(dec & F.col("_primary")).alias("pd"), s(dec & ~F.col("_primary")).alias("qd"))
    out = agg.select("account_id", "month",
                     *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(n) for c, n in
                       (("pi", "primary_increased"), ("qi", "promotion_increased"),
                        ("pd", "primary_decreased"), ("qd", "promotion_decreased"))])
    _run(out, table, MOVEMENT_KEYS, checkpoint)


def wallet_movements(adjustments: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The same per-account monthly movements computed in batch."""
    rows = (adjustments.where(F.col("account_id").isNotNull() & F.col("_created").isNotNull()
                              & F.col("type").isin("increase", "decrease"))
            .select("account_id", month_key(to_local("_created", tz)).alias("month"), "type", "amount",
                    _wallet_is_primary().alias("_primary")))
    inc = F.col("type") == "increase"
    dec = F.col("type") == "decrease"

    def s(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("amount")).otherwise(F.lit(0))), F.lit(0)).cast(TOTAL)

    return rows.groupBy("account_id", "month").agg(
        s(inc & F.col("_primary")).alias("primary_increased"), s(inc & ~F.col("_primary")).alias("promotion_increased"),
        s(dec & F.col("_primary")).alias("primary_decreased"), s(dec & ~F.col("_primary")).alias("promotion_decreased"))
