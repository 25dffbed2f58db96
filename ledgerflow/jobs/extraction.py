"""Extraction and table-maintenance jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.timekeys import month_key, to_local
from ledgerflow.operators import quality
from ledgerflow.operators import v4invoices as v4
from ledgerflow.operators.changes import incremental_extract as extract_changes
from ledgerflow.plans.models import BillingModels
from ledgerflow.session import run_folder
from ledgerflow.sources.store import Bookmarks, TableStore, VersionedTable
from ledgerflow.sources.tables import SourceTables

# Bookmark the sample incremental extract starts from.
DEFAULT_BOOKMARK = "2024-07-01 00:00:00"


def v4_billing_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return v4.v4_billing_cycles(SourceTables(spark, source_dir)["invoices"])


def v4_invoice_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return v4.v4_invoice_rollup(t["invoices"], t["invoice_invoice_line"], t["invoice_lines"])


def required_field_split(spark: SparkSession, source_dir: str) -> DataFrame:
    m = BillingModels(spark, SourceTables(spark, source_dir))
    return m.v4_split.select(*v4.V4_INVOICE_KEY, "missing_fields")


def v4_invoice_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolled-up v4 invoices without a complete key, with the names of the missing fields."""
    return v4.rejected_rows(BillingModels(spark, SourceTables(spark, source_dir)).v4_split)


def incremental_extract(spark: SparkSession, source_dir: str, bookmark: str = DEFAULT_BOOKMARK,
                        state_dir: str | None = None) -> DataFrame:
    """Extract ledger rows changed since the bookmark, store them, and only then advance the bookmark."""
    source = SourceTables(spark, source_dir)["balance_adjustments"]
    store = TableStore(spark, state_dir or run_folder(spark, "incremental-extract"))
    marks = Bookmarks(store)
    start = marks.get("balance_adjustments") or bookmark
    changes, _ = extract_changes(source, start)
    folder = run_folder(spark, "extracted-balance-adjustments")
    changes.write.parquet(folder)
    # the bookmark comes from the stored rows: the source may have gained others since
    extracted, nxt = extract_changes(spark.read.schema(changes.schema).parquet(folder), start)
    marks.set("balance_adjustments", spark.range(1).select(nxt).first()[0])
    return extracted


def write_table(spark: SparkSession, source_dir: str, target: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write the ledger with its local month, partitioned by month, and read the folder back."""
    ledger = SourceTables(spark, source_dir)["balance_adjustments"]
    df = ledger.withColumn("month", month_key(to_local("_created")))
    table = VersionedTable(spark, target or run_folder(spark, "write-table"))
    table.write(df, mode=mode, partition_by=["month"])
    return table.read()


def billing_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.billing_key_violations(spark, SourceTables(spark, source_dir))
