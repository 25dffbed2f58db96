"""Month-end close, the monthly audit and statement restatement.

The close snapshots live wallet balances into the balance history, extends
the stored statement from its latest month and reconciles the closed month.
Every step writes a new table version, so rerunning a close for the same
month writes the same tables again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.timekeys import LOCAL_TZ, to_utc
from ledgerflow.operators import accounting as acc
from ledgerflow.operators import insights, quality
from ledgerflow.session import run_folder
from ledgerflow.sources.csvfiles import csv_scan
from ledgerflow.sources.store import TableStore
from ledgerflow.sources.tables import SourceTables

DEFAULT_CLOSE_MONTH = "2024-12"


def close_instant(spark: SparkSession, month: str, tz: str = LOCAL_TZ):
    """UTC instant of the local midnight that starts the month after ``month``."""
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)
    local = F.make_timestamp_ntz(F.lit(nxt.year), F.lit(nxt.month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return spark.range(1).select(to_utc(local, tz)).first()[0]


def close_month(spark: SparkSession, tables: SourceTables, store: TableStore, month: str = DEFAULT_CLOSE_MONTH,
                tol: float = 0.1, tz: str = LOCAL_TZ, use_stored_balances: bool = False) -> DataFrame:
    """Close ``month``: snapshot balances, extend the statement, reconcile; return the month's statement.

    Live balances are the ledger's signed sums before the close instant.  With
    ``use_stored_balances`` the close reads the ``balances`` table that the
    daily refresh keeps at most a day old, instead of summing the whole ledger.
    """
    as_of = close_instant(spark, month, tz)
    history = store.read("monthly_snapshot_balances")
    if history is None:
        history = tables["monthly_snapshot_balances"]
    adjustments = tables["balance_adjustments"]
    balances = store.read("balances") if use_stored_balances else None
    if balances is None:
        balances = acc.live_balances(adjustments, as_of)
    history = store.write("monthly_snapshot_balances", acc.monthly_balance_snapshot(balances, history, as_of, tz))
    ledger = acc.fact_balance_adjustments(adjustments, tz)
    statement = acc.report_customer_balances_incremental(ledger, history, tables["accounts"],
                                                         store.read("report_customer_balances"))
    statement = store.write("report_customer_balances", statement)
    increases = acc.report_increase_balance_adjustments(ledger, tables["payments"], tables["accounts"],
                                                        ordered=False)
    decreases = acc.report_decrease_balance_adjustments(ledger, acc.dim_invoices(tables["invoices"]),
                                                        tables["accounts"], ordered=False)
    balances_check = store.write(f"reconcile_balances_{month}", quality.reconcile_balances(statement, tol, month))
    details_check = store.write(f"reconcile_details_{month}",
                                quality.reconcile_details(statement, increases, decreases, tol, month))
    store.write(f"reconciliation_counts_{month}", quality.reconciliation_counts(balances_check, details_check))
    return statement.where(F.col("month") == month)


def month_end_balance_close(spark: SparkSession, source_dir: str, month: str = DEFAULT_CLOSE_MONTH,
                            warehouse: str | None = None) -> DataFrame:
    store = TableStore(spark, warehouse or run_folder(spark, "month-end"))
    return close_month(spark, SourceTables(spark, source_dir), store, month)


# -- audit of exported reports --------------------------------------------------------------

_M = T.DecimalType(38, 2)
STATEMENT_EXPORT = T.StructType([
    T.StructField("report_key", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("primary_balance_end", _M), T.StructField("primary_balance_recalculated", _M),
    T.StructField("primary_amount_increased", _M), T.StructField("primary_amount_decreased", _M),
    T.StructField("promotion_balance_end", _M), T.StructField("promotion_balance_recalculated", _M),
    T.StructField("promotion_amount_increased", _M), T.StructField("promotion_amount_decreased", _M),
])
MOVEMENT_EXPORT = T.StructType([
    T.StructField("email", T.StringType()), T.StructField("primary_amount", _M),
    T.StructField("promotion_amount", _M),
])


def audit_month(spark: SparkSession, statement_csv: str, increases_csv: str, decreases_csv: str, month: str,
                store: TableStore, tol: float = 0.1) -> DataFrame:
    """Reconcile one month's exported statement against its exported movement summaries.

    The three CSV exports are read under declared decimal schemas; both
    mismatch lists and their counts are written to ``store``.
    """
    statement = csv_scan(spark, statement_csv, STATEMENT_EXPORT)
    inc = csv_scan(spark, increases_csv, MOVEMENT_EXPORT).withColumn("month", F.lit(month))
    dec = csv_scan(spark, decreases_csv, MOVEMENT_EXPORT).withColumn("month", F.lit(month))
    balances = store.write(f"audit_balances_{month}", quality.reconcile_balances(statement, tol, month))
    details = store.write(f"audit_details_{month}", quality.reconcile_details(statement, inc, dec, tol, month))
    return store.write(f"audit_counts_{month}", quality.reconciliation_counts(balances, details))


def export_statement(statement: DataFrame, month: str) -> DataFrame:
    """The statement columns an accountant exports for one month."""
    return statement.where(F.col("month") == month).select(*STATEMENT_EXPORT.fieldNames())


def export_movements(detail: DataFrame, month: str) -> DataFrame:
    """Per-email primary and promotion sums of a top-up or charge report for one month."""
    return (detail.where(F.col("month") == month).groupBy("email")
            .agg(F.sum(F.col("primary_amount").cast("decimal(18,2)")).cast(_M).alias("primary_amount"),
                 F.sum(F.col("promotion_amount").cast("decimal(18,2)")).cast(_M).alias("promotion_amount")))


# -- restatement ----------------------------------------------------------------------------

def restate_stored_statement(spark: SparkSession, tables: SourceTables, store: TableStore,
                             tz: str = LOCAL_TZ) -> DataFrame:
    """Restate the stored statement's months touched by late ledger rows and write the merged version."""
    existing = store.read("report_customer_balances")
    if existing is None:
        raise ValueError("no stored statement to restate")
    return store.write("report_customer_balances", restate_late_months(tables, existing, tz))


def restate_late_months(tables: SourceTables, existing: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Recompute the statement months that late ledger rows landed in after closing, and merge them."""
    adjustments = tables["balance_adjustments"]
    months = insights.late_ledger_rows(adjustments, tz).select(F.col("created_month").alias("month")).distinct()
    ledger = acc.fact_balance_adjustments(adjustments, tz)
    return acc.restate_statement(ledger, tables["monthly_snapshot_balances"], tables["accounts"], existing, months)
