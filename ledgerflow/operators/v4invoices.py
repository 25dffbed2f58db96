"""Version-4 invoice extraction: cycles to scan, line roll-up, validation, deletes and the change set.

One job covers every scanned cycle: the cycle filter is a predicate on the
invoice scan and the roll-up is a single grouped aggregate, instead of one
source query per cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timekeys import cycle_date, instant
from ledgerflow.schemas import TOTAL, V4_INVOICE_KEY

DEFAULT_START_CYCLE = "01-02-2023"

# Key fields a v4 row needs, in reporting order, and whether they are text.
REQUIRED_FIELDS: tuple[tuple[str, bool], ...] = (
    ("billing_cycle", True), ("account_id", False), ("service_type", True), ("invoice_id", False),
)


def _is_v4(invoices: DataFrame) -> Column:
    return F.col("billing_version").startswith("4")


def v4_scanned_invoices(invoices: DataFrame, start: str = DEFAULT_START_CYCLE) -> DataFrame:
    """Version-4 invoices whose cycle is on or after ``start``, and those whose cycle is empty text.

    The latter belong to no cycle; they go on to be rejected by name.
    """
    cycle = F.when(F.col("billing_cycle") != "", F.col("billing_cycle"))
    return invoices.where(_is_v4(invoices) & F.col("billing_cycle").isNotNull()
                          & (cycle.isNull() | (cycle_date(cycle) >= F.to_date(F.lit(start), "dd-MM-yyyy"))))


def v4_billing_cycles(invoices: DataFrame, start: str = DEFAULT_START_CYCLE) -> DataFrame:
    """Distinct version-4 cycles from ``start`` on, newest first."""
    cycles = v4_scanned_invoices(invoices.select("billing_version", "billing_cycle"), start)
    return (cycles.select("billing_cycle").where(F.col("billing_cycle") != "").distinct()
            .select("billing_cycle", cycle_date("billing_cycle").alias("cycle_date"))
            .orderBy(F.col("cycle_date").desc()))


def v4_invoice_rollup(invoices: DataFrame, bridge: DataFrame, lines: DataFrame,
                      start: str = DEFAULT_START_CYCLE) -> DataFrame:
    """Line sums per (cycle, account, product, invoice), with the invoice's status and trial flag.

    Every bridge row joins (a repeated row counts again, a line on two
    invoices counts for both); dangling ids drop out.
    """
    inv = v4_scanned_invoices(invoices, start).select(
        F.col("id").alias("invoice_id"), "billing_cycle", "account_id", "status", "is_trial")
    b = bridge.select("invoice_id", "invoice_line_id")
    ln = lines.select(F.col("id").alias("invoice_line_id"), F.col("product_name").alias("service_type"),
                      "subtotal", "total")
    # invoices last: the rows then lie by invoice, and their sums need no further shuffle
    joined = b.join(ln, "invoice_line_id").join(inv, "invoice_id")
    return (joined.groupBy("billing_cycle", "account_id", "service_type", "invoice_id", "status", "is_trial")
            .agg(F.sum("subtotal").cast(TOTAL).alias("subtotal"), F.sum("total").cast(TOTAL).alias("total"))
            .select(*V4_INVOICE_KEY, "status", "is_trial", "subtotal", "total"))


def missing_fields(required: tuple[tuple[str, bool], ...] = REQUIRED_FIELDS) -> Column:
    """Names of required fields that are NULL or, for text, empty ('' only; spaces count as present)."""
    flags = [F.when(F.col(name).isNull() | ((F.col(name) == "") if is_text else F.lit(False)), F.lit(name))
             for name, is_text in required]
    return F.array_compact(F.array(*flags))


def required_field_split(rows: DataFrame, required: tuple[tuple[str, bool], ...] = REQUIRED_FIELDS) -> DataFrame:
    """Rows with ``missing_fields``; a row is valid when the array is empty."""
    return rows.withColumn("missing_fields", missing_fields(required))


def valid_rows(split: DataFrame) -> DataFrame:
    return split.where(F.size("missing_fields") == 0).drop("missing_fields")


def rejected_rows(split: DataFrame) -> DataFrame:
    return split.where(F.size("missing_fields") > 0)


def deleted_key_tombstones(destination: DataFrame, valid: DataFrame, cycles: DataFrame, as_of,
                           keys: list[str] = V4_INVOICE_KEY) -> DataFrame:
    """Destination keys in scanned cycles that no valid source row yields, stamped ``as_of``.

    Keys compare column by column exactly; a NULL part never matches, and
    keys of rejected rows count as gone.  Cycles not scanned are never touched.
    """
    at = instant(as_of)
    d = (destination.select(*keys)
         .join(cycles.select("billing_cycle"), "billing_cycle", "left_semi")
         .distinct())
    gone = d.join(valid.select(*keys), keys, "left_anti")
    return gone.select(*keys, at.alias("deleted_at"))


def v4_invoice_sync(valid: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Change set for v4_invoices: valid rows (``deleted_at`` NULL) plus tombstones."""
    live = valid.select(*V4_INVOICE_KEY, "status", "is_trial", "subtotal", "total",
                        F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
    return live.unionByName(tombstones, allowMissingColumns=True).select(
        *V4_INVOICE_KEY, "status", "is_trial", "subtotal", "total", "deleted_at")
