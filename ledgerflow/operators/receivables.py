"""What customers have paid for and not used, and what they owe and have not paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timekeys import LOCAL_TZ, cycle_month, instant, to_local
from ledgerflow.operators import calendars
from ledgerflow.schemas import TOTAL

WALLET = ["account_id", "balance_type"]


def _hour(local: str) -> Column:
    """Hours since 1970 of a wall time."""
    return F.unix_date(F.to_date(local)) * 24 + F.hour(local)


def prepaid_liability(ledger: DataFrame, accounts: DataFrame, as_of, tz: str = LOCAL_TZ) -> DataFrame:
    """The unspent part of every top-up in the ledger fact before ``as_of``, the oldest spent first.

    A wallet's charges use up its top-ups in order of ``created_at`` and id,
    earlier or later ones alike.  What is left of a top-up thus follows from
    the top-ups before it and the sum of all charges.  Rows without a time or
    a positive amount take no part; accounts must have ``is_test`` false.

    A reseller's wallet may hold a large share of the ledger, so its rows are
    never sorted together: totals per hour are summed up first, hours that are
    spent whole drop out, and only the top-ups of one hour meet in a task.
    """
    rows = ledger.where((F.col("created_at") < to_local(instant(as_of), tz)) & (F.col("amount") > 0)).withColumn(
        "hour", _hour("created_at"))
    topups = rows.where(F.col("type") == "increase")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0)).cast(TOTAL)

    hours = rows.groupBy(*WALLET, "hour").agg(total("increase").alias("added"), total("decrease").alias("spent"))
    wallet = Window.partitionBy(*WALLET)
    until = F.sum("added").over(wallet.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # how much of the hour's top-ups the charges reach into
    reach = (F.sum("spent").over(wallet) - until + F.col("added")).alias("reach")
    left = hours.select(*WALLET, "hour", "added", reach).where("added > reach").drop("added")
    owners = accounts.where(F.col("is_test").eqNullSafe(False)).select(F.col("id").alias("account_id"), "email")
    order = Window.partitionBy(*WALLET, "hour").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unspent = F.least(F.col("amount").cast(TOTAL), (F.sum("amount").over(order) - F.col("reach")).cast(TOTAL))
    return topups.join(left.join(owners, "account_id"), [*WALLET, "hour"]).select(
        F.col("id").alias("balance_adjustment_id"), "account_id", "email", "balance_type", "created_at", "amount",
        unspent.alias("unspent")).where("unspent > 0")


# Columns of the ageing report and the days late they hold, up to and including the last.
AGES: tuple[tuple[str, int | None, int | None], ...] = (
    ("not_due", None, 0), ("late_1_30", 1, 30), ("late_31_60", 31, 60), ("late_61_90", 61, 90), ("late_over_90", 91, None))


def receivables_aging(invoices: DataFrame, accounts: DataFrame, day: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Open invoice amounts per account by days past the due date on the local date ``day``.

    Trials and test accounts are left out.  Postpaid invoices fall due by
    their cycle, prepaid ones by their local creation date; those of other
    accounts, or without the value needed, count as ``no_due_date``.  Invoices
    are summed up per cycle and date before they meet their account.
    """
    open_ = invoices.where((F.col("status") == "open") & ~F.col("is_trial").eqNullSafe(True))
    sums = open_.groupBy("account_id", "billing_cycle", F.to_date(to_local("_created", tz)).alias("created")).agg(
        F.sum("total").cast(TOTAL).alias("total"), F.count("*").alias("invoices"))
    known = accounts.where(~F.col("is_test").eqNullSafe(True)).select(F.col("id").alias("account_id"), "email", "payment_type")
    postpaid = calendars.postpaid_due_dates(open_.where(cycle_month("billing_cycle").isNotNull())).select(
        "billing_cycle", F.to_date("invoice_due").alias("by_cycle"))
    prepaid = calendars.prepaid_due_dates(open_, tz=tz).select(
        F.col("invoice_created").alias("created"), F.to_date("invoice_due").alias("by_date"))
    due = F.when(F.col("payment_type") == "postpaid", F.col("by_cycle")).when(F.col("payment_type") == "prepaid", F.col("by_date"))
    late = F.datediff(F.lit(day).cast("date"), due)
    rows = sums.join(known, "account_id").join(postpaid, "billing_cycle", "left").join(prepaid, "created", "left").withColumn("late", late)

    def owed(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("total"))), F.lit(0)).cast(TOTAL).alias(name)

    ages = [owed((F.col("late") >= (-10 ** 6 if first is None else first)) & (F.col("late") <= (10 ** 6 if last is None else last)), name)
            for name, first, last in AGES]
    return rows.groupBy("account_id", "email", "payment_type").agg(
        F.sum("invoices").alias("open_invoices"), *ages, owed(F.col("late").isNull(), "no_due_date"))
