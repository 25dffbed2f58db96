"""Accounting models: dimensions, the wallet ledger, top-up and charge reports, balances and statements.

Money stays ``decimal`` end to end; sums are ``decimal(38,2)``.  Accounting
keeps only accounts whose ``is_test`` IS FALSE (NULL dropped).  Statements
aggregate the ledger per (account, month) before any join, so the join
inputs are bounded by accounts x months rather than ledger rows.  The
per-row top-up and charge reports join ledger rows to accounts with a salted
join, since one reseller account holds a large share of the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.lookups import WALLET_NAMES, lookup
from ledgerflow.functions.timekeys import LOCAL_TZ, date_id, instant, month_key, shift_month, to_local
from ledgerflow.operators.joins import left_join_spreading_nulls, salted_join
from ledgerflow.schemas import TOTAL

OPEN_OR_PAID = ("open", "paid")


def _non_test(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("is_test").eqNullSafe(False))


def dim_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", "email", "payment_type", "is_test")


def dim_invoices(invoices: DataFrame) -> DataFrame:
    """Open or paid invoices, trials included; times renamed, not converted."""
    return invoices.where(F.col("status").isin(*OPEN_OR_PAID)).select(
        "account_id", "id", "service_type", "status", "billing_cycle", "is_trial", "billing_version",
        F.col("_created").alias("created_at"), F.col("_updated").alias("updated_at"))


def dim_payments(payments: DataFrame) -> DataFrame:
    return payments.select("id", "method", "notes")


def wallet_name(balance_type_id: Column | str, names: dict[int, str] = WALLET_NAMES) -> Column:
    """Wallet name of a balance type; 'primary' when NULL or unnamed."""
    return lookup(balance_type_id, names, "primary")


def fact_balance_adjustments(adjustments: DataFrame, tz: str = LOCAL_TZ,
                             names: dict[int, str] = WALLET_NAMES) -> DataFrame:
    """The wallet ledger with local date and month keys and the wallet name."""
    created = to_local("_created", tz)
    return adjustments.select(
        "id", "account_id", "invoice_id", "payment_id",
        date_id(created).alias("date_id"), month_key(created).alias("month"),
        created.alias("created_at"), to_local("_updated", tz).alias("updated_at"),
        "account_balance", "amount", wallet_name("balance_type_id", names).alias("balance_type"), "type")


def _split(amount: Column, primary: bool) -> Column:
    return F.when(F.col("_primary") if primary else ~F.col("_primary"), amount).otherwise(F.lit(0))


def _movements(ledger: DataFrame, kind: str, reference: str) -> DataFrame:
    """Ledger rows of one type with only what their report needs, as they are shuffled several times."""
    return ledger.where(F.col("type") == kind).select(
        "id", "account_id", reference, "month", "created_at", "amount", (F.col("balance_type") == "primary").alias("_primary"))


def report_increase_balance_adjustments(ledger: DataFrame, payments: DataFrame, accounts: DataFrame,
                                        ordered: bool = True) -> DataFrame:
    """Top-ups of non-test accounts with payment method and notes, ordered by time.

    ``ordered=False`` leaves out the final sort, for results that feed
    another aggregate or a stream.
    """
    inc = _movements(ledger, "increase", "payment_id")
    acc = _non_test(accounts).select(F.col("id").alias("_acc"), "email")
    pay = payments.select(F.col("id").alias("_pay"), "method", "notes")
    j = salted_join(inc, acc, "account_id", "_acc", "id")
    j = left_join_spreading_nulls(j, pay, "payment_id", "_pay", "id")
    if ordered:
        j = j.orderBy(F.col("created_at").asc_nulls_last())
    return j.select(
        "email", "month", "created_at", "method", F.col("amount").alias("total_amount"),
        _split(F.col("amount"), True).cast("double").alias("primary_amount"),
        _split(F.col("amount"), False).cast("double").alias("promotion_amount"),
        "notes")


def report_decrease_balance_adjustments(ledger: DataFrame, invoices_dim: DataFrame, accounts: DataFrame,
                                        ordered: bool = True) -> DataFrame:
    """Charges of non-test accounts with the open or paid invoice's service and cycle.

    Ordered by email, service and time unless ``ordered=False``.
    """
    dec = _movements(ledger, "decrease", "invoice_id")
    acc = _non_test(accounts).select(F.col("id").alias("_acc"), "email")
    inv = invoices_dim.select(F.col("id").alias("_inv"), "service_type", "billing_cycle")
    j = salted_join(dec, acc, "account_id", "_acc", "id")
    j = left_join_spreading_nulls(j, inv, "invoice_id", "_inv", "id")
    if ordered:
        j = j.orderBy(F.col("email").asc_nulls_last(), F.col("service_type").asc_nulls_last(),
                      F.col("created_at").asc_nulls_last())
    return j.select(
        F.col("id").alias("balance_adjustment_id"), "email", "month", "created_at", "service_type",
        "billing_cycle", F.col("amount").alias("total_amount"),
        _split(F.col("amount"), True).cast("decimal(18,2)").alias("primary_amount"),
        _split(F.col("amount"), False).cast("decimal(18,2)").alias("promotion_amount"),
        F.col("_inv").alias("invoice_id"))


def report_customer_usages(decreases: DataFrame) -> DataFrame:
    return decreases.select("balance_adjustment_id", "billing_cycle", "email", "service_type", "invoice_id",
                            "created_at", F.col("total_amount").alias("total"))


def report_monthly_customer_usages(decreases: DataFrame) -> DataFrame:
    """Charges per (billing cycle, email); a NULL cycle forms its own group."""
    return decreases.groupBy("billing_cycle", "email").agg(
        F.sum("total_amount").cast(TOTAL).alias("total"),
        F.sum("promotion_amount").cast(TOTAL).alias("promotion_amount"),
        F.sum("primary_amount").cast(TOTAL).alias("primary_amount"))


def signed_amount(type_col: str = "type", amount_col: str = "amount") -> Column:
    """``amount`` for increases, ``-amount`` for decreases, 0 for any other type."""
    return (F.when(F.col(type_col) == "increase", F.col(amount_col))
            .when(F.col(type_col) == "decrease", -F.col(amount_col)).otherwise(F.lit(0)))


def live_balances(adjustments: DataFrame, as_of) -> DataFrame:
    """Wallet balances as the ledger shows them before ``as_of``.

    One row per (account_id, balance_type_id), a NULL type being a key of
    its own: ``amount`` is the signed sum, ``_updated`` the latest ledger time.
    """
    at = instant(as_of)
    return (adjustments.where(F.col("_updated") < at)
            .groupBy("account_id", "balance_type_id")
            .agg(F.sum(signed_amount()).cast(TOTAL).alias("amount"), F.max("_updated").alias("_updated")))


def snapshot_rows(balances: DataFrame, as_of, tz: str = LOCAL_TZ, names: dict[int, str] = WALLET_NAMES) -> DataFrame:
    """Month-end snapshot rows of live balances taken at ``as_of``.

    The wallet named primary is one balance and all others with a name are the
    promotion balance (NULL when the account has none); types without a name
    count in neither.  The key is the account id
    followed by the local month of ``as_of``; ``month`` labels the month
    before it, taken after converting to local time.  Balances without an
    account have no key and are left out.
    """
    at = instant(as_of)
    current_month = month_key(to_local(at, tz))
    wallet = lookup("balance_type_id", names)
    per_account = balances.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sum(F.when(wallet == "primary", F.col("amount"))).cast(TOTAL).alias("primary_balance"),
        F.sum(F.when(wallet != "primary", F.col("amount"))).cast(TOTAL).alias("promotion_balance"))
    return per_account.select(
        F.concat(F.col("account_id").cast("string"), current_month).alias("balance_snapshot_id"),
        "account_id", shift_month(current_month, -1).alias("month"), "primary_balance", "promotion_balance")


def monthly_balance_snapshot(balances: DataFrame, history: DataFrame | None, as_of, tz: str = LOCAL_TZ,
                             names: dict[int, str] = WALLET_NAMES) -> DataFrame:
    """History of month-end balances after adding the snapshot at ``as_of`` (type 2 on both amounts)."""
    from ledgerflow.operators.changes import scd2_snapshot

    rows = snapshot_rows(balances, as_of, tz, names)
    hist = None
    if history is not None:
        hist = history.select("balance_snapshot_id", "account_id", "month",
                              F.col("primary_balance").cast(TOTAL).alias("primary_balance"),
                              F.col("promotion_balance").cast(TOTAL).alias("promotion_balance"),
                              "valid_from", "valid_to")
    return scd2_snapshot(hist, rows, "balance_snapshot_id", ["primary_balance", "promotion_balance"], as_of)


STATEMENT_COLUMNS = [
    "report_key", "email", "month",
    "primary_balance_start", "promotion_balance_start",
    "primary_amount_increased", "promotion_amount_increased",
    "primary_amount_decreased", "promotion_amount_decreased",
    "primary_balance_end", "promotion_balance_end",
    "primary_balance_recalculated", "promotion_balance_recalculated",
]


def monthly_movements(ledger: DataFrame) -> DataFrame:
    """Increases and decreases per (account, month) and wallet kind, from the ledger fact."""
    is_primary = F.col("balance_type") == "primary"
    inc = F.col("type") == "increase"
    dec = F.col("type") == "decrease"

    def s(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(TOTAL)

    return (ledger.where(inc | dec).groupBy("account_id", "month").agg(
        s(inc & is_primary).alias("primary_amount_increased"),
        s(inc & ~is_primary).alias("promotion_amount_increased"),
        s(dec & is_primary).alias("primary_amount_decreased"),
        s(dec & ~is_primary).alias("promotion_amount_decreased")))


def report_customer_balances(ledger: DataFrame, snapshots: DataFrame, accounts: DataFrame,
                             since_month: Column | str | None = None) -> DataFrame:
    """Monthly wallet statement per account.

    One row per (account, ledger month) with a movement, for non-test
    accounts, from the month after the earliest open snapshot month to the
    latest.  Openings are the previous month's open snapshot, closings this
    month's; missing values count 0.  ``since_month`` (a scalar column or
    text, NULL meaning none) restricts the ledger to months from it on and the
    snapshots to the month before it on, which is what an incremental run
    recomputes.
    """
    # a month taken twice may have two open versions; the later one counts
    snaps = (snapshots.where(F.col("valid_to").isNull()).groupBy("account_id", "month")
             .agg(F.max(F.struct("valid_from", "primary_balance", "promotion_balance")).alias("s"))
             .select("account_id", "month", "s.primary_balance", "s.promotion_balance"))
    if since_month is not None:
        since = F.lit(since_month) if isinstance(since_month, str) else since_month
        snaps = snaps.where(since.isNull() | (F.col("month") >= shift_month(since, -1)))
        # on the ledger itself: stored by month, earlier months are not read
        ledger = ledger.where(F.col("month") >= F.coalesce(since, F.lit("")))
    moves = monthly_movements(ledger)
    lo = snaps.agg(F.min("month")).scalar()
    hi = snaps.agg(F.max("month")).scalar()
    moves = moves.where((F.col("month") > lo) & (F.col("month") <= hi))
    acc = _non_test(accounts).select(F.col("id").alias("account_id"), "email")
    rows = moves.join(acc, "account_id").withColumn("_prev", shift_month(F.col("month"), -1))
    start = snaps.select(F.col("account_id").alias("_sa"), F.col("month").alias("_sm"),
                         F.col("primary_balance").alias("_ps"), F.col("promotion_balance").alias("_qs"))
    end = snaps.select(F.col("account_id").alias("_ea"), F.col("month").alias("_em"),
                       F.col("primary_balance").alias("_pe"), F.col("promotion_balance").alias("_qe"))
    j = (rows.join(start, (rows["account_id"] == start["_sa"]) & (rows["_prev"] == start["_sm"]), "left")
         .join(end, (rows["account_id"] == end["_ea"]) & (rows["month"] == end["_em"]), "left"))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(TOTAL)

    out = j.select(
        F.concat(F.col("account_id").cast("string"), F.col("month")).alias("report_key"),
        "email", "month",
        z("_ps").alias("primary_balance_start"), z("_qs").alias("promotion_balance_start"),
        "primary_amount_increased", "promotion_amount_increased",
        "primary_amount_decreased", "promotion_amount_decreased",
        z("_pe").alias("primary_balance_end"), z("_qe").alias("promotion_balance_end"))
    return out.select(
        *STATEMENT_COLUMNS[:11],
        (F.col("primary_balance_start") + F.col("primary_amount_increased")
         - F.col("primary_amount_decreased")).cast(TOTAL).alias("primary_balance_recalculated"),
        (F.col("promotion_balance_start") + F.col("promotion_amount_increased")
         - F.col("promotion_amount_decreased")).cast(TOTAL).alias("promotion_balance_recalculated"))


def report_customer_balances_incremental(ledger: DataFrame, snapshots: DataFrame, accounts: DataFrame,
                                         existing: DataFrame | None) -> DataFrame:
    """Extend a stored statement from its latest month on and merge on ``report_key``.

    An empty or missing statement is a first run and gives the full statement.
    """
    from ledgerflow.operators.changes import incremental_merge

    if existing is None:
        return report_customer_balances(ledger, snapshots, accounts)
    since = existing.agg(F.max("month")).scalar()
    fresh = report_customer_balances(ledger, snapshots, accounts, since_month=since)
    return incremental_merge(existing.select(*STATEMENT_COLUMNS), fresh, "report_key")


def restate_statement(ledger: DataFrame, snapshots: DataFrame, accounts: DataFrame, existing: DataFrame,
                      months: DataFrame) -> DataFrame:
    """Recompute the statement months listed in ``months`` (column ``month``), and only those, and merge them in."""
    from ledgerflow.operators.changes import incremental_merge

    # a ledger has few months, and of one stored by month only those listed are read
    listed = F.broadcast(months.select("month").distinct())
    fresh = report_customer_balances(ledger.join(listed, "month", "left_semi"), snapshots, accounts)
    return incremental_merge(existing.select(*STATEMENT_COLUMNS), fresh, "report_key")
