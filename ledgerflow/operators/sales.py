"""Sales models: CRM history, first cycles, usage over both billing systems, growth,
payment requests and the revenue, churn and overdue reports.

Sales keeps accounts whose ``is_test`` IS NOT TRUE (NULL kept).  A NULL
``is_trial`` is not a trial.  Usage sides are aggregated to their keys before
they meet, so no join multiplies measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.keys import surrogate_key
from ledgerflow.functions.lookups import SERVICE_NAMES, V4_USAGE_SERVICES, lookup
from ledgerflow.functions.timekeys import LOCAL_TZ, cycle_month, cycle_of, to_local
from ledgerflow.operators.changes import scd2_snapshot
from ledgerflow.operators.joins import salted_join
from ledgerflow.schemas import TOTAL, V4_INVOICE_KEY

OPEN_OR_PAID = ("open", "paid")
USAGE_KEY = ["billing_cycle", "account_id", "service_type"]
MEASURES = ["usage_open", "total_open", "total_paid", "subtotal", "total", "discount"]
CUSTOMER_COLUMNS = ["customer_key", "id", "email", "customer_code", "customer_type", "sale", "sale_team",
                    "is_test"]


def _not_trial() -> Column:
    return ~F.col("is_trial").eqNullSafe(True)


def _not_test() -> Column:
    return ~F.col("is_test").eqNullSafe(True)


# -- CRM history -----------------------------------------------------------------

def customer_key() -> Column:
    """Hash of the columns whose change makes a new customer version."""
    return surrogate_key("id", "email", "customer_code", "sale", "sale_team")


def quarantine_customers(crm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CRM rows into usable ones and those with a NULL or repeated email, which get a ``reason``.

    Emails are counted with an aggregate and matched back with semi and anti
    joins, so NULL emails never gather in one window partition.
    """
    nonnull = crm.where(F.col("email").isNotNull())
    once = nonnull.groupBy("email").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("email")
    ok = nonnull.join(once, "email", "left_semi").select(*crm.columns)
    repeated = nonnull.join(once, "email", "left_anti").select(*crm.columns)
    return ok, crm.where(F.col("email").isNull()).withColumn("reason", F.lit("null_email")).unionByName(
        repeated.withColumn("reason", F.lit("repeated_email")))


def snapshot_customers(crm: DataFrame, history: DataFrame | None, as_of) -> DataFrame:
    """CRM history by email: a new version when the customer key changes."""
    ok, _ = quarantine_customers(crm)
    current = ok.select(customer_key().alias("customer_key"), "id", "email", "customer_code", "customer_type",
                        "sale", "sale_team", "is_test")
    return scd2_snapshot(history, current, "email", ["customer_key"], as_of)


def dim_customer(history: DataFrame) -> DataFrame:
    """Open version of each customer."""
    return history.where(F.col("valid_to").isNull())


# -- accounts and first cycles -----------------------------------------------------

def dim_first_cycle(invoices: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Cycle of each account's earliest non-trial open or paid invoice.

    Earliest by ``_created`` (NULL last), ties to the smaller id; a NULL cycle
    falls back to the cycle of the local creation month.  The pick is a
    ``min(struct)`` aggregate, combined map-side, so a large account is never
    sorted whole in one task.
    """
    q = invoices.where(F.col("status").isin(*OPEN_OR_PAID) & _not_trial() & F.col("account_id").isNotNull())
    best = q.groupBy("account_id").agg(F.min(F.struct(
        F.col("_created").isNull().alias("_late"), F.col("_created").alias("_c"), F.col("id").alias("_id"),
        F.col("billing_cycle").alias("_cycle"))).alias("_b"))
    return best.select("account_id", F.coalesce(F.col("_b._cycle"), cycle_of(to_local(F.col("_b._c"), tz)))
                       .alias("first_cycle"))


def dim_first_cycle_incremental(invoices: DataFrame, existing: DataFrame | None, tz: str = LOCAL_TZ) -> DataFrame:
    """Existing first cycles plus those of accounts seen for the first time; never revises."""
    if existing is None:
        return dim_first_cycle(invoices, tz)
    fresh = dim_first_cycle(invoices.join(existing.select("account_id"), "account_id", "left_anti"), tz)
    return existing.select("account_id", "first_cycle").unionByName(fresh)


def dim_sale_account(accounts: DataFrame, first_cycle: DataFrame) -> DataFrame:
    fc = first_cycle.select(F.col("account_id").alias("_fa"), "first_cycle")
    return (accounts.join(fc, accounts["id"] == fc["_fa"], "left")
            .select("id", "email", "tenant_id", "payment_type", "first_cycle", "is_test"))


# -- usage -------------------------------------------------------------------------------

def _sum(c: Column | str) -> Column:
    return F.sum(c).cast(TOTAL)


def usages_v3(invoices: DataFrame) -> DataFrame:
    """Usage of version-3 (or unversioned) invoices per (cycle, account, service)."""
    v = F.col("billing_version")
    q = invoices.where(F.col("status").isin(*OPEN_OR_PAID) & _not_trial() & (v.startswith("3") | v.isNull()))
    g = q.groupBy(*USAGE_KEY).agg(
        _sum(F.when(F.col("status") == "open", F.col("total")).otherwise(F.lit(0))).alias("total_open"),
        _sum(F.when(F.col("status") == "paid", F.col("total")).otherwise(F.lit(0))).alias("total_paid"),
        _sum("subtotal").alias("subtotal"), _sum("total").alias("total"))
    return g.select(*USAGE_KEY, F.lit(0).cast(TOTAL).alias("usage_open"), "total_open", "total_paid",
                    "subtotal", "total", (F.col("subtotal") - F.col("total")).cast(TOTAL).alias("discount"))


def usage_bills(bills: DataFrame, services: dict[int, str] = SERVICE_NAMES,
                counted: tuple[str, ...] = V4_USAGE_SERVICES) -> DataFrame:
    """Active or closed usage bills of the counted services, with ``service_type``."""
    named = bills.withColumn("service_type", lookup("service_id", services))
    return named.where((F.col("bill_type") == "usage") & F.col("status").isin("active", "closed")
                       & F.col("service_type").isin(*counted))


def v4_invoice_amounts(v4_invoices: DataFrame) -> DataFrame:
    """Open and paid totals of non-trial v4 invoices per usage key."""
    q = v4_invoices.where(F.col("status").isin(*OPEN_OR_PAID) & _not_trial())
    return q.groupBy(*USAGE_KEY).agg(
        _sum(F.when(F.col("status") == "open", F.col("total"))).alias("_open"),
        _sum(F.when(F.col("status") == "paid", F.col("total"))).alias("_paid"))


def usages_v4(bills: DataFrame, bill_lines: DataFrame, v4_invoices: DataFrame,
              services: dict[int, str] = SERVICE_NAMES, counted: tuple[str, ...] = V4_USAGE_SERVICES) -> DataFrame:
    """Usage of version-4 billing per bill key (cycle, account, service).

    Bill totals come from bills, subtotal and total from bill lines (summed
    per bill first), open and paid from v4 invoices; missing values count 0
    and keys match by plain equality.
    """
    b = usage_bills(bills, services, counted).select(F.col("id").alias("bill_id"), *USAGE_KEY,
                                                     F.col("total").alias("_bill_total"))
    per_bill = bill_lines.groupBy("bill_id").agg(F.sum("subtotal").alias("_ls"), F.sum("total").alias("_lt"))
    bill_side = (b.join(per_bill, "bill_id", "left").groupBy(*USAGE_KEY)
                 .agg(_sum("_bill_total").alias("_bill_total"), _sum("_ls").alias("_ls"), _sum("_lt").alias("_lt")))
    inv = v4_invoice_amounts(v4_invoices).select(*[F.col(k).alias(f"_i_{k}") for k in USAGE_KEY], "_open", "_paid")
    on = [bill_side[k] == inv[f"_i_{k}"] for k in USAGE_KEY]
    j = bill_side.join(inv, on, "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(TOTAL)

    return j.select(*USAGE_KEY, (z("_bill_total") - z("_open")).cast(TOTAL).alias("usage_open"),
                    z("_open").alias("total_open"), z("_paid").alias("total_paid"), z("_ls").alias("subtotal"),
                    z("_lt").alias("total"), (z("_ls") - z("_lt")).cast(TOTAL).alias("discount"))


def fact_usages(v3: DataFrame, v4: DataFrame) -> DataFrame:
    """The six measures of both billing systems added per (cycle, account, service)."""
    both = v3.select(*USAGE_KEY, *MEASURES).unionByName(v4.select(*USAGE_KEY, *MEASURES))
    return both.groupBy(*USAGE_KEY).agg(*[_sum(m).alias(m) for m in MEASURES])


def fact_growth(usages: DataFrame) -> DataFrame:
    """Change in total and subtotal from the previous observed cycle per (account, service).

    Any ``01-MM-yyyy`` cycle counts; rows with another or none drop out.  The
    window partitions hold one row per cycle of one series.
    """
    j = usages.withColumn("billing_month", cycle_month("billing_cycle")).where("billing_month is not null")
    w = Window.partitionBy("account_id", "service_type").orderBy("billing_month")
    prev_t = F.lag("total", 1, 0).over(w).cast(TOTAL)
    prev_s = F.lag("subtotal", 1, 0).over(w).cast(TOTAL)
    out = j.select("account_id", "service_type", "billing_cycle", "billing_month",
                   F.col("total").alias("total_in_cycle"), prev_t.alias("previous_total"),
                   F.col("subtotal").alias("subtotal_in_cycle"), prev_s.alias("previous_subtotal"))
    return out.select("account_id", "service_type", "billing_cycle", "billing_month", "total_in_cycle",
                      "previous_total",
                      (F.col("total_in_cycle") - F.col("previous_total")).cast(TOTAL).alias("growth_amount_total"),
                      "subtotal_in_cycle", "previous_subtotal",
                      (F.col("subtotal_in_cycle") - F.col("previous_subtotal")).cast(TOTAL)
                      .alias("growth_amount_subtotal"))


# -- payment requests and reports ------------------------------------------------------------

REQUEST_AMOUNTS = ["balance", "primary_balance", "promotion_balance", "topup", "this_month_debt",
                   "other_month_debt"]
# Columns whose hash spreads one hot account's payment requests over salts.
REQUEST_SPREAD = ["billing_cycle", "month", "due_date", "balance", "topup", "this_month_debt"]


def whitelist_dates(whitelist: DataFrame) -> DataFrame:
    """Earliest non-NULL whitelist date per email (NULL when all are NULL)."""
    return whitelist.groupBy("email").agg(F.min("date").alias("_wl_date"), F.lit(True).alias("_wl"))


def fact_payment_requests(requests: DataFrame, sale_accounts: DataFrame, whitelist: DataFrame,
                          tz: str = LOCAL_TZ) -> DataFrame:
    """Requests matched to accounts by tenant, with local due date, minus whitelist-suppressed ones.

    A reseller's tenant holds a large share of requests, so the tenant join is salted.
    """
    acc = sale_accounts.select(F.col("id").alias("account_id"), F.col("tenant_id").alias("_tenant"),
                               F.col("email").alias("_email"))
    r = salted_join(requests, acc, "tenant_id", "_tenant", "id")
    wl = whitelist_dates(whitelist)
    j = r.join(wl, r["_email"] == wl["email"], "left")
    due = to_local(F.col("due_date"), tz)
    keep = F.col("_wl").isNull() | (F.col("_wl_date").isNotNull() & (due < F.col("_wl_date")))
    return j.where(keep).select("account_id", "billing_cycle", "month", due.alias("due_date"), *REQUEST_AMOUNTS)


def _customers_by_email(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("email").alias("_c_email"), F.col("sale").alias("sale_name"), "customer_type",
                            "sale_team", F.col("is_test").alias("_c_is_test"))


def report_revenue(usages: DataFrame, sale_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage of non-test accounts with payment type, first cycle and CRM owner."""
    acc = sale_accounts.where(_not_test()).select(F.col("id").alias("_acc"), "email", "payment_type",
                                                  "first_cycle")
    j = usages.join(acc, usages["account_id"] == acc["_acc"])
    c = _customers_by_email(customers)
    j = j.join(c, j["email"] == c["_c_email"], "left")
    return j.select("email", "payment_type", F.lit("").alias("type"), "billing_cycle", "service_type", *MEASURES,
                    "first_cycle", "sale_name", "customer_type", "sale_team", F.col("_c_is_test").alias("is_test"))


def report_churn_customers(requests: DataFrame, sale_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Requests of non-test accounts with debts, balances and sales owner."""
    acc = sale_accounts.where(_not_test()).select(F.col("id").alias("_acc"), "email", "payment_type")
    j = salted_join(requests, acc, "account_id", "_acc", REQUEST_SPREAD)
    c = _customers_by_email(customers)
    j = j.join(c, j["email"] == c["_c_email"], "left")
    return j.select("email", "payment_type", F.lit("").alias("type"), "billing_cycle", "month", "due_date",
                    "balance", "topup", "this_month_debt", "other_month_debt", "sale_name", "sale_team",
                    "primary_balance", "promotion_balance")


def report_overdue_payment_request(requests: DataFrame, sale_accounts: DataFrame) -> DataFrame:
    """Requests of non-test accounts with debts and primary balance."""
    acc = sale_accounts.where(_not_test()).select(F.col("id").alias("_acc"), "email")
    j = salted_join(requests, acc, "account_id", "_acc", REQUEST_SPREAD)
    return j.select("email", "billing_cycle", "month", "due_date", "balance", "topup", "this_month_debt",
                    "other_month_debt", "primary_balance")


def v4_invoices_table(sync: DataFrame) -> DataFrame:
    """The v4_invoices rows a change set gives on an empty destination."""
    return sync.where(F.col("deleted_at").isNull()).select(*V4_INVOICE_KEY, "status", "is_trial", "subtotal",
                                                           "total")


