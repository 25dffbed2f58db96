"""Declared schemas of the replicated billing, CRM and document-store tables.

Sources are always read under these schemas, never by inference: money is
``decimal(18,2)``, ids are ``bigint`` and times are ``timestamp_ntz`` holding
UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _schema(
    ("id", T.LongType()), ("tenant_id", T.StringType()), ("email", T.StringType()),
    ("payment_type", T.StringType()), ("is_test", T.BooleanType()), ("_updated", TS),
)
CRM_CUSTOMERS = _schema(
    ("id", T.LongType()), ("email", T.StringType()), ("customer_code", T.StringType()),
    ("customer_type", T.StringType()), ("sale", T.StringType()), ("sale_team", T.StringType()),
    ("is_test", T.BooleanType()), ("_updated", TS),
)
PAYMENTS = _schema(
    ("id", T.LongType()), ("method", T.StringType()), ("notes", T.StringType()), ("_updated", TS),
)
INVOICES = _schema(
    ("id", T.LongType()), ("account_id", T.LongType()), ("service_type", T.StringType()),
    ("status", T.StringType()), ("billing_cycle", T.StringType()), ("billing_version", T.StringType()),
    ("is_trial", T.BooleanType()), ("subtotal", MONEY), ("total", MONEY),
    ("_created", TS), ("_updated", TS),
)
INVOICE_LINES = _schema(
    ("id", T.LongType()), ("product_name", T.StringType()), ("subtotal", MONEY), ("total", MONEY),
    ("_updated", TS),
)
INVOICE_INVOICE_LINE = _schema(("invoice_id", T.LongType()), ("invoice_line_id", T.LongType()))
BILLS = _schema(
    ("id", T.LongType()), ("account_id", T.LongType()), ("service_id", T.LongType()),
    ("billing_cycle", T.StringType()), ("bill_type", T.StringType()), ("status", T.StringType()),
    ("subtotal", MONEY), ("total", MONEY), ("_updated", TS),
)
BILL_LINES = _schema(("bill_id", T.LongType()), ("subtotal", MONEY), ("total", MONEY), ("_updated", TS))
BALANCE_ADJUSTMENTS = _schema(
    ("id", T.LongType()), ("account_id", T.LongType()), ("invoice_id", T.LongType()),
    ("payment_id", T.LongType()), ("balance_type_id", T.LongType()), ("type", T.StringType()),
    ("amount", MONEY), ("account_balance", MONEY), ("_created", TS), ("_updated", TS),
)
MONTHLY_SNAPSHOT_BALANCES = _schema(
    ("balance_snapshot_id", T.StringType()), ("account_id", T.LongType()), ("month", T.StringType()),
    ("primary_balance", MONEY), ("promotion_balance", MONEY), ("valid_from", TS), ("valid_to", TS),
)
PAYMENT_REQUESTS = _schema(
    ("id", T.StringType()), ("tenant_id", T.StringType()), ("billing_cycle", T.StringType()),
    ("month", T.StringType()), ("due_date", TS), ("balance", MONEY), ("primary_balance", MONEY),
    ("promotion_balance", MONEY), ("topup", MONEY), ("this_month_debt", MONEY),
    ("other_month_debt", MONEY),
)
WHITELIST_USERS = _schema(("email", T.StringType()), ("date", TS))

BILLING_TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "crm_customers": CRM_CUSTOMERS,
    "payments": PAYMENTS,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "invoice_invoice_line": INVOICE_INVOICE_LINE,
    "bills": BILLS,
    "bill_lines": BILL_LINES,
    "balance_adjustments": BALANCE_ADJUSTMENTS,
    "monthly_snapshot_balances": MONTHLY_SNAPSHOT_BALANCES,
    "payment_requests": PAYMENT_REQUESTS,
    "whitelist_users": WHITELIST_USERS,
}

# The v4_invoices table kept by the version-4 extraction.
V4_INVOICE_KEY = ["billing_cycle", "account_id", "service_type", "invoice_id"]
V4_INVOICES = _schema(
    ("billing_cycle", T.StringType()), ("account_id", T.LongType()), ("service_type", T.StringType()),
    ("invoice_id", T.LongType()), ("status", T.StringType()), ("is_trial", T.BooleanType()),
    ("subtotal", TOTAL), ("total", TOTAL),
)
