"""Small worked cases for the semantics that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions import code_digits, lookback_cursor, month_start_utc, surrogate_key
from ledgerflow.operators import accounting as acc
from ledgerflow.operators import  sales
from ledgerflow.operators import v4invoices as v4
from ledgerflow.operators.joins import left_join_spreading_nulls

TS = dt.datetime


def frame(spark, schema: T.StructType, rows):
    return spark.createDataFrame(rows, schema)


def ledger_rows(spark, rows):
    """Ledger rows (id, account, invoice, payment, wallet, type, amount, created, updated)."""
    full = [(i, a, inv, pay, w, t, D(amt), None, c, u) for i, a, inv, pay, w, t, amt, c, u in rows]
    return frame(spark, schemas.BALANCE_ADJUSTMENTS, full)


def test_local_month_boundary(spark):
    df = spark.createDataFrame([(TS(2024, 1, 31, 16, 59, 59),), (TS(2024, 1, 31, 17, 0, 0),)],
                               T.StructType([T.StructField("_created", T.TimestampNTZType())]))
    led = ledger_rows(spark, [(1, 1, None, None, 4, "increase", "1", TS(2024, 1, 31, 16, 59, 59), None),
                              (2, 1, None, None, None, "increase", "1", TS(2024, 1, 31, 17, 0, 0), None)])
    out = acc.fact_balance_adjustments(led).orderBy("id").collect()
    assert [(r.date_id, r.month, r.balance_type) for r in out] == [
        ("2024-01-31", "2024-01", "primary"), ("2024-02-01", "2024-02", "primary")]
    assert out[1].created_at == TS(2024, 2, 1, 0, 0, 0)
    assert df.count() == 2


def test_utc_boundaries(spark):
    df = spark.createDataFrame([(TS(2024, 2, 29, 16, 59, 59),), (TS(2024, 2, 29, 17, 0, 0),)],
                               T.StructType([T.StructField("t", T.TimestampNTZType())]))
    got = df.select(month_start_utc("t").alias("m"), lookback_cursor("t").alias("c")).collect()
    assert [(r.m, r.c) for r in got] == [(TS(2024, 1, 31, 17), TS(2024, 2, 27, 17)),
                                         (TS(2024, 2, 29, 17), TS(2024, 2, 27, 17))]


def test_surrogate_key_text(spark):
    df = spark.createDataFrame([(7, "a@x", None, None, None)],
                               "id bigint, email string, customer_code string, sale string, sale_team string")
    got = df.select(surrogate_key("id", "email", "customer_code", "sale", "sale_team")).first()[0]
    marker = "_dbt_utils_surrogate_key_null_"
    assert got == hashlib.md5(f"7-a@x-{marker}-{marker}-{marker}".encode()).hexdigest()


def test_code_digits(spark):
    df = spark.createDataFrame([("TP0000007",), (None,)], "c string")
    assert [r[0] for r in df.select(code_digits("c")).collect()] == [7, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("TPX",)], "c string").select(code_digits("c")).collect()


def test_v4_cycles_newest_first(spark):
    inv = frame(spark, schemas.INVOICES, [
        (i, 1, "cdn", "paid", c, "4.0", False, D("1"), D("1"), None, None)
        for i, c in enumerate(["01-01-2023", "01-02-2023", "01-12-2023", "01-12-2023"])])
    assert [r.billing_cycle for r in v4.v4_billing_cycles(inv).collect()] == ["01-12-2023", "01-02-2023"]


def test_v4_rollup_and_required_fields(spark):
    inv = frame(spark, schemas.INVOICES, [(5, 9, "cdn", "open", "01-03-2024", "4.1", None, D("0"), D("0"), None, None),
                                          (6, None, "cdn", "open", "01-03-2024", "4.1", None, D("0"), D("0"), None, None)])
    lines = frame(spark, schemas.INVOICE_LINES, [(1, "cdn", D("10"), D("9"), None), (2, "cdn", D("5"), D("5"), None),
                                                 (3, "vod", D("3"), D("3"), None), (4, "", D("1"), D("1"), None)])
    bridge = frame(spark, schemas.INVOICE_INVOICE_LINE, [(5, 1), (5, 2), (5, 3), (6, 4), (6, 99)])
    roll = {(r.invoice_id, r.service_type): (r.subtotal, r.total) for r in v4.v4_invoice_rollup(inv, bridge, lines).collect()}
    assert roll == {(5, "cdn"): (D("15.00"), D("14.00")), (5, "vod"): (D("3.00"), D("3.00")), (6, ""): (D("1.00"), D("1.00"))}
    split = v4.required_field_split(v4.v4_invoice_rollup(inv, bridge, lines))
    missing = {r.invoice_id: r.missing_fields for r in split.where(F.col("invoice_id") == 6).collect()}
    assert missing == {6: ["account_id", "service_type"]}


def test_tombstones_only_in_scanned_cycles(spark):
    key = "billing_cycle string, account_id bigint, service_type string, invoice_id bigint"
    dest = spark.createDataFrame([("01-03-2024", 1, "a", 1), ("01-03-2024", 1, "b", 2), ("01-04-2024", 1, "c", 3)], key)
    valid = spark.createDataFrame([("01-03-2024", 1, "a", 1)], key)
    cycles = spark.createDataFrame([("01-03-2024",)], "billing_cycle string")
    out = v4.deleted_key_tombstones(dest, valid, cycles, "2025-01-01 00:00:00").collect()
    assert [(r.service_type, r.deleted_at) for r in out] == [("b", TS(2025, 1, 1))]


def _accounts(spark, rows):
    return frame(spark, schemas.ACCOUNTS, [(i, f"t{i}", e, "prepaid", test, None) for i, e, test in rows])


def test_is_test_filters_differ_between_accounting_and_sales(spark):
    accounts = _accounts(spark, [(1, "t@x", True), (2, "f@x", False), (3, "n@x", None)])
    led = acc.fact_balance_adjustments(ledger_rows(spark, [
        (i, i, None, None, 1, "increase", "10", TS(2024, 1, 2), TS(2024, 1, 2)) for i in (1, 2, 3)]))
    pays = frame(spark, schemas.PAYMENTS, [])
    assert [r.email for r in acc.report_increase_balance_adjustments(led, pays, accounts).collect()] == ["f@x"]
    fc = spark.createDataFrame([], "account_id bigint, first_cycle string")
    usage = spark.createDataFrame([("01-01-2024", i, "cdn", *[D("1")] * 6) for i in (1, 2, 3)],
                                  "billing_cycle string, account_id bigint, service_type string, usage_open decimal(38,2),"
                                  " total_open decimal(38,2), total_paid decimal(38,2), subtotal decimal(38,2),"
                                  " total decimal(38,2), discount decimal(38,2)")
    cust = spark.createDataFrame([], "email string, sale string, customer_type string, sale_team string, is_test boolean")
    rev = sales.report_revenue(usage, sales.dim_sale_account(accounts, fc), cust)
    assert sorted(r.email for r in rev.collect()) == ["f@x", "n@x"]


def test_charge_on_draft_invoice_keeps_row(spark):
    accounts = _accounts(spark, [(1, "a@x", False)])
    inv = frame(spark, schemas.INVOICES, [(7, 1, "cdn", "draft", "01-01-2024", "4.0", False, D("30"), D("30"), None, None)])
    led = acc.fact_balance_adjustments(ledger_rows(spark, [(1, 1, 7, None, 1, "decrease", "30", TS(2024, 1, 5), None)]))
    row = acc.report_decrease_balance_adjustments(led, acc.dim_invoices(inv), accounts).first()
    assert (row.invoice_id, row.service_type, row.billing_cycle, row.total_amount) == (None, None, None, D("30.00"))


def test_month_end_snapshot_pivot(spark):
    balances = spark.createDataFrame([(1, 1, D("100")), (1, 2, D("5")), (1, 3, D("7")), (1, 4, D("9"))],
                                     "account_id bigint, balance_type_id bigint, amount decimal(38,2)")
    row = acc.monthly_balance_snapshot(balances, None, "2024-02-29 17:00:00").first()
    assert (row.primary_balance, row.promotion_balance, row.month, row.balance_snapshot_id) == (
        D("100.00"), D("12.00"), "2024-02", "12024-03")
    assert row.valid_from == TS(2024, 2, 29, 17) and row.valid_to is None


def _snapshots(spark, rows):
    return frame(spark, schemas.MONTHLY_SNAPSHOT_BALANCES,
                 [(f"1{m}", 1, m, D(p), D("0"), TS(2024, 1, 1), None) for m, p in rows])


def test_statement_worked_case(spark):
    accounts = _accounts(spark, [(1, "a@x", False)])
    snaps = _snapshots(spark, [("2023-12", "100"), ("2024-01", "130"), ("2024-02", "130")])
    led = acc.fact_balance_adjustments(ledger_rows(spark, [
        (1, 1, None, None, 1, "increase", "100", TS(2023, 12, 10), None),
        (2, 1, None, None, 1, "increase", "50", TS(2024, 1, 10), None),
        (3, 1, None, None, 1, "decrease", "20", TS(2024, 1, 11), None)]))
    rows = acc.report_customer_balances(led, snaps, accounts).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.month, r.report_key, r.primary_balance_start, r.primary_amount_increased, r.primary_amount_decreased,
            r.primary_balance_end, r.primary_balance_recalculated) == (
        "2024-01", "12024-01", D("100.00"), D("50.00"), D("20.00"), D("130.00"), D("130.00"))


def test_statement_incremental_equals_full_without_late_changes(spark):
    accounts = _accounts(spark, [(1, "a@x", False), (2, "b@x", False)])
    months = ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03"]
    snaps = frame(spark, schemas.MONTHLY_SNAPSHOT_BALANCES,
                  [(f"{a}{m}", a, m, D(str(10 * i + a)), D("1"), TS(2024, 1, 1), None)
                   for a in (1, 2) for i, m in enumerate(months)])
    led = acc.fact_balance_adjustments(ledger_rows(spark, [
        (10 * a + i, a, None, None, 1 + i % 2, "increase" if i % 3 else "decrease", str(i + a), TS(2023, 11 + i, 3)
         if i < 2 else TS(2024, i - 1, 3), None) for a in (1, 2) for i in range(5)]))
    full = acc.report_customer_balances(led, snaps, accounts)
    existing = full.where(F.col("month") <= "2024-01")
    inc = acc.report_customer_balances_incremental(led, snaps, accounts, existing)
    assert sorted(map(tuple, inc.collect())) == sorted(map(tuple, full.collect()))
    first = acc.report_customer_balances_incremental(led, snaps, accounts, full.limit(0))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, full.collect()))


def test_customer_history_versions(spark):
    crm_schema = schemas.CRM_CUSTOMERS
    old = frame(spark, crm_schema, [(1, "x@x", "C1", "smb", "An", "T1", False, None),
                                    (2, "y@x", "C2", "smb", "Binh", "T1", False, None),
                                    (3, "z@x", "C3", "smb", "Chi", "T2", False, None)])
    new = frame(spark, crm_schema, [(1, "x@x", "C1", "smb", "Dung", "T1", False, None),
                                    (2, "y@x", "C2", "enterprise", "Binh", "T1", True, None)])
    h1 = sales.snapshot_customers(old, None, "2024-01-01 00:00:00")
    h2 = sales.snapshot_customers(new, h1, "2024-02-01 00:00:00")
    versions = {}
    for r in h2.collect():
        versions.setdefault(r.email, []).append((r.sale, r.customer_type, r.valid_from, r.valid_to))
    assert sorted(versions["x@x"]) == [("An", "smb", TS(2024, 1, 1), TS(2024, 2, 1)), ("Dung", "smb", TS(2024, 2, 1), None)]
    assert versions["y@x"] == [("Binh", "smb", TS(2024, 1, 1), None)]
    assert versions["z@x"] == [("Chi", "smb", TS(2024, 1, 1), None)]
    h3 = sales.snapshot_customers(new, h2, "2024-03-01 00:00:00")
    assert sorted(map(tuple, h3.collect())) == sorted(map(tuple, h2.collect()))


def test_repeated_or_null_emails_are_quarantined(spark):
    crm = frame(spark, schemas.CRM_CUSTOMERS, [(1, "a@x", None, None, None, None, None, None),
                                               (2, "a@x", None, None, None, None, None, None),
                                               (3, None, None, None, None, None, None, None),
                                               (4, "b@x", None, None, None, None, None, None)])
    ok, bad = sales.quarantine_customers(crm)
    assert [r.id for r in ok.collect()] == [4]
    assert sorted(r.id for r in bad.collect()) == [1, 2, 3]


def test_first_cycle_falls_back_to_local_creation_month(spark):
    inv = frame(spark, schemas.INVOICES, [
        (1, 1, "cdn", "paid", "01-01-2024", "3.0", True, D("1"), D("1"), TS(2024, 1, 5), None),
        (2, 1, "cdn", "paid", None, "3.0", False, D("1"), D("1"), TS(2024, 2, 29, 18), None),
        (3, 2, "cdn", "open", "01-05-2024", "3.0", None, D("1"), D("1"), None, None),
        (4, 2, "cdn", "open", "01-06-2024", "3.0", None, D("1"), D("1"), TS(2024, 6, 1), None)])
    got = {r.account_id: r.first_cycle for r in sales.dim_first_cycle(inv).collect()}
    assert got == {1: "01-03-2024", 2: "01-06-2024"}
    existing = spark.createDataFrame([(1, "01-01-2020")], "account_id bigint, first_cycle string")
    inc = {r.account_id: r.first_cycle for r in sales.dim_first_cycle_incremental(inv, existing).collect()}
    assert inc == {1: "01-01-2020", 2: "01-06-2024"}


_USAGE_COLS = ("billing_cycle string, account_id bigint, service_type string, usage_open decimal(38,2), "
               "total_open decimal(38,2), total_paid decimal(38,2), subtotal decimal(38,2), total decimal(38,2), "
               "discount decimal(38,2)")


def test_v4_usage_and_both_systems(spark):
    bills = frame(spark, schemas.BILLS, [(1, 5, 1, "01-01-2024", "usage", "active", D("100"), D("100"), None)])
    lines = frame(spark, schemas.BILL_LINES, [(1, D("70"), D("60"), None), (1, D("50"), D("40"), None)])
    v4inv = spark.createDataFrame([("01-01-2024", 5, "cloud_server", 1, "open", False, D("30"), D("30")),
                                   ("01-01-2024", 5, "cloud_server", 2, "paid", None, D("50"), D("50")),
                                   ("01-01-2024", 5, "cloud_server", 3, "paid", True, D("9"), D("9"))],
                                  schemas.V4_INVOICES)
    u4 = sales.usages_v4(bills, lines, v4inv)
    r = u4.first()
    assert (r.usage_open, r.total_open, r.total_paid, r.subtotal, r.total, r.discount) == tuple(
        D(x) for x in ("70.00", "30.00", "50.00", "120.00", "100.00", "20.00"))
    inv = frame(spark, schemas.INVOICES, [(9, 5, "cloud_server", "paid", "01-01-2024", "3.0", False, D("10"), D("8"),
                                           None, None)])
    both = sales.fact_usages(sales.usages_v3(inv), u4).first()
    assert (both.usage_open, both.total_open, both.total_paid, both.subtotal, both.total, both.discount) == tuple(
        D(x) for x in ("70.00", "30.00", "58.00", "130.00", "108.00", "22.00"))


def test_growth_against_previous_observed_cycle(spark):
    usage = spark.createDataFrame([(c, 1, "cdn", None, None, None, D(t), D(t), None)
                                   for c, t in (("01-12-2023", "100"), ("01-01-2024", "150"), ("01-03-2024", "120"))],
                                  _USAGE_COLS)
    g = sales.fact_growth(usage).orderBy("billing_month").collect()
    assert [r.growth_amount_total for r in g] == [D("100.00"), D("50.00"), D("-30.00")]
    assert sum(r.growth_amount_total for r in g) == g[-1].total_in_cycle


def test_whitelist_keeps_requests_due_before_its_date(spark):
    accounts = _accounts(spark, [(1, "w@x", False)])
    fc = spark.createDataFrame([], "account_id bigint, first_cycle string")
    due_local = [TS(2024, 2, 28, 12), TS(2024, 3, 1, 0), TS(2024, 4, 1, 0)]
    req = frame(spark, schemas.PAYMENT_REQUESTS, [(f"r{i}", "t1", "01-02-2024", "2024-02", d - dt.timedelta(hours=7),
                                                   *[D("1")] * 6) for i, d in enumerate(due_local)])
    wl = frame(spark, schemas.WHITELIST_USERS, [("w@x", TS(2024, 3, 1)), ("w@x", TS(2024, 6, 1)), ("w@x", None)])
    out = sales.fact_payment_requests(req, sales.dim_sale_account(accounts, fc), wl).collect()
    assert [r.due_date for r in out] == [TS(2024, 2, 28, 12)]
    all_null = frame(spark, schemas.WHITELIST_USERS, [("w@x", None)])
    assert sales.fact_payment_requests(req, sales.dim_sale_account(accounts, fc), all_null).count() == 0


def test_quarantine_names_the_reason(spark):
    crm = spark.createDataFrame([(1, "a@x"), (2, "a@x"), (3, "A@x"), (4, None)], "id long, email string")
    kept, left_out = sales.quarantine_customers(crm)
    assert [r.id for r in kept.collect()] == [3]
    assert {(r.id, r.reason) for r in left_out.collect()} == {
        (1, "repeated_email"), (2, "repeated_email"), (4, "null_email")}


def test_left_join_keeps_rows_without_a_key(spark):
    fact = spark.createDataFrame([(1, 7), (2, None), (3, 8), (4, None)], "id long, k long")
    dim = spark.createDataFrame([(7, "x"), (None, "y")], "dk long, v string")
    got = left_join_spreading_nulls(fact, dim, "k", "dk", "id").collect()
    assert {(r.id, r.k, r.v) for r in got} == {(1, 7, "x"), (2, None, None), (3, 8, None), (4, None, None)}
