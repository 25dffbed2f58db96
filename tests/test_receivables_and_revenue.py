"""Liability, owner revenue, revenue bridge, drift and merges: worked cases and plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import accounting, changes, drift, receivables, revenue, sales
from ledgerflow.operators.joins import version_in_force

TS = dt.datetime
ACCOUNTS = "id long, email string, is_test boolean"


# -- prepaid liability ---------------------------------------------------------------

def liability(spark, rows, accounts, as_of="2024-12-31 17:00:00"):
    full = [(i, a, None, None, w, kind, None if x is None else D(x), None, at, at) for i, a, w, kind, x, at in rows]
    ledger = accounting.fact_balance_adjustments(spark.createDataFrame(full, schemas.BALANCE_ADJUSTMENTS))
    got = receivables.prepaid_liability(ledger, spark.createDataFrame(accounts, ACCOUNTS), as_of).collect()
    return {r.balance_adjustment_id: r.unspent for r in got}


def test_liability_takes_later_topups_for_what_earlier_ones_lack(spark):
    moves = [("increase", 100), ("decrease", 130), ("increase", 50), ("increase", 20)]
    rows = [(i, 1, 1, kind, x, TS(2024, 1, 1, i)) for i, (kind, x) in enumerate(moves)]
    odd = [(10, 1, 1, "increase", None, TS(2024, 1, 2)), (11, 1, 1, "increase", 9, None), (12, 1, 1, "decrease", -9, TS(2024, 1, 2)),
           (13, 1, 1, "increase", 9, TS(2024, 12, 31, 17)), (14, 2, 1, "increase", 9, TS(2024, 1, 2)), (15, None, 1, "increase", 9, TS(2024, 1, 2))]
    assert liability(spark, rows + odd, [(1, "a", False), (2, "b", None)]) == {2: D(20), 3: D(20)}


def test_liability_against_a_queue(spark):
    rng = random.Random(2)
    start = TS(2024, 3, 1)
    # few distinct times, so that many top-ups share an hour or an instant
    rows = [(i, rng.randint(1, 4), rng.choice([1, 2, None]), rng.choice(["increase", "increase", "decrease"]), rng.randint(1, 90),
             start + dt.timedelta(minutes=20 * rng.randint(0, 60))) for i in range(900)]
    queues, debts = defaultdict(list), defaultdict(int)
    for i, account, wallet, kind, amount, at in sorted(rows, key=lambda r: (r[5], r[0])):
        key = (account, wallet or 1)
        if kind == "increase":
            queues[key].append([i, amount])
        else:
            debts[key] += amount
    left = {}
    for key, queue in queues.items():
        for i, amount in queue:
            used = min(amount, debts[key])
            debts[key] -= used
            if amount > used:
                left[i] = D(amount - used)
    assert liability(spark, rows, [(a, "x", False) for a in range(1, 5)]) == left and left


# -- revenue ---------------------------------------------------------------------------

def usages(spark, rows):
    return spark.createDataFrame([(c, a, s, None if t is None else D(t)) for c, a, s, t in rows],
                                 "billing_cycle string, account_id long, service_type string, total decimal(38,2)")


def test_bridge_tells_new_returning_and_lost_accounts(spark):
    rows = [("01-11-2023", 1, "a", 10), ("01-11-2023", 1, "b", 5), ("01-12-2023", 1, "a", 20), ("01-03-2024", 1, "a", 7),
            ("01-11-2023", 2, "a", 0), ("01-12-2023", 2, "a", 4), ("01-01-2024", 2, "a", 1), ("01-02-2024", 2, "a", None),
            ("01-05-2024", 3, "a", 0), ("", 1, "a", 99), (None, 1, "a", 99), ("01-12-2023", 9, "a", 99)]
    accounts = spark.createDataFrame([(1, "x", None), (2, None, False), (3, "z", False), (9, "t", True)], ACCOUNTS)
    got = {r.billing_cycle: tuple(map(int, r[1:])) for r in revenue.revenue_bridge(usages(spark, rows), accounts).collect()}
    #                       open new ret exp con lost close new lost
    assert got == {"01-11-2023": (0, 15, 0, 0, 0, 0, 15, 1, 0), "01-12-2023": (15, 4, 0, 5, 0, 0, 24, 1, 0),
                   "01-01-2024": (24, 0, 0, 0, -3, -20, 1, 0, 1), "01-02-2024": (1, 0, 0, 0, 0, -1, 0, 0, 1),
                   "01-03-2024": (0, 0, 7, 0, 0, 0, 7, 0, 0), "01-04-2024": (7, 0, 0, 0, 0, -7, 0, 0, 1),
                   "01-05-2024": (0, 0, 0, 0, 0, 0, 0, 0, 0)}
    assert revenue.revenue_bridge(usages(spark, []), accounts).collect() == []


def history(spark, rows):
    return spark.createDataFrame(rows, "email string, sale string, sale_team string, valid_from timestamp_ntz, valid_to timestamp_ntz")


def test_owner_is_who_had_the_customer_when_the_cycle_began(spark):
    change = TS(2023, 12, 31, 17)   # local midnight of 1 January
    versions = history(spark, [("x", "Old", "T", TS(2023, 6, 1), change), ("x", "New", None, change, None),
                               ("x", "Stale", "T", TS(2023, 1, 1), None), (None, "Nobody", "T", TS(2023, 1, 1), None)])
    rows = [("01-12-2023", 1, "a", 1), ("01-12-2023", 1, "b", 2), ("01-01-2024", 1, "a", 4), ("01-01-2022", 1, "a", 8),
            (None, 1, "a", 16), ("01-01-2024", 2, "a", 32), ("01-01-2024", 3, "a", None), ("01-01-2024", 9, "a", 64)]
    accounts = spark.createDataFrame([(1, "x", False), (2, None, None), (3, "X", False), (9, "x", True)], ACCOUNTS)
    got = {(r.billing_cycle, r.sale, r.sale_team): (r.accounts, r.total and int(r.total))
           for r in revenue.sales_owner_revenue(usages(spark, rows), accounts, versions).collect()}
    assert got == {("01-12-2023", "Old", "T"): (1, 3), ("01-01-2024", "New", None): (1, 4), ("01-01-2022", None, None): (1, 8),
                   (None, None, None): (1, 16), ("01-01-2024", None, None): (2, 32)}


def test_version_in_force_repeats_no_fact(spark):
    versions = history(spark, [("x", "a", "T", TS(2024, 1, 1), None), ("x", "b", "T", TS(2024, 2, 1), None)])
    facts = spark.createDataFrame([("x", TS(2024, 3, 1))] * 3 + [("x", None), (None, TS(2024, 3, 1))], "email string, at timestamp_ntz")
    got = version_in_force(facts, versions, "email", "at", ["sale"]).collect()
    assert sorted(str(r.sale) for r in got) == ["None", "None", "b", "b", "b"]


# -- drift, merges, history ----------------------------------------------------------------

def test_drift_finds_every_kind_and_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(drift, "ROWS_PER_BUCKET", 8)
    schema = "id long, name string, amount decimal(18,2), at timestamp_ntz"
    rows = [(i, f"n{i}" if i % 3 else None, D(i) if i % 2 else None, TS(2024, 1, 1 + i % 28)) for i in range(300)]
    # NULL moves from one column to the next, text gains a blank, one row is there twice
    other = {20: (20, None, D(1), None), 32: (32, "n32 ", *rows[32][2:])}
    copy = [other.get(r[0], r) for r in rows if r[0] not in (7, 8)] + [(900, "x", None, None), rows[50]]
    got = drift.table_drift(spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema).select("at", "name", "amount", "id"))
    assert {r.id: r.drift for r in got.collect()} == {7: "missing", 8: "missing", 900: "deleted", 20: "changed", 32: "changed", 50: "changed"}
    same = spark.createDataFrame(rows, schema)
    assert drift.table_drift(same, same.repartition(5)).count() == 0 == drift.table_drift(same.limit(0), same.limit(0)).count()
    with pytest.raises(ValueError):
        drift.table_drift(same, same.drop("name"))


def test_merge_keeps_rows_without_a_key_on_both_sides(spark):
    schema = "k string, v int"
    stored = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], schema)
    fresh = spark.createDataFrame([("a", 5), ("c", 6), ("c", 7), (None, 8)], schema)
    got = changes.incremental_merge(stored, fresh, "k").collect()
    assert sorted((r.v, r.k) for r in got) == [(3, "b"), (4, None), (5, "a"), (6, "c"), (7, "c"), (8, None)]


def test_history_with_two_open_versions_gets_one(spark):
    schema = "k string, v int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    old = spark.createDataFrame([("a", 1, TS(2024, 1, 1), None), ("a", 2, TS(2024, 2, 1), None), ("b", 1, TS(2024, 1, 1), None),
                                 ("b", 2, TS(2024, 2, 1), None), ("c", 1, TS(2024, 1, 1), None)], schema)
    now = spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int")
    got = changes.scd2_snapshot(old, now, "k", ["v"], "2024-03-01 00:00:00")
    assert sorted(tuple(r) for r in got.where("valid_to is null").select("k", "v").collect()) == [("a", 2), ("b", 3), ("c", 1)]
    assert got.count() == 6 and got.select("k", "valid_from").distinct().count() == 6


def test_growth_and_calendar_skip_text_that_is_no_cycle(spark):
    rows = usages(spark, [(c, 1, "a", 5) for c in ("01-03-2024", "", "15-03-2024", "x", None, "01-13-2024", "01-04-2024\n")])
    got = sales.fact_growth(rows.withColumn("subtotal", F.col("total"))).collect()
    assert [r.billing_month for r in got] == ["2024-03"]
