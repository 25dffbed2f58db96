"""Loads keep every row: concurrent writers, several streams, live sources, odd keys and odd text."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerflow.functions.timekeys import parse_utc_instant
from ledgerflow.operators import accounting, sales, v4invoices
from ledgerflow.operators.changes import upsert_with_deletes
from ledgerflow.plans import daily
from ledgerflow.sources import csvfiles
from ledgerflow.sources.store import TableStore, VersionedTable
from ledgerflow.streaming.changefeed import live_rows, stream_upsert

CHANGE = "id long, v string, _updated timestamp_ntz, deleted_at timestamp_ntz"


def test_appends_at_once_are_all_kept(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.range(1))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: table.write(spark.range(i, i + 1), mode="append"), range(1, 5)))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]


def test_an_append_with_other_columns_is_refused(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.range(1))
    with pytest.raises(ValueError, match="cannot append"):
        table.write(spark.range(1).selectExpr("id", "id AS more"), mode="append")
    with pytest.raises(ValueError, match="cannot append"):
        table.write(spark.range(1).selectExpr("cast(id AS string) AS id"), mode="append")


def test_two_feeds_and_a_new_checkpoint_keep_every_change(spark, scratch):
    state = VersionedTable(spark, f"{scratch}/state")
    at = dt.datetime(2024, 1, 1)
    for i in (1, 2):
        df = spark.createDataFrame([(i, f"v{i}", at, None)], CHANGE)
        df.write.parquet(f"{scratch}/feed{i}")
        stream_upsert(spark, f"{scratch}/feed{i}", df.schema, state, f"{scratch}/ck{i}", ["id"])
    assert sorted(r.id for r in live_rows(state, ["id"]).collect()) == [1, 2]
    stream_upsert(spark, f"{scratch}/feed1", df.schema, state, f"{scratch}/ck-new", ["id"])
    assert sorted(r.id for r in live_rows(state, ["id"]).collect()) == [1, 2]


def test_a_null_key_is_replaced_when_it_counts_as_a_value(spark):
    target = spark.createDataFrame([(None, None, 1)], "a long, b long, v int")
    changes = spark.createDataFrame([(None, None, 2, None)], "a long, b long, v int, deleted_at timestamp_ntz")
    assert [r.v for r in upsert_with_deletes(target, changes, ["a", "b"], None, null_keys=True).collect()] == [2]
    assert [r.v for r in upsert_with_deletes(target, changes, ["a", "b"], None).collect()] == [1]


def test_rows_that_arrive_during_a_load_come_with_the_next_one(spark, scratch, monkeypatch):
    schema = "id long, _updated timestamp_ntz"
    spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], schema).write.parquet(f"{scratch}/source")
    store = TableStore(spark, f"{scratch}/store")
    write = TableStore.write

    def write_while_rows_arrive(self, name, df, **more):
        out = write(self, name, df, **more)
        spark.createDataFrame([(2, dt.datetime(2024, 1, 2)), (3, dt.datetime(2024, 1, 3))], schema
                              ).write.mode("append").parquet(f"{scratch}/source")
        return out

    monkeypatch.setattr(TableStore, "write", write_while_rows_arrive)
    daily.replicate_table(spark, spark.read.parquet(f"{scratch}/source"), store, "t")
    monkeypatch.setattr(TableStore, "write", write)
    after = daily.replicate_table(spark, spark.read.parquet(f"{scratch}/source"), store, "t")
    assert sorted(r.id for r in after.collect()) == [1, 2, 3]


def test_two_open_versions_of_a_snapshot_give_one_statement_row(spark):
    at = dt.datetime(2024, 3, 5)
    snaps = spark.createDataFrame(
        [(1, m, p, p, at + dt.timedelta(days=d), None) for m, p, d in
         (("2024-02", 10, 0), ("2024-03", 11, 0), ("2024-03", 12, 1))],
        "account_id long, month string, primary_balance long, promotion_balance long, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz")
    ledger = accounting.fact_balance_adjustments(spark.createDataFrame(
        [(1, 1, None, None, 1, "increase", 5, 5, at, at)],
        "id long, account_id long, invoice_id long, payment_id long, balance_type_id long, type string, amount int, "
        "account_balance int, _created timestamp_ntz, _updated timestamp_ntz"))
    accounts = spark.createDataFrame([(1, "a@b", False)], "id long, email string, is_test boolean")
    (row,) = accounting.report_customer_balances(ledger, snaps, accounts).collect()
    assert (row.primary_balance_start, row.primary_balance_end) == (10, 12)


def test_growth_keeps_cycles_of_any_year(spark):
    usage = spark.createDataFrame([(1, "cdn", "01-01-2036", 5, 5), (1, "cdn", "01-12-2013", 3, 3)],
                                  "account_id long, service_type string, billing_cycle string, total int, subtotal int")
    assert sorted(r.billing_month for r in sales.fact_growth(usage).collect()) == ["2013-12", "2036-01"]


def test_an_empty_cycle_does_not_stop_the_extraction(spark):
    inv = spark.createDataFrame([(1, "4.0", ""), (2, "4.0", "01-03-2024"), (3, "3.0", "")],
                                "id long, billing_version string, billing_cycle string")
    assert sorted(r.id for r in v4invoices.v4_scanned_invoices(inv).collect()) == [1, 2]
    assert [r.billing_cycle for r in v4invoices.v4_billing_cycles(inv).collect()] == ["01-03-2024"]


def test_seed_files_and_dates_without_a_time(spark, scratch):
    Path(f"{scratch}/due.csv").write_bytes(b"billing_cycle,invoice_due\r\n01-03-2023,2023-03-20T23:59:59\r\n"
                                           b"01-04-2023,2023-04-20 23:59:59.000001\r\n")
    for line_breaks in (True, False):
        rows = csvfiles.csv_scan(spark, f"{scratch}/due.csv", csvfiles.POSTPAID_DUE_SEED, line_breaks).collect()
        assert [r.invoice_due for r in rows] == [dt.datetime(2023, 3, 20, 23, 59, 59),
                                                 dt.datetime(2023, 4, 20, 23, 59, 59, 1)]
    texts = spark.createDataFrame([("2024-01-15",), ("2024-01-15T00:00:00+07:00",)], "t string")
    assert [r[0] for r in texts.select(parse_utc_instant("t")).collect()] == [
        dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 14, 17)]
