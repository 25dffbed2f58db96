"""Physical plans of the jobs: no Python UDFs, no cartesian products, filters and pruning at the scan."""

from __future__ import annotations

import pytest

SKIP_WRITING = {"daily_transform_run", "month_end_balance_close", "write_table", "incremental_extract"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from ledgerflow.jobs import extraction

    df = extraction.v4_billing_cycles(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(billing_cycle)" in text or "IsNotNull(billing_cycle)" in text
    assert "ReadSchema: struct<billing_cycle:string,billing_version:string>" in text


def test_top_accounts_limits_groups_before_the_shuffle(spark, sf0001):
    from ledgerflow.jobs import sales

    text = sales.top_accounts_by_revenue(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_statements_read_only_the_months_they_need(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from ledgerflow.operators import accounting as acc
    from ledgerflow.sources.store import TableStore
    from ledgerflow.sources.tables import SourceTables

    t = SourceTables(spark, sf0001)
    snapshots, accounts = t["monthly_snapshot_balances"], t["accounts"]
    ledger = TableStore(spark, scratch).write("ledger", acc.fact_balance_adjustments(t["balance_adjustments"]), partition_by=["month"])
    full = acc.report_customer_balances(ledger, snapshots, accounts)
    earlier = full.where("month < '2024-09'")
    more = acc.report_customer_balances_incremental(ledger, snapshots, accounts, earlier)
    assert more.exceptAll(full).count() == 0 == full.exceptAll(more).count()
    assert "PartitionFilters: [isnotnull(month" in plan_text(more) and ">= coalesce(" in plan_text(more)
    months = spark.createDataFrame([("2024-03",), ("2024-03",)], "month string")
    stale = full.withColumn("primary_balance_end", F.lit(0).cast("decimal(38,2)"))
    again = acc.restate_statement(ledger, snapshots, accounts, stale, months)
    assert "dynamicpruning" in plan_text(again)
    assert again.where("month = '2024-03'").exceptAll(full).count() == 0
    assert again.where("month != '2024-03'").exceptAll(stale).count() == 0


def test_invoice_line_sums_need_no_shuffle_after_the_joins(spark, sf0001):
    from ledgerflow.jobs import extraction

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(extraction.v4_invoice_rollup(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count("Exchange hashpartitioning") == 4


def test_key_checks_read_every_table_once(spark, sf0001):
    from ledgerflow.jobs import extraction

    text = plan_text(extraction.billing_key_violations(spark, sf0001))
    assert text.count("FileScan parquet") == 10
