"""Accounting jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.timekeys import date_id, lookback_cursor, month_key, month_start_utc, to_local
from ledgerflow.operators import accounting as acc
from ledgerflow.operators import insights, quality, receivables
from ledgerflow.plans.models import BillingModels
from ledgerflow.sources.tables import SourceTables

# Month-end snapshot instant used by default: local midnight starting 2025-01.
DEFAULT_SNAPSHOT_AS_OF = "2024-12-31 17:00:00"
# Local date on which receivables are aged by default.
DEFAULT_AGING_DAY = "2025-01-01"


def _models(spark: SparkSession, source_dir: str) -> BillingModels:
    return BillingModels(spark, SourceTables(spark, source_dir))


def dim_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.dim_accounts(SourceTables(spark, source_dir)["accounts"])


def dim_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.dim_invoices(SourceTables(spark, source_dir)["invoices"])


def dim_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.dim_payments(SourceTables(spark, source_dir)["payments"])


def fact_balance_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).ledger


def report_increase_balance_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).increases


def report_decrease_balance_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).decreases


def report_customer_usages(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.report_customer_usages(_models(spark, source_dir).charges)


def report_monthly_customer_usages(spark: SparkSession, source_dir: str) -> DataFrame:
    return acc.report_monthly_customer_usages(_models(spark, source_dir).charges)


def monthly_balance_snapshot(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    t = SourceTables(spark, source_dir)
    balances = acc.live_balances(t["balance_adjustments"], as_of)
    return acc.monthly_balance_snapshot(balances, t["monthly_snapshot_balances"], as_of)


def report_customer_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return acc.report_customer_balances(_models(spark, source_dir).ledger, t["monthly_snapshot_balances"],
                                        t["accounts"])


def local_time_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    ledger = SourceTables(spark, source_dir)["balance_adjustments"]
    local = to_local("_created")
    return ledger.select("id", local.alias("created_at"), date_id(local).alias("date_id"),
                         month_key(local).alias("month"))


def utc_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    ledger = SourceTables(spark, source_dir)["balance_adjustments"]
    return ledger.select("id", month_start_utc("_updated").alias("month_start_utc"),
                         lookback_cursor("_updated").alias("lookback_cursor"))


def late_ledger_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.late_ledger_rows(SourceTables(spark, source_dir)["balance_adjustments"])


def approx_charge_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.approx_charge_quantiles(_models(spark, source_dir).ledger)


def _statement(spark: SparkSession, source_dir: str) -> tuple[BillingModels, DataFrame]:
    m = _models(spark, source_dir)
    t = m.t
    return m, acc.report_customer_balances(m.ledger, t["monthly_snapshot_balances"], t["accounts"])


def reconcile_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    _, st = _statement(spark, source_dir)
    return quality.reconcile_balances(st)


def reconcile_details(spark: SparkSession, source_dir: str) -> DataFrame:
    m, st = _statement(spark, source_dir)
    return quality.reconcile_details(st, m.topups, m.charges)


def reconciliation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    m, st = _statement(spark, source_dir)
    return quality.reconciliation_counts(quality.reconcile_balances(st),
                                         quality.reconcile_details(st, m.topups, m.charges))




def prepaid_liability(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """Top-ups not yet used up at ``as_of``."""
    m = _models(spark, source_dir)
    return receivables.prepaid_liability(m.ledger, m.t["accounts"], as_of)


def receivables_aging(spark: SparkSession, source_dir: str, day: str = DEFAULT_AGING_DAY) -> DataFrame:
    """Open invoices of every account by how late they are on ``day``."""
    t = SourceTables(spark, source_dir)
    return receivables.receivables_aging(t["invoices"], t["accounts"], day)
