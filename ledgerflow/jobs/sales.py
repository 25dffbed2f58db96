"""Sales jobs over a warehouse folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import surrogate_key as surrogate_key_of
from ledgerflow.functions.timekeys import cycle_month, to_local
from ledgerflow.operators import calendars, insights, revenue, sales
from ledgerflow.plans.models import BillingModels
from ledgerflow.sources.tables import SourceTables

# Instant of the first CRM snapshot behind the current-customer dimension.
CUSTOMER_SNAPSHOT_AS_OF = "2025-01-01 00:00:00"


def _models(spark: SparkSession, source_dir: str) -> BillingModels:
    return BillingModels(spark, SourceTables(spark, source_dir), as_of=CUSTOMER_SNAPSHOT_AS_OF)


def billing_cycle_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month between the earliest and latest one billed or booked, with its neighbours.

    Text that is no cycle is skipped.
    """
    t = SourceTables(spark, source_dir)
    billed = [t[name].select(F.to_date(cycle_month("billing_cycle"), "yyyy-MM").alias("d")) for name in ("invoices", "bills")]
    booked = [t[name].select(F.to_date(to_local("_created")).alias("d")) for name in ("invoices", "balance_adjustments")]
    return calendars.observed_cycle_calendar(reduce(DataFrame.unionAll, billed + booked))


def customer_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM rows that the customer history leaves out, and why."""
    return sales.quarantine_customers(SourceTables(spark, source_dir)["crm_customers"])[1]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).customers


def dim_first_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).first_cycle


def dim_sale_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).sale_accounts


def usages_v3(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).usages_v3


def usages_v4(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).usages_v4


def fact_usages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).usages


def fact_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).growth


def fact_payment_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).payment_requests


def report_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).revenue


def report_churn_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).churn


def report_overdue_payment_request(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models(spark, source_dir).overdue


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    crm = SourceTables(spark, source_dir)["crm_customers"]
    return crm.select("id", surrogate_key_of("id", "email", "customer_code", "sale", "sale_team")
                      .alias("customer_key"))


def postpaid_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendars.postpaid_due_dates(SourceTables(spark, source_dir)["invoices"])


def prepaid_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendars.prepaid_due_dates(SourceTables(spark, source_dir)["invoices"])


def approx_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.approx_active_accounts(_models(spark, source_dir).usages)


def usage_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.usage_revenue_rollup(_models(spark, source_dir).usages)


def top_accounts_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.top_accounts_by_revenue(_models(spark, source_dir).usages)


def v4_bill_invoice_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _models(spark, source_dir)
    return insights.v4_bill_invoice_coverage(m.t["bills"], m.v4_invoices)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.revenue_forecast(_models(spark, source_dir).growth)


def shared_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.session import shared_dir

    shared_dir(spark)
    return insights.shared_identity_groups(SourceTables(spark, source_dir)["accounts"])


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue from month to month: won, grown, shrunk and lost."""
    m = _models(spark, source_dir)
    return revenue.revenue_bridge(m.usages, m.t["accounts"])


def crm_account_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customers of every account, regardless of the case and padding of its email."""
    t = SourceTables(spark, source_dir)
    return revenue.crm_account_matching(t["accounts"], t["crm_customers"])
