"""The graph of billing models over one set of source tables.

Each property is a lazily built DataFrame; nothing runs until a job writes or
collects one.  When a ``TableStore`` is given, ``materialize`` writes a model
and later properties read the written version back, which cuts lineage and
lets downstream models reuse one stored result instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.lookups import SERVICE_NAMES, WALLET_NAMES
from ledgerflow.functions.timekeys import LOCAL_TZ
from ledgerflow.operators import accounting as acc
from ledgerflow.operators import sales
from ledgerflow.operators import v4invoices as v4
from ledgerflow.sources.store import TableStore
from ledgerflow.sources.tables import SourceTables

# The instant at which the default runs snapshot the CRM and extract v4 invoices.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


class BillingModels:
    def __init__(self, spark: SparkSession, tables: SourceTables | TableStore, as_of: str = DEFAULT_AS_OF,
                 v4_start: str = v4.DEFAULT_START_CYCLE, tz: str = LOCAL_TZ, store: TableStore | None = None,
                 customer_history: DataFrame | None = None, v4_destination: DataFrame | None = None,
                 first_cycle_existing: DataFrame | None = None, services: dict[int, str] = SERVICE_NAMES,
                 wallets: dict[int, str] = WALLET_NAMES):
        self.spark = spark
        self.t = tables
        self.as_of = as_of
        self.v4_start = v4_start
        self.tz = tz
        self.store = store
        self._customer_history_in = customer_history
        self._v4_destination = v4_destination
        self._first_cycle_existing = first_cycle_existing
        self.services = services
        self.wallets = wallets

    def materialize(self, prop: str, table: str | None = None, partition_by: list[str] | None = None,
                    gather: bool = True) -> DataFrame:
        """Write model ``prop`` as a table (when a store is set); later models read the written version."""
        df = getattr(self, prop)
        if self.store is None:
            return df
        out = self.store.write(table or prop, df, partition_by=partition_by, gather=gather)
        self.__dict__[prop] = out
        return out

    # -- accounting ---------------------------------------------------------------
    @cached_property
    def ledger(self) -> DataFrame:
        return acc.fact_balance_adjustments(self.t["balance_adjustments"], self.tz, self.wallets)

    @cached_property
    def invoices_dim(self) -> DataFrame:
        return acc.dim_invoices(self.t["invoices"])

    @cached_property
    def decreases(self) -> DataFrame:
        return acc.report_decrease_balance_adjustments(
            self.ledger, self.invoices_dim, self.t["accounts"])

    @cached_property
    def charges(self) -> DataFrame:
        """Charge report rows without the report's sort, for aggregates built on them."""
        return acc.report_decrease_balance_adjustments(self.ledger, self.invoices_dim, self.t["accounts"],
                                                       ordered=False)

    @cached_property
    def topups(self) -> DataFrame:
        """Top-up report rows without the report's sort."""
        return acc.report_increase_balance_adjustments(self.ledger, self.t["payments"], self.t["accounts"],
                                                       ordered=False)

    @cached_property
    def increases(self) -> DataFrame:
        return acc.report_increase_balance_adjustments(
            self.ledger, self.t["payments"], self.t["accounts"])

    # -- version-4 extraction ---------------------------------------------------------
    @cached_property
    def v4_cycles(self) -> DataFrame:
        return v4.v4_billing_cycles(self.t["invoices"], self.v4_start)

    @cached_property
    def v4_split(self) -> DataFrame:
        rollup = v4.v4_invoice_rollup(self.t["invoices"], self.t["invoice_invoice_line"], self.t["invoice_lines"],
                                      self.v4_start)
        return v4.required_field_split(rollup)

    @cached_property
    def v4_sync(self) -> DataFrame:
        valid = v4.valid_rows(self.v4_split)
        if self._v4_destination is None:
            tomb = valid.limit(0).select(*v4.V4_INVOICE_KEY).withColumn("deleted_at", _null_ts())
        else:
            tomb = v4.deleted_key_tombstones(self._v4_destination, valid, self.v4_cycles, self.as_of)
        return v4.v4_invoice_sync(valid, tomb)

    @cached_property
    def v4_invoices(self) -> DataFrame:
        from ledgerflow.operators.changes import upsert_with_deletes

        if self._v4_destination is None:
            return sales.v4_invoices_table(self.v4_sync)
        return upsert_with_deletes(self._v4_destination, self.v4_sync, v4.V4_INVOICE_KEY, None)

    # -- sales -------------------------------------------------------------------------------
    @cached_property
    def customer_history(self) -> DataFrame:
        return sales.snapshot_customers(
            self.t["crm_customers"], self._customer_history_in, self.as_of)

    @cached_property
    def customers(self) -> DataFrame:
        return sales.dim_customer(self.customer_history)

    @cached_property
    def first_cycle(self) -> DataFrame:
        return sales.dim_first_cycle_incremental(
            self.t["invoices"], self._first_cycle_existing, self.tz)

    @cached_property
    def sale_accounts(self) -> DataFrame:
        return sales.dim_sale_account(self.t["accounts"], self.first_cycle)

    @cached_property
    def usages_v3(self) -> DataFrame:
        return sales.usages_v3(self.t["invoices"])

    @cached_property
    def usages_v4(self) -> DataFrame:
        return sales.usages_v4(self.t["bills"], self.t["bill_lines"], self.v4_invoices, self.services)

    @cached_property
    def usages(self) -> DataFrame:
        return sales.fact_usages(self.usages_v3, self.usages_v4)

    @cached_property
    def growth(self) -> DataFrame:
        return sales.fact_growth(self.usages)

    @cached_property
    def payment_requests(self) -> DataFrame:
        return sales.fact_payment_requests(
            self.t["payment_requests"], self.sale_accounts, self.t["whitelist_users"], self.tz)

    @cached_property
    def revenue(self) -> DataFrame:
        return sales.report_revenue(
            self.usages, self.sale_accounts, self.customers)

    @cached_property
    def churn(self) -> DataFrame:
        return sales.report_churn_customers(
            self.payment_requests, self.sale_accounts, self.customers)

    @cached_property
    def overdue(self) -> DataFrame:
        return sales.report_overdue_payment_request(
            self.payment_requests, self.sale_accounts)


def _null_ts():
    from pyspark.sql import functions as F
    return F.lit(None).cast("timestamp_ntz")
