"""The whole daily run: load every source table into a store, then build all models from that store.

The models never read a source, so they all see the same rows however long
the run takes.  A run is named by its instant.  Every table it writes records
that name in the same commit, so a run started again after a failure leaves
finished tables alone and goes on with the next.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.lookups import names_by_id
from ledgerflow.plans.daily import load_changes, run_daily
from ledgerflow.sources.store import Bookmarks, TableStore
from ledgerflow.sources.tables import SourceTables

# Tables loaded by what changed since the last run, and those replaced whole: small ones, and ones without an id.
CHANGING = ("invoices", "accounts", "payments", "invoice_lines", "bills", "balance_adjustments")
WHOLE = ("invoice_invoice_line", "bill_lines", "crm_customers", "payment_requests", "whitelist_users", "services", "balance_types")

AT_ONCE = 4     # loads that share the cluster; most tables are too small to fill it


def load_tables(spark: SparkSession, sources: SourceTables | Mapping[str, DataFrame], store: TableStore) -> None:
    """Bring every source table in ``store`` up to date, several at a time.

    Bookmarks move once all tables are written.  If a run breaks before that,
    the next one loads the same changes once more, which alters nothing.
    """
    marks = Bookmarks(store)
    since = {r["stream"]: r["replication_key_value"] for r in marks.frame().collect()}
    due = [name for name in (*CHANGING, *WHOLE) if not store.written(name)]

    def load(name: str) -> dict[str, object]:
        if name in CHANGING:
            return {name: load_changes(spark, sources[name], store, name, since.get(name))[1]}
        store.write(name, sources[name])
        return {}

    with ThreadPoolExecutor(AT_ONCE) as pool:
        reached = dict(ChainMap(*pool.map(load, due)))
    if reached:
        marks.set_many(reached)


def run_etl(spark: SparkSession, sources: SourceTables | Mapping[str, DataFrame], folder: str, as_of: str) -> DataFrame:
    """Load ``sources`` into the store in ``folder``, write all daily models there and return the revenue report.

    ``sources`` holds the billing tables and the names of services and wallets
    (``services`` and ``balance_types``: id, name).  Started again with the
    same ``as_of``, a broken run is finished and a complete one is left as it is.
    """
    store = TableStore(spark, folder, run=as_of)
    load_tables(spark, sources, store)
    return run_daily(spark, store, store, as_of, services=names_by_id(store["services"]), wallets=names_by_id(store["balance_types"]))
