"""The daily run: replicate, extract v4 invoices, snapshot the CRM and rebuild every daily model.

Each model is written as a new version of its table in a ``TableStore`` and
read back by the models that depend on it, so a failed run leaves the
previous versions readable and a rerun writes the same tables.  The balance
statement is not part of the daily run (see ``month_end``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timekeys import instant
from ledgerflow.operators import accounting as acc
from ledgerflow.operators import sales
from ledgerflow.operators import v4invoices as v4
from ledgerflow.operators.changes import upsert_with_deletes
from ledgerflow.plans.models import DEFAULT_AS_OF, BillingModels
from ledgerflow.session import run_folder
from ledgerflow.sources.store import COMPRESSION, Bookmarks, TableStore
from ledgerflow.sources.tables import SourceTables

# Keys that share a bucket of a replicated table: some hundred megabytes of rows.
IDS_PER_BUCKET = 2_000_000

# Models written by the daily run, in dependency order: (model property, table name).
DAILY_TABLES: tuple[tuple[str, str], ...] = (
    ("customer_history", "customer_history"),
    ("v4_invoices", "v4_invoices"),
    ("first_cycle", "dim_first_cycle"),
    ("sale_accounts", "dim_sale_account"),
    ("customers", "dim_customer"),
    ("usages", "fact_usages"),
    ("growth", "fact_growth"),
    ("payment_requests", "fact_payment_requests"),
    ("churn", "report_churn_customers"),
    ("overdue", "report_overdue_payment_request"),
    ("ledger", "fact_balance_adjustments"),
    ("invoices_dim", "dim_invoices"),
    ("increases", "report_increase_balance_adjustments"),
    ("decreases", "report_decrease_balance_adjustments"),
    ("revenue", "report_revenue"),
)


def run_daily(spark: SparkSession, tables: SourceTables | TableStore, store: TableStore, as_of: str,
              v4_start: str = v4.DEFAULT_START_CYCLE, **names: dict[int, str]) -> DataFrame:
    """Run the daily chain into ``store`` and return the revenue report as written.

    The CRM history, v4_invoices and first cycles continue from the versions
    already in the store (a first run starts them empty).  ``as_of`` is the
    instant of this run, at which changed versions close and new ones open.
    ``names`` are those of ``services`` and ``wallets`` where they differ from
    the fixed ones.
    """
    m = BillingModels(spark, tables, as_of=as_of, v4_start=v4_start, store=store, **names,
                      customer_history=store.read("customer_history"),
                      v4_destination=store.read("v4_invoices"),
                      first_cycle_existing=store.read("dim_first_cycle"))
    # written once: both the rejects and the invoices come from it
    store.write("v4_invoice_rejects", v4.rejected_rows(m.materialize("v4_split", "v4_invoice_split")))
    store.write("customer_quarantine", sales.quarantine_customers(tables["crm_customers"])[1])
    for prop, table in DAILY_TABLES:
        # statements read the ledger from some month on; it is the largest table and has few months, so it is not shuffled
        m.materialize(prop, table, partition_by=["month"] if prop == "ledger" else None, gather=prop != "ledger")
    store.write("dim_accounts", acc.dim_accounts(tables["accounts"]))
    store.write("dim_payments", acc.dim_payments(tables["payments"]))
    store.write("report_customer_usages", acc.report_customer_usages(m.decreases))
    store.write("report_monthly_customer_usages", acc.report_monthly_customer_usages(m.decreases))
    return m.revenue


def daily_transform_run(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily run over the tables in ``source_dir`` into ``warehouse`` (a new shared folder by default)."""
    store = TableStore(spark, warehouse or run_folder(spark, "daily"))
    return run_daily(spark, SourceTables(spark, source_dir), store, DEFAULT_AS_OF)


# -- replication ----------------------------------------------------------------------------

def _copied(changes: DataFrame, name: str) -> DataFrame:
    """The change set as read once: a live source may gain rows between the load and its bookmark."""
    folder = run_folder(changes.sparkSession, f"changes-{name}")
    changes.write.option("compression", COMPRESSION).parquet(folder)
    return changes.sparkSession.read.schema(changes.schema).parquet(folder)


def load_changes(spark: SparkSession, source: DataFrame, store: TableStore, name: str, bookmark, key: str = "id",
                 cursor: str = "_updated", ids_per_bucket: int = IDS_PER_BUCKET) -> tuple[DataFrame, object]:
    """Upsert source rows changed since ``bookmark`` into a stored table; returns them and the next bookmark.

    The change set is the source rows with ``cursor`` at or after the
    bookmark (NULL never).

    Keys are whole numbers given out in order, so changes gather among the
    latest.  The table is kept in buckets of ``ids_per_bucket`` keys, and only
    those that hold a changed key are read and written.
    """
    changes = source if bookmark is None else source.where(F.col(cursor) >= instant(bookmark))
    changes = changes.where(F.col(cursor).isNotNull())
    if not changes.inputFiles():
        # files are listed once, when the source is opened, and give the same rows again; a database may not
        changes = _copied(changes, name)
    bucket = F.coalesce(F.floor(F.col(key) / ids_per_bucket), F.lit(0)).alias("key_bucket")
    # one row per bucket, of which a change set touches few
    found = changes.groupBy(bucket).agg(F.max(cursor).alias("latest")).collect()
    touched = [r["key_bucket"] for r in found]
    prior = store.table(name).read_buckets(touched)
    target = prior if prior is not None else source.limit(0)
    marked = changes.withColumn("deleted_at", F.lit(None).cast("timestamp_ntz"))
    new = upsert_with_deletes(target, marked, key, cursor, key_ranges=True)
    store.write(name, new.select("*", bucket), buckets=("key_bucket", touched), gather=False)
    return changes, max((r["latest"] for r in found), default=bookmark)


def replicate_table(spark: SparkSession, source: DataFrame, store: TableStore, name: str, key: str = "id",
                    cursor: str = "_updated", default_bookmark: str | None = None,
                    applied: dict[str, DataFrame] | None = None) -> DataFrame:
    """One incremental load: upsert source rows changed since the stored bookmark, then advance it.

    The new target version is written first; the bookmark moves to the change
    set's greatest cursor only after that write has committed, so a failed run
    repeats the same load.
    """
    marks = Bookmarks(store)
    changes, reached = load_changes(spark, source, store, name, marks.get(name) or default_bookmark, key, cursor)
    marks.set(name, reached)
    if applied is not None:
        applied[name] = changes
    return store.read(name)


def replay_from_cursor(spark: SparkSession, tables: SourceTables, store: TableStore, cursor,
                       streams: list[str] | None = None) -> dict[str, DataFrame]:
    """Backfill: move incremental bookmarks (all, or ``streams``) to ``cursor`` and re-run their loads.

    Streams recorded as full-table loads, and an empty state, are left alone.
    Returns the change set each replayed load applied.
    """
    marks = Bookmarks(store)
    marks.replay_from(cursor, streams)
    state = marks.frame().where(F.col("replication_method") == "INCREMENTAL")
    names = [r.stream for r in state.select("stream").collect() if streams is None or r.stream in streams]
    applied: dict[str, DataFrame] = {}
    for name in names:
        replicate_table(spark, tables[name], store, name, applied=applied)
    return applied


def replicate_v4_invoices(spark: SparkSession, tables: SourceTables, store: TableStore, as_of: str,
                          start: str = v4.DEFAULT_START_CYCLE) -> DataFrame:
    """Extract v4 invoice amounts and apply them, with deletions, to the stored v4_invoices."""
    m = BillingModels(spark, tables, as_of=as_of, v4_start=start, store=store,
                      v4_destination=store.read("v4_invoices"))
    store.write("v4_invoice_rejects", v4.rejected_rows(m.materialize("v4_split", "v4_invoice_split")))
    return m.materialize("v4_invoices", "v4_invoices")


def refresh_balances(source: DataFrame, store: TableStore, run_instant: str, name: str = "balances",
                     lookback_hours: int = 31) -> DataFrame:
    """Daily balance reload: reset the bookmark to the look-back cursor, then upsert changed balances.

    Keys are (account_id, balance_type_id), a NULL type being a key of its
    own.  The look-back cursor is midnight UTC of the run's day minus
    ``lookback_hours``; rows of the source changed at or after it replace the
    stored ones.
    """
    from ledgerflow.functions.timekeys import lookback_cursor

    spark = source.sparkSession
    cursor = spark.range(1).select(lookback_cursor(instant(run_instant), lookback_hours)).first()[0]
    marks = Bookmarks(store)
    marks.set(name, cursor)
    changes = _copied(source.where(F.col("_updated") >= instant(cursor)), name).withColumn(
        "deleted_at", F.lit(None).cast("timestamp_ntz"))
    prior = store.read(name)
    target = prior if prior is not None else source.limit(0)
    new = upsert_with_deletes(target, changes, ["account_id", "balance_type_id"], None, null_keys=True)
    store.write(name, new)
    nxt = changes.agg(F.max("_updated")).first()[0]
    marks.set(name, nxt if nxt is not None else cursor)
    return store.read(name)
