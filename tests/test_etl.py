"""The whole daily run: broken at any point, it ends with the tables of a run that was not."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.lookups import SERVICE_NAMES, WALLET_NAMES, names_by_id
from ledgerflow.plans import etl
from ledgerflow.plans.models import BillingModels
from ledgerflow.sources.store import TableStore, VersionedTable
from ledgerflow.sources.tables import SourceTables
from tests.compare import spark_rows

FIRST, SECOND = "2023-06-30 19:00:00", "2024-12-31 19:00:00"
RESULTS = ("invoices", "balance_adjustments", "bill_lines", "customer_history", "customer_quarantine", "v4_invoices",
           "dim_first_cycle", "fact_usages", "report_increase_balance_adjustments", "report_revenue")


def sources(spark, folder, as_of=None):
    tables = SourceTables(spark, folder)
    out = {n: tables[n] for n in (*etl.CHANGING, *etl.WHOLE) if n not in ("services", "balance_types")}
    if as_of:
        out |= {n: out[n].where(F.col("_updated") < F.lit(as_of).cast("timestamp_ntz")) for n in etl.CHANGING}
    names = {"services": SERVICE_NAMES, "balance_types": WALLET_NAMES}
    return out | {n: spark.createDataFrame(list(m.items()), "id long, name string") for n, m in names.items()}


@pytest.fixture(scope="module")
def whole_run(spark, odd):
    """A store after two runs, and a copy of it after the first is what broken runs start from."""
    folder = tempfile.mkdtemp(prefix="run-")
    etl.run_etl(spark, sources(spark, odd, FIRST), folder, FIRST)
    etl.run_etl(spark, sources(spark, odd), folder, SECOND)
    return TableStore(spark, folder)


def contents(store):
    return {name: sorted(spark_rows(store[name]), key=repr) for name in RESULTS}


def test_two_runs_match_models_built_at_once(spark, odd, whole_run):
    seen = sources(spark, odd)
    seen |= {n: seen[n].where("_updated is not null") for n in etl.CHANGING}
    at_once = BillingModels(spark, seen).revenue.drop("first_cycle")
    assert sorted(spark_rows(whole_run["report_revenue"].drop("first_cycle")), key=repr) == sorted(spark_rows(at_once), key=repr)


def test_a_run_broken_again_and_again_ends_with_the_same_tables(spark, odd, whole_run, monkeypatch):
    folder, write, left = tempfile.mkdtemp(prefix="run-"), VersionedTable.write, [0]

    def write_and_break(self, *args, **more):
        if not left[0]:
            raise OSError("made-up failure")
        left[0] -= 1
        return write(self, *args, **more)

    monkeypatch.setattr(VersionedTable, "write", write_and_break)
    breaks = 0
    for as_of, seen in ((FIRST, sources(spark, odd, FIRST)), (SECOND, sources(spark, odd))):
        while True:
            left[0] = 9
            try:
                etl.run_etl(spark, seen, folder, as_of)
                break
            except OSError:
                breaks += 1
    assert breaks >= 6 and contents(TableStore(spark, folder)) == contents(whole_run)


def test_a_finished_run_is_left_alone(spark, odd, whole_run):
    before = {name: whole_run.table(name).versions() for name in RESULTS}
    etl.run_etl(spark, {}, whole_run.root, SECOND)
    assert {name: whole_run.table(name).versions() for name in RESULTS} == before


def test_a_load_writes_only_the_buckets_it_touches(spark, scratch):
    from ledgerflow.plans.daily import load_changes

    at = F.lit("2024-01-01").cast("timestamp_ntz")
    rows = spark.range(100).withColumn("v", F.lit(0)).withColumn("_updated", at)
    store = TableStore(spark, scratch)
    load_changes(spark, rows, store, "t", None, ids_per_bucket=10)
    old = store.table("t").commit_info()["buckets"]
    later = rows.where("id in (41, 45, 99)").unionAll(spark.createDataFrame([(105, 0, None)], rows.schema)).withColumn(
        "v", F.lit(1)).withColumn("_updated", at + F.expr("INTERVAL 1 DAY"))
    load_changes(spark, later, store, "t", "2024-01-02", ids_per_bucket=10)
    new = store.table("t").commit_info()["buckets"]
    assert {b for b in new if new[b] != old.get(b)} == {"4", "9", "10"}
    assert sorted((r.id, r.v) for r in store["t"].collect()) == [(i, int(i in (41, 45, 99, 105))) for i in [*range(100), 105]]


def test_names_from_a_table(spark):
    rows = [(1, "b"), (1, "a"), (None, "x"), (2, None), (3, "c")]
    table = spark.createDataFrame(rows, "id long, name string")
    assert names_by_id(table) == {1: "a", 3: "c"}
    with pytest.raises(ValueError):
        names_by_id(table, most=2)
