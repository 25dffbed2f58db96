"""Laws of the table-maintenance operators, source round trips, streams and analytics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from decimal import Decimal as D
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.operators import changes, insights
from ledgerflow.session import shuffles_freed
from ledgerflow.sources import csvfiles, landed
from ledgerflow.sources.store import Bookmarks, TableStore, VersionedTable
from ledgerflow.streaming import changefeed, ledger

TS = dt.datetime
CHANGE_SCHEMA = T.StructType(schemas.INVOICES.fields + [T.StructField("deleted_at", T.TimestampNTZType())])


def inv_row(i, status="paid", updated=TS(2024, 1, 1), deleted=None, total="1"):
    return (i, 1, "cdn", status, "01-01-2024", "4.0", False, D(total), D(total), TS(2024, 1, 1), updated, deleted)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=_key)


def test_upsert_latest_change_wins_and_tombstones_remove(spark):
    target = spark.createDataFrame([inv_row(i)[:-1] for i in (1, 2, 3, 4)], schemas.INVOICES)
    ch = spark.createDataFrame([
        inv_row(1, "open", TS(2024, 2, 1)), inv_row(1, "void", TS(2024, 1, 15)),
        inv_row(2, "open", TS(2024, 2, 1)), inv_row(2, "paid", TS(2024, 2, 1), deleted=TS(2024, 2, 1)),
        inv_row(3, "draft", TS(2023, 6, 1)),
        inv_row(5, "open", TS(2024, 3, 1)), inv_row(5, "open", TS(2024, 3, 1)),
        (None,) + inv_row(6)[1:],
    ], CHANGE_SCHEMA)
    out = changes.upsert_with_deletes(target, ch, "id", "_updated")
    got = {r.id: r.status for r in out.collect()}
    assert got == {1: "open", 3: "draft", 4: "paid", 5: "open"}
    again = changes.upsert_with_deletes(out, ch, "id", "_updated")
    assert rows_of(again) == rows_of(out)


def test_upsert_in_two_steps_equals_union(spark):
    target = spark.createDataFrame([inv_row(i)[:-1] for i in (1, 2)], schemas.INVOICES)
    c1 = spark.createDataFrame([inv_row(1, "open", TS(2024, 2, 1)), inv_row(3, "open", TS(2024, 2, 1))], CHANGE_SCHEMA)
    c2 = spark.createDataFrame([inv_row(1, "void", TS(2024, 3, 1)), inv_row(3, "x", TS(2024, 3, 1), TS(2024, 3, 1))],
                               CHANGE_SCHEMA)
    stepwise = changes.upsert_with_deletes(changes.upsert_with_deletes(target, c1, "id"), c2, "id")
    at_once = changes.upsert_with_deletes(target, c1.unionByName(c2), "id")
    assert rows_of(stepwise) == rows_of(at_once)


def test_incremental_extract_is_inclusive(spark):
    df = spark.createDataFrame([inv_row(1, updated=TS(2024, 1, 1))[:-1], inv_row(2, updated=TS(2024, 2, 1))[:-1],
                                inv_row(3, updated=None)[:-1]], schemas.INVOICES)
    got, nxt = changes.incremental_extract(df, "2024-02-01 00:00:00")
    assert [r.id for r in got.collect()] == [2]
    assert spark.range(1).select(nxt).first()[0] == TS(2024, 2, 1)
    empty, same = changes.incremental_extract(df, "2025-01-01 00:00:00")
    assert empty.count() == 0 and spark.range(1).select(same).first()[0] == TS(2025, 1, 1)


def test_scd2_closes_changed_and_keeps_vanished(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    h1 = changes.scd2_snapshot(None, cur, "k", ["v"], "2024-01-01 00:00:00")
    cur2 = spark.createDataFrame([("a", 1), ("b", 20), ("d", None)], "k string, v int")
    h2 = changes.scd2_snapshot(h1, cur2, "k", ["v"], "2024-02-01 00:00:00")
    got = rows_of(h2)
    assert got == sorted([("a", 1, TS(2024, 1, 1), None), ("b", 2, TS(2024, 1, 1), TS(2024, 2, 1)),
                          ("b", 20, TS(2024, 2, 1), None), ("c", 3, TS(2024, 1, 1), None),
                          ("d", None, TS(2024, 2, 1), None)], key=_key)
    h3 = changes.scd2_snapshot(h2, cur2, "k", ["v"], "2024-03-01 00:00:00")
    assert rows_of(h3) == rows_of(h2)
    open_per_key = h3.where(F.col("valid_to").isNull()).groupBy("k").count().where("count > 1").count()
    assert open_per_key == 0


def test_versioned_table_keeps_complete_versions(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    df = spark.createDataFrame([(1, "2024-01"), (2, None)], "id bigint, month string")
    t.write(df, partition_by=["month"])
    t.write(df, mode="append", partition_by=["month"])
    assert rows_of(t.read(), ["id", "month"]) == sorted([(1, "2024-01"), (2, None)] * 2, key=_key)
    bad = df.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        t.write(bad)
    assert t.read().count() == 4
    t.write(df)
    assert t.read().count() == 2 and len(t.versions()) == 3


def test_bookmarks_replay_moves_only_incremental_streams(spark, scratch):
    marks = Bookmarks(TableStore(spark, scratch))
    marks.replay_from("2024-01-01 00:00:00")
    marks.set("invoices", "2024-05-01 00:00:00")
    marks.set("plans", "2024-05-01 00:00:00", method="FULL_TABLE")
    marks.replay_from("2024-03-01 00:00:00")
    assert marks.get("invoices") == TS(2024, 3, 1) and marks.get("plans") == TS(2024, 5, 1)


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(1, "t,1", ' "quoted" ', "line\nbreak", True, TS(2024, 1, 2, 3, 4, 5, 678901)),
            (2, None, "", "Ánh Dương", None, None), (3, "  lead", "trail  ", "Upper", False, TS(2024, 1, 1))]
    df = spark.createDataFrame(rows, schemas.ACCOUNTS)
    csvfiles.write_csv(df, f"{scratch}/a", files=2)
    raw = b"".join(p.read_bytes() for p in Path(f"{scratch}/a").glob("part-*"))
    assert b"\r\n" in raw
    back = csvfiles.csv_scan(spark, f"{scratch}/a", schemas.ACCOUNTS)
    assert rows_of(back) == rows_of(df)


def test_landed_json_offsets_and_schema(spark, scratch):
    folder = Path(scratch) / "j"
    folder.mkdir()
    (folder / "a.json").write_text(
        '{"id": "a", "tenant_id": "t", "due_date": "2024-03-20T23:59:59+07:00", "balance": 1.5, "extra": 1}\n'
        '{"id": "b", "due_date": "2024-03-20T16:59:59", "balance": 2}\n'
        '{"id": "b", "due_date": "2024-03-20T16:59:59", "balance": 2}\n')
    df = landed.landed_scan(spark, str(folder), schemas.PAYMENT_REQUESTS, "json")
    got = df.orderBy("id").collect()
    assert df.columns == schemas.PAYMENT_REQUESTS.fieldNames()
    assert [(r.id, r.due_date, r.balance, r.tenant_id) for r in got] == [
        ("a", TS(2024, 3, 20, 16, 59, 59), D("1.50"), "t"), ("b", TS(2024, 3, 20, 16, 59, 59), D("2.00"), None),
        ("b", TS(2024, 3, 20, 16, 59, 59), D("2.00"), None)]
    (folder / "b.json").write_text('{"id": "c", "balance": "not a number"}\n')
    with pytest.raises(Exception):
        landed.landed_scan(spark, str(folder), schemas.PAYMENT_REQUESTS, "json").collect()


def test_upsert_by_key_ranges_equals_the_plain_one_and_shuffles_once(spark):
    # made-up rows: keys repeated in the target, a NULL key on both sides, ties, repeats and tombstones
    target = spark.createDataFrame([inv_row(i)[:-1] for i in (1, 2, 2, 3, 3, 4, 7, 7)] + [(None, *inv_row(8)[1:-1])] * 2,
                                   schemas.INVOICES)
    later = TS(2024, 2, 1)
    ch = spark.createDataFrame([
        inv_row(1, "open", later), inv_row(1, "void", TS(2024, 1, 15)), inv_row(2, "open", later),
        inv_row(2, deleted=later, updated=later), inv_row(3, "draft", TS(2023, 6, 1)), inv_row(3, "open", None),
        inv_row(5, "open", later), inv_row(5, "open", later), inv_row(5, "draft", later), inv_row(6, deleted=later),
        (None, *inv_row(9)[1:]),
    ], CHANGE_SCHEMA)
    for order_col, null_keys in (("_updated", False), ("_updated", True), (None, False)):
        plain = changes.upsert_with_deletes(target, ch, "id", order_col, null_keys=null_keys)
        ranges = changes.upsert_with_deletes(target, ch, "id", order_col, null_keys=null_keys, key_ranges=True)
        assert ranges._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
        assert ranges.columns == target.columns
        assert rows_of(ranges) == rows_of(plain)


def _land(df, folder, parts):
    for i in range(parts):
        df.where(F.pmod(F.xxhash64("id", "_updated", "status"), F.lit(parts)) == i).coalesce(1).write.mode(
            "append").parquet(folder)


def test_change_feed_equals_one_batch_upsert_after_restarts(spark, scratch):
    recs = [inv_row(i, "paid", TS(2024, 1, 1 + i % 5)) for i in range(40)]
    recs += [inv_row(i, "void", TS(2024, 1, 10), deleted=TS(2024, 1, 10)) for i in range(0, 40, 4)]
    recs += [inv_row(i, "open", TS(2024, 1, 9)) for i in range(0, 40, 4)]
    recs += [inv_row(i, "draft", TS(2024, 1, 10)) for i in range(0, 40, 8)]
    recs += recs[:7] + [(None,) + inv_row(99)[1:], inv_row(98, updated=None)]
    df = spark.createDataFrame(recs, CHANGE_SCHEMA)
    state = VersionedTable(spark, f"{scratch}/state")
    first, second = df.where(F.col("id") % 2 == 0), df.where((F.col("id") % 2 == 1) | F.col("id").isNull())
    _land(first, f"{scratch}/in", 3)
    changefeed.stream_upsert(spark, f"{scratch}/in", CHANGE_SCHEMA, state, f"{scratch}/cp", ["id"], files_per_batch=1,
                             compact_every=2)
    _land(second, f"{scratch}/in", 3)
    changefeed.stream_upsert(spark, f"{scratch}/in", CHANGE_SCHEMA, state, f"{scratch}/cp", ["id"], files_per_batch=2)
    changefeed.stream_upsert(spark, f"{scratch}/in", CHANGE_SCHEMA, state, f"{scratch}/cp", ["id"], files_per_batch=2)
    live = changefeed.live_rows(state, ["id"])
    empty = spark.createDataFrame([], schemas.INVOICES)
    valid = df.where(F.col("_updated").isNotNull())
    batch = changes.upsert_with_deletes(empty, valid, "id", "_updated")
    assert rows_of(live) == rows_of(batch)
    assert {r.id for r in live.collect()}.isdisjoint(set(range(0, 40, 4)))


def test_wallet_movement_stream_equals_batch(spark, scratch):
    rows = [(i, i % 3 if i % 11 else None, None, None, [1, 2, 3, 4, None][i % 5], ["increase", "decrease"][i % 2],
             D(str(i)), None, TS(2024, 1 + i % 6, 3), TS(2024, 7, 1)) for i in range(60)]
    df = spark.createDataFrame(rows, schemas.BALANCE_ADJUSTMENTS)
    table = VersionedTable(spark, f"{scratch}/mov")
    df.where(F.col("id") < 30).coalesce(2).write.parquet(f"{scratch}/l", mode="append")
    ledger.stream_wallet_movements(spark, f"{scratch}/l", table, f"{scratch}/cp", files_per_batch=1)
    df.where(F.col("id") >= 30).coalesce(2).write.parquet(f"{scratch}/l", mode="append")
    ledger.stream_wallet_movements(spark, f"{scratch}/l", table, f"{scratch}/cp", files_per_batch=1)
    assert rows_of(ledger.read_published(table, ledger.MOVEMENT_KEYS)) == rows_of(ledger.wallet_movements(df))


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    return parent, find


def test_identity_groups_follow_chains(spark):
    accts = [(1, "t1", "a@x"), (2, "t2", "a@x"), (3, "t2", "b@x"), (4, "t4", "b@x"), (5, "t5", "A@x"),
             (6, None, None), (7, "t7", "c@x"), (8, "t8", "c@x"), (9, "t9", None), (10, "t1", None)]
    df = spark.createDataFrame([(i, t, e, None, None, None) for i, t, e in accts], schemas.ACCOUNTS)
    got = {r.account_id: (r.group_id, r.group_size) for r in insights.shared_identity_groups(df).collect()}
    by_key = {}
    for i, t, e in accts:
        for k in (("t", t), ("e", e)):
            if k[1] is not None:
                by_key.setdefault(k, []).append(i)
    pairs = [(ids[0], j) for ids in by_key.values() for j in ids[1:]]
    _, find = union_find_groups(pairs + [(i, i) for i, _, _ in accts])
    comps = {}
    for i, _, _ in accts:
        comps.setdefault(find(i), []).append(i)
    want = {i: (min(c), len(c)) for c in comps.values() if len(c) > 1 for i in c}
    assert got == want


def test_approximate_counts_and_quantiles_are_close(spark):
    rng = np.random.default_rng(7)
    usage = [("01-01-2024", int(a), "cdn", None, None, None, None, D("1"), None) for a in rng.integers(0, 5000, 20000)]
    usage += [("01-02-2024", a, "vod", None, None, None, None, D("2"), None) for a in range(17)]
    usage += [("01-02-2024", 99, "vod", None, None, None, None, D("0"), None)]
    cols = ("billing_cycle string, account_id bigint, service_type string, usage_open decimal(38,2), "
            "total_open decimal(38,2), total_paid decimal(38,2), subtotal decimal(38,2), total decimal(38,2), "
            "discount decimal(38,2)")
    df = spark.createDataFrame(usage, cols)
    got = {(r.billing_cycle, r.service_type): r.active_accounts for r in insights.approx_active_accounts(df).collect()}
    exact_big = len({u[1] for u in usage if u[0] == "01-01-2024"})
    assert abs(got[("01-01-2024", "cdn")] - exact_big) <= 0.05 * exact_big
    assert got[("01-02-2024", "vod")] == 17
    amounts = rng.exponential(100, 5000).round(2)
    led = spark.createDataFrame([(i, "decrease", D(str(a)), "primary") for i, a in enumerate(amounts)],
                                "id bigint, type string, amount decimal(18,2), balance_type string")
    q = insights.approx_charge_quantiles(led).first()
    s = np.sort(amounts)
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        lo, hi = s[int((p - 0.01) * len(s))], s[min(len(s) - 1, int((p + 0.01) * len(s)))]
        assert lo <= v <= hi
    assert q.charges == 5000


def test_forecast_matches_least_squares(spark):
    series = [("2024-01", "100"), ("2024-02", "110"), ("2024-04", "135"), ("2024-05", "150")]
    g = spark.createDataFrame([(1, "cdn", "01-" + m[5:] + "-" + m[:4], m, D(t)) for m, t in series],
                              "account_id bigint, service_type string, billing_cycle string, billing_month string, "
                              "total_in_cycle decimal(38,2)")
    r = insights.revenue_forecast(g, method="trend").first()
    x = np.array([2024 * 12 + int(m[5:]) for m, _ in series], dtype=float)
    y = np.array([float(t) for _, t in series])
    level = np.average(y, weights=insights.FADE ** (x.max() - x))
    assert float(insights.revenue_forecast(g).first().forecast_total) == pytest.approx(level, abs=0.01)
    slope, icpt = np.polyfit(x, y, 1)
    assert r.forecast_month == "2024-06" and r.cycles_used == 4
    assert abs(float(r.forecast_total) - (icpt + slope * (x.max() + 1))) < 0.01


def test_shuffle_files_go_with_their_query(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files() -> set[str]:
        return {name for name in disk.getAllFiles().mkString("|").split("|") if "shuffle_" in name}

    before = files()
    with shuffles_freed(spark):
        assert spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().checkpoint().count() == 7
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before


def test_identity_groups_send_no_labels_through_the_driver(spark, capsys):
    df = spark.createDataFrame([(i, f"t{i // 2}", f"{i}@x", "prepaid", False, None) for i in range(50)], schemas.ACCOUNTS)
    insights.shared_identity_groups(df).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_identity_groups_on_a_long_chain(spark):
    # accounts 0..39 form one chain: neighbours share an email or a tenant in turn; 100..104 stand alone
    accts = [(i, f"t{i // 2}" if i % 2 else f"t{(i + 1) // 2}x", f"e{i // 2}@x" if i % 2 == 0 else f"e{(i + 1) // 2}@x")
             for i in range(40)] + [(100 + j, f"solo{j}", f"solo{j}@x") for j in range(5)]
    df = spark.createDataFrame([(i, t, e, None, None, None) for i, t, e in accts], schemas.ACCOUNTS)
    by_key = {}
    for i, t, e in accts:
        by_key.setdefault(("t", t), []).append(i)
        by_key.setdefault(("e", e), []).append(i)
    pairs = [(ids[0], j) for ids in by_key.values() for j in ids[1:]]
    _, find = union_find_groups(pairs + [(i, i) for i, _, _ in accts])
    comps = {}
    for i, _, _ in accts:
        comps.setdefault(find(i), []).append(i)
    want = {i: (min(c), len(c)) for c in comps.values() if len(c) > 1 for i in c}
    got = {r.account_id: (r.group_id, r.group_size) for r in insights.shared_identity_groups(df).collect()}
    assert got == want and len(want) >= 2


def test_salted_join_equals_plain_join(spark):
    from ledgerflow.operators.joins import hot_keys, salted_join

    # made-up fact: key 1 holds most rows, key 3 has no dimension row, some keys are NULL
    fact = spark.createDataFrame([(i, 1 if i % 10 else (i % 7 if i % 3 else None)) for i in range(2000)],
                                 "id bigint, k bigint")
    dim = spark.createDataFrame([(k, f"v{k}") for k in (0, 1, 2, 4, 5, 6)], "dk bigint, v string")
    assert [r[0] for r in hot_keys(fact, "k", 0.05).collect()] == [1]
    for how in ("inner", "left"):
        got = salted_join(fact, dim, "k", "dk", "id", how, hot_share=0.05, salts=8)
        want = fact.join(dim, fact["k"] == dim["dk"], how)
        assert rows_of(got.select("id", "k", "dk", "v")) == rows_of(want.select("id", "k", "dk", "v"))
