"""The sketch-based queries stay within their error bounds on the test tables, against exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.jobs import accounting, sales


def test_active_accounts_within_five_percent(spark, sf001):
    got = {(r.billing_cycle, r.service_type): r.active_accounts for r in sales.approx_active_accounts(spark, sf001).collect()}
    usages = sales.fact_usages(spark, sf001).where((F.col("total") > 0) & F.col("account_id").isNotNull())
    exact = {(r.billing_cycle, r.service_type): r.n for r in
             usages.groupBy("billing_cycle", "service_type").agg(F.count_distinct("account_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_charge_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.balance_type: r for r in accounting.approx_charge_quantiles(spark, sf001).collect()}
    ledger = accounting.fact_balance_adjustments(spark, sf001).where(
        (F.col("type") == "decrease") & F.col("amount").isNotNull())
    by_type: dict[str, list[float]] = {}
    for r in ledger.select("balance_type", F.col("amount").cast("double").alias("a")).collect():
        by_type.setdefault(r.balance_type, []).append(r.a)
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        s = np.sort(values)
        n = len(s)
        assert got[t].charges == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            lo = s[max(0, int(np.floor((q - 0.01) * n)) - 1)]
            hi = s[min(n - 1, int(np.ceil((q + 0.01) * n)))]
            assert lo <= v <= hi, (t, q, v, lo, hi)


def test_forecast_beats_repeating_the_last_total_on_held_out_cycles(spark, sf001):
    from pyspark.sql.window import Window

    from ledgerflow.operators import insights

    g = sales.fact_growth(spark, sf001).where(F.col("total_in_cycle").isNotNull())
    series = ["account_id", "service_type"]
    ranked = (g.withColumn("_r", F.row_number().over(Window.partitionBy(*series).orderBy(F.col("billing_month").desc())))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*series))))
    held = ranked.where((F.col("_r") == 1) & (F.col("_n") >= 3)).select(
        *series, F.col("total_in_cycle").cast("double").alias("actual"))
    train = ranked.where((F.col("_r") > 1) & (F.col("_n") >= 3)).drop("_r", "_n")
    j = insights.revenue_forecast(train).join(held, series)
    r = j.agg(F.avg(F.abs(F.col("forecast_total").cast("double") - F.col("actual"))).alias("model"),
              F.avg(F.abs(F.col("last_total").cast("double") - F.col("actual"))).alias("naive"),
              F.count(F.lit(1)).alias("n")).first()
    assert r.n > 20 and r.model < r.naive
