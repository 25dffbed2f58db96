"""Analytics over the billing models: late ledger rows, approximate dashboards, roll-ups,
top accounts, shared identities, bill/invoice coverage and a usage forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.timekeys import LOCAL_TZ, month_key, to_local
from ledgerflow.operators.accounting import signed_amount
from ledgerflow.operators.sales import USAGE_KEY, usage_bills
from ledgerflow.schemas import TOTAL


def late_ledger_rows(adjustments: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Ledger rows that landed in a later local month than they were created in."""
    d = adjustments.select("account_id", month_key(to_local("_created", tz)).alias("created_month"),
                           month_key(to_local("_updated", tz)).alias("landed_month"), "type", "amount")
    late = d.where(F.col("landed_month") > F.col("created_month"))
    return (late.groupBy("account_id", "created_month", "landed_month")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.sum(signed_amount()).cast(TOTAL).alias("signed_amount")))


def approx_active_accounts(usages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct paying accounts per (cycle, service) from mergeable HLL sketches.

    Sketches combine map-side and stay a few kilobytes per group whatever the
    data size.  ``lg_config_k`` 14 gives about 0.8% standard error; small
    counts are kept as exact coupon lists.
    """
    paying = usages.where((F.col("total") > 0) & F.col("account_id").isNotNull())
    return (paying.groupBy("billing_cycle", "service_type")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_config_k)).cast("double")
                 .alias("active_accounts")))


def approx_charge_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact charge counts and approximate p50/p90/p99 of charge amounts per wallet type.

    ``percentile_approx`` keeps a mergeable summary per group; its rank error
    is at most 1/``accuracy`` of the group's rows.
    """
    charges = ledger.where((F.col("type") == "decrease") & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (charges.groupBy("balance_type").agg(F.count(F.lit(1)).alias("charges"), q.alias("_q"))
            .select("balance_type", "charges", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def usage_revenue_rollup(usages: DataFrame) -> DataFrame:
    """Totals by (cycle, service), by cycle and overall, told apart by ``level``."""
    g = usages.rollup("billing_cycle", "service_type").agg(
        F.grouping_id().alias("_gid"), F.sum("total").cast(TOTAL).alias("total"),
        F.sum("subtotal").cast(TOTAL).alias("subtotal"), F.count_distinct("account_id").alias("accounts"))
    level = (F.when(F.col("_gid") == 0, "cycle_service").when(F.col("_gid") == 1, "cycle").otherwise("all"))
    return g.select(level.alias("level"), "billing_cycle", "service_type", "total", "subtotal",
                    F.col("accounts").cast("long").alias("accounts"))


def top_accounts_by_revenue(usages: DataFrame, k: int = 10) -> DataFrame:
    """Accounts ranked by total within each cycle, ties kept (rank = 1 + strictly larger).

    The rank filter lets Spark limit each group before the shuffle
    (``WindowGroupLimit``), so only the leading rows of each map partition
    travel to the cycle's task.
    """
    per = (usages.where(F.col("total").isNotNull())
           .groupBy("billing_cycle", "account_id").agg(F.sum("total").cast(TOTAL).alias("total"))
           .where(F.col("billing_cycle").isNotNull() & F.col("account_id").isNotNull()))
    w = Window.partitionBy("billing_cycle").orderBy(F.col("total").desc())
    return (per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("billing_cycle", "account_id", "total", F.col("rank").cast("int").alias("rank")))


def identity_links(accounts: DataFrame) -> DataFrame:
    """(account_id, identity) pairs: an account's non-NULL email and tenant as exact text."""
    email = accounts.where(F.col("email").isNotNull()).select(
        F.col("id").alias("account_id"), F.concat(F.lit("e:"), F.col("email")).alias("identity"))
    tenant = accounts.where(F.col("tenant_id").isNotNull()).select(
        F.col("id").alias("account_id"), F.concat(F.lit("t:"), F.col("tenant_id")).alias("identity"))
    return email.unionByName(tenant)


def shared_identity_groups(accounts: DataFrame, checkpoint: bool = True, max_rounds: int | None = None) -> DataFrame:
    """Connected components of accounts linked by a shared email or tenant.

    Label propagation on the account-identity bipartite graph: each identity
    takes the smallest label of its accounts, each account the smallest label
    of its identities and then the label of the account that label names
    (pointer jumping, so long chains shrink by halves), until nothing changes.  Both steps are grouped
    minimums, so no pairs are ever emitted within a shared identity.  Each
    round is checkpointed to the shared checkpoint folder to cut lineage.
    The joins are merge joins: a broadcast would send the labels of all
    accounts through the driver several times a round.
    The loop runs to convergence; ``max_rounds`` only turns a runaway into an
    error.
    """
    links = identity_links(accounts)
    if checkpoint:
        links = links.checkpoint()
    labels = links.select("account_id").distinct().withColumn("label", F.col("account_id"))
    rounds = 0
    while True:
        rounds += 1
        ident = links.join(labels.hint("merge"), "account_id").groupBy("identity").agg(F.min("label").alias("ilabel"))
        hop = links.join(ident.hint("merge"), "identity").groupBy("account_id").agg(F.min("ilabel").alias("label"))
        # pointer jumping: also take the label of the account one's label names
        named = hop.select(F.col("account_id").alias("label"), F.col("label").alias("_l2"))
        jump = hop.join(named.hint("merge"), "label")
        new = jump.select("account_id", F.least("label", "_l2").alias("label"))
        if checkpoint:
            new = new.checkpoint()
        changed = (new.alias("n").join(labels.alias("o").hint("merge"), "account_id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"identity groups did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes.hint("merge"), "label").where(F.col("group_size") >= 2)
            .select("account_id", F.col("label").alias("group_id"), F.col("group_size").cast("long")))


def v4_bill_invoice_coverage(bills: DataFrame, v4_invoices: DataFrame) -> DataFrame:
    """Version-4 usage keys billed without an invoice or invoiced without a bill."""
    b = (usage_bills(bills).groupBy(*USAGE_KEY).agg(F.sum("total").cast(TOTAL).alias("bill_total"))
         .withColumn("_b", F.lit(True)))
    invoice_side = (v4_invoices.where(F.col("status").isin("open", "paid") & ~F.col("is_trial").eqNullSafe(True))
                    .groupBy(*USAGE_KEY).agg(F.sum("total").cast(TOTAL).alias("invoice_total"))
                    .withColumn("_i", F.lit(True)))
    nonnull = F.col("billing_cycle").isNotNull() & F.col("account_id").isNotNull() & F.col("service_type").isNotNull()
    j = b.where(nonnull).join(invoice_side.where(nonnull), USAGE_KEY, "full")
    one_side = F.col("_b").isNull() | F.col("_i").isNull()
    return j.where(one_side).select(
        *USAGE_KEY, F.col("_b").isNotNull().alias("has_bill"), F.col("_i").isNotNull().alias("has_invoice"),
        F.when(F.col("_b").isNotNull(), F.col("bill_total")).cast(TOTAL).alias("bill_total"),
        F.when(F.col("_i").isNotNull(), F.col("invoice_total")).cast(TOTAL).alias("invoice_total"))


# Weight of a cycle in the forecast against the one a month later.
FADE = 0.9


def revenue_forecast(growth: DataFrame, method: str = "mean") -> DataFrame:
    """Total per (account, service) to expect in the cycle after the latest one in the data.

    Input is ``fact_growth`` (one row per observed cycle with its calendar
    month).  Every observed cycle counts.  ``method="mean"`` weighs them by
    ``FADE`` for each month of age, which on held-out cycles of the billing
    data beats repeating the last total; ``method="trend"`` continues a
    least-squares line over calendar months, floored at 0.  A series that has
    been silent for some months is expected back at its own level;
    ``last_month`` shows since when.  All comes from grouped sums.  A series
    with one observation forecasts its last total.
    """
    if method not in ("mean", "trend"):
        raise ValueError(f"unknown forecast method {method!r}")
    month = F.to_date("billing_month", "yyyy-MM")
    g = growth.where(F.col("total_in_cycle").isNotNull()).select(
        "account_id", "service_type", "billing_month", F.col("total_in_cycle").cast("double").alias("y"),
        (F.year(month) * 12 + F.month(month) - 2000 * 12).alias("x"))
    # older cycles weigh less; the common factor of a series cancels out
    weight = F.pow(F.lit(FADE), -F.col("x").cast("double"))
    s = g.groupBy("account_id", "service_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        (F.sum(weight * F.col("y")) / F.sum(weight)).alias("level"), F.max_by("y", "x").alias("last_total"),
        F.max_by("billing_month", "x").alias("last_month"))
    latest = growth.where(F.col("total_in_cycle").isNotNull()).agg(F.max("billing_month")).scalar()
    next_date = F.add_months(F.to_date(latest, "yyyy-MM"), 1)
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    if method == "trend":
        ahead = F.year(next_date) * 12 + F.month(next_date) - 2000 * 12
        fitted = (F.col("sy") - slope * F.col("sx")) / F.col("n") + slope * ahead
    else:
        fitted = F.col("level")
    return s.select(
        "account_id", "service_type", F.col("last_month"), F.col("last_total").cast(TOTAL).alias("last_total"),
        F.date_format(next_date, "yyyy-MM").alias("forecast_month"),
        F.date_format(next_date, "'01'-MM-yyyy").alias("forecast_cycle"),
        F.col("n").cast("int").alias("cycles_used"), slope.alias("trend_per_cycle"),
        F.greatest(fitted, F.lit(0.0)).cast(TOTAL).alias("forecast_total"), F.lit(method).alias("method"))
