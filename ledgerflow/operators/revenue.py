"""Where revenue comes from: customers won and lost, and the people who look after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timekeys import LOCAL_TZ, cycle_month, to_utc
from ledgerflow.operators.calendars import observed_cycle_calendar
from ledgerflow.operators.joins import version_in_force
from ledgerflow.schemas import TOTAL

CHANGES = ("new", "returning", "expansion", "contraction", "lost")


def _billed_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(~F.col("is_test").eqNullSafe(True)).select(F.col("id").alias("account_id"), "email")


def _month_number(month: Column | str) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def revenue_bridge(usages: DataFrame, accounts: DataFrame) -> DataFrame:
    """How revenue changed from each month to the next, by what its accounts did.

    An account is new in its first month with revenue, lost in the month after
    one with revenue if it has none there, and returning when it has some
    again; otherwise it expands or contracts.  Only months with revenue are
    kept per account: what happened between them follows from the gaps.  Every
    month from the first to the last cycle has a row, and opening plus the
    five changes is its closing.  Test accounts and rows without a cycle are
    left out.
    """
    observed = (usages.withColumn("month", cycle_month("billing_cycle")).where("month is not null")
                .groupBy("account_id", "month").agg(F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("total"))
                .join(_billed_accounts(accounts), "account_id", "left_semi"))
    calendar = observed_cycle_calendar(observed.select(F.to_date("month", "yyyy-MM"))).select(
        F.col("billing_cycle_key").alias("billing_cycle"), _month_number("month").alias("at"))
    # one row per account and month with revenue: few for any account
    months = Window.partitionBy("account_id").orderBy("at")
    before, total = F.lag("total").over(months), F.col("total")
    gap = F.col("at") - F.lag("at").over(months)
    kind = (F.when(gap.isNull(), "new").when(gap > 1, "returning")
            .when(total > before, "expansion").when(total < before, "contraction"))
    here = F.struct("at", kind.alias("kind"), F.when(gap == 1, total - before).otherwise(total).cast(TOTAL).alias("change"),
                    total.alias("closing"))
    stays = F.coalesce(F.lead("at").over(months) == F.col("at") + 1, F.lit(False))
    after = F.when(~stays, F.struct((F.col("at") + 1).alias("at"), F.lit("lost").alias("kind"), (-total).cast(TOTAL).alias("change"),
                                    F.lit(0).cast(TOTAL).alias("closing")))
    events = (observed.where("total != 0").withColumn("at", _month_number("month"))
              .select(F.array(here, after).alias("events")).select(F.explode("events").alias("e")).where("e is not null").select("e.*"))
    sums = events.groupBy("at").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("change"))).alias(f"{k}_total") for k in CHANGES], F.sum("closing").alias("closing_total"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_accounts") for k in ("new", "lost")])

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(TOTAL)

    # as many rows as there are months
    opening = F.lag(filled("closing_total"), 1, 0).over(Window.orderBy("at")).cast(TOTAL)
    return calendar.join(sums, "at", "left").select(
        "billing_cycle", opening.alias("opening_total"), *[filled(f"{k}_total").alias(f"{k}_total") for k in CHANGES],
        filled("closing_total").alias("closing_total"),
        *[F.coalesce(f"{k}_accounts", F.lit(0)).cast("long").alias(f"{k}_accounts") for k in ("new", "lost")])


def sales_owner_revenue(usages: DataFrame, accounts: DataFrame, customers: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Revenue per cycle and sales owner, by the version of the customer in force when the cycle began.

    ``customers`` is the customer history.  Revenue of accounts without a
    customer then, without an email or without a cycle has no owner, so the
    totals add up to those of ``usages`` without test accounts.
    """
    per_account = usages.groupBy("account_id", "billing_cycle").agg(F.sum("total").alias("total"))
    began = to_utc(F.to_timestamp_ntz(F.concat(cycle_month("billing_cycle"), F.lit("-01 00:00:00"))), tz)
    rows = per_account.join(_billed_accounts(accounts), "account_id").withColumn("began", began)
    owned = version_in_force(rows, customers, "email", "began", ["sale", "sale_team"])
    return owned.groupBy("billing_cycle", "sale", "sale_team").agg(
        F.count("*").alias("accounts"), F.sum("total").cast(TOTAL).alias("total"))


def crm_account_matching(accounts: DataFrame, crm: DataFrame) -> DataFrame:
    """CRM customers of every account by email, exactly as stored and regardless of case and padding.

    ``customer_id`` is given if only one matches.  NULL and blank emails match
    nothing.
    """
    plain = F.lower(F.trim("email"))
    known = crm.withColumn("plain", plain).where("plain != ''")
    exact = known.groupBy("email").agg(F.count("*").alias("exact_rows"))
    alike = known.groupBy("plain").agg(F.count("*").alias("matching_rows"), F.min("id").alias("customer_id"))
    return (accounts.withColumn("plain", plain).join(exact, "email", "left").join(alike, "plain", "left").select(
        F.col("id").alias("account_id"), "email", F.coalesce("exact_rows", F.lit(0)).alias("exact_rows"),
        F.coalesce("matching_rows", F.lit(0)).alias("matching_rows"),
        F.when(F.col("matching_rows") == 1, F.col("customer_id")).alias("customer_id")))
