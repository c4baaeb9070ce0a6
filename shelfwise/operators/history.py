"""Segment history: RFM segments recomputed at each month end from the lines known by then.

Instead of re-aggregating all lines once per month end, each line is counted
once in the month it falls in: per client and month the job keeps the latest
date, the spend and the number of transactions first seen that month.  A
running window per client (at most one row per month) then gives the
measures as of every month end, including months without purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import EXACT
from shelfwise.operators import rules as R
from shelfwise.sources.storage import reuse


def monthly_segment_history(tx: DataFrame, first: str = "2025-01-31", last: str = "2026-03-31",
                            rules: R.RfmRules = R.CURRENT) -> DataFrame:
    """Clients and their total spend per (month end, segment), for month ends ``first`` to ``last``.

    Months before ``first`` fold into the first month end.  Rows are combined
    by grouping rather than joining, so the NULL client (lines without a
    loyalty card) is tracked like any other client.
    """
    first_end = F.last_day(F.lit(first).cast("date"))
    last_end = F.last_day(F.lit(last).cast("date"))
    dated = tx.where(F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= last_end))
    bucket = F.greatest(F.last_day("transaction_date"), first_end)
    receipts = reuse(dated.groupBy("client_id", "transaction_id", bucket.alias("as_of")).agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.sum(F.col("spend").cast(EXACT)).alias("spend")))
    per_month = receipts.groupBy("client_id", "as_of").agg(
        F.max("last_date").alias("last_date"),
        F.sum("spend").cast(EXACT).alias("spend"),
        F.lit(None).cast("bigint").alias("new_transactions"))
    first_seen = (receipts.groupBy("client_id", "transaction_id").agg(F.min("first_date").alias("d"))
                       .groupBy("client_id", F.greatest(F.last_day("d"), first_end).alias("as_of"))
                       .agg(F.lit(None).cast("date").alias("last_date"),
                            F.lit(None).cast(EXACT).alias("spend"),
                            F.count(F.lit(1)).alias("new_transactions")))
    activity = per_month.unionByName(first_seen)
    calendar = (activity.groupBy("client_id").agg(F.min("as_of").alias("start"))
                .select("client_id", F.explode(F.sequence("start", last_end, F.expr("INTERVAL 1 MONTH"))).alias("m"))
                .select("client_id", F.last_day("m").alias("as_of"),
                        F.lit(None).cast("date").alias("last_date"), F.lit(None).cast(EXACT).alias("spend"),
                        F.lit(None).cast("bigint").alias("new_transactions")))
    timeline = (activity.unionByName(calendar).groupBy("client_id", "as_of")
                .agg(F.max("last_date").alias("last_date"), F.sum("spend").alias("spend"),
                     F.sum("new_transactions").alias("new_transactions")))
    so_far = Window.partitionBy("client_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    measures = timeline.select(
        "as_of",
        F.max("last_date").over(so_far).alias("last_date"),
        F.sum("spend").over(so_far).alias("monetary"),
        F.coalesce(F.sum("new_transactions").over(so_far), F.lit(0)).alias("frequency"),
    )
    recency = F.datediff(F.col("as_of"), F.col("last_date"))
    r = R.score_at_most(recency, rules.recency_days)
    f = R.score_at_least(F.col("frequency"), rules.frequency)
    m = R.score_at_least(F.col("monetary").cast("double"), rules.monetary)
    labelled = measures.select("as_of", R.segment(r, f, m, rules).alias("rfm_segment"), "monetary")
    return labelled.groupBy("as_of", "rfm_segment").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("monetary").cast("double").alias("monetary"))


def client_cohort_retention(tx: DataFrame) -> DataFrame:
    """Clients per first-purchase month, and how many of them bought in each later month.

    Only dated lines of identified clients count.  Lines reduce to one row
    per (client, month) before anything is joined, and the cohort of each
    client is a per-client aggregate of those rows, so both sides of the join
    are already grouped by client.
    """
    months = reuse(tx.where(F.col("client_id").isNotNull() & F.col("transaction_date").isNotNull())
                .groupBy("client_id", F.trunc("transaction_date", "month").alias("activity_month"))
                .agg(F.count(F.lit(1)).alias("_lines")))
    cohorts = months.groupBy("client_id").agg(F.min("activity_month").alias("cohort_month"))
    active = months.join(cohorts, "client_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_clients"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_clients"))
    out = active.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_clients", "active_clients",
        (F.col("active_clients") / F.col("cohort_clients")).alias("retention"),
    )
