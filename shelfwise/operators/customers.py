"""Silver layer: one RFM profile per purchasing client.

All measures are aggregates per client; the primary store needs a ranking per
client, and both are partitioned by ``client_id`` so Spark shuffles the lines
once per key.  Lines without a client (no loyalty card) form one NULL-client
row, which matches no client or store row in the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise import AS_OF
from shelfwise.functions import round_half_away, safe_divide
from shelfwise.functions.numeric import EXACT
from shelfwise.operators import rules as R
from shelfwise.sources.storage import reuse

CUSTOMER_COLUMNS = (
    "client_id", "client_name", "client_job", "client_email", "account_id",
    "recency_days", "frequency", "monetary_value", "recency_score", "frequency_score",
    "monetary_score", "rfm_segment", "customer_status", "customer_lifecycle_stage",
    "is_repeat_customer", "first_purchase_date", "last_purchase_date",
    "avg_quantity_per_transaction", "primary_store_id", "primary_store_type",
    "primary_store_transaction_count", "store_loyalty_score", "total_transactions",
    "created_at", "updated_at",
)


def client_store_transactions(tx: DataFrame) -> DataFrame:
    """Lines folded to one row per (client, store, transaction) with exact partial measures.

    Every client measure (and the store visits) derives from these rows, so a
    customer build scans and parses the lines once and shuffles about one row
    per basket; the fold itself runs map-side.
    """
    return tx.groupBy("client_id", "store_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast(EXACT)).alias("quantity"),
        F.count("quantity").alias("quantity_lines"),
        F.sum(F.col("spend").cast(EXACT)).alias("spend"),
        F.max("transaction_date").alias("last_date"),
        F.min("transaction_date").alias("first_date"),
    )


def _metric_aggs(variant: str) -> dict:
    """Aggregate expressions per client over ``client_store_transactions`` rows for one rule set."""
    mean_qty = safe_divide(F.sum("quantity").cast("double"), F.sum("quantity_lines"))
    if variant == "current":
        frequency = F.countDistinct("transaction_id")
        monetary = F.sum("spend").cast("double")
        avg_qty = round_half_away(mean_qty, 2)
    elif variant == "legacy":
        frequency = F.sum(F.when(F.col("transaction_id").isNotNull(), F.col("lines")).otherwise(0))
        monetary = F.sum("quantity").cast("double")
        avg_qty = mean_qty
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return {
        "last_purchase_date": F.max("last_date"),
        "first_purchase_date": F.min("first_date"),
        "frequency": frequency.cast("bigint"),
        "monetary_value": monetary,
        "avg_quantity_per_transaction": avg_qty,
    }


def _recency(as_of: str, last: str = "last_purchase_date") -> Column:
    return F.datediff(F.lit(as_of).cast("date"), F.col(last)).cast("bigint")


def rfm_metrics(tx: DataFrame, as_of: str = AS_OF, variant: str = "current",
                folded: DataFrame | None = None) -> DataFrame:
    """Per client: recency in days, frequency, monetary value, first and last date, mean quantity.

    ``current`` counts distinct transactions and sums spend, with the mean
    quantity rounded to 2 decimals; ``legacy`` counts lines and sums quantity,
    unrounded.  ``folded`` may pass ``client_store_transactions(tx)`` when the
    caller already built it.
    """
    base = folded if folded is not None else client_store_transactions(tx)
    aggs = _metric_aggs(variant)
    agg = base.groupBy("client_id").agg(*[e.alias(n) for n, e in aggs.items()])
    return agg.select(
        "client_id", _recency(as_of).alias("recency_days"),
        "frequency", "monetary_value", "first_purchase_date", "last_purchase_date",
        "avg_quantity_per_transaction",
    )


def rfm_scores(metrics: DataFrame, rules: R.RfmRules = R.CURRENT) -> DataFrame:
    """Add recency, frequency and monetary scores, segment, status, lifecycle and repeat flag."""
    r = R.score_at_most(F.col("recency_days"), rules.recency_days)
    f = R.score_at_least(F.col("frequency"), rules.frequency)
    m = R.score_at_least(F.col("monetary_value"), rules.monetary)
    scored = metrics.withColumns({"recency_score": r, "frequency_score": f, "monetary_score": m})
    return scored.withColumns({
        "rfm_segment": R.segment(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"), rules),
        "customer_status": R.status(F.col("recency_days")),
        "customer_lifecycle_stage": R.lifecycle(F.col("recency_days"), F.col("frequency")),
        "is_repeat_customer": F.coalesce(F.col("frequency") > 1, F.lit(False)),
    })


def store_visits(tx: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """Line count and quantity per client and store."""
    base = folded if folded is not None else client_store_transactions(tx)
    return base.groupBy("client_id", "store_id").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").cast("double").alias("quantity"))


def primary_store(tx: DataFrame, folded: DataFrame | None = None) -> DataFrame:
    """Each client's most used store, its line count, and the share of the client's lines there.

    Ties on line count go to the larger quantity, then the lower store id (a
    NULL store loses).  The client total is a window sum taken before the top
    row is kept, so the share is a real share of all the client's lines.
    """
    visits = store_visits(tx, folded)
    by_client = Window.partitionBy("client_id")
    ranked = Window.partitionBy("client_id").orderBy(
        F.col("lines").desc(), F.col("quantity").desc_nulls_last(), F.col("store_id").asc_nulls_last())
    top = (visits.withColumn("_client_lines", F.sum("lines").over(by_client))
                 .withColumn("_rank", F.row_number().over(ranked))
                 .where(F.col("_rank") == 1))
    return top.select(
        "client_id",
        F.col("store_id").alias("primary_store_id"),
        F.col("lines").cast("bigint").alias("primary_store_transaction_count"),
        round_half_away(F.col("lines") * 100.0 / F.col("_client_lines"), 2).alias("store_loyalty_score"),
    )


def customer_profile(tx: DataFrame, clients: DataFrame, stores: DataFrame, as_of: str = AS_OF,
                     variant: str = "current", built_at: Column | None = None) -> DataFrame:
    """The customer table: RFM measures and scores, identity, primary store and audit times.

    Dimension rows are not merged: a client with k client rows and a primary
    store with m store rows gives k * m rows.  With a checkpoint folder on
    shared storage (``spark.checkpoint.dir``) the lines are scanned once.
    """
    rules = R.RULES[variant]
    # Both the client measures and the store ranking read the fold; a reliable
    # checkpoint computes it once instead of scanning and parsing the lines for
    # each branch.
    folded = reuse(client_store_transactions(tx))
    scored = rfm_scores(rfm_metrics(tx, as_of, variant, folded), rules)
    primary = primary_store(tx, folded)
    if variant == "legacy":
        primary = primary.withColumn("store_loyalty_score", F.col("store_loyalty_score").cast("decimal(5,2)"))
    identity = clients.select(
        "client_id",
        F.col("name").alias("client_name"),
        F.col("job").alias("client_job"),
        F.col("email").alias("client_email"),
        "account_id",
    )
    store_types = stores.select(F.col("store_id").alias("primary_store_id"),
                                F.col("store_type").alias("primary_store_type"))
    built = built_at if built_at is not None else F.current_timestamp()
    profile = scored.join(primary, "client_id", "left")
    profile = profile.join(identity, "client_id", "left")
    profile = profile.join(store_types, "primary_store_id", "left")
    return profile.select(
        *[c for c in CUSTOMER_COLUMNS[:22]],
        F.col("frequency").alias("total_transactions"),
        built.alias("created_at"),
        built.alias("updated_at"),
    )


def rfm_scores_segments(tx: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Current scores, segment, status, lifecycle and repeat flag per client."""
    scored = rfm_scores(rfm_metrics(tx, as_of, "current"), R.CURRENT)
    return scored.select("client_id", "recency_score", "frequency_score", "monetary_score",
                         "rfm_segment", "customer_status", "customer_lifecycle_stage", "is_repeat_customer")


def segment_comparison(tx: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Clients per (current segment, legacy segment, current status, legacy status).

    Both rule sets aggregate the same lines per client, so one aggregation
    computes both and no join is needed.
    """
    current, legacy = _metric_aggs("current"), _metric_aggs("legacy")
    names = ("frequency", "monetary_value")
    agg = client_store_transactions(tx).groupBy("client_id").agg(
        F.max("last_date").alias("last_purchase_date"),
        *[current[n].alias(n) for n in names],
        *[legacy[n].alias("legacy_" + n) for n in names],
    )
    recency = _recency(as_of)
    cur = R.CURRENT
    old = R.LEGACY
    c_r = R.score_at_most(recency, cur.recency_days)
    l_r = R.score_at_most(recency, old.recency_days)
    c_seg = R.segment(c_r, R.score_at_least(F.col("frequency"), cur.frequency),
                      R.score_at_least(F.col("monetary_value"), cur.monetary), cur)
    l_seg = R.segment(l_r, R.score_at_least(F.col("legacy_frequency"), old.frequency),
                      R.score_at_least(F.col("legacy_monetary_value"), old.monetary), old)
    labelled = agg.select(
        c_seg.alias("current_segment"), l_seg.alias("legacy_segment"),
        R.status(recency).alias("current_status"), R.status(recency).alias("legacy_status"))
    return (labelled.groupBy("current_segment", "legacy_segment", "current_status", "legacy_status")
                    .agg(F.count(F.lit(1)).alias("client_count")))


QUINTILE_MEASURES = ("recency_days", "frequency", "monetary_value")


def quintile_cuts(metrics: DataFrame, relative_error: float = 0.001) -> dict:
    """The 20/40/60/80th approximate percentiles of each measure over clients with a value.

    One small aggregate row (four numbers per measure), read once.
    """
    clients = metrics.where(F.col("client_id").isNotNull())
    accuracy = int(round(1.0 / relative_error))
    probs = [0.2, 0.4, 0.6, 0.8]
    row = clients.agg(*[
        F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m) for m in QUINTILE_MEASURES
    ]).first()
    return {m: list(row[m] or []) for m in QUINTILE_MEASURES}


def quintile_scores(metrics: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Scores 1 to 5 by approximate quintile of recency, frequency and monetary value.

    A score is 1 plus the number of cut points at or below the value, and for
    recency 5 minus that number, so the most recent clients score 5.  NULL
    scores 1.
    """
    cuts = quintile_cuts(metrics, relative_error)

    def at_or_below(m: str) -> Column:
        if not cuts[m]:
            return F.lit(0)
        return sum(F.when(F.col(m) >= F.lit(c), 1).otherwise(0) for c in cuts[m])

    def scored(expr: Column, m: str) -> Column:
        return F.when(F.col(m).isNull(), F.lit(1)).otherwise(expr).cast("int")

    return metrics.where(F.col("client_id").isNotNull()).select(
        "client_id",
        scored(F.lit(5) - at_or_below("recency_days"), "recency_days").alias("recency_q"),
        scored(F.lit(1) + at_or_below("frequency"), "frequency").alias("frequency_q"),
        scored(F.lit(1) + at_or_below("monetary_value"), "monetary_value").alias("monetary_q"),
    )
