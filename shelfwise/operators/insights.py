"""Products bought together, chances of a repurchase, and store sales forecasts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import EXACT, exact_sum
from shelfwise.sources.storage import reuse

BASKET = ("store_id", "transaction_id", "transaction_date")


def products_bought_together(tx: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Product pairs that at least ``min_baskets`` baskets contain, with confidence both ways and lift.

    A basket contains what it has a line of with a quantity above 0.  Products in fewer
    baskets cannot form such a pair and are left out before baskets are paired up.
    """
    items = reuse(tx.where("product_id IS NOT NULL AND quantity > 0").select(*BASKET, "product_id").distinct())
    baskets = items.select(*BASKET).distinct().count()
    sold = items.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    often = items.join(sold, "product_id", "left_semi")
    a, b = often.alias("a"), often.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in BASKET]
    pairs = (a.join(b, [*same, F.col("a.product_id") < F.col("b.product_id")])
              .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
              .agg(F.count("*").alias("baskets_both")).where(F.col("baskets_both") >= min_baskets))
    both, n_a, n_b = F.col("baskets_both"), F.col("baskets_a"), F.col("baskets_b")
    return (pairs.join(sold.toDF("product_a", "baskets_a"), "product_a").join(sold.toDF("product_b", "baskets_b"), "product_b")
                 .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b",
                         (both / n_a).alias("confidence_ab"), (both / n_b).alias("confidence_ba"),
                         (both.cast("double") * baskets / (n_a.cast("double") * n_b)).alias("lift")))


def repurchase_prediction(tx: DataFrame, cut_off: str, days: int = 90) -> DataFrame:
    """Each client's chance to buy within ``days`` days after ``cut_off``, and whether they did.

    A logistic model of the number of transactions and the weeks since the
    last one.  It learns from the same question asked ``days`` days earlier, so
    nothing after the cut-off reaches the probability.
    """
    ends = {"now": F.lit(cut_off).cast("date"), "before": F.date_sub(F.lit(cut_off).cast("date"), days)}
    date = F.col("transaction_date")
    bought = {k: F.max((date > end) & (date <= F.date_add(end, days)) & (F.col("quantity") > 0)) for k, end in ends.items()}
    last = {k: F.max(F.when(date <= end, date)) for k, end in ends.items()}
    receipts = tx.where("client_id IS NOT NULL AND transaction_date IS NOT NULL").groupBy("client_id", "transaction_id").agg(
        *(c.alias(f"bought_{k}") for k, c in bought.items()), *(c.alias(f"last_{k}") for k, c in last.items()))
    clients = reuse(receipts.groupBy("client_id").agg(
        *(F.max(f"bought_{k}").alias(f"bought_{k}") for k in ends), *(F.max(f"last_{k}").alias(f"last_{k}") for k in ends),
        *(F.count(f"last_{k}").alias(f"n_{k}") for k in ends)))

    def features(k: str) -> list[Column]:
        weeks = F.floor(F.datediff(ends[k], F.col(f"last_{k}")) / 7)
        return [F.log(F.col(f"n_{k}").cast("double")).alias("often"), F.log1p(weeks.cast("double")).alias("quiet")]

    past = (clients.where("n_before > 0").select(*features("before"), F.col("bought_before").cast("double").alias("label"))
                   .groupBy("often", "quiet", "label").agg(F.count("*").cast("double").alias("weight")))
    doubt = clients.sparkSession.createDataFrame([(0.0, 0.0, 0.0, 0.5), (0.0, 0.0, 1.0, 0.5)], past.schema)  # both answers are possible, even without a past
    rows = VectorAssembler(inputCols=["often", "quiet"], outputCol="features").transform(past.unionByName(doubt))
    model = LogisticRegression(weightCol="weight", tol=1e-10).fit(rows)
    often, quiet = features("now")
    evidence = F.lit(float(model.intercept)) + often * float(model.coefficients[0]) + quiet * float(model.coefficients[1])
    return clients.where("n_now > 0").select("client_id", (1 / (1 + F.exp(-evidence))).alias("probability"), F.col("bought_now").alias("bought"))


def store_sales_forecast(tx: DataFrame, cut_off: str, days: int = 28, weeks: int = 12) -> DataFrame:
    """Daily units of each store for ``days`` days after ``cut_off``, beside what was sold.

    A store sells at its mean of the last ``weeks`` weeks, times the weekday's
    weight among all stores.  A store that sold nothing in that time is expected to sell nothing.
    """
    end = F.lit(cut_off).cast("date")
    units = tx.where("store_id IS NOT NULL AND transaction_date IS NOT NULL").groupBy("store_id", "transaction_date").agg(F.sum(F.col("quantity").cast(EXACT)).alias("units"))
    daily = reuse(units)
    recent = daily.where((F.col("transaction_date") <= end) & (F.col("transaction_date") > F.date_sub(end, 7 * weeks)))
    by_weekday = dict(recent.groupBy(F.weekday("transaction_date")).agg(exact_sum("units")).collect())  # seven rows
    total = sum(by_weekday.values())
    weight = F.element_at(F.array(*(F.lit(7 * by_weekday.get(d, 0.0) / total if total > 0 else 1.0) for d in range(7))), F.weekday("date") + 1)
    level = recent.groupBy("store_id").agg((exact_sum("units") / (7 * weeks)).alias("level"))
    ahead = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days))).alias("date")
    stores = daily.where(F.col("transaction_date") <= end).select("store_id").distinct().join(level, "store_id", "left").select("store_id", "level", ahead)
    return stores.join(daily.withColumnRenamed("transaction_date", "date"), ["store_id", "date"], "left").select(
        "store_id", "date", (F.coalesce("level", F.lit(0.0)) * weight).alias("forecast"), F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("actual"))
