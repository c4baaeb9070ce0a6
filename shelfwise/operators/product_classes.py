"""Products classed by their share of total revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import EXACT
from shelfwise.sources.storage import staged


def product_abc_classes(lines: DataFrame) -> DataFrame:
    """``product_id, revenue, revenue_rank, cumulative_share, abc_class``, one row per product sold.

    Products are placed by revenue, highest first, ties by the lower id.  A product is
    in class A while those placed before it make less than 80% of all positive
    revenue, in B while they make less than 95%, and else in C, like every product
    without positive revenue.

    The ranking is spread over the cluster: each task ranks one range of revenue, and
    starts from the number and sum of the products in the ranges above its own.
    """
    revenue = F.coalesce(F.sum(F.col("spend").cast(EXACT)), F.lit(0).cast(EXACT))
    sold = lines.where("product_id IS NOT NULL").groupBy("product_id").agg(revenue.alias("revenue"))
    ranges = sold.repartitionByRange(F.desc("revenue"), "product_id").withColumn("range", F.spark_partition_id())
    placed = staged(ranges.withColumn("earned", F.greatest("revenue", F.lit(0).cast(EXACT))), "product_abc_classes")

    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = placed.groupBy("range").agg(F.count("*").alias("n"), F.sum("earned").alias("sum"))
    starts = totals.select("range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                           F.coalesce(F.sum("sum").over(above), F.lit(0)).cast(EXACT).alias("earned_above"),
                           F.sum("sum").over(Window.partitionBy()).cast(EXACT).alias("total"))

    order = Window.partitionBy("range").orderBy(F.desc("revenue"), "product_id")
    upto = (F.col("earned_above") + F.sum("earned").over(order.rowsBetween(Window.unboundedPreceding, 0))).cast(EXACT)
    ranked = placed.join(starts, "range").withColumns({"upto": upto, "revenue_rank": F.col("n_above") + F.row_number().over(order)})
    before, earns = F.col("upto") - F.col("earned"), F.col("revenue") > 0
    return ranked.select(
        "product_id", F.col("revenue").cast("double").alias("revenue"), "revenue_rank",
        F.when(earns, F.col("upto").cast("double") / F.col("total").cast("double")).otherwise(1.0).alias("cumulative_share"),
        F.when(earns & (before * 5 < F.col("total") * 4), "A").when(earns & (before * 20 < F.col("total") * 19), "B").otherwise("C").alias("abc_class"))
