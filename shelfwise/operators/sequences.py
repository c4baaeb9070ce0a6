"""Product sequences that many clients buy over successive visits.

A client bought a sequence when they bought its products in order, each on a later
date than the one before.  Sequences grow by one product at a time.  Of each client
only the earliest date on which a sequence was complete is kept, because whatever
can follow a later completion can follow the earliest one too.  A table of each
client's next purchase of every product after every visit turns growth into a join
by client and date, so a client with very many visits costs no more than the rows
of that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.storage import staged

ARROW = " > "
#: Stands for "before the first visit"; no sale date lies this far back.
START = "0001-01-01"


def next_purchases(bought: DataFrame) -> DataFrame:
    """``client_id, done, product_id, next_date``: the first purchase of each product after each date.

    ``bought`` holds distinct ``client_id, product_id, transaction_date``.  ``done`` is
    every date on which the client bought anything of it, and ``START``.
    """
    clients = bought.select("client_id").distinct().withColumn("done", F.lit(START).cast("date"))
    visits = bought.select("client_id", F.col("transaction_date").alias("done")).distinct().unionByName(clients)
    products = bought.select("client_id", "product_id").distinct()
    purchase = bought.select("client_id", "product_id", F.col("transaction_date").alias("done"), F.col("transaction_date").alias("date"))
    later = Window.partitionBy("client_id", "product_id").orderBy(F.desc("done")).rowsBetween(Window.unboundedPreceding, -1)
    return (visits.join(products, "client_id").join(purchase, ["client_id", "product_id", "done"], "left")
                  .withColumn("next_date", F.min("date").over(later)).where("next_date IS NOT NULL")
                  .select("client_id", "done", "product_id", "next_date"))


def _extensions(frequent: DataFrame) -> DataFrame:
    """``products, product_id``: growth that can be frequent, because the grown sequence without its first product is."""
    known = frequent.select(F.col("head").alias("tail"), F.col("last").alias("product_id"))
    return frequent.join(known, "tail").select("products", "product_id", F.col("clients").alias("before"), "tail")


def purchase_sequences(tx: DataFrame, min_share: float = 0.05) -> DataFrame:
    """``products, length, clients, confidence`` of every sequence that at least ``min_share`` of the clients bought.

    Counts lines with a quantity above 0, a client, a product and a date.  Sequences have
    two or more products and no longest length.  ``confidence`` is the share of clients
    who went on to the last product among those who bought all before it.
    """
    lines = tx.where("quantity > 0 AND client_id IS NOT NULL AND product_id IS NOT NULL AND transaction_date IS NOT NULL")
    bought = staged(lines.select("client_id", "product_id", "transaction_date").distinct(), "purchase_sequences")
    buyers = bought.select("client_id").distinct().count()
    enough = F.col("clients") / F.lit(buyers) >= F.lit(min_share)

    single = bought.groupBy("product_id").agg(F.countDistinct("client_id").alias("clients")).where(enough)
    frequent = staged(single.select(F.col("product_id").cast("string").alias("products"), F.lit("").alias("head"), F.lit("").alias("tail"),
                                    F.col("product_id").alias("last"), "clients"), "purchase_sequences")
    often = bought.join(frequent.select(F.col("last").alias("product_id")), "product_id", "left_semi")
    following = staged(next_purchases(often), "purchase_sequences")
    complete = following.where(F.col("done") == F.lit(START).cast("date")).select(
        F.col("product_id").cast("string").alias("products"), "client_id", F.col("next_date").alias("done"))

    found, length = [], 1
    while not frequent.isEmpty():
        length += 1
        grown = staged(complete.join(following, ["client_id", "done"]).join(_extensions(frequent), ["products", "product_id"])
                       .select("products", "product_id", "tail", "before", "client_id", "next_date"), "purchase_sequences")
        name = F.concat("products", F.lit(ARROW), F.col("product_id").cast("string"))
        counted = grown.groupBy("products", "product_id", "tail", "before").agg(F.count("*").alias("clients")).where(enough)
        tail = F.concat_ws(ARROW, F.nullif("tail", F.lit("")), F.col("product_id").cast("string"))
        frequent = staged(counted.select(name.alias("products"), F.col("products").alias("head"), tail.alias("tail"),
                                         F.col("product_id").alias("last"), "clients", "before"), "purchase_sequences")
        complete = grown.select(name.alias("products"), "client_id", F.col("next_date").alias("done")).join(frequent, "products", "left_semi")
        found.append(frequent.select("products", F.lit(length).alias("length"), "clients", (F.col("clients") / F.col("before")).alias("confidence")))
    if not found:
        return bought.sparkSession.createDataFrame([], "products string, length int, clients bigint, confidence double")
    return reduce(DataFrame.unionByName, found)
