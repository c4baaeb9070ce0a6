"""Gold layer: store KPI tables, current and legacy rules.

Each table aggregates the bronze lines first and joins the (small) store and
product attributes afterwards, so the join sees one row per store or
store-product pair instead of one per line; the flagship store's share of the
lines never reaches a join.  Sums are exact decimals, so totals do not depend
on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise import AS_OF
from shelfwise.functions import exact_mean, exact_sum, round_half_away, safe_divide
from shelfwise.functions.numeric import EXACT

STORE_ATTRIBUTES = ("store_type", "latitude", "longitude", "opening", "closing")
TRAILING_DAYS = (30, 60, 90)


def _built(built_at: Column | None) -> Column:
    return built_at if built_at is not None else F.current_timestamp()


def store_attributes(stores: DataFrame, type_name: str = "store_type") -> DataFrame:
    """Bronze store rows reduced to the attributes gold tables carry."""
    return stores.select("store_id", F.col("store_type").alias(type_name), *STORE_ATTRIBUTES[1:])


def baskets(tx: DataFrame, keys=("store_id", "transaction_id", "transaction_date"),
            variant: str = "current", with_value: bool = False) -> DataFrame:
    """One row per basket: total quantity and item count, optionally total spend.

    ``current`` counts distinct products; ``legacy`` counts lines with a product.
    """
    items = F.countDistinct("product_id") if variant == "current" else F.count("product_id")
    aggs = [exact_sum("quantity").alias("basket_size"), items.cast("bigint").alias("basket_item_count")]
    if with_value:
        aggs.append(exact_sum("spend").alias("basket_value"))
    return tx.groupBy(*keys).agg(*aggs)


def basket_analysis_per_store(tx: DataFrame, stores: DataFrame, built_at: Column | None = None) -> DataFrame:
    """Per store: mean, sample stddev, min and max basket size, mean item count, basket count."""
    per_store = baskets(tx).groupBy("store_id").agg(
        round_half_away(exact_mean("basket_size"), 2).alias("avg_basket_size"),
        round_half_away(exact_mean("basket_item_count"), 2).alias("avg_basket_item_count"),
        round_half_away(F.stddev_samp("basket_size"), 2).alias("stddev_basket_size"),
        F.min("basket_size").alias("min_basket_size"),
        F.max("basket_size").alias("max_basket_size"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    joined = per_store.join(store_attributes(stores), "store_id", "left")
    return joined.select(
        "store_id", "avg_basket_size", "avg_basket_item_count", "stddev_basket_size",
        "min_basket_size", "max_basket_size", "total_transactions", *STORE_ATTRIBUTES,
        _built(built_at).alias("created_at"),
    )


def legacy_basket_analysis_per_store(tx: DataFrame, stores: DataFrame,
                                     built_at: Column | None = None) -> DataFrame:
    """The basket table under the older rules: repeated products count, nothing rounded."""
    per_store = baskets(tx, variant="legacy").groupBy("store_id").agg(
        exact_mean("basket_size").alias("avg_basket_size"),
        exact_mean("basket_item_count").alias("avg_basket_item_count"),
        F.stddev_samp("basket_size").alias("stddev_basket_size"),
        F.min("basket_size").alias("min_basket_size"),
        F.max("basket_size").alias("max_basket_size"),
        F.count("transaction_id").alias("total_transactions"),
    )
    joined = per_store.join(store_attributes(stores, "type"), "store_id", "left")
    return joined.select(
        "store_id", "type", "latitude", "longitude", "opening", "closing",
        "avg_basket_size", "avg_basket_item_count", "stddev_basket_size",
        "min_basket_size", "max_basket_size", "total_transactions",
        F.col("avg_basket_item_count").alias("avg_unique_items_per_basket"),
        _built(built_at).alias("calculated_at"),
    )


def trailing_sales(tx: DataFrame, as_of: str = AS_OF, days=TRAILING_DAYS,
                   count_column: str | None = None) -> DataFrame:
    """Per store and product: quantity in each trailing window, all-time quantity, line count.

    A line counts in window N when ``as_of - date <= N`` (future dates count, a
    NULL date adds 0).  All windows come from one pass of conditional sums.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("transaction_date"))
    windows = [exact_sum(F.when(age <= n, F.col("quantity")).otherwise(F.lit(0.0))).alias(f"sales_{n}d")
               for n in days]
    count = F.count(F.lit(1)) if count_column is None else F.count(count_column)
    return tx.groupBy("store_id", "product_id").agg(
        *windows,
        exact_sum("quantity").alias("total_sales_all_time"),
        count.cast("bigint").alias("transaction_count"),
    )


def trend_indicators(df: DataFrame) -> DataFrame:
    """Direction, change against the prior 30 days (2 dp) and daily velocity (4 dp).

    Growth from no prior volume is Stable with a change of 0.
    """
    recent = F.col("sales_30d")
    prior = F.col("sales_60d") - F.col("sales_30d")
    direction = (F.when(prior == 0, F.lit("Stable"))
                  .when(recent > prior, F.lit("Increasing"))
                  .when(recent < prior, F.lit("Decreasing"))
                  .otherwise(F.lit("Stable")))
    pct = F.when(prior == 0, F.lit(0.0)).otherwise(
        round_half_away(F.try_divide((recent - prior) * 100.0, prior), 2))
    return df.withColumns({
        "trend_direction": direction,
        "trend_30d_vs_60d_pct": pct,
        "sales_velocity_30d": round_half_away(recent / 30.0, 4),
    })


def legacy_trend_indicators(df: DataFrame) -> DataFrame:
    """The older trend rules: the comparison alone, a change only with prior volume, no rounding."""
    recent = F.col("sales_30d")
    prior = F.col("sales_60d") - F.col("sales_30d")
    direction = (F.when(recent > prior, F.lit("Increasing"))
                  .when(recent < prior, F.lit("Decreasing"))
                  .otherwise(F.lit("Stable")))
    pct = F.when((F.col("sales_60d") > 0) & (prior != 0), F.try_divide(recent - prior, prior) * 100.0)
    return df.withColumns({
        "trend_direction": direction,
        "trend_30d_vs_60d": pct,
        "sales_velocity_30d": recent / 30.0,
    })


def _product_attributes(products: DataFrame) -> DataFrame:
    return products.select("product_id", "brand", "ean")


def product_trend_per_store(tx: DataFrame, products: DataFrame, stores: DataFrame, as_of: str = AS_OF,
                            built_at: Column | None = None) -> DataFrame:
    """Trailing sales and trend per store and product, with brand, EAN and store type."""
    trends = trend_indicators(trailing_sales(tx, as_of))
    joined = trends.join(_product_attributes(products), "product_id", "left")
    joined = joined.join(stores.select("store_id", "store_type"), "store_id", "left")
    return joined.select(
        "store_id", "product_id", "sales_30d", "sales_60d", "sales_90d", "total_sales_all_time",
        "transaction_count", "trend_direction", "trend_30d_vs_60d_pct", "sales_velocity_30d",
        "brand", "ean", "store_type", _built(built_at).alias("created_at"),
    )


def legacy_product_trend_per_store(tx: DataFrame, products: DataFrame, stores: DataFrame,
                                   as_of: str = AS_OF, built_at: Column | None = None) -> DataFrame:
    """The trend table under the older rules."""
    trends = legacy_trend_indicators(trailing_sales(tx, as_of, count_column="transaction_id"))
    joined = trends.join(_product_attributes(products), "product_id", "left")
    joined = joined.join(stores.select("store_id", "store_type"), "store_id", "left")
    return joined.select(
        "store_id", "store_type", "product_id", "brand", "ean", "sales_30d", "sales_60d", "sales_90d",
        "total_sales_all_time", "transaction_count", "trend_direction", "trend_30d_vs_60d",
        "sales_velocity_30d", _built(built_at).alias("calculated_at"),
    )


def client_counts(tx: DataFrame) -> DataFrame:
    """Per store: the raw client and transaction counts both rule sets derive from.

    Lines are first folded per (store, transaction, client) on the map side,
    so the two distinct counts shuffle about one row per basket, not one per
    line.
    """
    folded = tx.groupBy("store_id", "transaction_id", "client_id").agg(
        F.count("transaction_id").alias("_lines"),
        F.sum(F.col("quantity").cast(EXACT)).alias("_quantity"),
        F.count("quantity").alias("_quantity_lines"),
    )
    return folded.groupBy("store_id").agg(
        F.countDistinct("client_id").alias("nb_clients"),
        F.countDistinct("transaction_id").alias("distinct_transactions"),
        F.sum("_lines").alias("transaction_lines"),
        F.sum("_quantity").cast("double").alias("total_quantity"),
        safe_divide(F.sum("_quantity").cast("double"), F.sum("_quantity_lines")).alias("mean_quantity"),
    )


def nb_clients_per_store(tx: DataFrame, stores: DataFrame, built_at: Column | None = None) -> DataFrame:
    """Per store: distinct clients and transactions, quantity totals, transactions per client."""
    per_store = client_counts(tx).select(
        "store_id", "nb_clients", F.col("distinct_transactions").alias("total_transactions"), "total_quantity",
        round_half_away(F.col("mean_quantity"), 2).alias("avg_quantity"),
        round_half_away(safe_divide(F.col("distinct_transactions"), F.col("nb_clients")), 2)
        .alias("avg_transactions_per_client"))
    joined = per_store.join(store_attributes(stores), "store_id", "left")
    return joined.select(
        "store_id", "nb_clients", "total_transactions", "total_quantity", "avg_quantity",
        "avg_transactions_per_client", *STORE_ATTRIBUTES, _built(built_at).alias("created_at"),
    )


def legacy_nb_clients_per_store(tx: DataFrame, stores: DataFrame, built_at: Column | None = None) -> DataFrame:
    """The client-count table under the older rules: transactions count lines, nothing rounded."""
    per_store = client_counts(tx).select(
        "store_id", "nb_clients", F.col("transaction_lines").alias("total_transactions"),
        F.col("total_quantity").alias("total_quantity_sold"),
        F.col("mean_quantity").alias("avg_quantity_per_transaction"),
        safe_divide(F.col("transaction_lines"), F.col("nb_clients")).alias("avg_transactions_per_client"))
    joined = per_store.join(store_attributes(stores, "type"), "store_id", "left")
    return joined.select(
        "store_id", "type", "latitude", "longitude", "opening", "closing", "nb_clients",
        "total_transactions", "total_quantity_sold", "avg_quantity_per_transaction",
        "avg_transactions_per_client", _built(built_at).alias("calculated_at"),
    )


def store_kpi_comparison(tx: DataFrame) -> DataFrame:
    """Per store, the current and older client-count measures side by side (one aggregation)."""
    c = client_counts(tx)
    return c.select(
        "store_id",
        F.col("distinct_transactions").alias("current_transactions"),
        F.col("transaction_lines").alias("legacy_transactions"),
        round_half_away(F.col("mean_quantity"), 2).alias("current_avg_quantity"),
        F.col("mean_quantity").alias("legacy_avg_quantity"),
        round_half_away(safe_divide(F.col("distinct_transactions"), F.col("nb_clients")), 2).alias("current_per_client"),
        safe_divide(F.col("transaction_lines"), F.col("nb_clients")).alias("legacy_per_client"),
    )


def approx_client_counts(tx: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per store, HyperLogLog estimates of distinct clients and transactions.

    Sketches merge map-side, so the cost is one small sketch per store and
    partition instead of a shuffle of every distinct pair.
    """
    return tx.groupBy("store_id").agg(
        F.approx_count_distinct("client_id", relative_sd).alias("approx_clients"),
        F.approx_count_distinct("transaction_id", relative_sd).alias("approx_transactions"),
    )
