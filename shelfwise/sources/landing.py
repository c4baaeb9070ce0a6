"""Access to the landed feed tables of one landing folder.

A landing folder holds one Parquet table per feed as the loader wrote it:
``tx_feed``, ``client_feed``, ``product_feed``, ``store_feed`` (every value a
string, plus ``drop_id``, ``line_no`` and ``loaded_at``), the ``brand_aliases``
seed and the ``drop_log`` of landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("tx_feed", "client_feed", "product_feed", "store_feed")

_LINE = "drop_id bigint, line_no int, loaded_at timestamp"
# Declared schemas of the landed tables: feed values stay text until cleaning types them.
LANDED_SCHEMAS = {
    "tx_feed": "transaction_id string, client_id string, date string, hour string, minute string, "
               "product_id string, quantity string, spend string, store_id string, " + _LINE,
    "client_feed": "id string, name string, job string, email string, account_id string, " + _LINE,
    "product_feed": "id string, ean string, brand string, description string, " + _LINE,
    "store_feed": "id string, latlng string, opening string, closing string, type string, latitude string, "
                  "longitude string, " + _LINE,
    "brand_aliases": "brand_alias string, canonical_brand string",
    "drop_manifest": "drop_id bigint, feed string, row_count bigint",
    "drop_log": "drop_id bigint, feed string, file_name string, header array<string>, arrived_at timestamp",
}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from the landing folder ``root``.

    Known tables are read with their declared schema (no inference pass; a
    column absent from the files reads as NULL).
    """
    reader = spark.read.schema(LANDED_SCHEMAS[name]) if name in LANDED_SCHEMAS else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The brand alias seed: ``(brand_alias, canonical_brand)``."""
    return read_landed(spark, root, "brand_aliases").select("brand_alias", "canonical_brand")
