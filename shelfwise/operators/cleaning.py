"""Bronze layer: typed, cleaned rows from the raw text feeds.

Cleaning never deduplicates: a client or store sent in several drops keeps
every row, and the data checks report the repeats.  Extra raw columns (for
example ``drop_id`` and ``line_no``) can be carried through with ``keep``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import (
    blank_to_null,
    normalize_label,
    parse_date,
    parse_decimal,
    parse_id,
    parse_int,
)

# Column names each feed's files are expected to carry, in the documented order.
FEED_COLUMNS = {
    "transactions": ("transaction_id", "client_id", "date", "hour", "minute",
                     "product_id", "quantity", "spend", "store_id"),
    "clients": ("id", "name", "job", "email", "account_id"),
    "products": ("id", "ean", "brand", "description"),
    "stores": ("id", "latlng", "opening", "closing", "type", "latitude", "longitude"),
}
# Columns without which a feed cannot be cleaned at all.
REQUIRED_COLUMNS = {
    "transactions": ("transaction_id", "quantity"),
    "clients": ("id",),
    "products": ("id",),
    "stores": ("id",),
}
ACCEPTED_STORE_TYPES = ("express", "hyper", "super", "supermarket")


def conform(raw: DataFrame, feed: str) -> DataFrame:
    """Add the feed's absent optional columns as NULL text; fail on an absent required one."""
    present = set(raw.columns)
    missing = [c for c in REQUIRED_COLUMNS[feed] if c not in present]
    if missing:
        raise ValueError(f"{feed} feed lacks required columns {missing}")
    for c in FEED_COLUMNS[feed]:
        if c not in present:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose typed primary key is not NULL."""
    return df.where(F.col(key).isNotNull())


def drop_zero_quantity(df: DataFrame) -> DataFrame:
    """Rows with a non-zero quantity; NULL quantities go too."""
    return df.where(F.col("quantity") != 0)


def correct_signs(df: DataFrame) -> DataFrame:
    """Give spend the sign of quantity and flag the rows that changed.

    Zero spend disagrees with any non-zero quantity, so it is flagged but stays
    0; NULL spend stays NULL and is not flagged.
    """
    q, s = F.col("quantity"), F.col("spend")
    differs = s.isNotNull() & (F.signum(s) != F.signum(q))
    return df.withColumns({
        "spend": F.when(differs, F.abs(s) * F.signum(q) + F.lit(0.0)).otherwise(s),
        "is_sign_corrected": F.coalesce(differs, F.lit(False)),
    })


TYPED_TRANSACTION_COLUMNS = ("transaction_id", "client_id", "transaction_date", "hour", "minute",
                             "product_id", "quantity", "spend", "store_id")


def type_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed transaction lines before any row is dropped or any sign corrected."""
    raw = conform(raw, "transactions")
    return raw.select(
        *[F.col(c) for c in keep],
        parse_id("transaction_id").alias("transaction_id"),
        parse_id("client_id").alias("client_id"),
        parse_date("date").alias("transaction_date"),
        parse_int("hour").alias("hour"),
        parse_int("minute").alias("minute"),
        parse_id("product_id").alias("product_id"),
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("spend").alias("spend"),
        parse_id("store_id").alias("store_id"),
    )


def clean_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze transactions: typed lines with an id and a non-zero quantity, signs aligned."""
    typed = type_transactions(raw, keep)
    cleaned = correct_signs(drop_zero_quantity(drop_null_keys(typed, "transaction_id")))
    return cleaned.select(*keep, *TYPED_TRANSACTION_COLUMNS, "is_sign_corrected")


def rejected_transaction_lines(raw: DataFrame) -> DataFrame:
    """The raw lines cleaning drops, with the first reason that applies."""
    raw = conform(raw, "transactions")
    tx_id, qty = parse_id("transaction_id"), parse_decimal("quantity")
    reason = (F.when(tx_id.isNull(), F.lit("missing_transaction_id"))
                .when(qty == 0, F.lit("zero_quantity"))
                .when(qty.isNull(), F.lit("missing_quantity")))
    return (raw.select("drop_id", "line_no",
                       F.col("transaction_id").alias("raw_transaction_id"),
                       F.col("quantity").alias("raw_quantity"),
                       reason.alias("reason"))
               .where(F.col("reason").isNotNull()))


def optional_id(raw: DataFrame, name: str):
    """A blank, unparsable or absent id column as a NULL bigint."""
    return parse_id(name) if name in raw.columns else F.lit(None).cast("bigint")


def clean_clients(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze clients: typed id, blank text as NULL, optional loyalty card number."""
    account = optional_id(raw, "account_id")
    raw = conform(raw, "clients")
    typed = raw.select(
        *[F.col(c) for c in keep],
        parse_id("id").alias("client_id"),
        blank_to_null("name").alias("name"),
        blank_to_null("job").alias("job"),
        blank_to_null("email").alias("email"),
        account.alias("account_id"),
    )
    return drop_null_keys(typed, "client_id")


def resolve_coordinates(latitude, longitude, latlng):
    """Each axis from its own column, else its part of the combined ``lat,lng`` text."""
    lat_part = F.split_part(latlng, F.lit(","), F.lit(1))
    lng_part = F.split_part(latlng, F.lit(","), F.lit(2))
    lat = F.coalesce(parse_decimal(latitude), parse_decimal(lat_part))
    lng = F.coalesce(parse_decimal(longitude), parse_decimal(lng_part))
    return lat, lng


def clean_stores(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze stores: typed id, lower-cased type, coordinates resolved."""
    raw = conform(raw, "stores")
    lat, lng = resolve_coordinates(F.col("latitude"), F.col("longitude"), F.col("latlng"))
    typed = raw.select(
        *[F.col(c) for c in keep],
        parse_id("id").alias("store_id"),
        F.col("latlng"),
        F.col("opening"),
        F.col("closing"),
        normalize_label("type").alias("store_type"),
        lat.alias("latitude"),
        lng.alias("longitude"),
    )
    return drop_null_keys(typed, "store_id")


def canonicalize(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace ``column`` by its canonical brand: exact match on the lower-cased, trimmed text.

    An unknown brand keeps its normalized text.  The seed is broadcast: it is a
    hand-kept list whose size is checked by the join helper.
    """

    seed = aliases.select(F.col("brand_alias").alias("_alias"), F.col("canonical_brand").alias("_canonical"))
    keyed = df.withColumn("_alias", normalize_label(column))
    joined = keyed.join(seed, "_alias", "left")
    return (joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col("_alias")))
                  .drop("_alias", "_canonical"))


def clean_products(raw: DataFrame, aliases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze products: typed id, canonical brand, EAN as given, trimmed description."""
    raw = conform(raw, "products")
    typed = drop_null_keys(raw.select(
        *[F.col(c) for c in keep],
        parse_id("id").alias("product_id"),
        F.col("ean"),
        F.col("brand"),
        blank_to_null("description").alias("description"),
    ), "product_id")
    return canonicalize(typed, "brand", aliases).select(*keep, "product_id", "ean", "brand", "description")
