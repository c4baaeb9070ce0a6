"""Transaction lines that are parsed once, when their file lands, and read as typed columns ever after.

A manifest records which landed files are stored, and in which part.  New files
are parsed into a part of their own; if a known file changed or went, everything
is parsed again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import clean_transactions
from shelfwise.sources.landing import FEED_TABLES, LANDED_SCHEMAS
from shelfwise.sources.storage import new_run_dir, publish, read_published, write_table

LINE = ("drop_id", "line_no", "loaded_at")
MANIFEST = "bronze/typed_transactions_files"
#: Row groups small enough that several tasks can share a file.
ROW_GROUP_BYTES = 8 << 20


def landed_files(spark: SparkSession, root: str, name: str) -> set[tuple[str, str]]:
    """Path and state (time and length) of every file of a landed table; contents are not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    rows = listing.load(f"{root.rstrip('/')}/{name}.parquet").selectExpr("path", "concat_ws('/', unix_micros(modificationTime), length)").collect()
    return {tuple(r) for r in rows}


def landed_state(spark: SparkSession, root: str) -> str:
    """A short name for what is landed now: it changes with any file of the four feeds or the brand aliases."""
    files = [sorted(landed_files(spark, root, name)) for name in (*FEED_TABLES, "brand_aliases")]
    return hashlib.md5(repr(files).encode()).hexdigest()[:16]


def typed_parts(spark: SparkSession, root: str) -> list[str]:
    """Paths of the typed lines of every landed transaction file; files not yet stored are parsed first."""
    files = landed_files(spark, root, "tx_feed")
    manifest = read_published(spark, root, MANIFEST)
    known = {(r["file"], r["state"]): r["part"] for r in manifest.collect()} if manifest else {}
    if not known.keys() <= files:
        known = {}
    new = sorted(files - known.keys())
    if new:
        run = new_run_dir(spark, "typed_transactions")
        raw = spark.read.schema(LANDED_SCHEMAS["tx_feed"]).parquet(*(file for file, _ in new))
        clean_transactions(raw, keep=LINE).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{run}/lines")
        known.update((file, f"{run}/lines") for file in new)
        rows = spark.createDataFrame([(*file, part) for file, part in known.items()], "file string, state string, part string")
        publish(spark, root, {MANIFEST: write_table(rows, f"{run}/files")})
    return sorted(set(known.values()))


def typed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned transaction lines with ``drop_id, line_no`` and ``loaded_at``; rows of restarted loads still repeat."""
    parts = typed_parts(spark, root)
    return spark.read.parquet(*parts) if parts else clean_transactions(spark.createDataFrame([], LANDED_SCHEMAS["tx_feed"]), keep=LINE)
