"""Reading landed CSV drops whose columns drift from file to file.

Spark's CSV reader matches columns by position, so a file that lacks a middle
column or lists columns in another order would shift values silently.  The
reader therefore checks every file's header line against the header in the drop
log, reads the files by position, and picks each value by its place in the file's
header.  Files with equally many columns share one scan, however many orders of
columns they have.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.cleaning import FEED_COLUMNS

# CSV dialect of the landed files: comma separated, double-quote quoting and escaping.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "enforceSchema": "true",
               "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _strip_scheme(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path)


def _qualified(spark: SparkSession, root: str) -> str:
    """``root`` with the scheme and host that Spark puts before the paths of its files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _check_headers(spark: SparkSession, root: str, headers: dict[str, list[str]]) -> None:
    """Compare the first record of every file (empty files have none) with its listed header, in any case of letters."""
    jvm = spark.sparkContext._jvm
    path, reader, decoder = jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def check(name: str) -> None:
        text = reader(decoder(fs.open(path(f"{root}/{name}")), "UTF-8"))
        try:
            lines = (line.removeprefix("\ufeff") + "\n" for line in iter(text.readLine, None) if line.strip())
            found = next(csv.reader(lines), None)
        finally:
            text.close()
        if found is not None and [c.lower() for c in found] != [c.lower() for c in headers[name]]:
            raise ValueError(f"{name} has the columns {found}, but is listed with {headers[name]}")

    with ThreadPoolExecutor(16) as pool:
        for _ in pool.map(check, headers):
            pass


def read_drops(spark: SparkSession, root: str, files: DataFrame, feed: str, line_breaks: bool = False) -> DataFrame:
    """All drops of ``feed`` as one table of text columns, matched by name, plus ``file_name``.

    ``files`` lists the drops to read as ``(file_name, header)`` rows, with
    ``file_name`` relative to ``root`` and ``header`` the file's column names
    in file order.  A column absent from a file is NULL for its lines, and so are
    empty fields.  A file whose header holds none of the feed's columns, names one
    twice or is not the listed one is an error.  With ``line_breaks`` a quoted
    value may hold some; each file is then read by one task.
    """
    known = FEED_COLUMNS[feed]
    base = root.rstrip("/")
    headers = {r["file_name"]: list(r["header"]) for r in files.select("file_name", "header").collect()}
    for file, header in headers.items():
        if not set(header) & set(known):
            raise ValueError(f"{feed} file {file} carries none of the columns {list(known)}")
        if len({c.lower() for c in header}) < len(header):
            raise ValueError(f"{feed} file {file} names a column twice: {header}")
    _check_headers(spark, base, headers)
    places = ", ".join(f"`{c}` int" for c in known)
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")
    path = F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)
    name = F.substring(path, len(_strip_scheme(_qualified(spark, base))) + 2, 1 << 20)
    out = spark.createDataFrame([], ", ".join(f"{c} string" for c in (*known, "file_name")))
    for width in sorted(set(map(len, headers.values()))):
        group = {file: header for file, header in headers.items() if len(header) == width}
        fields = [f"_{i}" for i in range(width)]
        rows = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks).schema(", ".join(f"{c} string" for c in fields)).csv([f"{base}/{file}" for file in group])
        rows = rows.select(*fields, name.alias("file_name"))
        found = [(file, *(header.index(c) + 1 if c in header else None for c in known)) for file, header in group.items()]
        rows = rows.join(F.broadcast(spark.createDataFrame(found, f"file_name string, {places}")), "file_name")
        out = out.unionByName(rows.select(*(F.elt(F.col(c), *fields).alias(c) for c in known), "file_name"))
    return out


def audit_landed_files(spark: SparkSession, root: str, drop_log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Data records of every landed file of all feeds against the sender's count.

    One row per drop that the log or the manifest lists.  ``status`` is
    ``not_landed``, ``not_listed``, or ``short``, ``complete`` or ``long``.
    """
    read = None
    for feed in FEED_COLUMNS:
        files = drop_log.where(F.col("feed") == feed).select("file_name", "header")
        counts = read_drops(spark, root, files, feed, line_breaks=True).groupBy("file_name").agg(F.count("*").alias("records"))
        read = counts if read is None else read.unionByName(counts)
    landed = drop_log.select("drop_id", F.col("feed").alias("landed_feed"), "file_name").join(read, "file_name", "left")
    lines = F.when(F.col("file_name").isNotNull(), F.coalesce("records", F.lit(0)))
    both = landed.join(manifest.select("drop_id", F.col("feed").alias("sent_feed"), F.col("row_count").alias("lines_sent")), "drop_id", "full")
    status = (F.when(F.col("lines_read").isNull(), "not_landed").when(F.col("lines_sent").isNull(), "not_listed")
               .when(F.col("lines_read") < F.col("lines_sent"), "short").when(F.col("lines_read") > F.col("lines_sent"), "long").otherwise("complete"))
    return both.select("drop_id", F.coalesce("landed_feed", "sent_feed").alias("feed"), "file_name", lines.alias("lines_read"), "lines_sent").withColumn("status", status)
