"""Where tables are written and how they are published.

Every build writes into a fresh run folder under a shared root, so a rerun
after a stop never sees partial output from the stopped run, and a reader only
switches to the new tables once the build has finished.  The shared root is
the ``shelfwise.warehouse.dir`` setting, else ``<spark.checkpoint.dir>/shelfwise``:
both name storage every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's tables."""
    explicit = spark.conf.get("shelfwise.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        raise ValueError("set shelfwise.warehouse.dir or spark.checkpoint.dir to a shared folder")
    return checkpoint.rstrip("/") + "/shelfwise"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<root>/<job>/run-<utc time>-<random>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write ``df`` as Parquet at ``path``; by default refuses to touch an existing path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a layer's Parquet files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name``, replacing any previous definition."""
    df.createOrReplaceTempView(name)
    return df


def _register(spark: SparkSession, root: str) -> str:
    return f"{shared_root(spark)}/published/{hashlib.md5(root.rstrip('/').encode()).hexdigest()}"


def publish(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make the stored tables at ``paths`` current for every session, all at once.

    ``root`` is the landing folder they were built from.  Appends one small file
    to its register; earlier versions stay on storage.
    """
    rows = spark.createDataFrame(list(paths.items()), "name string, path string")
    rows.coalesce(1).withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(_register(spark, root))


def published_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Where table ``name`` (such as ``silver/customer``) was published, oldest first."""
    try:
        register = spark.read.schema("name string, path string, published_at timestamp").parquet(_register(spark, root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r["path"] for r in register.where(F.col("name") == name).orderBy("published_at").collect()]


def published_now(spark: SparkSession, root: str, prefix: str) -> dict[str, str]:
    """Current path of every published table whose name starts with ``prefix``."""
    try:
        register = spark.read.schema("name string, path string, published_at timestamp").parquet(_register(spark, root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["name"]: r["path"] for r in register.where(F.col("name").startswith(prefix)).groupBy("name").agg(F.max_by("path", "published_at").alias("path")).collect()}


def latest_batch(spark: SparkSession, root: str, prefix: str) -> str | None:
    """Path of the table that a stream's last micro-batch published as ``<prefix><batch id>``, or None before the first."""
    tables = published_now(spark, root, prefix)
    return tables[max(tables, key=lambda name: int(name.removeprefix(prefix)))] if tables else None


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to a fresh folder and read it back, so that later steps start from files."""
    return read_table(df.sparkSession, write_table(df, f"{new_run_dir(df.sparkSession, job)}/staged"), df.schema)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current version of table ``name``, or None before the first."""
    paths = published_paths(spark, root, name)
    return read_table(spark, paths[-1]) if paths else None


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers: a reliable checkpoint when the session has a
    checkpoint folder (shared storage, survives executor loss), else ``df`` as it is."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return df
