"""Exact duplicates: equal texts, found by a 128-bit content hash and confirmed byte by byte.

Rows are grouped by the hash and the text itself, so two texts that share a
hash stay apart.  The hash alone places a group, and copies are combined
before the shuffle: however many rows share a text, each task sends it once.

In both functions a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _pick(keep: str):
    return {"smallest": F.min, "largest": F.max}[keep]


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """For every row: ``id_col, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest (or largest) id among the rows with this text.
    Rows that repeat an id and its text are all marked as kept; a null id is
    kept only where its text has no other.
    """
    text = _text(text_col)
    address = [F.md5(text).alias("content_hash"), F.sha2(text, 256).alias("text_sha256")]
    groups = (docs.groupBy(address[0], text.alias("same_text"))
              .agg(_pick(keep)(id_col).alias("keep_id"), F.count("*").alias("group_size"))
              .select("content_hash", F.sha2("same_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = docs.select(F.col(id_col).alias("row_id"), *address).join(groups, ["content_hash", "text_sha256"])
    return rows.select(F.col("row_id").alias(id_col), "keep_id", "group_size", F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One whole row of each text, with the columns of ``docs``: that of the smallest (or largest) id.

    Of rows that also share the id, the one whose other columns sort first (or
    last) stays.  Each text crosses the network once.
    """
    rest = F.struct(F.col(id_col), *(F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)), F.col(text_col).isNull().alias("was null"))
    if keep == "smallest":  # nulls sort first: an id goes before none
        best = F.min(F.struct(F.col(id_col).isNull().alias("no id"), rest.alias("row")))
    else:
        best = F.max(F.struct(F.col(id_col).isNotNull().alias("no id"), rest.alias("row")))
    groups = docs.groupBy(F.md5(_text(text_col)).alias("content hash"), _text(text_col).alias("same text")).agg(best.alias("best"))
    row = F.col("best")["row"]
    return groups.select(*(F.when(~row["was null"], F.col("same text")).alias(c) if c == text_col else row[c].alias(c) for c in docs.columns))
