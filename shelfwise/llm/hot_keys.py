"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one in so many rows; there can be no more hot keys than this.
SHARE = 1000


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per value of ``key``.

    Column ``count`` of ``lookup`` says how many of the rows hold the key.  The
    lookup rows of hot keys, at most ``SHARE``, go to every task, so that their
    rows stay where they are; all other keys are shuffled.
    """
    most = (lookup.agg(F.sum(count)).first()[0] or 0) // SHARE
    hot = F.broadcast(lookup.where(F.col(count) > most))
    cold = rows.join(hot.select(key), key, "left_anti").join(lookup.where(F.col(count) <= most), key)
    return rows.join(hot, key).unionByName(cold)
