"""Clients that are registered more than once.

Clients are linked by equal card numbers, by equal e-mail addresses, or by names
and addresses that both differ in at most one character.  Two texts that differ
in one insertion, deletion or replacement share a form with at most one character
left out; such forms are the blocks in which close addresses, and then the
names behind them, meet.  Equal values are linked through one client each, so a
value that many clients share adds one link per client.

A text has about as many forms as characters.  Spark judges the size of the forms by that
of the texts and would send them whole to every task, so their joins ask for a merge.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import staged

#: Stores an intermediate table and reads it back.
keep = partial(staged, job="duplicate_clients")


def comparable(text: str) -> Column:
    """Trimmed lower case; blank is NULL."""
    plain = F.trim(F.lower(F.col(text)))
    return F.when(plain != "", plain)


def _forms(text: str) -> Column:
    """Hashes of the text and of all texts with one character less."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.length(text))))
    return F.array_distinct(F.transform(F.concat(F.array(text), shorter), lambda t: F.xxhash64(t)))


def _equal(clients: DataFrame, column: str) -> DataFrame:
    first = clients.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("client_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return clients.join(first, column).select("a", F.col("client_id").alias("b"))


def close_addresses(emails: DataFrame) -> DataFrame:
    """Pairs ``email, other`` (email < other) of distinct addresses one character apart."""
    forms = emails.select("email", F.explode(_forms("email")).alias("form"))
    pairs = forms.join(forms.withColumnRenamed("email", "other").hint("merge"), "form").where("email < other").select("email", "other").distinct()
    return pairs.where(F.levenshtein("email", "other", 1) >= 0)


def client_links(clients: DataFrame) -> DataFrame:
    """Links ``a, b`` between client ids, enough to connect all that belong together."""
    plain = keep(clients.select("client_id", "account_id", comparable("name").alias("name"), F.regexp_replace(comparable("email"), " at ", "@").alias("email")))
    people = keep(plain.where("name IS NOT NULL AND email IS NOT NULL").groupBy("email", "name").agg(F.min("client_id").alias("client_id")))
    pairs = keep(close_addresses(people.select("email").distinct()))
    named = people.withColumn("form", F.explode(_forms("name")))
    left = pairs.join(named.hint("merge"), "email").select("email", "other", "form", F.col("name").alias("name_a"), F.col("client_id").alias("a"))
    right = named.select(F.col("email").alias("other"), "form", F.col("name").alias("name_b"), F.col("client_id").alias("b"))
    close = left.join(right.hint("merge"), ["other", "form"]).where(F.levenshtein("name_a", "name_b", 1) >= 0).select("a", "b")
    return _equal(plain, "account_id").union(_equal(plain, "email")).union(close).where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: every linked node with the smallest node that its links reach.

    In each round a node takes the smallest root among its neighbours, and then
    its root's root, so chains shorten by half; no group is gathered in one task.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = keep(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = keep(roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root"))
        jumped = lower.select("node", "root", F.col("next")).join(lower.select(F.col("node").alias("next"), F.col("next").alias("far")), "next")
        after = keep(jumped.select("node", F.least("next", "far").alias("root"), F.col("root").alias("before")))
        if after.where("root <> before").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")


def duplicate_clients(clients: DataFrame) -> DataFrame:
    """``client_id, group_id, group_size`` of every client (one row each) that belongs with another; the group is named by its lowest id."""
    groups = connected(client_links(clients))
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("client_id"), F.col("root").alias("group_id"), "group_size")
