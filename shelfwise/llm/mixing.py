"""Mix a corpus so that its domains reach target shares of the tokens.

Documents belong to domains softly.  A table of word counts per domain, taken
from labelled documents, gives every document a posterior over the domains.
Each document then gets a rate, the number of times it should be used, such
that the expected tokens of each domain match the targets.  The rates solve a
least-squares problem by projected gradient steps: every step is one pass over
a narrow table and brings one number per domain to the driver.
"""

from __future__ import annotations

import warnings
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: Up to this size the word table is sent to every task; a larger one is joined by word.
BROADCAST_BYTES = 64 << 20


def words(text_col: str) -> Column:
    """Lower-cased words between white space, full stops and commas."""
    return F.split(F.translate(F.lower(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))), "\n\t\r.,", "     "), " ")


def word_table(docs: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang", max_labelled: int = 4_000) -> tuple[DataFrame, list[float]]:
    """``word`` with ``weights``, the log-likelihood of the word in each domain; and each domain's log prior.

    Learned from at most ``max_labelled`` documents with a listed domain, picked
    evenly by a hash of the id; every word of theirs is kept.
    """
    ids = docs.where(F.col(domain_col).isin(domains) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("picked")).distinct().orderBy(F.xxhash64("picked"), "picked").limit(max_labelled)
    labelled = docs.join(F.broadcast(ids), F.col(id_col) == F.col("picked")).where(F.col(domain_col).isin(domains))
    each = [F.count_if(F.col("domain") == d) for d in domains]
    seen = labelled.select(F.col(domain_col).alias("domain")).agg(*(c.alias(f"n{i}") for i, c in enumerate(each))).first()
    counts = stored(labelled.select(F.col(domain_col).alias("domain"), F.explode(words(text_col)).alias("word")).where("word <> ''")
                    .groupBy("word").agg(F.array(*each).alias("counts")))
    totals = counts.agg(F.count("*"), *(F.sum(F.col("counts")[i]) for i in range(len(domains))), F.sum(F.octet_length("word") + 32 + 8 * len(domains))).first()
    weights = F.array(*(F.log((F.col("counts")[i] + 0.5) / F.lit((totals[i + 1] or 0) + 0.5 * (totals[0] + 1))) for i in range(len(domains))))
    table = counts.select("word", weights.alias("weights"))
    return F.broadcast(table) if (totals[-1] or 0) <= BROADCAST_BYTES else table, [log((n + 1) / (sum(seen) + len(domains))) for n in seen]


def memberships(docs: DataFrame, table: DataFrame, priors: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, tokens`` and ``posterior``, an array with one probability per domain, for every id.

    ``tokens`` counts words.  A text without known words gets the priors.  Rows
    that share an id, or have none, are judged together.
    """
    found = docs.select(F.col(id_col).alias("id"), F.explode(words(text_col)).alias("word")).join(table, "word", "left")
    scores = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)) + F.lit(p) for i, p in enumerate(priors)]
    sums = found.groupBy("id").agg(F.count_if(F.col("word") != "").alias("tokens"), F.array(*scores).alias("scores"))
    shifted = F.transform("scores", lambda x: F.exp(x - F.array_max("scores")))
    posterior = F.transform("shifted", lambda x: x / F.aggregate("shifted", F.lit(0.0), lambda a, b: a + b))
    return sums.withColumn("shifted", shifted).select(F.col("id").alias(id_col), "tokens", posterior.alias("posterior"))


def fit_rates(members: DataFrame, shares: list[float], least_rate: float = 0.0, tolerance: float = 1e-4, max_steps: int = 50) -> DataFrame:
    """Add ``rate`` to ``members`` so that the domains' expected tokens stand in the proportion of ``shares``.

    Rates start at 1 and never fall below ``least_rate``.  With 0 the corpus
    keeps its size.  With 1 nothing is lost: scarce domains are repeated, and
    the corpus grows until the most abundant domain fits its share.  A domain
    without tokens cannot be filled and is left out of the targets.  Warns if
    ``max_steps`` do not reach the targets.
    """
    size = len(shares)
    part = lambda i: F.col("tokens") * F.col("posterior")[i]
    have = [x or 0.0 for x in members.agg(*(F.sum(part(i)) for i in range(size))).first()]
    total = sum(have)
    open_domains = [i for i in range(size) if have[i] > 1e-9 * total and shares[i] >= 0]
    wanted = sum(shares[i] for i in open_domains)
    rated = members.withColumn("rate", F.lit(1.0))
    if not total or not wanted:
        return rated
    volume = total if least_rate == 0 else max(total, *(least_rate * have[i] * wanted / shares[i] for i in open_domains if shares[i]))
    aim = {i: volume * shares[i] / wanted for i in open_domains}
    now = have
    for _ in range(max_steps):
        if max(abs(now[i] - aim[i]) for i in open_domains) <= tolerance * volume:
            break
        step = reduce(lambda a, b: a + b, (F.col("posterior")[i] * F.lit((now[i] - aim[i]) / have[i]) for i in open_domains))
        rated = rated.withColumn("rate", F.greatest(F.lit(float(least_rate)), F.col("rate") - step))
        now = rated.agg(*(F.sum(part(i) * F.col("rate")) for i in range(size))).first()
    else:
        warnings.warn(f"target shares not reached in {max_steps} steps: expected tokens {list(now)}, wanted {aim}")
    return rated


def mixing_rates(docs: DataFrame, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang", least_rate: float = 0.0) -> DataFrame:
    """``id_col, tokens, posterior, rate`` for every id; ``targets`` gives each domain's weight, in the order of ``posterior``."""
    domains = list(targets)
    table, priors = word_table(docs, domains, id_col, text_col, domain_col)
    members = stored(memberships(docs, table, priors, id_col, text_col))
    return fit_rates(members, [float(targets[d]) for d in domains], least_rate)


def mix(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repeat each row of ``docs`` by its rate; the part behind the point decides by a hash of the id about one more copy."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col("rated id")), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = rates.select(F.col(id_col).alias("rated id"), "rate").select("rated id", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies of id"))
    joined = docs.join(copies.where(F.col("copies of id") > 0), F.col(id_col).eqNullSafe(F.col("rated id")))
    return joined.withColumn("copy of id", F.explode(F.sequence(F.lit(1), F.col("copies of id")))).select(*(F.col(f"`{c}`") for c in docs.columns))
