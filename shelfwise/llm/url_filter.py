"""Allow or block URLs: by host and path rules, and else by how they are spelled.

URLs that a rule decides are the examples for two character models, one of
allowed and one of blocked URLs.  Both are Markov models of variable order: a
character's probability follows from the longest context on record, smoothed
by the next shorter one; a character never seen there gets only what smoothing leaves.  A URL's evidence is the mean over its characters of the
log-probability under the allowed minus that under the blocked model; it is
allowed at or above the middle between both kinds of examples, measured on
examples that the models did not learn from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hot_keys import join_counted
from shelfwise.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Weight of the shorter context's probability, in characters.
SMOOTHING = 4.0
CHARACTERS = 128
#: Strings up to this length are made of 71 characters, so there are at most 360,000 of each length, and they go to every task.
SHORT = 3
#: One in so many examples sets the threshold instead of teaching the models.
FOLDS = 5


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    ``rules`` maps host and path, such as ``example.net/en/``, to ``allow`` or
    ``block``.  A rule fits its host and all subdomains if the path starts with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _contexts(urls: DataFrame, order: int) -> DataFrame:
    """For each character of ``url``, the string of it and up to ``order`` characters before it."""
    at = F.posexplode(F.split("spelled", ""))
    marked = urls.withColumn("spelled", F.concat(F.lit("^" * order), F.regexp_replace(F.translate("url", UPPER, LOWER), r"[^!-~]", "\x7f"), F.lit("$")))
    return marked.select("*", at.alias("at", "char")).where((F.col("at") >= order) & (F.col("char") != "")).select(*urls.columns, *(F.substring("spelled", F.col("at") - k + 1, F.lit(k + 1)).alias(f"gram{k}") for k in range(order + 1)))


def spelling_table(examples: DataFrame, order: int = 4) -> tuple[DataFrame, DataFrame]:
    """``gram, evidence``: the log-ratio of a string's last character after the others, in allowed against blocked URLs.

    And ``context, unseen``: what a character never seen after a context adds to its log-ratio after the next shorter one.
    ``examples`` has ``url``, the boolean ``allowed`` and ``times``.  Every
    string of up to ``order + 1`` characters is kept.
    """
    grams = _contexts(examples, order).select("allowed", "times", F.explode(F.array(*(f"gram{k}" for k in range(order + 1)))).alias("gram"))
    yes, no = (F.sum(F.when(F.col("allowed") == a, F.col("times")).otherwise(0)) for a in (True, False))
    counts = stored(grams.groupBy("gram").agg(yes.alias("yes"), no.alias("no")))
    before = stored(counts.groupBy(F.length("gram").alias("size"), F.expr("left(gram, length(gram) - 1)").alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no")))
    sized = counts.withColumns({"size": F.length("gram"), "context": F.expr("left(gram, length(gram) - 1)"), "shorter": F.expr("substring(gram, 2)")}).join(before, ["size", "context"])
    levels = []
    for size in range(1, order + 2):
        level = sized.where(F.col("size") == size)
        if levels:
            level = level.join(levels[-1].select(F.col("gram").alias("shorter"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no")), "shorter", "left")
        else:
            level = level.withColumns({"q_yes": F.lit(None).cast("double"), "q_no": F.lit(None).cast("double")})
        smoothed = lambda n, total, q: (F.col(n) + SMOOTHING * F.coalesce(q, F.lit(1 / CHARACTERS))) / (F.col(total) + SMOOTHING)
        levels.append(level.select("gram", smoothed("yes", "all_yes", F.col("q_yes")).alias("p_yes"), smoothed("no", "all_no", F.col("q_no")).alias("p_no")))
    unseen = F.log((F.col("all_no") + SMOOTHING) / (F.col("all_yes") + SMOOTHING))
    return stored(reduce(DataFrame.union, levels).select("gram", F.log(F.col("p_yes") / F.col("p_no")).alias("evidence"))), before.select("context", unseen.alias("unseen"))


def spelling_evidence(urls: DataFrame, table: DataFrame, contexts: DataFrame, order: int = 4) -> DataFrame:
    """``url, evidence`` for distinct URLs, the mean over all characters.

    Equal strings are looked up once: by their longest ending in ``table``, and
    by every longer context in ``contexts``.  Strings that most URLs hold are
    not brought together in one task.
    """
    spelled = _contexts(urls.select("url"), order).groupBy("url", F.col(f"gram{order}").alias("string")).agg(F.count("*").alias("times"))
    found = spelled.groupBy("string").agg(F.count("*").alias("urls"))
    evidence = F.lit(0.0)
    for k in range(order + 1):
        near = lambda level, size: F.broadcast(level) if size <= SHORT else level
        level = table.where(F.length("gram") == k + 1).select(F.col("gram").alias(f"gram{k}"), F.col("evidence").alias(f"evidence{k}"))
        before = contexts.where(F.length("context") == k).select(F.col("context").alias(f"context{k}"), F.col("unseen").alias(f"unseen{k}"))
        found = found.withColumns({f"gram{k}": F.expr(f"right(string, {k + 1})"), f"context{k}": F.expr(f"left(right(string, {k + 1}), {k})")})
        found = found.join(near(level, k + 1), f"gram{k}", "left").join(near(before, k), f"context{k}", "left")
        evidence = F.coalesce(f"evidence{k}", evidence + F.coalesce(f"unseen{k}", F.lit(0.0)))
    known = stored(found.select("string", "urls", evidence.alias("evidence")))
    return join_counted(spelled, known, "string", "urls").groupBy("url").agg((F.sum(F.col("evidence") * F.col("times")) / F.sum("times")).alias("evidence"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict, evidence`` for every row.

    ``evidence`` is the model's log-ratio less the threshold, and decides where
    no rule fits: 0 or more allows.  Null URLs have none and are allowed, as is
    everything the model would judge if the rules decide no URL of either kind.
    Repeated rows are judged alike, and long URLs by all their characters.
    """
    url = F.col(url_col)
    rule, verdict = matching_rule(host_of(url), path_of(url), rules)
    urls = stored(pages.where(url.isNotNull()).groupBy(url.alias("url")).agg(F.count("*").alias("times")))
    known = matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)[1]
    examples = urls.withColumn("allowed", known == "allow").where("allowed is not null")
    held_out = F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0
    scores = stored(spelling_evidence(urls, *spelling_table(examples.where(~held_out))))
    mean = lambda kind: F.avg(F.when(kind, F.col("evidence")))
    means = list(scores.withColumn("known", known).agg(*(F.coalesce(mean((F.col("known") == v) & held_out), mean(F.col("known") == v)) for v in ("allow", "block"))).first())
    middle = sum(means) / 2 if None not in means else float("-inf")
    judged = pages.select(F.col(id_col).alias("row id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"), rule.alias("rule"), verdict.alias("ruled")).join(scores, "url", "left")
    evidence = F.when(F.lit(middle > float("-inf")), F.col("evidence") - F.lit(middle if middle > float("-inf") else 0.0))
    return judged.select(F.col("row id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", F.when(evidence < 0, "block").otherwise("allow")).alias("verdict"), evidence.alias("evidence"))
