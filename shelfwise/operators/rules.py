"""RFM scoring rules as data: the current rules and the older (legacy) ones.

Scores run 1 to 5.  Recency bounds are upper bounds in days (at most N scores
the listed score); frequency and monetary bounds are lower bounds.  A value
that meets no bound, NULL included, scores 1.  Segments are tried in order and
the first rule whose score ranges all hold wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENTS = ("Champion", "Loyal Customer", "At Risk", "Lost", "Hibernating",
            "Need Attention", "About to Sleep", "Potential Loyalist")
STATUSES = ("Active", "Inactive", "Churned")
LIFECYCLE_STAGES = ("New", "Active", "Lapsed", "Churned")
TREND_DIRECTIONS = ("Increasing", "Decreasing", "Stable")

# Status cut-offs in days since the last purchase: Active up to 30, Inactive up to 90.
ACTIVE_DAYS = 30
INACTIVE_DAYS = 90


@dataclass(frozen=True)
class RfmRules:
    """Score thresholds (for scores 5, 4, 3, 2) and ordered segment rules.

    A segment rule maps a score letter (R, F, M) to an inclusive (low, high) range.
    """
    recency_days: tuple
    frequency: tuple
    monetary: tuple
    segments: tuple
    fallback: str = "Potential Loyalist"


CURRENT = RfmRules(
    recency_days=(30, 60, 90, 180),
    frequency=(20, 10, 5, 2),
    monetary=(200, 130, 80, 40),
    segments=(
        ("Champion", {"R": (4, 5), "F": (4, 5), "M": (4, 5)}),
        ("Loyal Customer", {"R": (3, 5), "F": (3, 5), "M": (3, 5)}),
        ("At Risk", {"R": (1, 2), "F": (3, 5), "M": (3, 5)}),
        ("Lost", {"R": (1, 2), "F": (1, 2), "M": (1, 2)}),
        ("Hibernating", {"R": (1, 2), "F": (2, 5)}),
        ("Need Attention", {"R": (3, 5), "F": (1, 2)}),
        ("About to Sleep", {"R": (2, 3), "F": (1, 2)}),
    ),
)

# The older rules: monetary is units bought, with its own thresholds and segment order.
LEGACY = RfmRules(
    recency_days=(30, 60, 90, 180),
    frequency=(20, 10, 5, 2),
    monetary=(100, 50, 25, 10),
    segments=(
        ("Champion", {"R": (4, 5), "F": (4, 5), "M": (4, 5)}),
        ("Loyal Customer", {"R": (3, 5), "F": (3, 5), "M": (3, 5)}),
        ("At Risk", {"R": (4, 5), "F": (1, 2)}),
        ("Hibernating", {"R": (1, 2), "F": (3, 5)}),
        ("Lost", {"R": (1, 2), "F": (1, 2)}),
        ("Need Attention", {"R": (3, 5), "F": (1, 2)}),
        ("About to Sleep", {"R": (1, 3), "F": (3, 5)}),
    ),
)

RULES = {"current": CURRENT, "legacy": LEGACY}


def score_at_most(value: Column, bounds) -> Column:
    """5, 4, 3 or 2 for the first upper bound ``value`` meets, else 1."""
    expr = None
    for score, bound in zip((5, 4, 3, 2), bounds):
        cond = value <= F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")


def score_at_least(value: Column, bounds) -> Column:
    """5, 4, 3 or 2 for the first lower bound ``value`` meets, else 1."""
    expr = None
    for score, bound in zip((5, 4, 3, 2), bounds):
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")


def segment(r: Column, f: Column, m: Column, rules: RfmRules) -> Column:
    """The first matching segment label for scores (r, f, m)."""
    scores = {"R": r, "F": f, "M": m}
    expr = None
    for label, ranges in rules.segments:
        cond = None
        for letter, (low, high) in ranges.items():
            c = scores[letter].between(low, high)
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.fallback))


def status(recency_days: Column) -> Column:
    """Active, Inactive or Churned by days since the last purchase; NULL is Churned."""
    return (F.when(recency_days <= ACTIVE_DAYS, F.lit("Active"))
             .when(recency_days <= INACTIVE_DAYS, F.lit("Inactive"))
             .otherwise(F.lit("Churned")))


def lifecycle(recency_days: Column, frequency: Column) -> Column:
    """New for a single purchase, however old; otherwise Active, Lapsed or Churned."""
    return (F.when(frequency == 1, F.lit("New"))
             .when(recency_days <= ACTIVE_DAYS, F.lit("Active"))
             .when(recency_days <= INACTIVE_DAYS, F.lit("Lapsed"))
             .otherwise(F.lit("Churned")))
