"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures of its form.  Each measure is cut into
bins, and the model is one table of values per measure and per chosen pair of
measures; a text's log-odds are the sum of its bins' values.  The tables are
learned in turns: each turn fits a shallow tree over one table's bins to what
the others leave unexplained, and adds a small part of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["log words", "log characters", "mean word length", "upper case", "digits", "symbols", "other bytes", "distinct words", "repeats of the word before", "words that end in a symbol", "distinct lines", "log words a line", "single characters", "full stops and commas"]
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, RATE, PULL = 60, 0.3, 1.0
SYMBOLS = "".join(c for c in punctuation if c not in ".,'")


def measures(text: bytes) -> list[float]:
    """``MEASURES`` of a UTF-8 text, over the whole of it."""
    words, lines, size = text.split(), text.splitlines(), max(1, len(text))
    n = max(1, len(words))
    share = lambda letters: (len(text) - len(text.translate(None, letters.encode()))) / size
    upper, number, symbol = share(ascii_uppercase), share(digits), share(SYMBOLS)
    ends = b"".join([w[-1:] for w in words])
    return [np.log1p(len(words)), np.log1p(len(text)), sum(map(len, words)) / n, upper, number, symbol, 1 - share(ascii_letters + digits + punctuation + " \n"), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, (len(ends) - len(ends.translate(None, SYMBOLS.encode()))) / n, len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))), list(map(len, words)).count(1) / n, share(".,")]


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Best constant step for each leaf of a tree over neighbouring bins."""
    if depth and len(slope) > 1:
        left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = left_s**2 / (left_w + PULL) + (slope.sum() - left_s) ** 2 / (weight.sum() - left_w + PULL)
        cut = int(gain.argmax()) + 1
        return np.concatenate((_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)))
    return np.full(len(slope), slope.sum() / (weight.sum() + PULL))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over a grid of bins: one cut along the first measure, then one along the second on each side."""
    best, most = None, -1.0
    for cut in range(1, len(slope)):
        steps = [_tree(s.sum(0), w.sum(0), 1) for s, w in ((slope[:cut], weight[:cut]), (slope[cut:], weight[cut:]))]
        grid = np.repeat(steps, [cut, len(slope) - cut], axis=0)
        gain = (grid * slope).sum()
        if gain > most:
            best, most = grid, gain
    return best


class AdditiveModel:
    """Learned from rows of measures and labels 0 and 1."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        labels = np.asarray(labels, float)
        rows = np.asarray(rows, float).reshape(len(labels), -1 if len(labels) else 0)
        self.start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        self.cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T] if len(rows) else []
        self.coarse = [c[:: max(1, -(-len(c) // (PAIR_BINS - 1)))] for c in self.cuts]
        self.tables, self.pairs = [np.zeros(len(c) + 1) for c in self.cuts], []
        if not 0 < labels.mean() < 1 if len(labels) else True:
            return
        fine, odds = self._bins(rows, self.cuts), np.full(len(labels), self.start)
        for _ in range(ROUNDS):
            for table, bins in zip(self.tables, fine):
                step = _tree(*self._sums(odds, labels, bins, len(table)), 2)
                table += RATE * step
                odds += RATE * step[bins]
        grids = []
        for i, j in combinations(range(len(fine)), 2):
            size = len(self.coarse[i]) + 1, len(self.coarse[j]) + 1
            if min(size) > 1:
                bins = self._pair_bins(rows, i, j)
                slope, weight = self._sums(odds, labels, bins, size[0] * size[1])
                grids.append(((_pair_tree(slope.reshape(size), weight.reshape(size)) * slope.reshape(size)).sum(), i, j, size, bins))
        chosen = sorted(grids, key=lambda g: -g[0])[:PAIRS]
        self.pairs = [(i, j, np.zeros(size)) for _, i, j, size, _ in chosen]
        for _ in range(ROUNDS):
            for (_, _, table), (*_, size, bins) in zip(self.pairs, chosen):
                step = _pair_tree(*(s.reshape(size) for s in self._sums(odds, labels, bins, size[0] * size[1])))
                table += RATE * step
                odds += RATE * step.ravel()[bins]

    @staticmethod
    def _bins(rows, cuts) -> list[np.ndarray]:
        return [np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)]

    def _pair_bins(self, rows, i, j) -> np.ndarray:
        return np.searchsorted(self.coarse[i], rows[:, i]) * (len(self.coarse[j]) + 1) + np.searchsorted(self.coarse[j], rows[:, j])

    @staticmethod
    def _sums(odds, labels, bins, size) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(bins, labels - p, size), np.bincount(bins, p * (1 - p), size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures: a sum of table look-ups."""
        odds = np.full(len(rows), self.start)
        for table, bins in zip(self.tables, self._bins(rows, self.cuts)):
            odds += table[bins]
        for i, j, table in self.pairs:
            odds += table.ravel()[self._pair_bins(rows, i, j)]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def measure_table(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col, measures`` for every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([measures(t.as_py() or b"") for t in batch.column(1)], pa.list_(pa.float64()))], [id_col, "measures"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, measures array<double>")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_examples: int = 20_000) -> AdditiveModel:
    """Learn from at most ``max_examples`` labelled documents, picked evenly by a hash of the id.

    Rows without an id or label are left out; of several labels for one id the
    lowest counts.
    """
    ids = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
           .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
           .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(ids), "id", "left_semi")
    rows = measure_table(texts, "id", "text").join(F.broadcast(ids), "id").orderBy("id", "measures").toPandas()
    return AdditiveModel(np.array(rows["measures"].tolist()), rows["label"].to_numpy())


def score(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: the probability that the text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measures(t.as_py() or b"") for t in batch.column(1)]).reshape(len(batch), len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(rows))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, score double")
