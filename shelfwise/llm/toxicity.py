"""Toxicity scores from the nearest labelled examples.

The examples are a bounded sample of labelled rows.  A text and an example are
compared by the exact cosine of their TF-IDF vectors over all terms of the
examples: words, and the starts of words, which also cover new endings.  A term
weighs more the better it tells the two labels apart, so that a rare insult
counts and common words hardly do.  The nearest examples come from an inverted index whose postings are
cut into blocks.  The highest weight of each term in each block bounds every
score in the block, so most blocks are never opened and the result is still exact.
The examples vote by similarity; a logistic curve, fitted on the examples
with each one left out of its own vote, turns the vote into a probability.

Texts never reach the driver: tasks count their terms, one task joins the counts
of the examples, and the driver only passes the compressed numbers on.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
STARTS = (4, 5, 6)
#: Each term's odds start from so many examples with the usual share of labels.
DOUBT = 4.0
#: A search starts with the terms that make up all but this share of the highest possible cosine, and takes in more if they do not settle it.
FIRST_SHARES = (0.01, 0.002, 0.0)
#: Distinct words whose terms a worker remembers.
REMEMBERED = 300_000
#: Parts of the vocabulary whose postings are sorted one after the other, so that a worker never holds much more than the index.
SLICES = 16
#: Bytes of a fitted model in one row on its way to the driver.
CHUNK = 1 << 20


def terms_of(word: str) -> list[int]:
    """Hashes of a lower-cased word and its starts, marked by ``^``."""
    return [xxhash.xxh64_intdigest(t) for t in (word, *("^" + word[:n] for n in STARTS if len(word) > n))]


class _Hashes(dict):
    """Word -> the bytes of its terms, which take far less memory than a list of them; worked out on first sight."""

    kind = np.uint64

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self.terms(word).tobytes()
        return found

    def terms(self, word: str) -> np.ndarray:
        return np.array(terms_of(word), self.kind)


class _Known(_Hashes):
    """Word -> the places of its terms in a sorted vocabulary; the last entry stands for no term."""

    kind = np.int32

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary

    def terms(self, word: str) -> np.ndarray:
        terms = np.array(terms_of(word), np.uint64)
        at = self.vocabulary.searchsorted(terms)
        return at[self.vocabulary[at] == terms].astype(self.kind)


def count_terms(text: str | None, terms: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of a text in ascending order, and how often each occurs."""
    words = WORD.findall((text or "").lower())
    return np.unique(np.frombuffer(b"".join(map(terms.__getitem__, words)), terms.kind), return_counts=True)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges, one range after the other, and the range that each is from."""
    size = ends - starts
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + (starts - np.cumsum(size) + size)[of], of


class NearestExamples:
    """Block-max inverted index over labelled examples.

    ``counts`` holds each example's terms and their numbers, from ``count_terms``; ``labels`` holds 0 and 1.
    """

    def __init__(self, ids: list, counts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], neighbours: int = 15, block: int = 64):
        self.neighbours, self.block = neighbours, block
        labels = np.asarray(labels, dtype=np.float64)
        size = np.array([len(t) for t, _ in counts], dtype=np.int64)
        self.vocabulary, term = np.unique(np.concatenate([t for t, _ in counts] or [[]]).astype(np.uint64), return_inverse=True)
        self.weight = np.append(self._term_weights(term, np.repeat(labels, size), labels), 0.0)
        self.vocabulary = np.append(self.vocabulary, np.uint64(2**64 - 1))
        #: What a text without any known term gets: the share among such examples.
        self.blank_labels = labels[size == 0]
        self.blank_vote = (self.blank_labels.sum() + labels.mean()) / (len(self.blank_labels) + 1) if len(labels) else 0.0
        vectors = [(t.astype(np.int32), n.astype(np.uint32)) for t, (_, n) in zip(np.split(term, np.cumsum(size)[:-1]), counts)]
        first = {}
        for i in np.flatnonzero(size):
            weights = self.weigh(*vectors[i])[1]
            first[i] = (vectors[i][0][weights.argmax()], -weights.max(), i)
        order = sorted(first, key=first.get)  # alike examples share blocks
        self.ids, self.labels = [ids[i] for i in order], labels[order] if order else np.zeros(0)
        self.vector_start = np.concatenate(([0], np.cumsum(size[order], dtype=np.int64))) if order else np.zeros(1, np.int64)
        self.vector_term = np.concatenate([vectors[i][0] for i in order] or [[]]).astype(np.int32)
        self.vector_count = np.concatenate([vectors[i][1] for i in order] or [[]]).astype(np.uint32)
        self.curve = np.array([0.0, 0.0])

    def _term_weights(self, term: np.ndarray, label: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Inverse document frequency times the squared log-odds by which the term speaks for either label."""
        seen = np.bincount(term, minlength=len(self.vocabulary))
        toxic = np.bincount(term, label, len(seen))
        idf = np.log((len(labels) + 1) / (seen + 0.5))
        share = labels.mean() if len(labels) else 0
        if not 0 < share < 1:
            return idf
        odds = (toxic + DOUBT * share) / (seen - toxic + DOUBT * (1 - share))
        return idf * np.log(odds * (1 - share) / share) ** 2

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The places of a text's known terms in the vocabulary, and how often each occurs."""
        self._invert()
        return count_terms(text, self.known)

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self.weight[terms]
        return terms, weights / max(np.sqrt((weights**2).sum()), 1e-12)

    def _vector(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.vector_start[place], self.vector_start[place + 1])
        return self.vector_term[part], self.vector_weight[part]

    def _invert(self) -> None:
        """Once in each process: weights and postings by term and example; a cell is what one term has in one block."""
        if hasattr(self, "known"):
            return
        self.vector_weight = np.empty(len(self.vector_term), np.float32)
        for part in map(slice, self.vector_start[:-1], self.vector_start[1:]):  # one by one, as whole arrays of the steps would take more room than the index
            weight = ((1 + np.log(self.vector_count[part])) * self.weight[self.vector_term[part]]).astype(np.float32)
            self.vector_weight[part] = weight / np.float32(max(np.sqrt((weight.astype(np.float64) ** 2).sum()), 1e-12))
        del self.vector_count
        small = np.min_scalar_type(len(self.ids))
        self.posting_example, self.posting_weight = np.empty(len(self.vector_term), small), np.empty(len(self.vector_term), np.float32)
        cells, done, step = [], 0, len(self.weight) // SLICES + 1
        for low in range(0, len(self.weight), step):
            at = np.flatnonzero((self.vector_term >= low) & (self.vector_term < low + step))
            at = at[np.argsort(self.vector_term[at], kind="stable")]
            term, example, weight = self.vector_term[at], np.searchsorted(self.vector_start, at, "right") - 1, self.vector_weight[at]
            self.posting_example[done : done + len(at)], self.posting_weight[done : done + len(at)] = example, weight
            block = example // self.block
            first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
            if len(first):
                cells.append((term[first], block[first].astype(small), (first + done).astype(np.int32), np.maximum.reduceat(weight, first)))
            done += len(at)
        term, self.cell_block, starts, self.cell_highest = map(np.concatenate, zip(*cells)) if cells else np.zeros((4, 0), np.int32)
        self.cell_start = np.append(starts, np.int32(done))
        self.term_start = np.searchsorted(term, np.arange(len(self.weight) + 1))
        self.highest = np.zeros(len(self.weight))
        np.maximum.at(self.highest, term, self.cell_highest)
        self.text = np.zeros(len(self.weight))  # one text's weights while it is compared
        self.known = _Known(self.vocabulary)

    def _above(self, terms, weights, rest: float, skip: int) -> tuple[np.ndarray, float]:
        """Examples that may be among the nearest, if other terms add at most ``rest``, and what the last of the nearest has at least."""
        cells, of = _ranges(self.term_start[terms], self.term_start[terms + 1])
        weights, block = weights[of], self.cell_block[cells]
        bounds = np.bincount(block, weights * self.cell_highest[cells], -(-len(self.ids) // self.block))
        order = np.argsort(-bounds, kind="stable")
        rank = np.argsort(order)[block]
        found, score, least, done, step = np.zeros(0, np.int64), np.zeros(0), 0.0, 0, 8
        while done < len(order) and bounds[order[done]] > 0 and bounds[order[done]] + rest >= least - 1e-9:
            here = np.flatnonzero((rank >= done) & (rank < done + step))
            at, of = _ranges(self.cell_start[cells[here]], self.cell_start[cells[here] + 1])
            scores = np.bincount(self.posting_example[at], self.posting_weight[at] * weights[here][of], len(self.ids))
            more = np.flatnonzero(scores)
            more = more[more != skip]
            found, score = np.concatenate((found, more)), np.concatenate((score, scores[more]))
            if len(found) >= self.neighbours:
                least = np.partition(score, -self.neighbours)[-self.neighbours]
                near = score + rest >= least - 1e-8
                found, score = found[near], score[near]
            done, step = done + step, step * 4
        return found, least

    def nearest(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine above 0, ties to the earlier place in the index; ``skip`` leaves one out.

        The terms that can add most come first.  The others are looked up only
        for the examples that could still be among the nearest with them.
        """
        most = weights * self.highest[terms]
        order = np.argsort(-most, kind="stable")
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)
        for share in FIRST_SHARES:
            used = int(np.searchsorted(-rest, -rest[0] * share))
            found, least = self._above(terms[order[:used]], weights[order[:used]], rest[used], skip)
            if rest[used] < least - 1e-8:
                break
        self.text[terms] = weights
        cosine = np.array([self.text[t] @ w for t, w in map(self._vector, found)])
        self.text[terms] = 0
        best = np.lexsort((found, -cosine.round(9)))[: self.neighbours]
        return found[best], cosine[best]

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Share of similarity held by examples labelled 1, with one blank example's worth of doubt."""
        doubt = 0.1
        return float((cosine @ self.labels[found] + doubt * self.blank_vote) / (cosine.sum() + doubt))

    def left_out_votes(self, places: Iterable[int]) -> list[float]:
        """The votes on indexed examples, each without its own."""
        self._invert()
        return [self.vote(*self.nearest(*self._vector(p), skip=p)) for p in places]

    def calibrate(self, votes: np.ndarray) -> None:
        """Fit the logistic curve to the left-out votes of all indexed examples: Newton's method, with a weak pull to 0."""
        votes = np.append(votes, np.full(len(self.blank_labels), self.blank_vote))
        labels = np.append(self.labels, self.blank_labels)
        x = np.stack([np.ones(len(votes)), votes], 1)
        for _ in range(50 if len(votes) else 0):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (labels - p) - 1e-2 * self.curve
            self.curve = self.curve + np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), slope)

    def judge(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        """Probability of label 1, and the places and cosines of the examples it rests on."""
        terms, counts = self.count(text)
        found, cosine = self.nearest(*self.weigh(terms, counts)) if len(terms) else (np.zeros(0, np.int64), np.zeros(0))
        vote = self.vote(found, cosine) if len(found) else self.blank_vote
        return float(1 / (1 + np.exp(-np.clip(self.curve @ (1, vote), -30, 30)))), found, cosine

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability of label 1, and the examples it rests on, nearest first."""
        p, found, cosine = self.judge(text)
        return p, [{"id": self.ids[i], "label": int(self.labels[i]), "similarity": float(c)} for i, c in zip(found, cosine)]


class Fitted(NamedTuple):
    """Examples that every worker holds once, and the curve fitted to their votes."""

    shared: Broadcast
    curve: np.ndarray
    id_type: str

    def load(self) -> NearestExamples:
        examples = self.shared.value
        examples.curve = self.curve
        return examples


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_examples: int = 8_000) -> Fitted:
    """Index at most ``max_examples`` labelled documents, picked evenly by a hash of the id.

    Rows without an id or label are left out; of several labels for one id the
    highest counts, and of several texts the first in order.
    """
    ids = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
           .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
           .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(ids), "id").groupBy("id").agg(F.first("label").alias("label"), F.min("text").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            counts = [count_terms(t.as_py(), hashes) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array([c[i].tobytes() for c in counts], pa.binary()) for i in (0, 1))], ["id", "label", "terms", "counts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns)), key=lambda r: r[0])
        counts = [(np.frombuffer(r[2], np.uint64), np.frombuffer(r[3], np.int64)) for r in rows]
        data = zlib.compress(pickle.dumps(NearestExamples([r[0] for r in rows], counts, [r[1] for r in rows])), 1)
        for i in range(0, len(data), CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([data[i : i + CHUNK]], pa.binary())], ["place", "data"])

    counted = texts.mapInArrow(count, f"id {id_type}, label int, terms binary, counts binary")
    chunks = counted.repartition(1).mapInArrow(index, "place long, data binary").collect()
    spark = docs.sparkSession
    examples = pickle.loads(zlib.decompress(b"".join(r.data for r in sorted(chunks)))) if chunks else NearestExamples([], [], [])
    shared = spark.sparkContext.broadcast(examples)

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = shared.value.left_out_votes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.float64())], ["id", "vote"])

    votes = spark.range(len(examples.ids)).mapInArrow(left_out, "id long, vote double").collect()
    examples.calibrate(np.array([r.vote for r in sorted(votes)]))
    return Fitted(shared, examples.curve, id_type)


def score(docs: DataFrame, model: Fitted, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, evidence`` for every row, null and empty texts too.

    ``score`` is the probability that the text is toxic; ``evidence`` lists the
    nearest examples with their labels and similarities.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = f"array<struct<id:{model.id_type},label:int,similarity:double>>"
    example = pa.list_(pa.struct([("id", {"int": pa.int32(), "string": pa.string()}.get(model.id_type, pa.int64())), ("label", pa.int32()), ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = model.load()
        for batch in batches:
            scores, evidence = zip(*(examples.score(t.as_py()) for t in batch.column(1))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, example)], ["id", "score", "evidence"])

    return rows.mapInArrow(run, f"id {kind}, score double, evidence {found}").withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, model: Fitted, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with their columns as they are."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = model.load()
        for batch in batches:
            yield batch.filter(pa.array([examples.judge(t.as_py())[0] < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
