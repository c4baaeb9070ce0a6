"""Each operator applied to its whole table in a folder of Parquet tables, with its digest columns."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    exact_duplicates,
    filter_audit,
    html_text,
    mixing,
    near_duplicates,
    packing,
    quality,
    shingle_sets,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from shelfwise.llm.storage import shared_folder, stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays: the largest id of each text."""
    return exact_duplicates.duplicate_report(_table(spark, root, "documents"), keep="largest")


def _fold(id_col: str, folds: int):
    """Stable fold of a row: CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def _scored(scores: DataFrame, held_out) -> DataFrame:
    return scores.withColumns({"held_out": F.coalesce(held_out, F.lit(False)), "predicted": (F.col("score") >= 0.5).cast("int")})


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents outside fold 0 of 5."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(_fold("doc_id", 5) != 0))
    return _scored(toxicity.score(docs, model), _fold("doc_id", 5) == 0).select("doc_id", "held_out", "score", "predicted", "evidence")


#: Shares of the tokens that a training mix gives to each language.
LANGUAGE_TARGETS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16}


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use every document so that the languages reach their target shares."""
    return mixing.mixing_rates(_table(spark, root, "documents"), LANGUAGE_TARGETS)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's path; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens."""
    return packing.pack(_table(spark, root, "documents"), tokenizer_file(), end_id=2, length=4096)


#: Verdicts by host and path; the longest that fits a URL holds.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl every page's URL."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learned from the labelled documents outside fold 1 of 3."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = quality.fit(docs, labels.where(_fold("doc_id", 3) != 1))
    return _scored(quality.score(docs, model), _fold("doc_id", 3) == 1).select("doc_id", "held_out", "score", "predicted")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read the files back, and return each document's place and checksum from them."""
    path = f"{shared_folder(spark)}/tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, root, "documents"), path, tokenizer_file(), end_id=2)
    return token_files.read_tokens(spark, path)


def shingle_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: at least 85 of 100 distinct five-word shingles in common."""
    groups = shingle_sets.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language in every order, and which good and toxic documents go.

    A: under 100 words.  B: under 80 distinct words in 100.  C: over one capital
    letter in 10 characters.  D: holds a symbol of ``#$%&*|``.  E: repeats an
    earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    measured = _table(spark, root, "documents").select(
        "doc_id", "lang", F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct_words"), capitals.alias("capitals"),
        F.length(text).alias("characters"), text.rlike("[#$%&*|]").alias("symbols"), F.sha2(text, 256).alias("text_hash"))
    labels = _table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = filter_audit.mark_repeats(stored(measured)).join(labels, "doc_id", "left")
    filters = {
        "A": F.col("words") < 100,
        "B": 100 * F.col("distinct_words") < 80 * F.col("words"),
        "C": 100 * F.col("capitals") > 10 * F.col("characters"),
        "D": F.col("symbols"),
        "E": F.col("repeats"),
    }
    found = filter_audit.audit(docs, filters, {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}, F.col("lang"))
    return found.withColumn("filter_order", F.array_join("filter_order", ""))
