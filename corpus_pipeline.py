"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on everything that
the stage before it kept.  All but the last return the columns of ``documents``.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from shelfwise.llm.queries import LANGUAGE_TARGETS, tokenizer_file
from shelfwise.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not, judged by the labelled examples among them."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the row with the smallest id of each text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies: three-word shingles, two differing bits."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of scarce languages until the token shares match the targets; none is lost."""
    return mixing.mix(docs, mixing.mixing_rates(docs, LANGUAGE_TARGETS, least_rate=1.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file(), end_id=2, length=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over ``documents``; each result is written and read back for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
