"""A training corpus from raw documents, in five stages.

Poor documents go, one of each group of near-duplicates stays, passages found more than
once are cut out, documents that hold benchmark items go, and what is left is packed
into sequences.  Each stage gets what the one before it kept and returns the columns of
the documents; the last returns the place of every piece of text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeaudit.llm import decontaminate, packing, quality, repeats, simhash_dedup
from storeaudit.llm.staging import table, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.learn(docs, table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(model) >= 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash_dedup.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeats.without_repeats(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
