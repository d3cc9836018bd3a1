"""A training corpus from raw documents: filter, deduplicate, mix and tokenise.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` stores what a
stage returns in the shared folder and hands the stored table to the next, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafscore.llm import bpe, exact_dedup, mixing, near_dedup, quality
from leafscore.llm.tables import load, materialise


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.drop_low_quality(docs, load(spark, data_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set with equal text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out to meet the sources' target sizes."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, and the text that these decode to."""
    return bpe.encode(docs, bpe.default_tokenizer(), decoded=True)


STAGES = [
    ("quality", accept_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenised corpus of a data folder's ``documents``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
