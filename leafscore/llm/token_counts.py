"""Token counts with a stored cache keyed by content and tokenizer version.

Each text has a digest, and so has the tokenizer file.  Counts already stored under both
digests are looked up; of the other texts each distinct one is encoded once and appended.
No normalisation but null to empty is applied before hashing: any change to the
text could change its count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.bpe import default_tokenizer, encode_text
from leafscore.llm.tables import load
from leafscore.session import new_workspace

TOKEN_LIMIT = 512
CACHE_SCHEMA = "text_sha256 string, n_tokens long, tokenizer string"


def _version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:16]


def _counter(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([len(encode_text(t.as_py(), path)) for t in batch["text"]], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch["text_sha256"], pa.array(counts)], names=["text_sha256", "n_tokens"])

    return run


class CountCache:
    """Token counts in a folder of Parquet files, split by tokenizer version.

    Appends are whole Spark writes, so an interrupted one leaves nothing behind.  One
    writer at a time may append.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(self.folder)

    def counts(self, version: str) -> DataFrame:
        """(text_sha256, n_tokens) stored for a tokenizer version."""
        stored = self.spark.read.schema(CACHE_SCHEMA).parquet(self.folder)
        return stored.where(F.col("tokenizer") == version).select("text_sha256", "n_tokens")

    def append(self, counts: DataFrame, version: str) -> None:
        rows = counts.withColumn("tokenizer", F.lit(version))
        rows.write.mode("append").partitionBy("tokenizer").parquet(self.folder)


def count_tokens(
    docs: DataFrame, cache: CountCache, path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_tokens`` and whether that is over ``limit``."""
    version = _version(path)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    distinct = rows.select("text_sha256", "text").dropDuplicates(["text_sha256"])
    misses = distinct.join(cache.counts(version), "text_sha256", "left_anti")
    cache.append(misses.mapInArrow(_counter(path), "text_sha256 string, n_tokens long"), version)
    sizes = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text_sha256")
    counts = cache.counts(version)
    return sizes.join(counts, "text_sha256").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens; without ``cache_dir`` the cache starts empty."""
    cache = CountCache(spark, cache_dir or new_workspace(spark, "token-counts"))
    return count_tokens(load(spark, data_dir, "documents"), cache, default_tokenizer())
