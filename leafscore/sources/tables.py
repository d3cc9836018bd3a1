"""Declared schemas of the input tables and a loader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

FEED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LABEL_LOGITS = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("ingredient_name", T.StringType()),
        T.StructField("template", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("logit_low", T.DoubleType()),
        T.StructField("logit_medium", T.DoubleType()),
        T.StructField("logit_high", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

RUN_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
        T.StructField("hypothesis", T.StringType()),
        T.StructField("ingredient_name", T.StringType()),
        T.StructField("logit_low", T.DoubleType()),
        T.StructField("logit_medium", T.DoubleType()),
        T.StructField("logit_high", T.DoubleType()),
    ]
)

SCHEMAS = {
    "feed_lines": FEED_LINES,
    "feed_documents": FEED_DOCUMENTS,
    "raw_products": RAW_PRODUCTS,
    "label_logits": LABEL_LOGITS,
    "run_scores": RUN_SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry raw JSON text: every later step runs text rules per row.
TEXT_TABLES = {"feed_lines", "feed_documents", "raw_products"}
# Rows with raw JSON text that one task parses, some seconds of work.
ROWS_PER_TASK = 10_000


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields too few partitions.

    A single large row group (or a gzip file) is read by one task; the JSON and
    text rules that follow are CPU-bound, so such a scan is re-partitioned round
    robin to the default parallelism.  Scans that already have enough splits are
    left alone and cost no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def deal_out(df: DataFrame) -> DataFrame:
    """Deal rows out evenly, to more tasks the more rows there are.

    For the costly text rules: a scan gives one task a whole row group, and files differ in
    size, so that some tasks would run long after all others have ended.  ``df`` is counted
    first, so it should be cheap to read.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    return df.repartition(tasks)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (text tables spread for parallelism)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if name in TEXT_TABLES else df
