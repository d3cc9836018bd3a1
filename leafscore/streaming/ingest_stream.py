"""Restartable streaming ingest of JSON-lines export lines.

Export lines are read with Structured Streaming from a table's Parquet file or folder.
Each micro-batch stores its earliest qualifying record per product code together with the
record's place in the arrival order, and sends malformed and non-object lines to
quarantine.  Which record a code keeps is settled when the store is read: the smallest
place over all batches.  So neither the order of files nor the cut into batches matters,
and no batch looks at what is stored already.

Each batch writes its own ``batch_id=N`` folder with overwrite, so a batch replayed after
a stop rewrites its folder; the checkpoint records which batches are done.

:func:`compact` merges the batches written so far into few large files.  Readers turn to
these once a row in ``compactions`` names them, so they see every record once at any time,
and the stream can go on meanwhile.  The folders of merged batches are no longer read; they
are left to the storage's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafscore.operators import ingest as N
from leafscore.sources import feed as S
from leafscore.sources.tables import FEED_LINES

# Export lines that one task holds at a time, some 20 to 200 MB of them.
LINES_PER_TASK = 20_000


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_batch(store_root: str, lines: DataFrame, batch_id: int) -> None:
    """Write the earliest record per code of one micro-batch, and its rejected lines."""
    # One task reads a whole row group, however large; the lines are dealt out before the
    # JSON parse, to more tasks the more lines there are.  Both outputs read the parsed
    # lines, so they are kept for the batch and each line is parsed once.  Executors may still
    # compute a cached block again, and a task gets dealt-out lines in any order: lines are
    # numbered where they are read from the source, so that each keeps its number.
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_PER_TASK + 1)
    numbered = lines.withColumn("row", F.monotonically_increasing_id())
    classified = S.classify_lines(numbered.repartition(tasks)).persist()
    try:
        winners = N.first_per_code(N.feed_attempts(classified), ["source", "line_id", "record"])
        winners.select("product_code", "arrival", "source", "line_id", "record").write.mode("overwrite").parquet(f"{store_root}/raw_stream/batch_id={batch_id}")
        S.rejected_lines(classified).write.mode("overwrite").parquet(f"{store_root}/quarantine/batch_id={batch_id}")
    finally:
        classified.unpersist()


def start(
    spark: SparkSession,
    lines_path: str,
    store_root: str,
    checkpoint: str,
    batch_bytes: int = 1 << 30,
    available_now: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream over the export-line files in folder ``lines_path``.

    A batch takes files up to ``batch_bytes`` together, one at least.  ``file_pattern`` limits
    the stream to matching file names (a glob).
    """
    reader = spark.readStream.schema(FEED_LINES).option("maxBytesPerTrigger", batch_bytes)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    # Given as a pattern, the path may name a single file as well as a folder.
    stream = reader.parquet(f"{lines_path[:-1]}[{lines_path[-1]}]")
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(store_root, df, batch_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _last_compaction(spark: SparkSession, store_root: str) -> tuple[int, str] | None:
    """The last merged batch, and the folder that holds it and all before."""
    done = _stored(spark, f"{store_root}/compactions")
    return done and tuple(done.orderBy(F.col("last_batch").desc()).select("last_batch", "folder").first())


def _streamed(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The earliest record per code over all batches."""
    rows = _stored(spark, f"{store_root}/raw_stream")
    if rows is None:
        return None
    merged = _last_compaction(spark, store_root)
    if merged:
        rows = rows.where(F.col("batch_id") > merged[0]).unionByName(spark.read.parquet(f"{store_root}/{merged[1]}"))
    # A batch holds a code once, so code and batch name a record.
    first = rows.groupBy("product_code").agg(F.min(F.struct("arrival", "batch_id")).alias("first"))
    return rows.join(first.select("product_code", "first.batch_id"), ["product_code", "batch_id"], "left_semi")


def compact(spark: SparkSession, store_root: str) -> bool:
    """Merge all batches but the last, which may still be written or replayed; False if there is nothing to merge.

    Run one compaction at a time.  A stopped one leaves a folder that nothing reads.
    """
    batches = _stored(spark, f"{store_root}/raw_stream")
    last = batches and batches.agg(F.max("batch_id")).first()[0] - 1
    merged = _last_compaction(spark, store_root)
    if last is None or last <= (merged[0] if merged else 0):
        return False
    folder = f"compacted/{uuid.uuid4().hex}"
    # The hint lets Spark choose the number of files by their size.
    rows = _streamed(spark, store_root).where(F.col("batch_id") <= last).hint("rebalance")
    rows.write.parquet(f"{store_root}/{folder}")
    spark.createDataFrame([(last, folder)], "last_batch int, folder string").coalesce(1).write.mode("append").parquet(
        f"{store_root}/compactions"
    )
    return True


def store_contents(spark: SparkSession, base_raw: DataFrame, store_root: str) -> DataFrame:
    """The whole store: base rows plus, for each code they lack, its earliest streamed record."""
    base = base_raw.select("product_code", "source", F.col("raw_json").alias("record"))
    own = _streamed(spark, store_root)
    if own is None:
        return base
    fresh = own.join(base.where("product_code is not null"), "product_code", "left_anti")
    return base.unionByName(fresh.select("product_code", "source", "record"))


def run_to_completion(
    spark: SparkSession, lines_path: str, base_raw: DataFrame, store_root: str, checkpoint: str, **options
) -> DataFrame:
    """Process every available line, then return the whole store."""
    query = start(spark, lines_path, store_root, checkpoint, **options)
    query.awaitTermination()
    return store_contents(spark, base_raw, store_root)

