"""Global row positions without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the ordering, numbered
inside each partition, and each partition's offset is the running total of the
sizes of the partitions before it.  Only one row per partition ever leaves the
executors for the offsets, so the cost stays linear and parallel.  The numbered rows
are stored before the sizes are taken: partition bounds come from sampling, and a second
evaluation could draw them elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafscore.session import new_workspace


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The id is (partition << 33) + index within the partition.
    path = new_workspace(spark, "positions")
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    local = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    sizes = local.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    offsets = sizes.select("_part", (before - F.col("_first") + 1).alias("_shift"))
    # One row per partition: a broadcast of bounded size.
    out = local.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_place") + F.col("_shift"))
    return out.select(*df.columns, name)
