"""Append-only Parquet tables with key-based inserts.

The stores hold the curated tables (raw rows, products, registry, links, labels,
ratings).  Plain Parquet has no upsert, so an insert is an anti-join of the new
rows against the keys already stored followed by an append: a rerun, or a
resumed run after a failure, adds only the keys that are still missing and never
changes a stored row.

Each append is written as its own ``run=<token>`` folder inside the table.  The
anti-join therefore never reads the folder being written, a failed append leaves
no partial run behind (Spark commits a folder's files together), and the rows
returned are exactly the rows appended.  One writer appends to a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _scan(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            df = self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return df.select(*schema.fieldNames())

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The stored table, or an empty table of ``schema`` when nothing is stored yet."""
        df = self._scan(self.path(name), schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents; an empty input leaves an empty table.

        ``df`` must not read the table it replaces.
        """
        # The same layout as an append, so that later appends add to the new contents.
        rows = df.withColumn("run", F.lit(_token()))
        rows.write.mode("overwrite").partitionBy("run").parquet(self.path(name))
        return self.read(name, df.schema)

    def append_new(self, name: str, df: DataFrame, key: list[str], number: str | None = None, after: int = 0) -> DataFrame:
        """Append the rows of ``df`` whose ``key`` is not stored yet; return those rows.

        With ``number`` that column gives way to ``id``: a number above ``after``, the
        largest one given so far, that no other row has and that rises with the column.
        """
        stored = self.read(name, df.select(*key).schema)
        fresh = df.join(stored, key, "left_anti")
        if number:
            placed = fresh.repartitionByRange(number).sortWithinPartitions(number).drop(number)
            fresh = placed.select((F.monotonically_increasing_id() + after + 1).alias("id"), "*")
        run = f"{self.path(name)}/run={_token()}"
        fresh.write.mode("errorifexists").parquet(run)
        return self.spark.read.schema(fresh.schema).parquet(run)


def _token() -> str:
    return uuid.uuid4().hex[:12]
