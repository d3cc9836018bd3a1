"""Working tables in the cluster's shared folder, and a fixed-size membership filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.session import new_workspace

ROWS_AT_ONCE = 512
BYTES_AT_ONCE = 8 << 20
_BITS_PER_ROW = 32768  # what one bitmap of bitmap_construct_agg holds


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage with files that every executor can reach, so a lost executor
    costs a re-read, and pins values such as row ids that a recomputation could change.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_arrow_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds at a time: documents are far longer than usual rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_AT_ONCE))


def bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether bit ``position`` of a binary column is set; bit 0 is the lowest of byte 0."""
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("long"), (position % 8).cast("int")) == 1


class KeyFilter:
    """A bit table over 64-bit keys: small enough to broadcast whatever the data size.

    A key that was put in always passes ``possible``; other keys pass with the share of
    bits that are set.  ``log2_bits`` fixes the size (26: 8 MB), so the broadcast has a
    bound that does not depend on the data; callers must treat a passing row as a
    candidate only.
    """

    def __init__(self, keys: DataFrame, log2_bits: int = 26):
        self.rows = 1 << max(0, log2_bits - 15)
        key = F.col(keys.columns[0])
        self.table = materialise(
            keys.groupBy(self._row(key).alias("_filter_row"))
            .agg(F.bitmap_construct_agg(self._position(key)).alias("_filter_bits")),
            "key-filter",
        )

    def _row(self, key: Column) -> Column:
        return F.pmod(key, F.lit(self.rows))

    def _position(self, key: Column) -> Column:
        return F.pmod(F.shiftrightunsigned(key, 20), F.lit(_BITS_PER_ROW))

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        hit = (self._row(key) == F.col("_filter_row")) & bit_is_set(F.col("_filter_bits"), self._position(key))
        return df.join(F.broadcast(self.table), hit, how)

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Rows whose key may have been put in (never misses one that was)."""
        return self._join(df, key, "left_semi")

    def impossible(self, df: DataFrame, key: Column) -> DataFrame:
        """Rows whose key was certainly not put in."""
        return self._join(df, key, "left_anti")
