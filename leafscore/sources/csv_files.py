"""CSV exchange files of the file route.

Curated tables are exchanged as headed CSV: double-quote quoting with quotes
doubled, embedded newlines allowed, leading and trailing spaces kept, every
column read with a declared type (nothing inferred; the text ``NA`` stays text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

INGREDIENTS_CSV = T.StructType([T.StructField("id", T.LongType()), T.StructField("inci_name", T.StringType())])
PRODUCTS_CSV = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)
LINKS_CSV = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("ingredient_id", T.LongType()),
        T.StructField("percentage_estimated", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
EMISSIONS_CSV = T.StructType(
    [
        T.StructField("ingredient_id", T.LongType()),
        T.StructField("estimated_impact", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)
METRICS_CSV = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("estimated_impact", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)
FIELD_COUNTS_CSV = T.StructType(
    [
        T.StructField("has_name", T.LongType()),
        T.StructField("has_brands", T.LongType()),
        T.StructField("has_categories", T.LongType()),
        T.StructField("has_ingredients", T.LongType()),
    ]
)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files in folder ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one file with one header in folder ``path``, for tools that take a single file.

    One task writes it, row by row.
    """
    write_csv(df.repartition(1), path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema (every part file has its header)."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).option("mode", "FAILFAST").csv(path)


def read_ingredients(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows, dropping NULL or blank names (other names are kept untrimmed)."""
    rows = read_csv(spark, path, INGREDIENTS_CSV)
    return rows.filter(F.col("inci_name").isNotNull() & (F.trim(F.regexp_replace("inci_name", r"(?U)\s", " ")) != ""))


def read_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The curated tables of a CSV folder: ingredients, products, links and emissions."""
    return {
        "ingredients": read_ingredients(spark, f"{folder}/ingredients"),
        "products": read_csv(spark, f"{folder}/products", PRODUCTS_CSV),
        "links": read_csv(spark, f"{folder}/product_ingredients", LINKS_CSV),
        "emissions": read_csv(spark, f"{folder}/ingredient_emissions", EMISSIONS_CSV),
    }
