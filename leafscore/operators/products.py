"""Products: project, clean and parse product fields out of stored raw records.

All rules are narrow column expressions over the raw row, so the whole product
build is one scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafscore.functions import jsonval as J
from leafscore.functions.text import (
    blank_to_null,
    clean_value_list,
    normalize_quantity,
    parse_normalized_quantity,
)

PRODUCT_COLUMNS = [
    "code",
    "source",
    "product_name",
    "quantity_text",
    "total_quantity",
    "unit",
    "brands",
    "categories",
    "countries",
]


def parsed_raw(raw: DataFrame) -> DataFrame:
    """Stored raw rows with a product code, their JSON parsed once into ``v``."""
    return J.with_value(raw.filter(F.col("product_code").isNotNull()), "v", F.try_parse_json("raw_json"))


def product_name(v: Column) -> Column:
    """A record's trimmed product name; NULL when it has none that can be used."""
    return blank_to_null(J.as_text(J.field(v, "product_name")))


def extract_fields(raw: DataFrame) -> DataFrame:
    """Named products with their raw fields; keeps ``v`` and the raw row id.

    Name and quantity are trimmed (blank becomes NULL); a product without a name is
    dropped.  Brand, category and country lists are kept as raw text.
    """
    v = F.col("v")
    return (
        parsed_raw(raw)
        .select(
            F.col("id").alias("raw_id"),
            F.col("product_code").alias("code"),
            "source",
            product_name(v).alias("product_name"),
            blank_to_null(J.as_text(J.field(v, "quantity"))).alias("quantity_text"),
            J.nonempty_text(J.field(v, "brands")).alias("raw_brands"),
            J.nonempty_text(J.field(v, "categories")).alias("raw_categories"),
            J.nonempty_text(J.field(v, "countries")).alias("raw_countries"),
            "v",
        )
        .filter(F.col("product_name").isNotNull())
    )


def extract_products(raw: DataFrame) -> DataFrame:
    return extract_fields(raw).select(
        "code", "source", "product_name", "quantity_text", "raw_brands", "raw_categories", "raw_countries"
    )


def with_quantity(products: DataFrame) -> DataFrame:
    staged = products.withColumn("_qty", normalize_quantity(F.col("quantity_text")))
    amount, unit = parse_normalized_quantity(F.col("_qty"))
    return staged.withColumn("total_quantity", amount).withColumn("unit", unit).drop("_qty")


def with_value_lists(products: DataFrame) -> DataFrame:
    return (
        products.withColumn("brands", clean_value_list(F.col("raw_brands"), "brands"))
        .withColumn("categories", clean_value_list(F.col("raw_categories"), "categories"))
        .withColumn("countries", clean_value_list(F.col("raw_countries"), "countries"))
    )


def build_product_rows(raw: DataFrame) -> DataFrame:
    """Cleaned product rows, keeping ``raw_id`` and the parsed record ``v``."""
    return with_value_lists(with_quantity(extract_fields(raw)))


def build_products(raw: DataFrame) -> DataFrame:
    return build_product_rows(raw).select(*PRODUCT_COLUMNS)


def parse_quantities(raw: DataFrame) -> DataFrame:
    return with_quantity(extract_fields(raw)).select("code", "quantity_text", "total_quantity", "unit")


def clean_list(raw: DataFrame, kind: str) -> DataFrame:
    """One cleaned value list (``brands``, ``categories`` or ``countries``) per product."""
    return extract_fields(raw).select("code", clean_value_list(F.col(f"raw_{kind}"), kind).alias(kind))
