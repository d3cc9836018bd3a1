"""Quality figures of the store, kept up to date as deliveries arrive.

Every stored raw row is parsed once.  Its figures (is it a product, how many ingredients
does it link, does it lack a brand) go into a narrow table, and each brand and ingredient
name into a table of the month that brought it.  A report sums up these two tables and
reads no JSON, and a run after a small delivery parses only its rows.

Loads follow each other in time: a later one holds lines that were received later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafscore.plans.commands import FootprintStore
from leafscore.plans.model import FootprintModel
from leafscore.sources.tables import RAW_PRODUCTS

# The month of rows that were stored before the first delivery.
BEFORE = dt.date(1900, 1, 1)
_RAW = T.StructType([*RAW_PRODUCTS.fields, T.StructField("received_at", T.TimestampNTZType())])
_FIGURES = "id long, month date, copies long, product long, with_ingredients long, missing_brand long, links long"
_FIRST_SEEN = "kind string, value string, month date"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _rows_with_month(store: FootprintStore) -> DataFrame:
    """All stored raw rows with the month in which they were received."""
    own = store.read("raw_products", _RAW)
    own = own.withColumn("month", F.coalesce(F.trunc("received_at", "month"), F.lit(BEFORE))).drop("received_at")
    if store.base_raw is None:
        return own
    return own.unionByName(store.base_raw.select(*RAW_PRODUCTS.fieldNames()).withColumn("month", F.lit(BEFORE)))


def update(store: FootprintStore, lines: DataFrame, workspace: str) -> None:
    """Add the figures of raw rows that have none yet, and the months in which ``lines`` were received.

    The names come first, so a stopped run is made good by the next one.
    """
    figures = store.read("row_figures", _schema(_FIGURES))
    waiting = _rows_with_month(store).join(figures.select("id"), "id", "left_anti")
    # A row id that is stored twice has one month.
    months = waiting.groupBy("id").agg(F.min("month").alias("month"))
    parsed = FootprintModel(store.spark, waiting.drop("month"), workspace=workspace).parsed
    products = parsed.join(months.withColumnRenamed("id", "raw_id"), "raw_id")

    brands = products.select(F.lit("brand").alias("kind"), F.col("brands").alias("value"), "month")
    names = products.select(F.lit("ingredient").alias("kind"), F.explode("links.name").alias("value"), "month")
    first = brands.unionByName(names).dropna().groupBy("kind", "value").agg(F.min("month").alias("month"))
    store.append_new("first_seen", first, ["kind", "value"])
    store.append_new("delivery_months", lines.select(F.trunc("received_at", "month").alias("month")).dropna().distinct(), ["month"])

    counted = products.groupBy(F.col("raw_id").alias("id")).agg(
        F.count("*").alias("product"),
        F.count_if("has_ingredients").alias("with_ingredients"),
        F.count_if(F.col("brands").isNull()).alias("missing_brand"),
        F.sum(F.size("links")).alias("links"),
    )
    # Rows that share an id are counted together.
    stored = waiting.groupBy("id", "month").agg(F.count("*").alias("copies"))
    per_row = stored.join(counted, "id", "left").select(
        "id", "month", "copies", *[F.coalesce(c, F.lit(0)).alias(c) for c in counted.columns[1:]]
    )
    store.append_new("row_figures", per_row, ["id"])


def history(store: FootprintStore) -> DataFrame:
    """Size and quality of the store at the end of every month from the first delivery to the last."""
    added = store.read("row_figures", _schema(_FIGURES)).groupBy("month").agg(
        F.sum("copies").alias("raw_count"),
        F.sum("product").alias("product_count"),
        F.sum("with_ingredients").alias("with_ingredients"),
        F.sum("missing_brand").alias("missing_brands"),
        F.sum("links").alias("link_count"),
    )
    seen = store.read("first_seen", _schema(_FIRST_SEEN)).groupBy("month").agg(
        F.count_if(F.col("kind") == "brand").alias("unique_brands"),
        F.count_if(F.col("kind") == "ingredient").alias("ingredient_count"),
    )
    span = store.read("delivery_months", _schema("month date")).agg(F.min("month").alias("a"), F.max("month").alias("b"))
    span = span.where("a is not null").select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    months = span.withColumn("shown", F.lit(True)).join(added, "month", "full").join(seen, "month", "full")
    # One row per month.
    so_far = Window.orderBy("month")
    counts = ["raw_count", "product_count", "with_ingredients", "missing_brands", "unique_brands", "ingredient_count", "link_count"]
    totals = months.select("month", "shown", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counts])
    coverage = F.try_divide(100 * F.col("with_ingredients"), "product_count").alias("coverage_pct")
    return totals.where("shown").select("month", *counts[:3], coverage, *counts[3:])
