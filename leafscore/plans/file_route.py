"""The file route: score curated tables exchanged as headed CSV files.

A folder holds ``ingredients``, ``products``, ``product_ingredients`` and
``ingredient_emissions`` as headed CSV (see :mod:`leafscore.sources.csv_files`).
Scoring reads them with declared types, labels the registry names that the
emissions file does not hold yet with the csv hypothesis template (no
threshold), appends those labels to the emissions, writes all of these anew as one file
with one header (``ingredient_emissions.csv``), and overwrites the
equal-share product ratings (``co2_metrics``) and, when products are given, the
field counts (``data_field_counts``).  :func:`publish` loads the two result files
into tables, replacing what they held.

Every step is a Spark job over the files: the pending set is an anti join, the
labels come from an equi-join with the scorer's predictions, and the ratings are
the windowed aggregate of :func:`leafscore.operators.impact.product_impact_equal_share`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.operators import classify as C
from leafscore.operators import impact as I
from leafscore.operators import quality as Q
from leafscore.sources import csv_files as V
from leafscore.sources.store import TableStore

CSV_TEMPLATE = "csv"
EMISSIONS_FILE = "ingredient_emissions.csv"


def registry_link_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Each curated registry row with the number of link rows that refer to its id."""
    counts = tables["links"].groupBy(F.col("ingredient_id").alias("id")).agg(F.count("*").alias("link_count"))
    return tables["ingredients"].join(counts, "id", "left").select(
        "inci_name", F.coalesce("link_count", F.lit(0)).cast("bigint").alias("link_count")
    )


def score_folder(
    spark: SparkSession,
    folder: str,
    logits: DataFrame,
    run_time: dt.datetime,
    products: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Score the pending names of ``folder`` and write its result files.

    ``logits`` are the scorer's rows (name, template, three logits); only the csv
    template is used.  Names already in the emissions file are skipped, so a
    second run appends nothing.  Returns the curated tables and the emissions
    file as read back after the append.
    """
    run_at = run_time.strftime("%Y-%m-%d %H:%M:%S")
    tables = V.read_csv_tables(spark, folder)
    done = tables["emissions"].select(F.col("ingredient_id").alias("id"))
    pending = tables["ingredients"].join(done, "id", "left_anti")
    preds = C.classify_ingredients(logits).filter(F.col("template") == CSV_TEMPLATE)
    scored = pending.join(preds, pending["inci_name"] == preds["ingredient_name"]).select(
        F.col("id").alias("ingredient_id"),
        "estimated_impact",
        F.bround("confidence_score", 4).alias("confidence_score"),
        "method",
        F.lit(run_at).alias("created_at"),
    )
    V.write_csv(scored, f"{folder}/ingredient_emissions", mode="append")

    emissions = V.read_csv(spark, f"{folder}/ingredient_emissions", V.EMISSIONS_CSV)
    V.write_single_csv(emissions, f"{folder}/{EMISSIONS_FILE}")
    codes = tables["products"].select(F.col("id").alias("product_id"), "code")
    links = (
        tables["links"]
        .join(codes, "product_id")
        .join(emissions.select("ingredient_id", "estimated_impact"), "ingredient_id")
    )
    scored_links = links.select(
        "code",
        "percentage_estimated",
        "estimated_impact",
        I.impact_value(F.col("estimated_impact")).alias("impact_value"),
    )
    rated = I.product_impact_equal_share(scored_links)
    metrics = rated.join(codes, "code").select(
        "product_id",
        "code",
        "avg_score",
        "estimated_impact",
        "method",
        F.lit(run_at).alias("updated_at"),
    )
    V.write_csv(metrics, f"{folder}/co2_metrics", mode="overwrite")
    if products is not None:
        V.write_csv(Q.field_completeness(products), f"{folder}/data_field_counts", mode="overwrite")
    return {"tables": tables, "emissions": emissions}


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings file of ``folder`` as written by :func:`score_folder`."""
    return V.read_csv(spark, f"{folder}/co2_metrics", V.METRICS_CSV)


def named_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """The emissions file read back, each row's ingredient id resolved to its name."""
    emissions = V.read_csv(spark, f"{folder}/{EMISSIONS_FILE}", V.EMISSIONS_CSV)
    names = V.read_ingredients(spark, f"{folder}/ingredients").select(F.col("id").alias("ingredient_id"), "inci_name")
    return emissions.join(names, "ingredient_id").select(
        "inci_name", "estimated_impact", "confidence_score", "method", "created_at"
    )


def publish(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Replace the label and rating tables under ``target`` with the files of ``folder``.

    Returns the published ratings table.
    """
    store = TableStore(spark, target)
    emissions = V.read_csv(spark, f"{folder}/ingredient_emissions", V.EMISSIONS_CSV)
    store.overwrite("ingredient_emissions", emissions.withColumn("created_at", F.to_timestamp_ntz("created_at")))
    metrics = ratings(spark, folder)
    return store.overwrite("co2_metrics", metrics.withColumn("updated_at", F.to_timestamp_ntz("updated_at")))
