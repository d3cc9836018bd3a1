"""Merge spelling variants of ingredients into one, and rate products by the merged names.

Names that coincide once lower-cased and stripped to letters and digits are one
ingredient, named by the smallest of them.  Merging merged names changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafscore.functions.text import normalize_key
from leafscore.operators.impact import impact_value, weighted_score


def merged_names(registry: DataFrame) -> DataFrame:
    """Every registry name (``inci_name``) with the name it merges into (``merged_name``)."""
    names = registry.select("inci_name").distinct().withColumn("norm_key", normalize_key(F.col("inci_name")))
    smallest = names.groupBy("norm_key").agg(F.min("inci_name").alias("merged_name"))
    return names.join(smallest, "norm_key").select("inci_name", "merged_name")


def merged_registry(registry: DataFrame, names: DataFrame) -> DataFrame:
    """One row per merged ingredient: its normalised name and the mentions of all its spellings."""
    rows = registry.join(names, "inci_name").groupBy(F.col("merged_name").alias("inci_name"))
    merged = rows.agg(F.sum("mention_count").alias("mention_count"))
    return merged.withColumn("norm_key", normalize_key(F.col("inci_name")))


def merged_links(mentions: DataFrame, names: DataFrame) -> DataFrame:
    """One link per product and merged ingredient, taken from its first mention under any spelling."""
    first = F.min_by(F.struct("percentage", "rank"), "seq").alias("first")
    rows = mentions.join(names, mentions["name"] == names["inci_name"]).groupBy("code", "merged_name").agg(first)
    return rows.select(
        "code",
        F.col("merged_name").alias("inci_name"),
        F.col("first.percentage").alias("percentage_estimated"),
        F.col("first.rank").alias("rank"),
    )


def merged_labels(labels: DataFrame, names: DataFrame) -> DataFrame:
    """The label of each merged ingredient: its most confidently labelled spelling's, ties to the smaller name."""
    best = F.min_by("estimated_impact", F.struct(-F.col("confidence_score"), "inci_name"))
    rows = labels.join(names, "inci_name").groupBy(F.col("merged_name").alias("inci_name"))
    return rows.agg(best.alias("estimated_impact"))


def rate_merged(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Products with their numbers of links and labelled links, and the rating these give."""
    weight = F.coalesce("percentage_estimated", F.lit(1.0))
    value = impact_value(F.col("estimated_impact"))
    per_product = links.join(labels, "inci_name", "left").groupBy("code").agg(
        F.count("*").alias("ingredient_count"),
        F.count("estimated_impact").alias("labelled_count"),
        F.sum(value * weight).alias("vw"),
        F.sum(F.when(value.isNotNull(), weight)).alias("w"),
    )
    return weighted_score(per_product).select(
        "code", "ingredient_count", "labelled_count", "avg_score", "estimated_impact"
    )
