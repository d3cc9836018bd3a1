"""How products change over time: versions of their records, and ratings of each scoring run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafscore.functions import jsonval as J
from leafscore.operators.classify import DEFAULT_THRESHOLD, softmax_top
from leafscore.operators.impact import impact_value, product_impact
from leafscore.operators.ingest import feed_attempts
from leafscore.operators.ranking import global_position

TRACKED_FIELDS = [
    "brands", "categories", "countries", "ingredients", "ingredients_text",
    "ingredients_text_en", "ingredients_text_xx", "product_name", "quantity",
]
LOGITS = ["logit_low", "logit_medium", "logit_high"]


def _content(value: Column) -> Column:
    """A hash of a JSON value: equal for equal values, a missing field being null."""
    text = F.coalesce(F.to_json(value), F.lit("null"))
    # Whole strings match first and stay; outside them 1.0 and 1 are the same number.
    plain = F.regexp_replace(text, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=\d)\.0(?![\deE])', "$1")
    return F.xxhash64(F.when(text.contains(".0"), plain).otherwise(text))


def _next_to(rows: DataFrame, position: str, step: int, columns: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the row ``step`` places further on, under new names."""
    other = rows.select((F.col(position) - step).alias(position), *[F.col(c).alias(n) for c, n in columns.items()])
    return rows.join(other, position, "left")


def product_versions(lines: DataFrame) -> DataFrame:
    """One row per version of each product code over all deliveries.

    A record starts a version when a tracked field differs from the record before it.
    Records are numbered in one order over all codes and meet their neighbours by that
    number, so a code that every export repeats is spread over the cluster like any other.
    """
    fields = F.array(*[_content(J.field(F.col("v"), name)) for name in TRACKED_FIELDS])
    records = feed_attempts(lines).select("product_code", "arrival.*", fields.alias("content"))
    order = ["product_code", "received_at", "feed_file", "line_no", "line_id"]
    placed = global_position(records, [F.col(c) for c in order]).drop("feed_file", "line_no")
    end = placed.agg(F.count("*")).first()[0] + 1
    before = _next_to(placed, "position", -1, {"product_code": "_code", "content": "_content"})
    same_code = F.col("_code").eqNullSafe(F.col("product_code"))
    starts = before.where(~same_code | (F.col("_content") != F.col("content")))
    changed = F.filter(
        F.transform(
            F.arrays_zip("content", "_content", F.array(*map(F.lit, TRACKED_FIELDS)).alias("name")),
            lambda x: F.when(x["content"] != x["_content"], x["name"]),
        ),
        lambda name: name.isNotNull(),
    )
    starts = starts.select(
        "product_code", "line_id", "received_at", "position",
        F.when(same_code, changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
    numbered = global_position(starts, [F.col("position")], "number")
    following = {"product_code": "_code", "position": "_position", "received_at": "_received_at"}
    versions = _next_to(numbered, "number", 1, following)
    first = numbered.groupBy("product_code").agg(F.min("number").alias("_first"))
    return versions.join(first, "product_code").select(
        "product_code",
        (F.col("number") - F.col("_first") + 1).alias("version"),
        "line_id",
        F.col("received_at").alias("valid_from"),
        F.when(F.col("_code") == F.col("product_code"), F.col("_received_at")).alias("valid_to"),
        (F.coalesce("_position", F.lit(end)) - F.col("position")).alias("record_count"),
        "changed_fields",
    )


def run_labels(run_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Labels of each scoring run: the first usable scoring per name, if confident enough."""
    usable = run_scores
    for name in LOGITS:
        usable = usable.where(F.abs(name) < float("inf"))  # false for NULL and NaN too
    first = usable.groupBy("run_at", F.col("ingredient_name").alias("inci_name")).agg(
        F.min_by(F.struct(*LOGITS), "score_id").alias("s")
    )
    label, confidence = softmax_top(*[F.col("s")[name] for name in LOGITS])
    return first.where(confidence >= threshold).select("run_at", "inci_name", label.alias("estimated_impact"))


def run_ratings(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Every product's rating under each run's labels alone."""
    scored = links.join(labels, "inci_name").withColumn("impact_value", impact_value(F.col("estimated_impact")))
    return product_impact(scored, ["code", "run_at"]).drop("method")


def rating_changes(history: DataFrame) -> DataFrame:
    """The history with each product's previous label, and whether the label changed."""
    runs = Window.partitionBy("code").orderBy("run_at")
    previous = F.lag("estimated_impact").over(runs)
    changed = (F.row_number().over(runs) > 1) & ~previous.eqNullSafe(F.col("estimated_impact"))
    return history.select(
        "code", "run_at", "avg_score", "estimated_impact",
        previous.alias("previous_impact"), changed.alias("changed"),
    )
