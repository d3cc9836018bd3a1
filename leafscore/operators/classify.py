"""Zero-shot labels: from scorer logits to thresholded ingredient labels.

The scorer (see :mod:`leafscore.operators.inference`) produces one entailment
logit per impact label for each (ingredient name, hypothesis template).  Here the
logits become a label and a probability, low-confidence predictions are filtered
out, and labels are resolved against the ingredient registry.  Names compare
exactly: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Impact labels in their fixed order; ties between logits go to the later label.
LABELS = ["low", "medium", "high"]
# Method tag stored with every prediction of the zero-shot classifier.
METHOD = "zero-shot-distilbart"
# Hypothesis templates the scorer runs under, by route.
TEMPLATES = {
    "database": "The environmental CO2 impact of this ingredient is {}",
    "csv": "This ingredient has a {} environmental impact due to production and sourcing.",
}
DEFAULT_THRESHOLD = 0.6

PREDICTION_COLUMNS = ["ingredient_name", "template", "estimated_impact", "confidence_score", "method", "scored_at"]


def softmax_top(low: Column, medium: Column, high: Column) -> tuple[Column, Column]:
    """Best label (ties to the later label) and its softmax probability."""
    top = F.greatest(low, medium, high)
    label = F.when(high == top, F.lit("high")).when(medium == top, F.lit("medium")).otherwise(F.lit("low"))
    # Measured from the largest logit, exp() neither overflows nor vanishes.
    return label, F.lit(1.0) / (F.exp(low - top) + F.exp(medium - top) + F.exp(high - top))


def classify_ingredients(logits: DataFrame) -> DataFrame:
    """One prediction per (ingredient_name, template) from its first usable scoring.

    Rows with any NULL logit are failed scorings and ignored.  The earliest usable
    row wins (ties to the smaller score_id); later rescorings never replace it.
    """
    usable = logits.filter(
        F.col("logit_low").isNotNull() & F.col("logit_medium").isNotNull() & F.col("logit_high").isNotNull()
    )
    first = usable.groupBy("ingredient_name", "template").agg(
        F.min(F.struct("scored_at", "score_id", "logit_low", "logit_medium", "logit_high")).alias("w")
    )
    label, prob = softmax_top(F.col("w.logit_low"), F.col("w.logit_medium"), F.col("w.logit_high"))
    return first.select(
        "ingredient_name",
        "template",
        label.alias("estimated_impact"),
        prob.alias("confidence_score"),
        F.lit(METHOD).alias("method"),
        F.col("w.scored_at").alias("scored_at"),
    )


def rescoring_drift(logits: DataFrame) -> DataFrame:
    """Pairs (name, template) with more than one usable scoring: kept against latest.

    The kept prediction is the first usable scoring (what the store holds); the
    latest is the most recent one.  ``changed`` marks pairs whose label would
    differ if the latest scoring were used.  Both ends come from ``min`` and
    ``max`` over structs, so a pair rescored many times stays one partial
    aggregate per partition.
    """
    usable = logits.filter(
        F.col("logit_low").isNotNull() & F.col("logit_medium").isNotNull() & F.col("logit_high").isNotNull()
    )
    row = F.struct("scored_at", "score_id", "logit_low", "logit_medium", "logit_high")
    ends = (
        usable.groupBy("ingredient_name", "template")
        .agg(F.count("*").alias("scorings"), F.min(row).alias("a"), F.max(row).alias("b"))
        .filter(F.col("scorings") >= 2)
    )
    kept_label, kept_prob = softmax_top(F.col("a.logit_low"), F.col("a.logit_medium"), F.col("a.logit_high"))
    last_label, last_prob = softmax_top(F.col("b.logit_low"), F.col("b.logit_medium"), F.col("b.logit_high"))
    return ends.select(
        "ingredient_name",
        "template",
        "scorings",
        kept_label.alias("kept_label"),
        kept_prob.alias("kept_confidence"),
        F.col("a.scored_at").alias("kept_scored_at"),
        last_label.alias("latest_label"),
        last_prob.alias("latest_confidence"),
        F.col("b.scored_at").alias("latest_scored_at"),
        (kept_label != last_label).alias("changed"),
    )


def confidence_filter(
    predictions: DataFrame,
    template: str = "database",
    threshold: float = DEFAULT_THRESHOLD,
    use_threshold: bool = True,
) -> DataFrame:
    """Predictions of one template; with the switch on, those with confidence >= threshold."""
    rows = predictions.filter(F.col("template") == template)
    if use_threshold:
        rows = rows.filter(F.col("confidence_score") >= threshold)
    return rows.select("ingredient_name", "estimated_impact", "confidence_score", "method")


def resolve_labels(kept: DataFrame, registry: DataFrame) -> DataFrame:
    """Thresholded predictions matched exactly to registry names; others are dropped."""
    names = registry.select("inci_name")
    return kept.join(names, kept["ingredient_name"] == names["inci_name"], "inner").select(
        "inci_name", "estimated_impact", "confidence_score", "method"
    )


def registry_predictions(predictions: DataFrame, registry: DataFrame, template: str = "database") -> DataFrame:
    """Predictions of one template for registry names, before any threshold."""
    names = registry.select("inci_name")
    rows = predictions.filter(F.col("template") == template)
    return rows.join(names, rows["ingredient_name"] == names["inci_name"], "inner").select(
        "inci_name", "estimated_impact", "confidence_score", "method", "scored_at"
    )


def pending_names(registry: DataFrame, labelled: DataFrame) -> DataFrame:
    """Registry names without a stored label (the classifier's work list)."""
    return registry.select("inci_name").join(labelled.select("inci_name"), "inci_name", "left_anti")


def template_agreement(predictions: DataFrame) -> DataFrame:
    """Names predicted under both templates, with both labels and whether they agree."""
    db = predictions.filter(F.col("template") == "database").select(
        "ingredient_name",
        F.col("estimated_impact").alias("database_label"),
        F.col("confidence_score").alias("database_confidence"),
    )
    csv = predictions.filter(F.col("template") == "csv").select(
        "ingredient_name",
        F.col("estimated_impact").alias("csv_label"),
        F.col("confidence_score").alias("csv_confidence"),
    )
    return db.join(csv, "ingredient_name").select(
        "ingredient_name",
        "database_label",
        "csv_label",
        "database_confidence",
        "csv_confidence",
        (F.col("database_label") == F.col("csv_label")).alias("agree"),
    )


# DuckDB SQL over the input tables (as views named after them) stating what
# classify_ingredients, confidence_filter and template_agreement return over the
# scorer table; tests compare the jobs with it.
# First usable scoring per (name, template), turned into label and probability.
CLASSIFY_INGREDIENTS_SQL = """
WITH usable AS (
  SELECT * FROM label_logits
  WHERE logit_low IS NOT NULL AND logit_medium IS NOT NULL AND logit_high IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ingredient_name, template ORDER BY scored_at, score_id) AS rn
  FROM usable
), first AS (
  SELECT *, GREATEST(logit_low, logit_medium, logit_high) AS top FROM ranked WHERE rn = 1
)
SELECT ingredient_name, template,
       CASE WHEN logit_high = top THEN 'high' WHEN logit_medium = top THEN 'medium' ELSE 'low' END AS estimated_impact,
       EXP(top) / (EXP(logit_low) + EXP(logit_medium) + EXP(logit_high)) AS confidence_score,
       'zero-shot-distilbart' AS method,
       scored_at
FROM first
"""

# Database-template predictions that reach the 0.6 threshold.
CONFIDENCE_FILTER_SQL = f"""
SELECT ingredient_name, estimated_impact, confidence_score, method
FROM ({CLASSIFY_INGREDIENTS_SQL}) p
WHERE template = 'database' AND confidence_score >= 0.6
"""

# Labels under both templates side by side.
TEMPLATE_AGREEMENT_SQL = f"""
WITH p AS ({CLASSIFY_INGREDIENTS_SQL})
SELECT d.ingredient_name, d.estimated_impact AS database_label, c.estimated_impact AS csv_label,
       d.confidence_score AS database_confidence, c.confidence_score AS csv_confidence,
       d.estimated_impact = c.estimated_impact AS agree
FROM p d JOIN p c ON d.ingredient_name = c.ingredient_name
WHERE d.template = 'database' AND c.template = 'csv'
"""

# Pairs scored more than once: first usable scoring against the latest one.
RESCORING_DRIFT_SQL = """
WITH usable AS (
  SELECT * FROM label_logits
  WHERE logit_low IS NOT NULL AND logit_medium IS NOT NULL AND logit_high IS NOT NULL
), ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY ingredient_name, template ORDER BY scored_at, score_id) AS up,
         ROW_NUMBER() OVER (PARTITION BY ingredient_name, template ORDER BY scored_at DESC, score_id DESC) AS down,
         COUNT(*) OVER (PARTITION BY ingredient_name, template) AS scorings,
         GREATEST(logit_low, logit_medium, logit_high) AS top
  FROM usable
), labelled AS (
  SELECT *,
         CASE WHEN logit_high = top THEN 'high' WHEN logit_medium = top THEN 'medium' ELSE 'low' END AS label,
         EXP(top) / (EXP(logit_low) + EXP(logit_medium) + EXP(logit_high)) AS confidence
  FROM ranked
)
SELECT a.ingredient_name, a.template, a.scorings,
       a.label AS kept_label, a.confidence AS kept_confidence, a.scored_at AS kept_scored_at,
       b.label AS latest_label, b.confidence AS latest_confidence, b.scored_at AS latest_scored_at,
       a.label <> b.label AS changed
FROM labelled a JOIN labelled b
  ON a.ingredient_name = b.ingredient_name AND a.template = b.template
WHERE a.up = 1 AND b.down = 1 AND a.scorings >= 2
"""
