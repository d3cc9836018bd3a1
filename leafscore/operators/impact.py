"""Product ratings: weighted means of ingredient impact labels.

Labels count low 1, medium 2, high 3.  A product's score is the weighted mean of
its links' values, the weight being the link's percentage when known.  Three
policies differ in the weight of a missing percentage and in what an unlabelled
ingredient contributes:

========== ======================== ==================== =========================
policy     missing percentage       unlabelled link      nothing labelled
========== ======================== ==================== =========================
unit       1                        left out             no row
equal_share 1 / labelled links      left out             no row
neutral    1 / all links            counts 1.5           ``unclassified``
========== ======================== ==================== =========================

The roll-up is one ``groupBy(code)`` with partial aggregation; the per-product
link count of the share policies is a second aggregate of the same grouping, not
a window, so no product's links are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATING_METHOD = "weighted_ingredient_aggregation"
IMPACT_VALUE = {"low": 1, "medium": 2, "high": 3}
NEUTRAL_VALUE = 1.5
RATING_COLUMNS = ["code", "avg_score", "estimated_impact", "method"]


def impact_value(label: Column) -> Column:
    return (
        F.when(label == "low", F.lit(1)).when(label == "medium", F.lit(2)).when(label == "high", F.lit(3))
    ).cast("int")


def band(score: Column) -> Column:
    """Band a score (rounded to 9 decimals): below 1.5 low, below 2.5 medium, else high."""
    s = F.round(score, 9)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s < 1.5, F.lit("low")).when(
        s < 2.5, F.lit("medium")
    ).otherwise(F.lit("high"))


def scored_links(links: DataFrame, products: DataFrame, labels: DataFrame) -> DataFrame:
    """Links of products with ingredients joined to their labels (unlabelled links drop out).

    ``labels`` holds one row per labelled ingredient; adaptive execution broadcasts
    it when its measured size is small and otherwise splits the partitions of very
    common ingredients.
    """
    flagged = products.filter(F.col("has_ingredients")).select("code")
    return (
        links.join(labels.select("inci_name", "estimated_impact"), "inci_name")
        .join(flagged, "code", "left_semi")
        .select(
            "code",
            "inci_name",
            "percentage_estimated",
            "rank",
            "estimated_impact",
            impact_value(F.col("estimated_impact")).alias("impact_value"),
        )
    )


def weighted_score(per_product: DataFrame) -> DataFrame:
    """Score = vw / w, NULL for zero weight.

    A score beyond 1 or 3 by a rounding error only becomes 1 or 3; one farther off stays
    as it is, for :func:`leafscore.operators.quality.check_score_range` to report.
    """
    score = F.when(F.col("w") != 0, F.try_divide(F.col("vw"), F.col("w")))
    nearest = F.least(F.greatest(score, F.lit(1.0)), F.lit(3.0))
    score = F.when(F.abs(score - nearest) < 5e-10, nearest).otherwise(score)
    return per_product.withColumn("avg_score", score).withColumn("estimated_impact", band(F.col("avg_score")))


def product_impact(scored: DataFrame, by: Sequence[str] = ("code",)) -> DataFrame:
    """``unit`` policy: a missing percentage weighs 1.  One rating per value of ``by``."""
    w = F.coalesce(F.col("percentage_estimated"), F.lit(1.0))
    per = scored.groupBy(*by).agg(
        F.sum(F.col("impact_value") * w).alias("vw"), F.sum(w).alias("w")
    )
    return weighted_score(per).select(*by, "avg_score", "estimated_impact", F.lit(RATING_METHOD).alias("method"))


def product_impact_equal_share(scored: DataFrame) -> DataFrame:
    """``equal_share`` policy: a missing percentage weighs 1 / (labelled links of the product).

    Sums split into known and missing parts, so one pass gives
    sum(v*w) = sum_known(v*p) + sum_missing(v) / n and sum(w) = sum_known(p) + missing / n.
    """
    p = F.col("percentage_estimated")
    v = F.col("impact_value")
    per = scored.groupBy("code").agg(
        F.count("*").alias("n"),
        F.sum(F.when(p.isNotNull(), v * p)).alias("vp"),
        F.sum(p).alias("p"),
        F.sum(F.when(p.isNull(), v)).alias("vm"),
        F.count_if(p.isNull()).alias("m"),
    )
    vw = F.coalesce(F.col("vp"), F.lit(0.0)) + F.coalesce(F.col("vm"), F.lit(0)) / F.col("n")
    w = F.coalesce(F.col("p"), F.lit(0.0)) + F.col("m") / F.col("n")
    return weighted_score(per.withColumn("vw", vw).withColumn("w", w)).select(
        "code", "avg_score", "estimated_impact", F.lit(RATING_METHOD).alias("method")
    )


def product_impact_neutral(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``neutral`` policy over all links: unlabelled counts 1.5, missing weighs 1 / all links."""
    joined = links.join(labels.select("inci_name", "estimated_impact"), "inci_name", "left")
    p = F.col("percentage_estimated")
    v = F.coalesce(impact_value(F.col("estimated_impact")).cast("double"), F.lit(NEUTRAL_VALUE))
    per = joined.groupBy("code").agg(
        F.count("*").alias("n"),
        F.count("estimated_impact").alias("labelled"),
        F.sum(F.when(p.isNotNull(), v * p)).alias("vp"),
        F.sum(p).alias("p"),
        F.sum(F.when(p.isNull(), v)).alias("vm"),
        F.count_if(p.isNull()).alias("m"),
    )
    vw = F.coalesce(F.col("vp"), F.lit(0.0)) + F.coalesce(F.col("vm"), F.lit(0.0)) / F.col("n")
    w = F.coalesce(F.col("p"), F.lit(0.0)) + F.col("m") / F.col("n")
    rated = weighted_score(per.withColumn("vw", vw).withColumn("w", w))
    label = F.when(F.col("labelled") == 0, F.lit("unclassified")).otherwise(F.col("estimated_impact"))
    return rated.select("code", "avg_score", label.alias("estimated_impact"))


def rollup(scored_or_links: DataFrame, policy: str = "unit", labels: DataFrame | None = None) -> DataFrame:
    """Product ratings under ``policy`` (``unit``, ``equal_share`` or ``neutral``)."""
    if policy == "unit":
        return product_impact(scored_or_links)
    if policy == "equal_share":
        return product_impact_equal_share(scored_or_links)
    if policy == "neutral":
        if labels is None:
            raise ValueError("the neutral policy rates all links and needs the labels")
        return product_impact_neutral(scored_or_links, labels)
    raise ValueError(f"unknown rating policy {policy!r}")


def policy_disagreements(unit: DataFrame, equal_share: DataFrame, neutral: DataFrame) -> DataFrame:
    """Products whose label differs between the three policies (NULL equals only NULL)."""
    u = unit.select("code", F.col("estimated_impact").alias("unit_label"), F.col("avg_score").alias("unit_score"))
    e = equal_share.select(
        "code", F.col("estimated_impact").alias("equal_share_label"), F.col("avg_score").alias("equal_share_score")
    )
    n = neutral.select(
        "code", F.col("estimated_impact").alias("neutral_label"), F.col("avg_score").alias("neutral_score")
    )
    all3 = u.join(e, "code", "full").join(n, "code", "full")
    same = F.col("unit_label").eqNullSafe(F.col("equal_share_label")) & F.col("unit_label").eqNullSafe(
        F.col("neutral_label")
    )
    return all3.filter(~same).select(
        "code", "unit_label", "equal_share_label", "neutral_label", "unit_score", "equal_share_score", "neutral_score"
    )


def reformulation_candidates(scored: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated products with high-impact links and the weight share those links carry."""
    w = F.coalesce(F.col("percentage_estimated"), F.lit(1.0))
    high = F.col("estimated_impact") == "high"
    per = scored.groupBy("code").agg(
        F.count_if(high).alias("high_links"),
        F.count("*").alias("scored_links"),
        F.sum(F.when(high, w).otherwise(F.lit(0.0))).alias("hw"),
        F.sum(w).alias("w"),
    )
    share = F.when(F.col("w") != 0, F.try_divide(F.col("hw"), F.col("w")))
    return (
        per.filter(F.col("high_links") > 0)
        .join(ratings.select("code", "estimated_impact", "avg_score"), "code")
        .select("code", "estimated_impact", "avg_score", "high_links", "scored_links", share.alias("high_weight_share"))
    )


def rating_certainty(links: DataFrame, labels: DataFrame) -> DataFrame:
    """How far each product's rating can still move once its unlabelled ingredients are labelled.

    The lowest score counts every unlabelled ingredient as low, the highest as high.
    """
    joined = links.join(labels.select("inci_name", "estimated_impact"), "inci_name", "left")
    w = F.coalesce("percentage_estimated", F.lit(1.0))
    value = impact_value(F.col("estimated_impact"))
    per = joined.groupBy("code").agg(
        F.sum(w).alias("all"),
        F.sum(F.when(value.isNotNull(), w).otherwise(0.0)).alias("labelled"),
        F.sum(value * w).alias("now"),
        F.sum(F.coalesce(value, F.lit(1)) * w).alias("low"),
        F.sum(F.coalesce(value, F.lit(3)) * w).alias("high"),
    )

    def score(total: str, weight: str) -> Column:
        inside = F.least(F.greatest(F.try_divide(F.col(total), F.col(weight)), F.lit(1.0)), F.lit(3.0))
        return F.when((F.col(weight) != 0) & F.col(total).isNotNull(), inside)

    lowest, highest = score("low", "all"), score("high", "all")
    return per.select(
        "code",
        band(score("now", "labelled")).alias("estimated_impact"),
        F.try_divide("labelled", "all").alias("labelled_share"),
        lowest.alias("lowest_score"),
        highest.alias("highest_score"),
        band(lowest).alias("lowest_impact"),
        band(highest).alias("highest_impact"),
        F.coalesce(band(lowest) == band(highest), F.lit(False)).alias("settled"),
    )


def reformulation_impact(scored: DataFrame) -> DataFrame:
    """Per high-impact ingredient: how its products' ratings improve if it alone were low-impact."""
    w = F.coalesce("percentage_estimated", F.lit(1.0))
    product = Window.partitionBy("code")  # as long as one ingredient list
    sums = scored.withColumns(
        {
            "own": w,
            "vw": F.sum(F.col("impact_value") * w).over(product),
            "w": F.sum(w).over(product),
        }
    )
    links = weighted_score(sums.where(F.col("estimated_impact") == "high").drop("estimated_impact"))
    drop = F.try_divide(2 * F.col("own"), F.col("w"))
    new = F.greatest(F.col("avg_score") - drop, F.lit(1.0))
    links = links.withColumn("new_score", F.when(F.col("avg_score").isNotNull(), new))
    now, then = F.col("estimated_impact"), band(F.col("new_score"))
    return links.groupBy("inci_name").agg(
        F.count("*").alias("product_count"),
        F.count_if(impact_value(then) < impact_value(now)).alias("improved_count"),
        F.count_if((now == "high") & (then != "high")).alias("leaves_high_count"),
        F.avg(F.col("avg_score") - F.col("new_score")).alias("mean_drop"),
    )
