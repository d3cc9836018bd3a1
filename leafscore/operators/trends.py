"""How brands develop: their products' ratings at the end of every month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafscore.functions.text import split_values


def brand_impact_trend(records: DataFrame) -> DataFrame:
    """Number, mean score and share of high-impact products per brand and month.

    ``records`` hold ``product_code``, ``month``, ``brands``, ``avg_score`` and
    ``estimated_impact``.  A record is in force from its month until the code's next one;
    one without a month is older than all others.  Months run from the first to the last
    in ``records``, and a brand has a row for each month in which it has a rated product.

    A record adds to its brands' totals once when it comes and once when it goes, so the
    work grows with the records and not with the months that they stay in force.
    """
    first, last = records.agg(F.min("month"), F.max("month")).first()
    first, after = F.lit(first).cast("date"), F.add_months(F.lit(last).cast("date"), 1)
    code = Window.partitionBy("product_code").orderBy(F.col("month").asc_nulls_first())  # a row per month at most
    spans = records.withColumn("until", F.lead("month").over(code)).where("avg_score is not null")
    # Exact decimals, so that what a record added is taken off again to the last digit.
    score = F.col("avg_score").cast("decimal(17,15)")
    high = F.coalesce(F.col("estimated_impact") == "high", F.lit(False)).cast("long")

    def event(month: str, sign: int) -> Column:
        return F.struct(
            F.coalesce(month, first if sign > 0 else after).alias("month"),
            F.lit(sign).cast("long").alias("products"), (score * sign).alias("score"), (high * sign).alias("high"),
        )

    branded = spans.withColumn("brand", F.explode(F.array_distinct(split_values(F.col("brands")))))
    events = branded.select("brand", F.inline(F.array(event("month", 1), event("until", -1))))
    totals = ["products", "score", "high"]
    changes = events.groupBy("brand", "month").agg(*[F.sum(c).alias(c) for c in totals])
    brand = Window.partitionBy("brand").orderBy("month")
    running = changes.select("brand", "month", F.lead("month").over(brand).alias("until"), *[F.sum(c).over(brand).alias(c) for c in totals])
    lasting = running.where("products > 0").withColumn(
        "month", F.explode(F.sequence("month", F.add_months("until", -1), F.expr("interval 1 month")))
    )
    rows = lasting.select(
        "brand", "month", F.col("products").alias("product_count"),
        (F.col("score").cast("double") / F.col("products")).alias("mean_score"),
        (100 * F.col("high") / F.col("products")).alias("pct_high"),
    )
    return rows.withColumn("previous_score", F.lag("mean_score").over(brand))
