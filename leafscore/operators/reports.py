"""Reporting views, fact tables and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.functions.text import split_values
from leafscore.operators.impact import impact_value
from leafscore.operators.ranking import global_position

# The impact dimension: label, numeric score, sort order and description.
DIM_IMPACT = [
    ("high", 3, 1, "High CO2 impact"),
    ("medium", 2, 2, "Medium CO2 impact"),
    ("low", 1, 3, "Low CO2 impact"),
    ("unknown", 0, 4, "Not yet classified"),
]


def dim_impact(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        DIM_IMPACT, "impact_label string, impact_score int, sort_order int, description string"
    )


# The reporting views in SQL over stored tables; names in braces stand for the tables.
VIEWS_SQL = {
    "ingredients_co2": """
        SELECT i.inci_name,
               coalesce(e.estimated_impact, 'unknown') AS estimated_impact,
               coalesce(e.confidence_score, 0D) AS confidence_score,
               CASE e.estimated_impact WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 0 END AS impact_score,
               CASE WHEN e.confidence_score > 0.9 THEN 'High Trust'
                    WHEN e.confidence_score > 0.7 THEN 'Medium Trust'
                    WHEN e.confidence_score > 0 THEN 'Low Trust'
                    ELSE 'Unverified' END AS trust_level,
               coalesce(e.method, 'none') AS method,
               e.created_at AS recorded_at
        FROM {ingredients} i LEFT JOIN {ingredient_emissions} e ON i.inci_name = e.inci_name""",
    "products_co2": """
        SELECT p.code, p.product_name, p.brands, p.categories, p.countries, p.total_quantity, p.unit,
               coalesce(m.estimated_impact, 'unknown') AS estimated_impact,
               CASE m.estimated_impact WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 ELSE 0 END AS impact_score,
               CASE WHEN m.code IS NULL THEN 'none' ELSE m.method END AS method,
               m.updated_at AS recorded_at
        FROM {products} p LEFT JOIN {co2_metrics} m ON p.code = m.code""",
    "product_ingredients_bridge": "SELECT code, inci_name, percentage_estimated, rank FROM {product_ingredients}",
    "dim_impact": """
        SELECT * FROM VALUES ('high', 3, 1, 'High CO2 impact'), ('medium', 2, 2, 'Medium CO2 impact'),
                             ('low', 1, 3, 'Low CO2 impact'), ('unknown', 0, 4, 'Not yet classified')
        AS dim_impact(impact_label, impact_score, sort_order, description)""",
}


def trust_level(conf: Column) -> Column:
    """Trust bands of a stored confidence: > 0.9 high, > 0.7 medium, > 0 low, else unverified."""
    return (
        F.when(conf > 0.9, F.lit("High Trust"))
        .when(conf > 0.7, F.lit("Medium Trust"))
        .when(conf > 0, F.lit("Low Trust"))
        .otherwise(F.lit("Unverified"))
    )


def ingredients_co2(registry: DataFrame, labels: DataFrame) -> DataFrame:
    """Every registry ingredient with its label; unlabelled ones show unknown / 0 / none."""
    j = registry.select("inci_name").join(
        labels.select("inci_name", "estimated_impact", "confidence_score", "method", "created_at"), "inci_name", "left"
    )
    return j.select(
        "inci_name",
        F.coalesce("estimated_impact", F.lit("unknown")).alias("estimated_impact"),
        F.coalesce("confidence_score", F.lit(0.0)).alias("confidence_score"),
        F.coalesce(impact_value(F.col("estimated_impact")), F.lit(0)).alias("impact_score"),
        trust_level(F.col("confidence_score")).alias("trust_level"),
        F.coalesce("method", F.lit("none")).alias("method"),
        F.col("created_at").alias("recorded_at"),
    )


def products_co2(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every product with its rating; unrated (or NULL-label) products show unknown / 0."""
    r = ratings.select(
        "code",
        F.col("estimated_impact").alias("_label"),
        F.col("method").alias("_method"),
        F.col("updated_at").alias("_at"),
        F.lit(True).alias("_rated"),
    )
    j = products.join(r, "code", "left")
    return j.select(
        "code",
        "product_name",
        "brands",
        "categories",
        "countries",
        "total_quantity",
        "unit",
        F.coalesce("_label", F.lit("unknown")).alias("estimated_impact"),
        F.coalesce(impact_value(F.col("_label")), F.lit(0)).alias("impact_score"),
        F.when(F.col("_rated").isNull(), F.lit("none")).otherwise(F.col("_method")).alias("method"),
        F.col("_at").alias("recorded_at"),
    )


def product_ingredients_bridge(links: DataFrame) -> DataFrame:
    return links.select("code", "inci_name", "percentage_estimated", "rank")


def usage_counts(links: DataFrame) -> DataFrame:
    """Distinct products linked to each ingredient (pairs are unique, so rows count)."""
    return links.groupBy("inci_name").agg(F.count_distinct("code").alias("product_count"))


def fact_ingredients(ingredients_view: DataFrame, links: DataFrame) -> DataFrame:
    j = ingredients_view.join(usage_counts(links), "inci_name", "left")
    return j.select(
        "inci_name", "estimated_impact", "confidence_score", "impact_score", "trust_level", "method",
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
    )


def fact_products(products_view: DataFrame, ratings: DataFrame, products: DataFrame) -> DataFrame:
    j = products_view.join(ratings.select("code", "avg_score"), "code", "left").join(
        products.select("code", "has_ingredients"), "code", "left"
    )
    return j.select(
        "code", "product_name", "brands", "categories", "countries", "total_quantity", "unit",
        "estimated_impact", "impact_score", "method", "avg_score", "has_ingredients",
    )


def attribute_dimensions(products: DataFrame) -> DataFrame:
    """Bridge rows (attribute, value, code) of the brand and category dimensions."""
    brand = products.select(F.lit("brand").alias("attribute"), F.explode(split_values(F.col("brands"))).alias("value"), "code")
    cat = products.select(
        F.lit("category").alias("attribute"), F.explode(split_values(F.col("categories"))).alias("value"), "code"
    )
    return brand.unionByName(cat)


def brand_category_impact(products: DataFrame) -> DataFrame:
    """Ratings per pair of brand and category over the rows of ``fact_products`` with ingredients.

    A product counts once in every pair of its brands and categories.
    """
    pairs = (
        products.where("has_ingredients")
        .withColumn("brand", F.explode(F.array_distinct(split_values(F.col("brands")))))
        .withColumn("category", F.explode(F.array_distinct(split_values(F.col("categories")))))
    )

    def percent(label: str) -> Column:
        share = 100 * F.count_if(F.col("estimated_impact") == label) / F.count("*")
        return share.alias(f"pct_{label}")

    return pairs.groupBy("brand", "category").agg(
        F.count("*").alias("product_count"),
        F.avg("avg_score").alias("mean_score"),
        *map(percent, ("high", "medium", "low")),
    )


def with_dimension_id(bridge: DataFrame) -> DataFrame:
    """Bridge rows with ``dim_id``, an id that depends on attribute and value alone."""
    return bridge.withColumn("dim_id", F.xxhash64(F.lit("dim"), "attribute", "value"))


def executive_kpis(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Products analysed, mean weighted score and percent rated high."""
    p = products.agg(F.count_if(F.col("has_ingredients")).alias("products_analyzed"))
    r = ratings.agg(
        F.avg("avg_score").alias("mean_score"), F.count_if(F.col("estimated_impact") == "high").alias("n_high")
    )
    # Two one-row aggregates side by side: union them and fold to one row.
    both = p.select("products_analyzed", F.lit(None).cast("double").alias("mean_score"), F.lit(None).cast("bigint").alias("n_high")).unionByName(
        r.select(F.lit(None).cast("bigint").alias("products_analyzed"), "mean_score", "n_high")
    )
    one = both.agg(
        F.max("products_analyzed").alias("products_analyzed"), F.max("mean_score").alias("mean_score"), F.max("n_high").alias("n_high")
    )
    pct = F.when(F.col("products_analyzed") > 0, F.lit(100.0) * F.col("n_high") / F.col("products_analyzed"))
    return one.select("products_analyzed", "mean_score", pct.alias("pct_high"))


def impact_distribution(spark: SparkSession, products_view: DataFrame) -> DataFrame:
    """Product count and share per impact label (all four labels, zeros included)."""
    counts = products_view.groupBy(F.col("estimated_impact").alias("impact_label")).agg(
        F.count("*").alias("product_count")
    )
    total = products_view.agg(F.count("*").alias("total"))
    dim = dim_impact(spark).select("impact_label", "sort_order")
    j = dim.join(counts, "impact_label", "left")
    # The dimension has four rows, so the window over it is tiny.
    from pyspark.sql import Window

    n = F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint")
    all_n = F.sum(n).over(Window.partitionBy(F.lit(1)))
    out = j.select("impact_label", "sort_order", n.alias("product_count"))
    return out.withColumn("share", F.when(all_n > 0, F.col("product_count") / all_n)).orderBy("sort_order")


def impact_by_dimension(products: DataFrame, ratings: DataFrame, products_view: DataFrame) -> DataFrame:
    """Count, mean score and label shares per brand, category, country and impact level."""
    base = (
        products.filter(F.col("has_ingredients"))
        .select("code", "brands", "categories", "countries")
        .join(ratings.select("code", "avg_score", F.col("estimated_impact").alias("label")), "code", "left")
        .join(products_view.select("code", F.col("estimated_impact").alias("view_label")), "code", "left")
    )
    def tagged(dim: str, col: str) -> Column:
        return F.transform(
            split_values(F.col(col)), lambda v: F.struct(F.lit(dim).alias("dimension"), v.alias("value"))
        )

    values = F.array(
        *[tagged(d, c) for d, c in (("brand", "brands"), ("category", "categories"), ("country", "countries"))],
        F.array(F.struct(F.lit("impact").alias("dimension"), F.col("view_label").alias("value"))),
    )
    flat = F.flatten(F.transform(values, lambda a: F.coalesce(a, F.array().cast("array<struct<dimension:string,value:string>>"))))
    rows = base.select(F.explode(flat).alias("d"), "avg_score", "label").select("d.dimension", "d.value", "avg_score", "label")
    agg = rows.groupBy("dimension", "value").agg(
        F.count("*").alias("product_count"),
        F.avg("avg_score").alias("mean_score"),
        F.count_if(F.col("label") == "high").alias("h"),
        F.count_if(F.col("label") == "medium").alias("m"),
        F.count_if(F.col("label") == "low").alias("l"),
    )
    def pct(c: str) -> Column:
        return F.lit(100.0) * F.col(c) / F.col("product_count")

    return agg.select(
        "dimension", "value", "product_count", "mean_score",
        pct("h").alias("pct_high"), pct("m").alias("pct_medium"), pct("l").alias("pct_low"),
    )


def confidence_calibration(labels: DataFrame, links: DataFrame) -> DataFrame:
    j = labels.select("inci_name", "estimated_impact", "confidence_score").join(usage_counts(links), "inci_name", "left")
    return j.select(
        "inci_name", "estimated_impact", "confidence_score",
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
    )


def confidence_histogram(spark: SparkSession, predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Prediction counts over ``bins`` equal bins of [0, 1]; 1.0 falls in the last bin."""
    b = F.least(F.floor(F.col("confidence_score") * bins) + 1, F.lit(bins)).cast("int")
    counts = predictions.select(b.alias("bin")).groupBy("bin").agg(F.count("*").alias("ingredient_count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.coalesce("ingredient_count", F.lit(0)).cast("bigint").alias("ingredient_count"),
    )


def classification_coverage(ingredients_view: DataFrame) -> DataFrame:
    agg = ingredients_view.agg(
        F.count("*").alias("total_ingredients"), F.count_if(F.col("estimated_impact") != "unknown").alias("labelled")
    )
    cov = F.when(F.col("total_ingredients") > 0, F.lit(100.0) * F.col("labelled") / F.col("total_ingredients"))
    return agg.select("total_ingredients", "labelled", cov.alias("coverage_pct"))


def product_drill_through(bridge: DataFrame, products: DataFrame, ingredients_view: DataFrame) -> DataFrame:
    j = bridge.join(products.select("code", "product_name"), "code", "left").join(
        ingredients_view.select("inci_name", F.col("estimated_impact").alias("ingredient_impact"), "confidence_score"),
        "inci_name",
        "left",
    )
    impact = F.coalesce("ingredient_impact", F.lit("unknown"))
    return j.select(
        "code", "product_name", "inci_name", "percentage_estimated", "rank",
        impact.alias("ingredient_impact"),
        F.coalesce("confidence_score", F.lit(0.0)).alias("confidence_score"),
        (impact == "high").alias("reformulate"),
    )


def top_brands(products: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the lowest and the k with the highest mean product score."""
    rated = ratings.filter(F.col("avg_score").isNotNull()).select("code", "avg_score")
    per = (
        products.select("code", F.explode(split_values(F.col("brands"))).alias("brand"))
        .join(rated, "code")
        .groupBy("brand")
        .agg(F.avg("avg_score").alias("mean_score"), F.count("*").alias("product_count"))
    )
    from pyspark.sql import Window

    low = per.orderBy(F.col("mean_score").asc(), F.col("brand").asc()).limit(k)
    high = per.orderBy(F.col("mean_score").desc(), F.col("brand").asc()).limit(k)
    wl = Window.orderBy(F.col("mean_score").asc(), F.col("brand").asc())
    wh = Window.orderBy(F.col("mean_score").desc(), F.col("brand").asc())
    # Each list holds at most k rows, so numbering it in one partition is cheap.
    return low.select(F.lit("lowest").alias("direction"), F.row_number().over(wl).alias("position"), "brand", "mean_score", "product_count").unionByName(
        high.select(F.lit("highest").alias("direction"), F.row_number().over(wh).alias("position"), "brand", "mean_score", "product_count")
    )


def high_impact_ingredients(labels: DataFrame, links: DataFrame, k: int | None = None) -> DataFrame:
    """High-impact ingredients ranked by products using them (ties by name)."""
    high = labels.filter(F.col("estimated_impact") == "high").select("inci_name", "confidence_score")
    j = high.join(usage_counts(links), "inci_name", "left").select(
        "inci_name", F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"), "confidence_score"
    )
    order = [F.col("product_count").desc(), F.col("inci_name").asc()]
    if k is not None:
        j = j.orderBy(*order).limit(k)
    ranked = global_position(j, order, "position")
    return ranked.select("position", "inci_name", "product_count", "confidence_score")


def review_sample(products: DataFrame, ratings: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` high-impact products.

    Each product gets a pseudo-random key from a hash of (seed, code); the ``n``
    smallest keys form the sample, which is a top-k and never sorts the whole set.
    """
    pop = ratings.filter(F.col("estimated_impact") == "high").select("code", "avg_score")
    key = F.xxhash64(F.lit(seed), F.col("code"))
    picked = pop.withColumn("_k", key).orderBy("_k", "code").limit(n)
    return picked.join(products.select("code", "product_name"), "code", "left").select("code", "product_name", "avg_score")


def stage_progress(spark: SparkSession, raw: DataFrame, products: DataFrame, labels: DataFrame, ratings: DataFrame) -> DataFrame:
    stages = [
        ("Raw Products", raw),
        ("Parsed Products", products),
        ("Classified Ingredients", labels),
        ("Product Metrics", ratings),
    ]
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("stage"), "row_count") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
