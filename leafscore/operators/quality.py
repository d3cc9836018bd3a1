"""Data-quality profiles, sanity checks and the constraint audit.

Profiles are single-row aggregates; checks return one row (check_name, checked,
violations, ratio, passed) so they can be unioned into one report and alerted on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafscore.functions.text import normalize_key
from leafscore.operators.ingredients import with_mentions
from leafscore.operators.products import product_name
from leafscore.sources.feed import classify_lines


def profile_raw(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count("*").alias("total_count"),
        F.count_distinct("source").alias("unique_sources"),
        F.min("ingested_at").alias("earliest_date"),
        F.max("ingested_at").alias("latest_date"),
    )


def profile_products(products: DataFrame) -> DataFrame:
    """Counts with and without ingredients, brand spread, missing brands, coverage in %."""
    agg = products.agg(
        F.count("*").alias("total_count"),
        F.count_if(F.col("has_ingredients")).alias("with_ingredients"),
        F.count_if(~F.col("has_ingredients")).alias("without_ingredients"),
        F.count_distinct("brands").alias("unique_brands"),
        F.count_if(F.col("brands").isNull() | (F.col("brands") == "")).alias("missing_brands"),
    )
    coverage = F.when(
        F.col("total_count") > 0, F.lit(100.0) * F.col("with_ingredients") / F.col("total_count")
    )
    return agg.withColumn("ingredients_coverage", coverage)


def profile_ingredients(registry: DataFrame) -> DataFrame:
    return registry.agg(
        F.count("*").alias("total_ingredients"), F.count_distinct("inci_name").alias("unique_ingredients")
    )


def profile_links(links: DataFrame) -> DataFrame:
    """Totals; ``avg_ingredients_per_product`` is the mean rank, kept for continuity with
    earlier reports, and ``mean_links_per_product`` is the true mean."""
    agg = links.agg(
        F.count("*").alias("total_relationships"),
        F.count("percentage_estimated").alias("with_percentage"),
        F.avg(F.col("rank").cast("double")).alias("avg_ingredients_per_product"),
        F.count_distinct("code").alias("_products"),
    )
    mean_links = F.when(F.col("_products") > 0, F.col("total_relationships") / F.col("_products"))
    return agg.select(
        "total_relationships",
        "with_percentage",
        "avg_ingredients_per_product",
        mean_links.alias("mean_links_per_product"),
    )


def duplicate_ingredients(registry: DataFrame, examples: int = 5) -> DataFrame:
    """Names stored more than once, with the first few (by code point) as examples.

    The examples come from a bounded top-k, so no group is ever collected whole.
    """
    dups = registry.groupBy("inci_name").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    counted = dups.select(F.lit(1).alias("dup"), F.lit(None).cast("struct<inci_name:string,n:bigint>").alias("ex"))
    top = dups.orderBy("inci_name").limit(examples)
    shown = top.select(F.lit(0).alias("dup"), F.struct("inci_name", "n").alias("ex"))
    report = counted.unionByName(shown).agg(
        F.sum("dup").alias("d"), F.array_sort(F.collect_list("ex")).alias("e")
    )
    return report.select(
        F.coalesce(F.col("d"), F.lit(0)).cast("bigint").alias("duplicate_ingredients"),
        F.transform("e", lambda x: x["inci_name"]).alias("examples"),
        F.transform("e", lambda x: x["n"]).alias("example_counts"),
    )


def field_completeness(products: DataFrame) -> DataFrame:
    return products.agg(
        F.count("product_name").alias("has_name"),
        F.count("brands").alias("has_brands"),
        F.count("categories").alias("has_categories"),
        F.count_if(F.col("has_ingredients")).alias("has_ingredients"),
    )


def source_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("source").agg(F.count("*").alias("record_count"))


def check_score_range(ratings: DataFrame) -> DataFrame:
    """Every non-NULL product score, rounded to 9 decimals, lies in [1, 3]."""
    scored = ratings.filter(F.col("avg_score").isNotNull())
    inside = F.round("avg_score", 9).between(1.0, 3.0)
    agg = scored.agg(F.count("*").alias("checked"), F.count_if(~inside).alias("violations"))
    ratio = F.when(F.col("checked") > 0, F.col("violations") / F.col("checked"))
    return agg.select(
        F.lit("score_range").alias("check_name"), "checked", "violations", ratio.alias("ratio"),
        (F.col("violations") == 0).alias("passed"),
    )


def check_low_confidence(predictions: DataFrame, threshold: float = 0.6, max_share: float = 0.2) -> DataFrame:
    """Under ``max_share`` of predictions (before the threshold) are below ``threshold``."""
    agg = predictions.agg(
        F.count("*").alias("checked"), F.count_if(F.col("confidence_score") < threshold).alias("violations")
    )
    ratio = F.when(F.col("checked") > 0, F.col("violations") / F.col("checked"))
    return agg.select(
        F.lit("low_confidence").alias("check_name"), "checked", "violations", ratio.alias("ratio"),
        F.coalesce(ratio < max_share, F.lit(True)).alias("passed"),
    )


def check_ingredient_coverage(products: DataFrame, min_share: float = 0.8) -> DataFrame:
    """At least ``min_share`` of products have an ingredient list."""
    agg = products.agg(
        F.count("*").alias("checked"), F.count_if(~F.col("has_ingredients")).alias("violations")
    )
    ratio = F.when(F.col("checked") > 0, (F.col("checked") - F.col("violations")) / F.col("checked"))
    return agg.select(
        F.lit("ingredient_coverage").alias("check_name"), "checked", "violations", ratio.alias("ratio"),
        F.coalesce(ratio >= min_share, F.lit(False)).alias("passed"),
    )


def source_quality_trend(lines: DataFrame, min_share: float = 0.8) -> DataFrame:
    """Malformed lines and ingredient coverage of each source's deliveries per month.

    Coverage is the share of named product records that list an ingredient; a month
    passes when it reaches ``min_share``.  Every delivered copy of a record counts.
    """
    v = F.col("v")
    rows = with_mentions(classify_lines(lines).where(F.col("kind") != "blank"))
    record = F.col("product_code").isNotNull()
    named = record & product_name(v).isNotNull()
    months = rows.groupBy("source", F.trunc("received_at", "month").alias("month")).agg(
        F.count_if(F.col("kind") == "error").alias("errors"),
        F.count_if(record).alias("records"),
        F.count_if(named).alias("named"),
        F.count_if(named & (F.size("mentions") > 0)).alias("with_ingredients"),
    )
    coverage = F.try_divide("with_ingredients", "named")
    return months.withColumn("coverage", coverage).withColumn("passed", F.col("coverage") >= min_share)


def variant_spellings(registry: DataFrame) -> DataFrame:
    """Registry names that coincide once lower-cased and stripped to letters and digits.

    Only keys shared by two or more distinct names are kept; such groups are
    spelling variants of one name, so collecting their names is bounded by the
    number of ways one ingredient is written.
    """
    names = registry.select("inci_name").distinct().withColumn("norm_key", normalize_key(F.col("inci_name")))
    return (
        names.groupBy("norm_key")
        .agg(
            F.min("inci_name").alias("canonical"),
            F.array_sort(F.collect_set("inci_name")).alias("names"),
            F.count("*").alias("name_count"),
        )
        .filter(F.col("name_count") >= 2)
    )


# ---------------------------------------------------------------------------
# Constraint audit
# ---------------------------------------------------------------------------


def _one_of(column: str, *allowed: str) -> Column:
    return F.coalesce(F.col(column).isin(*allowed), F.lit(False))


_IMPACT = ("low", "medium", "high")

# Rules that each row breaks or keeps on its own: (table, rule, condition of a row that breaks it).
ROW_RULES = [
    ("raw_products", "id_not_null", lambda: F.col("id").isNull()),
    ("raw_products", "source_not_null", lambda: F.col("source").isNull()),
    ("raw_products", "raw_json_not_null", lambda: F.col("raw_json").isNull()),
    ("products", "name_not_null", lambda: F.col("product_name").isNull()),
    ("products", "code_not_null", lambda: F.col("code").isNull()),
    ("products", "unit_allowed", lambda: F.col("unit").isNotNull() & ~_one_of("unit", "g", "ml", "l", "kg")),
    ("ingredients", "name_not_null", lambda: F.col("inci_name").isNull()),
    ("links", "percentage_range", lambda: ~F.coalesce(F.col("percentage_estimated").between(0.0, 100.0), F.lit(True))),
    ("labels", "impact_allowed", lambda: ~_one_of("estimated_impact", *_IMPACT)),
    ("ratings", "impact_allowed", lambda: F.col("estimated_impact").isNotNull() & ~_one_of("estimated_impact", *_IMPACT)),
]
# The keys that tables hold: (table, kind of key, columns).
KEYS = [
    ("raw_products", "id", ["id"]),
    ("raw_products", "code", ["product_code"]),
    ("products", "code", ["code"]),
    ("products", "source_code", ["source", "code"]),
    ("ingredients", "name", ["inci_name"]),
    ("links", "code", ["code"]),
    ("links", "name", ["inci_name"]),
    ("links", "pair", ["code", "inci_name"]),
    ("labels", "name", ["inci_name"]),
    ("ratings", "code", ["code"]),
]
# Keys that a table holds once at most: (table, rule, kind of key).
UNIQUE_RULES = [
    ("raw_products", "id_unique", "id"),
    ("raw_products", "product_code_unique", "code"),
    ("products", "source_code_unique", "source_code"),
    ("ingredients", "name_unique", "name"),
    ("links", "pair_unique", "pair"),
    ("labels", "ingredient_unique", "name"),
    ("ratings", "product_unique", "code"),
]
# Keys that another table must hold too: (table, rule, kind of key, other table).
REFERENCE_RULES = [
    ("products", "raw_row_exists", "code", "raw_products"),
    ("links", "product_exists", "code", "products"),
    ("links", "ingredient_exists", "name", "ingredients"),
    ("labels", "ingredient_exists", "name", "ingredients"),
    ("ratings", "product_exists", "code", "products"),
]


def _violations(rows: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One audit row for each (table, rule, count) from a single aggregate over ``rows``."""
    counts = rows.agg(*[F.coalesce(count, F.lit(0)).cast("bigint").alias(f"r{i}") for i, (_, _, count) in enumerate(rules)])
    named = [
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"))
        for i, (table, rule, _) in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*named)))


def constraint_audit(
    raw: DataFrame, products: DataFrame, registry: DataFrame, links: DataFrame, labels: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Violations of the store's not-null, unique, reference, enumeration and range rules.

    Each table is read twice whatever the number of rules: once for the rules of single
    rows, and once for its keys.  All keys of all tables are counted by one grouping, from
    which every uniqueness and reference rule follows; keys with a NULL part are exempt.
    """
    tables = {
        "raw_products": raw, "products": products, "ingredients": registry, "links": links, "labels": labels, "ratings": ratings
    }
    audits, keys = [], []
    for name, table in tables.items():
        audits.append(_violations(table, [(t, rule, F.count_if(broken())) for t, rule, broken in ROW_RULES if t == name]))
        held = [
            F.struct(F.lit(kind).alias("kind"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key"))
            for t, kind, columns in KEYS
            if t == name
        ]
        keys.append(table.select(F.inline(F.array(*held))).withColumn("holder", F.lit(name)))
    whole = reduce(DataFrame.unionByName, keys).where(~F.exists("key", lambda part: part.isNull()))
    counted = whole.groupBy("kind", "key").agg(*[F.count_if(F.col("holder") == name).alias(name) for name in tables])

    def rows_of(table: str, kind: str, broken: Column) -> Column:
        return F.sum(F.when((F.col("kind") == kind) & broken, F.col(table)))

    rules = [(t, rule, rows_of(t, kind, F.col(t) > 1)) for t, rule, kind in UNIQUE_RULES]
    rules += [(t, rule, rows_of(t, kind, F.col(other) == 0)) for t, rule, kind, other in REFERENCE_RULES]
    audit = reduce(DataFrame.unionByName, [*audits, _violations(counted, rules)])
    return audit.withColumn("passed", F.col("violations") == 0)


# DuckDB SQL over the input tables (as views named after them) stating what
# source_counts and profile_raw return; tests compare the jobs with it.
# Source sizes of the raw store.
SOURCE_COUNTS_SQL = """
SELECT source, COUNT(*) AS record_count
FROM raw_products
GROUP BY source
"""

# Profile of the raw store.
PROFILE_RAW_SQL = """
SELECT COUNT(*) AS total_count,
       COUNT(DISTINCT source) AS unique_sources,
       MIN(ingested_at) AS earliest_date,
       MAX(ingested_at) AS latest_date
FROM raw_products
"""
