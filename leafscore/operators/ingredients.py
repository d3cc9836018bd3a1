"""Ingredient mentions, the ingredient registry and product-ingredient links.

Every product's mentions come from its own raw record, so they are computed as
arrays on the product row with higher-order functions: the choice between
structured and label-text mentions, the ranking and the first-mention-wins
de-duplication of links all stay inside one row and need no shuffle.  Only the
registry (distinct names over all products) groups across products; it is a
plain ``groupBy`` that Spark pre-aggregates per partition, so very common names
such as water do not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafscore.functions import jsonval as J
from leafscore.functions.text import (
    at_least_3,
    clean_name_text,
    ingredient_list_part,
    reason_after_cleaning,
    split_top_level,
    text_item,
)

TEXT_FIELDS = ["ingredients_text", "ingredients_text_xx", "ingredients_text_en"]
MENTIONS_TYPE = "array<struct<seq:int,name:string,percentage:double,rank:int,origin:string>>"


def _structured_elements(v: Column) -> Column:
    """Elements of the ``ingredients`` array with position, raw name, cleaning and decision.

    A non-array counts as empty; a non-object element keeps its position but has
    no raw name and gives no element.  Nested ingredient lists are not visited.
    Each step adds struct fields in its own ``transform`` so every value is
    computed once per element (lambdas get no common-subexpression elimination).
    """
    arr = J.json_array(J.field(v, "ingredients"))
    raw = F.transform(
        arr,
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("position"),
            J.field(e, "text").alias("text_v"),
            J.field(e, "id").alias("id_v"),
            J.field(e, "percent_estimate").alias("pct_v"),
            J.field(e, "rank").alias("rank_v"),
        ),
    )
    read = F.transform(
        raw,
        lambda x: F.struct(
            x["position"].alias("position"),
            F.coalesce(J.truthy_text(x["text_v"]), J.truthy_text(x["id_v"])).alias("raw_name"),
            J.number_in_range(x["pct_v"], 0.0, 100.0).alias("percentage"),
            F.when(x["rank_v"].isNull(), x["position"])
            .otherwise(F.try_variant_get(x["rank_v"], "$", "int"))
            .alias("rank"),
        ),
    )
    named = F.filter(read, lambda x: x["raw_name"].isNotNull())
    once = F.transform(named, lambda x: x.withField("_c1", clean_name_text(x["raw_name"])))
    cleaned = F.transform(once, lambda x: x.withField("cleaned", at_least_3(x["_c1"])))
    # A name that cleaning left as it was stays so.
    twice = F.transform(
        cleaned,
        lambda x: x.withField(
            "_c2",
            F.when(x["cleaned"] == x["raw_name"], x["cleaned"]).when(x["cleaned"].isNotNull(), clean_name_text(x["cleaned"])),
        ),
    )
    judged = F.transform(
        twice,
        lambda x: x.withField(
            "reason",
            F.when(x["cleaned"].isNull(), F.lit("too_short")).otherwise(reason_after_cleaning(at_least_3(x["_c2"]))),
        ),
    )
    return F.transform(judged, lambda x: x.dropFields("_c1", "_c2"))


def _label_text(v: Column) -> Column:
    """The first of the label-text fields that is a non-empty string."""
    picks = []
    for name in TEXT_FIELDS:
        f = J.field(v, name)
        s = F.try_variant_get(f, "$", "string")
        picks.append(F.when(J.is_string(f) & (s != ""), s))
    return F.coalesce(*picks)


def _text_names(text: Column) -> Column:
    """Valid ingredient names found in label text, in order (``text`` computed once)."""
    def long_enough(items: Column) -> Column:
        return F.filter(items, lambda x: F.length(x) >= 3)

    items = long_enough(F.transform(long_enough(split_top_level(ingredient_list_part(text))), text_item))
    staged = F.transform(items, lambda x: F.struct(x.alias("name"), clean_name_text(x).alias("c")))
    kept = F.filter(staged, lambda x: reason_after_cleaning(at_least_3(x["c"])).isNull())
    return F.transform(kept, lambda x: x["name"])


def with_mentions(products: DataFrame) -> DataFrame:
    """Add ``mentions``: array of (seq, name, percentage, rank, origin) per product.

    Structured mentions are used when at least one survives cleaning, otherwise
    the names found in label text (percentage NULL, rank = place in the list).
    Both arrays are staged with :func:`leafscore.functions.jsonval.with_value`, so they are
    computed once per product; the label text is parsed only for products without
    structured mentions.
    """
    v = F.col("v")
    staged = J.with_value(
        products.withColumn("_text", _label_text(v)),
        "_structured",
        F.transform(
            F.filter(_structured_elements(v), lambda x: x["reason"].isNull()),
            lambda x, i: F.struct(
                (i + 1).cast("int").alias("seq"),
                x["cleaned"].alias("name"),
                x["percentage"].alias("percentage"),
                x["rank"].alias("rank"),
                F.lit("structured").alias("origin"),
            ),
        ),
    )
    from_text = F.transform(
        _text_names(F.col("_text")),
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("seq"),
            x.alias("name"),
            F.lit(None).cast("double").alias("percentage"),
            (i + 1).cast("int").alias("rank"),
            F.lit("text").alias("origin"),
        ),
    )
    no_mentions = F.array().cast(MENTIONS_TYPE)
    s = F.col("_structured")
    mentions = F.when(F.size(s) > 0, s).otherwise(F.coalesce(from_text, no_mentions))
    return J.with_value(staged, "mentions", mentions).drop("_structured", "_text")


def with_links(products: DataFrame) -> DataFrame:
    """Add ``links``: one (name, percentage, rank, seq) per distinct name, first mention wins.

    Sorting the product's mentions by (name, seq) puts each name's first mention
    ahead of its repeats; keeping elements whose name differs from the previous
    element de-duplicates in O(n log n) per product.  The sorted array is staged: every
    element looks back at it, and it would otherwise be sorted, and the product's text
    parsed, once per element wherever a filter on ``links`` is pushed down.
    """
    staged = J.with_value(
        products,
        "_ordered",
        F.array_sort(
            F.transform(
                F.col("mentions"),
                lambda m: F.struct(
                    m["name"].alias("name"),
                    m["seq"].alias("seq"),
                    m["percentage"].alias("percentage"),
                    m["rank"].alias("rank"),
                ),
            )
        ),
    )
    o = F.col("_ordered")
    firsts = F.filter(o, lambda x, i: (i == 0) | (F.element_at(o, i)["name"] != x["name"]))
    return (
        J.with_value(staged, "links", firsts)
        .drop("_ordered")
        .withColumn("has_ingredients", F.size("links") > 0)
    )


def structured_elements(products: DataFrame) -> DataFrame:
    """One row per named structured element: code, position, raw_name, cleaned, reason,
    percentage, rank."""
    return products.select("code", F.explode(_structured_elements(F.col("v"))).alias("e")).select(
        "code",
        F.col("e.position").alias("position"),
        F.col("e.raw_name").alias("raw_name"),
        F.col("e.cleaned").alias("cleaned"),
        F.col("e.reason").alias("reason"),
        F.col("e.percentage").alias("percentage"),
        F.col("e.rank").alias("rank"),
    )


def clean_ingredient_names(products: DataFrame) -> DataFrame:
    return structured_elements(products).select("code", "position", "raw_name", "cleaned")


def filter_ingredients(products: DataFrame) -> DataFrame:
    """Every cleaned structured mention with its decision; rejects keep their reason."""
    return structured_elements(products).select(
        "code", "position", "cleaned", F.col("reason").isNull().alias("valid"), "reason"
    )


def explode_structured_ingredients(products: DataFrame) -> DataFrame:
    return (
        structured_elements(products)
        .filter(F.col("reason").isNull())
        .select("code", "position", F.col("cleaned").alias("name"), "percentage", "rank")
    )


def explode_text_ingredients(products: DataFrame) -> DataFrame:
    names = _text_names(F.col("_text"))
    staged = products.withColumn("_text", _label_text(F.col("v")))
    return staged.select("code", F.posexplode(names).alias("pos0", "name")).select(
        "code", (F.col("pos0") + 1).cast("int").alias("rank"), "name"
    )


def mention_rows(products_with_mentions: DataFrame) -> DataFrame:
    return products_with_mentions.select("code", F.explode("mentions").alias("m")).select(
        "code",
        F.col("m.seq").alias("seq"),
        F.col("m.name").alias("name"),
        F.col("m.percentage").alias("percentage"),
        F.col("m.rank").alias("rank"),
        F.col("m.origin").alias("origin"),
    )


def link_rows(products_with_links: DataFrame, *keep: str) -> DataFrame:
    """One row per product and ingredient, with the product columns ``keep``."""
    return products_with_links.select("code", *keep, F.explode("links").alias("l")).select(
        "code",
        *keep,
        F.col("l.name").alias("inci_name"),
        F.col("l.percentage").alias("percentage_estimated"),
        F.col("l.rank").alias("rank"),
    )


def build_ingredients(mentions: DataFrame) -> DataFrame:
    """The registry: one row per distinct mention name with its mention count."""
    return mentions.groupBy(F.col("name").alias("inci_name")).agg(F.count("*").alias("mention_count"))
