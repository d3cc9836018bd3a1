"""The commands of the rating workflow, each writing its tables to a store folder.

``ingest`` appends unseen product codes from export feeds to the raw store,
``parse`` turns stored raw rows into products, the ingredient registry and links,
``classify`` scores pending ingredients, stores predictions and labels and
replaces the product ratings.  Every command is safe to rerun: inserts are
anti-joins on the table key, so a rerun (or a resumed run after a failure) adds
only what is missing and never changes a stored row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafscore.functions import jsonval as J
from leafscore.operators import classify as C
from leafscore.operators import history as H
from leafscore.operators import impact as I
from leafscore.operators import ingest as N
from leafscore.operators import ingredients as G
from leafscore.operators import merging as M
from leafscore.operators import quality as Q
from leafscore.operators import reports as R
from leafscore.plans.model import FootprintModel
from leafscore.sources import exports as E
from leafscore.sources import feed as S
from leafscore.sources.store import TableStore
from leafscore.sources.tables import RAW_PRODUCTS, deal_out

PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("raw_product_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity_text", T.StringType()),
        T.StructField("total_quantity", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("brands", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("countries", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
INGREDIENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("inci_name", T.StringType()),
        T.StructField("mention_count", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
LINKS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("ingredient_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("inci_name", T.StringType()),
        T.StructField("percentage_estimated", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
SCORES = T.StructType(
    [
        T.StructField("ingredient_id", T.LongType()),
        T.StructField("inci_name", T.StringType()),
        T.StructField("estimated_impact", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
RATINGS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("estimated_impact", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


class FootprintStore(TableStore):
    """The curated tables of one deployment.

    ``base_raw`` is an existing raw store that this store extends (read only);
    rows ingested here are appended to the store's own ``raw_products`` table.
    """

    def __init__(self, spark: SparkSession, root: str, base_raw: DataFrame | None = None):
        super().__init__(spark, root)
        self.base_raw = base_raw

    def raw(self) -> DataFrame:
        own = self.read("raw_products", RAW_PRODUCTS)
        if self.base_raw is None:
            return own
        return self.base_raw.select(*RAW_PRODUCTS.fieldNames()).unionByName(own)

    def products(self) -> DataFrame:
        return self.read("products", PRODUCTS)

    def registry(self) -> DataFrame:
        return self.read("ingredients", INGREDIENTS)

    def links(self) -> DataFrame:
        return self.read("product_ingredients", LINKS)

    def scores(self) -> DataFrame:
        return self.read("ingredient_scores", SCORES)

    def labels(self) -> DataFrame:
        return self.read("ingredient_emissions", SCORES)

    def ratings(self) -> DataFrame:
        return self.read("co2_metrics", RATINGS)

    def flagged_products(self) -> DataFrame:
        """Products with ``has_ingredients``, derived from the stored links on read.

        Deriving the flag from the links means no crash between writing links and
        updating products can leave a stale flag, and a flag never goes back to
        false since links are never removed.
        """
        linked = self.links().select("code").distinct().withColumn("_linked", F.lit(True))
        return self.products().join(linked, "code", "left").withColumn(
            "has_ingredients", F.coalesce(F.col("_linked"), F.lit(False))
        ).drop("_linked")


def _ts(run_time: dt.datetime):
    return F.lit(run_time).cast("timestamp_ntz")


def _last_id(table: DataFrame) -> int:
    return table.agg(F.max("id")).first()[0] or 0


def store_raw(store: FootprintStore, fresh: DataFrame, run_time: dt.datetime, *keep: str) -> DataFrame:
    """Append new codes to the raw store in arrival order, so that ids tell which rows are older."""
    rows = fresh.select(
        "arrival", "source", "product_code", F.col("record").alias("raw_json"), _ts(run_time).alias("ingested_at"), *keep
    )
    return store.append_new("raw_products", rows, ["product_code"], number="arrival", after=_last_id(store.raw()))


# -- ingest ----------------------------------------------------------------


def parse_lines(spark: SparkSession, lines: DataFrame, workspace: str) -> DataFrame:
    """Classify feed lines once and keep the result in the workspace."""
    path = f"{workspace}/classified_lines"
    classified = S.classify_lines(deal_out(lines))
    # Object records travel on as their parsed value; only lines that can go to
    # quarantine keep their raw text, so the copy does not hold every payload twice.
    keep_text = (F.col("kind") != "record") | ~J.is_object(F.col("v"))
    rows = classified.withColumn("line", F.when(keep_text, F.col("line"))).withColumn("row", F.monotonically_increasing_id())
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def report_lines(store: FootprintStore, classified: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Quarantine rejected lines with their reason; store and return the per-file load report."""
    store.append_new("quarantine", S.rejected_lines(classified), ["line_id"])
    return store.overwrite(f"load_reports/{run_time:%Y%m%dT%H%M%S}", S.load_report(classified))


def ingest_lines(store: FootprintStore, lines: DataFrame, workspace: str, run_time: dt.datetime) -> dict[str, DataFrame]:
    """Ingest JSON-lines export lines into the store.

    The lines are parsed once and kept in the workspace; from that copy the run
    appends the winning record of every unseen code to ``raw_products``,
    quarantines malformed and non-object lines, writes the per-file load report
    and returns the per-file summary (records, errors, attempted, inserted), the rows
    added and the parsed lines.
    """
    classified = parse_lines(store.spark, lines, workspace)
    winners = N.first_per_code(N.feed_attempts(classified), ["source", "line_id", "record"])
    fresh = N.new_codes(winners, store.raw())
    # Raw rows keep the line they came from, so each run can report per file.
    fresh = fresh.select("*", "arrival.feed_file", "arrival.received_at")
    staged = store_raw(store, fresh, run_time, "feed_file", "line_id", "received_at")
    report_lines(store, classified, run_time)
    inserted = staged.groupBy("feed_file").agg(F.count("*").alias("inserted"))
    summary = N.attempt_counts(classified).join(inserted, "feed_file", "left").select(
        "feed_file",
        "records",
        "errors",
        "attempted",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
    )
    return {"summary": summary, "inserted": staged, "lines": classified}


def parse_documents(spark: SparkSession, docs: DataFrame, workspace: str) -> DataFrame:
    """Cut documents into records once and keep these in the workspace."""
    path = f"{workspace}/document_records"
    records = S.document_records(docs)
    # Only a record without a parsed value needs its text.
    records = records.withColumn("text", F.when(F.col("v").isNull(), F.col("text")))
    records.withColumn("row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_documents(store: FootprintStore, docs: DataFrame, workspace: str, run_time: dt.datetime) -> dict[str, DataFrame]:
    """Ingest whole-file JSON documents; the first record per unseen code wins."""
    records = parse_documents(store.spark, docs, workspace)
    attempts = N.qualifying(records, ["received_at", "feed_file", "position", "doc_id"])
    winners = N.first_per_code(attempts, ["source", "record"])
    stored = store_raw(store, N.new_codes(winners, store.raw()), run_time)
    staged = stored.select("product_code", "source", F.col("raw_json").alias("record"))
    failed = store.append_new("failed_documents", S.failed_documents(docs), ["doc_id"])
    return {"inserted": staged, "failed": failed}


def ingest_files(store: FootprintStore, path: str, source: str, workspace: str, run_time: dt.datetime) -> DataFrame:
    """Ingest a folder of export files into the store; return the rows added.

    JSON-lines files come first, then documents, each in order of their names.  The
    load reports count records and errors per file; rejected lines and documents are kept.
    """
    E.check_formats(store.spark, path)
    lines = parse_lines(store.spark, E.read_lines(store.spark, path, source, run_time), workspace)
    docs = E.read_documents(store.spark, path, source, run_time)
    records = lines.filter(F.col("kind") == "record").withColumn("position", F.col("line_no"))
    columns = ["feed_file", "path", "source", "v", "product_code"]
    records = records.select(*columns, "position", F.lit(None).cast("string").alias("text"), "row", F.lit(0).alias("turn"))
    # Rows of lines have even numbers, those of documents odd ones.
    records = records.withColumn("row", F.col("row") * 2).unionByName(
        parse_documents(store.spark, docs, workspace).select(
            *columns, F.col("position").cast("long").alias("position"), "text", (F.col("row") * 2 + 1).alias("row"), F.lit(1).alias("turn")
        )
    )
    attempts = N.qualifying(records, ["turn", "feed_file", "path", "position"])
    fresh = N.new_codes(N.first_per_code(attempts, ["source", "record"]), store.raw())
    fresh = fresh.select("*", "arrival.feed_file", "arrival.position")
    added = store_raw(store, fresh, run_time, "feed_file", "position")
    report_lines(store, lines, run_time)
    store.append_new("failed_documents", S.failed_documents(docs), ["doc_id"])
    store.overwrite(f"document_reports/{run_time:%Y%m%dT%H%M%S}", S.document_report(docs))
    return added


# -- parse -------------------------------------------------------------------


def store_ingredients(store: FootprintStore, model: FootprintModel) -> DataFrame:
    """Append the names that are not registered yet; return those rows."""
    registry = model.registry.select(
        F.col("inci_name").alias("place"), "inci_name", "mention_count", model.now.alias("created_at")
    )
    return store.append_new("ingredients", registry, ["inci_name"], number="place", after=_last_id(store.registry()))


def with_ingredient_id(store: FootprintStore, rows: DataFrame) -> DataFrame:
    """``rows`` whose ``inci_name`` is registered, with its ``ingredient_id``."""
    return rows.join(store.registry().select(F.col("id").alias("ingredient_id"), "inci_name"), "inci_name")


def store_links(store: FootprintStore, model: FootprintModel) -> DataFrame:
    """Register new names and append the pairs that are not linked yet; return the pairs."""
    store_ingredients(store, model)
    links = with_ingredient_id(store, G.link_rows(model.parsed, "raw_id")).select(
        F.col("raw_id").alias("product_id"),
        "ingredient_id",
        "code",
        "inci_name",
        "percentage_estimated",
        F.col("rank").cast("int").alias("rank"),
    )
    return store.append_new("product_ingredients", links, ["code", "inci_name"])


def store_products(store: FootprintStore, model: FootprintModel) -> DataFrame:
    """Append the products that are not stored yet; return those rows.

    A product has the id of its raw row.
    """
    products = model.products.select(
        F.col("raw_id").alias("id"),
        F.col("raw_id").alias("raw_product_id"),
        "code",
        "source",
        "product_name",
        "quantity_text",
        "total_quantity",
        "unit",
        "brands",
        "categories",
        "countries",
        model.now.alias("created_at"),
    )
    return store.append_new("products", products, ["source", "code"])


def store_dimensions(store: FootprintStore, products: DataFrame) -> DataFrame:
    """Replace the brand and category dimensions and their bridge to products; return the bridge."""
    bridge = store.overwrite("product_attributes", R.with_dimension_id(R.attribute_dimensions(products)))
    for attribute in ("brand", "category"):
        values = bridge.filter(F.col("attribute") == attribute).select("dim_id", "value").distinct()
        store.overwrite(f"{attribute}_dimension", values)
    return bridge


def parse(store: FootprintStore, workspace: str, run_time: dt.datetime, raw: DataFrame | None = None) -> DataFrame:
    """Parse stored raw rows into products, registry and links; return flagged products.

    Links are written before products, and the flag is derived from the links on
    read, so a stop part-way through leaves nothing inconsistent: the rerun adds
    the missing rows.  Once all three tables are written the raw rows are marked as
    parsed, and marked rows are left out before any text rule runs.  A stored product
    is no such mark, as :func:`store_products` writes products without their links.
    """
    raw = raw if raw is not None else store.raw()
    key = ["source", "product_code"]
    done = store.read("parsed_rows", raw.select(*key).schema)
    waiting = raw.join(done, key, "left_anti").select(*raw.columns)
    store_parsed(store, FootprintModel(store.spark, waiting, workspace=workspace, run_time=run_time))
    return store.flagged_products()


def store_parsed(store: FootprintStore, model: FootprintModel) -> None:
    """Write the links, names and products of the model's raw rows, then mark these rows as parsed."""
    store_links(store, model)
    store_products(store, model)
    key = ["source", "product_code"]
    store.append_new("parsed_rows", model.raw.select(*key).dropna().distinct(), key)


# -- classify ----------------------------------------------------------------


def classify(
    store: FootprintStore,
    logits: DataFrame,
    run_time: dt.datetime,
    template: str = "database",
    threshold: float = C.DEFAULT_THRESHOLD,
    use_threshold: bool = True,
) -> DataFrame:
    """Score pending ingredients, store predictions and labels, replace all ratings.

    Pending names are registry names without a stored prediction.  Their
    predictions come from the scorer output ``logits`` (see
    :mod:`leafscore.operators.inference`); a name without a usable scoring stays
    pending.  Every prediction is stored; those reaching the threshold become
    labels.  Ratings are recomputed for every product even when nothing was
    pending, and replace the ratings table.
    """
    now = _ts(run_time)
    registry = store.registry()
    pending = registry.select("inci_name", F.col("id").alias("ingredient_id")).join(store.scores().select("inci_name"), "inci_name", "left_anti")
    predictions = C.classify_ingredients(logits).filter(F.col("template") == template)
    new_scores = predictions.join(pending, predictions["ingredient_name"] == pending["inci_name"]).select(
        "ingredient_id",
        "inci_name",
        "estimated_impact",
        "confidence_score",
        "method",
        now.alias("created_at"),
    )
    store.append_new("ingredient_scores", new_scores, ["inci_name"])
    # From all stored scores, so that a run stopped before this point is made good.
    stored = store.scores()
    kept = stored.filter(F.col("confidence_score") >= threshold) if use_threshold else stored
    store.append_new("ingredient_emissions", kept, ["inci_name"])
    return rate(store, run_time)


def rate(store: FootprintStore, run_time: dt.datetime) -> DataFrame:
    """Recompute every product rating from stored links and labels; replace the table."""
    scored = I.scored_links(store.links(), store.flagged_products(), store.labels())
    ratings = I.product_impact(scored).withColumn("updated_at", _ts(run_time))
    return store.overwrite("co2_metrics", ratings)


def append_emissions(store: FootprintStore, labels: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Append labels for registered ingredients not labelled yet; stored labels never change."""
    rows = with_ingredient_id(store, labels).select(
        "ingredient_id",
        "inci_name",
        "estimated_impact",
        "confidence_score",
        "method",
        _ts(run_time).alias("created_at"),
    )
    store.append_new("ingredient_emissions", rows, ["inci_name"])
    return store.labels()


def replace_emissions(store: FootprintStore, labels: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Replace the label table with the ``labels`` of registered ingredients; an empty input leaves it empty."""
    rows = with_ingredient_id(store, labels).select(
        "ingredient_id",
        "inci_name",
        "estimated_impact",
        "confidence_score",
        "method",
        _ts(run_time).alias("created_at"),
    )
    store.overwrite("ingredient_emissions", rows)
    return store.labels()


def merge_variants(store: FootprintStore, model: FootprintModel) -> DataFrame:
    """Merge spelling variants; store the name map, merged registry and links; return the ratings."""
    names = store.overwrite("ingredient_name_map", M.merged_names(model.registry))
    store.overwrite("merged_ingredients", M.merged_registry(model.registry, names))
    links = store.overwrite("merged_product_ingredients", M.merged_links(model.mentions, names))
    return M.rate_merged(links, M.merged_labels(model.labels, names))


def add_run_ratings(store: FootprintStore, links: DataFrame, run_scores: DataFrame) -> DataFrame:
    """Rate products under every scoring run not in the history yet; return the whole history."""
    ratings = H.run_ratings(links, H.run_labels(run_scores))
    store.append_new("rating_history", ratings, ["run_at"])
    return H.rating_changes(store.read("rating_history", ratings.schema))


# -- publish -----------------------------------------------------------------


def publish_star_schema(store: FootprintStore, model: FootprintModel) -> DataFrame:
    """Replace the published facts, dimensions and bridges; the brand-by-category report on them."""
    ratings = model.ratings
    facts = R.fact_products(R.products_co2(model.products, ratings), ratings, model.products)
    published = store.overwrite("fact_products", facts)
    ingredients = R.ingredients_co2(model.registry, model.labels)
    store.overwrite("fact_ingredients", R.fact_ingredients(ingredients, model.links))
    store.overwrite("product_ingredients_bridge", R.product_ingredients_bridge(model.links))
    store.overwrite("impact_dimension", R.dim_impact(store.spark))
    store_dimensions(store, published)
    return R.brand_category_impact(published)


# -- inspect -----------------------------------------------------------------


def _metric_rows(section: str, profile: DataFrame, formats: dict[str, str] | None = None) -> DataFrame:
    """Unpivot a one-row profile into (section, metric, value text); NULL values are absent."""
    formats = formats or {}
    cols = []
    for name, dtype in profile.dtypes:
        c = F.col(name)
        if dtype.startswith("timestamp"):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            text = c.cast("string")
        cols.append(F.struct(F.lit(name).alias("metric"), text.alias("value")))
    return (
        profile.select(F.explode(F.array(*cols)).alias("m"))
        .select(F.lit(section).alias("section"), "m.metric", "m.value")
        .filter(F.col("value").isNotNull())
    )


def inspection_report(raw: DataFrame, products: DataFrame, registry: DataFrame, links: DataFrame) -> DataFrame:
    """The data-quality report as one long table (section, metric, value)."""
    dup = Q.duplicate_ingredients(registry)
    examples = dup.select(F.posexplode("examples").alias("i", "name")).select(
        F.lit("data_quality").alias("section"),
        F.concat(F.lit("example_"), (F.col("i") + 1).cast("string")).alias("metric"),
        F.col("name").alias("value"),
    )
    parts = [
        _metric_rows("raw_products", Q.profile_raw(raw)),
        _metric_rows("products", Q.profile_products(products)),
        _metric_rows("ingredients", Q.profile_ingredients(registry)),
        _metric_rows("product_ingredients", Q.profile_links(links)),
        _metric_rows("data_quality", dup.select("duplicate_ingredients")),
        examples,
    ]
    return reduce(DataFrame.unionByName, parts)


def create_analytics_views(store: FootprintStore) -> DataFrame:
    """Create the four reporting views in the session's catalog; return each view's row count.

    The views read the tables of ``store`` whenever they are asked, in any session that uses
    the catalog, so they show what later runs add.
    """
    spark = store.spark
    tables = {name: f"parquet.`{store.path(name)}`" for name in ("ingredients", "ingredient_emissions", "products", "co2_metrics", "product_ingredients")}
    counts = []
    for name, query in R.VIEWS_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(**tables)}")
        counts.append(spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
