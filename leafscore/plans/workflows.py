"""Whole commands as jobs of (spark, data_dir): ingest, parse, classify, file route.

Each job runs its command against a fresh store folder under the session's
checkpoint root (the store starts from the given raw table) and returns the
command's result.  The store path is also left on the returned DataFrame's
source files, so the written tables can be inspected after the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.operators import impact as I
from leafscore.operators import trends
from leafscore.operators.inference import zero_shot_inference as run_inference
from leafscore.operators.products import build_products as build_product_table
from leafscore.operators.quality import field_completeness as count_fields
from leafscore.plans import commands as K
from leafscore.plans import quality_log, revision
from leafscore.plans.jobs import model
from leafscore.session import configure, new_workspace
from leafscore.sources.csv_files import FIELD_COUNTS_CSV, read_csv, write_csv
from leafscore.sources.tables import load, table_path

PARSED_PRODUCT_COLUMNS = [
    "code", "source", "product_name", "quantity_text", "total_quantity", "unit",
    "brands", "categories", "countries", "has_ingredients",
]


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _store(spark: SparkSession, data_dir: str, label: str) -> tuple[K.FootprintStore, str]:
    configure(spark)
    root = new_workspace(spark, label)
    return K.FootprintStore(spark, f"{root}/store", load(spark, data_dir, "raw_products")), f"{root}/work"


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every export line; per-file records, errors, attempted and inserted."""
    store, work = _store(spark, data_dir, "ingest")
    return K.ingest_lines(store, load(spark, data_dir, "feed_lines"), work, _now())["summary"]


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest whole-file documents; the newly stored rows."""
    store, work = _store(spark, data_dir, "documents")
    out = K.ingest_documents(store, load(spark, data_dir, "feed_documents"), work, _now())
    return out["inserted"].select("product_code", "source", "record")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected export lines; per-file counts and first error lines."""
    store, work = _store(spark, data_dir, "load-report")
    return K.report_lines(store, K.parse_lines(spark, load(spark, data_dir, "feed_lines"), work), _now())


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every export line; the rows added to the raw store."""
    store, work = _store(spark, data_dir, "ingest-raw")
    added = K.ingest_lines(store, load(spark, data_dir, "feed_lines"), work, _now())["inserted"]
    return added.select("product_code", "source", "line_id", F.col("raw_json").alias("record"))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen products to the product table; the rows added."""
    store, _ = _store(spark, data_dir, "products")
    return K.store_products(store, model(spark, data_dir, shared=False)).select(*PARSED_PRODUCT_COLUMNS[:-1])


def build_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen names to the ingredient registry; the rows added."""
    store, _ = _store(spark, data_dir, "registry")
    return K.store_ingredients(store, model(spark, data_dir, shared=False)).select("inci_name", "mention_count")


def build_product_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen product-ingredient pairs to the links; the rows added."""
    store, _ = _store(spark, data_dir, "links")
    added = K.store_links(store, model(spark, data_dir))
    return added.select("code", "inci_name", "percentage_estimated", "rank")


def attribute_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the brand and category dimensions and their bridge; the bridge rows."""
    store, _ = _store(spark, data_dir, "dimensions")
    return K.store_dimensions(store, build_product_table(store.raw())).select("attribute", "value", "code")


def product_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every product and replace the ratings table; the table afterwards."""
    store, _ = _store(spark, data_dir, "ratings")
    return store.overwrite("co2_metrics", model(spark, data_dir).ratings).select(*I.RATING_COLUMNS)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the field-count CSV file; its one row read back."""
    path = f"{new_workspace(spark, 'field-counts')}/data_field_counts"
    write_csv(count_fields(model(spark, data_dir, shared=False).products), path)
    return read_csv(spark, path, FIELD_COUNTS_CSV)


def parse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw store into products, registry and links; products with their flag."""
    store, work = _store(spark, data_dir, "parse")
    return K.parse(store, work, _now()).select(*PARSED_PRODUCT_COLUMNS)


def parse_limit(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Parse only the first ``n`` raw rows by id (0 means all); the resulting products."""
    store, work = _store(spark, data_dir, "parse-limit")
    raw = store.raw()
    first = raw if n == 0 else raw.orderBy("id").limit(n)
    return K.parse(store, work, _now(), raw=first).select("code", "source", "product_name", "has_ingredients")


def incremental_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, then score pending ingredients, store labels and replace all ratings."""
    store, work = _store(spark, data_dir, "classify")
    now = _now()
    K.parse(store, work, now)
    ratings = K.classify(store, load(spark, data_dir, "label_logits"), now)
    return ratings.select(*I.RATING_COLUMNS)


def feed_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: ingest export lines, parse the whole store, classify and rate."""
    store, work = _store(spark, data_dir, "end-to-end")
    now = _now()
    K.ingest_lines(store, load(spark, data_dir, "feed_lines"), f"{work}/ingest", now)
    K.parse(store, f"{work}/parse", now)
    return K.classify(store, load(spark, data_dir, "label_logits"), now).select(*I.RATING_COLUMNS)


def append_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store thresholded labels for registry names."""
    store, _ = _store(spark, data_dir, "emissions")
    m = model(spark, data_dir)
    K.store_ingredients(store, m)
    out = K.append_emissions(store, m.labels, m.run_time)
    return out.select("inci_name", "estimated_impact", "confidence_score", "method")


def replace_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the label table with the current thresholded predictions."""
    store, _ = _store(spark, data_dir, "emissions")
    m = model(spark, data_dir)
    K.store_ingredients(store, m)
    out = K.replace_emissions(store, m.labels, m.run_time)
    return out.select("inci_name", "estimated_impact", "confidence_score", "method")


def merge_variant_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge spelling variants of ingredients and rate every product by the merged names."""
    store, _ = _store(spark, data_dir, "merge")
    return K.merge_variants(store, model(spark, data_dir))


def product_impact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every scoring run's ratings to the history; the history with its label changes."""
    store, _ = _store(spark, data_dir, "history")
    return K.add_run_ratings(store, model(spark, data_dir).links, load(spark, data_dir, "run_scores"))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reporting tables; the brand-by-category impact report read from them."""
    store, _ = _store(spark, data_dir, "star-schema")
    return K.publish_star_schema(store, model(spark, data_dir))


def inspection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return K.inspection_report(m.raw, m.products, m.registry, m.links)


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every export line and log the store's figures; these at every month's end."""
    store, work = _store(spark, data_dir, "quality-history")
    lines = load(spark, data_dir, "feed_lines")
    K.ingest_lines(store, lines, f"{work}/ingest", _now())
    quality_log.update(store, lines, f"{work}/figures")
    return quality_log.history(store)


def _filled_store(spark: SparkSession, data_dir: str, label: str) -> tuple[K.FootprintStore, str, DataFrame, DataFrame]:
    """A store with every export line ingested, parsed and rated; its work folder, the parsed lines and the logits."""
    store, work = _store(spark, data_dir, label)
    logits = load(spark, data_dir, "label_logits")
    lines = K.ingest_lines(store, load(spark, data_dir, "feed_lines"), f"{work}/ingest", _now())["lines"]
    K.parse(store, f"{work}/parse", _now())
    K.classify(store, logits, _now())
    return store, work, lines, logits


def refresh_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored records by their latest deliveries; how ingredients and ratings changed."""
    store, work, lines, logits = _filled_store(spark, data_dir, "refresh")
    return revision.refresh(store, f"{work}/refreshed", lines, logits, f"{work}/refresh", _now())


def withdraw_source(spark: SparkSession, data_dir: str, source: str = "lab_import") -> DataFrame:
    """Delete one source's records from the store; what takes their place."""
    store, work, lines, logits = _filled_store(spark, data_dir, "withdraw")
    return revision.withdraw(store, f"{work}/remaining", source, lines, logits, f"{work}/withdraw", _now())


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge products stored under several spellings of one barcode; the merged barcodes."""
    store, work, _, _ = _filled_store(spark, data_dir, "barcodes")
    return revision.merge_barcodes(store, f"{work}/merged", f"{work}/merge", _now())


def brand_impact_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's mean product impact at every month's end, as updates arrive."""
    configure(spark)
    work = new_workspace(spark, "brand-trend")
    lines = K.parse_lines(spark, load(spark, data_dir, "feed_lines"), work)
    records = revision.month_end_records(lines, load(spark, data_dir, "raw_products"), f"{work}/records")
    rated = revision.rated_records(records, load(spark, data_dir, "label_logits"), f"{work}/rated")
    return trends.brand_impact_trend(rated)


def create_analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and classify into a store, then create the reporting views over it; their row counts."""
    store, work = _store(spark, data_dir, "views")
    now = _now()
    K.parse(store, work, now)
    K.classify(store, load(spark, data_dir, "label_logits"), now)
    return K.create_analytics_views(store)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines into the raw store; the whole store after the stream ends."""
    from leafscore.streaming import ingest_stream

    configure(spark)
    root = new_workspace(spark, "stream")
    base = load(spark, data_dir, "raw_products")
    return ingest_stream.run_to_completion(
        spark, table_path(data_dir, "feed_lines"), base, f"{root}/store", f"{root}/checkpoint"
    )


def zero_shot_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entailment logits for every distinct scored name under both templates.

    Uses the deterministic stand-in scorer unless a real model factory is passed
    to :func:`leafscore.operators.inference.zero_shot_inference`.
    """
    configure(spark)
    names = load(spark, data_dir, "label_logits").select("ingredient_name")
    return run_inference(names, "database").unionByName(run_inference(names, "csv"))
