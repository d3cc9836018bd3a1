"""One job per report or table, each a function of (spark, data_dir).

``data_dir`` is a folder of input Parquet tables (``raw_products``,
``label_logits``, ``feed_lines``, ``feed_documents``).  Each job reads what it
needs and returns a DataFrame; jobs that build several outputs from the parsed
products give their model a workspace folder under the session's checkpoint
root so the shared pass is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.operators import classify as C
from leafscore.operators import history as H
from leafscore.operators import impact as I
from leafscore.operators import ingest as N
from leafscore.operators import ingredients as G
from leafscore.operators import products as P
from leafscore.operators import quality as Q
from leafscore.operators import reports as R
from leafscore.plans.model import FootprintModel
from leafscore.session import configure, new_workspace
from leafscore.sources import feed as S
from leafscore.sources.tables import load


def model(spark: SparkSession, data_dir: str, shared: bool = True, **options) -> FootprintModel:
    """The rating model over the tables of ``data_dir``.

    With ``shared`` the parsed products are written once to a fresh workspace and
    read back by every output that needs them.
    """
    configure(spark)
    raw = load(spark, data_dir, "raw_products")
    logits = load(spark, data_dir, "label_logits")
    workspace = new_workspace(spark, "model") if shared else None
    return FootprintModel(spark, raw, logits, workspace=workspace, **options)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "raw_products")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "feed_lines")


# -- feeds and ingest -------------------------------------------------------


def read_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_jsonl(_lines(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.load_report(_lines(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quarantine_summary(_lines(spark, data_dir))


def read_json_document(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return S.read_json_document(load(spark, data_dir, "feed_documents"))


def cross_source_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.cross_source_codes(_lines(spark, data_dir), _raw(spark, data_dir))


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.ignored_updates(_lines(spark, data_dir), _raw(spark, data_dir))


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.product_versions(_lines(spark, data_dir))


def source_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_quality_trend(_lines(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.approx_distinct_profile(_lines(spark, data_dir))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_counts(_raw(spark, data_dir))


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_raw(_raw(spark, data_dir))


# -- product and ingredient rules ------------------------------------------


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.extract_products(_raw(spark, data_dir))


def parse_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_quantities(_raw(spark, data_dir))


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_list(_raw(spark, data_dir), "categories")


def clean_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_list(_raw(spark, data_dir), "brands")


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_list(_raw(spark, data_dir), "countries")


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.build_products(_raw(spark, data_dir))


def clean_ingredient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.clean_ingredient_names(P.extract_fields(_raw(spark, data_dir)))


def filter_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.filter_ingredients(P.extract_fields(_raw(spark, data_dir)))


def explode_structured_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.explode_structured_ingredients(P.extract_fields(_raw(spark, data_dir)))


def explode_text_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.explode_text_ingredients(P.extract_fields(_raw(spark, data_dir)))


def ingredient_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).mentions


def build_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).registry


def build_product_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).links


def flag_has_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).products.select("code", "has_ingredients")


def product_ingredients_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_ingredients_bridge(model(spark, data_dir).links)


def attribute_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.attribute_dimensions(P.build_products(_raw(spark, data_dir)))


# -- profiles and checks -----------------------------------------------------


def profile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_products(model(spark, data_dir).products)


def profile_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_ingredients(model(spark, data_dir).registry)


def profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_links(model(spark, data_dir).links)


def duplicate_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_ingredients(model(spark, data_dir).registry)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.field_completeness(model(spark, data_dir).products)


def variant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.variant_spellings(model(spark, data_dir).registry)


def check_ingredient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_ingredient_coverage(model(spark, data_dir).products)


def check_low_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_low_confidence(model(spark, data_dir).registry_predictions)


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_score_range(model(spark, data_dir).ratings)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return Q.constraint_audit(m.raw, m.products, m.registry, m.links, m.labels, m.ratings)


# -- classification ----------------------------------------------------------


def classify_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return C.classify_ingredients(load(spark, data_dir, "label_logits"))


def confidence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return C.confidence_filter(C.classify_ingredients(load(spark, data_dir, "label_logits")))


def rescoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return C.rescoring_drift(load(spark, data_dir, "label_logits"))


def template_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return C.template_agreement(C.classify_ingredients(load(spark, data_dir, "label_logits")))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).labels.select(
        "inci_name", "estimated_impact", "confidence_score", "method"
    )


def pending_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    from leafscore.operators.ranking import global_position

    m = model(spark, data_dir)
    pending = C.pending_names(m.registry, m.labels)
    return global_position(pending, [F.col("inci_name").asc()], "position").select("inci_name", "position")


# -- ratings -------------------------------------------------------------------


def scored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).scored


def product_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).ratings.select(*I.RATING_COLUMNS)


def product_impact_equal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).rated("equal_share")


def product_impact_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).rated("neutral")


def policy_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return I.policy_disagreements(m.rated("unit"), m.rated("equal_share"), m.rated("neutral"))


def reformulation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return I.reformulation_candidates(m.scored, m.ratings)


def rating_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return I.rating_certainty(m.links, m.labels)


def reformulation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.reformulation_impact(model(spark, data_dir).scored)


# -- views and reports -----------------------------------------------------------


def ingredients_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.ingredients_co2(m.registry, m.labels)


def products_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.products_co2(m.products, m.ratings)


def fact_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.fact_ingredients(R.ingredients_co2(m.registry, m.labels), m.links)


def fact_products(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.fact_products(R.products_co2(m.products, m.ratings), m.ratings, m.products)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.executive_kpis(m.products, m.ratings)


def impact_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.impact_distribution(spark, R.products_co2(m.products, m.ratings))


def impact_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.impact_by_dimension(m.products, m.ratings, R.products_co2(m.products, m.ratings))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.confidence_calibration(m.labels, m.links)


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.confidence_histogram(spark, m.registry_predictions)


def classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.classification_coverage(R.ingredients_co2(m.registry, m.labels))


def product_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.product_drill_through(m.links, m.products, R.ingredients_co2(m.registry, m.labels))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.top_brands(m.products, m.ratings)


def high_impact_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.high_impact_ingredients(m.labels, m.links)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.review_sample(m.products, m.ratings)


def stage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return R.stage_progress(spark, m.raw, m.products, m.labels, m.ratings)
