"""The ten-line feed: ingest, parse, label with fixed scores and rate under three policies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leafscore.operators import impact as I
from leafscore.operators import reports as R
from leafscore.plans import commands as K
from leafscore.sources.tables import FEED_LINES, RAW_PRODUCTS

# A made-up export file: ten lines, the seventh blank and the eighth malformed.
FEED = [
    '{"code":"001","product_name":" Day Cream ","brands":"acme","quantity":"2 x 50 ml","ingredients":[{"text":"Aqua","percent_estimate":80},{"text":"Cetyl Alcohol","percent_estimate":5},{"text":"Dimethicone","percent_estimate":15}]}',
    '{"code":"002","product_name":"Soap","ingredients":[{"text":"E330"}],"ingredients_text":"Ingredients: Aqua (Water, Eau), Parfum, Aqua."}',
    '{"code":"003","product_name":"Comb"}',
    '{"code":"004","product_name":"  "}',
    '{"code":"001","product_name":"Later copy"}',
    '{"product_name":"No code"}',
    "",
    "{not json",
    '{"code":"005","product_name":"Serum","ingredients":[{"text":"Dimethicone","percent_estimate":2},{"text":"Aqua"},{"text":"Glycerin","percent_estimate":140}]}',
    '{"code":"006","product_name":"Oil","ingredients_text_en":"Glycerin"}',
]

# Fixed labels standing in for scorer output.
LABELS = [("Aqua", "low", 0.95), ("Dimethicone", "high", 0.90), ("Parfum", "medium", 0.60), ("Glycerin", "low", 0.59)]
RUN = dt.datetime(2026, 1, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def built(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2026, 1, 1)
    lines = spark.createDataFrame(
        [(i + 1, "export-1.jsonl", i + 1, "beauty_feed", t0 + dt.timedelta(seconds=i), line) for i, line in enumerate(FEED)],
        FEED_LINES,
    )
    store = K.FootprintStore(spark, f"{root}/store", spark.createDataFrame([], RAW_PRODUCTS))
    summary = K.ingest_lines(store, lines, f"{root}/ingest", RUN)["summary"].first()
    rerun = K.ingest_lines(store, lines, f"{root}/ingest2", RUN)["summary"].first()
    products = K.parse(store, f"{root}/parse", RUN)
    labels_all = spark.createDataFrame(LABELS, "inci_name string, estimated_impact string, confidence_score double")
    labels = labels_all.filter(F.col("confidence_score") >= 0.6)
    return {"store": store, "summary": summary, "rerun": rerun, "products": products, "labels": labels}


def test_ingest_counts(built):
    s = built["summary"]
    assert (s["records"], s["errors"], s["attempted"], s["inserted"]) == (8, 1, 7, 6)
    assert built["rerun"]["inserted"] == 0
    assert built["store"].raw().count() == 6


def test_parse_tables(built):
    store = built["store"]
    products = built["products"]
    assert products.count() == 5
    assert products.filter("has_ingredients").count() == 4
    assert sorted(r.inci_name for r in store.registry().collect()) == ["Aqua", "Dimethicone", "Glycerin", "Parfum"]
    links = store.links()
    assert links.count() == 8
    assert links.filter(F.col("percentage_estimated").isNotNull()).count() == 3
    assert links.agg(F.avg("rank")).first()[0] == pytest.approx(1.75)
    day = products.filter("code = '001'").first()
    assert (day.product_name, day.total_quantity, day.unit, day.brands) == ("Day Cream", 100.0, "ml", "Acme")


def test_reparse_adds_nothing(spark, built):
    import tempfile

    store = built["store"]
    before = (store.products().count(), store.registry().count(), store.links().count())
    K.parse(store, tempfile.mkdtemp(prefix="run-", dir="/tmp"), RUN)
    assert (store.products().count(), store.registry().count(), store.links().count()) == before


def _ratings(df):
    return {r.code: (None if r.avg_score is None else round(r.avg_score, 4), r.estimated_impact) for r in df.collect()}


def test_three_policies(built):
    store = built["store"]
    scored = I.scored_links(store.links(), store.flagged_products(), built["labels"])
    unit = _ratings(I.product_impact(scored))
    equal = _ratings(I.product_impact_equal_share(scored))
    neutral = _ratings(I.product_impact_neutral(store.links(), built["labels"]))
    assert unit == {"001": (1.3158, "low"), "002": (1.5, "medium"), "005": (2.3333, "medium")}
    assert equal == {"001": (1.3158, "low"), "002": (1.5, "medium"), "005": (2.6, "high")}
    assert neutral == {
        "001": (1.3158, "low"),
        "002": (1.5, "medium"),
        "005": (2.5625, "high"),
        "006": (1.5, "unclassified"),
    }


def test_trust_levels(spark, built):
    reg = built["store"].registry()
    labels = built["labels"].withColumn("method", F.lit("zero-shot-distilbart")).withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    view = {r.inci_name: (r.estimated_impact, r.trust_level) for r in R.ingredients_co2(reg, labels).collect()}
    assert view == {
        "Aqua": ("low", "High Trust"),
        "Dimethicone": ("high", "Medium Trust"),
        "Parfum": ("medium", "Low Trust"),
        "Glycerin": ("unknown", "Unverified"),
    }
