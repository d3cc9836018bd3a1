"""The CSV file route on a small curated folder: round trip, scoring, reruns and publishing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from leafscore.plans import file_route as R
from leafscore.sources import csv_files as V
from leafscore.sources.tables import LABEL_LOGITS

RUN = dt.datetime(2026, 3, 1, 9, 30, 0)
T0 = dt.datetime(2026, 1, 1)

# Made-up curated registry: quoting, an embedded newline, the text NA, untrimmed
# names and two names that must be dropped (NULL and blank).
INGREDIENTS = [
    (1, "Aqua"),
    (2, 'Rose "Extract", Oil'),
    (3, "Line\nBreak"),
    (4, "NA"),
    (5, " Glycerin "),
    (6, None),
    (7, "   "),
    (8, "Unscored"),
]
PRODUCTS = [(10, "p10", "feed", "Cream"), (11, "p11", "feed", "Soap"), (12, "p12", "feed", "Oil")]
LINKS = [
    (10, 1, 80.0, 1),
    (10, 2, 20.0, 2),
    (11, 1, None, 1),
    (11, 3, None, 2),
    (11, 4, 50.0, 3),
    (12, 8, None, 1),
]
# Made-up scorer rows: low, medium, high logits per name; csv template only counts.
LOGITS = [
    (1, "Aqua", "csv", "m", 3.0, 0.0, 0.0, T0),
    (2, 'Rose "Extract", Oil', "csv", "m", 0.0, 0.0, 2.0, T0),
    (3, "Line\nBreak", "csv", "m", 0.0, 1.0, 0.0, T0),
    (4, "NA", "csv", "m", 0.0, 0.0, 5.0, T0),
    (5, " Glycerin ", "csv", "m", 1.0, 1.0, 1.0, T0),
    (6, "Aqua", "database", "m", 0.0, 0.0, 9.0, T0),
]


def _folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    V.write_csv(spark.createDataFrame(INGREDIENTS, V.INGREDIENTS_CSV), f"{folder}/ingredients")
    V.write_csv(spark.createDataFrame(PRODUCTS, V.PRODUCTS_CSV), f"{folder}/products")
    V.write_csv(spark.createDataFrame(LINKS, V.LINKS_CSV), f"{folder}/product_ingredients")
    V.write_csv(spark.createDataFrame([], V.EMISSIONS_CSV), f"{folder}/ingredient_emissions")
    return folder


def test_round_trip_keeps_names_exactly(spark):
    folder = _folder(spark)
    tables = V.read_csv_tables(spark, folder)
    names = sorted(r.inci_name for r in tables["ingredients"].collect())
    assert names == sorted(n for n in (i[1] for i in INGREDIENTS) if n is not None and n.strip())
    assert sorted(map(tuple, tables["links"].collect()), key=str) == sorted(LINKS, key=str)
    counts = {r.inci_name: r.link_count for r in R.registry_link_counts(tables).collect()}
    assert counts == {"Aqua": 2, 'Rose "Extract", Oil': 1, "Line\nBreak": 1, "NA": 1, " Glycerin ": 0, "Unscored": 1}


def test_scoring_appends_once_and_rates_by_equal_share(spark):
    folder = _folder(spark)
    logits = spark.createDataFrame(LOGITS, LABEL_LOGITS)
    R.score_folder(spark, folder, logits, RUN)
    first = {r.inci_name: (r.estimated_impact, r.confidence_score, r.created_at) for r in R.named_emissions(spark, folder).collect()}
    assert set(first) == {"Aqua", 'Rose "Extract", Oil', "Line\nBreak", "NA", " Glycerin "}
    assert first["Aqua"][0] == "low" and first["NA"][0] == "high" and first[" Glycerin "][0] == "high"
    assert all(v[2] == "2026-03-01 09:30:00" for v in first.values())
    assert all(round(v[1], 4) == v[1] for v in first.values())

    R.score_folder(spark, folder, logits, RUN + dt.timedelta(days=1))
    assert R.named_emissions(spark, folder).count() == len(first)

    rated = {r.code: (round(r.avg_score, 4), r.estimated_impact, r.method) for r in R.ratings(spark, folder).collect()}
    # p10: (1*80 + 3*20) / 100; p11: (1*1/3 + 2*1/3 + 3*50) / (50 + 2/3)
    assert rated["p10"] == (1.4, "low", "weighted_ingredient_aggregation")
    assert rated["p11"][0] == pytest.approx(round((1 / 3 + 2 / 3 + 150) / (50 + 2 / 3), 4))
    assert rated["p11"][1] == "high"
    assert "p12" not in rated


def test_publish_replaces_tables(spark):
    folder = _folder(spark)
    logits = spark.createDataFrame(LOGITS, LABEL_LOGITS)
    R.score_folder(spark, folder, logits, RUN)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/published"
    R.publish(spark, folder, target)
    published = R.publish(spark, folder, target)
    rows = published.collect()
    assert sorted(r.code for r in rows) == ["p10", "p11"]
    assert all(r.updated_at == RUN for r in rows)
    assert spark.read.parquet(f"{target}/ingredient_emissions").filter(F.col("created_at") == RUN).count() == 5
