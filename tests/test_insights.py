"""Versions, rating history, certainty, reformulation and merged names on small made-up tables."""

import datetime as dt
import json

import pytest

from leafscore.operators import history, impact, merging, quality, reports
from leafscore.plans import jobs, workflows
from leafscore.plans.commands import FootprintStore, add_run_ratings
from leafscore.sources.tables import FEED_LINES, RUN_SCORES

LINKS = "code string, inci_name string, percentage_estimated double, rank int"
DAY = dt.datetime(2026, 1, 1)


def _lines(spark, records):
    """Made-up export lines of (day, record or text)."""
    rows = [
        (i, "f", i, "s", DAY + dt.timedelta(days=day), r if isinstance(r, str) else json.dumps(r))
        for i, (day, r) in enumerate(records)
    ]
    return spark.createDataFrame(rows, FEED_LINES)


def test_versions_follow_content_only(spark):
    a, b = {"code": "1", "brands": "x"}, {"code": "1", "brands": "y", "quantity": 1.0}
    same_as_b = '{"quantity": 1, "code": "1", "brands": "y", "other": 2, "categories": null}'
    text = {"code": "2", "quantity": "1.0"}
    lines = _lines(spark, [(0, a), (1, a), (2, b), (3, same_as_b), (4, a), (5, text), (6, text | {"quantity": "1"}), (7, "bad")])
    rows = history.product_versions(lines).orderBy("product_code", "version").collect()
    day = lambda n: DAY + dt.timedelta(days=n)
    assert [tuple(r) for r in rows] == [
        ("1", 1, 0, day(0), day(2), 2, []),
        ("1", 2, 2, day(2), day(4), 2, ["brands", "quantity"]),
        ("1", 3, 4, day(4), None, 1, ["brands", "quantity"]),
        ("2", 1, 5, day(5), day(6), 1, []),
        ("2", 2, 6, day(6), None, 1, ["quantity"]),
    ]
    assert history.product_versions(lines.limit(0)).count() == 0


def test_run_history_shows_drift_and_adds_no_run_twice(spark, scratch):
    links = spark.createDataFrame([("p", "a", None, 1), ("p", "b", 3.0, 2), ("q", "b", None, 1)], LINKS)
    later, nan = DAY + dt.timedelta(days=1), float("nan")
    scores = spark.createDataFrame(
        [
            (1, DAY, "m", "h", "a", 9.0, 0.0, 0.0),
            (2, DAY, "m", "h", "a", 0.0, 0.0, 9.0),
            (3, DAY, "m", "h", "b", nan, 0.0, 9.0),
            (4, later, "m", "h", "b", 0.0, 0.0, 9.0),
            (5, later, "m", "h", "a", 1.0, 1.0, 1.0),
        ],
        RUN_SCORES,
    )
    store = FootprintStore(spark, scratch)
    expected = [
        ("p", DAY, 1.0, "low", None, False),
        ("p", later, 3.0, "high", "low", True),
        ("q", later, 3.0, "high", None, False),
    ]
    for _ in range(2):
        found = add_run_ratings(store, links, scores)
        assert sorted(map(tuple, found.collect())) == expected


def test_certainty_spans_what_unlabelled_ingredients_allow(spark):
    links = spark.createDataFrame(
        [("p", "a", None, 1), ("p", "b", 3.0, 2), ("q", "a", None, 1), ("z", "a", 0.0, 1), ("n", "b", 2.0, 1)], LINKS
    )
    labels = spark.createDataFrame([("a", "medium")], "inci_name string, estimated_impact string")
    rows = {r.code: tuple(r)[1:] for r in impact.rating_certainty(links, labels).collect()}
    assert rows == {
        "p": ("medium", 0.25, 1.25, 2.75, "low", "high", False),
        "q": ("medium", 1.0, 2.0, 2.0, "medium", "medium", True),
        "z": (None, None, None, None, None, None, False),
        "n": (None, 0.0, 1.0, 3.0, "low", "high", False),
    }


def test_reformulation_replaces_one_ingredient_at_a_time(spark):
    rows = [
        ("p", "a", None, "high", 3), ("p", "b", None, "high", 3),  # 3 falls to 2
        ("q", "a", 1.0, "high", 3), ("q", "c", 9.0, "low", 1),  # 1.2 falls to 1, still low
        ("z", "a", 0.0, "high", 3),
    ]
    scored = spark.createDataFrame(
        rows, "code string, inci_name string, percentage_estimated double, estimated_impact string, impact_value int"
    )
    found = {r.inci_name: tuple(r)[1:] for r in impact.reformulation_impact(scored).collect()}
    assert found == {"a": (3, 1, 1, pytest.approx(0.6)), "b": (1, 1, 1, 1.0)}


def test_merged_spellings_keep_first_mention_and_surest_label(spark):
    mentions = spark.createDataFrame(
        [("p", 1, "sea salt", 5.0, 1), ("p", 2, "Sea-Salt", 7.0, 2), ("p", 3, "oil", None, 3), ("q", 1, "oil", None, 1)],
        "code string, seq int, name string, percentage double, rank int",
    )
    registry = mentions.groupBy(mentions["name"].alias("inci_name")).count().withColumnRenamed("count", "mention_count")
    names = merging.merged_names(registry)
    assert {tuple(r) for r in names.collect()} == {("sea salt", "Sea-Salt"), ("Sea-Salt", "Sea-Salt"), ("oil", "oil")}
    merged = merging.merged_registry(registry, names)
    assert {tuple(r) for r in merging.merged_names(merged).collect()} == {("Sea-Salt", "Sea-Salt"), ("oil", "oil")}
    labels = spark.createDataFrame(
        [("sea salt", "high", 0.9), ("Sea-Salt", "low", 0.7)],
        "inci_name string, estimated_impact string, confidence_score double",
    )
    links = merging.merged_links(mentions, names)
    assert ("p", "Sea-Salt", 5.0, 1) in {tuple(r) for r in links.collect()}
    rated = merging.rate_merged(links, merging.merged_labels(labels, names))
    assert {tuple(r) for r in rated.collect()} == {("p", 2, 1, 3.0, "high"), ("q", 1, 0, None, None)}


def test_source_trend_counts_every_delivered_copy(spark):
    good = {"code": "1", "product_name": "Soap", "ingredients_text": "Ingredients: Aqua, Glycerin"}
    lines = _lines(spark, [(0, good), (1, good), (2, good | {"ingredients_text": ""}), (3, {"code": "2"}), (4, "bad"), (5, " "), (40, "[1]")])
    rows = sorted(map(tuple, quality.source_quality_trend(lines).collect()))
    assert rows == [
        ("s", dt.date(2026, 1, 1), 1, 4, 3, 2, 2 / 3, False),
        ("s", dt.date(2026, 2, 1), 0, 0, 0, 0, None, None),
    ]


def test_brand_category_pairs(spark):
    facts = spark.createDataFrame(
        [("x, y", "c", True, 3.0, "high"), ("x", "c", True, None, "unknown"), ("x", "c", False, 1.0, "low"), ("x", None, True, 1.0, "low")],
        "brands string, categories string, has_ingredients boolean, avg_score double, estimated_impact string",
    )
    rows = {tuple(r) for r in reports.brand_category_impact(facts).collect()}
    assert rows == {("x", "c", 2, 3.0, 50.0, 0.0, 0.0), ("y", "c", 1, 3.0, 100.0, 0.0, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_laws_on_the_tables(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    sure = jobs.rating_certainty(spark, data)
    assert sure.where("not (1 <= lowest_score and lowest_score <= highest_score and highest_score <= 3)").count() == 0
    better = jobs.reformulation_impact(spark, data)
    assert better.where("leaves_high_count > improved_count or improved_count > product_count or mean_drop not between 0 and 2").count() == 0
    versions = jobs.product_versions(spark, data)
    assert versions.selectExpr("sum(record_count)").first()[0] == history.feed_attempts(jobs._lines(spark, data)).count()
    assert workflows.merge_variant_ingredients(spark, data).count() == sure.count()
    assert workflows.publish_star_schema(spark, data).where("pct_high + pct_medium + pct_low > 100.001").count() == 0
    assert workflows.product_impact_history(spark, data).groupBy("code", "run_at").count().where("count > 1").count() == 0
