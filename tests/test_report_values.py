"""Reports, profiles and checks over small made-up tables, against rows worked out by hand."""

import datetime as dt

import pytest

from leafscore.operators import classify, impact, ingest, quality, reports
from leafscore.plans import commands
from leafscore.sources.tables import FEED_LINES, LABEL_LOGITS, RAW_PRODUCTS

NOW = dt.datetime(2026, 1, 1)
PRODUCTS = [
    ("a", "Soap", "X, Y", "C", "France", 100.0, "ml", True),
    ("b", "Oil", "X", None, None, None, None, True),
    ("c", "Wax", None, "C", None, None, None, True),  # rated, but of no weight
    ("d", "Comb", "Z", None, None, None, None, False),  # not rated
]
LINKS = [("a", "Aqua", None, 1), ("a", "Rose", 10.0, 2), ("b", "Rose", None, 1), ("b", "Mint", None, None), ("c", "Aqua", 0.0, 1)]
LABELS = [("Aqua", "low", 0.9, "m", NOW), ("Rose", "high", 0.95, "m", NOW), ("Clay", "high", 0.7, "m", NOW)]
RATINGS = [("a", 2.75, "high", "w", NOW), ("b", 1.25, "low", "w", NOW), ("c", None, None, "w", NOW)]


class Tables:
    def __init__(self, spark):
        make = spark.createDataFrame
        self.spark = spark
        self.products = make(
            PRODUCTS,
            "code string, product_name string, brands string, categories string, countries string,"
            " total_quantity double, unit string, has_ingredients boolean",
        )
        self.links = make(LINKS, "code string, inci_name string, percentage_estimated double, rank int")
        self.registry = make([("Aqua",), ("Rose",), ("Mint",), ("Clay",)], "inci_name string")
        self.labels = make(
            LABELS, "inci_name string, estimated_impact string, confidence_score double, method string, created_at timestamp_ntz"
        )
        self.ratings = make(
            RATINGS, "code string, avg_score double, estimated_impact string, method string, updated_at timestamp_ntz"
        )

    def empty(self):
        none = Tables(self.spark)
        for name, value in vars(self).items():
            if name != "spark":
                setattr(none, name, value.limit(0))
        return none

    @property
    def ingredients_view(self):
        return reports.ingredients_co2(self.registry, self.labels)

    @property
    def products_view(self):
        return reports.products_co2(self.products, self.ratings)

    def confidences(self, *values):
        return self.spark.createDataFrame([(v,) for v in values], "confidence_score double")


# Report, its rows over the tables above, and its rows over empty tables.
REPORTS = {
    "ingredients_co2": (
        lambda t: t.ingredients_view,
        [
            ("Aqua", "low", 0.9, 1, "Medium Trust", "m", NOW),
            ("Rose", "high", 0.95, 3, "High Trust", "m", NOW),
            ("Clay", "high", 0.7, 3, "Low Trust", "m", NOW),
            ("Mint", "unknown", 0.0, 0, "Unverified", "none", None),
        ],
        [],
    ),
    "products_co2": (
        lambda t: t.products_view,
        [
            (*PRODUCTS[0][:7], "high", 3, "w", NOW),
            (*PRODUCTS[1][:7], "low", 1, "w", NOW),
            (*PRODUCTS[2][:7], "unknown", 0, "w", NOW),
            (*PRODUCTS[3][:7], "unknown", 0, "none", None),
        ],
        [],
    ),
    "fact_products": (
        lambda t: reports.fact_products(t.products_view, t.ratings, t.products),
        [
            (*PRODUCTS[0][:7], "high", 3, "w", 2.75, True),
            (*PRODUCTS[1][:7], "low", 1, "w", 1.25, True),
            (*PRODUCTS[2][:7], "unknown", 0, "w", None, True),
            (*PRODUCTS[3][:7], "unknown", 0, "none", None, False),
        ],
        [],
    ),
    "fact_ingredients": (
        lambda t: reports.fact_ingredients(t.ingredients_view, t.links),
        [
            ("Aqua", "low", 0.9, 1, "Medium Trust", "m", 2),
            ("Rose", "high", 0.95, 3, "High Trust", "m", 2),
            ("Clay", "high", 0.7, 3, "Low Trust", "m", 0),
            ("Mint", "unknown", 0.0, 0, "Unverified", "none", 1),
        ],
        [],
    ),
    "product_ingredients_bridge": (lambda t: reports.product_ingredients_bridge(t.links), LINKS, []),
    "attribute_dimensions": (
        lambda t: reports.attribute_dimensions(t.products),
        [("brand", "X", "a"), ("brand", "Y", "a"), ("brand", "X", "b"), ("brand", "Z", "d"), ("category", "C", "a"), ("category", "C", "c")],
        [],
    ),
    "executive_kpis": (lambda t: reports.executive_kpis(t.products, t.ratings), [(3, 2.0, 100 / 3)], [(0, None, None)]),
    "impact_distribution": (
        lambda t: reports.impact_distribution(t.spark, t.products_view),
        [("high", 1, 1, 0.25), ("medium", 2, 0, 0.0), ("low", 3, 1, 0.25), ("unknown", 4, 2, 0.5)],
        [("high", 1, 0, None), ("medium", 2, 0, None), ("low", 3, 0, None), ("unknown", 4, 0, None)],
    ),
    "impact_by_dimension": (
        lambda t: reports.impact_by_dimension(t.products, t.ratings, t.products_view),
        [
            ("brand", "X", 2, 2.0, 50.0, 0.0, 50.0),
            ("brand", "Y", 1, 2.75, 100.0, 0.0, 0.0),
            ("category", "C", 2, 2.75, 50.0, 0.0, 0.0),
            ("country", "France", 1, 2.75, 100.0, 0.0, 0.0),
            ("impact", "high", 1, 2.75, 100.0, 0.0, 0.0),
            ("impact", "low", 1, 1.25, 0.0, 0.0, 100.0),
            ("impact", "unknown", 1, None, 0.0, 0.0, 0.0),
        ],
        [],
    ),
    "confidence_calibration": (
        lambda t: reports.confidence_calibration(t.labels, t.links),
        [("Aqua", "low", 0.9, 2), ("Rose", "high", 0.95, 2), ("Clay", "high", 0.7, 0)],
        [],
    ),
    "classification_coverage": (
        lambda t: reports.classification_coverage(t.ingredients_view), [(4, 3, 75.0)], [(0, 0, None)],
    ),
    "product_drill_through": (
        lambda t: reports.product_drill_through(t.links, t.products, t.ingredients_view),
        [
            ("a", "Soap", "Aqua", None, 1, "low", 0.9, False),
            ("a", "Soap", "Rose", 10.0, 2, "high", 0.95, True),
            ("b", "Oil", "Rose", None, 1, "high", 0.95, True),
            ("b", "Oil", "Mint", None, None, "unknown", 0.0, False),
            ("c", "Wax", "Aqua", 0.0, 1, "low", 0.9, False),
        ],
        [],
    ),
    "top_brands": (
        lambda t: reports.top_brands(t.products, t.ratings),
        [("lowest", 1, "X", 2.0, 2), ("lowest", 2, "Y", 2.75, 1), ("highest", 1, "Y", 2.75, 1), ("highest", 2, "X", 2.0, 2)],
        [],
    ),
    "top_brands, ties": (
        lambda t: reports.top_brands(t.products, t.ratings.withColumn("avg_score", t.ratings.avg_score * 0 + 2), k=1),
        [("lowest", 1, "X", 2.0, 2), ("highest", 1, "X", 2.0, 2)],
        [],
    ),
    "high_impact_ingredients": (
        lambda t: reports.high_impact_ingredients(t.labels, t.links), [(1, "Rose", 2, 0.95), (2, "Clay", 0, 0.7)], [],
    ),
    "high_impact_ingredients, first": (
        lambda t: reports.high_impact_ingredients(t.labels, t.links, k=1), [(1, "Rose", 2, 0.95)], [],
    ),
    "review_sample": (lambda t: reports.review_sample(t.products, t.ratings), [("a", "Soap", 2.75)], []),
    "stage_progress": (
        lambda t: reports.stage_progress(t.spark, t.registry, t.products, t.labels, t.ratings),
        [("Raw Products", 4), ("Parsed Products", 4), ("Classified Ingredients", 3), ("Product Metrics", 3)],
        [("Raw Products", 0), ("Parsed Products", 0), ("Classified Ingredients", 0), ("Product Metrics", 0)],
    ),
    "profile_products": (lambda t: quality.profile_products(t.products), [(4, 3, 1, 3, 1, 75.0)], [(0, 0, 0, 0, 0, None)]),
    "profile_ingredients": (
        lambda t: quality.profile_ingredients(t.registry.union(t.registry.where("inci_name = 'Aqua'"))), [(5, 4)], [(0, 0)],
    ),
    "profile_links": (lambda t: quality.profile_links(t.links), [(5, 2, 1.25, 5 / 3)], [(0, 0, None, None)]),
    "duplicate_ingredients": (
        lambda t: quality.duplicate_ingredients(t.registry.union(t.registry.where("inci_name > 'B'")), examples=2),
        [(3, ["Clay", "Mint"], [2, 2])],
        [(0, [], [])],
    ),
    "field_completeness": (lambda t: quality.field_completeness(t.products), [(4, 3, 2, 3)], [(0, 0, 0, 0)]),
    "check_ingredient_coverage": (
        lambda t: quality.check_ingredient_coverage(t.products),
        [("ingredient_coverage", 4, 1, 0.75, False)],
        [("ingredient_coverage", 0, 0, None, False)],
    ),
    "pending names": (lambda t: classify.pending_names(t.registry, t.labels), [("Mint",)], []),
}


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, name):
    report, expected, nothing = REPORTS[name]
    tables = Tables(spark)
    assert _sorted(report(tables).collect()) == _sorted(expected)
    assert _sorted(report(tables.empty()).collect()) == _sorted(nothing)


def test_confidence_bounds(spark):
    tables = Tables(spark)
    bins = reports.confidence_histogram(spark, tables.confidences(0.34, 0.4, 0.6, 0.7, 0.79, 0.9, 0.999, 1.0)).orderBy("bin")
    assert [tuple(r) for r in bins.collect()] == [
        (b, (b - 1) / 10, b / 10, {4: 1, 5: 1, 7: 1, 8: 2, 10: 3}.get(b, 0)) for b in range(1, 11)
    ]
    check = lambda *values: tuple(quality.check_low_confidence(tables.confidences(*values)).first())
    assert check(0.6, 0.7, 0.8, 0.9, 0.59) == ("low_confidence", 5, 1, 0.2, False)
    assert check(0.6, 0.7, 0.8, 0.9, 0.6, 0.59) == ("low_confidence", 6, 1, 1 / 6, True)
    assert check() == ("low_confidence", 0, 0, None, True)


def test_variant_spellings_ignore_case_spaces_and_signs(spark):
    names = ["Sea Salt", "sea-salt", "SEASALT", "Glycérine", "Glycerine", "Aqua"]
    found = quality.variant_spellings(spark.createDataFrame([(n,) for n in names], "inci_name string"))
    assert [tuple(r) for r in found.collect()] == [("seasalt", "SEASALT", ["SEASALT", "Sea Salt", "sea-salt"], 3)]


def test_policies_disagree_where_weights_decide(spark):
    tables = Tables(spark)
    scored = impact.scored_links(tables.links, tables.products, tables.labels)
    rated = [impact.product_impact(scored), impact.product_impact_equal_share(scored), impact.product_impact_neutral(tables.links, tables.labels)]
    # a: (1 + 30) / 11, then (0.5 + 30) / 10.5; b: 3 from its one label, or the mean of 3 and 1.5;
    # c weighs nothing under any policy.
    rows = {r.code: tuple(r)[1:] for r in impact.policy_disagreements(*rated).collect()}
    assert rows == {"b": ("high", "high", "medium", 3.0, 3.0, 2.25)}
    found = {r.code: tuple(r)[1:] for r in impact.reformulation_candidates(scored, rated[0]).collect()}
    assert found == {"a": ("high", pytest.approx(31 / 11), 1, 2, pytest.approx(10 / 11)), "b": ("high", 3.0, 1, 1, 1.0)}


def test_approximate_profile_of_a_small_feed_is_near_exact(spark):
    lines = [(i, "f", i, "s", NOW, f'{{"code":"{i % 40}","brands":"{"" if i % 2 else i % 10}"}}') for i in range(200)]
    lines += [(900, "f", 900, "t", NOW, "{bad"), (901, "f", 901, "t", NOW, '{"code":"1"}')]
    rows = {r.source: tuple(r)[1:] for r in ingest.approx_distinct_profile(spark.createDataFrame(lines, FEED_LINES)).collect()}
    assert rows == {"s": (200, pytest.approx(40, rel=0.05), pytest.approx(5, rel=0.05)), "t": (1, 1.0, 0.0)}


RECORD = '{"product_name": "Soap", "ingredients_text": "Ingredients: Aqua, Rose, Mint"}'


def _parsed_store(spark, root, n=3):
    raw = spark.createDataFrame([(i, "s", f"c{i}", RECORD, NOW) for i in range(n)], RAW_PRODUCTS)
    store = commands.FootprintStore(spark, f"{root}/store", raw)
    commands.parse(store, f"{root}/work", NOW)
    return store


def _logits(spark):
    rows = [(1, "Aqua", "database", "m", 5.0, 0.0, 0.0, NOW), (2, "Rose", "database", "m", 0.1, 0.0, 0.0, NOW), (3, "Clay", "database", "m", 0.0, 0.0, 9.0, NOW)]
    return spark.createDataFrame(rows, LABEL_LOGITS)


@pytest.mark.parametrize("stop", [0, 1, 2])
def test_classify_stopped_before_a_write_is_made_good(spark, scratch, monkeypatch, stop):
    store = _parsed_store(spark, scratch)
    writes = []

    def stopping(write):
        def run(name, *args, **options):
            if len(writes) == stop:
                raise RuntimeError("stopped for the test")
            writes.append(name)
            return write(name, *args, **options)

        return run

    with monkeypatch.context() as patch:
        for method in ("append_new", "overwrite"):
            patch.setattr(store, method, stopping(getattr(store, method)))
        with pytest.raises(RuntimeError, match="stopped"):
            commands.classify(store, _logits(spark), NOW)
    for _ in range(2):
        ratings = commands.classify(store, _logits(spark), NOW)
        assert _sorted(ratings.select("code", "avg_score").collect()) == [("c0", 1.0), ("c1", 1.0), ("c2", 1.0)]
        assert _sorted(store.scores().select("inci_name").collect()) == [("Aqua",), ("Rose",)]
        assert _sorted(store.labels().select("inci_name", "estimated_impact").collect()) == [("Aqua", "low")]


def test_labels_are_appended_once_and_replaced_whole(spark, scratch):
    store = _parsed_store(spark, scratch, n=1)
    labels = lambda *rows: spark.createDataFrame(
        [(*r, "m") for r in rows], "inci_name string, estimated_impact string, confidence_score double, method string"
    )
    stored = lambda df: _sorted(df.select("inci_name", "estimated_impact", "confidence_score").collect())
    first = labels(("Aqua", "low", 0.9), ("Clay", "high", 0.9))
    for _ in range(2):
        assert stored(commands.append_emissions(store, first, NOW)) == [("Aqua", "low", 0.9)]
    later = labels(("Aqua", "high", 0.8), ("Rose", "high", 0.8))
    assert stored(commands.append_emissions(store, later, NOW)) == [("Aqua", "low", 0.9), ("Rose", "high", 0.8)]
    assert stored(commands.replace_emissions(store, later.limit(1), NOW)) == [("Aqua", "high", 0.8)]
    assert stored(commands.replace_emissions(store, later.limit(0), NOW)) == []


def test_inspection_report_shows_each_figure_as_text(spark):
    tables = Tables(spark)
    raw = spark.createDataFrame([(1, "s", "a", "{}", NOW), (2, "t", None, "{}", NOW)], RAW_PRODUCTS)
    twice = tables.registry.union(tables.registry.where("inci_name = 'Mint'"))
    found = {(r.section, r.metric): r.value for r in commands.inspection_report(raw, tables.products, twice, tables.links).collect()}
    assert found == {
        ("raw_products", "total_count"): "2", ("raw_products", "unique_sources"): "2",
        ("raw_products", "earliest_date"): "2026-01-01 00:00:00.000000", ("raw_products", "latest_date"): "2026-01-01 00:00:00.000000",
        ("products", "total_count"): "4", ("products", "with_ingredients"): "3", ("products", "without_ingredients"): "1",
        ("products", "unique_brands"): "3", ("products", "missing_brands"): "1", ("products", "ingredients_coverage"): "75.0",
        ("ingredients", "total_ingredients"): "5", ("ingredients", "unique_ingredients"): "4",
        ("product_ingredients", "total_relationships"): "5", ("product_ingredients", "with_percentage"): "2",
        ("product_ingredients", "avg_ingredients_per_product"): "1.25", ("product_ingredients", "mean_links_per_product"): str(5 / 3),
        ("data_quality", "duplicate_ingredients"): "1", ("data_quality", "example_1"): "Mint",
    }
