"""Refreshed, withdrawn and merged records, and brand trends, on made-up export lines."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from leafscore.operators import trends
from leafscore.plans import commands, revision, workflows
from leafscore.plans.model import FootprintModel
from leafscore.sources.tables import FEED_LINES, LABEL_LOGITS, RAW_PRODUCTS, load

NOW = dt.datetime(2026, 1, 1)
HIGH, LOW = "Rose Oil", "Aqua"


def record(*names, **fields):
    return json.dumps({"product_name": "Soap", "ingredients": [{"text": n} for n in names], **fields})


def filled(spark, root, base, deliveries):
    """A parsed and rated store; ``deliveries`` are (source, code, record)."""
    raw = spark.createDataFrame([(i + 1, s, c, r, NOW) for i, (s, c, r) in enumerate(base)], RAW_PRODUCTS)
    lines = [
        (i, "f", i, s, NOW + dt.timedelta(days=i), json.dumps({"code": c, **json.loads(r)})) for i, (s, c, r) in enumerate(deliveries)
    ]
    logits = [(1, LOW, "database", "m", 9.0, 0.0, 0.0, NOW), (2, HIGH, "database", "m", 0.0, 0.0, 9.0, NOW)]
    logits = spark.createDataFrame(logits, LABEL_LOGITS)
    store = commands.FootprintStore(spark, f"{root}/store", raw)
    parsed = commands.ingest_lines(store, spark.createDataFrame(lines, FEED_LINES), f"{root}/ingest", NOW)["lines"]
    commands.parse(store, f"{root}/parse", NOW)
    commands.classify(store, logits, NOW)
    return store, parsed, logits


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_refresh_takes_the_latest_named_record(spark, scratch):
    base = [("s", "a", record(LOW)), ("s", "a", record("Clay")), ("s", "b", record(LOW)), ("s", "n", '{"product_name": " "}'), ("s", None, "{}")]
    deliveries = [
        ("t", "a", record(LOW, "Mint")), ("t", "a", record(HIGH)), ("t", "a", record(LOW, product_name=" ")),
        ("t", "n", record(LOW)), ("t", "new", record(LOW)), ("t", "new", record(LOW, HIGH)),
    ]
    store, lines, logits = filled(spark, scratch, base, deliveries)
    found = revision.refresh(store, f"{scratch}/next", lines, logits, f"{scratch}/refresh", NOW)
    assert rows(found) == sorted([
        ("a", 1, [HIGH], [LOW], 1.0, "low", 3.0, "high"),
        ("n", 3, [LOW], [], None, None, 1.0, "low"),
        ("new", 5, [HIGH], [], 1.0, "low", 2.0, "medium"),
    ], key=repr)
    new = commands.FootprintStore(spark, f"{scratch}/next")
    assert rows(new.links(), "code", "inci_name") == [("a", HIGH), ("b", LOW), ("n", LOW), ("new", LOW), ("new", HIGH)]
    assert rows(new.ratings(), "code", "avg_score") == [("a", 3.0), ("b", 1.0), ("n", 1.0), ("new", 2.0)]
    ids = {r.product_code: r.id for r in store.raw().orderBy("id", ascending=False).collect()}
    assert rows(new.raw(), "product_code", "id") == sorted(ids.items(), key=repr)
    assert {r.code: r.id for r in new.products().collect()} == {c: i for c, i in ids.items() if c}
    # The old store is as it was, and refreshing again changes nothing.
    assert ("new", HIGH) not in rows(store.links(), "code", "inci_name")
    again = revision.refresh(new, f"{scratch}/last", lines, logits, f"{scratch}/again", NOW)
    assert again.where("size(added) + size(removed) > 0 or not (old_score <=> new_score)").count() == 0
    last = commands.FootprintStore(spark, f"{scratch}/last")
    for table in ("links", "ratings", "registry", "products"):
        assert rows(getattr(last, table)()) == rows(getattr(new, table)())


def test_withdrawn_source_makes_room_for_others(spark, scratch):
    base = [("lab", "a", record(HIGH)), ("s", "b", record(LOW)), ("lab", "twice", record(LOW)), ("s", "twice", record(HIGH)), ("lab", None, "{}")]
    deliveries = [
        ("lab", "a", record(LOW)), ("t", "a", record(LOW)), ("s", "a", record(HIGH)), ("lab", "gone", record("Clay")),
        ("lab", "b", record(HIGH)), ("t", "late", record(LOW)),
    ]
    store, lines, logits = filled(spark, scratch, base, deliveries)
    found = revision.withdraw(store, f"{scratch}/next", "lab", lines, logits, f"{scratch}/withdraw", NOW)
    assert rows(found) == [("a", "t", 1, "high", "low"), ("gone", None, None, None, None), ("twice", None, None, "low", None)]
    new = commands.FootprintStore(spark, f"{scratch}/next")
    assert rows(new.raw(), "source", "product_code") == [("s", "b"), ("s", "twice"), ("t", "a"), ("t", "late")]
    assert rows(new.ratings(), "code", "avg_score") == [("a", 1.0), ("b", 1.0), ("late", 1.0), ("twice", 3.0)]
    assert rows(new.registry(), "inci_name") == [(LOW,), ("Clay",), (HIGH,)]
    again = revision.withdraw(new, f"{scratch}/last", "lab", lines, logits, f"{scratch}/again", NOW)
    assert rows(again) == []
    assert rows(commands.FootprintStore(spark, f"{scratch}/last").raw()) == rows(new.raw())


def test_spellings_of_a_barcode_become_one_product(spark, scratch):
    base = [("s", "0012", record(HIGH)), ("s", "000", record(LOW)), ("s", "0", record(LOW)), ("s", "A1", record(LOW)), ("s", " ", record(LOW))]
    deliveries = [("t", "12", record(LOW)), ("u", " 12 ", record(LOW)), ("t", "A1\t", record(LOW)), ("t", "0A1", record(LOW)), ("t", "120", record(LOW))]
    store, _, _ = filled(spark, scratch, base, deliveries)
    found = revision.merge_barcodes(store, f"{scratch}/next", f"{scratch}/merge", NOW)
    merged = [("12", ["0012", "12", " 12 "], "0012", ["s", "t", "u"]), ("A1", ["A1", "A1\t"], "A1", ["s", "t"])]
    assert rows(found) == merged
    new = commands.FootprintStore(spark, f"{scratch}/next")
    left = ["0012", "000", "0", "A1", " ", "0A1", "120"]
    for table, column in ((new.raw(), "product_code"), (new.products(), "code"), (new.links(), "code"), (new.ratings(), "code")):
        assert rows(table, column) == sorted([(c,) for c in left], key=repr)
    codes = {r.product_code: r.kept_code for r in spark.read.parquet(new.path("merged_codes")).collect()}
    assert codes == {c: kept for _, spellings, kept, _ in merged for c in spellings}
    assert rows(revision.merge_barcodes(new, f"{scratch}/last", f"{scratch}/again", NOW)) == []


def test_brand_trend_follows_records_in_force(spark):
    month = lambda m: dt.date(2025, m, 1)
    schema = "product_code string, month date, brands string, avg_score double, estimated_impact string"
    data = [
        ("a", None, "X, Y", 3.0, "high"), ("a", month(3), "X", 1.0, "low"), ("a", month(4), None, 1.0, "low"),
        ("b", month(2), "X", 2.0, "medium"), ("b", month(5), "X", None, None), ("c", month(5), "Y", 1.1, "low"), ("c", month(6), "Y", 1.7, "medium"),
    ]
    found = trends.brand_impact_trend(spark.createDataFrame(data, schema)).orderBy("brand", "month")
    assert [tuple(r) for r in found.collect()] == [
        ("X", month(2), 2, 2.5, 50.0, None), ("X", month(3), 2, 1.5, 0.0, 2.5), ("X", month(4), 1, 2.0, 0.0, 1.5),
        ("Y", month(2), 1, 3.0, 100.0, None), ("Y", month(5), 1, 1.1, 0.0, 3.0), ("Y", month(6), 1, 1.7, 0.0, 1.1),
    ]
    assert rows(trends.brand_impact_trend(spark.createDataFrame(data[:1], schema))) == []
    assert rows(trends.brand_impact_trend(spark.createDataFrame([], schema))) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_brand_trend_ends_with_the_refreshed_ratings(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    trend = workflows.brand_impact_trend(spark, data)
    last = trend.where(F.col("month") == trend.agg(F.max("month")).first()[0])
    found = {r.brand: (r.product_count, pytest.approx(r.mean_score), pytest.approx(r.pct_high)) for r in last.collect()}

    store = commands.FootprintStore(spark, f"{scratch}/store", load(spark, data, "raw_products"))
    logits = load(spark, data, "label_logits")
    lines = commands.ingest_lines(store, load(spark, data, "feed_lines"), f"{scratch}/ingest", NOW)["lines"]
    # Codes of the feeds alone have a record in force from their first named delivery on.
    revision.refresh(store, f"{scratch}/next", lines, logits, f"{scratch}/refresh", NOW)
    new = commands.FootprintStore(spark, f"{scratch}/next")
    model = FootprintModel(spark, revision.first_stored(new.raw()), logits, workspace=f"{scratch}/model")
    rated = model.products.join(model.ratings.where("avg_score is not null"), "code")
    brands = rated.withColumn("brand", F.explode(F.split("brands", ", "))).groupBy("brand").agg(
        F.count("*").alias("n"), F.avg("avg_score").alias("mean"), (100 * F.avg((F.col("estimated_impact") == "high").cast("int"))).alias("high")
    )
    assert {r.brand: (r.n, r["mean"], r.high) for r in brands.collect()} == found != {}
