"""Label texts and documents of many megabytes, made up for the test, are read in linear time."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from leafscore.functions import jsonval as J
from leafscore.functions.text import split_top_level, utrim
from leafscore.operators.ingredients import explode_text_ingredients
from leafscore.plans import commands
from leafscore.sources import feed
from leafscore.sources.tables import FEED_DOCUMENTS, RAW_PRODUCTS

NOW = dt.datetime(2026, 1, 1)


def _split(text):
    """The rule as one look-ahead pattern, which takes quadratic time."""
    return [x for x in re.split(r",\s*(?![^(]*\))", text) if x]


def test_top_level_split_follows_the_rule(spark):
    texts = [
        "a, b,c", "a (b, c), d", "a, b) c, d", "a (b, c, d", "a ((b, c), d), e", "(a,b),(c,d", ",,", "", "x\x01c,y\x01e (p\x01c, q)",
        "a,  b)", "a) , (b, c) d, e", "a,\n(b,\n c),\td",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", split_top_level(F.col("t")).alias("items")).collect()
    assert [r["items"] for r in rows] == [_split(r["t"]) for r in rows]


def test_long_labels(spark):
    names = [f"rose {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]} oil" for i in range(200_000)]
    labels = [", ".join(names), ",".join(["mint (leaf, stem)"] * 200_000), "," * 10_000_000, "x" + " " * 5_000_000 + "y", "-" * 5_000_000 + "abc"]
    products = spark.createDataFrame([(str(i), t) for i, t in enumerate(labels)], "code string, t string")
    parsed = J.with_value(products, "v", F.parse_json(F.to_json(F.struct(F.col("t").alias("ingredients_text")))))
    found = explode_text_ingredients(parsed).groupBy("code").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    assert {r.code: (r.n, r["last"]) for r in found.collect()} == {"0": (200_000, 200_000), "1": (200_000, 200_000), "3": (1, 1), "4": (1, 1)}
    assert spark.createDataFrame([(" \x85a" + " " * 3_000_000 + "b\n ",)], "t string").select(F.length(utrim(F.col("t")))).first()[0] == 3_000_002


BODIES = [
    '[{"code":1.0,"parts":[{"code":1}]}, {"code": 1e3 },\n{"code":123456789012345678901234567890123456789012}]',
    '[{"x":"\\"code\\":5, {","code":3.50},{"code":"1.0"},{"code":0.0},{"x":{"code":9}},{"code":7,"code":8}]',
]
CODES = {"1.0", "1e3", "123456789012345678901234567890123456789012", "3.50", "8"}


def test_number_codes_in_documents_and_lines(spark, scratch):
    docs = spark.createDataFrame([(i, f"{i}.json", "s", NOW, b) for i, b in enumerate(BODIES)], FEED_DOCUMENTS)
    store = commands.FootprintStore(spark, f"{scratch}/store")
    added = commands.ingest_documents(store, docs, f"{scratch}/work", NOW)["inserted"]
    assert sorted(r.product_code for r in added.collect()) == sorted(CODES)
    lines = [text for body in BODIES for text in feed.element_texts(body)]
    rows = spark.createDataFrame([(i, "f", i, "s", NOW, line) for i, line in enumerate(lines)], "line_id long, feed_file string, line_no long, source string, received_at timestamp_ntz, line string")
    assert {r.product_code for r in feed.classify_lines(rows).collect()} == CODES | {None}


def test_one_record_too_large_for_a_variant(spark, scratch):
    large = '{"code":"big","text":"' + "x" * 34_000_000 + '"}'
    docs = spark.createDataFrame([(1, "a.json", "s", NOW, f'[{{"code":"a"}},{large},{{"code":"b"}}]')], FEED_DOCUMENTS)
    store = commands.FootprintStore(spark, f"{scratch}/store")
    found = commands.ingest_documents(store, docs, f"{scratch}/work", NOW)
    assert {r[0]: r[1] for r in found["inserted"].select("product_code", F.length("record")).collect()} == {"a": 12, "big": len(large), "b": 12}
    assert found["failed"].count() == 0


@pytest.mark.parametrize("text", ["[1,]", "[1 2]", "[NaN]", "[1]]", "{", '["a\nb"]', "[" * 100_000, ""])
def test_invalid_documents(text):
    assert feed.element_texts(text) is None


def test_no_aggregate_carries_the_record(spark, scratch):
    rows = [(1, "s", "1", "{}", NOW)]
    store = commands.FootprintStore(spark, scratch, spark.createDataFrame(rows, RAW_PRODUCTS))
    attempts = feed.classify_lines(spark.createDataFrame([(1, "f", 1, "s", NOW, '{"code":"2"}')], "line_id long, feed_file string, line_no long, source string, received_at timestamp_ntz, line string"))
    from leafscore.operators import ingest

    winners = ingest.first_per_code(ingest.feed_attempts(attempts.withColumn("row", F.lit(1))), ["source", "record"])
    plan = ingest.new_codes(winners, store.raw())._jdf.queryExecution().optimizedPlan().toString()
    assert winners.count() == 1
    assert not [line for line in plan.splitlines() if "Aggregate" in line and ("record" in line or "to_json" in line)]
