"""Stores, positions and labels: layouts, missing tables, large inputs and reruns."""

import datetime as dt

from pyspark.sql import functions as F

from leafscore.operators.classify import softmax_top
from leafscore.operators.ranking import global_position
from leafscore.plans import commands
from leafscore.plans.model import FootprintModel
from leafscore.sources.store import TableStore
from leafscore.sources.tables import RAW_PRODUCTS

NOW = dt.datetime(2026, 1, 1)


def _values(df):
    return sorted(r.k for r in df.collect())


def test_overwrite_and_append_in_any_order(spark, scratch):
    store = TableStore(spark, scratch)
    rows = lambda *keys: spark.createDataFrame([(k, 1) for k in keys], "k string, v int")
    schema = rows("a").schema
    assert _values(store.read("t", schema)) == []
    store.overwrite("t", rows("a"))
    assert _values(store.append_new("t", rows("a", "b"), ["k"])) == ["b"]
    assert _values(store.read("t", schema)) == ["a", "b"]
    store.overwrite("t", rows("c"))
    assert _values(store.read("t", schema)) == ["c"]
    store.overwrite("t", rows("c").limit(0))
    assert _values(store.read("t", schema)) == []


def test_positions_of_many_rows_are_whole_and_unique(spark):
    rows = spark.range(1_200_000).select(F.xxhash64("id").alias("x"), "id", F.lit("extra").alias("e"))
    placed = global_position(rows, [F.col("x").desc(), F.col("id")])
    found = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (1_200_000, 1, 1_200_000)
    assert placed.orderBy("position").first().x == rows.agg(F.max("x")).first()[0]


def test_softmax_of_extreme_logits(spark):
    rows = spark.createDataFrame([(-800.0, -801.0, -802.0), (900.0, 0.0, 900.0), (0.0, 0.0, 0.0)], "a double, b double, c double")
    found = rows.select(*softmax_top(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [(r[0], round(r[1], 4)) for r in found] == [("low", 0.6652), ("high", 0.5), ("high", 0.3333)]


def test_parse_reads_only_rows_without_a_product(spark, scratch):
    """A second parse looks at new rows alone, and a run stopped before its products is made good."""
    record = '{"product_name": "Soap", "ingredients_text": "Ingredients: Aqua, Glycerin"}'
    rows = lambda *ids: spark.createDataFrame([(i, "s", str(i), record, NOW) for i in ids], RAW_PRODUCTS)
    stopped = commands.FootprintStore(spark, scratch, rows(1, 2))
    commands.store_links(stopped, FootprintModel(spark, rows(1, 2), run_time=NOW))
    for step, ids in enumerate([(1, 2), (1, 2, 3)]):
        store = commands.FootprintStore(spark, scratch, rows(*ids))
        found = commands.parse(store, f"{scratch}/work{step}", NOW).collect()
        assert sorted((r.code, r.has_ingredients) for r in found) == [(str(i), True) for i in ids]
        assert spark.read.parquet(f"{scratch}/work{step}/parsed_products").count() == [2, 1][step]
        assert (store.links().count(), store.registry().count()) == (2 * len(ids), 2)


def test_parse_links_products_that_were_stored_alone(spark, scratch):
    record = '{"product_name": "Soap", "ingredients_text": "Ingredients: Aqua, Glycerin"}'
    raw = spark.createDataFrame([(1, "s", "1", record, NOW)], RAW_PRODUCTS)
    store = commands.FootprintStore(spark, scratch, raw)
    commands.store_products(store, FootprintModel(spark, raw, run_time=NOW))
    assert [r.has_ingredients for r in commands.parse(store, f"{scratch}/work", NOW).collect()] == [True]
    assert (store.links().count(), store.registry().count()) == (2, 2)
