"""Compaction of streamed batches, lasting views, the constraint audit and single CSV files, on made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F
from test_streaming import _write_file

from leafscore.operators import quality, reports
from leafscore.plans import commands, quality_log
from leafscore.sources import csv_files
from leafscore.sources.tables import FEED_LINES, LABEL_LOGITS, RAW_PRODUCTS
from leafscore.streaming import ingest_stream

NOW = dt.datetime(2026, 1, 1)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_compaction_changes_no_row(spark, scratch):
    landing, store, progress = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/progress"
    base = spark.createDataFrame([(1, "old", "A", '{"code":"A"}', NOW), (2, "old", None, "{}", NOW)], RAW_PRODUCTS)
    for i in range(6):
        _write_file(landing, f"f{i}", [f'{{"code":"c{j}","from":{i}}}' for j in range(i, i + 3)] + ['{"code":"A"}', "{bad"], 100 - 10 * i)
    run = lambda size: ingest_stream.run_to_completion(spark, landing, base, store, progress, batch_bytes=size)
    before = _rows(run(1))
    assert len(before) == 2 + 8 and len([f for f in os.listdir(f"{store}/raw_stream") if "=" in f]) == 6
    assert ingest_stream.compact(spark, store)
    assert _rows(ingest_stream.store_contents(spark, base, store)) == before
    assert not ingest_stream.compact(spark, store)
    (folder,) = os.listdir(f"{store}/compacted")
    assert len([f for f in os.listdir(f"{store}/compacted/{folder}") if f.endswith(".parquet")]) == 1
    assert _rows(run(1 << 30)) == before
    # An earlier record that arrives after the compaction still wins; the files come in one batch.
    for i in range(3):
        _write_file(landing, f"late{i}", ['{"code":"c0","from":"late"}'], i)
    after = run(1 << 30)
    assert '"late"' in after.where("product_code = 'c0'").first().record and after.count() == len(before)
    assert len([f for f in os.listdir(f"{store}/raw_stream") if "=" in f]) == 7
    assert ingest_stream.compact(spark, store)
    assert _rows(ingest_stream.store_contents(spark, base, store)) == _rows(after)


def test_views_last_and_show_what_is_added(spark, scratch):
    record = '{"product_name": "Soap", "ingredients_text": "Ingredients: Aqua, Glycerin"}'
    raw = lambda *codes: spark.createDataFrame([(i, "s", c, record, NOW) for i, c in enumerate(codes)], RAW_PRODUCTS)
    logits = spark.createDataFrame([(1, "Aqua", "database", "m", 5.0, 0.0, 0.0, NOW)], LABEL_LOGITS)
    store = commands.FootprintStore(spark, f"{scratch}/store", raw("1"))
    commands.parse(store, f"{scratch}/w1", NOW)
    commands.classify(store, logits, NOW)
    counts = {r.view_name: r.row_count for r in commands.create_analytics_views(store).collect()}
    assert counts == {"ingredients_co2": 2, "products_co2": 1, "product_ingredients_bridge": 2, "dim_impact": 4}
    other = spark.newSession()
    for name, expected in {
        "ingredients_co2": reports.ingredients_co2(store.registry(), store.labels()),
        "products_co2": reports.products_co2(store.flagged_products(), store.ratings()),
        "dim_impact": reports.dim_impact(spark),
    }.items():
        assert _rows(other.table(name)) == _rows(expected) and other.table(name).dtypes == expected.dtypes
    store = commands.FootprintStore(spark, f"{scratch}/store", raw("1", "2"))
    commands.parse(store, f"{scratch}/w2", NOW)
    assert sorted(r.estimated_impact for r in other.table("products_co2").collect()) == ["low", "unknown"]


def test_constraint_audit_counts_each_broken_rule(spark):
    make = spark.createDataFrame
    raw = make([(1, "s", "a", "{}", NOW), (1, None, "a", None, NOW), (None, "s", None, "{}", NOW)], RAW_PRODUCTS)
    products = make(
        [("a", "s", "n", "ml"), ("a", "s", None, "oz"), (None, "s", "n", None), ("x", "t", "n", "kg")],
        "code string, source string, product_name string, unit string",
    )
    registry = make([("Aqua",), ("Aqua",), (None,)], "inci_name string")
    links = make([("a", "Aqua", 101.0), ("a", "Aqua", None), ("b", "Rose", 0.0)], "code string, inci_name string, percentage_estimated double")
    labels = make([("Aqua", "low"), ("Aqua", None), ("Mint", "odd")], "inci_name string, estimated_impact string")
    ratings = make([("a", None), ("q", "huge")], "code string, estimated_impact string")
    audit = quality.constraint_audit(raw, products, registry, links, labels, ratings)
    assert {(r.table_name, r.rule): r.violations for r in audit.collect()} == {
        ("raw_products", "id_not_null"): 1, ("raw_products", "id_unique"): 2, ("raw_products", "source_not_null"): 1,
        ("raw_products", "raw_json_not_null"): 1, ("raw_products", "product_code_unique"): 2,
        ("products", "name_not_null"): 1, ("products", "code_not_null"): 1, ("products", "source_code_unique"): 2,
        ("products", "unit_allowed"): 1, ("products", "raw_row_exists"): 1,
        ("ingredients", "name_not_null"): 1, ("ingredients", "name_unique"): 2,
        ("links", "pair_unique"): 2, ("links", "percentage_range"): 1, ("links", "product_exists"): 1, ("links", "ingredient_exists"): 1,
        ("labels", "ingredient_unique"): 2, ("labels", "impact_allowed"): 2, ("labels", "ingredient_exists"): 1,
        ("ratings", "product_unique"): 0, ("ratings", "impact_allowed"): 1, ("ratings", "product_exists"): 1,
    }
    empty = quality.constraint_audit(*[t.limit(0) for t in (raw, products, registry, links, labels, ratings)])
    assert empty.count() == 22 and empty.where("passed").count() == 22


def test_score_check_sees_scores_as_computed(spark):
    from leafscore.operators import impact

    # Made-up values: 5 is no impact value, and the sum of tenths is a little above 3.
    links = [("a", 5, 1.0), ("b", 3, 0.1), ("b", 3, 0.1), ("b", 3, 0.2), ("c", 1, 0.0), ("d", 1, 1.0)]
    rated = impact.product_impact(spark.createDataFrame(links, "code string, impact_value int, percentage_estimated double"))
    assert {r.code: r.avg_score for r in rated.collect()} == {"a": 5.0, "b": 3.0, "c": None, "d": 1.0}
    assert tuple(quality.check_score_range(rated).first()) == ("score_range", 3, 1, 1 / 3, False)
    assert tuple(quality.check_score_range(rated.limit(0)).first()) == ("score_range", 0, 0, None, True)


def test_single_csv_file_has_one_header(spark, scratch):
    rows = spark.range(1000).select(F.col("id"), F.concat(F.lit('a "b",\n'), "id").alias("inci_name")).repartition(7)
    for _ in range(2):
        csv_files.write_single_csv(rows, f"{scratch}/names")
    (name,) = [f for f in os.listdir(f"{scratch}/names") if f.endswith(".csv")]
    with open(f"{scratch}/names/{name}", encoding="utf-8") as file:
        assert file.read().count("inci_name") == 1
    assert _rows(csv_files.read_csv(spark, f"{scratch}/names", csv_files.INGREDIENTS_CSV)) == _rows(rows)


def test_ids_never_clash_and_keep_store_order(spark, scratch):
    record = lambda name: f'{{"product_name":"Soap","ingredients_text":"{name}, Aqua"}}'
    base = spark.createDataFrame([(7, "s", "old", record("Rose"), NOW), (9, "s", "older", record("Mint"), NOW)], RAW_PRODUCTS)
    store = commands.FootprintStore(spark, f"{scratch}/store", base)
    names = {}
    for step, codes in enumerate([["z", "b"], ["a", "z", "y"]]):
        lines = [(i, "f", i, "s", NOW, f'{{"code":"{c}",{record(c * 4)[1:]}') for i, c in enumerate(codes)]
        lines = spark.createDataFrame(lines, FEED_LINES).repartition(3)
        commands.ingest_lines(store, lines, f"{scratch}/ingest{step}", NOW)
        commands.parse(store, f"{scratch}/parse{step}", NOW)
        registry = {r.inci_name: r.id for r in store.registry().collect()}
        assert len(set(registry.values())) == len(registry) and registry.items() >= names.items()
        names = registry
    raw = store.raw().orderBy("id").collect()
    assert [r.product_code for r in raw] == ["old", "older", "z", "b", "a", "y"]
    ids = {r.product_code: r.id for r in raw}
    links = {(r.product_id, r.ingredient_id) for r in store.links().collect()}
    assert links == {(ids[r.code], names[r.inci_name]) for r in store.links().collect()} and len(links) == 12
    assert {r.code: r.id for r in store.products().collect()} == ids


def test_quality_history_continues_from_load_to_load(spark, scratch):
    base = [(1, "s", "a", '{"product_name":"Soap","brands":"acme","ingredients_text":"Aqua, Rose"}', NOW), (2, "s", None, "{}", NOW)]
    day = lambda month, n: dt.datetime(2026, month, n)
    lines = [
        (1, "f", 1, "s", day(1, 5), '{"code":"a","product_name":"Later"}'),
        (2, "f", 2, "s", day(1, 31), '{"code":"b","product_name":"Oil","brands":"acme","ingredients_text":"Aqua, Mint, Aqua"}'),
        (3, "f", 3, "s", day(3, 1), '{"code":"c","product_name":"Comb"}'),
        (4, "g", 1, "s", day(4, 2), "{bad"),
        (5, "g", 2, "s", day(4, 3), '{"code":"b","product_name":"Oil","ingredients_text":"Clay"}'),
        (6, "g", 3, "s", day(4, 4), '{"code":"d","product_name":" "}'),
    ]
    found = []
    for cuts in ([0, 6], [0, 2, 4, 6]):
        root = f"{scratch}/{len(cuts)}"
        store = commands.FootprintStore(spark, f"{root}/store", spark.createDataFrame(base, RAW_PRODUCTS))
        for a, b in zip(cuts, cuts[1:]):
            load = spark.createDataFrame(lines[a:b], FEED_LINES)
            commands.ingest_lines(store, load, f"{root}/ingest{a}", NOW)
            quality_log.update(store, load, f"{root}/figures{a}")
        found.append([tuple(r) for r in quality_log.history(store).orderBy("month").collect()])
        assert spark.read.parquet(f"{root}/figures{cuts[-2]}/parsed_products").count() == (3 if len(cuts) == 2 else 0)
    month = lambda m: dt.date(2026, m, 1)
    # month, raw rows, products, with ingredients, coverage, without brand, brands, names, links
    assert found[0] == found[1] == [
        (month(1), 3, 2, 2, 100.0, 0, 1, 3, 4),
        (month(2), 3, 2, 2, 100.0, 0, 1, 3, 4),
        (month(3), 4, 3, 2, 200 / 3, 1, 1, 3, 4),
        (month(4), 5, 3, 2, 200 / 3, 1, 1, 3, 4),
    ]
