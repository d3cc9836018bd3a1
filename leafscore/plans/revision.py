"""Change what a store already holds: newer records, a withdrawn source, one barcode stored twice.

The other commands only add to a store.  These three take records away or replace them, with
everything built from them.  Each writes the revised tables to a folder of its own and leaves
the old store as it is: readers move to the new folder once the command has returned, and a
run that was stopped is simply started again with another folder.  Only the records of changed
product codes are parsed again.  Logs of past loads stay with the old store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafscore.functions.text import utrim
from leafscore.operators import impact as I
from leafscore.operators import ingest as N
from leafscore.operators.classify import confidence_filter
from leafscore.operators.ingredients import link_rows
from leafscore.operators.products import product_name
from leafscore.plans.commands import FootprintStore, classify, rate, store_parsed, store_raw
from leafscore.plans.model import FootprintModel
from leafscore.sources.tables import RAW_PRODUCTS

RAW_COLUMNS = RAW_PRODUCTS.fieldNames()


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored in ``path``, so that every table made from them sees the same ones."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def first_stored(raw: DataFrame, key: str = "product_code") -> DataFrame:
    """The raw row with the smallest id per value of ``key``; a row stored twice counts once."""
    first = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias("id"))
    return raw.join(first, [key, "id"], "left_semi").dropDuplicates([key])


def revise(
    store: FootprintStore,
    root: str,
    raw: DataFrame,
    changed: DataFrame,
    logits: DataFrame | None,
    workspace: str,
    run_time: dt.datetime,
    fresh: DataFrame | None = None,
) -> tuple[FootprintStore, FootprintModel]:
    """Write a store in folder ``root`` that holds the raw rows ``raw``, and build anew what depends on them.

    Products, links and ratings of the codes in ``changed`` are built from these raw rows;
    those of other codes are taken over, and so are names, scores and labels.  Winning
    records in ``fresh`` (see :func:`leafscore.operators.ingest.first_per_code`) are added
    to the raw rows.  ``logits`` score names that are new to the store.  Returns the new store and the model of the changed codes.
    """
    new = FootprintStore(store.spark, root)
    new.overwrite("raw_products", raw.select(*RAW_COLUMNS))
    if fresh is not None:
        store_raw(new, fresh, run_time)
    for name, table in (("ingredients", store.registry()), ("ingredient_scores", store.scores()), ("ingredient_emissions", store.labels())):
        new.overwrite(name, table)
    codes = changed.select("product_code").distinct()
    for name, table in (("products", store.products()), ("product_ingredients", store.links())):
        new.overwrite(name, table.join(codes, table["code"] == codes["product_code"], "left_anti"))
    done = store.read("parsed_rows", raw.select("source", "product_code").schema)
    new.overwrite("parsed_rows", done.join(codes, "product_code", "left_anti").select("source", "product_code"))
    model = FootprintModel(store.spark, new.raw().join(codes, "product_code", "left_semi"), workspace=workspace, run_time=run_time)
    store_parsed(new, model)
    if logits is None:
        rate(new, run_time)
    else:
        classify(new, logits, run_time)
    return new, model


def _rated(model: FootprintModel, labels: DataFrame) -> DataFrame:
    """Ingredient names, score and label of each product code of ``model``; one record per code."""
    scored = I.scored_links(link_rows(model.parsed), model.products, labels)
    names = model.parsed.select("code", F.transform("links", lambda link: link["name"]).alias("names"))
    return names.join(I.product_impact(scored), "code", "left").select(
        F.col("code").alias("product_code"), "names", "avg_score", "estimated_impact"
    )


def refresh(
    store: FootprintStore, root: str, lines: DataFrame, logits: DataFrame, workspace: str, run_time: dt.datetime
) -> DataFrame:
    """Replace each stored record by its latest named delivery; how ingredients and rating changed.

    ``lines`` are parsed export lines that the store has ingested.  The record keeps its id.
    The refreshed store is written to ``root``.  Refreshing it again changes nothing.
    """
    named = N.feed_attempts(lines).where(product_name(F.col("v")).isNotNull())
    latest = _written(N.first_per_code(named, ["source", "line_id", "record"], pick=F.max), f"{workspace}/latest")
    raw = store.raw()
    kept = _written(first_stored(raw.join(latest, "product_code", "left_semi")), f"{workspace}/kept")
    replaced = latest.join(kept.select("product_code", "id"), "product_code").select(
        "id", "source", "product_code", F.col("record").alias("raw_json"), F.lit(run_time).cast("timestamp_ntz").alias("ingested_at")
    )
    others = raw.join(latest, "product_code", "left_anti").select(*RAW_COLUMNS)
    new, model = revise(store, root, others.unionByName(replaced), latest, logits, f"{workspace}/new", run_time)
    before = FootprintModel(store.spark, kept, workspace=f"{workspace}/old", run_time=run_time)
    old = _rated(before, new.labels()).toDF("product_code", "old_names", "old_score", "old_impact")
    now = _rated(model, new.labels()).toDF("product_code", "new_names", "new_score", "new_impact")
    pairs = latest.select("product_code", "line_id").join(old, "product_code", "left").join(now, "product_code", "left")

    def only(these: str, those: str) -> Column:
        none = F.array().cast("array<string>")
        return F.array_sort(F.array_except(F.coalesce(these, none), F.coalesce(those, none)))

    return pairs.select(
        "product_code", "line_id",
        only("new_names", "old_names").alias("added"), only("old_names", "new_names").alias("removed"),
        "old_score", "old_impact", "new_score", "new_impact",
    )


def withdraw(
    store: FootprintStore, root: str, source: str, lines: DataFrame, logits: DataFrame, workspace: str, run_time: dt.datetime
) -> DataFrame:
    """Delete one source's records; each code that lost one, with the record that takes its place.

    A code that no row holds any more goes to its first record from another source in
    ``lines``, the parsed export lines that the store has ingested.  The store without the
    source is written to ``root``.
    """
    raw = store.raw()
    own = F.col("source").eqNullSafe(F.lit(source))
    deleted, others = raw.where(own), raw.where(~own)
    lost = _written(first_stored(deleted), f"{workspace}/lost")
    free = lost.select("product_code").join(others, "product_code", "left_anti")
    offers = N.feed_attempts(lines).where(~own).join(free, "product_code", "left_semi")
    successors = _written(N.first_per_code(offers, ["source", "line_id", "record"]), f"{workspace}/successors")
    new, model = revise(store, root, others, lost, logits, f"{workspace}/new", run_time, fresh=successors)
    before = FootprintModel(store.spark, lost, workspace=f"{workspace}/old", run_time=run_time)
    old = _rated(before, new.labels()).select("product_code", F.col("estimated_impact").alias("old_impact"))
    now = new.ratings().select(F.col("code").alias("product_code"), F.col("estimated_impact").alias("new_impact"))
    taken = successors.select("product_code", F.col("source").alias("replaced_by"), "line_id")
    # A code that another row still holds has a rating, but no new record.
    taken = taken.join(now, "product_code", "left")
    rows = lost.select("product_code").join(taken, "product_code", "left").join(old, "product_code", "left")
    return rows.select("product_code", "replaced_by", "line_id", "old_impact", "new_impact")


def barcode(code: Column) -> Column:
    """A product code without padding, and without leading zeros if it is a number; NULL if nothing is left."""
    text = utrim(code)
    plain = F.when(text.rlike("^[0-9]+$"), F.regexp_replace(text, "^0+", "")).otherwise(text)
    return F.when(plain != "", plain)


def merge_barcodes(store: FootprintStore, root: str, workspace: str, run_time: dt.datetime) -> DataFrame:
    """Keep the first stored row of each barcode; the barcodes that had several product codes.

    The other rows go, with their products, links and ratings.  The merged store is written
    to ``root``; its table ``merged_codes`` leads from every code of a merged product to the
    code that was kept.
    """
    rows = store.raw().withColumn("barcode", barcode(F.col("product_code")))
    kept = _written(first_stored(rows, "barcode"), f"{workspace}/kept")
    sizes = rows.where("barcode is not null").groupBy("barcode").agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set("product_code")).alias("codes"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
    several = _written(sizes.where("rows > 1"), f"{workspace}/several")
    merged = several.where(F.size("codes") > 1).join(
        kept.select("barcode", F.col("product_code").alias("kept_code")), "barcode"
    )
    changed = several.select(F.explode("codes").alias("product_code"))
    raw = rows.where("barcode is null").unionByName(kept)
    new, _ = revise(store, root, raw, changed, None, f"{workspace}/new", run_time)
    new.overwrite("merged_codes", merged.select(F.explode("codes").alias("product_code"), "kept_code"))
    return merged.select("barcode", "codes", "kept_code", "sources")


def month_end_records(lines: DataFrame, raw: DataFrame, path: str) -> DataFrame:
    """The records that were each product code's newest at the end of a month, stored in ``path``.

    ``month`` is the first month in which a record was in force, NULL for a row of ``raw``.
    Every record has an id of its own.
    """
    named = N.feed_attempts(lines).where(product_name(F.col("v")).isNotNull())
    named = named.withColumn("month", F.trunc("received_at", "month")).where("month is not null")
    last = named.groupBy("product_code", "month").agg(F.max(F.struct("arrival", "row")).alias("last"))
    updates = named.join(last.select("last.row"), "row", "left_semi").select(
        "source", "product_code", F.col("record").alias("raw_json"), "month"
    )
    stored = first_stored(raw).select("source", "product_code", "raw_json", F.lit(None).cast("date").alias("month"))
    records = stored.unionByName(updates).withColumn("id", F.monotonically_increasing_id())
    return _written(records.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")), path)


def rated_records(records: DataFrame, logits: DataFrame, workspace: str) -> DataFrame:
    """``product_code``, ``month``, brands and rating of records that are each parsed alone."""
    model = FootprintModel(records.sparkSession, records, logits, workspace=workspace)
    # Scores of names that no record links meet no link, so the registry is not needed here.
    labels = confidence_filter(model.predictions).withColumnRenamed("ingredient_name", "inci_name")
    scored = link_rows(model.parsed, "raw_id").join(labels.select("inci_name", "estimated_impact"), "inci_name")
    scored = scored.withColumn("impact_value", I.impact_value(F.col("estimated_impact")))
    ratings = I.product_impact(scored, ["raw_id"]).drop("method")
    products = model.products.select("raw_id", "brands").join(ratings, "raw_id")
    return records.select(F.col("id").alias("raw_id"), "product_code", "month").join(products, "raw_id", "left").drop("raw_id")
