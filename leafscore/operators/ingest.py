"""Ingest: pick the first record per product code and append unseen codes to the raw store.

A record qualifies when it is a JSON object with a product code (see
:mod:`leafscore.sources.feed`).  Codes are unique across sources: the first qualifying
record per code in arrival order wins, unless the store already holds the code, and later
copies are ignored.

Every export re-sends some codes, so one code may own a large share of all lines.  Winners
are chosen by arrival alone: Spark aggregates each map partition first, so a hot code
travels the shuffle as one small row per partition, and only winners' records are fetched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafscore.functions import jsonval as J
from leafscore.sources.feed import classify_lines


def qualifying(records: DataFrame, order: list[str]) -> DataFrame:
    """Records that have a product code, with ``record`` (JSON text) and ``arrival``.

    ``arrival`` is a struct of the ``order`` columns that sorts records in arrival order.
    A record without a parsed value ``v`` keeps its own text.
    """
    text = F.to_json("v")
    if "text" in records.columns:
        text = F.coalesce(text, "text")
    return (
        records.filter(F.col("product_code").isNotNull())
        .withColumn("record", text)
        .withColumn("arrival", F.struct(*order))
    )


def feed_attempts(lines: DataFrame) -> DataFrame:
    """Qualifying records of JSON-lines feed lines, in arrival order.

    ``lines`` may already carry ``kind`` and ``v`` from :func:`classify_lines`
    (for instance read back from a materialized copy); otherwise they are parsed.
    """
    classified = lines if "kind" in lines.columns else classify_lines(lines)
    return qualifying(classified, ["received_at", "feed_file", "line_no", "line_id"])


def first_per_code(attempts: DataFrame, payload: list[str], pick: Callable[[Column], Column] = F.min) -> DataFrame:
    """The earliest attempt per product code, with the ``payload`` columns; the latest if ``pick`` is ``max``.

    ``attempts`` come from stored or cached rows with a number ``row`` of their own, which
    fetches the winners and decides between repeated rows.
    """
    first = attempts.groupBy("product_code").agg(pick(F.struct("arrival", "row")).alias("first"))
    winners = attempts.join(first.select("first.row"), "row", "left_semi")
    if "text" not in attempts.columns:
        # Only winners are written out as JSON; the join would otherwise have that done for every attempt.
        winners = winners.withColumn("record", F.to_json("v"))
    return winners.select("product_code", "arrival", *payload)


def new_codes(winners: DataFrame, store: DataFrame) -> DataFrame:
    """Winners whose code the store does not hold yet."""
    stored = store.filter(F.col("product_code").isNotNull()).select("product_code")
    return winners.join(stored, "product_code", "left_anti")


def attempt_counts(lines: DataFrame) -> DataFrame:
    """Per feed file: record lines, error lines and attempted (qualifying) records."""
    c = lines if "kind" in lines.columns else classify_lines(lines)
    return c.groupBy("feed_file").agg(
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(F.col("kind") == "error").alias("errors"),
        F.count("product_code").alias("attempted"),
    )


def store_offers(store: DataFrame) -> DataFrame:
    """Stored raw rows as offers that always come first (kind 0)."""
    return store.filter(F.col("product_code").isNotNull()).select(
        "product_code",
        "source",
        F.lit(0).alias("kind"),
        F.struct(
            F.lit(None).cast("timestamp_ntz").alias("received_at"),
            F.lit(None).cast("string").alias("feed_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("bigint").alias("line_id"),
        ).alias("arrival"),
        F.to_json(F.try_parse_json("raw_json")).alias("record"),
    )


def feed_offers(lines: DataFrame) -> DataFrame:
    return feed_attempts(lines).select("product_code", "source", F.lit(1).alias("kind"), "arrival", "record")


def cross_source_codes(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Codes offered by two or more sources, and the source whose record is kept.

    The distinct sources of a code are few (bounded by the number of feeds), so
    collecting them per code is safe even for a code that every export re-sends.
    """
    offers = store_offers(store).unionByName(feed_offers(lines))
    agg = offers.groupBy("product_code").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count("*").alias("offers"),
        F.min(F.struct("kind", "arrival", "source")).alias("first"),
    )
    return agg.filter(F.size("sources") >= 2).select(
        "product_code", "sources", "offers", F.col("first.source").alias("kept_source")
    )


def ignored_updates(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Per code: later feed records ignored by first-wins ingest, and how many differ.

    Records are compared by their canonical JSON (keys sorted, no white space)
    through a 64-bit hash.  Identical copies are counted together before the
    shuffle, so a code re-sent in every export costs one row per distinct
    version and partition.
    """
    offers = store_offers(store).unionByName(feed_offers(lines)).withColumn("h", F.xxhash64("record"))
    per_version = offers.groupBy("product_code", "h").agg(
        F.min(F.struct("kind", "arrival")).alias("first"),
        F.count_if(F.col("kind") == 1).alias("feed_n"),
        F.max(F.when(F.col("kind") == 1, F.col("arrival.received_at"))).alias("last_feed"),
    )
    per_code = per_version.groupBy("product_code").agg(
        F.min("first").alias("kept"),
        F.sum("feed_n").alias("feed_n"),
        F.min_by("feed_n", "first").alias("same_as_kept"),
        F.max("last_feed").alias("last_received_at"),
    )
    kept_from_feed = F.col("kept.kind") == 1
    ignored = F.col("feed_n") - F.when(kept_from_feed, 1).otherwise(0)
    return (
        per_code.withColumn("ignored", ignored.cast("bigint"))
        .filter(F.col("ignored") >= 1)
        .select(
            "product_code",
            F.when(kept_from_feed, F.lit("feed")).otherwise(F.lit("store")).alias("kept_from"),
            "ignored",
            (F.col("feed_n") - F.col("same_as_kept")).cast("bigint").alias("differing"),
            "last_received_at",
        )
    )


def approx_distinct_profile(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed source: qualifying records, and HyperLogLog estimates of distinct
    product codes and distinct raw brand strings (relative standard error ``rsd``)."""
    brands = J.nonempty_text(J.field(F.col("v"), "brands"))
    return (
        feed_attempts(lines)
        .withColumn("brands_text", brands)
        .groupBy("source")
        .agg(
            F.count("*").alias("records"),
            F.approx_count_distinct("product_code", rsd).cast("double").alias("approx_codes"),
            F.approx_count_distinct("brands_text", rsd).cast("double").alias("approx_brand_lists"),
        )
    )
