"""Mixing sources to target weights by systematic sampling.

Targets are counted in words.  All sources together receive ``TOTAL_SHARE`` of the words
there are, split by weight; no source receives more than ``MAX_REPEATS`` times its own
words, and what a full source leaves over goes to the others by weight.

Inside a source every document is due the same number of copies, target / size.  The
expected copies are summed along the documents, one random offset is added per source,
and a document is emitted once for each whole number the running sum passes.  Documents
are ordered by size, which keeps the words taken within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafscore.llm.tables import load, materialise

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 20


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, repeats: float = MAX_REPEATS
) -> DataFrame:
    """``sources`` (source, source_size) with the words each is to give, ``target``.

    Sources take the weights in turn, ordered by name with null last.  Filling up by
    weight stops source after source at its ceiling, first those with the lowest ceiling
    per weight; ``level`` is the words per weight for the sources that are never full.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filled = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filled.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    return (
        sources.withColumn("weight", F.element_at(table, (turn % len(weights) + 1).cast("int")))
        .withColumn("ceiling", F.col("source_size") * float(repeats))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("full", F.col("ceiling") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("ceiling")).otherwise(F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def plan_copies(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    repeats: float = MAX_REPEATS,
    seed: int = SEED,
    source_col: str = "source",
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per input row: ``doc`` (the columns of ``keep``, or all), ``source``,
    ``size`` in words, ``source_size``, ``target`` and the ``copies`` to take.

    Null texts have size 0; null is a source of its own.  The running sum is built from
    range partitions that are numbered once and stored, plus one offset per partition and
    source, so no source has to fit one task.  Reruns give the same copies: rows that tie
    on every column are interchangeable.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in (keep or docs.columns)]).alias("doc"),
        docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*[docs[c] for c in docs.columns]).alias("tie"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["source", "size", "tie", "row"]
    numbered = materialise(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc", "source", "size", F.monotonically_increasing_id().alias("place")),
        "mixing-order",
    ).withColumn("part", F.shiftright("place", 33))
    runs = numbered.groupBy("part", "source").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("words")
    )
    runs = materialise(runs, "mixing-runs")
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    runs = runs.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select(
        F.col("r.part").alias("run_part"),
        F.col("r.source").alias("run_source"),
        (F.col("before") - F.col("first")).alias("shift"),
        "source_size",
        "target",
    )
    # One row per range partition and per source: small whatever the number of documents.
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1024)) / 1024
    rank = F.col("place") + F.col("shift")
    copies = F.floor(offset + rate * (rank + 1)) - F.floor(offset + rate * rank)
    return numbered.join(
        F.broadcast(runs), F.expr("part = run_part and source <=> run_source")
    ).select("doc", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated or left out as the mix takes it, columns unchanged."""
    planned = plan_copies(docs, **options).where("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    return plan_copies(load(spark, data_dir, "documents").select("doc_id", "source", "text"), keep=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
