"""Near duplicates by SimHash fingerprints and BK-trees.

A text is lower-cased (A-Z), split into words at ASCII white space and cut into word
shingles; each bit of its 64-bit fingerprint is the majority of that bit over the XXH64
hashes of all shingles.  Texts whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked texts form groups.

BK-trees find the links.  One tree over all fingerprints would neither fit a task nor
prune well, so the trees are sharded: the 64 bits are cut into ``max_bits + 4`` blocks,
two linked fingerprints agree on at least four of them, and each choice of four blocks
and their bits is a shard.  A shard's tree meets exactly the fingerprints that can have
a link in it, by one shuffle of distinct fingerprints, in place of a broadcast that would
grow with the corpus.  A shard holds distinct fingerprints that agree on two thirds of
their bits, which bounds its size however many copies a text has.  Each task reduces its
links to one edge per fingerprint, so groups of thousands give thousands of edges, not
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.bk_trees import Forest, joined
from leafscore.llm.components import connected_components
from leafscore.llm.tables import KeyFilter, bound_arrow_batches, load, materialise

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHINGLES_AT_ONCE = 65_536
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned number; 0 if it has no words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined_words = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :] - 1
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[i : i + SHINGLES_AT_ONCE].tolist(), ends[i : i + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined_words[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                names=["id", "text_key", "print"],
            )

    return run


def _shard_masks(max_bits: int) -> list[int]:
    """Masks of each choice of four of the ``max_bits + 4`` blocks of the 64 bits."""
    bounds = np.linspace(0, 64, max_bits + 5).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [sum(choice) for choice in combinations(blocks, 4)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shard_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        choice, shard, prints = (table[c].to_numpy() for c in ("choice", "shard", "print"))
        order = np.lexsort((prints, shard, choice))
        choice, shard, prints = choice[order], shard[order], prints[order]
        number = np.cumsum((np.diff(shard, prepend=shard[:1]) != 0) | (np.diff(choice, prepend=choice[:1]) != 0))
        forest = Forest(number, prints.view(np.uint64))
        label = joined(len(prints), forest.links(max_bits))
        linked = label != np.arange(len(label))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[linked]), pa.array(prints[label[linked]])], names=["print", "other"]
        )

    return run


def fingerprint_table(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text_key, print) of every row, stored; ``text_key`` is a digest of the text."""
    bound_arrow_batches(docs.sparkSession)
    rows = docs.select(
        docs[id_col].alias("id"), docs[text_col].alias("text"), F.sha2(F.coalesce(docs[text_col], F.lit("")), 256).alias("text_key")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return materialise(
        rows.mapInArrow(_fingerprints(shingle_words), f"id {id_type}, text_key string, print long"), "fingerprints"
    )


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, component) of the distinct ``print`` values that have a neighbour within ``max_bits``."""
    shards = F.array(
        *[
            F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(mask).cast("long")).alias("shard"))
            for i, mask in enumerate(_shard_masks(max_bits))
        ]
    )
    sharded = prints.select("print").distinct().select("print", F.inline(shards)).repartition("choice", "shard")
    return connected_components(sharded.mapInArrow(_shard_links(max_bits), "print long, other long"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links, the row's own included.

    Null and blank texts have fingerprint zero and link like any other.  Null ids are
    passed over when the smallest is sought; a group without any id has none.
    """
    table = fingerprint_table(docs.select(id_col, text_col), shingle_words, id_col, text_col)
    first = materialise(table.groupBy("print").agg(F.min("id").alias("first")), "first-ids")
    linked = link_fingerprints(first, max_bits).withColumnRenamed("node", "print")
    smallest = first.join(linked, "print").groupBy("component").agg(F.min("first").alias("smallest"))
    groups = first.join(linked.join(smallest, "component"), "print", "left").select(
        "print", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id")
    )
    groups = materialise(groups, "near-duplicate-groups")
    return table.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, columns unchanged.

    The row with the smallest id stays (null ids last).  Rows outside groups are passed
    on where they are read; only rows of groups are shuffled.
    """
    table = fingerprint_table(docs.select(id_col, text_col), shingle_words, id_col, text_col)
    counts = materialise(table.groupBy("print").agg(F.count("*").alias("n")), "fingerprint-counts")
    linked = link_fingerprints(counts, max_bits).withColumnRenamed("node", "print")
    grouped = counts.join(linked, "print", "left").where("n > 1 or component is not null")
    grouped = grouped.select("print", F.coalesce("component", "print").alias("group"))
    texts = materialise(
        table.select("text_key", "print").distinct().join(grouped, "print").select("text_key", "group"), "grouped-texts"
    )
    key = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    filter_ = KeyFilter(texts.select(F.xxhash64("text_key")))
    rows = filter_.possible(docs, F.xxhash64(key))
    rows = materialise(
        rows.select(
            F.struct(*[rows[c] for c in docs.columns]).alias("doc"),
            key.alias("text_key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "near-duplicate-rows",
    )
    row_id = F.col("doc")[id_col]
    members = materialise(rows.select("text_key", "row", row_id.alias("id")).join(texts, "text_key"), "group-members")
    stays = members.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("keep"))
    dropped = members.select("row").join(stays.select("keep.row"), "row", "left_anti")
    return filter_.impossible(docs, F.xxhash64(key)).unionByName(
        rows.join(dropped, "row", "left_anti").select("doc.*")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return group_near_duplicates(load(spark, data_dir, "documents"))
