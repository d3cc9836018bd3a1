"""Exact duplicates by exchanging compressed fingerprints, then comparing bytes.

Two texts are equal when they are identical after each run of ASCII white space is
replaced by one space; a null text counts as empty.

1. Every input partition sorts the fingerprints of its texts, splits them by hash range
   and sends each range's owner one Golomb-coded list (a few bytes per text).
2. An owner decodes the lists of its range and answers each with a bitmap that marks the
   fingerprints other partitions hold too.
3. Only texts whose fingerprint is marked, or repeats inside its partition, are read
   again and grouped by their bytes.  Fingerprints therefore never decide equality.

The lists stay in the shared folder between the steps.  A partition sends each distinct
fingerprint once however often it occurs, and groups are counted per task before they
are shuffled, so a text that fills a third of the table burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm import golomb
from leafscore.llm.tables import KeyFilter, bit_is_set, load, materialise

FINGERPRINT_BITS = 40
ROWS_PER_LIST = 1_000_000  # a partition with more rows sends several sets of lists

# A single space stays as it is, so only other runs need replacing.
_WHITE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null gives ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITE_RUN, " ")


def _ranges(values: np.ndarray, owners: int) -> np.ndarray:
    return (values * owners) >> FINGERPRINT_BITS


def _range_start(owner: int, owners: int) -> int:
    return -(-(owner << FINGERPRINT_BITS) // owners)


def _lists(table: pa.Table, sender: int, owners: int) -> pa.RecordBatch:
    """One row per owner: the coded distinct fingerprints and the rows they stand for."""
    values = (table["fingerprint"].to_numpy().view(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)
    order = np.argsort(values, kind="stable")
    values = values[order]
    first = np.diff(values, prepend=-1) != 0
    slots = np.cumsum(first) - 1
    repeated = np.bincount(slots)[slots] > 1
    owner = _ranges(values, owners)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(starts[1:], len(owner))
    codes, counts = [], []
    for start, end in zip(starts.tolist(), ends.tolist()):
        distinct = values[start:end][first[start:end]]
        codes.append(golomb.encode(distinct - _range_start(int(owner[start]), owners)))
        counts.append(len(distinct))
    slots -= np.repeat(slots[starts], ends - starts)
    rows = table.take(pa.array(order)).append_column("slot", pa.array(slots.astype(np.int32)))
    rows = rows.append_column("repeated", pa.array(repeated)).combine_chunks()
    members = pa.StructArray.from_arrays([c.combine_chunks() for c in rows.columns], names=rows.column_names)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([sender] * len(starts), pa.int64()),
            pa.array(owner[starts].astype(np.int32)),
            pa.array(counts, pa.int32()),
            pa.array(codes, pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.append(starts, len(owner)).astype(np.int32)), members),
        ],
        names=["sender", "owner", "n", "code", "rows"],
    )


def _sender(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, held, size = 0, [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= ROWS_PER_LIST:
                yield _lists(pa.Table.from_batches(held), (TaskContext.get().partitionId() << 24) + sent, owners)
                sent, held, size = sent + 1, [], 0
        if size:
            yield _lists(pa.Table.from_batches(held), (TaskContext.get().partitionId() << 24) + sent, owners)

    return send


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """For each list of an owner, the bitmap of values that another list holds too."""
    values = [golomb.decode(code, n) for code, n in zip(lists["code"], lists["n"])]
    _, inverse, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = np.split(counts[inverse] > 1, np.cumsum(lists["n"])[:-1])
    maps = [np.packbits(x, bitorder="little").tobytes() for x in shared]
    return pd.DataFrame({"sender": lists["sender"], "owner": lists["owner"], "bitmap": maps})


class DuplicateSearch:
    """The texts of ``docs`` that may have an equal, found by the fingerprint exchange.

    Works on any columns beside ``id_col`` and ``text_col``; rows may repeat and any value
    may be null.  Of equal texts the row with the smallest id stays (null ids last); rows
    with the same id and text count as copies, of which one stays.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owners: int | None = None):
        self.docs, self.id_col, self.text_col = docs, id_col, text_col
        spark = docs.sparkSession
        owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
        text = normalised(docs[text_col])
        hashed = docs.select(
            docs[id_col].alias("id"), F.xxhash64(text).alias("fingerprint"), F.unhex(F.sha2(text, 256)).alias("digest")
        )
        id_type = hashed.schema["id"].dataType.simpleString()
        self.lists = materialise(
            hashed.mapInArrow(
                _sender(owners),
                "sender long, owner int, n int, code binary, rows array<struct<"
                f"id:{id_type},fingerprint:long,digest:binary,slot:int,repeated:boolean>>",
            ),
            "fingerprint-lists",
        )
        answers = (
            self.lists.select("sender", "owner", "n", "code")
            .groupBy("owner")
            .applyInPandas(_answer, "sender long, owner int, bitmap binary")
        )
        marked = (
            self.lists.select("sender", "owner", "rows")
            .join(answers, ["sender", "owner"])
            .select("bitmap", F.inline("rows"))
            .where(F.col("repeated") | bit_is_set(F.col("bitmap"), F.col("slot")))
        )
        self.suspects = KeyFilter(marked.select("fingerprint"))

    def singles(self) -> DataFrame:
        """(id, digest) of the rows that certainly have no equal."""
        rows = self.lists.select(F.inline("rows"))
        return self.suspects.impossible(rows, F.col("fingerprint")).select("id", "digest")

    def verified(self) -> DataFrame:
        """The other rows (``doc``) with ``keep_id``, ``group_size`` and ``kept``, grouped by their bytes."""
        text = normalised(self.docs[self.text_col])
        rows = self.suspects.possible(
            self.docs.select(F.struct(*[self.docs[c] for c in self.docs.columns]).alias("doc"), text.alias("bytes")),
            F.xxhash64("bytes"),
        )
        rows = materialise(rows.select("doc", F.monotonically_increasing_id().alias("row")), "duplicate-suspects")
        rows = rows.withColumn("bytes", normalised(F.col("doc")[self.text_col])).withColumn("hash", F.xxhash64("bytes"))
        row_id = F.col("doc")[self.id_col]
        classes = rows.groupBy("hash", "bytes").agg(
            F.min(F.struct(row_id.isNull().alias("none"), row_id.alias("id"), "row")).alias("keep"),
            F.count("*").alias("group_size"),
        )
        classes = materialise(classes, "equal-texts")
        return rows.join(classes, ["hash", "bytes"]).select(
            "doc",
            "bytes",
            F.col("keep.id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("keep.row")).alias("kept"),
        )


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays for its text, the number of rows
    with that text, whether this row stays, and the SHA-256 of the normalised text."""
    search = DuplicateSearch(docs, id_col, text_col)
    singles = search.singles().select(
        F.col("id").alias(id_col),
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    groups = search.verified().select(
        F.col("doc")[id_col].alias(id_col), "keep_id", "group_size", "kept", F.sha2("bytes", 256).alias("text_sha256")
    )
    return singles.unionByName(groups)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each set of equal texts, columns unchanged."""
    search = DuplicateSearch(docs, id_col, text_col)
    singles = search.suspects.impossible(docs, F.xxhash64(normalised(docs[text_col])))
    return singles.unionByName(search.verified().where("kept").select("doc.*"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    return find_duplicates(load(spark, data_dir, "documents").select("doc_id", "text"))
