"""Export feeds: JSON-lines files and whole-file JSON documents.

A JSON-lines export arrives as one row per physical line (``feed_lines``: file,
line number, source, receive time, text).  Each line is classed once as ``blank``,
``record`` (exactly one JSON value) or ``error``; records keep their arrival
position, which decides which copy of a product wins at ingest.

A record's product code is the text of its top-level ``code``: a string unchanged, a number
as the file writes it.  Codes that are missing, null, false, zero or empty are none.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafscore.functions import jsonval as J
from leafscore.functions.text import utrim

# Arrival order of feed lines: receive time, then file, then line number.
ARRIVAL = ["received_at", "feed_file", "line_no"]


def product_code(v: Column, text: Column) -> Column:
    """Product code of the record ``v`` that ``text`` spells out; NULL if it has none or is no object."""
    code = J.field(v, "code")
    return F.when(J.is_object(v) & J.truthy(code), F.coalesce(J.number_text(text, "code", code), J.as_text(code)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, record, error), the parsed value ``v`` and its ``product_code`` to feed lines."""
    trimmed = J.with_value(lines, "_trimmed", utrim(F.col("line")))
    parsed = J.with_value(trimmed, "v", J.parse_strict(F.col("_trimmed")))
    kind = (
        F.when(F.col("_trimmed") == "", F.lit("blank"))
        .when(F.col("v").isNotNull(), F.lit("record"))
        .otherwise(F.lit("error"))
    )
    code = product_code(F.col("v"), F.col("_trimmed"))
    return parsed.withColumn("kind", kind).withColumn("product_code", code).drop("_trimmed")


def read_jsonl(lines: DataFrame) -> DataFrame:
    """Records of JSON-lines exports; blank and malformed lines are dropped.

    Non-object values (arrays, scalars, null) are records too.  The record is the
    parsed value written back as JSON text (a repeated key keeps its last value).
    """
    return (
        classify_lines(lines)
        .filter(F.col("kind") == "record")
        .select("line_id", "feed_file", "line_no", "source", "received_at", F.to_json("v").alias("record"))
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: malformed lines and records that are not JSON objects."""
    reason = (
        F.when(F.col("kind") == "error", F.lit("malformed_json"))
        .when((F.col("kind") == "record") & ~J.is_object(F.col("v")), F.lit("not_an_object"))
    )
    return classified.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "line_id", "source", "received_at", "reason", "line"
    )


def quarantine_summary(lines: DataFrame, max_examples: int = 10) -> DataFrame:
    """Per export file and reject reason: how many lines, when they arrived, which ones.

    Reasons are those of :func:`rejected_lines` (``malformed_json``,
    ``not_an_object``).  ``first_lines`` holds the smallest line numbers only; the
    row-number filter becomes a per-partition top-k before the shuffle, so a file
    full of bad lines still sends at most ``max_examples`` numbers per partition.
    """
    c = lines if "kind" in lines.columns else classify_lines(lines)
    rejected = rejected_lines(c)
    counts = rejected.groupBy("feed_file", "reason").agg(
        F.count("*").alias("lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    w = Window.partitionBy("feed_file", "reason").orderBy("line_no")
    firsts = (
        rejected.select("feed_file", "reason", "line_no")
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= max_examples)
        .groupBy("feed_file", "reason")
        .agg(F.array_sort(F.collect_list("line_no")).alias("first_lines"))
    )
    return counts.join(firsts, ["feed_file", "reason"]).select(
        "feed_file", "reason", "lines", "first_lines", "first_received_at", "last_received_at"
    )


def load_report(lines: DataFrame, max_examples: int = 10) -> DataFrame:
    """Per export file: record and error line counts and the first error line numbers.

    Blank lines count in neither figure; a file of only blank lines still appears.
    ``first_errors`` keeps the smallest line numbers only, so each partial
    aggregate carries at most ``max_examples`` numbers per file.
    """
    c = lines if "kind" in lines.columns else classify_lines(lines)
    is_err = F.col("kind") == "error"
    per_file = c.groupBy("feed_file").agg(
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(is_err).alias("errors"),
    )
    # The examples are the k smallest error line numbers of each file: rank the
    # errors inside their file and keep the first k before collecting them.
    errors = c.filter(is_err).select("feed_file", "line_no")
    w = Window.partitionBy("feed_file").orderBy("line_no")
    firsts = (
        errors.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= max_examples)
        .groupBy("feed_file")
        .agg(F.array_sort(F.collect_list("line_no")).alias("first_errors"))
    )
    return per_file.join(firsts, "feed_file", "left").select(
        "feed_file",
        "records",
        "errors",
        F.coalesce(F.col("first_errors"), F.array().cast("array<bigint>")).alias("first_errors"),
    )


_SPACE = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


# Numbers are not converted, so none is too long.
_JSON = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant)


def element_texts(text: str) -> list[str] | None:
    """The text of each record in a JSON document, exactly as written; None if it is not one JSON value.

    The elements of an array are records; any other value is one record.
    """

    def skip(at: int) -> int:
        return _SPACE.match(text, at).end()

    try:
        at, found = skip(0), []
        if text[at : at + 1] != "[":
            end = _JSON.raw_decode(text, at)[1]
            return [text[at:end]] if skip(end) == len(text) else None
        at = skip(at + 1)
        if text[at : at + 1] != "]":
            while True:
                end = _JSON.raw_decode(text, at)[1]
                found.append(text[at:end])
                at = skip(end)
                if text[at : at + 1] != ",":
                    break
                at = skip(at + 1)
        return found if text[at : at + 1] == "]" and skip(at + 1) == len(text) else None
    except (ValueError, RecursionError):
        return None


@F.arrow_udf(T.ArrayType(T.StringType()))
def document_elements(bodies: pa.Array) -> pa.Array:
    """:func:`element_texts` of a column of documents."""
    return pa.array([element_texts(body.as_py() or "") for body in bodies], pa.list_(pa.string()))


def document_records(docs: DataFrame) -> DataFrame:
    """One row per record of each parsed document: 1-based ``position``, ``text``, its value ``v`` and ``product_code``.

    An array yields its elements in order (objects or not); an empty array yields
    nothing; any other value, null included, is one record at position 1.
    Documents that do not parse yield nothing (see :func:`failed_documents`).  A record too
    large for a VARIANT has no ``v``; its code is read from the text.
    """
    others = [c for c in docs.columns if c != "body"]
    records = docs.select(*others, F.posexplode(document_elements("body")).alias("pos0", "text"))
    v = F.col("v")
    parsed = J.with_value(records, "v", F.try_parse_json("text"))
    small = F.get_json_object("text", "$.code")
    unparsed = v.isNull() & F.col("text").startswith("{") & ~small.isin("", "0", "0.0", "false", "[]", "{}")
    code = F.when(unparsed, small).otherwise(product_code(v, F.col("text")))
    return parsed.select(*others, (F.col("pos0") + 1).cast("int").alias("position"), "text", "v", code.alias("product_code"))


def document_report(docs: DataFrame) -> DataFrame:
    """Per document file: its records, and 1 error if it does not parse."""
    counted = docs.select("feed_file", F.size(document_elements("body")).alias("n"))
    return counted.groupBy("feed_file").agg(
        F.sum(F.greatest(F.coalesce("n", F.lit(0)), F.lit(0))).alias("records"),
        F.count_if(F.coalesce("n", F.lit(-1)) < 0).alias("errors"),
    )


def read_json_document(docs: DataFrame) -> DataFrame:
    """Records of whole-file JSON documents as JSON text."""
    return document_records(docs).select(
        "doc_id", "feed_file", "source", "position", F.coalesce(F.to_json("v"), "text").alias("record")
    )


def failed_documents(docs: DataFrame) -> DataFrame:
    """Documents whose body is not exactly one JSON value (empty, truncated, ...)."""
    return docs.filter(document_elements("body").isNull()).select(
        "doc_id", "feed_file", "source", "received_at", F.lit("unparsable_document").alias("reason")
    )
