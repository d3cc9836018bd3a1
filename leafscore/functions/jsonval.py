"""JSON helpers over Spark's VARIANT type.

Raw product records are parsed once into VARIANT values and read by key.  VARIANT
keeps JSON types, so these helpers can tell a JSON null from a missing key, the
number ``0`` from the string ``"0"``, and render any value back as JSON text.
Object keys are stored sorted, so ``to_json`` of a parsed value is a canonical
form: two records with the same keys and values give the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.functions.text import utrim

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def enable_json_semantics(spark: SparkSession) -> None:
    """Let a repeated object key keep its last value, as JSON readers usually do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(text: Column) -> Column:
    """Parse text that must be exactly one JSON value; NULL when it is not.

    Spark's parser stops after the first complete value, so the text is also read inside
    array brackets: ``[t]`` must hold one element and ``[t,0]`` two.  Trailing text either
    breaks the array or changes its length.  Counting elements builds no values, so only
    one of the three readings is a full parse.
    """
    alone = F.concat(F.lit("["), text, F.lit("]"))
    followed = F.concat(F.lit("["), text, F.lit(",0]"))
    ok = (F.json_array_length(alone) == 1) & (F.json_array_length(followed) == 2)
    return F.when(ok, F.try_variant_get(F.try_parse_json(alone), "$[0]", "variant"))


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` holding ``value`` computed exactly once per row.

    Catalyst inlines a projected expression into every later use (and pushes
    filters on it below the projection), so a parsed JSON value read by ten
    accessors would be parsed ten times.  Producing it from a one-element
    ``explode`` makes it a real attribute that later steps only read.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_line(line: Column) -> Column:
    """Parse a feed line trimmed of Unicode white space as one JSON value."""
    return parse_strict(utrim(line))


def field(v: Column, key: str) -> Column:
    """The VARIANT at ``key`` of an object; SQL NULL when the key is missing."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def vtype(v: Column) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True for a JSON object.  Casting to an empty struct checks only the value's
    type, where :func:`vtype` would describe the whole nested document."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def as_text(v: Column) -> Column:
    """A value as text: a string as itself, JSON null or missing as NULL, else JSON text."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(is_string(v), F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def nonempty_text(v: Column) -> Column:
    """As :func:`as_text`, with the empty string as NULL."""
    t = as_text(v)
    return F.when(t != "", t)


def truthy(v: Column) -> Column:
    """Python-style truth: not missing, null, false, zero, ``""``, ``[]`` or ``{}``."""
    zero = is_number(v) & (F.try_variant_get(v, "$", "double") == 0)
    other = v.isNotNull() & ~F.is_variant_null(v) & ~F.to_json(v).isin("false", "[]", "{}") & ~zero
    # Most values are strings, and writing one as JSON costs far more than reading it.
    return F.coalesce(F.when(is_string(v), F.try_variant_get(v, "$", "string") != "").otherwise(other), F.lit(False))


def truthy_text(v: Column) -> Column:
    """The value as text when it is truthy, else NULL."""
    s = F.try_variant_get(v, "$", "string")
    return F.when(is_string(v), F.when(s != "", s)).when(truthy(v), F.to_json(v))


def code_text(v: Column) -> Column:
    """Product code text: a string unchanged, a number as its JSON text."""
    return F.when(truthy(v), as_text(v))


def number_text(text: Column, key: str, value: Column) -> Column:
    """How JSON ``text`` writes the number ``value`` of its top-level ``key``; NULL for other values.

    VARIANT keeps a number's value but not its digits (``1.0``, or more than 38 of them).
    Brackets, strings and numbers under the key are picked out of the text in order, so the
    number is the last one found one bracket deep.
    """
    number = rf'"{key}"\s*+:\s*+-?[0-9][0-9.eE+-]*+'
    parts = F.regexp_extract_all(text, F.lit(rf'{number}|"(?:[^"\\]++|\\.)*+"|[{{}}\[\]]'), F.lit(0))
    marks = F.filter(parts, lambda x: x.isin("{", "}", "[", "]") | x.rlike("[0-9]$"))
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("found"))

    def read(state: Column, mark: Column) -> Column:
        step = F.when(mark.isin("{", "["), 1).when(mark.isin("}", "]"), -1).otherwise(0)
        here = (step == 0) & (state["depth"] == 1)
        return F.struct((state["depth"] + step).alias("depth"), F.when(here, mark).otherwise(state["found"]).alias("found"))

    found = F.aggregate(marks, start, read, lambda state: state["found"])
    return F.when(is_number(value), F.regexp_extract(found, r"[^:\s]*+\z", 0))


def json_array(v: Column) -> Column:
    """A JSON array as ``array<variant>``; anything else gives an empty array."""
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array().cast("array<variant>"))


def number_in_range(v: Column, low: float, high: float) -> Column:
    """A JSON number, or a string holding a dot-decimal number, kept within [low, high]."""
    s = utrim(F.try_variant_get(v, "$", "string"))
    from_string = F.when(
        s.rlike(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"), s.try_cast("double")
    )
    x = F.when(is_number(v), F.try_variant_get(v, "$", "double")).when(is_string(v), from_string)
    # A filter reads ``x`` once; comparisons beside each other would each work it out anew.
    return F.get(F.filter(F.array(x), lambda n: (n >= low) & (n <= high)), F.lit(0))
