"""Personal data: patterns, and terms that give a protected value away.

E-mail addresses, IP addresses, card numbers and phone numbers are protected values.  A
term is as revealing as the corpus makes it: if most texts that use a term are texts that
show one protected value too, then whoever reads the term can infer the value.  How far
apart the two stand does not matter.  For terms that share at least ``MIN_TEXTS`` different
texts with a value, the disclosure is the share of the term's texts that show the value.
Terms at or above ``GENERALISE`` are replaced by a placeholder, those at or above
``REMOVE`` are taken out.

All of it is column expressions, joins and aggregations.  The text is read up to three
times: for the patterns, for the texts of candidate terms, and for the places of revealing
terms; a text without such terms is passed over by a bit filter in the later passes.
Copies of a text count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.tables import KeyFilter, load, materialise

MIN_TEXTS = 3
GENERALISE = 0.5
REMOVE = 0.9
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
KINDS = ("email", "ip", "card", "phone")
# A match begins where the last one ended or where a run of its first characters begins, so
# a long run is read once; possessive repeats (++) need no stack for each turn.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TERM = r"\p{L}[\p{L}'-]{2,}"
_SPAN = "array<struct<start:int,end:int,value:string>>"


def spans(text: Column, pattern: Column) -> Column:
    """Array of (start, end, value) of a pattern's matches, in characters, end exclusive."""
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def place(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        span = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    items = F.zip_with(
        F.slice(between, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))
    )
    return F.aggregate(items, begin, place, lambda state: state["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def protected_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind of protected value; matches that fail the kind's test are dropped."""
    none = F.array().cast(_SPAN)

    def find(hint: Column, pattern: str, test) -> Column:
        return F.when(hint, F.filter(spans(text, F.lit(pattern)), lambda s: test(s["value"]))).otherwise(none)

    return {
        "email": find(text.contains("@"), _EMAIL, lambda v: F.lit(True)),
        "ip": find(text.rlike(r"[0-9]\.[0-9]"), _IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": find(
            text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"),
            _CARD,
            lambda v: F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v)),
        ),
        "phone": find(text.contains("+"), _PHONE, lambda v: F.length(_digits(v)).between(10, 15)),
    }


def _labelled(kind: str, order: int, found: Column) -> Column:
    return F.transform(
        found,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value"),
        ),
    )


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _terms_outside_values(text: Column) -> Column:
    """Terms of a text without those inside its addresses; other values hold no letters.

    An address can start or end inside a word; what is left of that word is no term.
    """
    return F.array_intersect(_terms(F.regexp_replace(text, _EMAIL, " ")), _terms(text))


def revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(text_key, term, disclosure) for each text with a term that reveals a protected value.

    ``texts`` has (text_key, text), ``found`` (text_key, values, terms) once for each text
    that shows a value.
    """
    shown = found.select("text_key", F.explode("values").alias("value"))
    # Values of exactly the same texts count alike, so one stands for all of them: a long
    # list of addresses kept in several texts gives one pair per term, not one per address.
    same = [F.bit_xor(F.xxhash64("text_key", F.lit(seed))).alias(f"texts_{seed}") for seed in (1, 2)]
    values = shown.groupBy("value").agg(F.count("*").alias("texts"), *same).where(F.col("texts") >= MIN_TEXTS)
    values = values.groupBy("texts", "texts_1", "texts_2").agg(F.min("value").alias("value"))
    shown = KeyFilter(values.select(F.xxhash64("value"))).possible(shown, F.xxhash64("value"))
    pairs = shown.join(found.select("text_key", "terms"), "text_key").select("value", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("term", "value").agg(F.count("*").alias("shown"))
    # A term is used in at least the texts that show it with any value, so one seen with
    # many values cannot reveal one; this spares looking for common words in all texts.
    near = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    best = pairs.groupBy("term").agg(F.max("shown").alias("shown")).where(F.col("shown") >= MIN_TEXTS)
    candidates = best.join(near, "term").where(F.col("shown") >= GENERALISE * F.col("texts"))
    candidates = materialise(candidates.select("term", "shown"), "candidate-terms")
    filter_ = KeyFilter(candidates.select(F.xxhash64("term")))
    uses = texts.select("text_key", F.explode(_terms(F.col("text"))).alias("term"))
    uses = filter_.possible(uses, F.xxhash64("term")).distinct()
    uses = materialise(uses.join(candidates.select("term"), "term"), "term-uses")
    shares = uses.groupBy("term").agg(F.count("*").alias("texts")).join(candidates, "term")
    shares = shares.select("term", (F.col("shown") / F.col("texts")).alias("disclosure"))
    return materialise(uses.join(shares.where(F.col("disclosure") >= GENERALISE), "term"), "revealing-terms")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``text_key`` and the spans found, ordered by start.

    ``base`` holds the protected values, ``all`` also the revealing terms, of kind
    ``generalise`` or ``remove``.  Null texts count as empty and have no spans.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.sha2(text, 256).alias("text_key"), text.alias("text"))
    parts = [_labelled(kind, i, found) for i, (kind, found) in enumerate(protected_spans(F.col("text")).items())]
    base = F.array_sort(F.concat(*parts))

    found = rows.select("id", "text_key", "text", base.alias("base"))
    terms = F.when(F.size("base") > 0, _terms_outside_values(F.col("text")))
    found = materialise(found.select("id", "text_key", "base", terms.alias("terms")), "protected-values")
    texts = rows.select("text_key", "text")
    values = F.array_distinct(F.transform("base", lambda s: s["value"])).alias("values")
    shown = found.where(F.size("base") > 0).dropDuplicates(["text_key"]).select("text_key", values, "terms")
    revealing = revealing_terms(texts, materialise(shown, "texts-with-values"))
    listed = revealing.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("terms"))
    listed = materialise(listed, "terms-by-text")
    filter_ = KeyFilter(listed.select(F.xxhash64("text_key")))
    marked = filter_.possible(texts, F.xxhash64("text_key")).dropDuplicates(["text_key"]).join(listed, "text_key")
    # Terms hold letters, ' and - only, so they need no quoting inside a pattern.
    pattern = F.concat(
        F.lit(r"(?iu)(?<![\p{L}'-])(?:"), F.array_join(F.map_keys("terms"), "|"), F.lit(r")(?![\p{L}'-])")
    )

    def term_span(s: Column) -> Column:
        disclosure = F.coalesce(F.col("terms")[F.lower(s["value"])], F.lit(GENERALISE))
        kind = F.when(disclosure >= REMOVE, "remove").otherwise("generalise")
        return F.struct(
            s["start"].alias("start"), F.lit(len(KINDS)).alias("order"), s["end"].alias("end"), kind.alias("kind"),
            s["value"].alias("value"),
        )

    marked = marked.select("text_key", F.transform(spans(F.col("text"), pattern), term_span).alias("term_spans"))
    marked = materialise(marked, "term-spans")
    both = F.when(F.col("term_spans").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", F.coalesce("term_spans", F.col("base"))))
    )
    return found.join(marked, "text_key", "left").select("id", "text_key", "base", both.alias("all"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with protected values and generalised terms as placeholders, and removed terms gone.

    Where spans overlap, the one that starts first is replaced.
    """
    changes = find_personal_data(docs, id_col, text_col).where(F.size("all") > 0)
    changes = materialise(changes.groupBy("text_key").agg(F.first("all").alias("_spans")), "replacements")
    text = docs[text_col]
    rows = docs.withColumn("_key", F.sha2(text, 256)).join(
        changes.withColumnRenamed("text_key", "_key"), "_key", "left"
    )

    def replace(state: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == "remove", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        kept = F.substring(F.col(text_col), state["at"] + 1, s["start"] - state["at"])
        new = F.struct(s["end"].alias("at"), F.concat(state["out"], kept, mark).alias("out"))
        return F.when(s["start"] < state["at"], state).otherwise(new)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(
        "_spans", start, replace, lambda s: F.concat(s["out"], F.substring(F.col(text_col), s["at"] + 1, F.length(text_col)))
    )
    return rows.withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(rest)).select(docs.columns)


def _written(found: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of protected values by kind, and where all spans are."""
    found = find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(number, KINDS), F.sha2(_written("base"), 256).alias("base_sha256"), _written("all").alias("spans")
    )
