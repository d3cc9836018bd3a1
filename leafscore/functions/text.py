"""Column expressions for the product text rules.

Everything here builds plain Spark column expressions (regular expressions, array
higher-order functions), so the rules run inside the JVM next to the scan and need
no Python worker.  The patterns follow Python's Unicode text semantics, which the
source feeds were written against:

* white space is Unicode white space plus the separators U+001C to U+001F;
* a word character is a Unicode letter, digit or underscore;
* title case upper-cases the first cased letter after an uncased character.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes shared by the rules.
WS = r"[\s\x1c-\x1f]"
NOT_WS = r"[^\s\x1c-\x1f]"
# Most characters are no white space; this tells so at less cost than the class above.
MAYBE_WS = "(?![!-~])"
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
# A word boundary: a word character on exactly one side.
B = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def _unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII, with its ASCII digit."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digits()
# Unicode white space and U+001C..U+001F, the characters that WS matches.
WHITE_SPACE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())


def ascii_digits(c: Column) -> Column:
    """Map every Unicode decimal digit to its ASCII digit, so numbers cast."""
    return F.translate(c, _DIGITS_FROM, _DIGITS_TO)


def utrim(c: Column) -> Column:
    """Strip Unicode white space (and U+001C..U+001F) from both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(c, rf"(?U){MAYBE_WS}{WS}+", " ")


def empty_to_null(c: Column) -> Column:
    """``c``, worked out once, with the empty string as NULL."""
    return F.get(F.filter(F.array(c), lambda x: x != ""), F.lit(0))


def blank_to_null(c: Column) -> Column:
    """Trim; an empty result becomes NULL."""
    return empty_to_null(utrim(c))


def word_count(c: Column) -> Column:
    """Number of white-space separated words."""
    return F.regexp_count(c, F.lit(rf"(?U){NOT_WS}+"))


def _share(c: Column, char_class: str) -> Column:
    """Share of the characters of ``c`` that belong to ``char_class``."""
    return F.regexp_count(c, F.lit(char_class)) / F.length(c)


def title_case(c: Column) -> Column:
    """Title-case each run of cased letters: first upper, rest lower.

    Letters after digits or apostrophes start a new run, so ``3m`` gives ``3M`` and
    ``l'oréal`` gives ``L'Oréal`` (Spark's ``initcap`` splits on spaces only).
    """
    runs = F.regexp_extract_all(c, F.lit(rf"([{CASED}]+|[^{CASED}]+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(rf"^[{CASED}]"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(titled, "")


# ---------------------------------------------------------------------------
# Value lists: brands, categories, countries
# ---------------------------------------------------------------------------


def _keep_category(x: Column) -> Column:
    low = F.lower(x)
    return (
        ~x.rlike(r"(?U)^\d+(?:\.\d+)?\z")
        & ~low.rlike(rf"(?U){B}(?:ml|l|kg|g|°c|c){B}")
        & ~x.contains("°")
        & ~x.contains("+")
        & ~low.rlike(r"(?U)^[a-z]?\d{1,4}\z")
        & (word_count(x) <= 4)
        & (_share(x, r"\p{L}") >= 0.6)
    )


def _keep_brand(x: Column) -> Column:
    return (word_count(x) <= 5) & (_share(x, r"[\p{L}\p{N}]") >= 0.5)


def _keep_country(x: Column) -> Column:
    return (
        ~x.rlike(r"(?U)\d")
        & (F.length(x) >= 3)
        & (word_count(x) <= 3)
        & (_share(x, r"\p{L}") >= 0.7)
    )


VALUE_LIST_RULES = {"categories": _keep_category, "brands": _keep_brand, "countries": _keep_country}


def clean_value_list(raw: Column, kind: str) -> Column:
    """Clean a ``,``/``;`` separated list into a sorted, de-duplicated ``", "`` string.

    Items are trimmed, empties skipped, filtered by the rule of ``kind``
    (``brands``, ``categories`` or ``countries``), white-space collapsed and
    title-cased.  An empty result is NULL.
    """
    keep = VALUE_LIST_RULES[kind]
    items = F.filter(F.transform(F.split(raw, "[;,]"), utrim), lambda x: (x != "") & keep(x))
    values = F.array_sort(F.array_distinct(F.transform(items, lambda x: title_case(collapse_ws(x)))))
    return empty_to_null(F.array_join(values, ", "))


def split_values(joined: Column) -> Column:
    """Split a cleaned ``", "`` joined value set back into its values."""
    return F.split(joined, ", ")


# ---------------------------------------------------------------------------
# Ingredient names
# ---------------------------------------------------------------------------

# Substrings that mark a mention as label noise rather than an ingredient: packaging,
# usage and legal phrases, firm names, and a few substance families the feed's own
# cleaning rejects.  Matched against the lower-cased name.
GARBAGE_KEYWORDS = [
    "fabriqué", "made in", "responsable", "distributeur", "tel", "tél",
    "apply", "massant", "usage", "mode d'emploi", "external", "enfants",
    "parabens", "alcohol", "silicone", "vaseline", "paraffin", "www.",
    "septona", "providence", "bouskoura", "exports", "crème", "krem",
    "crema", "hydratante", "producdtor", "производител", "дистрибутор",
    "beneficios", "consideraciones", "puede causar", "irritación",
    "sana s.a", "ste flower", "hatrielle", "loguy", "prd", "exp", "batch",
    "ingredien",
]

# Label prefixes removed from the start of a mention.
NAME_PREFIXES = ["ingredients?", "ingrédients?", "inci", "fr"]


def _literal_alternation(words: list[str]) -> str:
    """A pattern for any of ``words``, grouped by first letter so that few are tried at each place."""
    rests: dict[str, list[str]] = {}
    for word in words:
        rests.setdefault(word[0], []).append(rf"\Q{word[1:]}\E")
    return "(?:" + "|".join(rf"\Q{first}\E(?:{'|'.join(rest)})" for first, rest in rests.items()) + ")"


def clean_name_text(c: Column, prefixes: list[str] | None = None) -> Column:
    """The cleaning steps of :func:`clean_name` without the final length rule.

    In order, ignoring case: drop one leading label prefix with the ``:``, ``/`` or
    spaces after it and then a leading colon; drop amounts (``10 ml``, ``5%``),
    E-numbers, ``fr:`` codes and the word ``10ml``; cut at the first bracket; strip
    non-word characters at both ends; collapse white space.

    Plain names, ASCII words joined by single characters, hold nothing that these steps
    change, so one look at them is enough.  In the other patterns a look at the next
    character comes before the costly search for a word boundary.
    """
    prefix = "(?:" + "|".join(prefixes or NAME_PREFIXES) + ")"
    plain = c.rlike(rf"^(?!(?iU:{prefix}))[A-Za-z]++(?:[ '/-][A-Za-z]++)*+\z")
    s = utrim(c)
    s = F.regexp_replace(s, rf"(?iU)^{prefix}[:/\s\x1c-\x1f]*", "")
    s = F.regexp_replace(s, rf"(?U)^{WS}*:{WS}*", "")
    s = F.regexp_replace(s, rf"(?iU)(?=\d){B}\d+(?:\.\d+)?{WS}*(?:ml|l|g|kg|%){B}", "")
    s = F.regexp_replace(s, rf"(?iU)(?=e){B}e{WS}*\d+", "")
    s = F.regexp_replace(s, rf"(?iU)(?=f){B}fr:{WS}*\d+", "")
    s = F.regexp_replace(s, rf"(?iU)(?=1){B}10ml{B}", "")
    s = F.regexp_replace(s, r"(?s)[(\[{].*", "")
    s = F.regexp_replace(s, rf"(?={NON_WORD})(?:^{NON_WORD}++|(?<!{NON_WORD}){NON_WORD}++\z)", "")
    return F.when(plain, c).otherwise(utrim(collapse_ws(s)))


def at_least_3(s: Column) -> Column:
    """``s`` when it has 3 or more characters, else NULL."""
    return F.when(F.length(s) >= 3, s)


def clean_name(c: Column, prefixes: list[str] | None = None) -> Column:
    """Clean one ingredient mention (see :func:`clean_name_text`); under 3 characters gives NULL."""
    return at_least_3(clean_name_text(c, prefixes))


def reason_after_cleaning(again: Column, keywords: list[str] | None = None) -> Column:
    """Why a mention is not an ingredient, given the mention cleaned once more.

    Checked in order: ``too_short`` (NULL or under 3 characters), ``keyword``
    (contains a deny-listed phrase), ``numeric`` (only digits, spaces and
    ``+-()/.:%``) and ``few_letters`` (fewer than two letters a-z).  NULL means
    the mention is an ingredient.  ``again`` should be a column or lambda field
    computed once, since it is read by every check.
    """
    kw = _literal_alternation(keywords or GARBAGE_KEYWORDS)
    low = F.lower(again)
    return (
        F.when(again.isNull() | (F.length(again) < 3), F.lit("too_short"))
        .when(low.rlike(kw), F.lit("keyword"))
        .when(low.rlike(rf"(?U)^[\d+\-()\s\x1c-\x1f/.:%]+\z"), F.lit("numeric"))
        .when(~low.rlike("[a-z][^a-z]*+[a-z]"), F.lit("few_letters"))
    )


def garbage_reason(name: Column, keywords: list[str] | None = None) -> Column:
    """Why a mention is not an ingredient (NULL when it is one).

    The validation always cleans the mention again first; see
    :func:`reason_after_cleaning` for the checks.  Inside higher-order functions
    prefer staging ``clean_name(name)`` in a struct field and calling
    :func:`reason_after_cleaning`, as Spark evaluates a repeated sub-expression
    of a lambda once per use.
    """
    return reason_after_cleaning(clean_name(name), keywords)


# ---------------------------------------------------------------------------
# Label text
# ---------------------------------------------------------------------------

# Markers that open the ingredient list inside label text, tried in this order.
LIST_MARKERS = [r"ingredients?", r"ingrédients?", r"inci", r"composition"]


def ingredient_list_part(text: Column) -> Column:
    """The part of label text after the first marker found (markers by priority)."""
    out = text
    for marker in reversed(LIST_MARKERS):
        m = rf"{marker}{WS}*[:/]{WS}*"
        out = F.when(text.rlike(rf"(?iU){m}"), F.regexp_replace(text, rf"(?iUs)^.*?{m}", "")).otherwise(out)
    return out


def split_top_level(part: Column) -> Column:
    """Split at commas (and following spaces) unless the next bracket is a ``)``; no empty items.

    The text is cut after each bracket, and commas in pieces that end in ``)`` are masked
    before the split, so the time taken grows with the length of the text alone.
    """
    mark, escaped, comma = "\x01", "\x01e", "\x01c"
    pieces = F.regexp_extract_all(F.replace(part, F.lit(mark), F.lit(escaped)), F.lit(r"[^()]*+[()]?"), F.lit(0))
    masked = F.transform(
        pieces, lambda p: F.when(p.endswith(")"), F.replace(p, F.lit(","), F.lit(comma))).otherwise(p)
    )
    items = F.split(F.array_join(masked, ""), rf"(?U)(?:,{WS}*+)++")
    return F.transform(F.filter(items, lambda x: x != ""), lambda x: F.replace(F.replace(x, F.lit(comma), F.lit(",")), F.lit(escaped), F.lit(mark)))


def text_item(item: Column) -> Column:
    """Trim an item, cut it at its first bracket and strip `` .,:;`` at both ends."""
    cut = F.regexp_replace(utrim(item), r"(?s)[(\[{].*", "")
    return F.btrim(cut, F.lit(" .,:;"))


# ---------------------------------------------------------------------------
# Quantities
# ---------------------------------------------------------------------------

_NUM = r"\d+(?:\.\d+)?"
_UNIT = r"(ml|l|g|kg)"
QUANTITY_TIERS = [
    rf"(?U)(\d+){WS}*x{WS}*({_NUM}){WS}*{_UNIT}",
    rf"(?U)({_NUM}){WS}*{_UNIT}{WS}*x{WS}*(\d+)",
    rf"(?U)({_NUM}){WS}*{_UNIT}",
    rf"(?U)([\d,.]+){WS}*([a-zA-Z]+)",
]


def _num(s: Column) -> Column:
    return ascii_digits(s).try_cast("double")


def parse_quantity(q: Column) -> tuple[Column, Column]:
    """Total amount and unit of a free-text quantity; the first matching tier wins.

    1. ``N x AMOUNT UNIT`` and 2. ``AMOUNT UNIT x N`` multiply out; 3. ``AMOUNT UNIT``;
    4. a run of digits and dots followed by letters, the unit kept only when it is
    ``ml``, ``l``, ``g`` or ``kg``.  Units are never converted.
    """
    return parse_normalized_quantity(normalize_quantity(q))


def normalize_quantity(q: Column) -> Column:
    """Quantity text with commas as dots, lower-cased and trimmed."""
    return utrim(F.lower(F.regexp_replace(q, ",", ".")))


def parse_normalized_quantity(t: Column) -> tuple[Column, Column]:
    """:func:`parse_quantity` of text already passed through :func:`normalize_quantity`."""
    t1, t2, t3, t4 = QUANTITY_TIERS
    ex = F.regexp_extract
    amount = (
        F.when(t.rlike(t1), _num(ex(t, t1, 1)) * _num(ex(t, t1, 2)))
        .when(t.rlike(t2), _num(ex(t, t2, 1)) * _num(ex(t, t2, 3)))
        .when(t.rlike(t3), _num(ex(t, t3, 1)))
        .when(t.rlike(t4), _num(ex(t, t4, 1)))
    )
    tier4_unit = F.lower(ex(t, t4, 2))
    unit = (
        F.when(t.rlike(t1), ex(t, t1, 3))
        .when(t.rlike(t2), ex(t, t2, 2))
        .when(t.rlike(t3), ex(t, t3, 2))
        .when(t.rlike(t4) & _num(ex(t, t4, 1)).isNotNull() & tier4_unit.isin("ml", "l", "g", "kg"), tier4_unit)
    )
    return amount, unit


def normalize_key(name: Column) -> Column:
    """Lower-case and drop every character that is not a Unicode letter or digit."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")
