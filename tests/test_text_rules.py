"""Rule cases for quantities, value lists, ingredient names and label text."""

import pytest
from pyspark.sql import functions as F

from leafscore.functions import text as T


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,amount,unit",
    [
        ("2 x 50 ml", 100.0, "ml"),
        ("50ml x 3", 150.0, "ml"),
        ("1,5 L", 1.5, "l"),
        ("1 kg", 1.0, "kg"),
        ("1,000 ml", 1.0, "ml"),
        ("2 × 50 ml", 50.0, "ml"),
        ("3.4 fl oz / 100 ml", 100.0, "ml"),
        ("1 lb", 1.0, "l"),
        ("500 mg", 500.0, None),
        ("1.2.3 oz", None, None),
        ("100", None, None),
        ("", None, None),
        (None, None, None),
        ("٣ ml", 3.0, "ml"),
    ],
)
def test_quantity(spark, text, amount, unit):
    df = spark.createDataFrame([(text,)], "q string")
    a, u = T.parse_quantity(F.col("q"))
    row = df.select(a.alias("a"), u.alias("u")).first()
    assert row["a"] == amount and row["u"] == unit


@pytest.mark.parametrize(
    "kind,raw,expected",
    [
        ("categories", "shampoos; Hair care,250 ml,Vitamin C,SPF 50+,en:face-creams,SHAMPOOS", "En:Face-Creams, Hair Care, Shampoos"),
        ("categories", "12.5, a123", None),
        ("brands", "l'oréal; NIVEA,nivea,***,3m", "3M, L'Oréal, Nivea"),
        ("countries", "france, UK, en:morocco, 123, United States of America", "En:Morocco, France"),
        ("brands", "", None),
        ("brands", None, None),
        ("brands", " ;, ;", None),
        ("brands", "maison  verel ,Maison Verel", "Maison Verel"),
    ],
)
def test_value_lists(spark, kind, raw, expected):
    assert _one(spark, lambda c: T.clean_value_list(c, kind), raw) == expected


@pytest.mark.parametrize(
    "raw,cleaned,reason",
    [
        ("Ingredients: Aqua (Water)", "Aqua", None),
        ("Fragrance", "agrance", None),
        ("Glycerin 10 ml", "Glycerin", None),
        ("Glycerin 5%", "Glycerin 5", None),
        ("*Thé vert.", "Thé vert", None),
        ("CI 77891", "CI 77891", None),
        ("E330", None, "too_short"),
        ("Cetyl Alcohol", "Cetyl Alcohol", "keyword"),
        ("Centella Asiatica", "Centella Asiatica", "keyword"),
        ("12-34", "12-34", "numeric"),
        ("Вода", "Вода", "few_letters"),
        ("  INGRÉDIENTS : Écorce d'orange  ", "Écorce d'orange", None),
    ],
)
def test_names(spark, raw, cleaned, reason):
    df = spark.createDataFrame([(raw,)], "n string")
    row = df.select(T.clean_name(F.col("n")).alias("c")).select("c", T.garbage_reason(F.col("c")).alias("r")).first()
    got_reason = "too_short" if row["c"] is None else row["r"]
    assert row["c"] == cleaned
    assert got_reason == reason


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Soft soap. Ingredients: Aqua (Water, Eau), Cetyl Alcohol, Fragrance.", ["Aqua", "Fragrance"]),
        ("Aqua, 1,2-Hexanediol", ["Aqua", "2-Hexanediol"]),
        ("Composition: Talc, Mica. INCI: Aqua, Urea", ["Aqua", "Urea"]),
        ("Aqua; Glycerin", ["Aqua; Glycerin"]),
        ("Aqua, Urea) Mica, Talc", ["Aqua, Urea) Mica", "Talc"]),
    ],
)
def test_label_text(spark, text, expected):
    from leafscore.operators.ingredients import _text_names

    assert _one(spark, _text_names, text) == expected


def test_unicode_trim_and_title(spark):
    assert _one(spark, T.utrim, "   a b \x1c\t") == "a b"
    assert _one(spark, T.title_case, "l'oréal 3m ÉCRAN-total") == "L'Oréal 3M Écran-Total"
