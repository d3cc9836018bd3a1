"""Strict JSON line parsing and Python-style truthiness of codes."""

import json

import pytest
from pyspark.sql import functions as F

from leafscore.functions import jsonval as J

# Made-up feed lines, some deliberately malformed, for the parser cases.
LINES = [
    '{"code": "1"}',
    '{"code": "1"} trailing',
    '{"code": "1"}]',
    "{'code': '1'}",
    '﻿{"code": "1"}',
    '{"code"= "1"}',
    '{"a": 1, "a": 2}',
    "[1, 2]",
    "42",
    "null",
    '"text"',
    "NaN",
    '{"a": "x\ty"}',
    "1,0]",
    "[{}],0]",
]


def _python_parse(line):
    def no_constants(name):
        raise ValueError(name)

    try:
        return json.loads(line, parse_constant=no_constants)
    except ValueError:
        return "<error>"


def test_strict_parse_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    rows = df.select("line", F.to_json(J.parse_line(F.col("line"))).alias("j")).collect()
    for r in rows:
        expected = _python_parse(r["line"].strip())
        got = "<error>" if r["j"] is None else json.loads(r["j"])
        assert got == expected, r["line"]


@pytest.mark.parametrize(
    "doc,code",
    [
        ('{"code": "0"}', "0"),
        ('{"code": " 12"}', " 12"),
        ('{"code": 12}', "12"),
        ('{"code": 0}', None),
        ('{"code": 0.0}', None),
        ('{"code": ""}', None),
        ('{"code": null}', None),
        ('{"code": false}', None),
        ('{"code": []}', None),
        ('{"code": {}}', None),
        ('{"other": 1}', None),
        ('{"code": "   "}', "   "),
    ],
)
def test_code_text(spark, doc, code):
    df = spark.createDataFrame([(doc,)], "d string")
    got = df.select(J.code_text(J.field(F.try_parse_json("d"), "code")).alias("c")).first()["c"]
    assert got == code


def test_quarantine_summary_counts_and_first_lines(spark):
    import datetime as dt

    from leafscore.sources import feed as S
    from leafscore.sources.tables import FEED_LINES

    t0 = dt.datetime(2026, 1, 1)
    # Made-up export lines: twelve malformed lines, two non-objects, one record, one blank.
    texts = ["{bad"] * 12 + ["[1]", '"text"', '{"code":"1"}', "  "]
    rows = [(i, "f.jsonl", i + 1, "s", t0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    out = {r.reason: r for r in S.quarantine_summary(spark.createDataFrame(rows, FEED_LINES)).collect()}
    assert set(out) == {"malformed_json", "not_an_object"}
    assert out["malformed_json"].lines == 12
    assert list(out["malformed_json"].first_lines) == list(range(1, 11))
    assert out["malformed_json"].last_received_at == t0 + dt.timedelta(seconds=11)
    assert (out["not_an_object"].lines, list(out["not_an_object"].first_lines)) == (2, [13, 14])
