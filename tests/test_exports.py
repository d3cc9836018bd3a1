"""Export files read from a path, product codes written as numbers, and documents of any size."""

import datetime as dt
import gzip
import os

import pytest

from leafscore.operators.ingest import feed_attempts
from leafscore.plans.commands import FootprintStore, ingest_files
from leafscore.sources import feed
from leafscore.sources.tables import FEED_DOCUMENTS, FEED_LINES

NOW = dt.datetime(2026, 1, 1)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if path.endswith(".gz") else open)(path, "wt", encoding="utf-8", newline="") as file:
        file.write(text)


def test_number_codes_keep_their_text(spark):
    long = "123456789012345678901234567890123456789012"
    lines = ['{"code":1.0}', '{"code":1}', f'{{"code":{long}}}', '{"x":{"code":7},"code": 3.50}', '{"code":0.0}', '{"code":"4.0"}']
    rows = [(i, "f", i, "s", NOW, line) for i, line in enumerate(lines)]
    found = feed_attempts(spark.createDataFrame(rows, FEED_LINES)).collect()
    assert {r.product_code for r in found} == {"1.0", "1", long, "3.50", "4.0"}


def test_documents_split_whatever_stands_around_them(spark):
    bodies = ['[{"a":1,"a":2},"x",null,[2]]', ' {"a":1} ', "[]", "null", "", "[1] x", "[1],[2]", "[[1]],[[2]", "[1"]
    docs = spark.createDataFrame([(i, "f", "s", NOW, b) for i, b in enumerate(bodies)], FEED_DOCUMENTS)
    found = sorted((r.doc_id, r.position, r.record) for r in feed.read_json_document(docs).collect())
    assert found == [(0, 1, '{"a":2}'), (0, 2, '"x"'), (0, 3, "null"), (0, 4, "[2]"), (1, 1, '{"a":1}'), (3, 1, "null")]
    assert {r.doc_id for r in feed.failed_documents(docs).collect()} == {4, 5, 6, 7, 8}
