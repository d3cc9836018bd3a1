"""Costly text rules run in tasks of even size, however the files are cut."""

import datetime as dt

import pytest

from leafscore.plans import commands
from leafscore.plans.model import FootprintModel
from leafscore.sources import tables

NOW = dt.datetime(2026, 1, 1)


@pytest.fixture
def one_file(spark, scratch):
    """200 made-up records in a single row group, as export lines and as raw rows."""
    record = '{"code": "%d", "product_name": "Soap", "ingredients": [{"text": "Aqua"}]}'
    lines = [(i, "f", i, "s", NOW, record % i) for i in range(200)]
    raw = [(i, "s", str(i), record % i, NOW) for i in range(200)]
    for name, rows, schema in (("lines", lines, tables.FEED_LINES), ("raw", raw, tables.RAW_PRODUCTS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}")
    return scratch


def test_one_row_group_is_parsed_by_many_tasks(spark, one_file, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)
    lines = commands.parse_lines(spark, spark.read.parquet(f"{one_file}/lines"), one_file)
    products = FootprintModel(spark, spark.read.parquet(f"{one_file}/raw"), workspace=one_file).parsed
    for parsed in (lines, products):
        sizes = [row["count"] for row in parsed.groupBy("_metadata.file_path").count().collect()]
        assert sum(sizes) == 200
        assert max(sizes) <= 40
