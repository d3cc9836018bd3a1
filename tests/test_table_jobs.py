"""Jobs that write tables return the same rows as the plain queries they store."""

import pytest

from leafscore.plans import jobs, workflows

NAMES = [
    "load_report", "build_products", "build_ingredients",
    "build_product_ingredients", "attribute_dimensions", "product_impact", "field_completeness",
]


@pytest.mark.parametrize("name", NAMES)
def test_stored_rows_equal_the_query(spark, data_root, name):
    stored = getattr(workflows, name)(spark, f"{data_root}/sf0.001")
    plain = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    assert stored.dtypes == plain.dtypes
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, plain.collect())) != []
