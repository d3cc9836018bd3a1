"""Jobs whose result plain SQL states, compared with that SQL run by DuckDB on the same tables."""

import glob
import math
import os

import duckdb
import pytest

from leafscore.operators import classify, quality
from leafscore.plans import jobs

CASES = [
    (jobs.source_counts, quality.SOURCE_COUNTS_SQL),
    (jobs.profile_raw, quality.PROFILE_RAW_SQL),
    (jobs.classify_ingredients, classify.CLASSIFY_INGREDIENTS_SQL),
    (jobs.confidence_filter, classify.CONFIDENCE_FILTER_SQL),
    (jobs.template_agreement, classify.TEMPLATE_AGREEMENT_SQL),
    (jobs.rescoring_drift, classify.RESCORING_DRIFT_SQL),
]


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _duckdb(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    columns, expected = _duckdb(path, sql)
    got = job(spark, path).select(*columns).collect()
    assert sorted(map(_norm, got), key=_key) == sorted(map(_norm, expected), key=_key)
