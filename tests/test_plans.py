"""Physical plans: no pair-producing joins, pruned scans, pushed filters."""

import os

import pytest

from leafscore.operators.ingest import feed_attempts, first_per_code
from leafscore.operators.ingredients import link_rows
from leafscore.plans import commands, jobs
from leafscore.sources.tables import load

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
JOBS = [
    jobs.product_impact,
    jobs.product_impact_neutral,
    jobs.policy_disagreements,
    jobs.impact_by_dimension,
    jobs.reformulation_candidates,
    jobs.ignored_updates,
    jobs.cross_source_codes,
    jobs.variant_spellings,
    jobs.constraint_audit,
]


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_joins(spark, data_root, capsys, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert not any(op in plan for op in PAIR_JOINS), plan


def test_profile_scan_reads_only_needed_columns(spark, data_root, capsys):
    plan = _plan(jobs.profile_raw(spark, os.path.join(data_root, "sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("raw_json" not in line for line in schemas), plan


def test_filter_reaches_the_scan(spark, data_root, capsys):
    plan = _plan(jobs.confidence_filter(spark, os.path.join(data_root, "sf0.001")), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("template" in line for line in pushed), plan


def test_links_sort_the_mentions_of_a_product_once(spark, data_root, capsys):
    parsed = jobs.model(spark, os.path.join(data_root, "sf0.001"), shared=False).parsed
    plan = _plan(link_rows(parsed), capsys)
    assert plan.count("array_sort(transform(") == 1, plan.count("array_sort(")


def test_only_winning_records_are_written_as_text(spark, data_root, scratch):
    lines = commands.parse_lines(spark, load(spark, os.path.join(data_root, "sf0.001"), "feed_lines"), scratch)
    winners = first_per_code(feed_attempts(lines), ["record"])
    plan = winners._jdf.queryExecution().optimizedPlan().toString()
    before_join = plan[plan.index("Join LeftSemi"):]
    assert "StructsToJson" in plan and "StructsToJson" not in before_join, plan


def test_a_line_becomes_a_json_value_once(spark, data_root):
    lines = load(spark, os.path.join(data_root, "sf0.001"), "feed_lines")
    plan = feed_attempts(lines).select("v")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1, plan
