"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from clickloom.cli import discover_jobs
from clickloom.operators.counters import count_events
from clickloom.operators.drilldowns import USER, drilldown_reports
from clickloom.session import with_settings
from clickloom.sources.tables import archived_events


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(job):
        with with_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            (
                discover_jobs()[job](spark, awkward_dir)
                if isinstance(job, str)
                else job
            ).explain()
        return capsys.readouterr().out

    return explain


def test_all_counter_families_use_one_scan_and_one_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(count_events(archived_events(spark, awkward_dir)))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("partial_count"),
    ) == (1, 1, 1)


def test_top_pages_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of("top_pages")
    assert (
        "ReadSchema: struct<user_id:string,event_type:string,page_url:string>" in plan
    )
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(event_type), IsNotNull(page_url)]"
        in plan
    )
    assert "TakeOrderedAndProject(limit=10" in plan


def test_user_pages_are_limited_before_shuffle(spark, awkward_dir, plan_of):
    reports_df = drilldown_reports(
        count_events(archived_events(spark, awkward_dir), USER.families), USER
    )
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of(reports_df))


def test_payloads_are_parsed_once_and_only_for_subscribed_topics(plan_of):
    plan = plan_of("late_event_merge")
    assert (
        plan.count("parseJson"),
        plan.count("regexp_extract"),
        plan.count("get_json_object"),
    ) == (1, 1, 0)
    assert "StringStartsWith(topic,events.)" in plan
    assert "RoundRobinPartitioning" not in plan


def test_recommendation_rank_lookup_uses_sort_merge_join_not_broadcast(plan_of):
    joins = re.findall(
        r"(\w+Join) \[list#\w+, [^\]]*place#", plan_of("page_recommendations")
    )
    assert joins == ["SortMergeJoin"]


def test_counter_family_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(counter_key,user_events:)" in plan_of(
        "counter_store_audit"
    )


@pytest.mark.parametrize(
    "name",
    [
        "device_breakdown",
        "latest_window_metrics",
        "snapshot_history",
        "hourly_top_pages",
    ],
)
def test_totals_and_ranges_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(name))
