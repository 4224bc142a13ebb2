"""Physical plans have the shape the jobs promise: pruned, pushed down, JVM-only, reused."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pollwise.operators import inspection
from pollwise.plans import activity as A
from pollwise.plans import history as H
from pollwise.plans import ingest as I
from pollwise.plans.ingest import IngestTargets, ingest_responses
from pollwise.sources.storage import fresh_dir
from pollwise.sources.tables import read_responses, read_snapshots


def plan_of(df, final=False):
    if final:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_scan_is_pruned_and_bounded(spark, small_dir):
    plan = plan_of(A.hourly_activity(spark, small_dir))
    assert "GreaterThanOrEqual(inserted_at_utc,2026-02-24)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan_of_formatted(A.hourly_activity(spark, small_dir)))
    assert schema and sorted(schema.group(1).split(",")) == sorted(
        ["categories:string", "calls:bigint", "inserted_at_utc:string"])
    assert plan.count("Exchange") == 2


def plan_of_formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_native_layout_prunes_partitions(spark, small_dir):
    targets = IngestTargets.under(fresh_dir(spark, "plan-test"))
    ingest_responses(read_responses(spark, small_dir), targets)
    series = A.category_series(spark.read.parquet(targets.primary), "2026-03-02T23:30:00Z")
    text = plan_of_formatted(series)
    assert "PartitionFilters: [isnotnull(ingest_date" in text and "ingest_date" in text
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(inserted_at_utc", text)


JOBS = [A.hourly_activity, A.all_views_of, A.top_activity, A.approx_distinct_issues, A.approx_call_quantiles,
        I.snapshot_scan, I.responses_to_activity, I.schema_drift_report, H.latest_issue_state, H.counter_resets,
        H.dedupe_snapshots, H.category_name_variants, H.head_by_id]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_views_reuse_the_series(spark, small_dir):
    plan = plan_of(A.all_views_of(spark, small_dir), final=True)
    assert "ReusedExchange" in plan
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


def test_top_k_plans_are_bounded(spark, small_dir):
    flat = read_snapshots(spark, small_dir)
    for df in (inspection.random_sample(flat, 50), inspection.head_by_id(flat, 25)):
        assert "TakeOrderedAndProject(limit=" in plan_of(df)


def test_categories_are_decoded_once_per_row(spark, small_dir):
    # The scan filter must not carry the categories decode; only the projection does.
    text = plan_of_formatted(A.hourly_activity(spark, small_dir))
    scan_filter = [line for line in text.split("\n") if line.startswith("Condition") and "inserted_at_utc" in line]
    assert scan_filter and all("from_json" not in line and "parseJson" not in line for line in scan_filter)
