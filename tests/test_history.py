"""Inspection, history and quality jobs over stored snapshots."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from pollwise.operators import history as H
from pollwise.operators import inspection
from pollwise.plans import history as J
from tests.oracle import assert_same, duck, rows_of_spark

SQL_CASES = [
    (J.table_scan, J.TABLE_SCAN_SQL),
    (J.row_count, J.ROW_COUNT_SQL),
    (J.dedupe_snapshots, J.DEDUPE_SNAPSHOTS_SQL),
    (J.latest_issue_state, J.LATEST_ISSUE_STATE_SQL),
    (J.issue_lifetimes, J.ISSUE_LIFETIMES_SQL),
    (J.issue_versions, J.ISSUE_VERSIONS_SQL),
    (J.counter_resets, J.COUNTER_RESETS_SQL),
    (J.missed_polls, J.MISSED_POLLS_SQL),
    (J.category_name_variants, J.CATEGORY_NAME_VARIANTS_SQL),
    (J.validate_snapshots, J.VALIDATE_SNAPSHOTS_SQL),
    (J.retain_two_weeks, J.RETAIN_TWO_WEEKS_SQL),
    (J.format_timestamp, J.FORMAT_TIMESTAMP_SQL),
    (J.upsert_snapshots, J.UPSERT_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", [(J.head_by_id, J.HEAD_BY_ID_SQL), (J.tail_by_id, J.TAIL_BY_ID_SQL)])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_head_and_tail_by_id(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir)
    # Every column breaks ties, so whole rows and their positions match.
    assert_same(got, duck(data_dir), sql)
    assert sorted(r.pos for r in got.collect()) == list(range(1, 26))


def test_versions_of_issues_that_change_back_or_disagree(spark):
    rows = [(1, 1, "a", None), (1, 2, "b", None), (1, 2, "a", None), (1, 3, "b", None), (1, 4, "b", None), (1, 5, "a", None), (1, 6, None, "a"), (1, None, "z", "z")]
    rows += [(None, 1, None, None), (None, 2, None, None), (2, 7, None, "x"), (2, 7, "x", None), (2, 7, "x", None)]
    polls = spark.createDataFrame(rows, "id long, at long, name string, slug string").withColumn("ts", F.timestamp_seconds("at"))
    found = H.issue_versions(polls, ["name", "slug"]).select("id", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "name", "slug")
    assert Counter(map(tuple, found.collect())) == Counter(
        [(1, 1, 3, "a", None), (1, 3, 5, "b", None), (1, 5, 6, "a", None), (1, 6, None, None, "a"), (None, 1, None, None, None), (2, 7, None, "x", None)]
    )
    assert H.issue_versions(polls.limit(0), ["name", "slug"]).count() == 0


def test_random_sample_size_and_subset(spark, odd_dir):
    flat = spark.read.parquet(os.path.join(odd_dir, "flat_data.parquet"))
    sample = inspection.random_sample(flat, 50, seed=7)
    again = inspection.random_sample(flat, 50, seed=7)
    assert sample.count() == 50
    assert sample.exceptAll(flat).count() == 0
    assert rows_of_spark(sample, flat.columns) == rows_of_spark(again, flat.columns)
    assert inspection.random_sample(flat.limit(10), 50).count() == 10


def test_random_sample_is_uniform(spark):
    # Every row should be drawn about equally often over many seeds.
    df = spark.range(20).toDF("id")
    counts = Counter()
    for seed in range(200):
        counts.update(r.id for r in inspection.random_sample(df, 5, seed).collect())
    assert len(counts) == 20 and min(counts.values()) > 20 and max(counts.values()) < 80


def test_upsert_rerun_changes_nothing(spark, sf_dir):
    merged = J.upsert_snapshots(spark, sf_dir)
    from pollwise.plans.ingest import replay_rows
    from pollwise.sources.tables import read_archive

    again = H.merge_snapshots(merged, replay_rows(read_archive(spark, sf_dir)))
    cols = ["id", "inserted_at_utc", "calls", "source"]
    assert rows_of_spark(again, cols) == rows_of_spark(merged, cols)
    assert merged.groupBy("id", "inserted_at_utc").count().where("count > 1").count() == 0
    assert merged.where(F.col("source") == "replayed").count() > 0


def test_inspection_report_sections(spark, small_dir):
    report = J.inspect_table(spark, small_dir)
    sections = Counter(r.section for r in report.collect())
    assert sections == Counter({"sample": 50, "head": 25, "tail": 25, "count": 1})
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{small_dir}/flat_data.parquet')").fetchall()[0][0]
    assert report.where("section = 'count'").first().n_rows == n
