"""The hourly activity series and everything built on it, against DuckDB."""

from __future__ import annotations

import pytest

from pollwise.plans import activity as A
from tests.oracle import assert_same, duck

CASES = [
    (A.hourly_activity, A.HOURLY_ACTIVITY_SQL),
    (A.seven_day_activity, A.SEVEN_DAY_ACTIVITY_SQL),
    (A.monthly_activity, A.MONTHLY_ACTIVITY_SQL),
    (A.issue_hourly_series, A.ISSUE_HOURLY_SERIES_SQL),
    (A.trailing_window_rows, A.TRAILING_WINDOW_SQL),
    (A.parse_timestamp, A.PARSE_TIMESTAMP_SQL),
    (A.floor_hour_of_stamps, A.FLOOR_HOUR_SQL),
    (A.primary_category, A.PRIMARY_CATEGORY_SQL),
    (A.project_counters, A.PROJECT_COUNTERS_SQL),
    (A.hourly_max_of_window, A.HOURLY_MAX_SQL),
    (A.forward_filled, A.FORWARD_FILL_SQL),
    (A.counter_differences, A.COUNTER_DIFF_SQL),
    (A.zero_filled_differences, A.FILL_ZERO_SQL),
    (A.sorted_series, A.SORT_SERIES_SQL),
    (A.category_totals, A.CATEGORY_TOTALS_SQL),
    (A.top_categories, A.TOP_CATEGORIES_SQL),
    (A.top_activity, A.TOP_ACTIVITY_SQL),
    (A.top10_activity, A.TOP10_ACTIVITY_SQL),
    (A.distinct_categories, A.DISTINCT_CATEGORIES_SQL),
    (A.filter_category, A.FILTER_CATEGORY_SQL),
    (A.keep_categories, A.KEEP_CATEGORIES_SQL),
    (A.category_activity, A.CATEGORY_ACTIVITY_SQL),
    (A.category_share_of_growth, A.CATEGORY_SHARE_OF_GROWTH_SQL),
    (A.all_views_of, A.ALL_VIEWS_SQL),
    (A.series_eastern_time, A.SERIES_EASTERN_TIME_SQL),
    (A.chart_summary_table, A.CHART_SUMMARY_TABLE_SQL),
    (A.missing_hours_of, A.MISSING_HOURS_SQL),
    (A.category_issue_counts, A.CATEGORY_ISSUE_COUNTS_SQL),
    (A.top_issues, A.TOP_ISSUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_distinct_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duck(data_dir).sql(
        f"SELECT {A.category_sql('categories')} AS category, count(DISTINCT id) AS n FROM flat_data "
        "GROUP BY 1 HAVING category IS NOT NULL").fetchall()
    got = {r.category: r.n_issues_est for r in A.approx_distinct_issues(spark, data_dir).collect()}
    assert set(got) == {c for c, _ in exact}
    for category, n in exact:
        assert abs(got[category] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_quantiles_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = duck(data_dir).sql(A.TRAILING_WINDOW_SQL.replace(
        "SELECT id, calls, categories, inserted_at_utc, ts FROM windowed",
        "SELECT category, calls FROM (SELECT DISTINCT * EXCLUDE (ts, category, name), category FROM windowed) "
        "WHERE calls IS NOT NULL AND category IS NOT NULL")).fetchall()
    by_cat = {}
    for c, v in values:
        by_cat.setdefault(c, []).append(v)
    got = {r.category: (r.p50, r.p90) for r in A.approx_call_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_cat)
    for c, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[c]):
            ranks = [i for i, v in enumerate(vals) if v == est]
            assert ranks, (c, q, est)
            target = q * n
            assert min(abs(r - target) for r in range(ranks[0], ranks[-1] + 2)) <= max(0.01 * n, 1)
