"""Hand-built snapshot rows that exercise each rule of the hourly series."""

from __future__ import annotations

import datetime as dt

import pytest

from pollwise.operators import ranking
from pollwise.plans import activity as A
from pollwise.plans import views as V

AS_OF = "2025-03-26T20:30:00Z"
SCHEMA = "id bigint, categories string, calls bigint, inserted_at_utc string"

# Made-up snapshot rows; each line notes the rule it exercises.
ROWS = [
    (1, '[{"name":"Budget"}]', 500, "2025-03-24T20:29:59.999999+00:00"),  # a microsecond before the cutoff
    (1, '[{"name":"Budget"}]', 100, "2025-03-24T20:30:00+00:00"),  # exactly at the cutoff: kept
    (1, '[{"name":"Budget"}]', 110, "2025-03-24T21:00:01.250000+00:00"),  # plain growth
    (2, '[{"name":"Budget"},{"name":"Education"}]', 40, "2025-03-24T21:00:01.250000+00:00"),  # max, first only
    (1, '[{"name":"Budget"}]', None, "2025-03-24T22:00:01+00:00"),  # forward fill
    (1, '[{"name":"Budget"}]', 150, "2025-03-25T01:00:01+00:00"),  # a gap of hours
    (2, '[{"name":"Budget"},{"name":"Education"}]', 45, "2025-03-25T02:00:01+00:00"),  # leading issue gone
    (3, '[{"name":"Civil Rights"}]', None, "2025-03-24T21:00:01+00:00"),  # leading null stays
    (3, '[{"name":"Civil Rights"}]', 7, "2025-03-24T22:00:01+00:00"),  # first known value gives 0
    (3, '[{"name":"Civil Rights"}]', 12, "2025-03-24T19:00:01-04:00"),  # offset: 23:00 UTC
    (4, "[]", 1, "2025-03-24T21:00:01+00:00"),  # empty list
    (5, "null", 6, "2025-03-24T22:00:01+00:00"),  # JSON null
    (6, '[{"name":null}]', 999, "2025-03-24T21:00:01+00:00"),  # null name: dropped
    (7, '[{"name":"LGBTQ+"}]', 3, "2025-03-26T21:00:01+00:00"),  # after as_of: kept
    (8, '[{"name":"Education"}]', 10, "2025-03-24T21:00:01+00:00"),  # first poll in the hour
    (8, '[{"name":"Education"}]', 30, "2025-03-24T21:40:00+00:00"),  # second poll in the hour
    (8, '[{"name":"Education"}]', 50, "2025-03-24T22:00:01+00:00"),  # plain growth
    (9, '[{"name":"Healthcare"}]', 8, "2025-03-24T21:00:01+00:00"),  # single point
    (10, '[{"name":"Voter Rights"}]', 2, "2025-03-24T21:00:01+00:00"),  # loses the tie for fifth
    (11, "NaN", 4, "2025-03-24 21:10:00.5"),  # NaN text, zoneless stamp read as UTC
    (12, '[{"title":"Housing"}]', 77, "2025-03-24T21:00:01+00:00"),  # first object without name: dropped
    (13, '[{"name":"Budget"}]', 900, "NaT"),  # bad stamp: dropped
    (13, '[{"name":"Budget"}]', 900, None),  # null stamp: dropped
    (13, '[{"name":"Budget"}]', 900, "2025-02-30T25:00:00+00:00"),  # impossible date: dropped
]


def h(day, hour):
    return dt.datetime(2025, 3, day, hour)


EXPECTED = [
    ("Budget", h(24, 20), 100, 0),
    ("Budget", h(24, 21), 110, 10),
    ("Budget", h(24, 22), 110, 0),
    ("Budget", h(25, 1), 150, 40),
    ("Budget", h(25, 2), 45, -105),
    ("Civil Rights", h(24, 21), None, 0),
    ("Civil Rights", h(24, 22), 7, 0),
    ("Civil Rights", h(24, 23), 12, 5),
    ("Education", h(24, 21), 30, 0),
    ("Education", h(24, 22), 50, 20),
    ("Healthcare", h(24, 21), 8, 0),
    ("LGBTQ+", h(26, 21), 3, 0),
    ("Unknown", h(24, 21), 4, 0),
    ("Unknown", h(24, 22), 6, 2),
    ("Voter Rights", h(24, 21), 2, 0),
]


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_series_rules(spark, snapshots):
    series = ranking.sort_series(A.category_series(snapshots, AS_OF)).orderBy("ord")
    got = [(r.category, r.hour, r.calls, r.hourly_calls) for r in series.collect()]
    assert got == EXPECTED
    assert [r.ord for r in series.collect()] == list(range(1, len(EXPECTED) + 1))


def test_series_independent_of_session_zone(spark, snapshots):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = A.category_series(snapshots, AS_OF).selectExpr(
            "category", "unix_micros(hour) AS us", "calls", "hourly_calls").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    want = {(c, int((hr - epoch).total_seconds()) * 1_000_000, k, d) for c, hr, k, d in EXPECTED}
    assert {(r.category, r.us, r.calls, r.hourly_calls) for r in rows} == want


def test_repeats_and_partitioning_change_nothing(spark, snapshots):
    doubled = snapshots.unionByName(snapshots).repartition(5)
    got = {tuple(r) for r in A.category_series(doubled, AS_OF).collect()}
    assert got == {tuple(r) for r in A.category_series(snapshots, AS_OF).collect()}


def test_top_five_and_ties(spark, snapshots):
    series = A.category_series(snapshots, AS_OF)
    top = ranking.top_categories(ranking.category_totals(series), 5).orderBy("rank").collect()
    assert [(r.category, r.total_calls, r.rank) for r in top] == [
        ("Education", 20, 1), ("Civil Rights", 5, 2), ("Unknown", 2, 3), ("Healthcare", 0, 4), ("LGBTQ+", 0, 5)]
    kept = ranking.top_activity(series, 5)
    assert kept.count() == 9
    totals = {r.category: r.total_calls for r in ranking.category_totals(series).collect()}
    assert totals["Budget"] == -55 and totals["Voter Rights"] == 0


def test_category_law_and_trace(spark, snapshots):
    series = A.category_series(snapshots, AS_OF)
    traces = {r.category: r.points for r in ranking.chart_series(series).collect()}
    for category, points in traces.items():
        rows = [e for e in EXPECTED if e[0] == category]
        assert [p.hour for p in points] == [e[1] for e in rows]
        assert sum(p.hourly_calls for p in points) == sum(e[3] for e in rows)
        known = [e[2] for e in rows if e[2] is not None]
        assert sum(e[3] for e in rows) == (known[-1] - known[0] if known else 0)


def test_missing_hours_and_summary(spark, snapshots):
    series = A.category_series(snapshots, AS_OF)
    gaps = sorted((r.category, r.hour) for r in A.missing_hours(series).collect())
    assert gaps == [("Budget", h(24, 23)), ("Budget", h(25, 0))]
    summary = {r.category: r for r in A.chart_summary(series).collect()}
    b = summary["Budget"]
    assert (b.first_hour, b.last_hour, b.n_points, b.total_calls, b.peak_hour, b.peak_calls, b.last_calls) == (
        h(24, 20), h(25, 2), 5, -55, h(25, 1), 40, 45)
    assert summary["Healthcare"].peak_hour == h(24, 21)


# The recorded run: one point per category, all in the hour starting 2025-03-26 20:00 UTC.
RECORDED = ["Budget", "Civil Rights", "Consumer Protection", "Digital Rights", "Education", "Environment",
            "Foreign Affairs", "Government Oversight", "Gun Safety", "Healthcare", "Immigration", "LGBTQ+",
            "National Security", "Nominations", "Social Safety Net", "Voter Rights"]


def test_recorded_run_views(spark):
    rows = [(i, '[{"name": "%s"}]' % name, 100 + i, "2025-03-26T20:00:05+00:00") for i, name in enumerate(RECORDED)]
    series = A.category_series(spark.createDataFrame(rows, SCHEMA), "2025-03-26T20:30:00Z")
    assert sorted((r.category, r.hourly_calls) for r in series.collect()) == [(c, 0) for c in RECORDED]
    views = A.all_views(series)
    names = {r.view for r in views.select("view").distinct().collect()}
    assert len(names) == 18
    top = sorted(r.category for r in views.where("view = 'top_5_categories'").collect())
    assert top == RECORDED[:5]
    manifest = V.view_manifest(series).orderBy("kind_order", "view").collect()
    assert [(m.file_name, m.label) for m in manifest[:2]] == [
        ("overall.html", "overall"), ("top_5_categories.html", "top 5 categories")]
    by_cat = {m.category: m for m in manifest[2:]}
    assert by_cat["Civil Rights"].file_name == "category_Civil_Rights.html"
    assert by_cat["Civil Rights"].label == "category Civil Rights"
    assert by_cat["LGBTQ+"].file_name == "category_LGBTQ+.html"
    assert by_cat["LGBTQ+"].title == "Hourly Calls: LGBTQ+"
    assert manifest[0].title == "Hourly Calls by Category (Last 48 Hours)"
    assert manifest[1].title == "Hourly Calls: Top 5 Categories"
