"""Published views, their outputs, the refresh and the forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollwise.plans import activity as A
from pollwise.plans import views as V
from pollwise.sources.storage import fresh_dir
from tests.oracle import assert_same, duck, rows_of_spark

SQL_CASES = [
    (V.view_manifest_of, V.VIEW_MANIFEST_SQL),
    (V.view_file_names, V.VIEW_FILE_NAME_SQL),
    (V.view_titles, V.VIEW_TITLE_SQL),
    (V.view_labels, V.VIEW_LABEL_SQL),
    (V.generated_at, V.GENERATED_AT_SQL),
    (V.view_sink, A.ALL_VIEWS_SQL),
    (V.refresh_chart_data, A.ALL_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_generated_at_default(spark, small_dir):
    assert V.generated_at(spark, small_dir).first().generated_at == "2026-02-28 07:30:00"


def test_view_output_replaces_previous_run(spark):
    path = fresh_dir(spark, "views-test")
    schema = "hour timestamp, category string, calls bigint, hourly_calls bigint"
    hour = dt.datetime(2026, 2, 1, 10)
    first = spark.createDataFrame([(hour, "Gone", 1, 0), (hour, "A/B+C", 2, 0)], schema)
    V.write_views(A.all_views(first), path)
    second = spark.createDataFrame([(hour, "A/B+C", 3, 0), (hour, "Public Lands", 4, 0)], schema)
    V.write_views(A.all_views(second), path)
    got = rows_of_spark(V.read_views(spark, path), ["view", "category", "calls"])
    views = {v for v, _, _ in got}
    assert "category_Gone" not in views
    assert {"overall", "top_5_categories", "category_A/B+C", "category_Public_Lands"} == views
    assert sum(got.values()) == 6


def test_forecast_matches_least_squares(spark, sf_dir):
    series = A.hourly_activity(spark, sf_dir).toPandas()
    got = V.forecast_hourly_calls(spark, sf_dir, horizon=3).toPandas()
    assert len(got) == 3 * series.category.nunique()
    for cat, rows in series.groupby("category"):
        x = np.array([h.timestamp() / 3600 for h in rows.hour])
        y = rows.hourly_calls.to_numpy(dtype=float)
        last = x.max()
        pred = [y.mean()] * 3 if len(x) < 2 or np.ptp(x) == 0 else np.polyval(np.polyfit(x, y, 1), last + np.arange(1, 4))
        mine = got[got.category == cat].sort_values("step")
        assert np.allclose(mine.hourly_calls_forecast.to_numpy(), pred, rtol=1e-6, atol=1e-6)
        last_calls = rows.sort_values("hour").calls.iloc[-1]
        if last_calls == last_calls and last_calls is not None:
            assert np.allclose(mine.calls_forecast.to_numpy(), last_calls + np.cumsum(pred), rtol=1e-6, atol=1e-6)


def test_refresh_writes_manifest_and_time(spark, small_dir):
    from pollwise.sources.tables import read_snapshots

    root = fresh_dir(spark, "refresh-test")
    first = V.refresh_charts(read_snapshots(spark, small_dir), root, A.DEFAULT_AS_OF)
    manifest = V.read_manifest(spark, root)
    views = V.read_views(spark, root)
    assert manifest.where("kind_order = 2").count() == views.where(F.col("view").startswith("category_")).select(
        "category").distinct().count()
    assert V.read_refreshed(spark, root).first().generated_at == "2026-02-28 07:30:00"
    second = V.refresh_charts(read_snapshots(spark, small_dir), root, "2026-02-27T12:30:00Z")
    assert second > first
    assert V.read_refreshed(spark, root).first().as_of == "2026-02-27T12:30:00Z"
    # The first run is still on disk: publishing never deletes.
    from pollwise.sources.sinks import run_path

    assert spark.read.parquet(run_path(root, first) + "/views").count() == views.count()


def test_the_run_published_last_is_read_whatever_its_id(spark):
    from datetime import datetime, timezone

    from pollwise.sources.sinks import latest_run, new_run_id, publish_run, run_path, superseded_runs

    root = fresh_dir(spark, "order-test")
    # A stream's batch 57, a batch refresh into the same root, and batch 0 of a stream with a new checkpoint.
    runs = [new_run_id(prefix=57), new_run_id(), new_run_id(prefix=0)]
    for run in runs:
        publish_run(spark, root, run)
        assert latest_run(spark, root) == run
    assert superseded_runs(spark, root, datetime.now(timezone.utc)) == [run_path(root, run) for run in runs[:2]]
