"""Streams over hand-built landed files equal the batch jobs, across batches, a late file and a restart."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pollwise.plans import activity as A
from pollwise.plans.ingest import IngestTargets, ingest_responses, response_rows
from pollwise.plans.views import read_views
from pollwise.operators.series import hourly_max, snapshot_rows
from pollwise.sources.storage import fresh_dir
from pollwise.streaming import jobs

SCHEMA = "fetched_at timestamp, status_code int, body string"
START = dt.datetime(2026, 3, 1, 0, 0, 2)


def body(hour: int) -> str:
    # Made-up feed records: issue 1 grows, issue 2 resets at hour 3, issue 3 has no stats.
    return json.dumps([
        {"id": 1, "categories": [{"name": "Housing"}], "stats": {"calls": 100 + 10 * hour}},
        {"id": 2, "categories": [{"name": "Transit"}], "stats": {"calls": 50 if hour != 3 else 5}},
        {"id": 3, "categories": [], "contactAreas": ["x"]},
    ])


def responses(spark, hours):
    rows = [(START + dt.timedelta(hours=h), 200, body(h)) for h in hours]
    rows.append((START + dt.timedelta(hours=hours[0], seconds=30), 500, '{"error": "busy"}'))
    return spark.createDataFrame(rows, SCHEMA)


def land(df, path):
    df.coalesce(1).write.parquet(path)


def test_stream_ingest_and_maxima_equal_batch(spark):
    root = fresh_dir(spark, "stream-unit")
    landing = f"{root}/landing"
    early, late = responses(spark, [0, 1, 2]), responses(spark, [4, 5])
    delayed = responses(spark, [3])  # lands after hours 4 and 5
    land(early, f"{landing}/a")
    targets = IngestTargets.under(f"{root}/store")
    jobs.start_ingest(spark, landing, targets, f"{root}/ck-ingest", max_files=1).awaitTermination()
    jobs.start_hourly_maxima(spark, landing, f"{root}/hourly", f"{root}/ck-hourly", max_files=1).awaitTermination()
    land(late, f"{landing}/b")
    land(delayed, f"{landing}/c")
    land(early, f"{landing}/d")  # the same responses landed twice
    jobs.start_ingest(spark, landing, targets, f"{root}/ck-ingest", max_files=1).awaitTermination()
    jobs.start_hourly_maxima(spark, landing, f"{root}/hourly", f"{root}/ck-hourly", max_files=1).awaitTermination()

    everything = early.unionByName(late).unionByName(delayed)
    batch_targets = IngestTargets.under(f"{root}/batch")
    ingest_responses(everything, batch_targets)
    streamed = spark.read.parquet(targets.primary)
    batch = spark.read.parquet(batch_targets.primary)
    assert streamed.count() == 18
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    maxima = jobs.read_hourly_maxima(spark, f"{root}/hourly")
    want = hourly_max(snapshot_rows(response_rows(everything), "2026-03-03T00:00:00Z", hours=10_000))
    assert sorted(map(tuple, maxima.collect())) == sorted(map(tuple, want.select("hour", "category", "calls").collect()))


def test_stream_view_refresh_equals_batch_views(spark):
    root = fresh_dir(spark, "stream-views-unit")
    landing = f"{root}/landing"
    as_of = "2026-03-03T01:30:00Z"  # the cutoff falls inside hour 1 of the landed polls
    manual = spark.createDataFrame([(START + dt.timedelta(hours=1, minutes=45), 200, body(7))], SCHEMA)
    first, second = responses(spark, [0, 1, 2]).unionByName(manual), responses(spark, [3, 4, 5])
    land(first, f"{landing}/a")
    jobs.start_view_refresh(spark, landing, f"{root}/out", f"{root}/ck", as_of=as_of, max_files=1).awaitTermination()
    land(second, f"{landing}/b")
    jobs.start_view_refresh(spark, landing, f"{root}/out", f"{root}/ck", as_of=as_of, max_files=1).awaitTermination()
    got = sorted(map(tuple, read_views(spark, f"{root}/out/views").collect()))
    series = A.category_series(response_rows(first.unionByName(second)), as_of)
    want = sorted(map(tuple, A.all_views(series).select("view", "hour", "category", "calls", "hourly_calls").collect()))
    assert got == want and len(got) > 0
    # The manual poll at 01:45 is the only row of the cut hour 01:00.
    first_hour = min(r[1] for r in got)
    assert first_hour == dt.datetime(2026, 3, 1, 1, 0)
    assert {(r[2], r[3]) for r in got if r[0] == "overall" and r[1] == first_hour} == {("Housing", 170), ("Transit", 50), ("Unknown", None)}


@pytest.fixture
def raw_local_files(spark):
    # Names with ':' need Hadoop's raw local filesystem (the checksumming one cannot build their paths).
    keys = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k in keys:
        spark.conf.unset(k)


def test_archive_files_with_colons_replay_in_batch_and_stream(spark, raw_local_files):
    from pollwise.plans.ingest import replay_rows
    from pollwise.sources.archive import read_archive_files

    root = fresh_dir(spark, "archive-files").replace("file:", "")
    import os

    folder = os.path.join(root, "original_data")
    os.makedirs(folder)
    # Made-up archived payloads named as the poller names them.
    payloads = {
        "data_2026-02-20T08:00:01.855500+00:00.json": json.loads(body(0)),
        "data_2026-02-20T09:00:01+00:00.json": [],
    }
    for name, value in payloads.items():
        with open(os.path.join(folder, name), "w") as f:
            json.dump(value, f)
    with open(os.path.join(folder, "data_2026-02-20T10:00:02+00:00.json"), "w") as f:
        f.write('[{"id": 1, "stats"')  # cut off mid-text
    archive = read_archive_files(spark, folder)
    assert archive.count() == 3
    rows = replay_rows(archive).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3]
    assert {r.inserted_at_utc for r in rows} == {dt.datetime(2026, 2, 20, 8, 0, 1, 855500)}

    table, invalid = f"{root}/snapshots", f"{root}/invalid"
    jobs.start_archive_replay(spark, folder, table, invalid, f"{root}/ck", files=True, max_files=1).awaitTermination()
    jobs.start_archive_replay(spark, folder, table, invalid, f"{root}/ck", files=True).awaitTermination()
    assert spark.read.parquet(table).count() == 3
    assert [r.file_name for r in spark.read.parquet(invalid).collect()] == ["data_2026-02-20T10:00:02+00:00.json"]


def test_stream_view_refresh_defaults_to_the_latest_stamp(spark):
    root = fresh_dir(spark, "stream-latest")
    landing = f"{root}/landing"
    polls = responses(spark, [0, 1, 2, 3])
    land(polls, f"{landing}/a")
    jobs.start_view_refresh(spark, landing, f"{root}/out", f"{root}/ck").awaitTermination()
    got = sorted(map(tuple, read_views(spark, f"{root}/out/views").collect()))
    latest = START + dt.timedelta(hours=3)  # the last landed poll
    series = A.category_series(response_rows(polls), latest)
    want = sorted(map(tuple, A.all_views(series).select("view", "hour", "category", "calls", "hourly_calls").collect()))
    assert got == want and len(got) > 0
