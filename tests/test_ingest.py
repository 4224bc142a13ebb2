"""Ingest of landed responses and replay of the raw archive."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from pollwise.operators.flatten import flatten_records
from pollwise.plans import ingest as I
from pollwise.sources.storage import fresh_dir
from pollwise.sources.tables import read_responses
from tests.oracle import assert_same, duck

SQL_CASES = [
    (I.status_gate, I.STATUS_GATE_SQL),
    (I.rename_counter, I.RENAME_IF_PRESENT_SQL),
    (I.stamp_ingest_time, I.STAMP_INGEST_TIME_SQL),
    (I.ingest_counts, I.INGEST_COUNTS_SQL),
    (I.mirrored_append_counts, I.MIRRORED_APPEND_SQL),
    (I.response_status_counts, I.RESPONSE_STATUS_COUNTS_SQL),
    (I.responses_to_activity, I.RESPONSES_TO_ACTIVITY_SQL),
    (I.archive_file_stamps, I.ARCHIVE_FILE_STAMPS_SQL),
    (I.rejected_responses, I.REJECTED_RESPONSES_SQL),
    (I.invalid_archive_payloads, I.INVALID_ARCHIVE_PAYLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _python_records(data_dir):
    """Records of distinct accepted responses, parsed with the json module."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT status_code, body, epoch_us(fetched_at) FROM "
        f"read_parquet('{os.path.join(data_dir, 'poll_responses.parquet')}')").fetchall()
    out = []
    for status, body, us in rows:
        if status != 200 or body is None:
            continue
        try:
            value = json.loads(body)
        except ValueError:
            continue
        items = value if isinstance(value, list) else [value] if isinstance(value, dict) else []
        out.extend((us, item) for item in items)
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_json_text_columns_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = Counter()
    for us, rec in _python_records(data_dir):
        want[(rec.get("id"), us) + tuple(json.dumps(rec.get(f), sort_keys=True)
                                         for f in ("categories", "contactAreas", "outcomeModels"))] += 1
    df = I.encode_json_columns(spark, data_dir).select(
        "id", F.unix_micros("fetched_at").alias("us"), "categories", "contactAreas", "outcomeModels")
    got = Counter()
    for r in df.collect():
        got[(r.id, r.us) + tuple(json.dumps(json.loads(r[f]), sort_keys=True)
                                 for f in ("categories", "contactAreas", "outcomeModels"))] += 1
    assert got == want


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_schema_drift_matches_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def paths(obj, prefix=""):
        for key, value in obj.items():
            path = f"{prefix}{key}"
            yield path
            if isinstance(value, dict):
                yield from paths(value, path + ".")

    want = {}
    for us, rec in _python_records(data_dir):
        if not isinstance(rec, dict):
            continue
        for p in paths(rec):
            lo, hi, n = want.get(p, (us, us, 0))
            want[p] = (min(lo, us), max(hi, us), n + 1)
    df = I.schema_drift_report(spark, data_dir).select(
        "field", F.unix_micros("first_seen").alias("a"), F.unix_micros("last_seen").alias("b"), "n_records")
    got = {r.field: (r.a, r.b, r.n_records) for r in df.collect()}
    assert got == want
    assert "urgency" in got and "meta.source.region" in got


def test_ingest_rerun_adds_nothing(spark, odd_dir):
    root = fresh_dir(spark, "ingest-test")
    targets = I.IngestTargets.under(root)
    responses = read_responses(spark, odd_dir)
    first = I.ingest_responses(responses, targets)
    second = I.ingest_responses(responses, targets)
    assert first.appended[0] == first.appended[1] > 0
    assert second.appended == [0, 0] and second.archived == 0 and second.audited == 0
    primary = spark.read.parquet(targets.primary)
    backup = spark.read.parquet(targets.backup)
    assert primary.count() == first.appended[0]
    assert primary.exceptAll(backup).count() == 0 and backup.exceptAll(primary).count() == 0
    assert primary.count() == len(_python_records(odd_dir))
    # The archive holds each accepted body, parseable back to the same value.
    archive = spark.read.parquet(targets.archive).collect()
    assert all(json.loads(r.payload) is not None or r.payload == "null" for r in archive)
    assert "ingest_date=" in " ".join(os.listdir(targets.primary))
    assert not any(":" in name for _, dirs, files in os.walk(root) for name in dirs + files)


def test_retry_completes_a_missed_backup(spark, small_dir):
    targets = I.IngestTargets.under(fresh_dir(spark, "retry-test"))
    rows = I.response_rows(read_responses(spark, small_dir))
    from pollwise.sources.sinks import append_snapshots

    append_snapshots(rows, targets.primary)  # a run that stopped before the backup
    report = I.ingest_responses(read_responses(spark, small_dir), targets)
    assert report.appended[0] == 0 and report.appended[1] == rows.count()


def test_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_records(df)


def test_flatten_keeps_lists_and_rows(spark):
    df = spark.createDataFrame([(1, [1, 2], (3, (4,))), (2, None, None)], "id int, l array<int>, s struct<x:int,y:struct<z:int>>")
    flat = flatten_records(df)
    assert flat.columns == ["id", "l", "s_x", "s_y_z"]
    assert [tuple(r) for r in flat.orderBy("id").collect()] == [(1, [1, 2], 3, 4), (2, None, None, None)]


def test_replay_archive_matches_python(spark, sf_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, payload FROM read_parquet('{os.path.join(sf_dir, 'payload_archive.parquet')}')").fetchall()
    want = Counter()
    for name, payload in rows:
        try:
            value = json.loads(payload)
        except ValueError:
            continue
        items = value if isinstance(value, list) else [value]
        stamp = name[len("data_"):-len(".json")]
        for item in items:
            want[(item.get("id"), (item.get("stats") or {}).get("calls"), stamp)] += 1
    df = I.replay_archive(spark, sf_dir)
    from pollwise.functions.timestamps import format_stamp

    got = Counter((r.id, r.calls, r.s) for r in df.select("id", "calls", format_stamp("inserted_at_utc").alias("s")).collect())
    assert got == want


def test_replaying_the_written_archive_rebuilds_the_table(spark, odd_dir):
    targets = I.IngestTargets.under(fresh_dir(spark, "replay-own"))
    I.ingest_responses(read_responses(spark, odd_dir), targets)
    primary = spark.read.parquet(targets.primary).select(*I.SNAPSHOT_COLUMNS)
    replayed = I.replay_rows(spark.read.parquet(targets.archive)).select(*I.SNAPSHOT_COLUMNS)
    assert primary.count() > 0
    assert primary.exceptAll(replayed).count() == 0 and replayed.exceptAll(primary).count() == 0
