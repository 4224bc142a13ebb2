"""Hand-built responses that exercise each ingest rule."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pollwise.operators.drift import drift_report
from pollwise.plans import ingest as I
from pollwise.sources import responses as R
from pollwise.sources.storage import fresh_dir

SCHEMA = "fetched_at timestamp, status_code int, body string"
T0 = dt.datetime(2025, 3, 26, 20, 0, 1, 123456)
T1 = T0 + dt.timedelta(hours=1)

# Made-up feed bodies; "extra" stands for fields the ingest never names.
BODY = json.dumps([
    {"id": 1, "stats": {"calls": 100}, "categories": [{"name": "Budget"}, {"name": "Education"}],
     "contactAreas": ["north"], "outcomeModels": [{"label": "done"}], "extra": {"a": {"b": 1}}},
    {"id": 2, "categories": [], "contactAreas": [], "outcomeModels": None},
])


def responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_body_to_rows_with_inferred_schema(spark):
    df = responses(spark, [(T0, 200, BODY)])
    records = R.response_records(df)
    schema = R.infer_record_schema(records)
    rows = I.records_to_rows(records, schema).orderBy("id").collect()
    assert [(r.id, r.calls, r.extra_a_b) for r in rows] == [(1, 100, 1), (2, None, None)]
    assert rows[0].inserted_at_utc == rows[1].inserted_at_utc == T0
    assert [c.name for c in rows[0].categories] == ["Budget", "Education"] and rows[1].categories == []
    assert json.loads(rows[0].contactAreas) == ["north"] and rows[1].outcomeModels == "null"
    assert json.loads(rows[0].outcomeModels) == [{"label": "done"}]
    assert rows[1].urgency is None  # declared but never seen


def test_gate_and_odd_bodies(spark):
    df = responses(spark, [
        (T0, 200, BODY), (T0, 200, BODY),  # landed twice: counted once
        (T1, 200, '{"id": 3, "stats": {"calls": 5}}'),  # a single object is one record
        (T1 + dt.timedelta(seconds=1), 200, "[]"),  # accepted, no records
        (T1 + dt.timedelta(seconds=2), 200, '[{"id": 4, "na'),  # cut off: invalid JSON
        (T1 + dt.timedelta(seconds=3), 204, None),
        (T1 + dt.timedelta(seconds=4), 500, '{"error": "upstream"}'),
        (T1 + dt.timedelta(seconds=5), None, None),  # no response at all
    ])
    rows = I.response_rows(df)
    assert sorted(r.id for r in rows.collect()) == [1, 2, 3]
    rejected = {(r.status_code, r.reason) for r in R.rejected_responses(df).collect()}
    assert rejected == {(200, "invalid_json"), (204, "bad_status"), (500, "bad_status"), (None, "bad_status")}
    gate = R.distinct_responses(df).select("status_code", R.is_accepted().alias("ok")).collect()
    assert sorted((r.status_code or 0, r.ok) for r in gate) == [
        (0, False), (200, True), (200, True), (200, True), (200, True), (204, False), (500, False)]


def test_no_stats_anywhere_creates_no_calls_column(spark):
    df = responses(spark, [(T0, 200, '[{"id": 7, "categories": []}]')])
    records = R.response_records(df)
    rows = I.records_to_rows(records, R.infer_record_schema(records, declared=None))
    assert "calls" not in rows.columns and "stats_calls" not in rows.columns
    assert rows.count() == 1


def test_new_field_appears_later(spark):
    first = responses(spark, [(T0, 200, '[{"id": 1, "stats": {"calls": 1}}]')])
    later = responses(spark, [(T1, 200, '[{"id": 1, "stats": {"calls": 2}, "flag": "new"}]')])
    targets = I.IngestTargets.under(fresh_dir(spark, "drift-test"))
    I.ingest_responses(first, targets, schema=None)
    I.ingest_responses(later, targets, schema=None)
    table = spark.read.option("mergeSchema", "true").parquet(targets.primary)
    got = sorted((r.calls, r.flag) for r in table.collect())
    assert got == [(1, None), (2, "new")]


def test_stamp_text_format(spark):
    from pollwise.functions.timestamps import format_stamp, parse_stamp

    df = spark.createDataFrame([(T0,), (dt.datetime(2025, 3, 26, 20, 0, 1),)], "ts timestamp")
    texts = [r.t for r in df.select(format_stamp("ts").alias("t")).collect()]
    assert texts == ["2025-03-26T20:00:01.123456+00:00", "2025-03-26T20:00:01+00:00"]
    back = df.select(F.col("ts"), parse_stamp(format_stamp("ts")).alias("b")).collect()
    assert all(r.ts == r.b for r in back)


def test_archive_name_stamps(spark):
    from pollwise.sources.archive import archive_file_stamps

    df = spark.createDataFrame([("data_2025-03-26T20:00:01.123456+00:00.json",),
                                ("data_2025-03-26T20:00:01+00:00.json",), ("notes.txt",)], "file_name string")
    got = {r.file_name: (r.inserted_at_utc, r.ingest_date) for r in archive_file_stamps(df).collect()}
    assert got["data_2025-03-26T20:00:01.123456+00:00.json"] == (T0, dt.date(2025, 3, 26))
    assert got["notes.txt"] == (None, None)


def test_converted_history_gives_the_same_series(spark, odd_dir):
    from pollwise.plans.activity import DEFAULT_AS_OF, category_series
    from pollwise.sources.tables import read_snapshots

    root = fresh_dir(spark, "convert-test")
    flat = read_snapshots(spark, odd_dir)
    converted, rejected = I.convert_text_history(flat, f"{root}/native", f"{root}/rejected")
    assert converted + rejected == flat.count() and rejected > 0
    again = I.convert_text_history(flat, f"{root}/native", f"{root}/rejected")
    assert again[0] == 0
    native = spark.read.parquet(f"{root}/native")
    assert dict(native.dtypes)["categories"] == "array<struct<name:string>>"
    for hours in (48, 720):
        text_series = {tuple(r) for r in category_series(flat, DEFAULT_AS_OF, hours).collect()}
        native_series = {tuple(r) for r in category_series(native, DEFAULT_AS_OF, hours).collect()}
        assert native_series == text_series


def test_retry_completes_polls_that_were_stored_in_part(spark):
    # Made-up polls: one whole, one cut short in the primary, one with a repeated record, one missing.
    record = lambda i: {"id": i, "stats": {"calls": i}, "flag": i}
    df = responses(spark, [(T0 + dt.timedelta(hours=h), 200, json.dumps([record(i) for i in ids]))
                           for h, ids in enumerate(([1, 2], list(range(10)), [3, 3, 4], [5]))])
    whole = I.IngestTargets.under(fresh_dir(spark, "whole"))
    I.ingest_responses(df, whole)
    want = spark.read.parquet(whole.primary)
    targets = I.IngestTargets.under(fresh_dir(spark, "half-written"))
    half = want.where("hour(inserted_at_utc) = hour(timestamp'2025-03-26 20:00:00') or (id < 4 and hour(inserted_at_utc) = 21)")
    half = half.union(want.where("id = 3 and hour(inserted_at_utc) = 22").limit(1))
    half.write.partitionBy("ingest_date").parquet(targets.primary)
    report = I.ingest_responses(df, targets)
    assert report.appended == [16 - half.count(), 16]
    for path in (targets.primary, targets.backup):
        got = spark.read.parquet(path).select(want.columns)
        assert got.count() == 16 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert I.ingest_responses(df, targets) == I.IngestReport(0, 0, [0, 0], 0)


def test_new_fields_are_kept_as_text_whatever_their_type(spark):
    # Made-up records: fields that no schema names, one of them changing its type between batches.
    bodies = ['[{"id": 1}]', '[{"id": 1, "new-field": 5, "meta": {"owner": "x"}}]', '[{"id": 1, "new-field": {"a": [1]}}, {"id": 2, "new-field": "t"}]']
    targets = I.IngestTargets.under(fresh_dir(spark, "new-fields"))
    for hour, body in enumerate(bodies):
        I.ingest_responses(responses(spark, [(T0 + dt.timedelta(hours=hour), 200, body)]), targets)
    table = spark.read.option("mergeSchema", "true").parquet(targets.primary).orderBy("inserted_at_utc", "id")
    assert [(r["new-field"], r.meta_owner) for r in table.collect()] == [(None, None), ("5", "x"), ('{"a":[1]}', None), ("t", None)]


def test_no_field_name_stops_an_ingest(spark):
    # Made-up fields: names of the table's own columns, names that differ in case only, and names with odd characters.
    odd = ["calls", "Name", "inserted_at_utc", "ingest_date", "meta_priority", "it's", "a.b", "`q`", "x \"y' ?", "", "VOID", "stats_calls", "é, (1)=;{}"]
    record = {"id": 1, "name": "n", "stats": {"calls": 7, "Calls": "nested"}, "meta": {"priority": 3}} | {name: f"value {i}" for i, name in enumerate(odd)}
    targets = I.IngestTargets.under(fresh_dir(spark, "odd-names"))
    for hour in range(2):
        batch = responses(spark, [(T0 + dt.timedelta(hours=hour), 200, json.dumps([record]))])
        assert [I.ingest_responses(batch, targets).appended for _ in range(2)] == [[1, 1], [0, 0]]
    rows = spark.read.option("mergeSchema", "true").parquet(targets.primary).collect()
    assert len(rows) == 2
    for row in rows:
        assert (row.id, row["name"], row.calls, row.meta_priority) == (1, "n", 7, 3)
        assert {f"value {i}" for i in range(len(odd))} | {"nested"} <= set(map(str, row))


def test_drift_report_opens_objects_that_other_records_hold_as_text(spark):
    df = responses(spark, [(T0, 200, '[{"id": 1, "meta": {"a": {"b": 1}}}, {"id": 2, "meta": "text"}, 7]')])
    report = drift_report(R.response_records(df))
    assert {r.field: r.n_records for r in report.collect()} == {"id": 2, "meta": 2, "meta.a": 1, "meta.a.b": 1}


def test_gate_stores_the_rejected_responses(spark):
    df = responses(spark, [(T0, 200, "[]"), (T1, 500, "busy"), (T1, None, None)])
    path = fresh_dir(spark, "gate") + "/rejected"
    assert I.gate_responses(df, path).where("accepted").count() == 1
    assert {(r.status_code, r.body) for r in spark.read.parquet(path).collect()} == {(500, "busy"), (None, None)}


def test_replay_lists_invalid_files(spark):
    # Made-up archive files, one of them cut off.
    rows = [("data_2025-03-26T20:00:01+00:00.json", '[{"id": 1}]'), ("data_2025-03-26T21:00:01+00:00.json", '[{"id"')]
    root = fresh_dir(spark, "replay-invalid")
    archive = spark.createDataFrame(rows, "file_name string, payload string")
    assert [I.replay(archive, f"{root}/rows", f"{root}/invalid") for _ in range(2)] == [1, 0]
    assert [r.file_name for r in spark.read.parquet(f"{root}/invalid").collect()] == [rows[1][0]]


def test_rerun_reports_a_response_without_status_once(spark):
    df = responses(spark, [(T0, None, None), (T1, 500, "oops"), (T1 + dt.timedelta(seconds=9), 200, BODY)])
    targets = I.IngestTargets.under(fresh_dir(spark, "reject-test"))
    first = I.ingest_responses(df, targets)
    second = I.ingest_responses(df, targets)
    assert first.rejected == 2 and second.rejected == 0
    assert spark.read.parquet(targets.rejected).count() == 2
