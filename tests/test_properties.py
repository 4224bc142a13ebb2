"""Round trips and brute-force comparisons on random input."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pollwise.functions.timestamps import floor_hour, format_stamp, parse_stamp, utc_date
from pollwise.operators.flatten import flatten_records
from pollwise.sources import responses as R

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1))
offsets = st.integers(-14 * 60, 14 * 60).map(lambda m: dt.timedelta(minutes=m))


@SETTINGS
@given(values=st.lists(st.tuples(instants, offsets), min_size=1, max_size=30))
def test_stamp_text_round_trip(spark, values):
    rows = []
    for naive, offset in values:
        instant = naive.replace(tzinfo=dt.timezone.utc)
        local = instant.astimezone(dt.timezone(offset))
        rows.append((naive, local.isoformat()))
    df = spark.createDataFrame(rows, "ts timestamp, spelled string")
    out = df.select(
        "ts",
        parse_stamp(format_stamp("ts")).alias("back"),
        parse_stamp("spelled").alias("parsed"),
        floor_hour("ts").alias("hour"),
        utc_date("ts").alias("day"),
    ).collect()
    for r in out:
        assert r.back == r.ts and r.parsed == r.ts
        assert r.hour == r.ts.replace(minute=0, second=0, microsecond=0)
        assert r.day == r.ts.date()


leaf = st.one_of(st.none(), st.integers(-10**6, 10**6), st.text(max_size=5))
records = st.lists(
    st.fixed_dictionaries({}, optional={
        "id": st.integers(0, 10**9),
        "tags": st.lists(st.text(max_size=3), max_size=3),
        "stats": st.fixed_dictionaries({}, optional={"calls": st.one_of(st.none(), st.integers(0, 10**6))}),
        "meta": st.fixed_dictionaries({}, optional={
            "source": st.fixed_dictionaries({}, optional={"region": st.one_of(st.none(), st.text(max_size=4))}),
            "priority": st.integers(0, 5),
        }),
    }),
    min_size=1, max_size=12,
)


def python_flatten(record, prefix=""):
    out = {}
    for key, value in record.items():
        if isinstance(value, dict):
            out.update(python_flatten(value, f"{prefix}{key}_"))
        else:
            out[f"{prefix}{key}"] = value
    return out


@SETTINGS
@given(recs=records)
def test_flatten_matches_python(spark, recs):
    # Made-up feed records with random nesting; every key has one type.
    body = json.dumps(recs)
    responses = spark.createDataFrame([(dt.datetime(2026, 3, 1), 200, body)], "fetched_at timestamp, status_code int, body string")
    found = R.response_records(responses)
    schema = R.infer_record_schema(found, declared=None)
    flat = flatten_records(found.select(R.typed_record("record", schema).alias("r")).select("r.*"))
    got = [r.asDict() for r in flat.collect()]
    assert len(got) == len(recs)
    for mine, rec in zip(sorted(got, key=json.dumps), sorted(
            [{c: python_flatten(rec).get(c) for c in flat.columns} for rec in recs], key=json.dumps)):
        assert mine == rec
