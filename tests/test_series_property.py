"""The hourly series against a brute-force Python statement of its rules, on random rows."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pollwise.plans import activity as A

AS_OF = dt.datetime(2026, 2, 28, 12, 30, tzinfo=dt.timezone.utc)
NAMES = ["Housing", "housing", "Transit ", "Niñez y Familia", "Unknown", "A/B+C"]


def category_text(draw_kind, name):
    # Made-up category texts covering every decoding case.
    return {
        "name": json.dumps([{"name": name}, {"name": "Second"}]),
        "empty": "[]",
        "null": "null",
        "nan": "NaN",
        "bad": '[{"name": "x"',
        "nameless": '[{"title": "x"}]',
        "nullname": '[{"name": null}]',
    }[draw_kind]


def stamp_text(instant, form):
    if form == "utc":
        return instant.isoformat()
    if form == "z":
        return instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if form == "east":
        return instant.astimezone(dt.timezone(dt.timedelta(hours=-5))).isoformat()
    if form == "naive":
        return instant.strftime("%Y-%m-%d %H:%M:%S.%f")
    return "NaT"


rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from(["name", "name", "name", "empty", "null", "nan", "bad", "nameless", "nullname"]),
        st.sampled_from(NAMES),
        st.one_of(st.none(), st.integers(0, 1000)),
        st.integers(-60 * 60 * 55, 60 * 60 * 6),
        st.sampled_from(["utc", "utc", "z", "east", "naive", "nat"]),
    ),
    min_size=1, max_size=40,
)


def brute_force(rows):
    cutoff = AS_OF - dt.timedelta(hours=48)
    peaks = {}
    for _, kind, name, calls, offset, form in rows:
        if form == "nat":
            continue
        instant = AS_OF + dt.timedelta(seconds=offset)
        if instant < cutoff:
            continue
        if kind == "name":
            category = name
        elif kind in ("empty", "null", "nan", "bad"):
            category = "Unknown"
        else:
            continue
        hour = instant.replace(minute=0, second=0, microsecond=0)
        key = (category, hour)
        if key not in peaks:
            peaks[key] = None
        if calls is not None:
            peaks[key] = calls if peaks[key] is None else max(peaks[key], calls)
    out = set()
    for category in {c for c, _ in peaks}:
        last = prev = None
        for i, hour in enumerate(sorted(h for c, h in peaks if c == category)):
            value = peaks[(category, hour)]
            last = value if value is not None else last
            diff = 0 if i == 0 or last is None or prev is None else last - prev
            out.add((category, hour.replace(tzinfo=None), last, diff))
            prev = last
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_series_equals_brute_force(spark, rows):
    data = [(i, category_text(kind, name), calls, stamp_text(AS_OF + dt.timedelta(seconds=off), form))
            for i, kind, name, calls, off, form in rows]
    df = spark.createDataFrame(data, "id bigint, categories string, calls bigint, inserted_at_utc string")
    got = {(r.category, r.hour, r.calls, r.hourly_calls) for r in A.category_series(df, AS_OF).collect()}
    assert got == brute_force(rows)
