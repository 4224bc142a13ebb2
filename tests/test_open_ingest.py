"""An ingest that names no fields keeps all of them."""

import datetime as dt
import json

from pollwise.plans.open_ingest import column_of, field_of, ingest_open, stored_records
from pollwise.sources.storage import fresh_dir

T0 = dt.datetime(2026, 3, 1, 23, 0)


def flat(value, prefix=""):
    """The non-null fields of a record by path."""
    found = {}
    for name, v in value.items():
        if isinstance(v, dict):
            found |= flat(v, f"{prefix}{name}.")
        elif v is not None:
            found["calls" if prefix + name == "stats.calls" else prefix + name] = v
    return found


def test_every_field_is_kept(spark):
    # Made-up records: odd names, names that differ in case only, types that change, and fields that come later.
    first = [{"id": 1, "stats": {"calls": 5}, "Name": "A", "name": "a", "x y": None}, {"id": 2, "n": "5", "deep": {"er": {"est": [1, {"k": "v"}]}}}]
    later = [{"id": 1, "n": 5, "it's": "\\ \" é", "Ünï": 1.5, "a~1": True, "INGEST_DATE": "own", "deep": "text"}, {"id": 3, "": "", "x": {"y": {}, "z": 0}}]
    table = fresh_dir(spark, "open")
    for hour, records in enumerate((first, later)):
        rows = [(T0 + dt.timedelta(hours=hour), 200, json.dumps(records))] * 2 + [(T0, 500, "busy")]
        batch = spark.createDataFrame(rows, "fetched_at timestamp, status_code int, body string")
        assert [ingest_open(batch, table), ingest_open(batch, table)] == [2, 0]
    found = {(r.inserted_at_utc, r.id): r for r in stored_records(spark, table).collect()}
    assert len(found) == 4
    for hour, records in enumerate((first, later)):
        for record in records:
            row = found[T0 + dt.timedelta(hours=hour), record["id"]]
            assert json.loads(row.fields) == flat(record)
            assert row.field_names == sorted(flat(record))


def test_columns_differ_whatever_the_case(spark):
    names = ["a", "A", "aB", "Ab", "AB", "a~0", "A~0", "", "~", "é", "É", "x y", "`", "a\\.b", "%41"]
    columns = [column_of(n) for n in names]
    assert len({c.lower() for c in columns}) == len(names)
    assert [field_of(c) for c in columns] == [n.replace("\\.", ".") for n in names]


def test_responses_without_records(spark):
    empty = spark.createDataFrame([(T0, 200, "[]"), (T0, None, None)], "fetched_at timestamp, status_code int, body string")
    assert ingest_open(empty, fresh_dir(spark, "open")) == 0
