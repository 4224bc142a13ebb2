"""Strict JSON parsing, reproducible samples, daily activity and category switches."""

import datetime

import pytest
from pyspark.sql import functions as F

from pollwise.functions.categories import categories_valid, decode_categories, primary_category
from pollwise.operators.history import category_switches
from pollwise.operators.inspection import random_sample
from pollwise.plans import activity
from pollwise.plans.ingest import replay_rows
from pollwise.sources.archive import invalid_payloads
from pollwise.sources.responses import response_records
from pollwise.sources.tables import read_snapshots


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
def test_categories_are_json_as_a_whole_or_not_at_all(spark, repeated_keys):
    cases = {  # made up: text -> (names, valid, category)
        '[{"name":"A"},3]': (["A", None], True, "A"),
        "[{'name':'A'}]": (None, False, "Unknown"),
        '[{"name":"A"}] x': (None, False, "Unknown"),
        '[{"name":"A"}],1': (None, False, "Unknown"),
        "null": (None, True, "Unknown"),
        "NaN": (None, False, "Unknown"),
        "": (None, False, "Unknown"),
        "[]": ([], True, "Unknown"),
        ' [{"x":1}]': ([None], True, None),
        '[{"name":"\\u00f1"}]': (["ñ"], True, "ñ"),
        '[{"name":"A","name":"B"}]': (["B"], True, "B"),
        '[{"name":"A"}],2] junk': (None, False, "Unknown"),
        '[{"name":"A"},{"name":null}, null]\n': (["A", None, None], True, "A"),
        '{"name":"A"}': (None, True, "Unknown"),
        '[ {"name" : ""} ,{"name":"B"}]': (["", "B"], True, ""),
        '[{"name":"A"}]\u2028': (None, False, "Unknown"),
        "[" + '{"name":"A"},' * 30_000 + '{"name":"B"}]': (["A"] * 30_000 + ["B"], True, "A"),
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", repeated_keys)
    for r in rows.select("text", decode_categories("text").alias("d"), categories_valid("text").alias("v"), primary_category("text").alias("c")).collect():
        assert (None if r.d is None else [x.name for x in r.d], r.v, r.c) == cases[r.text], r.text


def test_bodies_with_trailing_text_or_repeated_keys(spark):
    at = datetime.datetime(2026, 3, 1)
    bodies = ['[{"id":1}] junk', '[{"id":2,"id":3}]', '{"id":4}', "[]", "[{'id':5}]"]
    rows = spark.createDataFrame([(at, 200, b) for b in bodies], "fetched_at timestamp, status_code int, body string")
    ids = response_records(rows).select(F.variant_get("record", "$.id", "long").alias("id")).collect()
    assert sorted(r.id for r in ids) == [3, 4]


def test_sample_does_not_depend_on_how_files_are_split(spark, sf_dir):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, random_sample(read_snapshots(spark, sf_dir), 40, seed=3).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_archived_payloads_are_parsed_like_bodies(spark):
    payloads = {"1": '[{"id":1}] junk', "2": '[{"id":2,"id":3}]', "3": "[]", "4": '[{"id":4}'}  # made up
    rows = [(f"data_2026-02-20T0{n}:00:00+00:00.json", text) for n, text in payloads.items()]
    archive = spark.createDataFrame(rows, "file_name string, payload string")
    assert {r.file_name[17] for r in invalid_payloads(archive).collect()} == {"1", "4"}
    assert [r.id for r in replay_rows(archive).collect()] == [3]


def test_sample_is_even_over_partitions(spark, tmp_path):
    # Spark names the files of all partitions alike, so rows must not be told apart by file name and place alone.
    table = str(tmp_path / "table")
    spark.range(0, 1000, 1, 1).selectExpr("id % 10 AS part", "id div 10 AS place").write.partitionBy("part").parquet(table)
    for seed in range(3):
        places = [r.place for r in random_sample(spark.read.parquet(table), 10, seed).collect()]
        assert len(places) == 10 and len(set(places)) > 5


def test_days_add_up_to_the_month(spark, small_dir):
    days = activity.daily_activity(spark, small_dir).groupBy("category").agg(F.sum("daily_calls").alias("n"))
    hours = activity.monthly_activity(spark, small_dir).groupBy("category").agg(F.sum("hourly_calls").alias("n"))
    assert sorted(days.collect()) == sorted(hours.collect())


def test_switches_treat_no_category_as_a_value(spark):
    rows = [(1, 1, "B"), (1, 1, "A"), (1, 2, "A"), (1, 3, None), (1, 4, None), (1, 5, "A"), (2, 1, None), (2, None, "X")]
    found = category_switches(spark.createDataFrame(rows, "id int, ts int, category string"))
    assert sorted(map(tuple, found.collect())) == [(1, 3, "A", None), (1, 5, None, "A")]
