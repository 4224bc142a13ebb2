"""Jobs over the whole stored history leave its wide rows where they are read."""

from pollwise.operators.quality import dedupe_rows
from pollwise.plans.ingest import convert_text_history
from pollwise.sources.storage import fresh_dir

# Made-up rows: the second poll was appended twice, one stamp is missing.
ROWS = [(1, "a", "2026-02-01T00:00:02Z"), (2, None, "2026-02-01T00:00:02Z"), (1, "a", "2026-02-02T00:00:02Z"),
        (1, "a", "2026-02-02T00:00:02Z"), (1, "b", "2026-02-02T00:00:02Z"), (3, None, None), (3, None, None)]


def test_only_polls_with_repeats_are_compared_whole(spark):
    rows = spark.createDataFrame(ROWS, "id long, name string, inserted_at_utc string")
    found = dedupe_rows(rows)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(ROWS), key=str)
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()


def test_converted_history_is_written_by_the_tasks_that_read_it(spark):
    root = fresh_dir(spark, "convert-in-place")
    rows = spark.createDataFrame([(i, "[]", "2026-02-01T00:00:02Z") for i in range(8)], "id long, categories string, inserted_at_utc string")
    assert convert_text_history(rows.repartition(4), f"{root}/table", f"{root}/bad") == (8, 0)
    table = spark.read.parquet(f"{root}/table")
    assert table.count() == 8 and len(table.inputFiles()) == 4
