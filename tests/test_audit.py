"""The archive audit against SQL, and on made-up rows."""

import pytest

from pollwise.plans import audit
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(audit.archive_audit(spark, data_dir), duck(data_dir), audit.ARCHIVE_AUDIT_SQL) > 0


def test_counts_missing_and_changed_issues(spark):
    stamp = "data_2026-02-20T08:00:00+00:00.json"
    records = '[{"id":1,"stats":{"calls":5}},{"id":1,"stats":{"calls":5}},{"id":2},{"id":3,"stats":{"calls":9}},{"id":4}]'
    files = [(stamp, records), ("notes.txt", records), ("data_2026-02-20T09:00:00Z.json", "[]"), ("data_2026-02-20T09:30:00Z.json", '[{"id"'), ("data_2026-02-20T03:00:00-05:00.json", '{"id":1}')]
    archive = spark.createDataFrame(files, "file_name string, payload string")
    rows = [(1, 5, "2026-02-20T03:00:00-05:00"), (1, 5, "2026-02-20T08:00:00Z"), (2, None, "2026-02-20 08:00:00"), (3, 8, "2026-02-20T08:00:00Z"), (4, None, "NaT")]
    found = audit.audit_archive(archive, spark.createDataFrame(rows, "id long, calls long, inserted_at_utc string")).collect()
    counts = {r.file_name: (r.n_issues, r.n_missing, r.n_changed) for r in found}
    assert [counts[name] for name, _ in files] == [(4, 1, 1), (4, 4, 0), (0, 0, 0), (None, None, None), (1, 0, 1)]
