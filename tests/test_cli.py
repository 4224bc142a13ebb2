"""The command line runs the scheduled jobs end to end."""

from __future__ import annotations

import os

from pollwise.__main__ import main
from pollwise.plans.views import read_manifest, read_refreshed, read_views
from pollwise.sources.storage import fresh_dir


def test_refresh_convert_replay_and_inspect(spark, small_dir, capsys):
    root = fresh_dir(spark, "cli-test")
    flat = os.path.join(small_dir, "flat_data.parquet")
    main(["refresh", "--snapshots", flat, "--out", f"{root}/charts", "--as-of", "2026-02-28T12:30:00Z"])
    assert read_views(spark, f"{root}/charts").count() > 0
    assert read_manifest(spark, f"{root}/charts").where("kind_order = 0").count() == 1
    assert read_refreshed(spark, f"{root}/charts").first().generated_at == "2026-02-28 07:30:00"

    main(["convert", "--snapshots", flat, "--table", f"{root}/native", "--rejected", f"{root}/bad"])
    assert spark.read.parquet(f"{root}/native").count() > 0

    main(["ingest", "--responses", os.path.join(small_dir, "poll_responses.parquet"), "--store", f"{root}/store"])
    main(["replay", "--archive", f"{root}/store/archive", "--table", f"{root}/replayed", "--invalid", f"{root}/invalid"])
    assert spark.read.parquet(f"{root}/replayed").count() == spark.read.parquet(f"{root}/store/primary").count()

    main(["inspect", "--table", flat, "--sample", "2", "--edge", "2"])
    assert "Row count:" in capsys.readouterr().out
