"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

from eventide import cli


def test_runs_a_job_to_parquet(spark, small_dir, tmp_out):
    out = f"{tmp_out}/result"
    assert cli.main(["run", "events_per_year", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
