"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from tenderlens.__main__ import main


def test_runs_a_job(spark, tables_dir, scratch, capsys):
    assert main(["--list"]) == 0
    assert main(["kpis", tables_dir, "--out", scratch + "/kpis"]) == 0
    assert spark.read.parquet(scratch + "/kpis").count() == 1
