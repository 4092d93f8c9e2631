"""The command line lists jobs and writes a job's result without collecting it."""

from __future__ import annotations

import os

from wardflow.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "billing_by_department" in out and "daily_refresh_run" in out
    assert all(fn.__doc__ for fn in available_jobs().values())


def test_runs_a_job_into_a_folder(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "billing")
    assert main(["run", "billing_by_department", "--source", sf001, "--output", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["department", "total_bill"] and back.count() > 0
    assert main(["run", "no_such_job", "--source", sf001]) == 2
