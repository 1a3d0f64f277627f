import os

import pytest

from aurum.__main__ import job_names, main


def test_cli_runs_a_job_and_writes_its_result(spark, data_dir, scratch, capsys):
    tables = os.path.join(data_dir, "sf0.001")
    assert "full_backfill" in job_names() and "gap_report" in job_names()
    out = os.path.join(scratch, "gaps")
    assert main(["gap_report", tables, "--out", out]) == 0
    from aurum import jobs

    assert spark.read.parquet(out).count() == jobs.gap_report(spark, tables).count()
    assert main(["series_start", tables]) == 0
    assert capsys.readouterr().out.strip().splitlines()[-1].isdigit()


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["not_a_job", "/nowhere"])
