"""The command-line entry point."""

import pytest

from orderlens.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "customer_spend" in listed and "live_courier_status" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_to_a_new_folder(spark, sf001, tmp_path):
    out = tmp_path / "spend"
    assert main(["customer_spend", sf001, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
    with pytest.raises(Exception):
        main(["customer_spend", sf001, "--output", str(out)])
