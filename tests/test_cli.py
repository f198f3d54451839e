"""The command-line runner lists the jobs and runs one."""

from cardpulse.__main__ import job_names, main
from tests.conftest import data_root


def test_runner_lists_jobs_and_runs_one(spark, capsys):
    names = job_names()
    assert {"customer_profiles", "profile_history", "stream_profiles", "store_transactions"} <= set(names)
    main(["customer_totals", str(data_root() / "sf0.001")])
    assert "customer_totals:" in capsys.readouterr().out
