import pytest

from tabloom.__main__ import main
from tabloom.plans.jobs import all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_report_is_written_under_job_name(spark, small_dir, out, capsys):
    main(["latest_runs", small_dir, "--out", out, "--show", "1", "--set", "rows=3"])
    assert "position" in capsys.readouterr().out
    assert spark.read.parquet(f"{out}/latest_runs").count() == 3


def test_unknown_option_error_lists_valid_options(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["house_nightly_run", small_dir, "--set", "day=2025-03-15"])
    assert "it has: night" in capsys.readouterr().err


def test_job_writes_table_to_output_folder(spark, small_dir, out):
    main(["house_clean", small_dir, "--out", out, "--show", "0"])
    assert not spark.read.parquet(f"{out}/clean_listings").isEmpty()
