"""The command line runs a job over a data folder and refuses to overwrite."""

from __future__ import annotations

import pytest

from seqalert.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_runs_a_job_and_refuses_overwrite(spark, sf0001, tmp_path):
    target = str(tmp_path / "mito")
    assert main(["amino_acid_report_mito", sf0001, target]) == 0
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(Exception):
        main(["amino_acid_report_mito", sf0001, target])
