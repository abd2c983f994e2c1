"""The command line runs one job over a table folder."""

from __future__ import annotations

import pytest

from tableaudit.__main__ import main


def test_prints_a_job(spark, sf001, capsys):
    main(["quality.count_rows", sf001])
    out = capsys.readouterr().out
    assert "| n" in out.replace(" ", "") or "|n|" in out.replace(" ", "")


def test_writes_a_job(spark, sf001, tmp_path):
    target = str(tmp_path / "report")
    main(["landing.file_arrival_report", sf001, "--output", target])
    assert spark.read.parquet(target).count() > 0


def test_rejects_a_bare_name(sf001):
    with pytest.raises(SystemExit):
        main(["count_rows", sf001])
