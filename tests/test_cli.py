"""The command line runs a named report and writes it as a new table version."""

import tempfile

import pytest

from tessitura.__main__ import main


def test_report_command(spark, small, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/genre_counts"
    main(["report", "genre_counts", "--tables", small, "--out", out])
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(path).count() > 0


def test_unknown_report_is_refused(small):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--tables", small, "--out", tempfile.mkdtemp()])
