"""The command line, run in-process against the test session and the sf0.001 tables."""

import os

import pytest

from cauce import cli
from cauce.session import fresh_folder
from cauce.sources.files import read_table, write_csv


def test_table_job_and_payroll(spark, small):
    out = fresh_folder(spark, "cli-table")
    cli.main(["table", "cauce.plans.staff:staff_age_bands", "--root", small, "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        cli.main(["table", "cauce.plans.staff:staff_age_bands", "--root", small, "--out", out])
    cli.main(["table", "cauce.plans.staff:staff_age_bands", "--root", small, "--out", out, "--overwrite"])

    roster = fresh_folder(spark, "cli-roster")
    write_csv(read_table(spark, small, "staff_roster"), roster, sep="|")
    summary = cli.main(["payroll", "--roster", roster, "--out", fresh_folder(spark, "cli-payroll"), "--restartable",
                        "--checkpoint", fresh_folder(spark, "cli-ck")])
    assert summary["rows"] >= 0 and os.path.basename(roster).startswith("cli-roster")
