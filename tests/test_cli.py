"""The command line runs the refresh and the load audit with exit codes."""

from __future__ import annotations

from martforge.cli import main
from tests.conftest import data_dir


def test_gated_refresh_exit_code(spark):
    args = ["refresh", "--exports", data_dir("sf0.001"), "--raw-database", "cli_raw",
            "--staging-database", "cli_stg", "--mart-database", "cli_mart"]
    assert main(args + ["--gate"]) == 1
    assert not spark.catalog.databaseExists("cli_stg")
    assert main(args) == 0
    assert spark.table("cli_mart.creature_profile").count() > 0


def test_audit_exit_code(spark, tmp_path):
    assert main(["audit", "--csv", str(tmp_path), "--database", "cli_audit_empty"]) == 1
