"""Tests for the CLI commands, run against an installation with synthetic API responses."""

import re
from pathlib import Path

import pytest

from tests.builders import make_response, write_tables
from tests.comparison import assert_layers_match_rebuild, rows
from vanehouse.catalog import QUERIES
from vanehouse.cli import main
from vanehouse.data_folder import Installation


def make_responses_args(folder: Path, *responses: dict) -> list[str]:
    return [
        "--responses",
        f"{write_tables(folder, api_responses=responses)}/api_responses.parquet",
    ]


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> str:
    """Return an installation's path after a first run with one successful and one failed fetch."""
    folder = tmp_path_factory.mktemp("installation")
    responses_args = make_responses_args(
        folder / "recorded",
        make_response(1, "2025-03-01T06:00:00"),
        make_response(2, "2025-03-01T06:00:00", "Birch", error_kind="timeout"),
    )
    assert (
        main(["run", str(folder / "home"), "--namespace", "forecasts", *responses_args])
        == 0
    )
    return str(folder / "home")


@pytest.fixture
def output(spark, tmp_path_factory):
    """Return a function that runs a CLI command and collects its output rows."""

    def run_command(*args: str) -> list[tuple]:
        output_dir = str(tmp_path_factory.mktemp("output") / "rows")
        assert main([*args, "--output", output_dir]) == 0
        return rows(spark.read.parquet(output_dir))

    return run_command


def test_first_run_makes_layers_queryable_with_sql(spark, home, output):
    assert output("sql", home, "SELECT count(*) AS hours FROM silver_hourly") == [
        (168,)
    ]
    assert spark.table("forecasts.gold_daily").count() == 7
    assert (
        output("sql", home, "SELECT location FROM gold_weekly", "--as-of", "2000-01-01")
        == []
    )
    assert main(["verify", home]) == 0


def test_queries_read_installation_files_audit_log_and_layers(home, output):
    assert [row[1:] for row in output("query", "audit_reconciliation", home)] == [
        (1, True, True, "loaded")
    ]
    assert [row[0] for row in output("query", "missed_fetches", home)] == ["Birch"]
    assert len(output("query", "hottest_days", home)) == 3
    assert [row[:2] for row in output("compact", home)] == [("2025-03-01", 1)]


def test_query_parses_string_parameters(home, output, capsys):
    assert len(output("query", "snapshot_as_of", home, "moment=2000-01-01")) == 0
    assert (
        len(output("query", "snapshot_as_of", home, "moment=2999-01-01T12:00")) == 168
    )
    with pytest.raises(SystemExit):
        main(["query", "snapshot_as_of", home, "when=now"])
    assert "snapshot_as_of takes moment, not when" in capsys.readouterr().err


def test_follow_resumes_from_previous_run(spark, tmp_path):
    home = str(tmp_path / "a home")
    for attempt_id, day in enumerate(["2025-03-02", "2025-03-01"]):
        response = make_response(attempt_id, f"{day}T06:00:00", "L'Île 100%")
        assert (
            main(["ingest", home, *make_responses_args(tmp_path / day, response)]) == 0
        )
        assert main(["follow", home]) == 0
    assert main(["refresh", home, "--only", "bronze"]) == 0
    warehouse = Installation(spark, home).warehouse
    assert warehouse.bronze.read().count() == 2
    assert_layers_match_rebuild(warehouse)


@pytest.mark.usefixtures("spark")
def test_exits_with_code_one_when_stage_fails(tmp_path, caplog):
    (tmp_path / "warehouse").write_text("a file where the folder should be")
    assert (
        main(["run", str(tmp_path), *make_responses_args(tmp_path / "recorded")]) == 1
    )
    assert "Stage setup failed; skipped: ingestion, bronze" in caplog.text


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", ["run", "ingest"])
def test_exits_with_code_one_when_no_files_land(tmp_path, caplog, command):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "north").write_text("a file where the folder should be")
    responses = make_response(1, "2025-03-01T06:00:00"), make_response(
        2, "2025-03-01T07:00:00", body=""
    )
    assert (
        main(
            [
                command,
                str(tmp_path),
                *make_responses_args(tmp_path / "recorded", *responses),
            ]
        )
        == 1
    )
    assert "landed=0, fetch_failed=1, save_failed=1" in caplog.text


def test_list_shows_all_queries_and_describes_named_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["list", "backfill_date_range"]) == 0
    assert "first=2025-01-25" in capsys.readouterr().out


def test_all_queries_are_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)$", text, re.MULTILINE) == list(QUERIES)
