"""Tests for ingestion, from locations to landing files and the audit log. All responses are synthetic."""

import io
import json
import os
import urllib.error
import uuid
from http.client import HTTPResponse
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.builders import make_df, make_log_line, make_response, table, parse_utc
from tests.comparison import parse_row_timestamp, rows
from vanehouse import schemas
from vanehouse.plans import ingestion
from vanehouse.sources import audit_log, bundles, files, landing, service
from vanehouse.sources.tables import Table, create_work_table

MORNING, NOON, EVENING = (f"2025-03-04T{hour}:00:00" for hour in ("06", "12", "18"))
PATH = "north/weather/year=2025/month=03/day=04/weather_Alder_20250304.json"
LOCATIONS_SCHEMA = "location string, latitude double, longitude double, timezone string"


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "landing 100%"


@pytest.fixture
def log(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "log"), audit_log.AUDIT_LOG_LAYOUT)


@pytest.fixture
def ingest(spark, root, log):
    def run_ingestion(*responses: dict) -> list[tuple]:
        attempts_df = ingestion.ingest(
            make_df(spark, schemas.RESPONSES_SCHEMA, responses), str(root), log
        )
        return rows(attempts_df, "attempt_id", "success", "file_path", "error_message")

    return run_ingestion


def test_request_rounds_coordinates_and_url_encodes_timezone(spark):
    locations = [
        ("a", 0.00005, -180.0, "Côte d'Or/X+1"),
        ("b", -90, 1e-9, None),
        ("c", 91, 0, ""),
    ]
    (_, first_url), (_, second_url) = rows(
        service.build_forecast_requests(table(spark, LOCATIONS_SCHEMA, locations)),
        "location",
        "url",
    )
    assert (
        "?latitude=0.0001&longitude=-180.0000&current=temperature_2m%2Crelative"
        in first_url
    )
    assert first_url.endswith("&timezone=C%C3%B4te+d%27Or%2FX%2B1&forecast_days=7")
    assert "?latitude=-90.0000&longitude=0.0000&" in second_url
    assert second_url.endswith("&precipitation_unit=inch&forecast_days=7")


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            urllib.error.URLError(TimeoutError()),
            service.FetchResult(error_kind="timeout"),
        ),
        (TimeoutError(), service.FetchResult(error_kind="timeout")),
        (
            urllib.error.URLError(ConnectionRefusedError()),
            service.FetchResult(error_kind="connection"),
        ),
        (
            ValueError("odd"),
            service.FetchResult(error_kind="other", error_detail="odd"),
        ),
        (
            urllib.error.HTTPError("", 503, "Busy", None, io.BytesIO(b"later")),
            service.FetchResult(503, "Busy", "later"),
        ),
    ],
)
def test_send_converts_transport_errors_to_fetch_results(monkeypatch, failure, answer):
    timeouts = []

    def fake_urlopen(url, timeout):
        timeouts.append(timeout)
        raise failure

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert service.send(service.http_transport, {"url": service.SERVICE_URL}) == answer
    assert timeouts == [30]


def test_http_transport_reads_full_response_body(monkeypatch):
    raw_response = 'HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n"湖"'.encode()
    response = HTTPResponse(
        SimpleNamespace(makefile=lambda mode: io.BytesIO(raw_response))
    )
    response.begin()
    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: response)
    result = service.send(service.http_transport, {"url": service.SERVICE_URL})
    assert result == service.FetchResult(200, "OK", '"湖"')


def test_fetches_each_location_once_across_multiple_actions(spark, tmp_path):
    def fake_transport(request, timeout):
        with open(tmp_path / request["location"], "a") as call_log:
            call_log.write("called")
        if request["location"] == "down":
            raise TimeoutError
        return service.FetchResult(
            200, "OK", parse_qs(urlsplit(request["url"]).query)["latitude"][0]
        )

    locations_df = table(
        spark, LOCATIONS_SCHEMA, [("up", 1.5, 2.0, None), ("down", 3.0, 4.0, None)]
    )
    responses_df = ingestion.collect_responses(
        locations_df, "north", parse_utc(MORNING), transport=fake_transport
    )
    for _ in range(2):
        assert rows(responses_df, "location", "requested_at", "body", "error_kind") == [
            ("down", parse_row_timestamp(MORNING), None, "timeout"),
            ("up", parse_row_timestamp(MORNING), "1.5000", None),
        ]
    assert [call_log.read_text() for call_log in tmp_path.iterdir()] == [
        "called",
        "called",
    ]


def test_request_overrides_do_not_persist_across_runs(spark):
    def get_request_params(**options) -> list[list[str]]:
        locations_df = table(spark, LOCATIONS_SCHEMA, [("Alder", 1.5, 2.0, None)])
        responses_df = ingestion.collect_responses(
            locations_df, "north", transport=lambda *_: service.FetchResult(), **options
        )
        query_params = parse_qs(urlsplit(responses_df.first().url).query)
        return [
            query_params[name] for name in ("forecast_days", "daily", "wind_speed_unit")
        ]

    assert get_request_params(days=16, settings={"daily": "sunrise"}) == [
        ["16"],
        ["sunrise"],
        ["mph"],
    ]
    assert get_request_params() == [["7"], [service.REQUEST_SETTINGS["daily"]], ["mph"]]


def test_first_matching_rule_sets_error_message(spark):
    cases = [
        ({"body": '{"current": null}'}, None),
        (
            {"error_kind": "timeout", "status_code": 500},
            "API request timed out after 30 seconds",
        ),
        ({"error_kind": "connection"}, "Network connection failed"),
        ({"error_kind": "Timeout", "error_detail": "100%"}, "Unexpected error: 100%"),
        ({"status_code": 400, "reason": None}, "HTTP error: 400 - "),
        ({"body": '{"current":'}, "API returned invalid JSON"),
        ({"body": '["current"]'}, "API returned empty or invalid data structure"),
        (
            {"body": '{"hourly": {"current": 1}}'},
            "API returned empty or invalid data structure",
        ),
    ]
    responses = [
        make_response(attempt_id, MORNING, **fields)
        for attempt_id, (fields, _) in enumerate(cases)
    ]
    classified_df = service.classify_results(
        make_df(spark, schemas.RESPONSES_SCHEMA, responses)
    )
    assert rows(classified_df, "attempt_id", "success", "error_message") == [
        (attempt_id, message is None, message)
        for attempt_id, (_, message) in enumerate(cases)
    ]


def test_later_successful_fetch_overwrites_only_its_own_document(ingest, root, log):
    ingest(make_response(1, MORNING), make_response(2, MORNING, "Birch"))
    other_path = root / PATH.replace("Alder", "Birch")
    original_mtime = other_path.stat().st_mtime_ns
    body = '{"current": {"temperature_2m": 70.0}, "unknown": [null]}'
    ingest(
        make_response(3, NOON, body=body, latitude=None),
        make_response(4, EVENING, status_code=503),
    )

    assert body in (root / PATH).read_text()
    assert json.loads((root / PATH).read_text())["metadata"] == {
        "ingestion_timestamp": NOON,
        "source_api": service.SERVICE_URL,
        "location": "Alder",
        "latitude": None,
        "longitude": 20.25,
        "ingestion_version": "1.0",
    }
    assert other_path.stat().st_mtime_ns == original_mtime
    assert dict(rows(log.read(), "attempt_id", "success")) == {
        1: True,
        2: True,
        3: True,
        4: False,
    }


def test_document_write_error_fails_only_its_attempt(ingest, root):
    (root / PATH / "in the way").mkdir(parents=True)
    failed_attempt, successful_attempt = ingest(
        make_response(1, MORNING), make_response(2, MORNING, "Birch")
    )
    assert failed_attempt[:3] == (1, False, None)
    assert failed_attempt[3].startswith("Error saving data: ")
    assert successful_attempt == (2, True, PATH.replace("Alder", "Birch"), None)
    assert not list(root.rglob("*.tmp"))


def test_audit_log_write_error_does_not_abort_run(ingest, root, log, caplog):
    Path(log.path).write_text("a file where the folder should be")
    assert ingest(make_response(1, MORNING)) == [(1, True, PATH, None)]
    assert (root / PATH).is_file()
    assert "could not be written" in caplog.text


def test_audit_log_preserves_write_order(spark, ingest, log):
    ingest(
        make_response(1, NOON),
        make_response(2, NOON, collector="south", error_kind="connection"),
    )
    ingest(make_response(3, MORNING))
    entries_df = audit_log.entries(audit_log.read_lines(spark, log.path))
    assert rows(entries_df, "log_file", "line_no", "logged_at", "success") == [
        ("north/logs/ingestion_log_20250304.jsonl", 1, parse_row_timestamp(NOON), True),
        (
            "north/logs/ingestion_log_20250304.jsonl",
            2,
            parse_row_timestamp(MORNING),
            True,
        ),
        (
            "south/logs/ingestion_log_20250304.jsonl",
            1,
            parse_row_timestamp(NOON),
            False,
        ),
    ]


def test_malformed_lines_are_quarantined_once(spark):
    truncated_line = make_log_line(2, MORNING) | {"line_text": '{"timestamp": "2025-'}
    lines = [
        make_log_line(1, MORNING),
        truncated_line,
        make_log_line(3, MORNING),
        make_log_line(4, NOON, location=7),
    ]
    quarantine = create_work_table(spark, audit_log.QUARANTINE_LAYOUT)
    for _ in range(2):
        parsed_df = audit_log.parse_and_quarantine(
            make_df(spark, schemas.AUDIT_LINES_SCHEMA, lines), quarantine
        )
    assert rows(parsed_df, "line_no", "is_readable", "is_repeat") == [
        (1, True, False),
        (2, False, False),
        (3, True, True),
        (4, False, False),
    ]
    quarantined_rows = rows(quarantine.read(), "line_no", "line_text")
    assert quarantined_rows == [
        (2, truncated_line["line_text"]),
        (4, lines[3]["line_text"]),
    ]


def test_paths_and_contents_round_trip_without_path_traversal(spark, root, tmp_path):
    contents = {
        "../outside.json": "up",
        "/absolute//./a.json": "",
        "%../_hidden/.b.json": "湖\r\n ",
        "day=01/L'Île [1]*?#:%20.json": "x" * 100_000,
    }
    landing.restore_files(
        table(spark, "file_path string, content string", contents.items()), str(root)
    )
    assert (
        dict(rows(landing.read_folder(spark, str(root)), "file_path", "content"))
        == contents
    )
    assert list(tmp_path.iterdir()) == [root]


def test_listing_ignores_temp_files_from_failed_tasks(spark, root):
    root.mkdir()
    (root / f".{uuid.uuid4().hex}.tmp").write_text("{")
    (root / "other.tmp").write_text("{}")
    assert rows(landing.list_folder(spark, str(root), suffix=""), "file_path") == [
        ("other.tmp",)
    ]


def test_read_files_preserves_parallelism_after_join_on_path(spark, root):
    files_df = table(
        spark,
        "file_path string, content string",
        [(f"{n}.json", "") for n in range(50)],
    )
    landing.restore_files(files_df, str(root))
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    listing_df = landing.list_folder(session, str(root))
    new_files_df = listing_df.join(
        listing_df.limit(1).hint("merge"), "file_path", "left_anti"
    )
    num_partitions = files.read_files(new_files_df, str(root)).rdd.getNumPartitions()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_partition_count_scales_with_total_bytes_and_file_count(
    spark, root, monkeypatch
):
    num_partitions = spark.sparkContext.defaultParallelism + 2
    contents = [(f"{n}.json", "x" * 100) for n in range(4 * num_partitions)]
    landing.restore_files(
        table(spark, "file_path string, content string", contents), str(root)
    )
    monkeypatch.setattr(files, "BYTES_PER_TASK", 400)
    assert (
        landing.read_folder(spark, str(root)).rdd.getNumPartitions() == num_partitions
    )
    monkeypatch.setattr(files, "FILES_PER_TASK", 2)
    assert (
        landing.read_folder(spark, str(root)).rdd.getNumPartitions()
        == 2 * num_partitions
    )


def test_repeated_compaction_appends_only_modified_files(spark, root):
    (root / PATH).parent.mkdir(parents=True)
    (root / PATH).write_text('{\n  "name": "湖"\n}', encoding="utf-8")
    (root / "stray.json").write_text("")
    bundles_table = create_work_table(spark, bundles.BUNDLES_LAYOUT)
    bundles.compact_folder(bundles_table, str(root))
    (root / PATH).write_text("{")
    os.utime(root / PATH, (0, 0))
    bundles.compact_folder(bundles_table, str(root))
    assert rows(bundles_table.read(), "fetch_day", "file_path", "content") == [
        ("2025-03-04", PATH, "{"),
        ("2025-03-04", PATH, '{\n  "name": "湖"\n}'),
        ("unknown", "stray.json", ""),
    ]
