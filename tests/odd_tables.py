"""Generate small synthetic input tables in which almost every row is an edge case."""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests import builders
from tests.builders import make_date_range, make_hour_range, parse_utc

# A chain of neighbours across the antimeridian, two locations with identical coordinates,
# and some with extreme, missing or invalid values.
LOCATIONS = [
    ("Alder", 10.0, 179.8, "America/Chicago", "east"),
    ("Birch's End", 10.0, -179.9, "Europe/London", "east"),
    ("Cèdre 𝔅", 10.3, -179.7, "Asia/Kathmandu", "east"),
    ("Cèdre ～", 10.3, -179.7, "Mars/Olympus", None),
    ("Never fetched", 10.6, -179.6, None, "east"),
    ("Beyond it", 10.95, -179.5, "UTC", "west"),
    ("Pole", 90.0, 0.0, "america/chicago", "west"),
    ("Near the pole", 89.9, 135.00005, "+02:00", "west"),
    ("Nowhere", None, 5.0, "America/Sao_Paulo", "west"),
    ("Off the map", 91.0, 5.0, "", None),
]
# Mean temperature for each location name that occurs in the data.
BASE_TEMPERATURES = {
    "Alder": 96,
    "Birch's End": 72,
    "Cèdre 𝔅": 72,
    "Cèdre ～": 20,
    "Pole": -48,
    "Nowhere": 60,
    "alder ": 85,
    None: 50,
}
WEATHER_CODES = [
    (0, "Clear", "clear"),
    (1, "Mainly clear", "clear"),
    (61, "Rain", "rain"),
]
# Date ranges around the year boundary, the cutoffs where jobs split input, and a DST transition.
DAYS = [
    *make_date_range("2024-12-29", 4),
    *make_date_range("2025-01-23", 3),
    *make_date_range("2025-01-30", 5),
    *make_date_range("2025-02-12", 5),
    *make_date_range("2025-03-07", 5),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T01:00",
    "2025-02-01T24:00",
    "2025-02-01T01:00:00",
]
INVALID_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"current":',
    "{'current': 1}",
    '{"Current": {}} ',
]


def write(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    documents = generate_documents(DAYS, rng)
    return builders.write_tables(
        folder,
        locations=_to_records("locations", LOCATIONS),
        weather_codes=_to_records("weather_codes", WEATHER_CODES),
        api_responses=_generate_responses(rng),
        landing_files=_generate_landing_files(documents, rng),
        bronze_forecasts=documents,
        audit_lines=_generate_audit_lines(documents, rng),
        current_readings=_generate_readings(rng),
    )


def generate_documents(days: list[str], rng: Random) -> list[dict]:
    """Generate bronze rows across locations, with ties, late loads, duplicates and bad payloads."""
    documents = []
    for day in days:
        for location in [*rng.sample(list(BASE_TEMPERATURES), 6), "Alder"]:
            fetched_at = rng.choice(
                [f"{day}T06:00:00"] * 6 + [f"{day}T06:00:00.25", None, "late"]
            )
            loaded_at = parse_utc(day) + timedelta(days=rng.choice([0, 0, 0, 0, 1, 9]))
            path = f"north/weather/year={day[:4]}/month={day[5:7]}/day={day[8:]}/{len(documents)}"
            raw_data = _generate_payload(day, BASE_TEMPERATURES[location], rng)
            documents.append(
                builders.make_document(
                    fetched_at, location, str(loaded_at), f"{path}.json", **raw_data
                )
            )
    duplicates = [
        {**doc, "source_file": f"restored/{doc['source_file']}"}
        for doc in documents[::11]
    ]
    corrupt = {
        **documents[0],
        "source_file": "corrupt.json",
        "metadata": None,
        "raw_data": None,
    }
    return [*documents, *duplicates, corrupt]


def _to_records(table: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(builders.TABLES[table].names, row)) for row in rows]


def _generate_temperature(base_temp: int, rng: Random) -> float | None:
    if rng.random() < 0.03:
        return rng.choice([None, -999.0, 130.1, 130.0, -50.0])
    return round(rng.gauss(base_temp, 3), 1)


def _generate_payload(day: str, base_temp: int, rng: Random) -> dict:
    def sample(count: int, *values: object) -> list:
        return rng.choices(values, k=count)

    times = make_hour_range(day, 3)
    dates = make_date_range(day, 3)
    precip = rng.choice([0.0, 0.004, 0.035])
    hourly = builders.make_hourly_block(
        times,
        [_generate_temperature(base_temp, rng) for _ in times],
        sample(72, 0, 35, 60, 100, 255, None),
        sample(72, 0.0, 0.0, 0.0, precip, precip, precip, -0.001, None),
        sample(72, 0, 5, 35, 60, 99, 100, 101, None),
        sample(72, 0, 1, 61, 999, None),
    )
    daily = builders.make_daily_block(
        dates,
        sample(3, base_temp + 5.5, None),
        base_temp - 5.5,
        sample(3, 0.0, 0.1, 0.101, None),
        61,
    )
    current = rng.choice(
        [None, {}, {"temperature_2m": 1.0 * base_temp, "weather_code": 61}]
    )
    return {
        "current": current,
        "hourly": _corrupt_block(hourly, rng),
        "daily": _corrupt_block(daily, rng),
    }


def _corrupt_block(block: dict, rng: Random) -> dict | None:
    times = block["time"]
    field = rng.choice(list(block))
    index = rng.randrange(len(times))
    match rng.randrange(16):
        case 0:
            return None
        case 1:
            block[field] = None
        case 2:
            block[field] = block[field][:index]
        case 3:
            times[index] = rng.choice(INVALID_TIMESTAMPS)
        case 4:
            times[index] = rng.choice(times)
        case 5:
            times[index] = times[index].replace(":00", ":30")
        case 6:
            block["time"] = times[1:] + times[:1]
        case 7:
            block["time"] = times[: len(times) // 3] * 3
        case 8:
            block["time"] = [ts.replace(times[0][:10], "2025-02-30") for ts in times]
    return block


def _generate_responses(rng: Random) -> list[dict]:
    responses = []
    for attempt_id in range(90):
        day = rng.choice(make_date_range("2025-03-27", 3))
        location = rng.choice([name for name in BASE_TEMPERATURES if name])
        valid_body = json.dumps(
            {
                **_generate_payload(day, BASE_TEMPERATURES[location], rng),
                "elevation": None,
            }
        )
        overrides = rng.choice(
            [{}] * 6
            + [
                {"body": rng.choice(INVALID_BODIES)},
                {"status_code": 503, "reason": rng.choice([None, "Busy"])},
                {
                    "error_kind": rng.choice(
                        ["timeout", "connection", "other", "Timeout"]
                    )
                },
                {"latitude": None, "collector": "south 1"},
            ]
        )
        timestamp = f"{day}T{rng.choice(['06:00:00', '06:00:00.5', '23:59:59.999999'])}"
        responses.append(
            builders.make_response(
                attempt_id, timestamp, location, **{"body": valid_body, **overrides}
            )
        )
    return responses


def _generate_landing_files(loaded_docs: list[dict], rng: Random) -> list[dict]:
    rewritten_docs = [
        {**doc, "load_timestamp": parse_utc("2025-04-01")} for doc in loaded_docs[::17]
    ]
    new_docs = generate_documents(
        ["2025-01-27", *make_date_range("2025-03-12", 3)], rng
    )
    files = [
        builders.landed(doc)
        for doc in [*rewritten_docs, *loaded_docs[1::17], *new_docs[:-1]]
    ]
    for file, content in zip(
        files[-12:], ["", "[]", "{}", "null", files[-1]["content"][:-9]]
    ):
        file["content"] = content
    files[-1][
        "content"
    ] = '{"metadata": {"location": 7}, "raw_data": {"hourly": {"time": "x"}}}'
    return files


def _generate_audit_lines(documents: list[dict], rng: Random) -> list[dict]:
    errors = [
        None,
        None,
        "HTTP error: 503 - Busy",
        "Network connection failed",
        "Odd\nerror",
    ]
    lines = []
    for day in DAYS[:8]:
        for line_no in range(1, 15):
            line = builders.make_log_line(
                line_no,
                f"{day}T06:00:0{rng.randrange(3)}",
                rng.choice(errors),
                location=rng.choice(["Alder", "Alder", "Pole", None]),
                file_path=rng.choice(documents)["source_file"],
            )
            text = line["line_text"]
            prev_text = lines[-1]["line_text"] if lines else text
            line["line_text"] = rng.choice(
                [text] * 7 + ["", text[:-5], prev_text, prev_text]
            )
            lines.append(line)
    return lines


def _generate_readings(rng: Random) -> list[dict]:
    readings = []
    for reading_id in range(2500):
        location = rng.choice([*BASE_TEMPERATURES, "Alder", "Alder"])
        observed_at = parse_utc(rng.choice(DAYS)) + timedelta(
            minutes=15 * rng.randrange(96)
        )
        readings.append(
            {
                "reading_id": reading_id,
                "location": location,
                "observed_at": rng.choice([observed_at] * 30 + [None]),
                "received_at": observed_at
                + timedelta(hours=rng.choice([-3, 0, 0, 24, 200])),
                "temperature_2m": _generate_temperature(
                    BASE_TEMPERATURES[location], rng
                ),
                "precipitation": rng.choice([0.0, 0.0, 0.01, -0.01, None]),
                "weather_code": rng.choice([0, 61, 999, None]),
                "wind_speed_10m": rng.choice([3.5, 12.0, None]),
            }
        )
    return readings + readings[::9]
