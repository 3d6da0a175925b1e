"""Small input tables that cover the edge cases each format allows.

All data is synthetic, including the deliberately corrupted cells, lines and response bodies.
Every table is skewed towards subsystem 1, and one of its hours is duplicated hundreds of times.
"""

import json
import math
import random
from datetime import datetime, timedelta

from hourwatt.datasets import DATASETS, REMOTE_DATASETS
from tests.support import hour

# The feeds span 10 March 2024, when daylight saving time skips an hour in the test session's time zone.
FEED_START = datetime(2024, 2, 27)

MISSING_VALUES = [None, "", " ", "NaN"]
MALFORMED_NUMBERS = [
    *MISSING_VALUES,
    "nan",
    "Infinity",
    "1e3",
    "1,2,3",
    "5,",
    ",5",
    "12\n",
    "\t7",
    "٣",
    ". 5",
    "9" * 400,
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "NaN",
    "soon",
    "2024-02-30",
    "31/31/2024",
    "0999-01-01",
    "2024-03-01 24:00",
    "2024-3-1",
]
MALFORMED_PRICE_TIMES = [
    (None, 1, 1),
    (202402, 30, 0),
    (202413, 1, 0),
    (999912, 31, 24),
    (202403, 1, 2**31 - 1),
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    return {
        "panel_snapshot": generate_panel(),
        **generate_feeds(),
        **generate_archive(),
        "api_responses": generate_responses(),
    }


def generate_price(rng: random.Random, subsystem: int, ts: datetime) -> float:
    """Generate a price with daily seasonality that dips below the price floor at night."""
    return round(
        (90 + 10 * subsystem) * (1 + 0.5 * math.sin(ts.hour * math.pi / 12))
        + rng.uniform(-4, 4),
        2,
    )


def generate_panel() -> list[tuple]:
    """Generate panel rows around New Year with gaps, duplicates, off-the-hour timestamps and some coupled subsystems."""
    rng = random.Random(1)
    rows = []

    def add_row(subsystem, ts, price=None, storage=50.0, inflow=90.0):
        price = generate_price(rng, subsystem, ts) if price is None else price
        rows.append(
            (
                subsystem,
                ts,
                price,
                storage,
                inflow,
                rng.choice([0.0, -5.0, *[rng.uniform(900, 1100)] * 20]),
            )
        )

    for subsystem, start, end in (
        (1, -800, 48),
        (2, -330, 48),
        (3, -400, -100),
        (4, -122, 48),
        (5, -121, 48),
    ):
        for offset in range(start, end):
            n_copies = 1 if subsystem > 3 else rng.choices([0, 1, 2], [3, 94, 3])[0]
            for _ in range(n_copies):
                storage = (
                    None if subsystem == 2 and offset < -120 else 50.0 + offset // 24
                )
                add_row(
                    subsystem, hour(offset), storage=storage, inflow=90.0 - offset // 48
                )
    for offset in (-700.5, -300.25, -20.5, -19.999999):
        add_row(1, hour(offset))
    for _ in range(450):
        add_row(1, hour(-350))
    for offset in range(-190, 10):
        add_row(6, hour(offset), price=61.07)
        add_row(7, hour(offset), inflow=None)
    add_row(8, hour(5))
    add_row(9, hour(-9000))
    add_row(9, hour(3.5))
    coupling_chain = [26, 21, 25, 20, 24, 22, 23]
    for day, pair in enumerate(zip(coupling_chain, coupling_chain[1:])):
        for offset in range(-24 * (day + 1), -24 * day):
            for subsystem in pair:
                add_row(subsystem, hour(offset), price=300.0 + offset)
    rng.shuffle(rows)
    return [(3 * index + 1, *row) for index, row in enumerate(rows)]


def _random_timestamp_text(rng: random.Random, ts: datetime) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(MALFORMED_TIMESTAMPS)
    formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M",
        " %Y-%m-%d %H:%M  ",
        "%m/%d/%Y %H:%M:%S",
        "%d/%m/%YT%H:%M",
    ]
    fmt = rng.choices(formats, [30, 5, 3, 3, 1])[0]
    return ts.strftime(fmt if ts.hour or rng.random() < 0.5 else "%Y-%m-%d")


def _random_decimal_comma_text(rng: random.Random, value: float) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_NUMBERS)
    return rng.choice(["{}", " {} ", "+{}"]).format(
        f"{value:,.2f}".translate(str.maketrans(",.", ".,"))
    )


def _maybe_corrupt_double(rng: random.Random, value: float) -> float | None:
    corrupt_values = [None, math.nan, math.inf, -math.inf, 0.0, -value, value * 1000]
    return rng.choice(corrupt_values) if rng.random() < 0.06 else value


def generate_feeds() -> dict[str, list[tuple]]:
    """Generate the rows of the four raw feeds."""
    rng = random.Random(2)
    rows_by_feed = {dataset.feed: [] for dataset in DATASETS.values()}

    def add_row(feed, subsystem, ts, *fields):
        received_at = ts + timedelta(hours=rng.choice([-6, 0, 9, 30, 48, 49, 500]))
        rows_by_feed[feed].append(
            (None if rng.random() < 0.01 else subsystem, *fields, received_at)
        )

    def add_hourly_rows(subsystem, ts):
        day, hour_offset = (
            (ts - timedelta(days=1), ts.hour + 24)
            if rng.random() < 0.05
            else (ts, ts.hour)
        )
        time_parts = (day.year * 100 + day.month, day.day, hour_offset)
        if rng.random() < 0.03:
            time_parts = rng.choice(MALFORMED_PRICE_TIMES)
        add_row(
            "price_hourly",
            subsystem,
            ts,
            *time_parts,
            _random_decimal_comma_text(rng, generate_price(rng, subsystem, ts)),
        )
        for area in (
            rng.sample([None, 1, 2], rng.choice([1, 1, 2])) if subsystem != 4 else ()
        ):
            add_row(
                "load_hourly",
                subsystem,
                ts,
                area,
                _random_timestamp_text(rng, ts),
                _maybe_corrupt_double(rng, round(rng.gauss(1500, 50), 1)),
            )

    for subsystem, n_days in ((1, 22), (2, 12), (3, 2), (4, 1)):
        for offset in range(24 * n_days):
            for _ in range(rng.choices([0, 1, 2], [3, 90, 7])[0]):
                add_hourly_rows(subsystem, FEED_START + timedelta(hours=offset))
        for offset in range(subsystem - 2, n_days):
            for _ in range(rng.choices([0, 1, 2, 3], [2, 5, 3, 1])[0]):
                ts = FEED_START + timedelta(
                    days=offset, hours=rng.choice([0, 0, 0, 0, 7])
                )
                storage = (
                    _random_decimal_comma_text(rng, rng.uniform(20, 90))
                    if rng.random() < 0.8
                    else None
                )
                add_row(
                    "storage_daily",
                    subsystem,
                    ts,
                    "North",
                    _random_timestamp_text(rng, ts),
                    storage,
                )
                add_row(
                    "inflow_daily",
                    subsystem,
                    ts,
                    None,
                    _random_timestamp_text(rng, ts),
                    _maybe_corrupt_double(rng, rng.uniform(40, 200)),
                )
    for _ in range(420):
        add_hourly_rows(1, datetime(2024, 3, 10, 2))
    for rows in rows_by_feed.values():
        rng.shuffle(rows)
    return {
        feed: [(2 * index + 5, *row) for index, row in enumerate(rows)]
        for feed, rows in rows_by_feed.items()
    }


def _generate_header(
    rng: random.Random, dataset: str, origin: str, year: int
) -> dict[str, str]:
    """Generate a file header as a mapping from column name to column role."""
    spec = DATASETS[dataset]
    if (dataset, origin) == ("inflow", "local"):
        return {"when": "time", "id_subsistema": "subsystem", "how.much": "value"}
    time_roles = ("month", "day", "hour") if dataset == "price" else ("time",)
    value_column = (
        "renamed" if (dataset, year) == ("storage", 2023) else spec.value_field
    )
    columns = [
        ("id_subsistema", "subsystem"),
        *zip(spec.time_fields, time_roles),
        (value_column, "value"),
    ]
    columns += [("remark", "remark")] * (year % 2) + [("Remark", "remark")] * (
        year == 2024
    )
    rng.shuffle(columns)
    return dict(columns)


def _generate_file_lines(
    rng: random.Random, dataset: str, year: int, header: dict[str, str]
) -> list[str]:
    uses_decimal_comma = rng.random() < 0.5
    lines = [
        "",
        "   ",
        ";".join(header),
        ";" * len(header),
        ";" * (len(header) - 1),
        "1",
    ]
    for subsystem, end_offset in ((1, 130), (2, 70)):
        for offset in range(
            -24, end_offset, 24 if dataset in ("storage", "inflow") else 1
        ):
            ts = datetime(year, 1, 1) + timedelta(hours=offset)
            value = (
                generate_price(rng, subsystem, ts)
                if dataset == "price"
                else 1200 + offset + (rng.random() < 0.1)
            )
            cells = {
                "subsystem": rng.choices(
                    [str(subsystem), f" +{subsystem} ", "", "N", "1.0"],
                    [95, 2, 1, 1, 1],
                )[0],
                "month": ts.strftime("%Y%m"),
                "day": rng.choices([str(ts.day), "", "x", "32"], [97, 1, 1, 1])[0],
                "hour": f"{ts.hour:02d}",
                "time": _random_timestamp_text(rng, ts),
                "value": (
                    _random_decimal_comma_text(rng, value)
                    if uses_decimal_comma
                    else rng.choices([f"{value:.2f}", "1,2,3"], [50, 1])[0]
                ),
                "remark": rng.choice(["", "ação", '"quoted', "1,5"]),
            }
            line = ";".join(
                (cells[role] or "").replace("\n", "") for role in header.values()
            )
            lines += [line] * rng.choices([1, 2], [30, 1])[0]
    rng.shuffle(lines)
    return lines


def generate_archive() -> dict[str, list[tuple]]:
    """Generate yearly files with schema drift and varying formats. The remote 2022 inflow file times out."""
    rng = random.Random(3)
    files, lines = [], [(999, "a line of no file")]
    for year in (2023, 2020, 2021, 2024, 2022, 2025):
        for dataset, origin in [
            ("price", "local"),
            *(
                (name, location)
                for name in REMOTE_DATASETS
                for location in ("local", "remote")
            ),
        ]:
            if (dataset, year) == ("price", 2025):
                continue
            header = _generate_header(rng, dataset, origin, year)
            status = (
                "timeout"
                if (dataset, origin, year) == ("inflow", "remote", 2022)
                else "ok"
            )
            file_name = DATASETS[dataset].file_name.format(year=year)
            lines += [
                (len(files), line)
                for line in _generate_file_lines(rng, dataset, year, header)
            ]
            has_header = (dataset, origin, year) != ("load", "remote", 2025)
            files.append(
                (
                    len(files),
                    dataset,
                    origin,
                    year,
                    file_name,
                    status,
                    ";".join(header) if has_header else None,
                )
            )
    numbered_lines = [
        (file_id, 7 * index, line) for index, (file_id, line) in enumerate(lines)
    ]
    return {"source_files": files, "source_lines": numbered_lines}


def generate_responses() -> list[tuple]:
    """Generate an API log with overlapping, conflicting, failed and duplicate responses."""
    rng = random.Random(4)
    rows = []
    for response_id in range(60):
        dataset = DATASETS[rng.choice(REMOTE_DATASETS)]
        records = [
            {
                "_id": record_id,
                "id_subsistema": rng.choice(["1", "1", " 2", 2, "N", None]),
                dataset.time_fields[0]: _random_timestamp_text(
                    rng, hour(24 * rng.randrange(-3, 3))
                ),
                dataset.value_field: rng.choice(
                    [
                        _random_decimal_comma_text(rng, rng.uniform(5, 5000)),
                        f"{rng.uniform(5, 99):.2f}",
                    ]
                ),
                **rng.choice([{}, {"Name": " São João "}]),
            }
            for record_id in range(rng.randrange(12))
        ]
        body = json.dumps(
            {"success": True, "result": {"records": records}},
            indent=rng.choice([None, 1]),
        )
        malformed_bodies = [
            None,
            "",
            "<html></html>",
            body[:-1],
            body + "}",
            "{}",
            '{"result": {"records": [1]}}',
        ]
        dataset_name = rng.choices([dataset.name, "Load", "price"], [18, 1, 1])[0]
        status = rng.choices([200, 399, 400, None], [17, 1, 1, 1])[0]
        row = (
            response_id,
            dataset_name,
            hour(rng.randrange(8)),
            status,
            malformed_bodies[response_id] if response_id < 7 else body,
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows
