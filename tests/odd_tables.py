"""Generate small input tables full of edge cases: ties, duplicates, NaN and malformed strings.

All names and text values, including the corrupted ones, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    parse_timestamp,
    make_building,
    make_file_lines,
    minute,
    reading,
    make_service_request,
    make_ticket,
)

NAN, INF = float("nan"), float("inf")

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "?",
        "ERR",
        "1,5",
        "1.5d",
        "0x1p3",
        "1_0",
        "1 2",
        "\t2",
        "2\n",
        ".",
        "1e",
    ),
    *("NaN", "inf", " 2.5 ", "+3", "-1", ".5", "4.", "1e1", "0"),
]
EDGE_CASE_DATES = [
    *(None, "", "2017-02-30", "2017-1-5", "2017", "05/01/2017", "2017-01-05 10:00:00"),
    *(
        " 2017-03-20 ",
        "9999-12-31",
        "1900-01-01",
        "2016-12-31",
        "2017-06-30",
        "2018-01-30",
    ),
]
BUILDING_IDS = [
    "A",
    "a",
    "A ",
    "B.1",
    "Ünal-x",
    "",
    "C",
    "D",
    "E",
    "F",
    "G",
    "12",
    "Unlisted",
]
WORDS = [
    *(
        "Chiller",
        "CHILLERS",
        "chıller",
        "steam  trap",
        "STEAM TRAPS",
        "steam\ntrap",
        "boiler",
    ),
    *(
        "LED-kit",
        "led",
        "recycled",
        "LED2",
        "pump",
        "valve",
        "filter",
        "Größe",
        "点検",
        "fan",
    ),
    *(
        "saved 12%",
        "1.2.5 %",
        "7  %",
        '"quoted"',
        "a,b",
        "back\\slash\\",
        "\r\n",
        "\r",
        "#1",
    ),
]
CATEGORIES = [
    "HVAC",
    "HVAC",
    "Lighting",
    "Lighting",
    "Plumbing",
    "hvac",
    "HVAC ",
    "",
    None,
]


def _random_text(rng: Random) -> str | None:
    return rng.choice(
        [None, "", " ", *[" ".join(rng.sample(WORDS, rng.randint(1, 6)))] * 12]
    )


def _random_household_readings(rng: Random) -> list[dict]:
    """Generate readings covering a DST change, a leap day, New Year and both peak boundaries."""
    start_times = [
        "2007-03-25 01:50",
        "2007-12-31 23:50",
        "2008-02-29 05:50",
        "2008-07-06 21:50",
    ]
    start_times += [
        str(datetime(2007, 1, 1, 12) + timedelta(days=41 * n)) for n in range(16)
    ]
    rows = []
    for household_id in (1, -2, 2**40):
        for start in start_times:
            submeter_missing = rng.random() < 0.2
            volts = rng.choice([215, 219.95, 220, 230, 240, 245])
            kw = rng.choice([0.6, 3, 3, 90])
            for step in range(25):
                ts = parse_timestamp(start) + timedelta(
                    minutes=step * rng.choice([1, 5])
                )
                submeters = (None if submeter_missing else 1, 5, rng.choice([0, 17]))
                row = minute(
                    ts, kw, rng.choice([volts] * 5 + [None]), submeters, household_id
                )
                row["received_at"] += timedelta(days=rng.choice([0, 0, 0, 400]))
                if rng.random() < 0.15:
                    row[rng.choice(list(row)[3:10])] = rng.choice(EDGE_CASE_NUMBERS)
                rows += [row] * rng.choice([1, 1, 1, 2])
    for raw_date in (
        None,
        "",
        "31/2/2007",
        "1/13/2007",
        "1/1/07",
        "2007-01-01",
        " 01/02/2007 ",
    ):
        rows.append(minute("2007-01-01 03:00", reading_date=raw_date))
    for raw_time in (
        None,
        "",
        "24:00:00",
        "3:0:00",
        "03:00",
        "03:00:60",
        "03:00:00Z",
        " 3:04:05 ",
    ):
        rows.append(minute("2007-01-01 03:00", reading_time=raw_time))
    return rows


def _random_meter_readings(rng: Random) -> list[dict]:
    rows = []
    for building_id in BUILDING_IDS:
        for meter_type in (
            "electricity",
            rng.choice(["steam", "steam", "water", "Electricity"]),
        ):
            base_kwh = rng.choice([0, 0.1, 8, 8, 40, 40])
            site = rng.choice(["North", "South"])
            for year in rng.choice([(2016, 2017), (2016, 2017), (2017,), (2015, 2017)]):
                for day in rng.sample(range(50), 40):
                    factor = rng.choice([1] * 38 + [0, 9]) * (2 if day > 25 else 1)
                    for hour in range(24) if day % 10 < 2 else (0, 2, 8, 17, 18, 23):
                        ts = datetime(year, 3, 1, hour) + timedelta(days=day)
                        delay = timedelta(hours=rng.choice([1, 48, 49]))
                        rows.append(
                            reading(
                                ts,
                                base_kwh * factor,
                                building_id,
                                meter_type,
                                ts + delay,
                                site,
                            )
                        )
    for row in rng.sample(rows, 600):
        overrides = rng.choice(
            [
                {},
                {"ts": None},
                {"ts": row["ts"] + timedelta(minutes=30, microseconds=5)},
                {"kwh": rng.choice([None, -999.0, -INF, -0.0, 3.25])},
                {"kwh": 1.5, "received_at": row["received_at"] + timedelta(days=300)},
                {"received_at": row["ts"]},
            ]
        )
        rows.append({**row, **overrides})
    rows += [
        reading("2017-03-10 08:00", NAN, "F"),
        reading("2017-04-02 08:00", INF, "G"),
    ]
    rng.shuffle(rows)
    return rows


def _random_meter_file_lines(rng: Random) -> list[dict]:
    cells = [
        text for text in EDGE_CASE_NUMBERS if text is not None and "\n" not in text
    ]
    cells += ["-inf", "Infinity", "nan", "-0", *["8", "40", "0.1"] * 30]
    malformed_timestamps = [
        "",
        "2017-02-30 00:00:00",
        "2017-03-01 24:00:00",
        "2017-03-01",
        "2017-3-1 1:00:00",
    ]

    def make_line(num_columns: int) -> str:
        valid_ts = f" {datetime(2017, 3, 25) + timedelta(hours=rng.randrange(30))} "
        raw_ts = rng.choice([valid_ts] * 20 + malformed_timestamps)
        return ",".join(
            [
                raw_ts,
                *rng.choices(cells, k=max(0, num_columns + rng.choice([0, 0, -2, 2]))),
            ]
        )

    rows = make_file_lines([make_line(2), make_line(2)], export=9, first_line_no=1)
    rows += make_file_lines(["timestamp,A"], export=8) + make_file_lines(
        ["timestamp", make_line(1)], export=7
    )
    for export in (1, 2):
        for file_name in (
            "electricity_cleaned.csv",
            "steam_cleaned.csv",
            "Gas_cleaned.csv",
            "gas.csv",
        ):
            columns = rng.choices(BUILDING_IDS, k=rng.randint(1, 9))
            lines = [make_line(len(columns)) for _ in range(40)]
            header = ",".join(["timestamp", *columns])
            rows += make_file_lines([header, *lines, "", lines[0]], file_name, export)
    rng.shuffle(rows)
    return rows


def _random_building_metadata(rng: Random) -> list[dict]:
    areas = [
        1000.0,
        1000.0,
        1000.0,
        None,
        0.0,
        250.0,
        -1000.0,
        1000.0,
        4000.0,
        500.0,
        500.0,
        NAN,
    ]
    sites = [
        "North",
        "North",
        "north",
        "North",
        "South",
        "",
        "South",
        None,
        "South",
        "East",
    ]
    flags = ["Yes", " yes ", "NO", "", "y", None]
    return [
        make_building(
            building_id,
            sqft,
            site,
            rng.choice(["Education", "Education", "Education", "education ", None]),
            yearbuilt=rng.choice(
                ["1974.0", "c. 1920", "1974.5", "1975.5", "1e10", "-2.5"]
            ),
            numberoffloors=rng.choice(EDGE_CASE_NUMBERS),
            electricity=rng.choice(flags),
            steam=rng.choice(flags),
        )
        for building_id, sqft, site in zip(
            BUILDING_IDS, areas, [*sites, "West", "Hill"]
        )
    ] + [make_building("Unmetered")]


def _random_ticket(rng: Random, work_order_id: str) -> dict:
    created_date = date(rng.choice([2016, 2017]), 3, 1) + timedelta(
        days=rng.randrange(50)
    )
    closed_date = created_date + timedelta(days=rng.randint(-10, 30))
    return make_ticket(
        work_order_id,
        rng.choice([str(created_date)] * 60 + EDGE_CASE_DATES),
        rng.choice([str(closed_date)] * 40 + [""] * 10 + EDGE_CASE_DATES),
        building_id=rng.choice([*BUILDING_IDS, None, *["A"] * 6]),
        sqft=rng.choice(EDGE_CASE_NUMBERS),
        priority=rng.choice(["Critical", "Critical", "High", "Low", "critical", None]),
        category=rng.choice(CATEGORIES),
        status=rng.choice(["Closed"] * 3 + ["Open", "In Progress", "closed", "", None]),
        description=_random_text(rng),
        resolution_notes=_random_text(rng),
    )


def _random_service_request(rng: Random, request_id: int) -> dict:
    valid_ts = datetime(2017, 3, 1) + timedelta(hours=rng.randrange(50 * 24))
    created_at = rng.choice([valid_ts] * 30 + [None, datetime(1969, 12, 31)])
    return make_service_request(
        request_id,
        created_at,
        _random_text(rng),
        rng.choice([*BUILDING_IDS, None, *"A" * 9]),
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    work_order_ids = ["", "wo-1", *(f"WO-{i}" for i in range(330))]
    updates = [
        {
            "update_id": i,
            "changed_at": datetime(2018, 2, rng.randint(10, 12)),
            **_random_ticket(
                rng, rng.choice(work_order_ids[:20] + work_order_ids[280:])
            ),
        }
        for i in range(150)
    ]
    targets = {
        "North": 30.0,
        "South": 0.0,
        "East": 5.0,
        "West": None,
        "": 1.0,
        "Nowhere": 9.0,
    }
    return {
        "household_readings": _random_household_readings(rng),
        "meter_readings": _random_meter_readings(rng),
        "meter_file_lines": _random_meter_file_lines(rng),
        "building_metadata": _random_building_metadata(rng),
        "site_targets": [
            {"site_id": site, "target_eui": eui} for site, eui in targets.items()
        ],
        "work_orders": [
            _random_ticket(rng, work_order_id) for work_order_id in work_order_ids[:300]
        ],
        "work_order_updates": updates + updates[::7],
        "efficiency_measures": [
            {
                "eem_id": 500 - i,
                "cat_lev1": rng.choice(CATEGORIES),
                "eem_name": _random_text(rng),
            }
            for i in range(200)
        ],
        "service_requests": [_random_service_request(rng, 900 - i) for i in range(300)],
    }
