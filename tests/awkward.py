"""Small edge-case tables covering hot keys, ties, boundary values, blanks and deliberately malformed text.

All data is synthetic.
"""

from datetime import datetime, timedelta
from random import Random

from crashline.schemas import PERSON_FIELDS
from tests.samples import (
    make_crash,
    crash_delivery,
    make_csv_body,
    make_export,
    make_json_body,
    person,
    to_positional_entry,
)

BLANK_VALUES = [None, "", " ", "No Data"]
CRASH_IDS = (
    ["hot"] * 15 + [None, None, "", "HOT", "hot "] + [f"c{i}" for i in range(25)]
)
NUMERIC_STRINGS = [
    None,
    "",
    "7.9",
    " 9 ",
    "-1",
    "-1.5",
    "-0.5",
    "1e1",
    "1d",
    "NaN",
    "38,4",
    "99",
    "3e9",
    "1e999",
    "+.5",
    "5.",
]
BAD_DATES = [
    None,
    "",
    "unknown",
    "2024-01-01",
    "2024-02-30T10:00:00",
    "2024-06-01T24:00:00",
    "2024-6-1",
    "9/9/2024",
]
BAD_FORM_DATES = [
    None,
    "",
    "02/30/2024 01:00:00 AM",
    "06/11/2025 17:05:00 PM",
    "1/1/2024 0:00:00 AM",
    "2024-05-06",
]

# The cutoff date, a daylight-saving gap, and the same month in two different years.
HOT_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 1),
    datetime(2025, 2, 1),
]

# A road junction, both sides of the antimeridian, and a near-polar latitude.
HOT_LOCATIONS = [(38.4, -46.7)] * 4 + [
    (-16.5, 179.9995),
    (-16.5, -179.9995),
    (84.99, 10.0),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    row_ids = ["r1"] * 20 + [None, None, "", "é"] + [f"r{i}" for i in range(130, 170)]

    def random_entry():
        entry = to_positional_entry(_random_crash(rng, rng.choice(row_ids)))
        return rng.choice([entry] * 8 + [entry[:34], entry[:1], [*entry, "extra"]])

    def random_received_at():
        return _random_timestamp(rng) + timedelta(hours=rng.choice([0, 168]))

    people = [
        _random_person(
            rng, rng.choice([None, *(_random_timestamp(rng) for _ in range(12))])
        )
        for _ in range(160)
    ]
    entries = [None, [], *(random_entry() for _ in range(120))]
    raw_people = [
        _random_person(
            rng, rng.choice([*BAD_FORM_DATES, *[_random_form_date(rng)] * 30])
        )
        for _ in range(90)
    ]
    crash_bodies = [
        make_json_body(*(random_entry() for _ in range(size))) for size in (0, 5, 9, 40)
    ]
    crash_bodies += [
        crash_bodies[1],
        crash_bodies[2][:-9],
        "",
        "[]",
        '{"rows": [["x"]]}',
        '{"data": [["x"], []]}',
    ]
    return {
        "crash_events": [_random_crash(rng, f"r{i}") for i in range(150)],
        "crash_people": people + people[:10] + people[:1] * 40,
        "crash_feed": [
            crash_delivery(seq_no, entry, random_received_at())
            for seq_no, entry in _assign_random_ids(rng, entries)
        ],
        "people_feed": [
            {"seq_no": seq_no, "received_at": random_received_at(), **row}
            for seq_no, row in _assign_random_ids(rng, raw_people)
        ],
        "crash_files": [
            make_export(file_id, body)
            for file_id, body in _assign_random_ids(rng, crash_bodies)
        ],
        "people_files": [
            make_export(file_id, body)
            for file_id, body in _assign_random_ids(rng, _random_people_csv_bodies(rng))
        ],
    }


def _assign_random_ids(rng: Random, items: list) -> list[tuple]:
    return list(zip(rng.sample(range(-50, 1000), len(items)), items, strict=True))


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(
        minutes=30 * rng.randint(-2, 5), microseconds=rng.choice([0, 0, 0, 1, 500_000])
    )
    return rng.choice(HOT_TIMESTAMPS) + offset


def _random_form_date(rng: Random) -> str:
    padded = f"{_random_timestamp(rng):%m/%d/%Y %I:%M:%S %p}"
    return rng.choice([padded, padded.lower(), padded.lstrip("0").replace(" 0", " ")])


def _random_crash(rng: Random, row_id: str | None) -> dict:
    choice = rng.choice
    latitude, longitude = (
        degrees + choice([0, 0, 0.0004, -0.0008, 0.002, 0.005])
        for degrees in choice(HOT_LOCATIONS)
    )
    return make_crash(
        row_id,
        choice([*CRASH_IDS, *[f"alone-{row_id}"] * 20]),
        choice([*BAD_DATES, *[_random_timestamp(rng).isoformat(choice("TTT "))] * 40]),
        updated_at=choice([None, "x", "5", "05", "7", "10", "1" * 19]),
        date_police_notified=choice(
            [None, "pending", *[_random_timestamp(rng).isoformat()] * 8]
        ),
        crash_hour=choice([*NUMERIC_STRINGS, *["0", "2"] * 8]),
        crash_day_of_week=choice([None, "1", "2.0", "5"]),
        crash_month=choice(["", "1", "2", "3"]),
        weather_condition=choice(
            [*BLANK_VALUES, "CLEAR", "CLEAR", "CLEAR ", "clear", "FÖHN", "föhn"]
        ),
        lighting_condition=choice([None, "DAYLIGHT", 'DARK, "LAMPS" ON']),
        prim_contributory_cause=choice(
            [*BLANK_VALUES, "SPEEDING", "SPEEDING", "UNDETERMINED", "～", "\U0001f697"]
        ),
        first_crash_type=choice([None, "ANGLE", "REAR END"]),
        report_type=choice(["", "AT DESK", "AT DESK"]),
        most_severe_injury=choice([None, "", "NONE", "SERIOUS", "FATAL"]),
        injuries_total=choice([None, "0", "0.0", "1", "many"]),
        injuries_fatal=choice([None, "0", "1"]),
        street_name=choice([None, "", "ELM ST", *["MAIN ST"] * 8]),
        street_no=choice(
            [
                None,
                "12B",
                "0",
                "007",
                "99",
                "499",
                "500",
                "3999",
                "4000",
                "4498",
                "999999999",
                "1" * 10,
            ]
        ),
        beat_of_occurrence=choice([None, "", "1", "1", "2"]),
        latitude=choice([None, "0", "-1", "85", "38,4", *[f"{latitude:.6f}"] * 30]),
        longitude=choice(["", "180", *[f"{longitude:.6f}"] * 30]),
        location=choice([*BLANK_VALUES, "JUNCTION", "JUNCTION", f"SITE {row_id}"]),
    )


def _random_person(rng: Random, crash_date) -> dict:
    choice = rng.choice
    return person(
        choice([*CRASH_IDS, "orphan"]),
        crash_date,
        age=choice(
            [
                None,
                "",
                "adult",
                "-1",
                "-5",
                "0",
                "0.5",
                "9",
                "10",
                "34",
                "34.0",
                " 79.9",
                "80",
                "140",
            ]
        ),
        sex=choice([None, "m", "X", "M", "M", "F", "F"]),
        injury_classification=choice(
            ["", "minor", "NONE", "NONE", "POSSIBLE", "MINOR", "SERIOUS", "FATAL"]
        ),
        safety_equipment=choice([None, "NONE", "BELT"]),
        airbag_deployed=choice(["", "NO", "NO", "FRONT, SIDE"]),
        driver_action=choice([*BLANK_VALUES, "NONE", "SPEEDING"]),
        physical_condition=choice(["", "NORMAL", "IMPAIRED", "a.b`c"]),
        cell_phone_use=choice([None, "Unknown", "Y", "N", "N"]),
        person_id=choice([None, "", "P1"]),
        person_type=choice([None, "CYCLIST", "PASSENGER"]),
        remarks=choice(
            [
                None,
                "",
                'said "no", twice',
                "two\r\nlines",
                "back\\slash",
                "前方注意 " * 300,
            ]
        ),
    )


def _random_people_csv_bodies(rng: Random) -> list[str]:
    def build_csv(columns, num_rows, *extra_lines, **dialect):
        people = [_random_person(rng, _random_form_date(rng)) for _ in range(num_rows)]
        lines = [
            [name.upper() for name in columns],
            *([row.get(name) for name in columns] for row in people),
        ]
        return make_csv_body([*lines, *extra_lines], **dialect)

    base_csv = build_csv(
        PERSON_FIELDS, 30, [], ["hot", _random_form_date(rng)], lineterminator="\n"
    )
    return [
        base_csv,
        base_csv,
        base_csv,
        build_csv([*reversed(PERSON_FIELDS), "seat_no"], 12, quoting=1),
        build_csv([name for name in PERSON_FIELDS if name != "crash_date"], 4),
        build_csv(PERSON_FIELDS, 3, ["hot", "02/30/2024 01:00:00 AM"], ["hot"]),
        build_csv(
            PERSON_FIELDS[:3], 3, ["hot", _random_form_date(rng), "9", "one too many"]
        ),
        build_csv(PERSON_FIELDS, 0),
        "",
    ]
