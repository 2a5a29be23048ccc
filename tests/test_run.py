"""End-to-end pipeline tests on real files, with hand-computed expected results."""

from dataclasses import replace

import pytest

from crashline.cli import main
from crashline.plans.run import (
    RunSettings,
    RunStopped,
    Warehouse,
    load_incidents,
    read_from_database,
    run_all,
)
from crashline.reports.folder import REPORTS
from crashline.schemas import PERSON_FIELDS
from crashline.sinks.database import Database
from crashline.sinks.files import generate_unique_id
from tests.samples import make_csv_body, make_json_body, values

CRASH_COLUMNS = (
    """row_id crash_record_id crash_date crash_hour weather_condition lighting_condition
    prim_contributory_cause latitude longitude location""".split()
)
CRASHES = [
    (
        "r1",
        "A",
        "2024-01-01T00:00:00",
        "0",
        "CLEAR",
        "DARKNESS",
        "SPEEDING",
        "41.88",
        "-87.63",
        "SITE1",
    ),
    ("r2", "B", "2024-02-10T17:30:00", "17.9", "RAIN", "", "SPEEDING", "", "", None),
    (
        "r3",
        "C",
        "2024-03-10T02:30:00",
        "n/a",
        "",
        "DAYLIGHT",
        "WEATHER",
        "41.75",
        "-87.6",
        "SITE3",
    ),
    (
        "r4",
        "D",
        "2023-12-31T23:59:59",
        "23",
        "SNOW",
        "DARKNESS",
        "WEATHER",
        "41.7",
        "-87.7",
        "SITE4",
    ),
    (
        "r1",
        "Z",
        "2024-05-05T05:00:00",
        "5",
        "FOG",
        "DAWN",
        "ANIMAL",
        "41.9",
        "-87.9",
        "SITE5",
    ),
    ("r5", "E", "unknown", "9", "CLEAR", "DAYLIGHT", "", "0", "0", "SITE6"),
]
PEOPLE = [
    (
        "A",
        "01/01/2024 12:00:00 AM",
        "34",
        "M",
        "NONE",
        "BELT",
        "NO",
        "NONE",
        "NORMAL",
        "N",
    ),
    (
        "A",
        "01/01/2024 12:00:00 AM",
        "34",
        "M",
        "NONE",
        "BELT",
        "NO",
        "NONE",
        "NORMAL",
        "N",
    ),
    ("A", "01/01/2024 12:00:00 AM", "", "F", "FATAL", "", "YES", "", "", ""),
    (
        "B",
        "2/10/2024 5:30:00 PM",
        "-5",
        "F",
        "",
        "BELT",
        "YES",
        "TEXTING",
        "IMPAIRED",
        "Y",
    ),
    (
        "C",
        "12/31/2023 11:59:59 PM",
        "50",
        "M",
        "NONE",
        "BELT",
        "NO",
        "NONE",
        "NORMAL",
        "N",
    ),
    (
        "E",
        "04/01/2024 09:00:00 AM",
        "20",
        "X",
        "NONE",
        "BELT",
        "NO",
        "NONE",
        "IMPAIRED",
        "",
    ),
    (
        "Q",
        "06/01/2024 12:00:00 PM",
        "40",
        "F",
        "NONE",
        "BELT",
        "NO",
        "NONE",
        "NORMAL",
        "N",
    ),
]
EXPECTED_REPORTS = {
    "time_of_day": [(-1, 1, 1), (0, 3, 2), (9, 1, 3), (17, 1, 4)],
    "age_sex_injury": [
        (-5.0, "-5.0", "F", "No Data", 1, 1),
        (34.0, "34.0", "M", "NONE", 2, 2),
    ],
    "safety_measures": [
        ("BELT", "NO", "NONE", 3, 1),
        ("BELT", "YES", "No Data", 1, 2),
        ("No Data", "YES", "FATAL", 1, 3),
    ],
    "environment": [
        ("CLEAR", "DARKNESS", 3, 1),
        ("CLEAR", "DAYLIGHT", 1, 2),
        ("No Data", "DAYLIGHT", 1, 3),
        ("RAIN", "No Data", 1, 4),
    ],
    "crash_causes": [
        ("No Data", "NONE", "IMPAIRED", 1, 1),
        ("SPEEDING", "NONE", "NORMAL", 2, 2),
        ("SPEEDING", "No Data", "No Data", 1, 3),
        ("SPEEDING", "TEXTING", "IMPAIRED", 1, 4),
        ("WEATHER", None, None, 1, 5),
    ],
    "cause_frequency": [
        ("No Data", 1, 1, 2),
        ("SPEEDING", 3, 4, 1),
        ("WEATHER", 1, 1, 2),
    ],
    "action_condition_matrix": [
        (action, condition, cases, row, column)
        for row, (action, counts) in enumerate(
            {"NONE": (1, 2, 0), "No Data": (0, 0, 1), "TEXTING": (1, 0, 0)}.items(), 1
        )
        for column, (condition, cases) in enumerate(
            zip(("IMPAIRED", "NORMAL", "No Data"), counts, strict=True), 1
        )
    ],
    "cell_phone": [
        ("N", 2, 1, True),
        ("No Data", 2, 2, True),
        ("Unknown", 1, 4, False),
        ("Y", 1, 3, True),
    ],
    "geo_points": [
        (-1, -1, "No Data"),
        (0, 0, "SITE6"),
        (41.75, -87.6, "SITE3"),
        *[(41.88, -87.63, "SITE1")] * 3,
    ],
}


@pytest.fixture
def settings_file(tmp_path):
    """Write two exports per source, a truncated file and the run settings, then return the settings path."""
    crashes = [dict(zip(CRASH_COLUMNS, row, strict=True)) for row in CRASHES]
    header = [name.upper() for name in PERSON_FIELDS[:10]]
    files = {
        "crashes_9.json": make_json_body(*crashes[:3]),
        "people_10.csv": make_csv_body([header, *PEOPLE[:2]]),
        "crashes_11.json": make_json_body(*crashes)[:-20],
        "crashes_12.json": make_json_body(*crashes[3:]),
        "people_13.csv": make_csv_body([header, *PEOPLE[2:]]),
        "run.toml": f"""
            crash_exports = "{tmp_path}/*.json"
            people_exports = "{tmp_path}/*.csv"
            warehouse = "{tmp_path}/warehouse"
            table = "db_{generate_unique_id()}.traffic_incidents_table"
            cutoff = 2024-01-01
            to_database = true
        """,
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path / "run.toml")


@pytest.fixture
def settings(settings_file):
    return RunSettings.from_toml(settings_file)


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.warehouse, settings.table)


def test_run_command_writes_all_reports_and_is_idempotent(
    spark, settings_file, warehouse, capsys
):
    assert main(["run", settings_file]) == 0
    assert main(["run", settings_file]) == 0
    assert capsys.readouterr().out.count("rows_written=6") == 2
    assert {
        name: values(warehouse.reports.read(name), "*") for name in REPORTS
    } == EXPECTED_REPORTS
    assert values(warehouse.reports.read("age_sex_injury", ["F"]), "age") == [-5]
    assert values(warehouse.crashes.files().filter("status != 'ok'"), "file_name") == [
        "crashes_11.json"
    ]
    assert values(read_from_database(Database(spark)), "*") == values(
        warehouse.incidents.read(), "*"
    )


def test_run_resumes_after_interruption(spark, settings, warehouse, failing_commit):
    with pytest.raises(RunStopped):
        run_all(spark, replace(settings, instalments=2), stop_after=1)
    assert (warehouse.crashes.rows().count(), warehouse.people.rows().count()) == (3, 2)

    with failing_commit("people"):
        run_all(spark, settings)
    assert (warehouse.crashes.rows().count(), warehouse.people.rows().count()) == (5, 2)
    assert (
        warehouse.incidents.folder.latest().number
        == warehouse.reports.folder.latest().number
        == 0
    )

    assert load_incidents(spark, settings).rows_written == 6
    assert values(warehouse.incidents.read(), "crash_record_id") == list("AAABCE")
    assert values(warehouse.people.files(), "file_name") == [
        "people_10.csv",
        "people_13.csv",
    ]


def test_empty_load_writes_no_reports(spark, settings, warehouse, tmp_path):
    truncated_file_settings = replace(
        settings, crash_exports=str(tmp_path / "crashes_11.json")
    )
    assert not run_all(spark, truncated_file_settings).succeeded
    assert warehouse.reports.folder.latest().number == 0
