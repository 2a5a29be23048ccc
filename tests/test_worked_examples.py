"""Small tables whose results were worked out by hand, so that a misreading shared with the SQL would show."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from crashline.analysis import queries as analysis
from crashline.plans.queries import crash_version_history, lookup_by_crash_id
from crashline.quality import queries as quality
from crashline.reports.queries import age_axis_by_sex
from crashline.spatial import queries as spatial
from crashline.steps.queries import agg_pivot_sum
from tests.comparing import assert_same_rows
from tests.samples import (
    make_crash,
    crash_delivery,
    make_export,
    make_json_body,
    person,
    make_person_feed_row,
    write_tables,
)

MAY_6 = datetime(2024, 5, 6, 17, 30)
CUTOFF = datetime(2024, 1, 1)
BEFORE_CUTOFF = datetime(2023, 12, 31, 23, 59, 59)


@pytest.fixture
def run(spark, tmp_path):
    """A query's result on the given tables. Crashes without a row_id are numbered."""

    def result(query, crashes=(), people=(), **tables):
        numbered = [
            row | {"row_id": row["row_id"] or f"r{number}"}
            for number, row in enumerate(crashes)
        ]
        folder = write_tables(
            tmp_path / query.__name__,
            crash_events=numbered,
            crash_people=list(people),
            **tables,
        )
        return query(spark, folder)

    return result


def check(result, *expected: tuple) -> None:
    assert_same_rows(result.collect(), expected)


def make_crashes(names: str, *rows: tuple) -> list[dict]:
    return [
        make_crash(None, **dict(zip(names.split(), row, strict=True))) for row in rows
    ]


def make_people(names: str, *rows: tuple) -> list[dict]:
    """Each row begins with the crash id."""
    return [
        person(row[0], **dict(zip(names.split(), row[1:], strict=True))) for row in rows
    ]


def make_crashes_in_cells(counts: dict[tuple[int, int], int]) -> list[dict]:
    points = [
        (str((y + 0.5) / 500), str((x + 0.5) / 500))
        for (y, x), count in counts.items()
        for _ in range(count)
    ]
    return make_crashes("latitude longitude", *points, ("0", "0"))


def test_landing_sizes_and_extremes(run):
    dates = [
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00",
        "2025-03-01",
        "unknown",
        "unknown",
        "2024-01-01",
        "",
        None,
    ]
    crashes = make_crashes("crash_date", *zip(dates))
    people = [
        person("B", CUTOFF),
        person(None, CUTOFF),
        person("A", BEFORE_CUTOFF),
        person("A", None),
    ]
    people += [person("C"), *[person("C", age="9")] * 2]
    check(
        run(quality.profile_landing, crashes, people),
        ("crash_events", 8, 5, "2024-01-01T00:00:00", "unknown"),
        ("crash_people", 7, 5, "2024-01-01T00:00:00", "2024-05-06T17:30:00"),
    )
    check(
        run(quality.oldest_newest_crash, crashes).select("extreme", "row_id"),
        ("oldest", "r0"),
        ("newest", "r3"),
    )
    extremes = run(quality.oldest_newest_person, people=people).select(
        "extreme", "crash_record_id", "age"
    )
    check(extremes, ("oldest", "B", None), ("newest", "C", "9"))


def test_column_profiles_repeats_and_spellings(run):
    people = make_people(
        "sex",
        *(("A", sex) for sex in [None, None, "", "m", "m", "M", "M", " M", "🚗🚗🚗"]),
    )
    profiles = run(quality.profile_columns, people=people)
    assert profiles.count() == 68
    check(
        profiles.filter("column_name IN ('sex', 'age', 'guid')"),
        ("crash_people", "sex", 2, 1, 4, 3, "M", 2),
        ("crash_people", "age", 9, 0, 0, None, None, 0),
        ("crash_events", "guid", 0, 0, 0, None, None, 0),
    )
    check(
        run(quality.repeated_people_rows, people=people).select("sex", "copies"),
        (None, 2),
        ("m", 2),
        ("M", 2),
    )
    check(
        run(quality.category_spelling_variants, people=people),
        ("sex", "m", 2, "M", 2),
        ("sex", " M", 1, "M", 2),
    )


def test_file_audits(run):
    bodies = [
        make_json_body(["a"], ["a"] * 57, make_crash(None)),
        make_json_body(make_crash("a"), ["b"]),
    ]
    bodies += ['{"data": [["c"], []]}', "[]", ""]
    check(
        run(
            quality.audit_crash_files,
            crash_files=[make_export(*file) for file in enumerate(bodies)],
        ),
        (0, "ok", 3, 1, 1, 2),
        (1, "ok", 2, 1, 0, 1),
        (2, "bad_row", 0, 0, 0, 0),
        (3, "no_data", 0, 0, 0, 0),
        (4, "invalid_json", 0, 0, 0, 0),
    )
    bodies = [
        "AGE,sex,SEAT\n1\n\n2,M",
        "CRASH_DATE\n1/2/2024 3:04:05 PM,x\nnever\n",
        "AGE,sex,SEAT\n1\n\n2,M",
    ]
    audit = run(
        quality.audit_people_files,
        people_files=[make_export(*file) for file in enumerate(bodies)],
    )
    check(
        audit.withColumn("missing_columns", audit.missing_columns.substr(1, 15)),
        (0, True, 2, 0, 0, "AIRBAG_DEPLOYED", "SEAT,sex", None),
        (1, False, 2, 1, 1, "AGE,AIRBAG_DEPL", "", None),
        (2, True, 2, 0, 0, "AIRBAG_DEPLOYED", "SEAT,sex", 0),
    )


def test_skipped_duplicates_and_version_history(run):
    versions = [
        ("a", "5", "FOG"),
        ("a", "30", "FOG"),
        ("a", "9", "RAIN"),
        ("b", "x", None),
        ("b", "x", ""),
    ]
    rows = [
        make_crash(row_id, updated_at=time, weather_condition=weather)
        for row_id, time, weather in versions
    ]
    tables = {
        "crashes": rows[:1],
        "crash_feed": [crash_delivery(*entry) for entry in enumerate(rows)],
    }
    check(
        run(quality.skipped_duplicate_report, **tables),
        (0, "a", None, 0, ""),
        (1, "a", None, 1, "updated_at"),
        (2, "a", None, 2, "updated_at,weather_condition"),
        (4, "b", 3, 1, "weather_condition"),
    )
    check(
        run(crash_version_history, **tables).drop(
            "prim_contributory_cause", "most_severe_injury"
        ),
        ("a", 1, "FOG", 5, 9, False),
        ("a", 2, "RAIN", 9, 30, False),
        ("a", 3, "FOG", 30, None, True),
        ("b", 1, None, None, None, False),
        ("b", 2, "", None, None, True),
    )


def test_fill_value_audit(run):
    hours = [None, "", "n/a", "1d", "-1", "-1.5", "-0.5"]
    crashes = [
        *make_crashes("crash_hour", *zip(hours)),
        make_crash("old", crash_date="2023-01-01"),
        make_crash("odd", None, "x"),
    ]
    people = make_people("sex", ("A", "No Data"), ("A", " "), ("A", ""))
    audit = run(quality.fill_value_audit, crashes, people)
    assert audit.count() == 16
    check(
        audit.filter("column_name IN ('crash_date', 'crash_hour', 'sex')"),
        ("crash_events", "crash_date", 8, 0, 0, 1, 0),
        ("crash_events", "crash_hour", 8, 2, 1, 2, 2),
        ("crash_people", "sex", 3, 0, 1, 0, 1),
    )


def test_join_coverage_and_lookup(run):
    crashes = [
        *make_crashes("crash_record_id", *zip(["A", "A", "", "B", "C", None])),
        make_crash("old", "D", "2023-01-01"),
    ]
    people = [
        *map(person, ["A", "", "D", "D", "a", None]),
        person("A", BEFORE_CUTOFF),
        person("B", None),
    ]
    check(
        run(quality.join_coverage, crashes, people),
        ("crash_events", "cut_off", 1, 1),
        ("crash_events", "null_id", 1, 0),
        ("crash_events", "matched", 3, 2),
        ("crash_events", "partner_cut_off", 1, 1),
        ("crash_events", "no_partner", 1, 1),
        ("crash_people", "cut_off", 2, 2),
        ("crash_people", "null_id", 1, 0),
        ("crash_people", "matched", 2, 2),
        ("crash_people", "partner_cut_off", 2, 1),
        ("crash_people", "no_partner", 1, 1),
    )
    requests = [
        make_person_feed_row(*row) for row in enumerate(["A", "A", "B", "Z", "", None])
    ]
    check(
        run(lookup_by_crash_id, crashes, people, people_feed=requests),
        ("A", 2, "r0", 2, BEFORE_CUTOFF, MAY_6),
        ("B", 1, "r3", 1, None, None),
        ("Z", 0, None, 0, None, None),
    )


def test_implausible_crashes(run):
    # 6 May 2024 was a Monday.
    fine = {
        "crash_hour": "17.9",
        "crash_day_of_week": "2",
        "crash_month": "5",
        "latitude": "38",
        "longitude": "-46",
    }
    faults = {
        "bad_date": {"crash_date": "2024-02-30"},
        "not_located": {"latitude": "85"},
        "hour_range": {"crash_hour": "24"},
        "hour_mismatch": {"crash_date": "2024-05-06"},
        "weekday_mismatch": {"crash_day_of_week": "1"},
        "month_mismatch": {"crash_month": "6"},
        "notified_early": {"date_police_notified": "2024-05-06 17:29:59"},
    }
    crashes = [
        make_crash("fine", **fine),
        *(make_crash(rule, **fine | fault) for rule, fault in faults.items()),
    ]
    check(
        run(quality.flag_implausible_crashes, crashes),
        *zip(faults, faults, strict=True),
    )


def test_reported_injuries_against_listed_people(run):
    names = "crash_record_id injuries_total injuries_fatal"
    crashes = make_crashes(
        names, ("A", "2.0", "1"), ("A", "many", "0"), ("B", "1", None), (None, "9", "9")
    )
    people = make_people(
        "injury_classification", ("A", "MINOR"), ("A", "FATAL"), ("A", "minor")
    )
    result = run(quality.reconcile_injury_totals, crashes, people)
    check(result, ("r1", "A", 3, None, 2, 0.0, 1), ("r2", "B", 0, 1.0, 0, None, 0))


def test_category_drift(run):
    months = {
        "01": ["CLEAR", "RAIN"],
        "02": ["CLEAR", "CLEAR", "CLEAR", ""],
        "04": ["FOG"],
    }
    rows = [
        (f"2024-{month}-09", weather)
        for month, weathers in months.items()
        for weather in weathers
    ]
    drift = run(
        quality.category_drift_by_month,
        make_crashes("crash_date weather_condition", *rows),
    )
    check(
        drift.filter("column_name = 'weather_condition'").drop("column_name"),
        (date(2024, 1, 1), 2, None, None),
        (date(2024, 2, 1), 4, (0.25 + 0.5 + 0.25) / 2, 1),
        (date(2024, 4, 1), 1, None, None),
    )


def test_outcomes_by_crash_and_by_hour(run):
    crashes = [
        make_crash("1", "A", crash_hour="17"),
        make_crash("2", "A", "unknown"),
        make_crash("3", "B", crash_hour="17"),
    ]
    crashes.append(make_crash("4", None, crash_hour="17"))
    people = make_people(
        "injury_classification age",
        ("A", "FATAL", "-5"),
        ("A", "MINOR", "0"),
        ("A", "serious", "70"),
    )
    check(
        run(analysis.crash_outcome_summary, crashes, people),
        ("A", 2, MAY_6, 3, 2, 1, "FATAL", 0.0, 70.0),
        ("B", 1, MAY_6, 0, 0, 0, None, None, None),
    )
    check(
        run(analysis.hourly_crash_outcomes, crashes, people),
        (2, 17, 3, 1, 1, 1 / 3),
        (None, -1, 1, 1, 1, 1.0),
    )


def test_environment_subtotals(run):
    crashes = make_crashes(
        "crash_record_id weather_condition", ("A", "FOG"), ("A", "RAIN"), ("B", "RAIN")
    )
    people = make_people("injury_classification", ("A", "NONE"), ("A", "NONE"))
    by_weather_and_injury = [
        *((0, "FOG", "NONE", 2, 1), (0, "RAIN", "NONE", 2, 1), (0, "RAIN", None, 1, 1)),
        *((1, "FOG", None, 2, 1), (1, "RAIN", None, 3, 2)),
        *((4, None, "NONE", 4, 1), (4, None, None, 1, 1), (5, None, None, 5, 2)),
    ]
    expected = [
        (level + more, weather, lighting, *rest)
        for level, weather, *rest in by_weather_and_injury
        for more, lighting in ((0, "No Data"), (2, None))
    ]
    check(run(analysis.environment_subtotals, crashes, people), *expected)


def test_injury_rates_and_axes_by_age(run):
    rows = [
        ("10", "M", "NONE"),
        ("19.5", "M", "MINOR"),
        ("140", "F", "FATAL"),
        ("9", "M", "NONE"),
        ("9.0", "M", ""),
    ]
    people = make_people(
        "age sex injury_classification",
        *(("A", *row) for row in [*rows, ("-5", "F", "NONE")]),
    )
    z2 = 1.96**2
    half_width = 1.96 * sqrt(0.5 * 0.5 / 2 + z2 / 16) / (1 + z2 / 2)
    check(
        run(analysis.injury_rate_by_age_band, [make_crash("1", "A")], people),
        (0, "M", 1, 0, 0.0, 0.0, z2 / (1 + z2)),
        (10, "M", 2, 1, 0.5, 0.5 - half_width, 0.5 + half_width),
        (80, "F", 1, 1, 1.0, 1 / (1 + z2), 1.0),
    )
    axes = run(
        age_axis_by_sex,
        [make_crash("1", "A")],
        [*people, person("A", sex="M"), person("A", sex="X", age="3")],
    )
    check(
        axes,
        ("M", 9.0, 1),
        ("M", 10.0, 2),
        ("M", 19.5, 3),
        ("F", -5.0, 1),
        ("F", 140.0, 2),
    )


def test_relative_risk_of_equipment(run):
    rows = [
        ("NO", "NONE", "FATAL"),
        ("NO", "NONE", "MINOR"),
        ("NO", "BELT", "SERIOUS"),
        *[("NO", "BELT", "NONE")] * 3,
    ]
    rows += [("SIDE", "BELT", "FATAL"), ("", "NONE", "NONE"), ("NO", "BELT", "")]
    people = make_people(
        "airbag_deployed safety_equipment injury_classification",
        *(("A", *row) for row in rows),
    )
    check(
        run(analysis.safety_equipment_relative_risk, [make_crash("1", "A")], people),
        ("NO", "NONE", 2, 1, 0.5, 1.0),
        ("NO", "BELT", 4, 1, 0.25, 0.5),
        ("SIDE", "BELT", 1, 1, 1.0, None),
        ("No Data", "NONE", 1, 0, 0.0, None),
    )


def test_odds_associations_and_combinations_of_phone_use(run):
    crashes = make_crashes(
        "crash_record_id weather_condition", ("A", "FOG"), ("B", "RAIN")
    )
    cells = [("Y", "MINOR"), ("Y", "NONE"), ("N", "MINOR"), ("N", "NONE")]
    sizes = {"A": (2, 1, 1, 1), "B": (1, 1, 0, 3)}
    rows = [
        (name, *cell)
        for name in sizes
        for cell, size in zip(cells, sizes[name], strict=True)
        for _ in range(size)
    ]
    people = make_people("cell_phone_use injury_classification", *rows)
    check(
        run(analysis.phone_use_adjusted_odds, crashes, people),
        (3, 2, 1, 4, 6.0, (2 / 5 + 3 / 5) / (1 / 5)),
    )

    # Both tables have the rows 3, 2 and 1, 4.
    chi_square = 10 * (3 * 4 - 2 * 1) ** 2 / (5 * 5 * 4 * 6)
    associations = run(analysis.factor_injury_association, crashes, people)
    check(
        associations.filter("cases > 0 OR factor = 'sex'"),
        ("cell_phone_use", 10, chi_square, 1, sqrt(chi_square / 10)),
        ("weather_condition", 10, chi_square, 1, sqrt(chi_square / 10)),
        ("sex", 0, None, None, None),
    )
    combinations = run(analysis.injury_factor_combinations, crashes, people)
    check(
        combinations.select(
            "weather_condition", "cell_phone_use", "factors", "cases", "injured", "lift"
        ),
        *(("FOG", None, 1, 5, 3, 1.5), ("RAIN", None, 1, 5, 1, 0.5)),
        *((None, "Y", 1, 5, 3, 1.5), (None, "N", 1, 5, 1, 0.5)),
        *(
            ("FOG", "Y", 2, 3, 2, 5 / 3),
            ("FOG", "N", 2, 2, 1, 1.25),
            ("RAIN", "Y", 2, 2, 1, 1.25),
        ),
    )


def test_daily_trend(run):
    days = [date(2023, 1, 1)] * 28 + [date(2023, 1, 29)] * 14 + [date(2023, 1, 30)] * 14
    trend = run(
        analysis.daily_crash_trend,
        make_crashes("crash_date", *zip(map(str, [*days, "unknown"]))),
    )
    assert trend.count() == 30
    # The limit is 1 + 3 * sqrt(27) = 16.6 on the 29th, and 0.5 + 3 * sqrt(6.75) = 8.3 on the 30th.
    check(
        trend.filter("day(crash_day) IN (6, 7, 28, 29, 30)"),
        (date(2023, 1, 6), 0, None, None, None),
        (date(2023, 1, 7), 0, 4.0, None, None),
        (date(2023, 1, 28), 0, 0.0, None, None),
        (date(2023, 1, 29), 14, 2.0, 1.0, False),
        (date(2023, 1, 30), 14, 4.0, 0.5, True),
    )


def test_causes_year_over_year(run):
    months = ["2023-03"] * 2 + ["2023-12", "2024-01"] + ["2024-03"] * 3
    check(
        run(
            analysis.cause_year_over_year,
            make_crashes("crash_date", *((f"{month}-09",) for month in months)),
        ),
        (date(2023, 3, 1), "No Data", 2, 2, 0, None),
        (date(2023, 12, 1), "No Data", 1, 3, 0, None),
        (date(2024, 1, 1), "No Data", 1, 1, 0, None),
        (date(2024, 3, 1), "No Data", 3, 4, 2, 0.5),
    )


def test_notification_delays(run):
    seconds = [-0.5, 0, 10, 20, 30, 40.9, 50, 50, 70, 80, 9000]
    crashes = make_crashes(
        "date_police_notified",
        *((str(MAY_6 + timedelta(seconds=delay)),) for delay in seconds),
    )
    check(
        run(analysis.notification_delay_percentiles, crashes),
        (2024, "No Data", 10, 40, 80, 9000, 9000),
    )


def test_top_causes_keep_ties(run):
    rows = [*(("1", cause) for cause in "AAABBCCDDE"), ("", "")]
    crashes = make_crashes("beat_of_occurrence prim_contributory_cause", *rows)
    seconds = (("1", cause, 2, 0.2, 2) for cause in "BCD")
    check(
        run(analysis.top_causes_by_beat, crashes),
        ("1", "A", 3, 0.3, 1),
        *seconds,
        ("No Data", "No Data", 1, 1.0, 1),
    )


def test_the_wide_table_has_a_column_for_every_spelling(run):
    rows = [("NONE", "ILL"), ("NONE", "ILL"), ("NONE", "ill"), ("", "a.b`c"), ("", "")]
    people = make_people(
        "driver_action physical_condition", *(("A", *row) for row in rows)
    )
    wide = run(agg_pivot_sum, [make_crash("1", "A"), make_crash("2", "nobody")], people)
    assert wide.columns == ["driver_action", "ILL", "No Data", "a.b`c", "ill_1"]
    check(wide, ("NONE", 2, 0, 0, 1), ("No Data", 0, 1, 1, 0))


def test_map_tiles(run):
    # A tile at zoom 16 spans 0.0055 degrees, so these points just north of the equator part only there.
    points = [
        ("A", "0.001", "0.001"),
        ("B", "0.001", "0.006"),
        (None, "0.001", "0.006"),
        ("C", "0", "0.001"),
    ]
    tiles = run(
        spatial.map_tile_counts,
        make_crashes("crash_record_id latitude longitude", *points),
        [person("A")] * 3,
    )
    shared = (
        (zoom, 2 ** (zoom - 1), 2 ** (zoom - 1) - 1, 5, 2) for zoom in range(8, 16)
    )
    check(tiles, *shared, (16, 32768, 32767, 3, 1), (16, 32769, 32767, 2, 1))


def test_hotspot_scores_and_zones(run):
    # The counts have a mean of 2 and a standard deviation of 1.
    crashes = make_crashes_in_cells(
        {(10, 11): 3, (11, 10): 3, (12, 10): 1, (20, 20): 1}
    )
    check(
        run(spatial.hotspot_scores, crashes),
        (10, 11, 3, 2, 6, 2 / sqrt(4 / 3)),
        (11, 10, 3, 3, 7, 1.0),
        (12, 10, 1, 2, 4, 0.0),
        (20, 20, 1, 1, 1, -1.0),
    )
    zones = run(spatial.hotspot_zones, crashes + make_crashes_in_cells({(13, 10): 4}))
    check(
        zones,
        (10, 11, 3, 10, 11, 2, 6),
        (11, 10, 3, 10, 11, 2, 6),
        (13, 10, 4, 13, 10, 1, 4),
    )


def test_worst_street_stretches(run):
    rows = [
        ("1", ""),
        ("100", "FATAL"),
        ("599", "fatal"),
        ("0599", "SERIOUS"),
        ("600", "FATAL"),
        ("12B", "FATAL"),
    ]
    crashes = make_crashes(
        "street_name street_no most_severe_injury",
        *(("ELM", *row) for row in rows),
        ("", "1", ""),
    )
    check(run(spatial.worst_street_stretches, crashes), ("ELM", 100, 599, 3, 2, 5))


def test_missing_coordinates_come_from_the_block(run):
    rows = [
        ("150", None, "5"),
        ("200", "0", "0"),
        ("100", "1", "40"),
        ("199", "2", "10"),
        ("101", "4", "10"),
    ]
    rows += [("102", "9", "20"), ("99", "50", "50")]
    crashes = make_crashes(
        "street_name street_no latitude longitude", *(("ELM", *row) for row in rows)
    )
    check(
        run(spatial.fill_missing_coordinates, crashes),
        ("r0", 4, 3.0, 15.0),
        ("r1", 0, None, None),
    )
