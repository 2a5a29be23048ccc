from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from crashline.plans.cleaning import (
    build_incidents,
    clean_crashes,
    build_incidents_for_write,
    read_incidents,
)
from crashline.plans.incidents import (
    IncidentsTable,
    join_bucketed,
    build_incidents_from_landing,
)
from crashline.plans.layout import summarise_ids
from crashline.plans.monthly import MonthlyIncidents
from crashline.quality.cleaning_audits import validate_schema
from crashline.reports import standard
from crashline.schemas import CLEAN_PEOPLE, INCIDENTS
from crashline.session import ROWS_PER_TASK
from crashline.sources.tables import read_landing_tables
from tests.comparing import (
    assert_same_rows,
    physical_plan,
    rows_read,
    rows_scanned,
    shuffle_subplans,
)
from tests.samples import (
    make_crash,
    crash_delivery,
    make_df,
    person,
    make_person_feed_row,
    table,
    values,
    write_tables,
)


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, set_option
):
    set_option("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(
        read_incidents(spark, sample_dir).groupBy("crash_hour").count()
    )
    assert plan.count("GreaterThanOrEqual(crash_date,2024-01-01T00:00") == 2
    assert "struct<crash_record_id:string,crash_date:string,crash_hour:string>" in plan
    assert "struct<crash_record_id:string,crash_date:timestamp_ntz>" in plan


def test_incidents_write_uses_sort_merge_join(spark, sample_dir):
    assert "SortMergeJoin" in physical_plan(
        build_incidents_for_write(*read_landing_tables(spark, sample_dir))
    )


def test_rebuild_overwrites_table_and_empty_load_reports_failure(
    spark, warehouse, caplog
):
    crashes = table(
        spark,
        "crash_events",
        make_crash("1", "A"),
        make_crash("2", "A"),
        make_crash("3", None),
    )
    people = table(
        spark,
        "crash_people",
        person("A", age="5"),
        person("A", age="5"),
        person(None),
        person("a"),
    )
    incidents = warehouse.incidents
    for _ in range(2):
        result = incidents.rebuild(crashes, people)
        assert (result.rows_written, result.succeeded) == (5, True)
        assert values(spark.table(incidents.name), "crash_record_id", "age") == [
            ("A", 5)
        ] * 4 + [(None, None)]

    result = incidents.rebuild(crashes, people, cutoff=date(2030, 1, 1))
    assert (result.rows_written, result.succeeded) == (0, False)
    assert incidents.read().schema == INCIDENTS
    assert standard.geo_points(incidents.read()).isEmpty()
    assert "no incidents to put on the map" in caplog.text


def test_sql_has_read_only_access_to_table(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.incidents.read()
    warehouse.incidents.rebuild(
        table(spark, "crash_events", make_crash("1", "A")), table(spark, "crash_people")
    )
    spark.sql(f"DROP TABLE {warehouse.incidents.name}")
    incidents = IncidentsTable(
        spark, warehouse.incidents.folder.root.location, warehouse.incidents.name
    )
    statement = "WITH ids AS (SELECT crash_record_id FROM traffic_incidents_table) SELECT '{' || max(*) FROM ids;"
    assert incidents.query(statement).first()[0] == "{A"
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        incidents.query(f"DROP TABLE {incidents.name}")


def test_sql_accepts_quoted_identifiers_with_ansi_mode_disabled(
    spark, warehouse, awkward_dir, set_option
):
    set_option("spark.sql.ansi.enabled", "false")
    incidents = warehouse.incidents
    incidents.rebuild(*read_landing_tables(spark, awkward_dir))
    statement = """SELECT "AGE", "SEX", "INJURY_CLASSIFICATION", count(*) FROM traffic_incidents_table
        WHERE "SEX" IN ('M', 'F') AND "AGE" != -1 GROUP BY ALL; -- as in the report"""
    report = standard.age_sex_injury(incidents.read()).drop("age_label", "sort_pos")
    assert_same_rows(incidents.query(statement).collect(), report.collect())
    with pytest.raises(ValueError, match="one query"):
        incidents.query("SELECT 1; SELECT 2")


def test_run_script_splits_outside_quotes_and_comments_and_stores_all_results(
    spark, warehouse, tmp_path
):
    warehouse.incidents.rebuild(
        table(spark, "crash_events", make_crash("1", "A")), table(spark, "crash_people")
    )
    script = r"""/* it's; /* nested; */ */ SELECT 'a;''--\' AS "x;""y", 1 AS n, 2 AS N, NULL AS nothing;;
        SELECT "SEX" -- don't; stop
        FROM traffic_incidents_table WHERE false; -- the end;"""
    results = warehouse.incidents.run_script(script, tmp_path)
    assert results.read(1).first().asDict() == {
        'x;"y': "a;'--\\",
        "n": 1,
        "N_1": 2,
        "nothing": None,
    }
    assert results.read(2).columns == ["SEX"] and results.read(2).isEmpty()


def test_join_and_lookup_do_not_shuffle_bucketed_tables(
    spark, warehouse, tmp_path, as_if_large
):
    ids = [f"c{i}" for i in range(30)]
    years = (2023, 2024)
    crashes = [
        make_crash(f"{key}-{year}", key, f"{year}-06-01")
        for key in [*ids, "hot", None]
        for year in years
    ]
    people = [
        person(key, datetime(year, 6, 1))
        for key in [*ids[5:], *["hot"] * 100, None]
        for year in years
    ]
    data_dir = write_tables(tmp_path, crash_events=crashes, crash_people=people)
    crashes_df, people_df = read_landing_tables(spark, data_dir)
    warehouse.crashes.seed(crashes_df)
    warehouse.people.seed(people_df)
    warehouse.people.land_feed(
        table(
            spark,
            "people_feed",
            make_person_feed_row(1, "c0"),
            make_person_feed_row(2, "c9"),
        )
    )
    layouts = warehouse.crashes.by_crash_id(), warehouse.people.by_crash_id()

    bucketed_df, remaining_df = join_bucketed(*layouts)
    lookup_df = summarise_ids(
        make_df(spark, [("c9",), ("hot",)], "crash_record_id string"), *layouts
    )
    for df in (bucketed_df, lookup_df):
        assert physical_plan(df).count("Bucketed: true") == 2
        assert not any("Bucketed: true" in shuffle for shuffle in shuffle_subplans(df))
    assert values(lookup_df, "crash_record_id", "crash_rows", "people_rows") == [
        ("c9", 2, 3),
        ("hot", 2, 200),
    ]
    assert set(values(remaining_df, "crash_record_id")) == {"c0", "c9", "hot", None}
    expected = build_incidents(warehouse.crashes.rows(), warehouse.people.rows())
    assert_same_rows(bucketed_df.union(remaining_df).collect(), expected.collect())

    hot_key_df = warehouse.people.rows().filter(
        "crash_record_id = 'hot' AND year(crash_date) = 2024"
    )
    assert hot_key_df.selectExpr("input_file_name()").distinct().count() > 1
    assert rows_scanned(clean_crashes(warehouse.crashes.rows())) == len(crashes) // 2


def test_unbucketed_people_do_not_trigger_rescan_of_bucketed_rows(
    spark, warehouse, as_if_large, set_option
):
    set_option(ROWS_PER_TASK, 50)
    crashes = warehouse.crashes
    people = warehouse.people
    crashes.seed(
        table(
            spark,
            "crash_events",
            make_crash("r"),
            *(make_crash(f"r{i}", f"c{i}") for i in range(10)),
        )
    )
    seed_count = people.seed(
        table(spark, "crash_people", *(person(f"c{i}") for i in range(1000)))
    )
    people.land_feed(table(spark, "people_feed", make_person_feed_row(1, "c1")))
    assert (
        seed_count
        <= rows_read(
            spark, lambda: build_incidents_from_landing(crashes, people).collect()
        )
        < 1.5 * seed_count
    )


def test_all_combinations_of_bucketed_unbucketed_duplicate_and_null_ids_match_plain_join(
    spark, warehouse, as_if_large
):
    crashes = warehouse.crashes
    people = warehouse.people
    ids = [
        2 * [None, "", *(f"c{i}" for i in range(16) if i >> bit & 1)]
        for bit in range(4)
    ]
    crashes.seed(
        table(
            spark,
            "crash_events",
            *(make_crash(f"r{i}", key) for i, key in enumerate(ids[0])),
        )
    )
    people.seed(table(spark, "crash_people", *map(person, ids[1])))
    deliveries = (
        crash_delivery(i, make_crash(f"new{i}", key)) for i, key in enumerate(ids[2])
    )
    crashes.land_feed(table(spark, "crash_feed", *deliveries))
    people.land_feed(
        table(
            spark,
            "people_feed",
            *(make_person_feed_row(*row, sex="F") for row in enumerate(ids[3])),
        )
    )
    expected = build_incidents(crashes.rows(), people.rows())
    assert_same_rows(
        build_incidents_from_landing(crashes, people).collect(), expected.collect()
    )


def test_amendment_rewrites_only_affected_months_and_scans_each_table_once(
    spark, warehouse, monkeypatch
):
    crashes = warehouse.crashes
    people = warehouse.people
    incidents = warehouse.incidents
    crash_specs = {
        "1": ("A", 1),
        "2": ("B", 2),
        "3": ("A", 3),
        "4": (None, 4),
        "5": (None, 4),
        "6": ("C", 1),
    }
    rows = (
        make_crash(row_id, crash_id, f"2024-0{month}-09")
        for row_id, (crash_id, month) in crash_specs.items()
    )
    crashes.seed(table(spark, "crash_events", *rows))
    people.seed(
        table(spark, "crash_people", person("A"), person("A"), person("B"), person("C"))
    )
    incidents.refresh(crashes, people)
    before = incidents.folder.latest().datasets

    amendments = make_crash("1", "B", "2024-05-09"), make_crash("4", None, "2023-01-01")
    crashes.merge_amendments(
        table(
            spark,
            "crash_feed",
            *(crash_delivery(*entry) for entry in enumerate(amendments)),
        )
    )
    inputs_per_write = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        inputs_per_write.append(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    incidents.refresh(crashes, people)
    assert_same_rows(
        incidents.read().collect(),
        build_incidents(crashes.rows(), people.rows()).collect(),
    )
    after = incidents.folder.latest().datasets
    assert {part for part in before if before[part] == after.get(part)} == {
        "matched_2024-02",
        "matched_2024-03",
    }
    for landing_table in (crashes, people):
        assert (
            sum(
                landing_table.by_crash_id().settled.inputFiles()[0] in files
                for files in inputs_per_write
            )
            == 1
        )


def test_refresh_writes_only_changed_rows(spark, warehouse, failing_commit):
    crashes = warehouse.crashes
    people = warehouse.people
    incidents = warehouse.incidents

    def assert_up_to_date(cutoff=date(2024, 1, 1)):
        assert_same_rows(
            incidents.read().collect(),
            build_incidents(crashes.rows(), people.rows(), cutoff).collect(),
        )

    crashes.seed(
        table(
            spark,
            "crash_events",
            make_crash("1", "busy"),
            make_crash("2", "waits"),
            make_crash("3", "alone"),
        )
    )
    people.seed(table(spark, "crash_people", *[person("busy")] * 50, person("early")))
    assert incidents.refresh(crashes, people).rows_written == 52

    crashes.land_feed(
        table(spark, "crash_feed", crash_delivery(1, make_crash("4", "early")))
    )
    feed_rows = [
        make_person_feed_row(1, "busy"),
        make_person_feed_row(2, "waits"),
        make_person_feed_row(3, "early"),
    ]
    people.land_feed(table(spark, "people_feed", *feed_rows))
    people.compact()
    with failing_commit("incidents"):
        incidents.refresh(crashes, people)
    assert incidents.read().count() == 52

    assert incidents.refresh(crashes, people).rows_written == 5
    assert incidents.refresh(crashes, people).rows_written == 0
    assert_up_to_date()

    crashes.merge_amendments(
        table(
            spark,
            "crash_feed",
            crash_delivery(2, make_crash("1", "moved", "2025-06-01T00:00:00")),
        )
    )
    incidents.refresh(crashes, people)
    assert_up_to_date()
    incidents.refresh(crashes, people, date(2025, 1, 1))
    assert_up_to_date(date(2025, 1, 1))


def test_backfill_overwrites_only_changed_months(spark, tmp_path):
    dates = {
        "old": "2023-06-01T00:00:00",
        "new year": "2024-01-01T00:10:00",
        "quiet": "2024-05-01",
        "odd": "unknown",
    }
    crashes = table(
        spark,
        "crash_events",
        *(make_crash(key, key, crash_date) for key, crash_date in dates.items()),
    )
    people = table(
        spark,
        "crash_people",
        *[person("new year", datetime(2023, 12, 31))] * 2,
        person("quiet"),
    )
    monthly_table = MonthlyIncidents(spark, tmp_path)
    monthly_table.publish(crashes, people)
    before = monthly_table.folder.latest().datasets

    assert values(monthly_table.backfill(crashes, people, date(2023, 1, 1)), "*") == [
        (date(2023, 6, 1), 0, 1, 0, 0),
        (date(2024, 1, 1), 1, 2, 0, 2),
        (date(2024, 5, 1), 1, 1, 1, 1),
        (None, 1, 1, 0, 0),
    ]
    after = monthly_table.folder.latest()
    assert {
        month for month in after.datasets if after.datasets[month] == before.get(month)
    } == {"2024-05", "undated"}
    assert values(monthly_table.read("2023-06"), "crash_record_id") == ["old"]

    monthly_table.backfill(crashes, people, date(2023, 1, 1))
    assert monthly_table.folder.latest().number == after.number


def test_validation_reports_wrong_types_missing_columns_and_null_keys(spark):
    df = make_df(
        spark, [(None, "34", None)], "crash_record_id string, age string, sex string"
    )
    passed = dict(
        validate_schema(df, CLEAN_PEOPLE, "people")
        .select("column_name", "passed")
        .collect()
    )
    assert [name for name in passed if passed[name]] == ["sex"]
    assert list(passed) == CLEAN_PEOPLE.names
