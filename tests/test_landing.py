import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from crashline.plans.landing import LandingResult
from crashline.plans.run import Warehouse
from crashline.sources.exports import read_exports
from crashline.sources.tables import read_crashes, table_path
from tests.comparing import assert_same_rows, physical_plan
from tests.samples import (
    make_crash,
    crash_delivery,
    make_csv_body,
    make_export,
    make_json_body,
    person,
    make_person_feed_row,
    to_positional_entry,
    table,
    values,
)


def test_crash_files_are_deduplicated_by_id_keeping_first_record(spark, warehouse):
    files = table(
        spark,
        "crash_files",
        make_export(
            30,
            make_json_body(
                make_crash("a", "last file"), make_crash(None, "second null"), ["short"]
            ),
        ),
        make_export(
            20,
            make_json_body(
                make_crash("a", "kept"),
                make_crash("a", "same file"),
                make_crash(None, "first null"),
            ),
        ),
        make_export(10, make_json_body(make_crash("a", "bad file"), [])),
        make_export(40, "{"),
    )
    crashes = warehouse.crashes
    assert crashes.land_files(files) == LandingResult(
        deliveries=4, rows=3, skipped=3, rejected=2
    )
    assert crashes.land_files(files) == LandingResult(deliveries=0, rows=0)
    assert values(crashes.rows(), "row_id", "crash_record_id") == [
        ("a", "kept"),
        ("short", None),
        (None, "first null"),
    ]
    assert values(crashes.skipped(), "row_id", "file_id", "position") == [
        ("a", 20, 1),
        ("a", 30, 0),
        (None, 30, 1),
    ]
    rejected = crashes.files().filter("status != 'ok'")
    assert values(rejected, "file_name", "status") == [
        ("export_10", "bad_row"),
        ("export_40", "invalid_json"),
    ]


def test_people_files_load_atomically(spark, warehouse):
    valid_csv = "CRASH_RECORD_ID,SEAT_NO,CRASH_DATE\nA,4,1/2/2024 12:00:00 AM\nA,4,1/2/2024 12:00:00 AM\n"
    files = table(
        spark,
        "people_files",
        make_export(1, valid_csv),
        make_export(2, valid_csv),
        make_export(3, valid_csv + "B,5,\n"),
    )
    people = warehouse.people
    assert people.land_files(files) == LandingResult(deliveries=3, rows=4, rejected=1)
    assert people.land_files(files) == LandingResult(deliveries=0, rows=0)
    assert (
        values(people.rows(), "crash_date", "extra_columns.SEAT_NO")
        == [(datetime(2024, 1, 2), "4")] * 4
    )
    assert values(people.files(), "file_id", "status") == [
        (1, "ok"),
        (2, "ok"),
        (3, "bad_date"),
    ]


def test_large_jsonl_file_preserves_row_order_across_tasks(
    spark, warehouse, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", 1000)
    lines = [f' ["r{i % 70}", {i}.50]' for i in range(300)]
    (tmp_path / "crashes_2.jsonl").write_text("\n\n".join(lines))
    for i, invalid_line in enumerate(
        ["[]", '["cut off"', '["a"] trailing', "{}"], start=3
    ):
        (tmp_path / f"crashes_{i}.jsonl").write_text(f'["new"]\n{invalid_line}')
    crashes = warehouse.crashes
    assert crashes.land_files(read_exports(spark, tmp_path)) == LandingResult(
        deliveries=5, rows=70, skipped=230, rejected=4
    )
    assert crashes.land_files(read_exports(spark, tmp_path)) == LandingResult(
        deliveries=0, rows=0
    )
    assert set(values(crashes.rows(), "row_id", "guid")) == {
        (f"r{i}", f"{i}.50") for i in range(70)
    }


@pytest.mark.parametrize(
    "remark",
    ['said "no", twice', 'many "lines"\r\n\n' * 12],
    ids=["one line", "many lines"],
)
def test_split_and_unsplit_csv_files_load_identically(
    spark, tmp_path, set_option, remark
):
    date = "1/2/2024 3:04:05 PM"
    rows = [[date, "", " a\\", remark], [date, remark], [], [date, "4", "", ""]]
    (tmp_path / "people_1.csv").write_text(
        make_csv_body([["CRASH_DATE", "SEAT_NO", "AGE", "REMARKS"], *rows * 30])
    )
    (tmp_path / "people_2.csv").write_text(
        make_csv_body([["CRASH_DATE", "AGE"], [date, "1"], [date, "2", ""]])
    )
    split_table, unsplit_table = (Warehouse.temporary(spark).people for _ in range(2))
    unsplit_table.land_files(read_exports(spark, tmp_path))
    set_option("spark.sql.files.maxPartitionBytes", 1000)
    split_table.land_files(read_exports(spark, tmp_path))
    assert_same_rows(split_table.rows().collect(), unsplit_table.rows().collect())
    file_statuses = values(split_table.files(), "file_name", "status", "data_rows")
    assert file_statuses == [
        ("people_1.csv", "ok", 90),
        ("people_2.csv", "long_row", 2),
    ]


def test_earlier_export_takes_precedence(spark, warehouse, tmp_path):
    (tmp_path / "crashes_2024-02-01.json").write_text(
        make_json_body(make_crash("a", "february"))
    )
    (tmp_path / "crashes_2024-01-31.json").write_text(
        make_json_body(make_crash("a", "january"))
    )
    warehouse.crashes.land_files(read_exports(spark, tmp_path))
    assert values(warehouse.crashes.rows(), "crash_record_id") == ["january"]


def test_partially_copied_file_loads_once_complete(spark, warehouse, tmp_path):
    body = make_json_body(make_crash("a"), make_crash("b"))
    results = []
    for size in (0, 20, len(body)):
        (tmp_path / "crashes_7.json").write_text(body[:size])
        os.utime(tmp_path / "crashes_7.json", (5, 5))
        results.append(warehouse.crashes.land_files(read_exports(spark, tmp_path)))
    assert results == [
        LandingResult(1, 0, rejected=1),
        LandingResult(1, 0, rejected=1),
        LandingResult(1, 2),
    ]
    assert warehouse.crashes.land_files(read_exports(spark, tmp_path)) == LandingResult(
        0, 0
    )


def test_reexport_atomically_replaces_people_from_same_file_name(
    spark, warehouse, tmp_path, failing_commit
):
    def reload_export(text: str) -> list:
        (tmp_path / "people.csv").write_text(text)
        people.land_files(read_exports(spark, tmp_path), replace=True)
        return values(people.rows(), "age")

    people = warehouse.people
    (tmp_path / "others.csv").write_text("AGE\n9")
    assert reload_export("AGE\n1\n2") == ["1", "2", "9"]
    with failing_commit():
        reload_export("AGE\n1\n1\n3")
    assert values(people.rows(), "age") == ["1", "2", "9"]
    assert reload_export("AGE\n1\n1\n3") == ["1", "1", "3", "9"]
    assert (
        reload_export("AGE\n1,too long") == reload_export("AGE") == ["1", "1", "3", "9"]
    )
    assert (people.compact().rows_before, people.compact().rows_before) == (6, 4)


def test_crash_feed_loads_exactly_once_after_failed_commit(
    spark, warehouse, failing_commit
):
    crashes = warehouse.crashes
    crashes.seed(table(spark, "crash_events", make_crash("old", "stored")))
    entries = [
        make_crash("old", "amended"),
        make_crash("new", "first"),
        make_crash("new", "second"),
        [],
        None,
    ]
    feed = table(
        spark,
        "crash_feed",
        *(crash_delivery(seq_no, entry) for seq_no, entry in enumerate(entries)),
    )
    with failing_commit():
        crashes.land_feed(feed)
    assert values(crashes.rows(), "row_id") == ["old"]

    assert crashes.land_feed(feed) == LandingResult(
        deliveries=5, rows=1, skipped=2, rejected=2
    )
    assert crashes.land_feed(feed) == LandingResult(deliveries=0, rows=0)
    assert values(crashes.rows(), "crash_record_id", "seq_no") == [
        ("first", 1),
        ("stored", None),
    ]
    assert values(crashes.skipped(), "row_id", "seq_no") == [("new", 2), ("old", 0)]
    rejected = values(crashes.quarantine(), "seq_no", "entry", "reason")
    assert rejected == [(3, [], "empty_entry"), (4, None, "empty_entry")]


def test_people_feed_keeps_duplicate_rows_but_loads_each_delivery_once(
    spark, warehouse
):
    people = warehouse.people
    people.seed(table(spark, "crash_people", person("stored", None)))
    rows = [
        make_person_feed_row(1, "A"),
        make_person_feed_row(2, "A", "02/30/2024 01:00:00 AM"),
        make_person_feed_row(3, "A"),
    ]
    assert people.land_feed(table(spark, "people_feed", *rows[1:])) == LandingResult(
        2, 1, rejected=1
    )
    assert people.land_feed(table(spark, "people_feed", *rows)) == LandingResult(1, 1)
    assert values(people.rows(), "crash_record_id", "seq_no") == [
        ("A", 1),
        ("A", 3),
        ("stored", None),
    ]
    assert values(people.quarantine(), "crash_date", "reason") == [
        ("02/30/2024 01:00:00 AM", "bad_date")
    ]
    assert values(people.daily_account(), "landed", "rejected", "late") == [(2, 1, 2)]


def test_amendments_upsert_by_update_time_regardless_of_arrival_order(
    spark, warehouse, failing_commit
):
    def merge(*deliveries):
        return crashes.merge_amendments(table(spark, "crash_feed", *deliveries))

    def make_amendment(seq_no, row_id, label, updated_at):
        return crash_delivery(seq_no, make_crash(row_id, label, updated_at=updated_at))

    crashes = warehouse.crashes
    crashes.seed(
        table(
            spark,
            "crash_events",
            *(make_crash(row_id, "stored", updated_at="10") for row_id in "abc"),
        )
    )
    batch = [
        make_amendment(5, "a", "tie", "010"),
        make_amendment(6, "b", "older", "9"),
        make_amendment(7, "d", "new", "x"),
    ]
    batch += [
        crash_delivery(8, to_positional_entry(make_crash("c", updated_at="99"))[:55]),
        make_amendment(9, None, "no id", "99"),
    ]
    with failing_commit():
        merge(*batch)
    assert values(crashes.rows(), "crash_record_id") == ["stored"] * 3

    assert merge(*batch) == LandingResult(deliveries=5, rows=2, skipped=1, rejected=2)
    assert merge(
        *batch,
        make_amendment(1, "a", "early tie", "10"),
        make_amendment(2, "d", "dated", "1"),
    ) == LandingResult(2, 1, skipped=1)
    expected = [("a", "tie"), ("b", "stored"), ("c", "stored"), ("d", "dated")]
    assert values(crashes.rows(), "row_id", "crash_record_id") == expected
    assert values(crashes.quarantine(), "reason") == ["null_row_id", "short_entry"]

    compaction_report = crashes.compact()
    assert (compaction_report.rows_before, compaction_report.rows_after) == (6, 4)
    assert values(crashes.rows(), "row_id", "crash_record_id") == expected
    assert "Join" not in physical_plan(crashes.rows())


def test_rows_are_bucketed_and_sorted_by_crash_id(spark, warehouse, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    people = warehouse.people
    people.seed(
        table(spark, "crash_people", *(person(f"c{i * 7 % 40}") for i in range(200)))
    )
    paths = [path.removeprefix("file://") for path in people.rows().inputFiles()]
    ids_by_file = [pq.read_table(path)["crash_record_id"].to_pylist() for path in paths]
    assert len(ids_by_file) > 1
    assert all(ids == sorted(ids) for ids in ids_by_file)
    assert sum(len(set(ids)) for ids in ids_by_file) == 40
    matched_df = people.find("c3", "c4", "absent")
    assert matched_df.count() == 10
    assert "PushedFilters: [In(crash_record_id" in physical_plan(matched_df)


def test_registered_external_files_stay_in_place_until_compaction(
    spark, warehouse, awkward_dir
):
    crashes = warehouse.crashes
    crashes.adopt(table_path(awkward_dir, "crash_events"))
    feed = table(
        spark,
        "crash_feed",
        crash_delivery(1, make_crash("r0")),
        crash_delivery(2, make_crash("new")),
    )
    assert crashes.land_feed(feed) == LandingResult(deliveries=2, rows=1, skipped=1)
    assert any(awkward_dir in path for path in crashes.rows().inputFiles())

    assert (
        crashes.compact().rows_after
        == crashes.rows().count()
        == read_crashes(spark, awkward_dir).count() + 1
    )
    assert not any(awkward_dir in path for path in crashes.rows().inputFiles())
    assert values(crashes.rows(after=1), "row_id") == ["new"]


def test_seeding_table_twice_raises(spark, warehouse):
    df = table(spark, "crash_events", make_crash("a"))
    warehouse.crashes.seed(df)
    with pytest.raises(ValueError, match="already holds"):
        warehouse.crashes.seed(df)
