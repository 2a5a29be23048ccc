from datetime import datetime, timedelta

import pytest

from crashline.schemas import CRASH_FEED
from crashline.sources.exports import read_exports_stream
from crashline.sources.tables import read_crashes, read_table
from crashline.streaming.bursts import StreetBursts
from crashline.streaming.counts import CauseReport, CurrentSeverity, DailyEnvironment
from crashline.streaming.landing import (
    start_export_ingestion,
    start_feed_ingestion,
    start_incidents_refresh,
)
from crashline.streaming.replay import replay
from crashline.streaming.runner import read_feed_stream
from tests.comparing import assert_matches_statement
from tests.samples import make_crash, crash_delivery, make_json_body, table, values


@pytest.fixture
def with_failures(failing_commit):
    """Inject one failure before a job's first batch commits and another after its second batch commits."""

    def inject_failures(start_query, folder=""):
        fail_after_commit = [False, True]

        def restart(*streams):
            if fail_after_commit:
                with failing_commit(folder, after=fail_after_commit.pop(0)):
                    start_query(*streams).awaitTermination()
            return start_query(*streams)

        return restart

    return inject_failures


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("stream_daily_environment", DailyEnvironment),
        ("stream_street_bursts", StreetBursts),
        ("stream_current_severity", CurrentSeverity),
    ],
)
def test_crash_feed_reports_recover_from_failures(
    spark, awkward_dir, tmp_path, with_failures, name, job
):
    stream_job = job(spark, tmp_path)
    replay(
        [read_table(spark, awkward_dir, "crash_feed")],
        "seq_no",
        with_failures(stream_job.follow),
        parts=4,
    )
    assert_matches_statement(stream_job.read(), name, awkward_dir)


def test_cause_report_recovers_from_failures(
    spark, awkward_dir, tmp_path, with_failures
):
    stream_job = CauseReport(spark, tmp_path, read_crashes(spark, awkward_dir))
    replay(
        [read_table(spark, awkward_dir, "people_feed")],
        "seq_no",
        with_failures(stream_job.follow),
        parts=3,
    )
    assert_matches_statement(stream_job.read(), "stream_cause_report", awkward_dir)


def test_people_ingestion_recovers_from_failures(
    spark, awkward_dir, warehouse, with_failures
):
    feed_df = read_table(spark, awkward_dir, "people_feed")
    people = warehouse.people
    replay(
        [feed_df],
        "seq_no",
        with_failures(lambda stream: start_feed_ingestion(stream, people)),
        parts=3,
    )
    assert_matches_statement(people.daily_account(), "stream_land_people", awkward_dir)
    assert sorted(
        values(people.rows(), "seq_no") + values(people.quarantine(), "seq_no")
    ) == values(feed_df, "seq_no")


def test_incidents_refresh_recovers_from_failures(
    spark, awkward_dir, warehouse, with_failures
):
    feeds = [
        read_table(spark, awkward_dir, name) for name in ("crash_feed", "people_feed")
    ]
    start_query = with_failures(
        lambda crashes, people: start_incidents_refresh(crashes, people, warehouse),
        "incidents",
    )
    replay(feeds, "seq_no", start_query, parts=3)
    assert_matches_statement(
        warehouse.incidents.read(), "stream_incidents", awkward_dir
    )
    assert warehouse.crashes.quarantine().count() == 2


def test_file_stream_ingests_each_record_exactly_once(spark, warehouse, tmp_path):
    crashes = warehouse.crashes
    file_batches = [
        {
            "crashes_1.json": make_json_body(make_crash("a", "first")),
            "crashes_2.json": '{"data": [["cut off',
        },
        {
            "crashes_3.json": make_json_body(
                make_crash("a", "repeat"), make_crash("b", "second")
            )
        },
    ]
    for files in file_batches:
        for name, body in files.items():
            (tmp_path / name).write_text(body)
        start_export_ingestion(
            read_exports_stream(spark, tmp_path), crashes
        ).awaitTermination()
    ingested_df = crashes.rows().join(
        crashes.files().filter("status = 'ok'"), "file_id"
    )
    assert values(ingested_df, "crash_record_id", "file_name") == [
        ("first", "crashes_1.json"),
        ("second", "crashes_3.json"),
    ]
    assert [status for _, status in values(crashes.files(), "file_name", "status")] == [
        "ok",
        "invalid_json",
        "ok",
    ]


def test_late_and_undated_records_are_quarantined(spark, tmp_path):
    week_later = datetime(2024, 5, 13, 17, 30)
    feed_df = table(
        spark,
        "crash_feed",
        crash_delivery(1, make_crash("in time"), week_later),
        crash_delivery(2, make_crash("late"), week_later + timedelta(microseconds=1)),
        crash_delivery(3, make_crash("undated", crash_date="unknown"), week_later),
        crash_delivery(4, make_crash("undated"), week_later),
    )
    stream_job = DailyEnvironment(spark, tmp_path)
    replay([feed_df], "seq_no", stream_job.follow, parts=1)
    assert values(stream_job.read(), "crashes") == [1]
    assert values(stream_job.set_aside(), "seq_no", "reason") == [
        (2, "late"),
        (3, "undated"),
    ]


def test_late_record_merges_bursts_exactly_one_hour_apart(spark, tmp_path):
    times = ["10:00", "10:59", "11:59", "12:30", "11:30"]
    crashes = [
        make_crash(time, crash_date=f"2024-05-06T{time}:00", street_name="MAIN")
        for time in times
    ]
    feed_df = table(
        spark,
        "crash_feed",
        *(crash_delivery(i // 4, crash) for i, crash in enumerate(crashes)),
    )
    stream_job = StreetBursts(spark, tmp_path)
    burst_sizes = []

    def start_query(stream):
        burst_sizes.append(values(stream_job.read(), "crashes"))
        return stream_job.follow(stream)

    replay([feed_df], "seq_no", start_query)
    assert [*burst_sizes, values(stream_job.read(), "crashes")] == [[], [2, 2], [5]]


def test_burst_spans_month_boundary(spark, tmp_path):
    times = [
        "2024-01-31T23:10:00",
        "2024-01-31T23:40:00",
        "2024-02-01T00:39:00",
        "2024-02-29T23:30:00",
    ]
    crashes = [make_crash(time, crash_date=time, street_name="MAIN") for time in times]
    stream_job = StreetBursts(spark, tmp_path)
    feed_df = table(
        spark, "crash_feed", *(crash_delivery(*entry) for entry in enumerate(crashes))
    )
    replay([feed_df], "seq_no", stream_job.follow)
    assert values(stream_job.read(), "last_crash", "crashes") == [
        (datetime(2024, 2, 1, 0, 39), 3)
    ]


def test_crash_version_is_passed_to_python_as_single_column(spark, tmp_path):
    changes_df = CurrentSeverity(spark, tmp_path / "live").changes(
        read_feed_stream(spark, tmp_path, CRASH_FEED)
    )
    assert list(
        changes_df._jdf.queryExecution().analyzed().child().schema().fieldNames()
    ) == ["row_id", "version"]


def test_severity_counts_deduplicate_versions_and_preserve_exact_text(spark, tmp_path):
    # Synthetic value with characters that require JSON escaping.
    special_chars = ' "a\\b",\n\0é🚗 '

    def make_version(row_id, updated_at, cause, severity=None):
        return make_crash(
            row_id,
            updated_at=updated_at,
            prim_contributory_cause=cause,
            most_severe_injury=severity,
        )

    entries = [
        make_version("a", "9" * 18, special_chars, "null"),
        make_version("b", "1", "amended"),
        make_version("", None, "tied"),
        make_version(None, "1", "no id"),
        ["short"],
        [],
        None,
        make_version("a", "9" * 17 + "8", "older"),
        make_version("b", "2", "", "1.0"),
        make_version("b", "2", "", "1.0"),
        make_version("", "soon", None, ""),
    ]
    stream_job = CurrentSeverity(spark, tmp_path)
    replay(
        [
            table(
                spark,
                "crash_feed",
                *(crash_delivery(*row) for row in enumerate(entries)),
            )
        ],
        "seq_no",
        stream_job.follow,
    )
    assert values(stream_job.read(), "*") == [
        (special_chars, "null", 1),
        ("No Data", "1.0", 1),
        ("No Data", "No Data", 1),
    ]


@pytest.mark.parametrize("job", [DailyEnvironment, StreetBursts, CurrentSeverity])
def test_state_reads_per_batch_do_not_grow_with_history(
    spark, tmp_path, set_option, job
):
    set_option("spark.sql.shuffle.partitions", 1)
    stream_job = job(spark, tmp_path / "live")
    source_dir = str(tmp_path / "inbox")

    def run_batch(seq_nos: range, year: int) -> tuple:
        crashes = (
            make_crash(
                f"r{i}", crash_date=f"{year}-{i % 3 + 1:02}-09", street_name=f"{i} ST"
            )
            for i in seq_nos
        )
        table(spark, "crash_feed", *map(crash_delivery, seq_nos, crashes)).write.mode(
            "append"
        ).parquet(source_dir)
        before = stream_job.folder.latest().datasets
        query = stream_job.follow(read_feed_stream(spark, source_dir, CRASH_FEED))
        query.awaitTermination()
        after = stream_job.folder.latest().datasets
        rewritten_datasets = {
            name for name in before if not set(before[name]) <= set(after.get(name, []))
        } - {"counts"}
        return (
            query.lastProgress["stateOperators"][0]["customMetrics"]["rocksdbGetCount"],
            rewritten_datasets,
        )

    run_batch(range(200), 2023)
    baseline_metrics = run_batch(range(200, 210), 2024)
    run_batch(range(210, 2010), 2022)
    assert run_batch(range(2010, 2020), 2025) == baseline_metrics
    assert 0 < baseline_metrics[0] <= 30
