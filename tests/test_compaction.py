"""Tests for incremental updates to tables that are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from crashline.operators import sieve
from crashline.plans.cleaning import build_incidents
from crashline.session import ROWS_PER_TASK, held_setting
from tests.comparing import assert_same_rows, rows_read, max_shuffle_rows
from tests.samples import (
    make_crash,
    crash_delivery,
    make_df,
    person,
    make_person_feed_row,
    table,
    values,
)


def record_shuffle_sizes(monkeypatch) -> list[int]:
    """Return a list that collects the row count of the largest shuffle in each subsequent write."""
    shuffle_sizes = []

    def spy_on(write):
        def wrapper(writer, *args, **kwargs):
            write(writer, *args, **kwargs)
            shuffle_sizes.append(max_shuffle_rows(writer._df))

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return shuffle_sizes


def test_merge_compaction_and_refresh_shuffle_only_changed_rows(
    spark, warehouse, as_if_large, monkeypatch
):
    crashes = warehouse.crashes
    people = warehouse.people
    incidents = warehouse.incidents
    crashes.seed(
        table(
            spark, "crash_events", *(make_crash(f"r{i}", f"c{i}") for i in range(500))
        )
    )
    people.seed(
        table(spark, "crash_people", *(person(f"c{i % 500}") for i in range(1000)))
    )
    incidents.refresh(crashes, people)

    shuffle_sizes = record_shuffle_sizes(monkeypatch)
    amendments = make_crash("r1", "c2"), make_crash("r3", None), make_crash("new", "c4")
    crashes.merge_amendments(
        table(
            spark,
            "crash_feed",
            *(crash_delivery(*entry) for entry in enumerate(amendments)),
        )
    )
    people.land_feed(table(spark, "people_feed", make_person_feed_row(1, "c5")))
    assert (
        max_shuffle_rows(
            crashes.by_crash_id().settled.groupBy("crash_record_id").count()
        )
        < 20
    )
    for landing_table in (crashes, people):
        rows_before = landing_table.rows().collect()
        assert landing_table.compact().rows_after == len(rows_before)
        assert_same_rows(landing_table.rows().collect(), rows_before)
        assert len(landing_table.by_crash_id().settled.inputFiles()) == 2
    assert incidents.refresh(crashes, people).rows_written == 1002
    assert 0 < max(shuffle_sizes) < 20
    assert_same_rows(
        incidents.read().collect(),
        build_incidents(crashes.rows(), people.rows()).collect(),
    )


def test_compaction_and_next_refresh_each_scan_people_twice(
    spark, warehouse, as_if_large, set_option
):
    set_option(ROWS_PER_TASK, 50)
    crashes = warehouse.crashes
    people = warehouse.people
    incidents = warehouse.incidents
    crashes.seed(
        table(spark, "crash_events", make_crash("r1", "c1"), make_crash("r2", "c2"))
    )
    seed_count = people.seed(
        table(spark, "crash_people", *(person(f"c{i}") for i in range(2000)))
    )
    incidents.refresh(crashes, people)
    crashes.merge_amendments(
        table(spark, "crash_feed", crash_delivery(1, make_crash("r1", "c3")))
    )
    people.land_feed(
        table(
            spark, "people_feed", *(make_person_feed_row(i, f"c{i}") for i in range(10))
        )
    )

    assert seed_count < rows_read(spark, people.compact) < 2.5 * seed_count
    assert (
        seed_count
        < rows_read(spark, lambda: incidents.refresh(crashes, people))
        < 2.5 * seed_count
    )
    assert values(incidents.read(), "crash_record_id") == ["c2", "c2", "c3", "c3"]


def test_compaction_and_refresh_preserve_null_and_duplicate_ids(
    spark, warehouse, as_if_large
):
    crashes = warehouse.crashes
    people = warehouse.people
    incidents = warehouse.incidents
    crashes.seed(
        table(
            spark,
            "crash_events",
            make_crash("r1", "a"),
            make_crash("r2", "a"),
            make_crash("r3"),
            make_crash("r4", ""),
        )
    )
    people.seed(table(spark, "crash_people", *map(person, ["a", "a", None])))
    incidents.refresh(crashes, people)
    entries = (
        make_crash("r1"),
        make_crash("r3", "a"),
        make_crash("r3", "a"),
        make_crash(None, "a"),
        [],
        None,
    )
    crashes.merge_amendments(
        table(
            spark,
            "crash_feed",
            *(crash_delivery(*entry) for entry in enumerate(entries)),
        )
    )
    people.land_feed(
        table(
            spark,
            "people_feed",
            *(make_person_feed_row(*row) for row in enumerate([*"aaaaa", "", None])),
        )
    )

    reports = crashes.compact(), people.compact()
    assert [(report.rows_before, report.rows_after) for report in reports] == [
        (6, 4),
        (10, 10),
    ]
    incidents.refresh(crashes, people)
    assert Counter(values(incidents.read(), "crash_record_id")) == {
        "a": 14,
        "": 1,
        None: 1,
    }
    assert_same_rows(
        incidents.read().collect(),
        build_incidents(crashes.rows(), people.rows()).collect(),
    )


@pytest.mark.parametrize("buckets", [2, 3])
def test_compaction_moves_new_hot_key_out_of_buckets(
    spark, warehouse, as_if_large, set_option, buckets
):
    people = warehouse.people
    people.seed(
        table(spark, "crash_people", *map(person, [*"abcdefghijkl", "hot", None]))
    )
    people.land_feed(
        table(
            spark, "people_feed", *(make_person_feed_row(i, "hot") for i in range(20))
        )
    )
    counts_before = Counter(values(people.rows(), "crash_record_id"))
    set_option("spark.sql.shuffle.partitions", buckets)
    people.compact()
    layout = people.by_crash_id()
    assert Counter(values(people.rows(), "crash_record_id")) == counts_before
    assert Counter(values(layout.loose, "crash_record_id")) == {"hot": 21, None: 1}
    assert len(layout.settled.inputFiles()) == buckets
    assert values(people.find("a", "b"), "crash_record_id") == ["a", "b"]


def test_semi_join_is_exact_despite_prefilter_false_positives(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", 1)
    df = make_df(spark, [(key,) for key in [*range(300), 7, None]], "key bigint")
    keys_df = make_df(spark, [(key,) for key in [*range(30), 7, None]], "key bigint")
    candidate_keys, excluded_keys = (
        values(part, "key") for part in sieve.split_by_possible_match(df, keys_df)
    )
    assert excluded_keys and set(candidate_keys) > {*range(30), None}
    assert Counter(candidate_keys + excluded_keys) == Counter(values(df, "key"))
    assert values(sieve.prefiltered_semi_join(df, keys_df), "key") == sorted(
        [*range(30), 7]
    )


def test_config_override_persists_until_last_context_exits(spark, set_option):
    set_option(ROWS_PER_TASK, 3)
    first, second = (held_setting(spark, ROWS_PER_TASK, "9") for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(ROWS_PER_TASK) == "9"
    assert spark.conf.get(ROWS_PER_TASK) == "3"
