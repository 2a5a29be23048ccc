"""Tests that check block-based export jobs against whole files parsed with Python's json and csv modules."""

import csv
import io
import json
import re
from collections import Counter
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from crashline.plans.cleaning import build_incidents
from crashline.plans.queries import land_large_export, reload_fresh_exports
from crashline.quality.queries import compare_export_versions
from crashline.schemas import CRASH_FIELDS, CRASHES, PEOPLE, PERSON_FIELDS
from crashline.session import ROWS_PER_TASK
from crashline.sources.exports import filter_by_format, read_exports
from crashline.sources.pieces import BLOCK_BYTES, split_into_chunks
from crashline.sources.tables import table_path
from tests.comparing import assert_same_rows, rows_read
from tests.samples import make_df, table, values


class ExportCase(NamedTuple):
    """An export file and its expected rows. `rows` is None if the file must be rejected."""

    file_id: int
    name: str
    of_people: bool
    rows: list[tuple] | None


def split_raw_json_items(text: str) -> list[str]:
    """Return the raw text of each element in a valid JSON array, or each key and value in an object."""
    text, items, end = text.strip(), [], 1
    while (start := re.compile(r"[\s,:]*").match(text, end).end()) < len(text) - 1:
        _, end = json.JSONDecoder().raw_decode(text, start)
        items.append(text[start:end])
    return items


def crash_rows(text: str, file_format: str) -> list[tuple]:
    lines = [line for line in text.split("\n") if line.strip()]
    if file_format == "json":
        assert isinstance(json.loads(text)["data"], list)
        members = split_raw_json_items(text)
        lines = split_raw_json_items(
            dict(zip(members[::2], members[1::2], strict=True))['"data"']
        )
    if not all(isinstance(row := json.loads(line), list) and row for line in lines):
        raise ValueError("a bad row")
    rows = [
        [
            json.loads(item) if item[0] in '"n' else item
            for item in split_raw_json_items(line)
        ]
        for line in lines
    ]
    return [(*row, *[None] * len(CRASH_FIELDS))[: len(CRASH_FIELDS)] for row in rows]


def people_rows(text: str) -> list[tuple]:
    records = list(csv.DictReader(io.StringIO(text, newline="")))
    for record in records:
        if None in record:
            raise ValueError("a long row")
        if "CRASH_DATE" in record:
            record["CRASH_DATE"] = datetime.strptime(
                record["CRASH_DATE"] or "", "%m/%d/%Y %I:%M:%S %p"
            )
    return [
        tuple(record.get(name.upper()) for name in PERSON_FIELDS) for record in records
    ]


def deduplicate_by_id(rows) -> list[tuple]:
    return list({row[0]: row for row in reversed(list(rows))}.values())


@pytest.fixture(scope="module")
def exports(sample_dir) -> list[ExportCase]:
    blocks = (
        pq.read_table(table_path(sample_dir, "export_blocks"))
        .sort_by("block_id")
        .to_pylist()
    )
    cases = []
    for (file_id, name, file_format), file_blocks in groupby(
        blocks, itemgetter("file_id", "file_name", "format")
    ):
        text = "".join(block["text"] for block in file_blocks)
        try:
            rows = (
                people_rows(text)
                if file_format == "csv"
                else crash_rows(text, file_format)
            )
        except ValueError:
            rows = None
        cases.append(ExportCase(file_id, name, file_format == "csv", rows))
    return cases


@pytest.fixture(autouse=True)
def many_pieces(set_option):
    set_option(BLOCK_BYTES, 5000)
    set_option(ROWS_PER_TASK, 100)


def test_each_file_loads_atomically(spark, sample_dir, exports):
    crash_files = [file for file in exports if file.rows and not file.of_people]
    first_occurrences = deduplicate_by_id(
        (row[0], file.file_id) for file in crash_files for row in file.rows
    )
    loaded_counts = Counter(file_id for _, file_id in first_occurrences)
    expected = [
        (
            file.file_id,
            file.rows is not None,
            row_count,
            row_count if file.of_people else loaded_counts[file.file_id],
        )
        for file in exports
        for row_count in [len(file.rows or [])]
    ]
    summary_df = land_large_export(spark, sample_dir).selectExpr(
        "file_id", "status = 'ok'", "if(status = 'ok', data_rows, 0)", "landed_rows"
    )
    assert values(summary_df, "*") == expected


def test_reexports_append_crashes_and_replace_people(spark, sample_dir, exports):
    crashes = deduplicate_by_id(
        row for file in exports if not file.of_people for row in file.rows or []
    )
    latest_by_name = {
        file.name: file.rows for file in exports if file.of_people and file.rows
    }
    people = [row for rows in latest_by_name.values() for row in rows]
    expected = build_incidents(
        make_df(spark, crashes, CRASHES), make_df(spark, people, PEOPLE)
    )
    assert_same_rows(
        reload_fresh_exports(spark, sample_dir).collect(), expected.collect()
    )


def test_each_export_is_compared_with_previous_version_of_same_name(
    spark, sample_dir, exports
):
    expected, latest_by_name = [], {}
    for file in (file for file in exports if file.rows):
        current = Counter(file.rows if file.of_people else deduplicate_by_id(file.rows))
        if file.name in latest_by_name:
            previous_id, previous = latest_by_name[file.name]
            row_multisets = previous, current, previous - current, current - previous
            id_counters = [
                Counter(row[0] for row in rows.elements()) for rows in row_multisets
            ]
            for record_id in id_counters[2] | id_counters[3]:
                counts = [counter[record_id] for counter in id_counters]
                change_type = (
                    "added"
                    if not counts[0]
                    else "changed" if counts[1] else "withdrawn"
                )
                expected.append(
                    (file.file_id, previous_id, record_id, change_type, *counts)
                )
        latest_by_name[file.name] = file.file_id, current
    assert {row[3] for row in expected} == {"added", "changed", "withdrawn"}
    assert_same_rows(compare_export_versions(spark, sample_dir).collect(), expected)


def test_incremental_load_scans_processed_exports_only_once(spark, warehouse, tmp_path):
    archive_path = str(tmp_path / "exports.parquet")

    def load_export(file_id: int, num_people: int) -> int:
        metadata = {
            "file_id": file_id,
            "file_name": f"people_{file_id}",
            "format": "csv",
        }
        lines = ["CRASH_RECORD_ID", *(f"c{i}" for i in range(num_people))]
        blocks = (
            metadata | {"block_id": i, "text": f"{line}\n"}
            for i, line in enumerate(lines)
        )
        table(spark, "export_blocks", *blocks).write.mode("append").parquet(
            archive_path
        )
        return rows_read(
            spark,
            lambda: warehouse.people.land_files(read_exports(spark, archive_path)),
        )

    load_export(1, num_people=1000)
    assert load_export(2, num_people=3) < 1500
    assert warehouse.people.rows().count() == 1003


@pytest.mark.parametrize("file_ids", [(None, None, None), (None, 7, 7)])
def test_chunking_handles_null_ids_duplicate_ids_and_empty_text(spark, file_ids):
    rows = zip(file_ids, "abc", ["whole", None, None], [None, "block", ""], strict=True)
    archive_df = make_df(
        spark, list(rows), "file_id bigint, file_name string, body string, text string"
    )
    chunks_df = split_into_chunks(filter_by_format(archive_df, ["csv"]))
    assert values(chunks_df, "file_name", "body") == [
        ("a", "whole"),
        ("b", "block"),
        ("c", ""),
    ]


@pytest.mark.parametrize(
    "query", [land_large_export, reload_fresh_exports, compare_export_versions]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
