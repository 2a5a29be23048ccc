"""Tests for the JSON and CSV export readers. The malformed files are synthetic."""

import codecs
import csv
import io
import json
import os
from random import Random

import pytest

from crashline.schemas import PERSON_FIELDS
from crashline.sources.crash_json import read_crash_files
from crashline.sources.exports import filter_by_format, read_exports
from crashline.sources.people_csv import (
    validate_people_files,
    extract_named_records,
    parse_people_files,
)
from crashline.sources.pieces import BLOCK_BYTES, split_into_chunks
from tests.comparing import assert_same_rows
from tests.samples import make_csv_body, make_export, table, values


@pytest.fixture(params=[1 << 20, 7], ids=["whole", "in blocks"])
def any_block_size(request, set_option):
    set_option(BLOCK_BYTES, request.param)


def entries_by_body(spark, bodies) -> dict:
    _, entries = read_crash_files(files(spark, bodies))
    rows = entries.orderBy("position").collect()
    return {
        body: [row.entry for row in rows if row.file_id == file_id]
        for file_id, body in enumerate(bodies)
    }


def files(spark, bodies):
    return table(
        spark,
        "crash_files",
        *(make_export(file_id, body) for file_id, body in enumerate(bodies)),
    )


def column_by_body(df, bodies, column):
    return {list(bodies)[row.file_id]: row[column] for row in df.collect()}


def test_json_validation_status(spark, any_block_size):
    bodies_by_status = {
        "ok": [
            '{"data": []}',
            ' \r\n{"meta": {"data": 5}, "data": [["a"]], "more": [[], {"}": "\\"]"}]}\n',
            '{"d\\u0061ta": [[null]]}',
            '{"data": 5, "data": [["the last key counts"]]}',
        ],
        "invalid_json": [
            "",
            " ",
            '{"data": [["a"]',
            '{"data": [["a"]]} trailing',
            '{"data": [["a"]]}{"data": [["b"]]}',
            '{"data": [["a"]]}, {}',
            '{"data": [["a"]]}]',
            '{"data": [["a"]],}',
            '{"data": [["a"]] "meta": 1}',
            '{"data": [["a"]], "meta": tru}',
            '{"data": [["a"]], "meta": {"a": tru}}',
            '{"data": [["a"]], "meta": [1 2]}',
            '{"meta": [1,], "data": [["a"]]}',
            '{"meta": [}, "data": [["a"]]}',
            '{"meta": "\\x", "data": [["a"]]}',
            '{"data": [["a",]]}',
            '{"data": [[NaN]]}',
            '{"data": [[01]]}',
            '{"data": [["line\nbreak"]]}',
            "{'data': [['a']]}",
            '{"data": [5], "meta": tru}',
        ],
        "no_data": [
            "{}",
            "null",
            "5",
            '"data"',
            '[{"data": [["a"]]}]',
            '{"meta": {"data": [["a"]]}}',
        ]
        + [f'{{"data": {value}}}' for value in ("null", "5", '""', '"[[1]]"', "{}")]
        + ['{"Data": [["a"]]}', '{"data": [["a"]], "data": null}'],
        "bad_row": [
            f'{{"data": [["a"], {row}]}}'
            for row in ("[]", "null", "5", '""', '"[1]"', '{"a": 1}')
        ],
    }
    statuses = {
        body: status for status, bodies in bodies_by_status.items() for body in bodies
    }
    validated_files, entries = read_crash_files(files(spark, statuses))
    assert column_by_body(validated_files, statuses, "status") == statuses
    assert values(entries, "file_id", "entry") == [
        (1, ["a"]),
        (2, [None]),
        (3, ["the last key counts"]),
    ]


def test_json_values_preserve_source_text(spark, any_block_size):
    literals = [
        "0",
        "-0",
        "38.40",
        "1e3",
        "1E+400",
        "1" * 30,
        "true",
        "{}",
        "[]",
        "[1, [2.0]]",
        '{ "a" : "\\u00e9]" }',
    ]
    decoded = {
        '""': "",
        '"null"': "null",
        '"\\u00e9\\n\\"[1.50"': 'é\n"[1.50',
        "null": None,
    }
    cases = {text: text for text in literals} | decoded
    expected = {
        f'{{"data": [["id",\n {text} ], [{text}]]}}': [["id", value], [value]]
        for text, value in cases.items()
    }
    assert entries_by_body(spark, expected) == expected


def test_fuzzed_json_status_matches_strict_parser(spark, any_block_size):
    def get_expected_status(body):
        try:
            document = json.loads(body)
        except ValueError:
            return "invalid_json"
        if not isinstance(document, dict) or not isinstance(document.get("data"), list):
            return "no_data"
        return (
            "ok"
            if all(isinstance(row, list) and row for row in document["data"])
            else "bad_row"
        )

    rng = Random(0)
    valid_json = '{"m": {"a": [1, "x"]}, "data": [["a", 1.5, null], [{"b": [true]}], [2]], "z": [0]}'
    bodies = set()
    while len(bodies) < 1500:
        offset = rng.randrange(len(valid_json))
        bodies.add(
            valid_json[:offset]
            + rng.choice(["", *'[]{}",: 1\\x'])
            + valid_json[offset + rng.randint(0, 2) :]
        )
    statuses = {body: get_expected_status(body) for body in bodies}
    assert (
        column_by_body(read_crash_files(files(spark, statuses))[0], statuses, "status")
        == statuses
    )


@pytest.mark.parametrize("depth", [200, 50_000])
def test_reads_large_and_deeply_nested_json(spark, depth):
    nested_json = '{"in": [' * depth + "1.50" + "]}" * depth
    rows = [['\\"' * 100_000], *([str(i), "x"] for i in range(30_000))]
    body = json.dumps({"meta": [{"a": [1]}] * 20_000, "data": rows}).replace(
        '["0", "x"]', f'["0", {nested_json}]'
    )
    body = body.replace('"meta"', f'"view": {nested_json}, "meta"')
    rows[1] = ["0", nested_json]
    assert list(
        entries_by_body(spark, [body, body.replace("1.50", "1.", 1)]).values()
    ) == [rows, []]


def test_duplicate_data_key_uses_last_value_for_any_block_size(spark, any_block_size):
    arrays = {
        name: json.dumps([[f"{name}{i}", "],["] for i in range(9)]) for name in "abcd"
    }
    body = '{{"data": {a}, "before": {b}, "data": {c}, "after": {d}}}'.format(**arrays)
    _, entries = read_crash_files(files(spark, [body]))
    assert values(entries, "position", "entry") == list(
        enumerate(json.loads(arrays["c"]))
    )


def test_chunk_size_stays_bounded_for_malformed_files(spark, set_option):
    set_option(BLOCK_BYTES, 200)
    json_rows = ', ["row", 1]' * 500
    csv_rows = '7,"two\nlines"\n' * 500
    bodies = {
        "stray quote.csv": f"AGE,REMARKS\n1,5'10\" tall\n{csv_rows}",
        "lost quote.json": f'{{"data": [["a, 1]{json_rows}]}}',
        "lost bracket.json": f'{{"data": [["a", 1{json_rows}]}}',
        "no envelope.json": f'[[["a", 1]{json_rows}]]',
    }
    exports = (
        {"file_id": 1, "file_name": name, "body": body} for name, body in bodies.items()
    )
    chunks = split_into_chunks(
        filter_by_format(table(spark, "crash_files", *exports), ["json", "csv"])
    ).collect()
    assert {chunk.file_name for chunk in chunks} == set(bodies) and max(
        len(chunk.body) for chunk in chunks
    ) < 400


def test_csv_round_trip(spark, any_block_size):
    rng = Random(0)
    columns = [name for name in PERSON_FIELDS if name != "crash_date"]
    tokens = ["", "a", " ", ",", '"', '""', "\n", "\r\n", "\\", "é"]
    bodies, expected = [], []
    for file_id in range(40):
        header = rng.sample(columns, rng.randint(1, len(columns)))
        rows = [
            ["".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in header]
            for _ in range(20)
        ]
        rows = [row[: rng.choice([len(row), len(row), 1, 0])] for row in rows]
        dialect = {
            "lineterminator": rng.choice(["\n", "\r\n"]),
            "quoting": rng.choice([0, 1]),
        }
        bodies.append(
            make_csv_body([[name.upper() for name in header], *rows], **dialect)
        )
        records = [dict(zip(header, row, strict=False)) for row in rows if row]
        expected += [
            (file_id, *(record.get(name) for name in columns)) for record in records
        ]
    records = extract_named_records(parse_people_files(files(spark, bodies)))
    assert_same_rows(records.select("file_id", *columns).collect(), expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 999])
def test_csv_with_unescaped_quotes_and_long_fields(spark, set_option, block_bytes):
    set_option(BLOCK_BYTES, block_bytes)
    body = (
        '\n\nAGE,REMARKS\n1,5\'10" tall\n2,"half" quoted\n3,"'
        + 'a""\n' * 20_000
        + '"\n4,no line end'
    )
    records = extract_named_records(parse_people_files(files(spark, [body])))
    assert (
        values(records, "age", "remarks")
        == [tuple(row) for row in csv.reader(io.StringIO(body)) if row][1:]
    )


def test_malformed_csv_parsing_is_independent_of_block_size(spark, set_option):
    rng = Random(1)
    bodies = [
        "AGE,SEX\n" + "".join(rng.choices([*'a,,"""\n\n\r', "\r\n"], k=60))
        for _ in range(150)
    ]
    expected = extract_named_records(parse_people_files(files(spark, bodies))).collect()
    set_option(BLOCK_BYTES, 3)
    assert_same_rows(
        extract_named_records(parse_people_files(files(spark, bodies))).collect(),
        expected,
    )


def test_csv_header_names(spark):
    body = "SEAT_NO,AGE,sex,AGE,SEAT_NO,NOTE\n1,2,M,3,4"
    record = extract_named_records(parse_people_files(files(spark, [body]))).first()
    assert (record.age, record.sex) == ("3", None)
    assert record.extra_columns == {"SEAT_NO": "4", "sex": "M", "NOTE": None}


def test_csv_validation_status(spark, any_block_size):
    statuses = {
        "": "ok",
        "AGE,CRASH_DATE": "ok",
        "AGE\n5": "ok",
        "AGE,CRASH_DATE\n5,1/2/2024 3:04:05 pm": "ok",
        "AGE,CRASH_DATE\n5,1/2/2024 3:04:05 PM,": "long_row",
        "AGE,CRASH_DATE\n5,1/2/2024 3:04:05 PM\n6,": "bad_date",
        "AGE,CRASH_DATE\n5": "bad_date",
    }
    assert (
        column_by_body(
            validate_people_files(parse_people_files(files(spark, statuses))),
            statuses,
            "status",
        )
        == statuses
    )


def test_exports_are_ordered_by_name_or_modification_time(spark, tmp_path):
    names = [
        "people_2024-01-31.csv",
        "people_2024-02-01.csv",
        "people_x9.csv",
        "people_x10.csv",
    ]
    for age, name in enumerate(names):
        (tmp_path / name).write_text("AGE")
        os.utime(tmp_path / name, (9 - age, 9 - age))
    for order, expected in {"name": names, "time": names[::-1]}.items():
        exports = read_exports(spark, tmp_path, order)
        assert [
            name for *_, name in values(exports, "sort_key", "file_id", "file_name")
        ] == expected


def test_reads_from_disk_are_byte_exact(spark, tmp_path, set_option, any_block_size):
    set_option("spark.sql.files.maxPartitionBytes", 16)
    valid_json = '{"data": [["é"], ["]"], [[1]]]}'
    bom = codecs.BOM_UTF8.decode()
    bodies = {
        "a [1].json": bom + valid_json,
        "b.json": f"{valid_json}]",
        "c.json": "[[1]]",
        "d.json": "",
        "e.json": bom,
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    validated_files, entries = read_crash_files(read_exports(spark, tmp_path))
    statuses = ["ok", "invalid_json", "no_data", "invalid_json", "invalid_json"]
    assert values(validated_files, "file_name", "status") == list(
        zip(bodies, statuses, strict=True)
    )
    assert values(entries, "position", "entry") == [
        (0, ["é"]),
        (1, ["]"]),
        (2, ["[1]"]),
    ]


def test_exports_with_same_name_in_different_directories_are_distinct(spark, tmp_path):
    for district in ("north", "south"):
        (tmp_path / district).mkdir()
        (tmp_path / district / "people_1.csv").write_text("AGE")
    exports = read_exports(spark, f"{tmp_path}/*/*.csv")
    assert values(exports, "file_name") == ["north/people_1.csv", "south/people_1.csv"]
