"""Parse crash exports: a JSON object with positional rows under a top-level `data` key, or JSON Lines of such rows.

Each file chunk is validated by Python's strict JSON parser. Spark's parser would ignore text after the first value
and normalize numbers and nested values (38.40 becomes 38.4), whereas ingestion preserves their raw text.
"""

import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, size, struct

from crashline.functions.batches import apply_batched_udf, limit_arrow_batch_size
from crashline.sinks.scratch import LARGE_VALUE_OPTIONS, materialize
from crashline.sources.exports import (
    FILE_COLUMNS,
    FILE_KEY,
    FILE_ORDER,
    OK,
    filter_by_format,
)
from crashline.sources.pieces import split_into_chunks

FORMATS = ("json", "jsonl")
INVALID_JSON = "invalid_json"
NO_DATA_LIST = "no_data"
BAD_ROW = "bad_row"

# A chunk has up to three parts: the continuation of the previous chunk's array, its last `data` key, and other keys.
_MORE, _DATA, _OTHER_KEYS = range(3)
_PARTS_SCHEMA = (
    "array<struct<kind: int, status: string, entries: array<array<string>>>>"
)

_TO_BRACKET = re.compile(
    r'(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"?+)*+([\[\]{}]|\\?\Z)', re.DOTALL
)
_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")


def read_crash_files(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse exports and return the result of `validate_crash_files`.

    The parsed parts are materialized for the lifetime of the application.
    """
    with limit_arrow_batch_size(exports.sparkSession):
        parts = materialize(
            parse_crash_files(exports), "crash-parts", **LARGE_VALUE_OPTIONS
        )
    return validate_crash_files(parts)


def parse_crash_files(exports: DataFrame) -> DataFrame:
    """Parse exports into parts of bounded size, each containing its rows.

    Evaluate the result within `limit_arrow_batch_size`, and cache or materialize it before `validate_crash_files`.
    """
    body = col("body").cast("binary")
    parts = apply_batched_udf(
        _parse_parts, _PARTS_SCHEMA, col("format"), col("piece") > 0, body
    )
    parts_df = split_into_chunks(filter_by_format(exports, FORMATS)).select(
        *FILE_COLUMNS, "piece", inline(parts)
    )
    return parts_df.withColumn("part", struct("piece", "kind")).withColumn(
        "size", size("entries")
    )


def validate_crash_files(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's `status` and `data_rows`, and the rows of valid files as `position` and `entry`.

    The status is the first that applies: 'invalid_json'; 'no_data' if there is no `data` array; 'bad_row' if a row or
    JSON Lines record is not a non-empty array; otherwise 'ok'. With duplicate `data` keys, the last one is used.
    """
    file_window = f"PARTITION BY {', '.join(FILE_KEY)}"
    start_part = (
        f"max(if(kind = {_MORE}, NULL, part)) OVER ({file_window} ORDER BY part)"
    )
    status = f"""CASE WHEN any(status = '{INVALID_JSON}') OVER ({file_window}) THEN '{INVALID_JSON}'
        WHEN any(is_data AND status = '{BAD_ROW}') OVER ({file_window}) THEN '{BAD_ROW}'
        WHEN any(is_data AND status = '{OK}') OVER ({file_window}) THEN '{OK}' ELSE '{NO_DATA_LIST}' END"""
    flagged_df = parts.drop("entries").selectExpr(
        "*",
        f"{start_part} = max(if(kind = {_DATA}, part, NULL)) OVER ({file_window}) AS is_data",
    )
    status_df = flagged_df.selectExpr(
        *FILE_COLUMNS,
        "part",
        "is_data",
        f"{status} AS status",
        f"sum(if(is_data, size, 0)) OVER ({file_window} ORDER BY part) AS rows_so_far",
        f"part = max(part) OVER ({file_window}) AS is_last",
    )
    status_df = materialize(status_df, "verdicts")
    data_rows = f"if(status = '{OK}', rows_so_far, 0) AS data_rows"
    valid_df = status_df.filter(f"is_data AND status = '{OK}'").select(
        *FILE_KEY, "part", "rows_so_far"
    )
    entries_df = parts.join(valid_df, [*FILE_KEY, "part"]).selectExpr(
        "*", "posexplode(entries) AS (place, entry)"
    )
    return (
        status_df.filter("is_last").selectExpr(*FILE_COLUMNS, "status", data_rows),
        entries_df.selectExpr(
            *FILE_ORDER, "rows_so_far - size + place AS position", "entry"
        ),
    )


def _parse_parts(file_format: str, continues: bool, body: bytes) -> list[tuple]:
    text = body.decode(errors="replace")
    if file_format == "jsonl":
        kind = _MORE if continues else _DATA
        nested_values = []
        try:
            rows = [
                _parse_json(line, nested_values, row_depth=1)
                for line in text.split("\n")
                if line.strip(" \t\r")
            ]
        except ValueError:
            return [(kind, BAD_ROW, [])]
        return [(kind, *_validate_rows(rows, nested_values, text))]
    try:
        return list(_parse_envelope_parts(text, continues))
    except ValueError:
        return [(_OTHER_KEYS, INVALID_JSON, [])]


def _parse_envelope_parts(text: str, continues: bool) -> Iterator[tuple]:
    nested_values = []
    members = _parse_json(text, nested_values, row_depth=3)
    members = members if isinstance(members, tuple) and members else [("", [])]
    if continues:
        (_, rows), *members = members
        yield _MORE, *_validate_rows(rows[1:], nested_values, text)
    if "data" in dict(members):
        yield _DATA, *_validate_rows(dict(members)["data"], nested_values, text)
    if members and members[-1][0] != "data":
        yield _OTHER_KEYS, OK, []


def _validate_rows(rows, nested_values: list[str], text: str) -> tuple[str, list]:
    """Validate parsed rows and return the status and the rows, with non-null values converted to strings."""
    if not isinstance(rows, list):
        return NO_DATA_LIST, []
    if not all(isinstance(row, list) and row for row in rows):
        return BAD_ROW, []

    def to_raw_json(value) -> str:
        return (
            nested_values[int(value[0])]
            if isinstance(value, list)
            else json.dumps(value)
        )

    rows = [
        [
            value if value is None or type(value) is str else to_raw_json(value)
            for value in row
        ]
        for row in rows
    ]
    if _SURROGATE.search(text):
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        rows = [
            [value and value.encode(errors="replace").decode() for value in row]
            for row in rows
        ]
    return OK, rows


def _parse_json(text: str, nested_values: list[str], row_depth: int):
    """Parse one JSON value, replacing each array or object within a row with an `[index]` placeholder.

    The raw text of each replaced value is appended to `nested_values` at that index. Nested values are validated one
    level at a time, innermost first, so nesting depth is unlimited.
    """
    stack, depth, cursor, value_start = [[]], 0, 0, 0
    for match in _TO_BRACKET.finditer(text):
        offset = match.start(1)
        if match[1] in ("[", "{"):
            depth += 1
            if depth > row_depth:
                stack[-1].append(text[cursor:offset])
                stack.append([])
                cursor = offset
                value_start = offset if depth == row_depth + 1 else value_start
        elif match[1] in ("]", "}"):
            if depth > row_depth:
                _parse_json_strict("".join([*stack.pop(), text[cursor : offset + 1]]))
                stack[-1].append(f"[{len(nested_values)}]")
                cursor = offset + 1
                if depth == row_depth + 1:
                    nested_values.append(text[value_start:cursor])
            depth -= 1
    if len(stack) > 1:
        raise ValueError("a nested value is not closed")
    return _parse_json_strict("".join([*stack[0], text[cursor:]]))


def _parse_json_strict(text: str):
    """Parse JSON with numbers as strings and objects as tuples of key-value pairs. `int` rejects NaN and Infinity."""
    return json.loads(
        text,
        parse_int=str,
        parse_float=str,
        parse_constant=int,
        object_pairs_hook=tuple,
    )
