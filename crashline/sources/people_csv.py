"""Parser for people exports: CSV files that each have their own header.

Spark's CSV reader maps all files to one header by position and cannot distinguish an empty field from a missing
one, so records and fields are parsed with regular expressions instead. Quoted fields may contain commas,
doubled quotes and line breaks; lines end in LF or CRLF; empty lines are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from crashline.functions.literals import string_array_sql
from crashline.functions.parsing import parse_form_date_sql
from crashline.schemas import PERSON_FIELDS
from crashline.sources.exports import FILE_COLUMNS, FILE_KEY, OK, filter_by_format
from crashline.sources.pieces import split_into_chunks

FORMATS = ("csv",)
LONG_ROW, BAD_DATE = "long_row", "bad_date"

EXPECTED_HEADER = string_array_sql(name.upper() for name in PERSON_FIELDS)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_END = r"\r?\n|\z"
_LINE_WITHOUT_QUOTES = rf'[^"\r\n]++(?={_LINE_END})'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!{_LINE_END}){_FIELD}(?:,{_FIELD})*+"


def parse_people_files(exports: DataFrame) -> DataFrame:
    """Parse exports into bounded-size chunks, each with its file's `header`, its `records` and error counts."""
    chunks = split_into_chunks(
        filter_by_format(exports, FORMATS),
        expr(rf"regexp_extract(body, r'{_RECORD}', 0) || '\r\n'"),
    )
    lines_expr = f"transform(regexp_extract_all(body, r'{_RECORD}', 0), line -> {_split_fields_expr('line')})"
    records = chunks.selectExpr("* EXCEPT (body)", f"{lines_expr} AS lines").selectExpr(
        "* EXCEPT (lines)",
        "coalesce(get(lines, 0), array()) AS header",
        "slice(lines, 2, array_size(lines)) AS records",
    )
    date_expr = parse_form_date_sql("get(record, date_at)")
    return records.withColumn(
        "date_at", expr(_header_index_expr("'CRASH_DATE'"))
    ).selectExpr(
        "* EXCEPT (date_at)",
        "size(records) AS data_rows",
        f"{_count_records_expr('array_size(record) > array_size(header)')} AS long_rows",
        f"if(date_at IS NULL, 0, {_count_records_expr(f'{date_expr} IS NULL')}) AS bad_dates",
    )


def validate_people_files(chunks: DataFrame) -> DataFrame:
    """Return one row per file with its `status` and counts of `pieces`, `data_rows`, `long_rows` and `bad_dates`.

    A file is rejected if any row has more fields than the header or a blank, missing or invalid CRASH_DATE.
    Date validation is skipped if the header lacks that column.
    """
    counts = (
        F.sum(name).alias(name) for name in ("data_rows", "long_rows", "bad_dates")
    )
    file_stats = chunks.groupBy(*FILE_COLUMNS, "header").agg(
        count("*").alias("pieces"), *counts
    )
    status_expr = f"CASE WHEN long_rows > 0 THEN '{LONG_ROW}' WHEN bad_dates > 0 THEN '{BAD_DATE}' ELSE '{OK}' END"
    return file_stats.withColumn("status", expr(status_expr))


def filter_chunks_by_file(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the chunks of the given validated files. The chunk index is in the join key to avoid skew on large files."""
    chunk_keys = files.selectExpr(
        *FILE_KEY, "explode(sequence(0, pieces - 1)) AS piece"
    )
    return chunks.join(chunk_keys, [*FILE_KEY, "piece"], "left_semi")


def extract_named_records(parsed_chunks: DataFrame) -> DataFrame:
    """Map each record to string columns using its file's header. Unknown columns go in the `extra_columns` map."""
    extra_names_expr = f"array_except(header, {EXPECTED_HEADER})"
    with_positions = parsed_chunks.selectExpr(
        *FILE_KEY,
        "records",
        f"transform({EXPECTED_HEADER}, name -> {_header_index_expr('name')}) AS known",
        f"map_from_entries(transform({extra_names_expr}, name -> (name, {_header_index_expr('name')}))) AS others",
    )
    records = with_positions.selectExpr(
        "* EXCEPT (records)", "explode_outer(records) AS record"
    )
    return records.filter("record IS NOT NULL").selectExpr(
        *FILE_KEY,
        *(
            f"get(record, known[{index}]) AS {name}"
            for index, name in enumerate(PERSON_FIELDS)
        ),
        "transform_values(others, (name, position) -> get(record, position)) AS extra_columns",
    )


def _split_fields_expr(record: str) -> str:
    """Build SQL that splits a CSV record into an array of unquoted fields."""
    unquoted = rf"""replace(regexp_replace(field, r'\A"({_INSIDE_QUOTES})"?', '$1'), '""', '"')"""
    return f"""if(
        contains({record}, '"'),
        transform(regexp_extract_all(',' || {record}, r',({_FIELD})'),
                  field -> if(startswith(field, '"'), {unquoted}, field)),
        split({record}, ','))"""


def _header_index_expr(name: str) -> str:
    """Build SQL for a column's zero-based index in the header. Duplicate names resolve to the last occurrence."""
    return (
        f"int(array_size(header) - nullif(array_position(reverse(header), {name}), 0))"
    )


def _count_records_expr(condition: str) -> str:
    return f"bigint(array_size(filter(records, record -> {condition})))"
