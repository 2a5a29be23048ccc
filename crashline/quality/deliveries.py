"""Ingestion dry runs: report what would be accepted, rejected or skipped, and diff exports, without landing data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lag,
    nullif,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from crashline.functions.literals import string_array_sql
from crashline.operators.keyed import first_per_key
from crashline.operators.skew import join_lookup
from crashline.operators.summaries import count_by
from crashline.schemas import CRASH_FIELDS, CRASH_ID, PERSON_FIELDS, ROW_ID
from crashline.session import run_in_parallel
from crashline.sinks.scratch import LARGE_VALUE_OPTIONS, materialize
from crashline.sources.crash_json import read_crash_files
from crashline.sources.exports import FILE_KEY, FILE_ORDER, OK
from crashline.sources.feeds import (
    entry_rejection_reason,
    with_named_fields,
    with_parsed_date,
)
from crashline.sources.people_csv import (
    EXPECTED_HEADER,
    validate_people_files,
    extract_named_records,
    parse_people_files,
)


def crash_file_audit(exports: DataFrame) -> DataFrame:
    """Report each JSON export's status, row count, and how many rows are too short, too long or would be ingested."""
    files, entries = read_crash_files(exports)
    length_mismatches = entries.groupBy(*FILE_KEY).agg(
        count_if(size("entry") < len(CRASH_FIELDS)).alias("short_entries"),
        count_if(size("entry") > len(CRASH_FIELDS)).alias("long_entries"),
    )
    ids = with_named_fields(entries, [ROW_ID]).select(ROW_ID, *FILE_ORDER)
    new_counts = count_by(
        first_per_key(ids, [ROW_ID], FILE_ORDER), FILE_KEY, "new_entries"
    )
    audit = files.selectExpr(*FILE_KEY, "status", "data_rows AS entries").join(
        length_mismatches, list(FILE_KEY), "left"
    )
    return audit.join(new_counts, list(FILE_KEY), "left").fillna(
        0, ["short_entries", "long_entries", "new_entries"]
    )


def people_file_audit(exports: DataFrame) -> DataFrame:
    """Report whether each CSV `body` would be accepted, its errors, header differences and the file it duplicates."""
    summaries = validate_people_files(parse_people_files(exports)).selectExpr(
        *FILE_KEY,
        f"status = '{OK}' AS accepted",
        "data_rows",
        "long_rows",
        "bad_dates",
        f"array_join(array_sort(array_except({EXPECTED_HEADER}, header)), ',') AS missing_columns",
        f"array_join(array_sort(array_except(header, {EXPECTED_HEADER})), ',') AS extra_columns",
    )
    digests = materialize(
        exports.select(*FILE_KEY, sha2("body", 256).alias("digest")), "audit"
    )
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("original"))
    duplicates = join_lookup(digests, originals, ["digest"]).withColumn(
        "repeat_of", nullif("original", "file_id")
    )
    return summaries.join(duplicates.drop("digest", "original"), list(FILE_KEY))


def diff_exports(exports: DataFrame) -> DataFrame:
    """Find records 'added', 'changed' or 'withdrawn' since the previous export with the same name and format.

    Rejected and empty files are skipped. A record is the first row per `row_id` in a crash file, or all rows
    for a crash id in a people file. Identical rows are matched one to one by a hash of their fields, and
    `rows_removed` and `rows_added` count the unmatched rows on each side.
    """
    (crash_files, entries), people = run_in_parallel(
        exports.sparkSession,
        lambda: read_crash_files(exports),
        lambda: materialize(
            parse_people_files(exports), "people-pieces", **LARGE_VALUE_OPTIONS
        ),
    )

    def hash_rows(
        df: DataFrame, id_column: str, fields: tuple[str, ...], *extra_columns: str
    ) -> DataFrame:
        digest = unhex(
            sha2(to_json(array(*(col(name).cast("string") for name in fields))), 256)
        )
        return df.select(
            *FILE_KEY,
            col(id_column).alias("record_id"),
            digest.alias("digest"),
            *extra_columns,
        )

    crash_hashes = hash_rows(
        with_named_fields(entries), ROW_ID, CRASH_FIELDS, "position"
    )
    crash_hashes = first_per_key(
        crash_hashes, [*FILE_KEY, "record_id"], ["position"]
    ).drop("position")
    hashes = crash_hashes.union(
        hash_rows(
            with_parsed_date(extract_named_records(people)), CRASH_ID, PERSON_FIELDS
        )
    )

    files = crash_files.union(
        validate_people_files(people).select(*crash_files.columns)
    )
    previous_file_id = lag("file_id").over(
        Window.partitionBy("file_name", "format").orderBy("file_id")
    )
    file_pairs = files.filter(f"status = '{OK}' AND data_rows > 0").withColumn(
        "previous_file_id", previous_file_id
    )
    sides = file_pairs.filter("previous_file_id IS NOT NULL").selectExpr(
        "file_name",
        "struct(file_id, previous_file_id, file_name) AS pair",
        "stack(2, previous_file_id, false, file_id, true) AS (file_id, is_later)",
    )
    grouped = join_lookup(hashes, materialize(sides, "export-pairs"), FILE_KEY).groupBy(
        "pair", "record_id", "digest"
    )
    record_diffs = (
        grouped.agg(
            expr("count_if(NOT is_later) AS earlier"),
            expr("count_if(is_later) AS later"),
        )
        .groupBy("pair", "record_id")
        .agg(
            expr("sum(earlier) AS rows_before"),
            expr("sum(later) AS rows_after"),
            expr("sum(greatest(earlier - later, 0)) AS rows_removed"),
            expr("sum(greatest(later - earlier, 0)) AS rows_added"),
        )
    )
    change_type_sql = "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'withdrawn' ELSE 'changed' END"
    changed = record_diffs.filter("rows_removed + rows_added > 0")
    return changed.selectExpr(
        "pair.*",
        "record_id",
        f"{change_type_sql} AS change_type",
        "* EXCEPT (pair, record_id)",
    )


def find_skipped_duplicates(crashes: DataFrame, feed: DataFrame) -> DataFrame:
    """Find feed entries that ingestion skips as duplicates, with the fields that differ from the retained record.

    A null `kept_seq_no` means that the stored row is retained. Entries with changes are updates that get dropped.
    """
    entries = with_named_fields(
        feed.filter(entry_rejection_reason().isNull()), [ROW_ID]
    ).select(ROW_ID, "seq_no", "entry")
    matched_crashes = crashes.join(
        entries.select(ROW_ID).distinct(), ROW_ID, "left_semi"
    )
    stored = matched_crashes.selectExpr(
        ROW_ID, "bigint(NULL) AS seq_no", f"array({', '.join(CRASH_FIELDS)}) AS entry"
    )
    # Wrap the join key in a struct to make the join null-safe.
    retained = first_per_key(
        stored.unionByName(entries), [ROW_ID], ["seq_no"]
    ).selectExpr("struct(row_id) AS id", "seq_no AS kept_seq_no", "entry AS kept")
    skipped = join_lookup(
        entries.withColumn("id", struct(ROW_ID)), retained, ["id"]
    ).filter("NOT seq_no <=> kept_seq_no")
    diff_sql = f"filter({string_array_sql(CRASH_FIELDS)}, (name, place) -> NOT get(entry, place) <=> get(kept, place))"
    return skipped.withColumn("changed", expr(diff_sql)).selectExpr(
        "seq_no",
        ROW_ID,
        "kept_seq_no",
        "size(changed) AS changed_count",
        "array_join(changed, ',') AS changed_fields",
    )
