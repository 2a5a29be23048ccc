"""Audit how cleaning and joining affect the rows of the landing tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, lit
from pyspark.sql.types import StructType

from crashline.functions.blanks import NO_DATA, NO_NUMBER
from crashline.plans.cleaning import (
    DEFAULT_CUTOFF,
    PARSERS,
    crash_passes_cutoff,
    person_passes_cutoff,
)
from crashline.schemas import CLEAN_CRASHES, CLEAN_PEOPLE, CRASH_ID

_TYPE_NAMES = {
    "timestamp_ntz": "datetime",
    "int": "integer",
    "double": "float",
    "string": "string",
}


def validate_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Check each expected column's type and that the crash id is non-null. Violations are reported, not raised."""
    actual_types = dict(df.dtypes)
    checks = []
    for field in expected_schema:
        dtype = field.dataType.simpleString()
        nullable = field.name != CRASH_ID
        null_count_sql = (
            f"count_if({field.name} IS NULL)"
            if field.name in actual_types
            else "count(*)"
        )
        checks.append(
            f"""('{table_name}' AS table_name, '{field.name}' AS column_name, '{_TYPE_NAMES[dtype]}' AS declared_type,
                 {nullable} AS nullable, count(*) AS rows_checked, {null_count_sql} AS null_rows,
                 {actual_types.get(field.name) == dtype} AND ({nullable} OR {null_count_sql} = 0) AS passed)"""
        )
    return _aggregate_to_rows(df, checks)


def audit_fill_values(
    crashes: DataFrame, people: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """For each cleaned column, count raw values that are null, empty, unparseable or equal to the fill value."""
    crash_fills = _audit_table_fill_values(
        "crash_events", crashes.filter(crash_passes_cutoff(cutoff)), CLEAN_CRASHES
    )
    return crash_fills.unionByName(
        _audit_table_fill_values(
            "crash_people", people.filter(person_passes_cutoff(cutoff)), CLEAN_PEOPLE
        )
    )


def audit_join_coverage(
    crashes: DataFrame, people: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count all landed rows by their outcome in the incidents join: matched, or the reason they are unmatched.

    Both tables are only aggregated by join key, so the join itself is never executed.
    """

    def tag_rows(df: DataFrame, table_name: str, passes_cutoff: Column) -> DataFrame:
        return df.select(
            CRASH_ID,
            lit(table_name).alias("side"),
            passes_cutoff.eqNullSafe(True).alias("passes"),
        )

    sides = ("crash_events", "crash_people")
    tagged = tag_rows(crashes, sides[0], crash_passes_cutoff(cutoff)).union(
        tag_rows(people, sides[1], person_passes_cutoff(cutoff))
    )
    counts_by_id = tagged.groupBy(CRASH_ID).agg(
        *(
            expr(f"count_if(side = '{side}' AND passes) AS {side}_kept")
            for side in sides
        ),
        *(
            expr(f"count_if(side = '{side}' AND NOT passes) AS {side}_cut")
            for side in sides
        ),
    )
    struct_exprs = []
    for side, other_side in (sides, reversed(sides)):
        joinable_count_sql = f"if({CRASH_ID} IS NULL, 0, {side}_kept)"
        count_sql_by_outcome = {
            "cut_off": f"{side}_cut",
            "null_id": f"{side}_kept - {joinable_count_sql}",
            "matched": f"if({other_side}_kept > 0, {joinable_count_sql}, 0)",
            "partner_cut_off": f"if({other_side}_kept = 0 AND {other_side}_cut > 0, {joinable_count_sql}, 0)",
            "no_partner": f"if({other_side}_kept + {other_side}_cut = 0, {joinable_count_sql}, 0)",
        }
        struct_exprs += [
            f"""('{side}' AS table_name, '{outcome}' AS outcome, coalesce(sum({count_sql}), 0) AS row_count,
                 count_if({count_sql} > 0 AND {CRASH_ID} IS NOT NULL) AS id_count)"""
            for outcome, count_sql in count_sql_by_outcome.items()
        ]
    return _aggregate_to_rows(counts_by_id, struct_exprs)


def _audit_table_fill_values(
    table_name: str, df: DataFrame, clean_schema: StructType
) -> DataFrame:
    columns = [name for name in clean_schema.names if name != CRASH_ID]
    parsed = df.withColumns(
        {f"parsed_{name}": PARSERS.get(name, col)(name) for name in columns}
    )
    fill_values = (
        dict.fromkeys(columns, f"'{NO_DATA}'")
        | dict.fromkeys(PARSERS, NO_NUMBER)
        | {"crash_date": "NULL"}
    )
    struct_exprs = [
        f"""('{table_name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
             count_if({name} IS NULL) AS nulls, count_if({name} = '') AS empties,
             count_if({name} != '' AND parsed_{name} IS NULL) AS unreadable,
             count_if(parsed_{name} = {fill_values[name]}) AS look_filled)"""
        for name in columns
    ]
    return _aggregate_to_rows(parsed, struct_exprs)


def _aggregate_to_rows(df: DataFrame, struct_exprs: list[str]) -> DataFrame:
    """Evaluate SQL structs of aggregates in a single pass and return one row per struct, even for empty input."""
    return df.agg(expr(f"array({', '.join(struct_exprs)}) AS lines")).select(
        inline("lines")
    )
