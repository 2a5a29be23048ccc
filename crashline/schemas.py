"""Field lists and declared schemas of every table that the library reads or publishes."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_ID = "row_id"
CRASH_ID = "crash_record_id"

# Names of the positional fields in a raw crash row, in export order.
CRASH_FIELDS = tuple("""
    row_id guid meta1 created_at meta2 updated_at meta3 meta4
    crash_record_id crash_date_est_i crash_date posted_speed_limit traffic_control_device device_condition
    weather_condition lighting_condition first_crash_type trafficway_type lane_cnt alignment
    roadway_surface_cond road_defect report_type crash_type intersection_related_i private_property_i
    hit_and_run_i damage date_police_notified prim_contributory_cause sec_contributory_cause
    street_no street_direction street_name beat_of_occurrence photos_taken_i statements_taken_i dooring_i
    work_zone_i work_zone_type workers_present_i num_units most_severe_injury injuries_total injuries_fatal
    injuries_incapacitating injuries_non_incapacitating injuries_reported_not_evident injuries_no_indication
    injuries_unknown crash_hour crash_day_of_week crash_month latitude longitude location
    """.split())

CRASH_CATEGORIES = (
    "weather_condition",
    "lighting_condition",
    "prim_contributory_cause",
)
PERSON_CATEGORIES = (
    "sex",
    "injury_classification",
    "safety_equipment",
    "airbag_deployed",
    "driver_action",
    "physical_condition",
    "cell_phone_use",
)
PERSON_FIELDS = (
    CRASH_ID,
    "crash_date",
    "age",
    *PERSON_CATEGORIES,
    "person_id",
    "person_type",
    "remarks",
)


def build_schema(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema with the given columns, which default to StringType unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


_LONG = LongType()
_DOUBLE = DoubleType()
_CLOCK_TIME = TimestampNTZType()

CRASHES = build_schema(CRASH_FIELDS)
PEOPLE = build_schema(PERSON_FIELDS, crash_date=_CLOCK_TIME)

EXPORT_FILES = build_schema(
    ("file_id", "file_name", "received_at", "body"),
    file_id=_LONG,
    received_at=_CLOCK_TIME,
)
EXPORT_BLOCKS = build_schema(
    ("block_id", "file_id", "file_name", "format", "received_at", "text"),
    block_id=_LONG,
    file_id=_LONG,
    received_at=_CLOCK_TIME,
)
CRASH_FEED = build_schema(
    ("seq_no", "received_at", "entry"),
    seq_no=_LONG,
    received_at=_CLOCK_TIME,
    entry=ArrayType(StringType()),
)
PEOPLE_FEED = build_schema(
    ("seq_no", "received_at", *PERSON_FIELDS), seq_no=_LONG, received_at=_CLOCK_TIME
)

CLEAN_CRASHES = build_schema(
    (
        CRASH_ID,
        "crash_date",
        "crash_hour",
        *CRASH_CATEGORIES,
        "location",
        "latitude",
        "longitude",
    ),
    crash_date=_CLOCK_TIME,
    crash_hour=IntegerType(),
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)
CLEAN_PEOPLE = build_schema((CRASH_ID, "age", *PERSON_CATEGORIES), age=_DOUBLE)
INCIDENTS = StructType(
    [*CLEAN_CRASHES, *(field for field in CLEAN_PEOPLE if field.name != CRASH_ID)]
)
