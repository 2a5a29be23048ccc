"""Helpers for building small test inputs. All test data is synthetic."""

import csv
import io
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashline import schemas
from crashline.session import ROWS_PER_TASK
from crashline.sources.tables import SCHEMAS, table_path

RECEIVED_AT = datetime(2026, 1, 2)

# Force small tables through the large-data code paths: hot keys are split and joins shuffle.
LARGE_DATA_CONF = {
    ROWS_PER_TASK: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
}


def make_crash(
    row_id, crash_record_id=None, crash_date="2024-05-06T17:30:00", **fields
) -> dict:
    return {
        "row_id": row_id,
        "crash_record_id": crash_record_id,
        "crash_date": crash_date,
        **fields,
    }


def person(crash_record_id, crash_date=datetime(2024, 5, 6, 17, 30), **fields) -> dict:
    return {"crash_record_id": crash_record_id, "crash_date": crash_date, **fields}


def to_positional_entry(record: dict) -> list:
    return [record.get(name) for name in schemas.CRASH_FIELDS]


def crash_delivery(
    seq_no: int, entry: dict | list | None, received_at=RECEIVED_AT
) -> dict:
    values = to_positional_entry(entry) if isinstance(entry, dict) else entry
    return {"seq_no": seq_no, "received_at": received_at, "entry": values}


def make_person_feed_row(
    seq_no: int, crash_record_id, crash_date="05/06/2024 05:30:00 PM", **fields
) -> dict:
    return {
        "seq_no": seq_no,
        "received_at": RECEIVED_AT,
        **person(crash_record_id, crash_date, **fields),
    }


def make_export(file_id: int, body: str) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"export_{file_id}",
        "received_at": RECEIVED_AT,
        "body": body,
    }


def make_json_body(*crashes: dict | list) -> str:
    return json.dumps(
        {
            "data": [
                to_positional_entry(row) if isinstance(row, dict) else row
                for row in crashes
            ]
        }
    )


def make_csv_body(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return make_df(spark, rows, SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to `data_dir` as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _to_arrow_table(tables.get(name, [])[part::3], schema),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, sorted with nulls last. Return scalars for a single named column."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 and columns != ("*",) else rows


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
