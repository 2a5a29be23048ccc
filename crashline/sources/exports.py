"""Batch and streaming readers for export files.

A location ending in `.parquet` is an archive, where `file_id` gives the delivery order. Each file is stored either
as a single `body`, or split at arbitrary offsets into `text` blocks with a `format` and an ascending `block_id`.

Any other location is a file, folder or glob of raw UTF-8 exports. These are only listed here; their contents are
read during ingestion. Their `file_id` is the modification time in microseconds, so a file that arrives under the
same name with a different time or size is a new delivery. `order` sets the ingestion order: "name" for a natural
sort of the full file name (digit sequences compare numerically), or "time" for modification time.
"""

import re
from collections.abc import Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, lower, substring_index, when

FILE_KEY = ("file_id", "file_name")
FILE_ORDER = ("sort_key", *FILE_KEY)
FILE_COLUMNS = (*FILE_ORDER, "file_size", "format")
OK = "ok"

_ARCHIVE_SCHEMA = "file_id bigint, file_name string, body string, format string, block_id bigint, text string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SORT_KEYS = {
    "name": rf"regexp_replace(regexp_replace(file_name, r'\d+', '{'0' * 20}$0'), r'0*(\d{{20,}})', '$1')",
    "time": "''",
}


def read_exports(spark: SparkSession, location: str, order: str = "name") -> DataFrame:
    if _is_archive(location):
        return spark.read.schema(_ARCHIVE_SCHEMA).parquet(str(location))
    files_df = spark.read.load(str(location), format="binaryFile")
    listing = _select_file_metadata(files_df).toArrow()
    # Spark lists zero-byte files but skips them when scanning.
    scanned = {urlsplit(path).path for path in listing["path"].to_pylist()}
    skipped = [
        path for path in files_df.inputFiles() if urlsplit(path).path not in scanned
    ]
    empty = pa.Table.from_pylist(
        [{"path": path, "file_id": 0, "file_size": 0} for path in skipped],
        listing.schema,
    )
    return _with_file_names(
        spark.createDataFrame(pa.concat_tables([listing, empty]).combine_chunks()),
        location,
        order,
    )


def read_exports_stream(
    spark: SparkSession, location: str, order: str = "name"
) -> DataFrame:
    """Read exports as a stream. Each path is processed only once; use `read_exports` for files modified in place."""
    if _is_archive(location):
        return spark.readStream.schema(_ARCHIVE_SCHEMA).parquet(str(location))
    files_df = spark.readStream.schema(_BINARY_FILE_SCHEMA).load(
        str(location), format="binaryFile"
    )
    return _with_file_names(_select_file_metadata(files_df), location, order)


def filter_by_format(exports: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Filter exports to the given formats, adding defaults for missing FILE_COLUMNS.

    A missing format is inferred from the file extension, falling back to the first of `formats`.
    """
    defaults = {
        "sort_key": lit(""),
        "file_size": expr("-1L"),
        "format": expr("string(NULL)"),
    }
    exports = exports.withColumns(
        {name: value for name, value in defaults.items() if name not in exports.columns}
    )
    extension = lower(substring_index("file_name", ".", -1))
    resolved_format = coalesce(
        "format", when(extension.isin(*formats), extension), lit(formats[0])
    )
    return exports.withColumn("format", resolved_format).filter(
        col("format").isin(*formats)
    )


def _is_archive(location: str) -> bool:
    return str(location).rstrip("/").endswith(".parquet")


def _select_file_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "_metadata.file_path AS path",
        "unix_micros(modificationTime) AS file_id",
        "length AS file_size",
    )


def _with_file_names(listing: DataFrame, location: str, order: str) -> DataFrame:
    """Add `file_name` and `sort_key` columns. Folders matched by a glob are included in the file name."""
    if order not in _SORT_KEYS:
        raise ValueError(
            f"files are ordered by {' or '.join(_SORT_KEYS)}, not by {order}"
        )
    glob_match = re.search(r"[*?\[{].*", str(location))
    depth = 1 + (glob_match[0].count("/") if glob_match else 0)
    name_expr = f"url_decode(replace(substring_index(path, '/', -{depth}), '+', '%2B'))"
    named_df = listing.withColumn("file_name", expr(name_expr))
    return named_df.withColumn("sort_key", expr(_SORT_KEYS[order]))
