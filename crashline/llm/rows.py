"""DataFrame helpers that tolerate arbitrary extra columns and duplicate IDs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "_values")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def document_key() -> Column:
    """Build the join and sort key for documents: the ID (nulls last), then a hash of the text."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def with_findings(
    docs: DataFrame, findings: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join `findings` to `docs` and add the struct fields built from each matched row (null if unmatched).

    `findings` must have at most one row per `document`, the join key produced by `document_key`.
    """
    temp_col = unique_column_name(docs, "_found")
    packed = findings.select(struct("*").alias(temp_col)).hint("merge")
    joined = docs.join(packed, document_key() == col(temp_col)["document"], "left")
    return with_struct_fields(joined, build_fields(col(temp_col))).drop(temp_col)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `keys`, so the result does not depend on partitioning."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    normalized_hash = pmod(xxhash64(*keys), lit(1 << 53)) / (1 << 53)
    # Pre-filter so that each partition does not send `max_rows` rows to the task that applies the global limit.
    return (
        df.filter(normalized_hash < 2 * max_rows / row_count)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
