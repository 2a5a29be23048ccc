"""Replace and query relational database tables over JDBC.

The default is an embedded, in-memory Derby database. It is visible only within its own process, so it suits local
sessions; on a cluster, configure a PostgreSQL server in the session settings.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashline.session import run_in_parallel
from crashline.sinks.catalog import validate_identifier
from crashline.sinks.files import generate_unique_id
from crashline.sinks.scratch import materialize_with_count

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.crashline.database."

# A scale of 17 round-trips doubles from 0.1 up; 31 is Derby's maximum precision.
_DECIMAL = "DECIMAL(31,17)"
_COLUMN_TYPES = {
    "timestamp_ntz": "TIMESTAMP",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": _DECIMAL,
}
_TIMESTAMP_TEXT_TYPE = "VARCHAR(29)"
_DERBY_MAX_VARCHAR_LENGTH = 32_672
_DUPLICATE_DATABASE = "42P04"
_MAX_LOAD_ATTEMPTS = 3


class LoadResult(NamedTuple):
    rows: int
    values_rounded: int


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `admin_url` points to another database on the server, used to create `name`."""

    spark: SparkSession
    url: str = "jdbc:derby:memory:traffic"
    admin_url: str | None = None
    name: str = "traffic"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Build a client from the `spark.crashline.database.<field>` settings, using defaults for unset fields."""
        types = {
            "url": str,
            "admin_url": str,
            "name": str,
            "user": str,
            "password": str,
            "connections": int,
        }
        config = {name: spark.conf.get(SETTINGS_PREFIX + name, None) for name in types}
        return cls(
            spark,
            **{
                name: types[name](value)
                for name, value in config.items()
                if value is not None
            },
        )

    def create(self) -> None:
        """Create the database if it does not exist. Creating one on a server requires `admin_url`."""
        if self._is_derby:
            # By default, Derby writes a log file to the working directory.
            properties = self.spark._jvm.java.lang.System.getProperties()
            properties.putIfAbsent(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
            self._execute(url=f"{self.url};create=true")
        elif self.admin_url:
            try:
                with self._connection(self.admin_url) as connection:
                    connection.createStatement().execute(
                        f"CREATE DATABASE {validate_identifier(self.name)}"
                    )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() != _DUPLICATE_DATABASE:
                    raise

    def replace_table(self, table: str, df: DataFrame) -> LoadResult:
        """Load `df` into a staging table, then swap it in for `table` in one transaction.

        Values that exceed the decimal scale are rounded and counted; an overflow fails the load. A task that is lost
        just after committing inserts duplicates when retried, so the row count is verified before the swap and the
        load is retried on a mismatch.
        """
        observation = Observation()
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        rounded_counts = (
            F.expr(f"count_if({name} != try_cast({name} AS {_DECIMAL}))")
            for name in double_cols
        )
        observed = df.observe(
            observation, sum(rounded_counts, F.expr("count(NULL)")).alias("rounded")
        )
        jdbc_df, expected = materialize_with_count(
            observed.selectExpr(*map(_jdbc_column_expr, df.dtypes)), "database"
        )
        text_types, batches = self._plan_text(jdbc_df)
        types = {
            name: text_types[name] if dtype == "string" else _COLUMN_TYPES[dtype]
            for name, dtype in df.dtypes
        }
        cast_cols = [
            name
            for name in types
            if types[name] == "TIMESTAMP" and self._moves_inserted_times()
        ]
        for _ in range(_MAX_LOAD_ATTEMPTS):
            with self._staging_table(
                table, types | dict.fromkeys(cast_cols, _TIMESTAMP_TEXT_TYPE)
            ) as staging:
                run_in_parallel(
                    self.spark,
                    *(partial(self._append, staging, batch) for batch in batches),
                )
                loaded = self._count(staging)
                if loaded == expected:
                    self._execute(
                        *self._drop_if_present(table),
                        *self._take_over(staging, table, types, cast_cols),
                    )
                    return LoadResult(loaded, observation.get["rounded"])
                log.warning(
                    "loaded %d rows into %s instead of %d", loaded, staging, expected
                )
        raise RuntimeError(f"could not load exactly {expected} rows for {table}")

    def query(
        self, statement: str, split: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Run a query in the database.

        For a parallel read, `split` gives a numeric partition column and its approximate lower and upper bounds.
        """
        options = {
            "url": self.url,
            "dbtable": f"({statement}) answer",
            "fetchsize": 10_000,
            **self._properties,
        }
        if split:
            options |= dict(
                zip(("partitionColumn", "lowerBound", "upperBound"), split, strict=True)
            )
            options["numPartitions"] = self.connections
        result_df = self.spark.read.format("jdbc").options(**options).load()
        return result_df.toDF(*(name.lower() for name in result_df.columns))

    def count_by(
        self, table: str, text_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        """Count rows grouped by `text_cols`, pushing the aggregation down to the database.

        Derby ignores trailing spaces when comparing strings, so their lengths are added to the grouping keys. It
        cannot group by values over its VARCHAR limit, so those rows are fetched and counted in Spark.
        """
        keys, length_filter = list(text_cols), "1 = 1"
        if self._is_derby:
            keys = [
                f"CAST({c} AS VARCHAR({_DERBY_MAX_VARCHAR_LENGTH}))" for c in text_cols
            ]
            length_filter = " AND ".join(
                f"COALESCE(LENGTH({c}), 0) <= {_DERBY_MAX_VARCHAR_LENGTH}"
                for c in text_cols
            )
        counts_df = self.query(
            f"""SELECT {", ".join(f"{key} AS {c}" for key, c in zip(keys, text_cols, strict=True))},
                CAST(COUNT(*) AS BIGINT) AS {count_col} FROM {validate_identifier(table)} WHERE {length_filter}
                GROUP BY {", ".join([*keys, *(f"LENGTH({c})" for c in text_cols)])}"""
        )
        oversized_df = self.query(
            f"SELECT {', '.join(text_cols)} FROM {table} WHERE NOT ({length_filter})"
        )
        return counts_df.union(oversized_df.groupBy(*text_cols).count())

    def read_table(
        self, table: str, schema: StructType, split: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Read a table written by `replace_table`, casting its columns back to their original types."""
        dtypes = {column.name: column.dataType.simpleString() for column in schema}
        columns = (
            self._clock_text(name) if dtype == "timestamp_ntz" else name
            for name, dtype in dtypes.items()
        )
        raw_df = self.query(
            f"SELECT {', '.join(columns)} FROM {validate_identifier(table)}", split
        )
        return raw_df.selectExpr(
            *(f"cast({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items())
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _properties(self) -> dict[str, str]:
        """JDBC connection properties. `stringtype` lets PostgreSQL accept strings for timestamp columns."""
        properties = {
            "user": self.user,
            "password": self.password,
            "stringtype": "unspecified",
        }
        return {name: value for name, value in properties.items() if value is not None}

    def _moves_inserted_times(self) -> bool:
        """Return whether the database may shift timestamps on insert.

        Derby shifts timestamps in the system time zone's DST gap unless they are parsed by its TIMESTAMP function.
        """
        return (
            self._is_derby
            and not self.spark._jvm.java.time.ZoneId.systemDefault()
            .getRules()
            .isFixedOffset()
        )

    def _clock_text(self, name: str) -> str:
        """Build SQL to format a timestamp as a string. Derby's cast shifts values in the system time zone's DST gap."""
        expr = f"CAST({name} AS {_TIMESTAMP_TEXT_TYPE})"
        if self._is_derby:
            separators = {"MONTH": "-", "DAY": " ", "HOUR": ":", "MINUTE": ":"}
            part_exprs = (
                f"TRIM(CHAR({part}({name}))) || '{separator}'"
                for part, separator in separators.items()
            )
            expr = " || ".join(
                [f"SUBSTR({expr}, 1, 5)", *part_exprs, f"SUBSTR({expr}, 18)"]
            )
        return f"{expr} AS {name}"

    def _plan_text(self, df: DataFrame) -> tuple[dict[str, str], list[DataFrame]]:
        """Return the SQL type of each string column and the batches to insert.

        Derby limits VARCHAR length and rejects the way Spark binds VARCHAR nulls. For Derby, rows are therefore
        batched by which columns are null, and each batch omits those columns.
        """
        text_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        if not (self._is_derby and text_cols):
            return dict.fromkeys(text_cols, "VARCHAR"), [df]
        null_pattern = F.expr(
            "concat_ws(' ', "
            + ", ".join(f"nvl2({c}, NULL, '{c}')" for c in text_cols)
            + ")"
        )
        max_lengths = (
            F.expr(f"coalesce(max(octet_length({c})), 0) AS {c}") for c in text_cols
        )
        pattern_stats = (
            df.groupBy(null_pattern.alias("_nulls")).agg(*max_lengths).collect()
        )
        clob_cols = {
            c
            for c in text_cols
            for row in pattern_stats
            if row[c] > _DERBY_MAX_VARCHAR_LENGTH
        }
        types = {
            c: "CLOB" if c in clob_cols else f"VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})"
            for c in text_cols
        }
        return types, [
            df.filter(null_pattern == row["_nulls"]).drop(*row["_nulls"].split())
            for row in pattern_stats
        ]

    def _append(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="append", properties=self._properties)

    @contextmanager
    def _staging_table(self, table: str, types: dict[str, str]) -> Iterator[str]:
        staging = f"{validate_identifier(table)}_{generate_unique_id()}"
        self._execute(_create_table_sql(staging, types))
        try:
            yield staging
        finally:
            self._execute(*self._drop_if_present(staging))

    def _take_over(
        self, staging: str, table: str, types: dict[str, str], cast_cols: list[str]
    ) -> list[str]:
        """Build SQL to promote the staging table to `table`, converting `cast_cols` from strings to timestamps."""
        if cast_cols:
            columns = ", ".join(
                f"TIMESTAMP({name})" if name in cast_cols else name for name in types
            )
            return [
                _create_table_sql(table, types),
                f"INSERT INTO {table} SELECT {columns} FROM {staging}",
            ]
        return [
            (
                f"RENAME TABLE {staging} TO {table}"
                if self._is_derby
                else f"ALTER TABLE {staging} RENAME TO {table}"
            )
        ]

    def _drop_if_present(self, table: str) -> list[str]:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            result_set = metadata.getTables(
                None, connection.getSchema(), stored_name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == stored_name:
                    return [f"DROP TABLE {table}"]
        return []

    def _count(self, table: str) -> int:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _execute(self, *statements: str, url: str | None = None) -> None:
        """Execute statements in a single transaction."""
        with self._connection(url) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _connection(self, url: str | None = None) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(url or self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _create_table_sql(table: str, types: dict[str, str]) -> str:
    columns = ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
    return f"CREATE TABLE {table} ({columns})"


def _jdbc_column_expr(column: tuple[str, str]) -> str:
    """Build the SQL expression that prepares a column for a JDBC write.

    `timestamp_ntz` values are sent as strings, because JDBC would apply the system time zone.
    """
    name, dtype = column
    if dtype == "timestamp_ntz":
        return f"string({name}) AS {name}"
    if dtype == "double":
        overflow_error = f"raise_error('{name} does not fit {_DECIMAL}: ' || {name})"
        return f"nvl2({name}, coalesce(try_cast({name} AS {_DECIMAL}), {overflow_error}), NULL) AS {name}"
    return name
