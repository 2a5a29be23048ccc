"""Helpers for comparing query results with their reference SQL and inspecting query execution."""

import math
import re
from collections.abc import Callable
from itertools import takewhile
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from crashline.sinks.files import generate_unique_id
from crashline.sources.tables import SCHEMAS, table_path
from crashline.statements import statement

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_statement(result: DataFrame, query_name: str, data_dir: str) -> None:
    expected = open_tables(data_dir).sql(statement(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), (got, wanted)
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_subplans(df: DataFrame) -> list[str]:
    """Return the physical plan subtree below each shuffle exchange."""
    nodes = [
        (re.match(r"[ :+-]*", line).end(), line)
        for line in physical_plan(df).splitlines()
    ]

    def get_subplan(index: int) -> str:
        return "\n".join(
            line
            for _, line in takewhile(
                lambda node: node[0] > nodes[index][0], nodes[index + 1 :]
            )
        )

    return [
        get_subplan(i)
        for i, (depth, line) in enumerate(nodes)
        if line[depth:].startswith("Exchange")
    ]


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows read from files by a plan with one scan and no shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total input records across all jobs run by `action`. A cached batch counts as one record."""
    context = spark.sparkContext._jsc.sc()
    tag = generate_unique_id()
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    # A long-running session soon evicts skipped stages from the status store. They read no input.
    retained_stages = (
        stage for stage in stages if tracker.getStageInfo(stage).isDefined()
    )
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained_stages
    )


def max_shuffle_rows(df: DataFrame) -> int:
    """Return the number of rows written by the largest shuffle in the plan."""

    def get_max_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_rows(node.plan())
        if node.nodeName() == "InMemoryTableScan":
            return get_max_rows(node.relation().cachedPlan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        rows_written = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                rows_written,
                *(get_max_rows(children.apply(i)) for i in range(children.size())),
            ]
        )

    df.collect()
    return get_max_rows(df._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
