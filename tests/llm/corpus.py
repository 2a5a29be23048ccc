"""Builders and assertion helpers for small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from crashline.llm.tables import SCHEMAS
from crashline.sources.tables import table_path
from crashline.statements import statement
from tests.comparing import assert_same_rows, physical_plan
from tests.samples import make_df

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    *"_values _found _block _size _end _visit _dropped _leaks _paths _lane _slot group_rows".split(),
    *"document first lines windows block offset quota weight origin leader node sketch seeds start words".split(),
    *"features number paragraph host page paths row change quality _VALUES_".split(),
    "odd.name",
)


def make_prose(seed, num_words: int = 80) -> str:
    """Generate text that passes the quality rules and shares no word trigram with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 1
            else "".join(rng.choices("abcdefghiklmnoprstuv", k=6))
        )
        for i in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return `text` with the words at the given positions replaced."""
    return " ".join(
        f"{word}x" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, *records: str | tuple | dict | None) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0), (doc_id, text) tuples or row dicts."""

    def to_row(index: int, record) -> dict:
        doc_id, text = record if isinstance(record, tuple) else (index, record)
        return (
            record
            if isinstance(record, dict)
            else {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        )

    return make_df(
        spark,
        [to_row(index, record) for index, record in enumerate(records)],
        SCHEMAS["documents"],
    )


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with internal and output names, plus a map column Spark can neither hash nor sort."""
    conflicting_cols = {
        name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)
    }
    return df.withColumns(conflicting_cols | {"tags": expr("map('a', 1)")})


def assert_conflicting_columns_preserved(result: DataFrame) -> list:
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    return rows


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not any(
        node in physical_plan(result) for node in ("Python", "Pandas", "Arrow")
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def assert_matches_sql(query, spark: SparkSession, data_dir: str) -> None:
    path = Path(table_path(data_dir, "documents"))
    connection = duckdb.connect()
    connection.read_parquet(
        str(path / "*.parquet" if path.is_dir() else path)
    ).create_view("documents")
    result = query(spark, data_dir)
    expected = connection.sql(statement(query.__name__))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def edit_distances(pattern: list, text: list, free_start: bool) -> list[int]:
    """Return the last row of the Levenshtein matrix: the distance from `pattern` to `text` at each end position."""
    row = [0 if free_start else end for end in range(len(text) + 1)]
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (pattern_token != text_token),
                    prev_row[end + 1] + 1,
                    row[end] + 1,
                )
            )
    return row
