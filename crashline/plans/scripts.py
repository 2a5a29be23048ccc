"""Run SQL scripts written for a relational database and persist their results."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashline.functions.literals import deduplicate_column_names, quoted
from crashline.session import run_in_parallel
from crashline.sinks.versioned import VersionedFolder

_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*|"(?:[^"]|"")*"|`(?:[^`]|``)*`|\b[rR]'[^']*'|'(?:[^']|'')*'|.""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def split_statements(script: str) -> list[str]:
    """Split a script into statements, stripping comments and rewriting quotes to work under any Spark config.

    As in standard SQL, double quotes delimit identifiers, and a backslash in a string literal is not an escape.
    """
    statements, offset = [""], 0
    while offset < len(script):
        token = _TOKEN_PATTERN.match(script, offset)[0]
        offset = (
            _find_comment_end(script, offset) if token == "/*" else offset + len(token)
        )
        if token == ";":
            statements.append("")
        else:
            statements[-1] += (
                " " if token.startswith(("--", "/*")) else _to_spark_token(token)
            )
    return [statement.strip() for statement in statements if statement.strip()]


class StoredResults:
    """Script results, stored as one table per statement. Each run replaces all tables atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = VersionedFolder(spark, location)

    def write(self, results: list[DataFrame]) -> list[int]:
        tables = {
            f"statement_{statement_no}": _sanitize_columns(df)
            for statement_no, df in enumerate(results, 1)
        }
        with self.folder.draft() as draft:
            draft.clear(*draft.datasets)
            draft.notes = {name: df.schema.jsonValue() for name, df in tables.items()}
            return run_in_parallel(
                draft.spark,
                *(partial(draft.append, name, df) for name, df in tables.items()),
            )

    def read(self, statement_no: int) -> DataFrame:
        """Read the result of a statement by its 1-based position in the script."""
        version = self.folder.latest()
        name = f"statement_{statement_no}"
        return version.read(StructType.fromJson(version.notes[name]), name)


def _find_comment_end(script: str, start: int) -> int:
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError(f"the comment at character {start} is not closed")


def _to_spark_token(token: str) -> str:
    if len(token) > 1 and token[0] == '"':
        return "`" + token[1:-1].replace('""', '"').replace("`", "``") + "`"
    return (
        quoted(token[1:-1].replace("''", "'"))
        if len(token) > 1 and token[0] == "'"
        else token
    )


def _sanitize_columns(df: DataFrame) -> DataFrame:
    """Deduplicate column names and cast void columns to string, so that a query result can be stored as a table."""
    df = df.toDF(*deduplicate_column_names(df.columns))
    void_casts = {
        name: df[index].cast("string")
        for index, (name, dtype) in enumerate(df.dtypes)
        if dtype == "void"
    }
    return df.withColumns(void_casts)
