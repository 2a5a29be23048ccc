"""What the queries return, stated a second time in plain DuckDB SQL so that tests can compare the two.

Each statement lies in the `sql` folder beside its query's code and reads the input tables by name.
`${other}` stands for the statement in `other.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda used: f"(\n{statement(used[1])})", text)
