"""Format Python values as SQL literals."""

from collections.abc import Iterable
from itertools import chain, count


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(map(quoted, values))})"


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique for Spark by suffixing case-insensitive duplicates with `_1`, `_2` and so on."""
    unique_names = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    return list(unique_names.values())
