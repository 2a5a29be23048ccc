"""Column expressions for text and for spans of words or lines.

Words are delimited by ASCII whitespace. Null text has no words.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    array_remove,
    coalesce,
    flatten,
    get,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def trim_whitespace(line: Column) -> Column:
    return regexp_extract(line, r"(?s)\S(?:.*\S)?", 0)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval [start, end)."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        sort_array(spans["start"]),
        lambda starts: let(sort_array(spans["end"]), lambda ends: merge(starts, ends)),
    )


def covered_count(merged_spans: Column) -> Column:
    return aggregate(
        merged_spans, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(items: Column, merged_spans: Column) -> Column:
    """Remove the array elements covered by `merged_spans`."""

    def slice_uncovered(array: Column) -> Column:
        starts = array_prepend(merged_spans["end"], 0)
        ends = array_append(merged_spans["start"], size(array))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
            )
        )

    return let(items, slice_uncovered)
