"""Removing runs of lines that the corpus already holds, with built-in functions only.

Only hashes of windows are shuffled to find the repeats, and a window that most documents share is spread over
many tasks. The texts themselves move once, to meet the positions that they lose.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crashline.llm.rows import document_key, with_findings
from crashline.llm.text import (
    covered_count,
    let,
    merge_spans,
    remove_spans,
    span,
    trim_whitespace,
)
from crashline.operators.lanes import with_group_totals
from crashline.sinks.scratch import materialize


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every window of consecutive lines that occurs earlier in the same document or in another one.

    Windows overlap. Lines are split on \\n and trimmed before comparison. Blank lines are skipped when building
    windows, and are removed only if they fall inside a removed window. Occurrences are ordered by `doc_id` (nulls
    last), then by line; different texts with the same id are ordered by hash. Every row is returned, with the updated
    `text`, the merged `removed_spans` (0-based line numbers, end exclusive) and the `removed_lines` count.

    Null texts, empty texts and texts shorter than a window are unchanged; a text with all its lines removed becomes
    empty. Rows with the same id and text count as one document and get the same result. Text length is unlimited.
    Other columns pass through unless they share a name with an output column. Empty input yields empty output.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = docs.select(
        document_key().alias("document"),
        inline(_hash_line_windows(col("text"), window_lines)),
    )
    position = struct("document", "lines")
    repeated_windows = with_group_totals(
        materialize(windows, "line-windows"),
        ["hash_1", "hash_2"],
        F.min(position).alias("first"),
        having="group_rows > 1",
    )
    duplicates = repeated_windows.filter(position != col("first"))
    removals = duplicates.groupBy("document").agg(collect_set("lines").alias("windows"))
    return with_findings(docs, removals, _remove_duplicate_lines)


def _hash_line_windows(text: Column, size: int) -> Column:
    """Return each window's line span and 128-bit hash; 64 bits would collide in a corpus of a trillion lines."""

    def hash_windows(non_blank_lines: Column) -> Column:
        def hash_window(first_line: Column, i: Column) -> Column:
            content = concat_ws(
                "\n", *(non_blank_lines[i + offset]["line"] for offset in range(size))
            )
            return struct(
                xxhash64(content).alias("hash_1"),
                xxhash64(lit(2), content).alias("hash_2"),
                span(
                    first_line["number"], non_blank_lines[i + size - 1]["number"] + 1
                ).alias("lines"),
            )

        return transform(
            F.slice(
                non_blank_lines, 1, greatest(F.size(non_blank_lines) - size + 1, lit(0))
            ),
            hash_window,
        )

    lines = transform(
        split(text, "\n"),
        lambda line, i: struct(trim_whitespace(line).alias("line"), i.alias("number")),
    )
    return let(
        F.filter(lines, lambda numbered_line: numbered_line["line"] != ""), hash_windows
    )


def _remove_duplicate_lines(removal: Column) -> Column:
    def build_result(spans: Column) -> Column:
        deduplicated_text = array_join(remove_spans(split("text", "\n"), spans), "\n")
        return struct(
            when(F.size(spans) > 0, deduplicated_text)
            .otherwise(col("text"))
            .alias("text"),
            spans.alias("removed_spans"),
            covered_count(spans).alias("removed_lines"),
        )

    return let(merge_spans(coalesce(removal["windows"], array())), build_result)
