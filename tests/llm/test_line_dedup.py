import random

from crashline.llm.line_dedup import dedup_lines
from crashline.llm.queries import without_repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import values


def brute_force_line_dedup(texts: list[str]) -> list[str]:
    seen_windows, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for window in zip(
            nonblank_lines, nonblank_lines[1:], nonblank_lines[2:], strict=False
        ):
            indices, content = zip(*window, strict=True)
            removed_indices.update(
                range(indices[0], indices[-1] + 1) if content in seen_windows else ()
            )
            seen_windows.add(content)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    docs_df = documents(
        spark,
        "a\nb\nc\nd",
        "x\na\n\n b \r\nc\nd\n\ny\nb\nc\nd",
        "a\nb\nz\nc\nd",
        "p\nq\nr\np\nq\nr",
    )
    rows = dedup_lines(docs_df).orderBy("doc_id").collect()
    assert [
        (row.text, list(map(tuple, row.removed_spans)), row.removed_lines)
        for row in rows
    ] == [
        ("a\nb\nc\nd", [], 0),
        ("x\n\ny", [(1, 6), (8, 11)], 8),
        ("a\nb\nz\nc\nd", [], 0),
        ("p\nq\nr", [(3, 6)], 3),
    ]


def test_random_texts_with_skewed_window_match_brute_force(spark, as_if_large):
    rng = random.Random(6)
    fragments = ["a", "b", "c", "d", "e", "f", "", " ", "menu\nhome\nabout"]
    texts = ["\n".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)]
    result_df = dedup_lines(documents(spark, *texts).repartition(3))
    assert values(result_df, "doc_id", "text") == [
        *enumerate(brute_force_line_dedup(texts))
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    docs_df = documents(
        spark,
        {},
        (None, "a\nb\nc"),
        (1, ""),
        *[(2, "a\nb\nc")] * 2,
        (3, long_text),
        (4, f"{long_text}\nend"),
    )
    result_df = dedup_lines(with_conflicting_columns(docs_df, "removed_lines"))
    assert_conflicting_columns_preserved(result_df)
    assert values(result_df, "doc_id", "text", "removed_lines") == [
        (1, "", 0),
        *[(2, "a\nb\nc", 0)] * 2,
        (3, long_text, 0),
        (4, "end", 50_000),
        (None, "", 3),
        (None, None, 0),
    ]
    assert dedup_lines(documents(spark)).isEmpty()


def test_keeps_shared_window_once_for_distinct_texts_with_same_id(spark):
    assert values(
        dedup_lines(documents(spark, (1, "a\nb\nc\nx"), (1, "a\nb\nc\ny"))),
        "removed_lines",
    ) == [0, 3]


def test_sample_matches_brute_force(spark, sample_dir):
    docs = sorted(
        read_stored_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    result_df = without_repeated_lines(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert [
        text for _, text in values(result_df, "doc_id", "text")
    ] == brute_force_line_dedup([doc["text"] for doc in docs])
