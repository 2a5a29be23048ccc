import random

from crashline.llm.decontamination import find_best_match, decontaminate, find_leaks
from crashline.llm.queries import benchmark_leaks
from crashline.llm.tables import SCHEMAS
from tests.comparing import physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distances,
    replace_words,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import make_df, values


def benchmark(spark, *items):
    return make_df(spark, items, SCHEMAS["benchmark"])


def leaks_by_row(result) -> list[list[tuple]]:
    return [
        [tuple(leak) for leak in row.leaks]
        for row in result.orderBy("doc_id").collect()
    ]


def test_bit_parallel_edit_distance_matches_reference_implementation():
    rng = random.Random(9)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.randint(1, 90))
        text = rng.choices("abc", k=rng.randrange(120))
        distances = edit_distances(pattern, text, free_start=True)
        assert find_best_match(pattern, text) == (
            min(distances),
            distances.index(min(distances)),
        )


def test_finds_leaks_within_max_edit_distance_ignoring_case_and_punctuation(spark):
    item = make_prose(1, 20)
    docs = documents(
        spark,
        f"{make_prose(2, 10)} {item} {make_prose(3)}",
        item.upper().replace(" ", ",\n"),
        replace_words(item, 0, 4, 8, 12),
        replace_words(item, 0, 4, 8, 12, 16),
        "他问：今天的天气怎么样？",
    )
    result = find_leaks(docs, benchmark(spark, (7, item), (8, "今天的天气怎么样")))
    assert leaks_by_row(result) == [
        [(7, 0, 20, 30)],
        [(7, 0, 20, 20)],
        [(7, 4, 20, 20)],
        [],
        [(8, 0, 8, 10)],
    ]


def test_random_texts_match_brute_force_across_multiple_blocks(spark):
    rng = random.Random(4)
    items = [rng.choices("abc", k=rng.randint(5, 24)) for _ in range(20)]
    texts = [rng.choices("abc", k=rng.randrange(80)) for _ in range(60)]
    distances = [
        [min(edit_distances(item, text, free_start=True)) for item in items]
        for text in texts
    ]
    expected = [
        [(i, edits) for i, edits in enumerate(row) if edits <= len(items[i]) // 5]
        for row in distances
    ]
    docs = documents(spark, *map(" ".join, texts))
    result = find_leaks(
        docs, benchmark(spark, *enumerate(map(" ".join, items))), block_words=120
    )
    assert [[leak[:2] for leak in leaks] for leaks in leaks_by_row(result)] == expected
    assert 0 < sum(map(len, expected)) < 1000


def test_handles_edge_case_rows(spark):
    item = make_prose(1, 10)
    items = benchmark(
        spark,
        (1, item),
        (1, item),
        (None, make_prose(2, 10)),
        (3, None),
        (4, ""),
        (5, "the"),
    )
    docs = documents(
        spark,
        {},
        (1, ""),
        *[(2, f"{item} {item}")] * 2,
        (3, f"{make_prose(3, 200_000)} {make_prose(2, 10)}"),
    )
    result = find_leaks(with_conflicting_columns(docs, "leaks"), items)
    assert leaks_by_row(result) == [
        [],
        [],
        *[[(1, 0, 10, 10)]] * 2,
        [(None, 0, 10, 200_010)],
    ]
    assert {
        row.doc_id
        for row in assert_conflicting_columns_preserved(
            decontaminate(with_conflicting_columns(docs), items)
        )
    } == {None, 1}
    assert decontaminate(docs, benchmark(spark)).count() == 5
    assert find_leaks(documents(spark), items).isEmpty()


def test_finds_leaks_in_sample_data_without_shuffle(spark, sample_dir):
    items = read_stored_rows(sample_dir, "benchmark")
    docs = read_stored_rows(sample_dir, "documents")
    exact_match_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    result = benchmark_leaks(spark, sample_dir)
    assert (
        "Exchange" not in physical_plan(result)
        and physical_plan(result).count("ArrowEvalPython") == 1
    )
    flagged_ids = set(values(result.filter("contaminated"), "doc_id"))
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.3 * len(exact_match_ids)
    )
