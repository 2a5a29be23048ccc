import random
from itertools import combinations

import numpy as np
import pytest

from crashline.llm.near_dedup import (
    MinHash,
    _with_texts,
    drop_near_duplicates,
    near_duplicate_components,
)
from crashline.llm.queries import near_duplicate_groups
from crashline.llm.stars import find_min_id_components
from crashline.operators.lanes import SALT_COLUMN
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    replace_words,
    make_prose,
    with_conflicting_columns,
)
from tests.samples import make_df, values


def connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = (
            {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
            if low < high
            else component_ids
        )
    return component_ids


def brute_force_near_dedup(texts: list[str]) -> list[tuple[int, int]]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return sorted(connected_components(range(len(shingles)), edges).items())


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(bands=200)
    text = make_prose(1, 1000)
    shingles_a, shingles_b = (
        minhash.shingles(version.encode())
        for version in (text, replace_words(text, *range(0, 1000, 25)))
    )
    jaccard = len(np.intersect1d(shingles_a, shingles_b)) / len(
        np.union1d(shingles_a, shingles_b)
    )
    assert np.mean(
        minhash.signature(shingles_a) == minhash.signature(shingles_b)
    ) == pytest.approx(jaccard, abs=0.05)


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(spark):
    # The first four texts have 100, 80, 64 and 51 shingles. Consecutive pairs overlap by exactly 80%, except the last.
    texts = [make_prose(1, n_words) for n_words in (104, 84, 68, 55)]
    docs_df = documents(spark, *texts, "Two  WORDS", "two\nwords", "É", "é")
    assert values(
        near_duplicate_components(docs_df),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 64, 0, False),
        (3, 51, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
    ]


def test_candidate_group_spanning_many_blocks_matches_brute_force(spark, as_if_large):
    rng = random.Random(10)
    base_text = make_prose(1, 120)
    variants = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(2, 4)))
        for _ in range(60)
    ]
    texts = (
        variants
        + [replace_words(text, rng.randrange(120)) for text in variants[:30]]
        + [variants[5]] * 30
    )
    rng.shuffle(texts)
    expected = brute_force_near_dedup(texts)
    assert 10 < len({component for _, component in expected}) < 60
    result_df = near_duplicate_components(documents(spark, *texts), block_shingles=2000)
    assert values(result_df, "doc_id", "component_id") == expected


def test_documents_sharing_hot_key_slot_keep_cross_block_edges(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("crashline.operators.lanes._SLOTS", 1)
    rng = random.Random(10)
    base_text = make_prose(1, 120)
    variants = [replace_words(base_text, *rng.sample(range(120), 4)) for _ in range(60)]
    texts = variants + [replace_words(text, rng.randrange(120)) for text in variants]
    # With a single LSH bucket, texts in different blocks are compared only in the cross-block pass.
    minhash = MinHash(bands=1, band_size=1)
    texts = [
        text
        for text in texts
        if minhash.sketch(text.encode())[2] == minhash.sketch(base_text.encode())[2]
    ]
    expected = brute_force_near_dedup(texts)
    assert 10 < len({component for _, component in expected}) < len(texts) - 10
    result_df = near_duplicate_components(
        documents(spark, *texts), minhash, block_shingles=4000
    )
    assert values(result_df, "doc_id", "component_id") == expected


def test_text_used_by_many_tiles_is_salted(spark, as_if_large):
    rows = [(1, 1, 1, 150, list(range(101))), (2, 2, 1, 150, [7])]
    tiled_df = make_df(
        spark,
        rows,
        "doc_id bigint, node bigint, leader bigint, weight bigint, tiles array<bigint>",
    )
    joined_rows = _with_texts(
        tiled_df, documents(spark, (1, "leader"), (2, "member"), (3, "alone"))
    ).collect()
    text_tile_pairs = sorted(
        (row.text, assignment.tile) for row in joined_rows for assignment in row.places
    )
    assert text_tile_pairs == [
        *(("leader", tile) for tile in range(101)),
        ("member", 7),
    ]
    assert max(len(row.places) for row in joined_rows) <= 6


def test_text_sharing_hot_key_slot_appears_once_with_salt_zero(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("crashline.operators.lanes._SLOTS", 1)
    rows = [(1, 1, 1, 150, list(range(101))), (2, 2, 1, 150, [7])]
    tiled_df = make_df(
        spark,
        rows,
        "doc_id bigint, node bigint, leader bigint, weight bigint, tiles array<bigint>",
    )
    joined_df = _with_texts(tiled_df, documents(spark, (1, "leader"), (2, "member")))
    assert values(joined_df.filter(joined_df[SALT_COLUMN] == 0), "text") == [
        "leader",
        "member",
    ]


def test_near_duplicates_spanning_many_blocks_form_one_component(spark, as_if_large):
    docs_df = documents(
        spark, *(replace_words(make_prose(1, 200), position) for position in range(40))
    )
    assert (
        values(near_duplicate_components(docs_df, block_shingles=2000), "component_id")
        == [0] * 40
    )


def test_finds_connected_components_in_path_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    path = rng.sample(range(-30, 0), 30)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 160)),
        (7, 7),
    ]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    result_df = find_min_id_components(make_df(spark, edges, "x bigint, y bigint"))
    assert values(result_df, "*") == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_handles_edge_case_rows(spark):
    long_text = make_prose(2, 100_000)
    short_docs = [
        {},
        (None, make_prose(1)),
        (1, ""),
        (2, " "),
        *[(3, make_prose(1))] * 2,
        (4, make_prose(1)),
    ]
    docs_df = documents(
        spark, *short_docs, (5, long_text), (6, replace_words(long_text, 9))
    )
    assert values(
        near_duplicate_components(with_conflicting_columns(docs_df, "kept")), "*"
    ) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
        *[(3, 76, 3, True)] * 2,
        (4, 76, 3, False),
        (5, 99_996, 5, True),
        (6, 99_996, 5, False),
        (None, 0, None, True),
        (None, 76, None, True),
    ]
    assert near_duplicate_components(documents(spark)).isEmpty()


def test_id_with_multiple_texts_merges_their_components(spark):
    docs_df = documents(
        spark,
        (1, make_prose(1)),
        (2, make_prose(2)),
        (3, replace_words(make_prose(1), 0)),
        (3, make_prose(2)),
        (3, None),
        (4, "x"),
    )
    deduped_rows = assert_conflicting_columns_preserved(
        drop_near_duplicates(with_conflicting_columns(docs_df))
    )
    assert sorted(row.doc_id for row in deduped_rows) == [1, 4]


def test_sample_matches_all_pairs_sql(spark, sample_dir):
    assert_matches_sql(near_duplicate_groups, spark, sample_dir)
