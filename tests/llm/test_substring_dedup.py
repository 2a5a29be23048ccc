import random
from collections import defaultdict
from itertools import pairwise

from crashline.llm.chaining import (
    MaxFenwickTree,
    find_collinear_chains,
    extend_alignment,
)
from crashline.llm.queries import without_repeated_passages
from crashline.llm.substring_dedup import PassageSearch, dedup_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edit_distances,
    replace_words,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import values


def assert_sound_and_complete(
    texts: dict[int, str], rows: list, min_words: int
) -> None:
    """Assert that removed passages match their sources within the reported edits and no two documents retain the same `min_words`-gram."""
    words = {doc_id: text.encode().lower().split() for doc_id, text in texts.items()}
    doc_ids_by_ngram = defaultdict(set)
    for row in rows:
        removed_indices = {
            i for passage in row.passages for i in range(passage.start, passage.end)
        }
        assert row.text.split() == [
            word
            for i, word in enumerate(texts[row.doc_id].split())
            if i not in removed_indices
        ]
        assert row.removed_words == len(removed_indices)
        for start, end, source_id, source_start, source_end, edits in row.passages:
            passage_words = words[row.doc_id][start:end]
            source_words = words[source_id][source_start:source_end]
            assert (
                source_id < row.doc_id
                and len(passage_words) >= min_words
                and edits <= 0.2 * len(passage_words)
            )
            assert (
                passage_words == source_words
                or len(passage_words) > 300
                or edit_distances(passage_words, source_words, free_start=False)[-1]
                <= edits
            )
        for start in range(len(words[row.doc_id]) - min_words + 1):
            if removed_indices.isdisjoint(range(start, start + min_words)):
                doc_ids_by_ngram[
                    b" ".join(words[row.doc_id][start : start + min_words])
                ].add(row.doc_id)
    assert max(map(len, doc_ids_by_ngram.values())) == 1


def test_fenwick_prefix_max_matches_brute_force():
    rng = random.Random(1)
    tree = MaxFenwickTree(37, -1)
    reference = [-1] * 37
    for _ in range(300):
        rank = rng.randrange(37)
        value = rng.randrange(1000)
        prefix_end = rng.randrange(38)
        tree.store(rank, value)
        reference[rank] = max(reference[rank], value)
        assert tree.below(prefix_end) == max(reference[:prefix_end], default=-1)


def test_first_chain_score_matches_quadratic_dp_optimum():
    rng = random.Random(2)
    for _ in range(50):
        matches = sorted({(rng.randrange(100), rng.randrange(100)) for _ in range(40)})
        best_scores = {}
        for x, y in matches:
            predecessor_scores = [
                score - (x - a) - (y - b)
                for (a, b), score in best_scores.items()
                if a < x and b < y
            ]
            best_scores[x, y] = 30 + max([0, *predecessor_scores])
        chains = list(find_collinear_chains(matches, reward=30))
        assert 30 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
            best_scores.values()
        )
        assert sorted(match for chain in chains for match in chain) == matches
        assert all(
            a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
        )


def test_alignment_extends_across_edits_until_texts_diverge():
    words = "++abcdefgXhijklmnopqrstuvw--------"
    source = "===abcdefghijklmnoYqrstuvw________"
    assert extend_alignment(words, source, (2, 3), 1, edit_cost=5) == (24, 23, 2)
    assert extend_alignment(words, source, (26, 26), -1, edit_cost=5) == (24, 23, 2)
    assert extend_alignment(words, source, (0, 0), -1, edit_cost=5) == (0, 0, 0)


def test_repetitive_text_has_one_seed_per_window():
    _, starts = PassageSearch().seeds(b"la " * 1000)
    assert (
        len(starts) < 70
        and max(next_start - start for start, next_start in pairwise(starts)) <= 16
    )


def test_removes_exact_and_fuzzy_duplicates_except_first_occurrence_and_short_matches(
    spark,
):
    passage = make_prose("shared", 120)
    fuzzy_passage = replace_words(passage, 30, 60).replace(
        passage.split()[90], "two words"
    )
    variants = [
        passage,
        passage.upper(),
        fuzzy_passage,
        make_prose("shared", 50),
        make_prose("shared", 49),
    ]
    texts = [
        f"{make_prose(f'a{i}', 40)}\n{variant} {make_prose(f'b{i}', 40)}"
        for i, variant in enumerate(variants)
    ]
    rows = dedup_passages(documents(spark, *texts)).orderBy("doc_id").collect()
    assert [[tuple(passage) for passage in row.passages] for row in rows] == [
        [],
        [(40, 160, 0, 40, 160, 0)],
        [(40, 161, 0, 40, 160, 4)],
        [(40, 90, 0, 40, 90, 0)],
        [],
    ]
    assert rows[1].text == f"{make_prose('a1', 40)}\n{make_prose('b1', 40)}"


def test_removes_heavily_edited_passages_with_eleven_consecutive_unchanged_words(spark):
    # Synthetic 100-word passages with 15 words replaced. Only the run of words 45 to 55 is long enough for a seed.
    edit_positions = [8, 14, 20, 26, 32, 38, 44, 56, 61, 66, 71, 76, 81, 86, 92]
    passages = [make_prose(f"shared{i}", 100) for i in range(30)]
    result_df = dedup_passages(
        documents(
            spark,
            *passages,
            *(replace_words(passage, *edit_positions) for passage in passages),
        )
    )
    removed_passages = [
        [tuple(passage) for passage in row.passages]
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert removed_passages == [[]] * 30 + [
        [(0, 100, source_id, 0, 100, 15)] for source_id in range(30)
    ]


def test_finds_passage_whose_seeds_all_first_occur_in_shorter_fragments(spark):
    words = make_prose("shared", 70).split()
    partial_copies = [
        f"{' '.join(words[start : start + 45])} {make_prose(start)}"
        for start in (0, 12, 25)
    ]
    rows = (
        dedup_passages(documents(spark, *partial_copies, *[" ".join(words)] * 2))
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(passage) for passage in row.passages] for row in rows] == [
        [],
        [],
        [],
        [],
        [(0, 70, 3, 0, 70, 0)],
    ]


def test_deduplicates_random_texts_with_skewed_passage(spark, as_if_large):
    rng = random.Random(8)
    fragments = [make_prose(seed, rng.randint(1, 14)) for seed in range(12)] + [
        make_prose("hot", 30)
    ] * 2
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(120)]
    search = PassageSearch(min_words=20, seed_words=3, window=6)
    assert_sound_and_complete(
        dict(enumerate(texts)),
        dedup_passages(documents(spark, *texts), search).collect(),
        20,
    )


def test_repetitive_duplicate_retains_fewer_than_min_words(spark):
    # All seeds in the duplicate match the start of the source, so the last few words are too short to align.
    texts = ["la " * 300] * 2
    rows = dedup_passages(documents(spark, *texts)).orderBy("doc_id").collect()
    assert_sound_and_complete(dict(enumerate(texts)), rows, 50)
    assert rows[0].removed_words == 0 and rows[1].removed_words > 250


def test_handles_edge_case_rows(spark):
    long_text = make_prose(2, 100_000)
    docs_df = documents(
        spark,
        *({}, (None, make_prose(1)), (1, "")),
        *[(2, make_prose(1))] * 2,
        *[(3, make_prose(1))] * 2,
        *(
            (3, make_prose(3)),
            (3, "short"),
            (4, long_text),
            (5, replace_words(long_text, 500)),
        ),
    )
    result_df = dedup_passages(with_conflicting_columns(docs_df, "passages"))
    assert_conflicting_columns_preserved(result_df)
    assert values(
        result_df.filter("removed_words > 0"), "doc_id", "removed_words", "text"
    ) == [
        *[(3, 80, "")] * 2,
        (5, 100_000, ""),
    ]
    assert result_df.count() == 11 and dedup_passages(documents(spark)).isEmpty()


def test_sample_output_has_no_duplicate_passages(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(sample_dir, "documents")
    }
    assert_sound_and_complete(
        texts, without_repeated_passages(spark, sample_dir).collect(), 50
    )
