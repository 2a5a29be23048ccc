import pytest
from pyspark.sql.functions import collect_list

from crashline.llm.quality_rules import (
    COUNTS,
    RATIOS,
    QualityRule,
    apply_rules,
    filter_passing_documents,
    rules_from_table,
)
from crashline.llm.queries import rule_verdicts
from tests.comparing import physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import make_df, values


def test_counts_match_hand_computed_values(spark):
    (row,) = apply_rules(
        documents(spark, "The a b c\n\n \t\n- é😀 <#>...\x0bx\nThe a b c\na b\xa0c")
    ).collect()
    assert {name: row[name] for name in COUNTS} == {
        "n_words": 14,
        "word_chars": 26,
        "n_symbols": 3,
        "n_capitals": 2,
        "n_stop_words": 5,
        "n_repeat_words": 8,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 0,
    }


def test_overlapping_repeats_count_each_word_once(spark):
    result_df = apply_rules(
        documents(
            spark,
            "x x x",
            "x x x x",
            "a b a b a",
            "a b c d a b c",
            "a b c A b c",
            "a b",
        )
    )
    assert [count for _, count in values(result_df, "doc_id", "n_repeat_words")] == [
        0,
        4,
        5,
        6,
        0,
        0,
    ]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    hashed_df = spark.range(400_000).selectExpr(
        "string(id) AS word", "xxhash64(string(id), 'b', 'c') >> 32 AS hash"
    )
    word_a, word_b = (
        hashed_df.groupBy("hash")
        .agg(collect_list("word").alias("all"))
        .filter("size(all) = 2")
        .first()["all"]
    )
    result_df = apply_rules(
        documents(
            spark,
            f"{word_a} b c {word_b} b c",
            f"{word_a} b c {word_b} b c x {word_a} b c",
        )
    )
    assert values(result_df, "doc_id", "n_repeat_words") == [(0, 0), (1, 6)]


def test_each_default_rule_rejects_matching_low_quality_text(spark):
    lines = [make_prose(seed, 10) for seed in range(10)]
    failing_text_by_rule = {
        "too_short": make_prose(1, 49),
        "repeated_words": " ".join([make_prose(1, 30)] * 2),
        "odd_word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in make_prose(1).split()
        ),
        "many_symbols": make_prose(1).replace("a", "#"),
        "mostly_capitals": make_prose(1).upper(),
        "few_stop_words": " ".join(
            word for word in make_prose(1).split() if len(word) > 3
        ),
        "repeated_lines": "\n".join(
            [make_prose(1), *["again"] * 3, "end", "again", "again"]
        ),
        "only_bullets": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}…" for line in lines),
    }
    result_df = apply_rules(
        documents(spark, make_prose(1, 50), *failing_text_by_rule.values())
    )
    expected = [
        (0, True, []),
        *(
            (doc_id, False, [rule_name])
            for doc_id, rule_name in enumerate(failing_text_by_rule, 1)
        ),
    ]
    assert values(result_df, "doc_id", "kept", "failed_rules") == expected


def test_rules_from_table_have_inclusive_bounds(spark):
    thresholds_df = make_df(
        spark,
        [("size", "n_words", 2, 3)],
        "name string, signal string, least int, most int",
    )
    docs_df = documents(spark, "a", "a b", "a b c", "a b c d")
    assert values(
        filter_passing_documents(docs_df, rules_from_table(thresholds_df)), "doc_id"
    ) == [1, 2]
    assert filter_passing_documents(docs_df, []).count() == 4


@pytest.mark.parametrize("arguments", [("x", "n_wrods", 1), ("x", "n_words")])
def test_invalid_rule_raises_value_error(arguments):
    with pytest.raises(ValueError, match="rule x"):
        QualityRule(*arguments)


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark,
        {},
        (1, ""),
        (2, make_prose(1)),
        (2, make_prose(1)),
        (3, make_prose(2, 200_000)),
        (4, "x " * 200_000),
    )
    rows = assert_conflicting_columns_preserved(
        apply_rules(with_conflicting_columns(docs_df, "kept", "N_WORDS")).orderBy(
            "doc_id"
        )
    )
    assert [(row.n_words, row.n_repeat_words, row.kept) for row in rows] == [
        *[(0, 0, False)] * 2,
        *[(80, 0, True)] * 2,
        (200_000, 0, True),
        (200_000, 200_000, False),
    ]
    assert not any(rows[0][name] for name in (*COUNTS, *RATIOS))
    assert apply_rules(documents(spark)).isEmpty()


def test_rule_results_match_sql_and_labels(spark, sample_dir):
    assert_matches_sql(rule_verdicts, spark, sample_dir)
    passed_by_id = dict(
        values(
            rule_verdicts(spark, sample_dir).filter("n_words >= 50"), "doc_id", "kept"
        )
    )
    labels = [
        label
        for label in read_stored_rows(sample_dir, "labels")
        if label["doc_id"] in passed_by_id
    ]
    assert sum(
        passed_by_id[label["doc_id"]] == label["quality"] for label in labels
    ) >= 0.99 * len(labels)


def test_rules_run_without_shuffle_or_python_udfs(spark, sample_dir):
    result_df = rule_verdicts(spark, sample_dir)
    assert_no_python_udfs(result_df)
    assert "Exchange" not in physical_plan(
        result_df
    ) and "Generate" not in physical_plan(result_df)
