import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif

from crashline.llm.mixing import MixTarget, mix_sources, compute_source_weights
from crashline.llm.queries import temperature_mix
from tests.comparing import shuffle_subplans
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import make_df, values


def collect_source_weights(spark, target: MixTarget, *token_counts: int) -> list:
    sizes_df = make_df(
        spark, [*enumerate(token_counts)], "source int, source_tokens bigint"
    )
    return compute_source_weights(sizes_df, target).orderBy("source").collect()


def make_skewed_documents(spark):
    sources = ["web"] * 400 + ["books"] * 80 + ["code"] * 20
    rows = [
        {"doc_id": doc_id, "source": source, "text": make_prose(doc_id, 10)}
        for doc_id, source in enumerate(sources)
    ]
    return documents(spark, *rows)


def test_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(
        spark, MixTarget(entropy=0.9, max_epochs=1000), 9000, 900, 100
    )
    assert -sum(row.weight * math.log(row.weight) for row in rows) == pytest.approx(
        0.9 * math.log(3)
    )
    assert rows[0].weight / rows[1].weight == pytest.approx(10 ** rows[0].exponent)
    assert sum(row.weight for row in rows) == pytest.approx(1)


def test_max_epochs_limits_upsampling(spark):
    # The square roots of 90% and 10% have a 3:1 ratio, which upsamples the small source to 2.5 epochs.
    rows = collect_source_weights(
        spark, MixTarget(entropy=1, max_epochs=2.5), 9000, 1000
    )
    assert [row.quota for row in rows] == [7500, 2500] and rows[
        0
    ].exponent == pytest.approx(0.5)


def test_balanced_sources_are_unchanged_and_budget_is_capped_by_max_epochs(spark):
    assert [
        (row.exponent, row.quota)
        for row in collect_source_weights(spark, MixTarget(), 100, 100, 0, 99)
    ] == [
        (1, 100),
        (1, 100),
        (1, 99),
    ]
    assert [
        row.quota
        for row in collect_source_weights(
            spark, MixTarget(budget_tokens=10**9), 900, 100
        )
    ] == [3600, 400]


def test_mix_fills_quotas_contiguously_and_samples_documents_evenly(spark, as_if_large):
    rows = mix_sources(
        make_skewed_documents(spark),
        MixTarget(entropy=1, max_epochs=10, budget_tokens=3300),
    ).collect()
    for source, expected_counts in {
        "web": {1},
        "books": {1, 2},
        "code": {5, 6},
    }.items():
        source_rows = [row for row in rows if row.source == source]
        assert sorted(row.token_offset for row in source_rows) == list(
            range(0, 1100, 10)
        )
        assert (
            set(Counter(row.doc_id for row in source_rows).values()) == expected_counts
        )
    assert set(
        Counter(row.source for row in rows if row.mix_position < 0.3).values()
    ) == {33}
    code_rows = sorted(
        (row for row in rows if row.source == "code"), key=lambda row: row.token_offset
    )
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in code_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(docs_df, seed):
        return values(mix_sources(docs_df, seed=seed), "doc_id", "token_offset")

    assert (
        collect_mix(make_skewed_documents(spark).repartition(5), 1)
        == collect_mix(make_skewed_documents(spark), 1)
        != collect_mix(make_skewed_documents(spark), 2)
    )


def test_handles_edge_case_rows(spark):
    text_only_doc = {"text": "no id and no source"}
    docs_df = documents(
        spark,
        {},
        (1, ""),
        text_only_doc,
        *[(2, "twice over")] * 2,
        (3, make_prose(1, 100_000)),
    )
    mixed_df = mix_sources(
        with_conflicting_columns(docs_df, "epoch", "n_tokens"), MixTarget(entropy=0)
    )
    assert_conflicting_columns_preserved(mixed_df)
    assert values(mixed_df, "doc_id", "n_tokens", "epoch") == [
        (2, 2, 0),
        (2, 2, 0),
        (3, 100_000, 0),
        (None, 5, 0),
    ]
    assert (
        mix_sources(documents(spark)).isEmpty()
        and mix_sources(documents(spark, None)).isEmpty()
    )


def test_accepts_precomputed_token_counts(spark):
    docs_df = documents(spark, "a", "b", "c").withColumn(
        "n_tokens", nullif("doc_id", lit(1)) * 7
    )
    assert values(
        mix_sources(docs_df, tokens=col("n_tokens")), "doc_id", "n_tokens"
    ) == [(2, 14)]


def test_sample_mix_fills_token_budget(spark, sample_dir):
    mixed_df = temperature_mix(spark, sample_dir)
    assert_no_python_udfs(mixed_df)
    assert sum("text#" in plan for plan in shuffle_subplans(mixed_df)) == 1
    token_budget = sum(
        len(doc["text"].split()) for doc in read_stored_rows(sample_dir, "documents")
    )
    assert 0.97 * token_budget <= sum(values(mixed_df, "n_tokens")) <= token_budget
