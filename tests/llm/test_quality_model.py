import zlib

import numpy as np
import pytest

from crashline.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from crashline.llm.quality_model import (
    FEATURES,
    score_quality,
    text_features,
    train_quality_model,
)
from crashline.llm.queries import quality_scores
from crashline.llm.rows import bounded_sample
from crashline.llm.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.samples import make_df, values


def labels(spark, *rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


def evaluate_on_holdout(
    label_fn, config: BoostingConfig
) -> tuple[float, AdditiveModel]:
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 3000, 4))
    model = fit_additive_model(x_train, label_fn(x_train).astype(int), config)
    return np.mean((model.probabilities(x_test) >= 0.5) == label_fn(x_test)), model


def test_main_effects_learn_non_monotonic_function():
    assert (
        evaluate_on_holdout(
            lambda x: np.sin(6 * x[:, 0]) > x[:, 1], BoostingConfig(pairs=0)
        )[0]
        > 0.95
    )


def test_interaction_requires_pairwise_term_and_correct_pair_is_selected():
    def signs_differ(x):
        return x[:, 1] * x[:, 3] < 0

    assert evaluate_on_holdout(signs_differ, BoostingConfig(pairs=0))[0] < 0.6
    accuracy, model = evaluate_on_holdout(signs_differ, BoostingConfig(pairs=1))
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)
    x_test = np.random.default_rng(1).normal(size=(50, 4))
    assert (
        AdditiveModel.from_json(model.to_json()).log_odds(x_test).tolist()
        == model.log_odds(x_test).tolist()
    )


def test_features_match_hand_computed_values():
    features = dict(
        zip(FEATURES, text_features(b"The the 7 #\n\nend.\nend."), strict=True)
    )
    assert (
        features["words_per_line"] == 2
        and features["capital_share"] == features["digit_share"] == 1 / 22
    )
    assert features["stop_word_share"] == features["doubled_word_share"] == 2 / 6
    assert (
        features["repeated_line_share"] == pytest.approx(1 / 3)
        and features["finished_line_share"] == 2 / 3
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    sample_a, sample_b = (
        values(bounded_sample(spark.range(0, 5000, 1, n_partitions), 40, "id"), "id")
        for n_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 40 and max(sample_a) > 2500


def test_handles_edge_case_rows(spark):
    examples = [
        (doc_id, make_prose(doc_id).upper() if doc_id % 2 else make_prose(doc_id))
        for doc_id in range(10, 50)
    ]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id, _ in examples] + [
        (10, 1),
        (10, 0),
        (1, None),
        (None, 1),
        (99, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            {},
            (1, ""),
            *[(2, make_prose(1))] * 2,
            (3, make_prose(2, 100_000).upper()),
            *examples,
        )
    )
    model = train_quality_model(docs_df, labels(spark, *label_rows))
    rows = assert_conflicting_columns_preserved(
        score_quality(with_conflicting_columns(docs_df, "score"), model).orderBy(
            "doc_id"
        )
    )
    assert rows[0].score == rows[1].score and rows[2].score == rows[3].score
    assert [row.predicted for row in rows[2:5]] == [1, 1, 0] and all(
        0 <= row.score <= 1 for row in rows
    )
    assert score_quality(documents(spark), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "expected"), [([], (0.5, 1)), ([(0, 0), (1, 0)], (0.25, 0))]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, expected):
    docs_df = documents(spark, "a", None)
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels(spark, *marks))
    )
    assert values(scored_df, "score", "predicted") == [pytest.approx(expected)] * 2


def test_predicts_holdout_labels_without_leakage(spark, sample_dir, tmp_path):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    label_rows = [
        (label["doc_id"], label["quality"])
        for label in read_stored_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == quality
                for doc_id, quality in label_rows
                if rows_by_id[doc_id].held_out
            ]
        )
        > 0.97
    )

    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = [
        (doc_id, quality ^ rows_by_id[doc_id].held_out)
        for doc_id, quality in label_rows
    ]
    labels(spark, *flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == rows_by_id
