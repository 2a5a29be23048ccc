import pytest

import corpus_pipeline
from crashline.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    make_prose,
    with_conflicting_columns,
)
from tests.samples import make_df, values

BENCHMARK_ITEM = make_prose("item", 20)
FOOTER = "about us\nterms of use\ncontact"
LINES = "\n".join(make_prose(f"line {i}", 20) for i in range(4))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{make_prose(0)}\n{FOOTER}",
        "too short",
        f"{make_prose(2)}\n{FOOTER}",
        LINES,
        LINES,
    ]
    texts += [
        make_prose(5, 200),
        replace_words(make_prose(5, 200), 100),
        f"{make_prose(7)} {BENCHMARK_ITEM}",
    ]
    documents(spark, *texts).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, [(0, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, data_dir):
    assert values(
        corpus_pipeline.run(spark, data_dir), "doc_id", "text", "n_chars", "epoch"
    ) == [
        (0, f"{make_prose(0)}\n{FOOTER}", None, 0),
        (2, make_prose(2), len(make_prose(2)), 0),
        (3, LINES, None, 0),
        (5, make_prose(5, 200), None, 0),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, data_dir, name, stage):
    docs = documents(
        spark,
        {},
        {"text": make_prose(0)},
        (1, ""),
        *[(2, LINES)] * 2,
        (3, make_prose(3, 50_000)),
    )
    docs = with_conflicting_columns(docs, "kept", "removed_lines", "leaks", "n_words")
    result = stage(spark, docs, data_dir)
    assert result.columns[: len(docs.columns)] == docs.columns and (
        name == "mixing" or result.dtypes == docs.dtypes
    )
    assert len(assert_conflicting_columns_preserved(result)) == (
        4 if name in ("quality_rules", "mixing") else 6
    )
    assert stage(spark, documents(spark), data_dir).isEmpty()
