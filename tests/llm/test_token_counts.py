import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from crashline.llm.queries import token_totals
from crashline.llm.token_counts import (
    Tokenizer,
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tests.llm.corpus import documents, read_stored_rows, with_conflicting_columns
from tests.samples import make_df, values


def counts(spark, *rows):
    return make_df(
        spark, rows, "source string, lang string, tokenizer string, n_tokens bigint"
    )


def vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path))


def test_tiktoken_and_huggingface_counts_match_for_same_vocabulary():
    count_tiktoken, count_huggingface = (
        Tokenizer(filename).load()
        for filename in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")
    )
    for text in (
        "",
        "Hello world",
        "it's <|endoftext|> 😀\n\n",
        "a" + "\n" * 100_001 + " b" + " " * 100_000,
    ):
        assert count_tiktoken(text) == count_huggingface(text)
    assert (
        count_tiktoken("Hello world") == 2
        and count_tiktoken(" " * 2_000_000 + "a") == 2_000_000
    )


def test_tiktoken_and_huggingface_counts_match_on_mixed_whitespace():
    count_tiktoken, count_huggingface = (
        Tokenizer(filename).load()
        for filename in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")
    )
    rng = random.Random(4)
    fragments = [*"   \n\n\t\r\x0b\x1c\x85\xa0 ​　", "the", "'s", "é", "42", "?"]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert count_tiktoken(text) == count_huggingface(text), repr(text)


def test_loads_sentencepiece_model_and_rejects_unknown_format():
    processor = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )
    assert Tokenizer(vocabulary_path("piece_bpe_32k.model")).load()(
        "Grüße, world"
    ) == len(processor.encode("Grüße, world"))
    with pytest.raises(ValueError, match="none of"):
        Tokenizer("README.md")


def test_rollup_aggregates_inserts_deletes_and_updates(spark, rollup):
    rollup.commit(
        1,
        build_insert_deltas(
            counts(
                spark,
                ("web", "en", "v1", 10),
                ("web", "en", "v1", 5),
                (None, None, "v1", None),
            )
        ),
    )
    updates_df = build_update_deltas(
        counts(spark, ("web", "en", "v1", 5)), counts(spark, ("web", "de", "v1", 7))
    )
    rollup.commit(
        2,
        updates_df,
        build_insert_deltas(
            counts(spark, ("web", "en", "v2", 9), ("books", "en", "v1", 3))
        ),
    )
    rollup.commit(3, build_delete_deltas(counts(spark, ("books", "en", "v1", 3))))
    assert values(rollup.totals(), "*") == [
        ("web", "de", "v1", 1, 7),
        ("web", "en", "v1", 1, 10),
        ("web", "en", "v2", 1, 9),
        (None, None, "v1", 1, 0),
    ]
    assert values(
        rollup.history().filter("change = 'revise'"), "batch_id", "n_tokens"
    ) == [("2", -5), ("2", 7)]


@pytest.mark.parametrize("after", [False, True])
def test_commit_retry_is_idempotent_after_failure(spark, rollup, failing_commit, after):
    batch_df = build_insert_deltas(counts(spark, ("web", "en", "v1", 10)))
    with failing_commit(after=after):
        rollup.commit("monday", batch_df)
    assert [rollup.commit("monday", batch_df) for _ in range(2)] == [not after, False]
    assert values(rollup.totals(), "n_docs", "n_tokens") == [(1, 10)]


def test_empty_batches_and_invalid_deletes_leave_rollup_unchanged(spark, rollup):
    assert not rollup.commit(1) and not rollup.commit(
        1, build_insert_deltas(counts(spark))
    )
    with pytest.raises(ValueError, match="never added"):
        rollup.commit(
            1,
            build_insert_deltas(counts(spark, ("web", "en", "v1", 1))),
            build_delete_deltas(counts(spark, ("x", "en", "v1", 1))),
        )
    assert rollup.totals().isEmpty() and rollup.history().isEmpty()


def test_handles_edge_case_rows(spark):
    duplicate_tokenizers = [Tokenizer("byte_bpe_50k.tiktoken")] * 2
    docs_df = documents(
        spark, {}, (1, ""), *[(2, "Hello world")] * 2, (3, " the" * 300_000)
    )
    counts_df = count_tokens(
        with_conflicting_columns(docs_df, "tokenizer", "n_tokens"), duplicate_tokenizers
    )
    assert values(counts_df, "doc_id", "n_tokens") == [
        (1, 0),
        (2, 2),
        (2, 2),
        (3, 300_000),
        (None, 0),
    ]
    assert count_tokens(documents(spark), duplicate_tokenizers).isEmpty()


def test_sample_totals_match_direct_token_counts(spark, sample_dir):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    expected = Counter()
    for doc in read_stored_rows(sample_dir, "documents"):
        expected[doc["source"], doc["lang"]] += len(tokenizer.encode(doc["text"]))
    totals = (
        token_totals(spark, sample_dir)
        .filter("tokenizer LIKE 'byte_bpe_50k@%'")
        .collect()
    )
    assert {(row.source, row.lang): row.n_tokens for row in totals} == expected
