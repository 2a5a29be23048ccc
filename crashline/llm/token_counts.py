"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Cost scales with batch size: only the batch's documents are tokenized, and their deltas are added to the stored
totals. Partial aggregation before the shuffle prevents skew when one source has most of the documents.
"""

import base64
import hashlib
import os
import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, zeroifnull

from crashline.functions.batches import apply_batched_udf
from crashline.llm.workers import to_utf8_bytes
from crashline.sinks.versioned import VersionedFolder

GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
HISTORY_SCHEMA = f"batch_id string, change string, {TOTALS_SCHEMA}"

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
_BYTE_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)

# The last character of a whitespace run goes with the following text. Texts are pre-split there because a lookahead
# in the pattern above would require tiktoken's slow backtracking matcher, which overflows its stack on long runs.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_WHITESPACE_RUN_PATTERN = re.compile(f"{_WHITESPACE_PATTERN}{_WHITESPACE_PATTERN}+")


class Tokenizer:
    """A tokenizer loaded from BPE ranks (.tiktoken), a tokenizers file (.json) or a SentencePiece model (.model).

    Relative paths resolve against `base_dir`, which defaults to $TOKENIZER_DIR. The file contents are sent to the
    executors, and their hash is part of `version`, so counts from different vocabularies are never summed together.
    """

    def __init__(self, path: str, base_dir: str | None = None):
        file = Path(base_dir or os.environ.get("TOKENIZER_DIR", "")) / path
        if file.suffix not in _LOADERS:
            raise ValueError(f"{file.name} is none of {', '.join(_LOADERS)}")
        self._kind = file.suffix
        self._vocabulary = file.read_bytes()
        self.version = (
            f"{file.stem}@{hashlib.sha256(self._vocabulary).hexdigest()[:12]}"
        )

    def load(self) -> Callable[[str], int]:
        """Return a token-counting function. It adds no special tokens and treats any in the input as plain text."""
        return _LOADERS[self._kind](self._vocabulary)


def count_tokens(docs: DataFrame, tokenizer_models: Sequence[Tokenizer]) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` and the full text's `n_tokens` for each row and tokenizer.

    Null and empty texts have 0 tokens. Other nulls pass through, duplicate rows are each counted, and extra
    columns are ignored. Empty input produces empty output.
    """
    models_by_version = {model.version: model for model in tokenizer_models}
    counter_cache = {}

    def count_per_tokenizer(text: bytes) -> list[tuple[str, int]]:
        if not counter_cache:
            counter_cache.update(
                {version: model.load() for version, model in models_by_version.items()}
            )
        decoded = text.decode(errors="replace")
        return [(version, count(decoded)) for version, count in counter_cache.items()]

    counts = apply_batched_udf(
        count_per_tokenizer,
        "array<struct<tokenizer: string, n_tokens: bigint>>",
        to_utf8_bytes("text"),
    )
    return docs.select("doc_id", "source", "lang", inline(counts))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas from the token counts of inserted documents."""
    return _to_signed_deltas(counts, "insert", 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents, given the counts they were added with."""
    return _to_signed_deltas(counts, "delete", -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace the counts of updated documents. Their source or language may also change."""
    return _to_signed_deltas(before, "revise", -1).union(
        _to_signed_deltas(after, "revise", 1)
    )


class TokenRollup:
    """Persisted token totals and their batch history. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = VersionedFolder(spark, location)

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for each non-empty group. A null source or language is a valid group key."""
        return self._folder.latest().read(TOTALS_SCHEMA, "totals")

    def history(self) -> DataFrame:
        """Return the deltas by batch, group and change type. They sum to the totals."""
        return self._folder.latest().read(HISTORY_SCHEMA, "history")

    def commit(self, batch_id: str | int, *delta_dfs: DataFrame) -> bool:
        """Apply the deltas atomically and return whether they were applied.

        Empty batches and already committed batch IDs are skipped, so commits are idempotent and a job or `foreachBatch`
        can be retried after any failure. Raises ValueError if a batch subtracts more than a group contains.
        """
        with self._folder.draft() as draft:
            if (
                not delta_dfs
                or not draft.read(HISTORY_SCHEMA, "history")
                .filter(col("batch_id") == str(batch_id))
                .isEmpty()
            ):
                return False
            batch = reduce(DataFrame.union, delta_dfs).withColumn(
                "batch_id", lit(str(batch_id))
            )
            if not draft.append(
                "history", _sum_deltas(batch, "batch_id", "change", *GROUP)
            ):
                return False
            deltas = draft.added(HISTORY_SCHEMA, "history").drop("batch_id", "change")
            totals = _sum_deltas(
                draft.read(TOTALS_SCHEMA, "totals").union(deltas), *GROUP
            )
            draft.replace("totals", totals.filter("n_docs != 0 OR n_tokens != 0"))
            if (
                invalid_row := draft.read(TOTALS_SCHEMA, "totals")
                .filter("n_docs <= 0 OR n_tokens < 0")
                .first()
            ):
                raise ValueError(
                    f"batch {batch_id} removes what was never added: {invalid_row}"
                )
        return True


def _to_signed_deltas(counts: DataFrame, change_type: str, sign: int) -> DataFrame:
    return counts.select(
        lit(change_type).alias("change"),
        *(col(name).cast("string") for name in GROUP),
        lit(sign).alias("n_docs"),
        (sign * zeroifnull("n_tokens")).alias("n_tokens"),
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    return deltas.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )


def _load_bpe_ranks(vocabulary: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_BYTE_BPE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def count(text: str) -> int:
        split_points = [
            0,
            *(
                match.end() - 1
                for match in _WHITESPACE_RUN_PATTERN.finditer(text)
                if match.end() < len(text)
            ),
            len(text),
        ]
        return sum(
            len(encoding.encode_ordinary(text[start:end]))
            for start, end in pairwise(split_points)
        )

    return count


def _load_tokenizer_file(vocabulary: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(vocabulary: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_bpe_ranks,
    ".json": _load_tokenizer_file,
    ".model": _load_sentencepiece,
}
